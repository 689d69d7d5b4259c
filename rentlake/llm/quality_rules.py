"""Quality rules with line frequency across the documents of a host.

Every text first faces two rules of its own: enough words, and not mostly
repeated three-word windows.  Then each distinct normalised line is counted
over the documents of its host.  Lines of many different documents are
boilerplate; they are removed, and a document of which little remains is
rejected.

Copies of a document repeat all of its lines without making them boilerplate.
Documents with frequent lines are therefore grouped by similarity, and
near-duplicates that hold a line count as one document.  Pages that are mostly
one template are just as similar to each other, but each fills the same place
with text of its own; they count one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.jaccard_join import likely_rows, near_duplicates
from rentlake.llm.statistics import repeated_before, text_lines, text_statistics
from rentlake.llm.words import hash_words, split_words
from rentlake.session import scratch_path, stored

OWN_WORDS = 5
UNRELATED_PCT = 12  # two texts of similarity 0.8 differ in at most a ninth of their shingles each
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = (
    "row long, doc_id long, host string, text_key long, "
    + ", ".join(f"{name} long" for name in COUNTS)
    + ", lines array<struct<line: long, place: int, words: int, again: boolean>>"
)


def _line_structs(texts: pa.Array) -> pa.Array:
    offsets, places, lines = text_lines(texts)
    lines = pc.utf8_lower(lines)
    hashes = hash_words(pc.ascii_trim_whitespace(lines))
    word_offsets, _ = split_words(lines)
    fields = {
        "line": pa.array(hashes.view(np.int64)),
        "place": pa.array(places, pa.int32()),
        "words": pa.array(np.diff(word_offsets), pa.int32()),
        "again": pa.array(repeated_before(offsets, hashes)),
    }
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def measure(docs: DataFrame) -> DataFrame:
    """Counts and line hashes of every whole text, with a number for each input row."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in by_bytes(batches, "text"):
            found = text_statistics(batch.column("text"))
            columns = {"row": pa.array(np.arange(row, row + batch.num_rows))}
            columns |= {name: batch.column(name) for name in ("doc_id", "host", "text_key")}
            columns |= {name: pa.array(found[name]) for name in COUNTS}
            yield pa.RecordBatch.from_pydict(columns | {"lines": _line_structs(batch.column("text"))})
            row += batch.num_rows

    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).mapInArrow(counts, MEASURED)


def frequent_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """Lines (``host``, ``line``) that over ``max_documents`` different texts of a host hold."""
    held = lines.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"))
    return held.where(F.col("texts") > max_documents).select("host", "line")


def common_lines(docs: DataFrame, lines: DataFrame, max_documents: int, same_place_pct: int = 90) -> DataFrame:
    """Boilerplate: lines (``host``, ``line``) of over ``max_documents`` different documents of a host.

    ``lines`` holds every line of ``docs`` with its ``host``, ``doc_id``,
    ``text_key`` and ``place``.  Only documents with a line of many texts are
    grouped by similarity.  A group counts once, as copies of one document,
    unless its members fill one template: then nearly all of them
    (``same_place_pct``) have a line of their own at the same place, too short
    for similar documents to owe their likeness to it.  Edits of copies are
    scattered, or leave most of a long line as it was.  Own lines of under
    OWN_WORDS words, such as dates and numbers, make no template.  Rows without
    a ``doc_id`` are told apart by their text.
    """
    frequent = stored(frequent_lines(lines, max_documents), "frequent-lines")
    holding = lines.join(frequent, ["host", "line"], "left_semi").select("doc_id").distinct()
    holding = stored(holding.where("doc_id IS NOT NULL"), "holding-frequent-lines")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Sifted at the scan: no text is shuffled.  Some more documents may pass, which only adds groups of their own.
    groups = near_duplicates(likely_rows(texts, holding))
    groups = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    groups = stored(groups.where("component_id IS NOT NULL"), "copies")

    large = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > max_documents)
    members = groups.join(large, "component_id")
    own = lines.select("host", "line", "place", "doc_id", "words", "n_words").join(members, "doc_id").join(frequent, ["host", "line"], "left_anti")
    filled = own.groupBy("component_id", "members", "place").agg(
        F.count(F.lit(1)).alias("own"), F.sum("words").alias("words"), F.sum("n_words").alias("of_words")
    )
    everywhere = 100 * F.col("own") >= same_place_pct * F.col("members")
    short = (F.col("words") >= OWN_WORDS * F.col("own")) & (100 * F.col("words") <= UNRELATED_PCT * F.col("of_words"))
    templates = filled.where(everywhere & short).select("component_id").distinct()
    copies = groups.join(templates, "component_id", "left_anti")

    held = lines.select("host", "line", "doc_id", "text_key").join(frequent, ["host", "line"], "left_semi").join(copies, "doc_id", "left")
    counted = held.select("host", "line", F.coalesce("component_id", "text_key").alias("document")).distinct().groupBy("host", "line")
    return counted.agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > max_documents).select("host", "line")


def apply_rules(
    docs: DataFrame, min_words: int = 50, max_repeat_pct: int = 50, max_documents: int = 10, min_left_pct: int = 20
) -> DataFrame:
    """Counts, boilerplate and verdict for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host); other
    columns are ignored.  A NULL or empty text has no words and fails; rows
    without a source form one host; repeated rows are judged each.
    ``removed`` holds the places of the text's lines that are boilerplate,
    ``text_key`` the xxhash64 of the text they belong to.  A document is
    ``kept`` when it passes its own rules and at least ``min_left_pct`` of its
    words remain.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line-counts")
    measure(docs).write.parquet(path)
    measured = spark.read.schema(MEASURED).parquet(path)
    lines = measured.select("row", "host", "doc_id", "text_key", "n_words", F.explode("lines").alias("l"))
    lines = lines.select("row", "host", "doc_id", "text_key", "n_words", "l.line", "l.place", "l.words")
    removed = (
        lines.join(common_lines(docs, lines, max_documents), ["host", "line"])
        .groupBy("row").agg(F.sum("words").alias("n_removed_words"), F.collect_list("place").alias("removed"))
    )
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    judged = (
        measured.drop("lines").join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
        .withColumn("base_failed", (words < min_words) | (100 * repeats > max_repeat_pct * words))
    )
    left = 100 * (words - F.col("n_removed_words")) >= min_left_pct * words
    return judged.withColumn("kept", ~F.col("base_failed") & left).select(
        "doc_id", *COUNTS, "base_failed", "kept", "n_removed_words", "removed", "text_key"
    )


def clean_documents(docs: DataFrame, **limits: int) -> DataFrame:
    """The documents that pass the rules, without their boilerplate lines.

    Keeps the columns of ``docs``; ``n_chars``, where present, is brought up
    to date.  Rejected documents are left out.
    """
    verdicts = apply_rules(docs, **limits).where("kept").groupBy("doc_id", "text_key").agg(F.first("removed").alias("_removed"))
    verdicts = verdicts.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "_removed")
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_text_key"))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, k: ~F.array_contains("_removed", k)), "\n")
    cleaned = {"text": F.when(F.size("_removed") > 0, left).otherwise(F.col("text"))}
    kept = docs.join(verdicts, same).withColumns(cleaned)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' counts and verdicts for all documents."""
    return apply_rules(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("removed", "text_key")
