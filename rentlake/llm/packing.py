"""Pack documents into as few fixed-length token sequences as possible.

Exact-complement hashing: which sequences to build depends only on how many
pieces there are of each length, so the plan is made from that histogram (at
most one row a length) and holds patterns with a repeat count.  Longest
lengths first, the gap each one leaves is looked up among single lengths,
sums of two and sums of three that are still available; a hit fills the
sequence exactly and is repeated until one of its lengths runs out.  What no
sum fits is filled best-fit: always the longest piece that still fits.

Every piece then finds its place by its rank among the pieces of its length.
Ranks come from per-task counts, so no length, however common, has to meet in
one task.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.tokens import text_encoder
from rentlake.session import scratch_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def split_lengths(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter than ``size``."""
    first = n_tokens % size or min(n_tokens, size)
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


def _exact_fill(gap: int, counts: np.ndarray) -> list[int] | None:
    """Up to three available lengths that sum to ``gap``: one, else two, else three, longest first."""
    if counts[gap]:
        return [gap]

    def pair(total: int, longest: int) -> list[int] | None:
        long = np.arange(min(total - 1, longest), (total - 1) // 2, -1)
        found = np.flatnonzero((counts[long] > 0) & (counts[total - long] > (long * 2 == total)))
        return [int(long[found[0]]), total - int(long[found[0]])] if len(found) else None

    if two := pair(gap, gap):
        return two
    for third in np.flatnonzero(counts[1 : max(1, gap // 3 + 1)])[::-1] + 1:
        counts[third] -= 1
        two = pair(gap - int(third), gap)
        counts[third] += 1
        if two:
            return [*two, int(third)]
    return None


def plan_sequences(histogram: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Patterns of piece lengths with the number of sequences built by each.

    Uses every piece of ``histogram`` (length to count) exactly once; no
    pattern exceeds ``size``.
    """
    counts = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan = []
    for longest in range(size, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            pattern, gap = [longest], size - longest
            fill = _exact_fill(gap, counts) if gap else []
            if fill is None:
                fill = []
                while gap and len(fits := np.flatnonzero(counts[1 : gap + 1])):
                    fill.append(int(fits[-1]) + 1)
                    counts[fill[-1]] -= 1
                    gap -= fill[-1]
                for length in fill:
                    counts[length] += 1
            counts[longest] += 1
            pattern += fill
            times = min(int(counts[length]) // n for length, n in Counter(pattern).items())
            for length in pattern:
                counts[length] -= times
            plan.append((pattern, times))
    return plan


def document_pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """Encode every whole text and cut it into pieces of at most ``size`` tokens.

    ``part`` and ``place`` number the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in by_bytes(batches, "text"):
            offsets, ids = encoder.encode(batch.column("text"))
            rows = []
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                for piece, (start, length) in enumerate(split_lengths(int(offsets[k + 1] - offsets[k]), size)):
                    begin = offsets[k] + start
                    crc = zlib.crc32(ids[begin : begin + length])
                    rows.append((doc_id, piece, start, length, crc, part, seen[length]))
                    seen[length] += 1
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    ``pieces`` must be a written table: its task numbering has to stay as it is.
    """
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    slots, first_sequence = [], 0
    used: Counter = Counter()
    for pattern, times in plan_sequences(histogram, size):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], first_sequence, offset))
            used[length] += times
            offset += length
        first_sequence += times
    slots.sort()
    lengths, ranks, sequences, offsets = (np.array(x, np.int64) for x in zip(*slots, strict=True)) if slots else [np.zeros(0, np.int64)] * 4
    begins = np.searchsorted(lengths, np.arange(size + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.empty(len(rank), np.int64)
            for one in np.unique(length):
                own = length == one
                begin, end = begins[one], begins[one + 1]
                slot[own] = begin + np.searchsorted(ranks[begin:end], rank[own], "right") - 1
            arrays = [batch.column(name) for name in names]
            arrays += [pa.array(sequences[slot] + rank - ranks[slot]), pa.array(offsets[slot])]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(counts.drop("n"), ["part", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*names, "rank").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """One row per piece of each document with its sequence and place there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    or empty text is its end token alone.  Repeated rows are packed each.  An
    empty table gives no rows.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    document_pieces(docs, tokenizer, size).write.parquet(path)
    return place_pieces(docs.sparkSession.read.schema(PIECES).parquet(path), size)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
