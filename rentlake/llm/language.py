"""Language of documents, with spans for mixed text.

The script of a word narrows down the languages it can belong to; counts of
three-character sequences, learned from labelled documents, score it for each.
A Viterbi pass over the words of a text then finds the best labelling in which
every change of language costs a penalty, so single odd words do not break a
span while real passages in another language do.  All texts of a batch advance
through the pass together, one word a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.statistics import per_text
from rentlake.llm.words import mix, split_words

UNKNOWN = "und"
CELLS = 1 << 16
# First code point of each range and the script of its letters (0: marks, digits and symbols).
SCRIPT_RANGES = [
    (0x00, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xAA, 1), (0xAB, 0), (0xB5, 1), (0xB6, 0), (0xC0, 1),
    (0x2B0, 0), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x900, 7), (0x980, 8), (0xE00, 9),
    (0xE80, 10), (0x10A0, 11), (0x1100, 12), (0x1200, 13), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 14),
    (0x3130, 12), (0x3190, 0), (0x3400, 15), (0xA000, 16), (0xAC00, 12), (0xD7B0, 0), (0xF900, 15), (0xFB00, 1),
    (0xFB1D, 5), (0xFB50, 6), (0xFE00, 0), (0xFE70, 6), (0xFF00, 0), (0xFF66, 14), (0xFFA0, 12), (0xFFE0, 0),
    (0x10000, 17), (0x1F000, 0), (0x20000, 15), (0xE0000, 0),
]
N_SCRIPTS = 18
_STARTS, _SCRIPTS = (np.array(column) for column in zip(*SCRIPT_RANGES, strict=True))


def word_shapes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Script and letter count of each word, and the cells of its three-character sequences with their offsets."""
    marked = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    points = np.frombuffer("".join(marked.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32)
    offsets = np.concatenate(([0], np.cumsum(pc.utf8_length(marked).to_numpy(), dtype=np.int64)))
    scripts = _SCRIPTS[np.searchsorted(_STARTS, points, "right") - 1]
    lettered = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
    letters = np.maximum(per_text(offsets, scripts > 0), 1) * lettered
    script = np.maximum.reduceat(scripts, offsets[:-1]) if len(words) else np.zeros(0, int)
    wide = points.astype(np.uint64)
    cells = mix(wide[:-2] | wide[1:-1] << np.uint64(21) | wide[2:] << np.uint64(42)) % np.uint64(CELLS) if len(wide) > 2 else wide[:0]
    inside = np.ones(len(cells), bool)  # sequences never run from one word into the next
    inside[np.concatenate((offsets[1:-1] - 1, offsets[1:-1] - 2))] = False
    return script, letters, cells[inside].astype(np.int64), offsets - 2 * np.arange(len(offsets))


class LanguageModel:
    """Log-probabilities of character sequences and the scripts of each language."""

    def __init__(self, names: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.names = names
        self.log = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * CELLS)).T.astype(np.float32)
        self.uses = (scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)).T & (scripts.T > 0)

    def word_scores(self, words: pa.Array, most: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word (best language 0, others down to -most) and its letters."""
        script, letters, cells, offsets = word_shapes(words)
        if not len(words) or not self.names:
            return np.zeros((len(words), len(self.names)), np.float32), letters
        scores = np.add.reduceat(self.log[cells], offsets[:-1])
        candidates = self.uses[script]
        known = candidates.any(1) & (letters > 0)
        scores = np.where(candidates, scores, -np.inf)
        scores[~known] = 0
        return np.maximum(scores - scores.max(1, keepdims=True), -most).astype(np.float32), letters


def best_labels(offsets: np.ndarray, scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling of each text's words with the highest sum of scores less penalties for changes."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    stays, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for t, n in enumerate(active):
        words, now = begins[:n] + t, total[:n]
        best = now.argmax(1)
        change = now[np.arange(n), best][:, None] - penalty
        stays[words], source[words] = now >= change, best
        total[:n] = np.maximum(now, change) + scores[words]
    labels, current = np.zeros(len(scores), np.int16), total.argmax(1).astype(np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        words = begins[:n] + t
        labels[words] = current[:n]
        current[:n] = np.where(stays[words, current[:n]], current[:n], source[words])
    return labels


def learn_languages(examples: DataFrame, max_rows: int = 20_000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; at most about ``max_rows`` texts, drawn by a hash of ``doc_id``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                script, letters, cells, _ = word_shapes(split_words(own)[1])
                counts = np.concatenate((np.bincount(cells, minlength=CELLS), np.bincount(script[letters > 0], minlength=N_SCRIPTS)))
                seen = np.flatnonzero(counts)
                arrays = [pa.repeat(lang, len(seen)), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "cell", "n"])

    total = examples.count()
    if total > max_rows:
        share = int(max_rows / total * 1_000_000)
        examples = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    counted = examples.select("text", "lang").mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()  # at most CELLS + N_SCRIPTS rows a language
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), CELLS + N_SCRIPTS))
    counts[rows["lang"].map({name: k for k, name in enumerate(names)}).to_numpy(int), rows["cell"].to_numpy(int)] = rows["n"]
    return LanguageModel(names, counts[:, :CELLS], counts[:, CELLS:])


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every whole text.

    ``lang_pred`` is the language of most letters and ``score`` its share of
    them; ``spans`` lists the languages in text order with their numbers of
    words.  A text that is NULL or has no letter is ``und`` with score 0.
    Repeated rows are labelled each; other columns are ignored.
    """
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, n_words: int>>"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.names, UNKNOWN])
        for batch in by_bytes(batches, "text", 4_000_000):
            offsets, words = split_words(batch.column("text"))
            coded = words.dictionary_encode()
            place = coded.indices.to_numpy()
            scores, letters = model.word_scores(coded.dictionary)
            scores, letters = scores[place], letters[place]
            labels = best_labels(offsets, scores, penalty) if model.names else np.zeros(len(place), np.int16)
            shares = np.column_stack([per_text(offsets, letters * (labels == k)) for k in range(max(1, len(model.names)))])
            best, total = shares.argmax(1), per_text(offsets, letters)
            some = (total > 0) & bool(model.names)

            edge = np.zeros(len(labels) + 1, bool)
            edge[1:-1] = labels[1:] != labels[:-1]
            edge[offsets] = True
            edge[-1] = False
            begins = np.flatnonzero(edge)
            langs = names.take(pa.array(labels[begins] if model.names else np.zeros(len(begins), int)))
            runs = pa.StructArray.from_arrays([langs, pa.array(np.diff(np.append(begins, len(labels))), pa.int32())], ["lang", "n_words"])
            arrays = [
                batch.column("doc_id"),
                names.take(pa.array(np.where(some, best, len(model.names)))),
                pa.array(np.where(some, shares.max(1) / np.maximum(total, 1), 0.0)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets), pa.int32()), runs),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(label, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from those outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    examples = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    found = identify_languages(docs, learn_languages(examples))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
