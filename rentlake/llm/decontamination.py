"""Find benchmark items that leaked into training documents.

The benchmark is an inverted index: for each term the items that hold it with
their BM25 weight, as a share of what the item scores against itself.  A
passage that repeats an item in full thus scores 1 for it.  Every document is
cut into overlapping passages and each passage is a query for all items above
the threshold, answered with block-max WAND: weights have maxima by term and
by block of postings, and items that cannot reach the threshold are skipped
unscored.  Most passages cannot reach it for any item: the maxima of their
terms over each range of items are added up in numpy for all passages of a
batch, and only where a sum is high enough does the search begin.

Passages are wide enough for the longest item.  A hit is therefore verified word
by word in windows of about the item's own length: one of them must reach the
threshold by itself and largely hold both the question (all sentences but the
last) and the answer (the last one) in their own word order.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.words import split_words
from rentlake.session import stored

K1, B = 1.2, 0.75
POSTINGS_A_BLOCK = 32
ITEM_RANGES = 64
SHORTEST_STEP = 16
LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"
_EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SENTENCE = re.compile(r"(?<=[.?!])\s+")


def terms_of(words: pa.Array) -> pa.Array:
    """Words as index terms: lower case, without marks at either end."""
    return pc.utf8_trim(pc.utf8_lower(words), _EDGES)


def _text_terms(text: str) -> list[str]:
    return [term for term in terms_of(split_words(pa.array([text]))[1]).to_pylist() if term]


def _pairs(terms: list[str]) -> set[tuple[str, ...]]:
    """Successive pairs of terms; a single term stands for itself."""
    return set(zip(terms, terms[1:], strict=False)) if len(terms) > 1 else {tuple(terms)} if terms else set()


@dataclass
class Postings:
    """Items of a term in ascending order with their weights and the maxima of each block."""

    items: list[int]
    weights: list[float]
    block_most: list[float]
    most: float


@dataclass(frozen=True)
class ItemStatistics:
    """What term weights need to know of all benchmark items, however they are split into indexes."""

    items: int
    mean: float  # terms an item
    longest: int
    frequency: dict[str, int]  # items that hold a term; only the terms of one index


def count_items(items: DataFrame, passes: int) -> Iterator[tuple[list[tuple[int, str]], ItemStatistics]]:
    """The items of each pass with the statistics of all of them."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_text_terms(text) for text in batch.column("text").to_pylist()]
            arrays = [batch.column("part"), pa.array([sorted(set(own)) for own in found], pa.list_(pa.string())), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["part", "terms", "length"])

    parted = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(passes)).cast("int"))
    counted = stored(parted.select("part", "text").mapInArrow(terms, "part int, terms array<string>, length long"), "benchmark-terms")
    n, total, longest = counted.agg(F.count(F.lit(1)), F.sum("length"), F.max("length")).first()
    frequency = counted.select("part", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.collect_set("part").alias("parts"))
    for part in range(passes):
        own = parted.where(F.col("part") == part).orderBy("item_id", "text").collect()
        known = frequency.where(F.array_contains("parts", part)).collect()
        statistics = ItemStatistics(n, (total or 0) / max(1, n), longest or 0, {row["term"]: row["n"] for row in known})
        yield [(row["item_id"], row["text"]) for row in own], statistics


class BenchmarkIndex:
    """Inverted index of benchmark items; its memory is in proportion to their words."""

    def __init__(self, items: list[tuple[int, str]], statistics: ItemStatistics):
        items = sorted(items, key=lambda item: (len(item[1]), item))  # items of like length have like weights
        self.item_ids, texts = [item_id for item_id, _ in items], [_text_terms(text) for _, text in items]
        frequency, mean = statistics.frequency, statistics.mean
        found: dict[str, tuple[list[int], list[float]]] = {}
        for k, terms in enumerate(texts):
            weights = {}
            for term, n in Counter(terms).items():
                rarity = np.log(1 + (statistics.items - frequency[term] + 0.5) / (frequency[term] + 0.5))
                weights[term] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(terms) / mean))
            own = sum(weights.values())
            for term, weight in weights.items():
                postings = found.setdefault(term, ([], []))
                postings[0].append(k)
                postings[1].append(float(weight / own))
        self.terms = sorted(found)
        self.postings = [
            Postings(*found[term], [max(found[term][1][k : k + POSTINGS_A_BLOCK]) for k in range(0, len(found[term][1]), POSTINGS_A_BLOCK)], max(found[term][1]))
            for term in self.terms
        ]
        self.range_most = np.zeros((len(self.terms), ITEM_RANGES), np.float32)
        for k, postings in enumerate(self.postings):
            ranges = np.array(postings.items) * ITEM_RANGES // len(items)
            np.maximum.at(self.range_most[k], ranges, np.array(postings.weights, np.float32))
        self.weights: list[dict[str, float]] = [{} for _ in items]
        for term, postings in found.items():
            for item, weight in zip(*postings, strict=True):
                self.weights[item][term] = weight
        self.lengths = [len(terms) for terms in texts]
        self.parts = []
        for _, text in items:
            sentences = [terms for sentence in _SENTENCE.split(text) if (terms := _text_terms(sentence))]
            question = [term for terms in sentences[:-1] or sentences for term in terms]
            self.parts.append((_pairs(question), _pairs(sentences[-1]) if len(sentences) > 1 else set()))
        self.longest = statistics.longest

    def range_start(self, k: int) -> int:
        """First item of range ``k``."""
        return -(-k * len(self.item_ids) // ITEM_RANGES)

    def windows(self, item: int, terms: list[str]) -> Iterator[tuple[float, float, float, int]]:
        """Score, question overlap, answer overlap and first term of the windows of ``terms`` that an item of this length fits into."""
        step = max(self.lengths[item], SHORTEST_STEP)
        for begin in range(0, max(1, len(terms) - step), step):
            said = terms[begin : begin + 2 * step]
            distinct = set(said)
            score = sum(weight for term, weight in self.weights[item].items() if term in distinct)
            pairs = _pairs(said) | {(term,) for term in said}
            question, answer = (len(part & pairs) / len(part) if part else 1.0 for part in self.parts[item])
            yield score, question, answer, begin

    def above(self, query: list[int], threshold: float, first: int = 0, last: int | None = None) -> Iterator[tuple[int, float]]:
        """(item, score) of the items from ``first`` up to ``last`` (exclusive) that reach
        ``threshold`` for the distinct terms of ``query``."""
        last = len(self.item_ids) if last is None else last
        cursors = []
        for term in query:
            postings = self.postings[term]
            at = bisect_left(postings.items, first)
            if at < len(postings.items) and postings.items[at] < last:
                cursors.append([postings.items[at], at, postings])
        while cursors:
            cursors.sort(key=lambda cursor: cursor[0])
            bound, pivot = 0.0, -1
            for k, (_, _, postings) in enumerate(cursors):
                bound += postings.most
                if bound >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            for cursor in ahead:  # the block that would hold the item
                cursor[1] = bisect_left(cursor[2].items, item, cursor[1])
            blocks = [(cursor[1] // POSTINGS_A_BLOCK, cursor[2]) for cursor in ahead if cursor[1] < len(cursor[2].items)]
            if sum(postings.block_most[block] for block, postings in blocks) >= threshold:
                score = sum(p.weights[at] for _, at, p in ahead if at < len(p.items) and p.items[at] == item)
                if score >= threshold:
                    yield item, score
                following = item + 1
            else:  # no item before the first end of these blocks can reach it
                ends = [p.items[(b + 1) * POSTINGS_A_BLOCK - 1] for b, p in blocks if (b + 1) * POSTINGS_A_BLOCK <= len(p.items)]
                rest = [cursor[0] for cursor in cursors[pivot + 1 : pivot + 2]]
                following = max(item + 1, min([end + 1 for end in ends] + rest, default=len(self.item_ids)))
            for cursor in ahead:
                cursor[1] = bisect_left(cursor[2].items, following, cursor[1])
                cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else last
            cursors = [cursor for cursor in cursors if cursor[0] < last]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5, items_a_pass: int = 50_000
) -> DataFrame:
    """One row per document and benchmark item that it repeats, by the best passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  The documents are read once for
    every ``items_a_pass`` items, so an index that travels to the tasks has a
    bounded size; the number of passes changes no leak and no score.  Documents and items without words match nothing; repeated
    document rows are searched each, repeated items once.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-items.count() // items_a_pass))
    found = None
    for own, statistics in count_items(items, passes):
        leaks = _search(docs, BenchmarkIndex(own, statistics), threshold, overlap)
        found = leaks if found is None else found.union(leaks)
    return found


def _search(docs: DataFrame, index: BenchmarkIndex, threshold: float, overlap: float) -> DataFrame:
    step = max(index.longest, SHORTEST_STEP)  # passages of two steps: every item fits whole into one

    def passages(offsets: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int, int, list[int]]]:
        """(text, first word, last word, ranges) of the passages whose maxima reach the threshold for some range of items."""
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        steps = -(-np.diff(offsets) // step)
        before = np.concatenate(([0], np.cumsum(steps)))
        known = np.flatnonzero(term >= 0)
        cell = before[text[known]] + (known - offsets[text[known]]) // step
        distinct = np.unique(cell * (len(index.terms) + 1) + term[known])
        cell, term = np.divmod(distinct, len(index.terms) + 1)
        most = np.zeros((before[-1] + 1, ITEM_RANGES), np.float32)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(first):
            most[cell[first]] = np.add.reduceat(index.range_most[term], first)
        owner = np.repeat(np.arange(len(steps)), steps)
        goes_on = np.append(owner[1:], -1)[: len(owner)] == owner
        reach = most[:-1] + most[1:] * goes_on[:, None] >= threshold - 1e-4
        for k in np.flatnonzero(reach.any(1)).tolist():
            begin = offsets[owner[k]] + (k - before[owner[k]]) * step
            yield int(owner[k]), int(begin), int(min(begin + 2 * step, offsets[owner[k] + 1])), np.flatnonzero(reach[k]).tolist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(index.terms, pa.string())
        for batch in by_bytes(batches, "text"):
            offsets, words = split_words(batch.column("text"))
            coded = words.dictionary_encode()
            names = terms_of(coded.dictionary)
            place = pc.fill_null(pc.index_in(names, terms), -1).to_numpy()[coded.indices.to_numpy()]
            best: dict[tuple[int, int], tuple[float, float, float, int]] = {}
            for text, begin, end, ranges in passages(offsets, place):
                query = sorted(set(place[begin:end].tolist()) - {-1})
                hits = [hit for k in ranges for hit in index.above(query, threshold, index.range_start(k), index.range_start(k + 1))]
                if not hits:
                    continue
                said = [(k, term) for k, term in enumerate(names.take(coded.indices[begin:end]).to_pylist(), begin - int(offsets[text])) if term]
                said_terms = [term for _, term in said]
                for item, _ in hits:
                    for score, question, answer, first in index.windows(item, said_terms):
                        if score >= threshold - 1e-9 and min(question, answer) >= overlap:
                            row = (score, question, answer, said[first][0])
                            best[text, item] = max(row, best.get((text, item), row))
            if best:
                doc_ids = batch.column("doc_id").take(pa.array([text for text, _ in best]))
                columns = [pa.array(column) for column in zip(*best.values(), strict=True)]
                item_ids = pa.array([index.item_ids[item] for _, item in best])
                yield pa.RecordBatch.from_arrays([doc_ids, item_ids, *columns], [part.split()[0] for part in LEAKS.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(search, LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The documents that repeat no benchmark item, with their columns.

    Rows without a ``doc_id`` are told apart by their text.
    """
    leaks = find_leaks(docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))), benchmark, **limits)
    leaked = leaks.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"])) == F.col("_leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items repeated in any document."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
