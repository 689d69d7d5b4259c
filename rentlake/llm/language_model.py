"""An interpolated modified Kneser-Ney n-gram model of a corpus, and text scores.

Spark counts the n-grams of all texts.  Every level of the model, from the
longest n-grams to the empty one, is merged in slices by n-gram hash, so no
frequent word or context meets in one task.  A merged n-gram yields two
messages for the level below: its last words (seen after one more context) and
its first words (their followers: how many, and how many once, twice or more
often).  Sums of these are all that the model needs.

A slice is stored as sorted hash arrays.  Scoring tasks map these files into
memory and read only the places that their texts need, so the model may be far
larger than a worker.  Memory is bounded by the slice size while counting and
by the batch size while scoring; both are the same for any corpus.
"""

from __future__ import annotations

import math
import uuid
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes, file_system
from rentlake.llm.statistics import per_text
from rentlake.llm.words import hash_words, mix, split_words
from rentlake.session import scratch_path

SLICE_BYTES = 8_000_000  # text per slice of the model
FLUSH_NGRAMS = 2_000_000  # n-grams a task counts before it hands them on
WORD_BYTES, COUNT_BYTES = 5, 6  # width of word numbers and counts between tasks
CELL_BITS, KEY_BITS = 12, np.uint64(44)  # of an n-gram's hash: for its cell in a slice, and for its place there
SPREAD_WORDS = np.uint64(256)  # words with lower numbers are too frequent to keep their followers together
BEGIN, END = np.uint64(0), np.uint64(1)  # words are numbered from 2
FREQUENT_WORDS, SAMPLE_BYTES = 1 << 19, 64_000_000  # words with short numbers, and the text sampled to find them
# What a level knows of an n-gram: its count (below the longest n-grams: the
# different words seen before it), its occurrences in the texts, and, as a
# context, the sum of its followers' counts and how many have a count of 1, 2 and more.
FIELDS = ("count", "occurrences", "sum", "ones", "twos", "more")
COUNT, OCCURRENCES, SUM, ONES, TWOS, MORE = range(6)
PARTS = "slice int, level int, data binary, totals array<long>"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def ngram_keys(words: list[np.ndarray], n: int) -> np.ndarray:
    """A 64-bit hash of each n-gram, given by one array per word place."""
    key = np.zeros(n, np.uint64)
    for word in words:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1))
    return key


def placed_keys(words: list[np.ndarray], n: int) -> np.ndarray:
    """The hash under which an n-gram is stored; its highest bits decide the slice.

    Long n-grams with the same context lie in one slice, which then tells the
    level below about the context once.  Contexts of the most frequent words
    only may have very many followers; these are spread.
    """
    keys = ngram_keys(words, n)
    if len(words) < 3:
        return keys
    spread = np.logical_and.reduce([word < SPREAD_WORDS for word in words[:-1]])
    return np.where(spread, keys, ngram_keys(words[:-1], n)) >> KEY_BITS << KEY_BITS | keys & ((np.uint64(1) << KEY_BITS) - np.uint64(1))


@dataclass(frozen=True)
class WordNumbers:
    """Numbers words: the most frequent ones by rank, all others by hash.

    Small numbers pack well.  Which words have them changes nothing else, so a
    bounded sample is enough to find them.
    """

    hashes: np.ndarray  # ascending
    ranks: np.ndarray

    def __call__(self, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        own = hash_words(coded.dictionary)
        numbers = own >> np.uint64(65 - 8 * WORD_BYTES) | np.uint64(1 << (8 * WORD_BYTES - 1))
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, own), len(self.hashes) - 1)
            numbers = np.where(self.hashes[place] == own, self.ranks[place].astype(np.uint64) + np.uint64(2), numbers)
        return numbers[coded.indices.to_numpy()]


def number_words(texts: DataFrame, size: int) -> WordNumbers:
    """Short numbers for the FREQUENT_WORDS most frequent words in a sample of ``texts``, which hold ``size`` bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 8_000_000):
            _, words = split_words(pc.ascii_lower(batch.column("text")))
            found, counts = np.unique(hash_words(words), return_counts=True)
            most = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
            yield pa.RecordBatch.from_arrays([pa.array(found[most].view(np.int64)), pa.array(counts[most])], ["word", "n"])

    sample = texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=0).mapInArrow(count, "word long, n long")
    ranked = sample.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    hashes = ranked.select("word").toArrow()["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return WordNumbers(hashes[order], order.astype(np.uint32))


def token_sequences(texts: pa.Array, order: int, number: WordNumbers) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and word numbers of all texts: ``order`` - 1 begin marks, the words with A-Z lower-cased, an end mark."""
    offsets, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    placed = offsets + np.arange(len(offsets)) * order
    sequence = np.full(placed[-1], BEGIN)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    sequence[np.arange(len(words)) + text * order + order - 1] = number(words)
    sequence[placed[1:] - 1] = END
    return placed, sequence


def _pack(columns: list[tuple[np.ndarray, int]], n: int) -> bytes:
    """Columns of whole numbers, stored byte by byte, so that equal high bytes take no room."""
    planes = [np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width].T).tobytes() for c, width in columns]
    return zstandard.compress(b"".join([n.to_bytes(8, "little"), *planes]), 1)


def _unpack(data: bytes, widths: list[int]) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    n, at, columns = int(raw[:8].view("<u8")[0]), 8, []
    for width in widths:
        column = np.zeros((n, 8), np.uint8)
        column[:, :width] = raw[at : at + width * n].reshape(width, n).T
        columns.append(column.view("<u8").ravel())
        at += width * n
    return columns


def _merged(words: list[np.ndarray], fields: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Equal n-grams added up: keys in ascending order, words and fields."""
    keys = placed_keys(words, len(fields[0]))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], [word[order[first]] for word in words], [np.add.reduceat(f[order], first) if len(f) else f for f in fields]


def _slices(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> KEY_BITS) >> np.uint64(20 - bits)


def _messages(words: list[np.ndarray], fields: list[np.ndarray], bits: int) -> Iterator[dict]:
    """Counted n-grams packed for the slices that merge them."""
    keys, words, fields = _merged(words, fields)
    if not len(keys):
        return
    own = _slices(keys, bits)
    if words:  # ascending first words: their differences are small; ascending second ones repeat their high bytes
        order = np.lexsort((*words[1:2], (own << np.uint64(8 * WORD_BYTES)) | words[0]))
        own, words, fields = own[order], [word[order] for word in words], [f[order] for f in fields]
    edges = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
    for begin, end in zip(edges, edges[1:], strict=False):
        columns = [(word[begin:end], WORD_BYTES) for word in words]
        if words:
            columns[0] = (np.diff(columns[0][0], prepend=np.uint64(0)), WORD_BYTES)
        columns += [(f[begin:end], COUNT_BYTES) for f in fields]
        yield {"slice": int(own[begin]), "level": len(words), "data": _pack(columns, int(end - begin)), "totals": None}


def _write_slice(path: str, keys: np.ndarray, fields: list[np.ndarray]) -> None:
    """Sorted hashes of a slice with, for each, the number of its row among the slice's different field values.

    A repeated task writes the same bytes, and a file appears under its name only when whole.
    """
    low = keys & ((np.uint64(1) << KEY_BITS) - np.uint64(1))
    order = np.argsort(low)
    low, cells = low[order], np.arange((1 << CELL_BITS) + 1, dtype=np.uint64) << np.uint64(32)
    _, first, codes = np.unique(ngram_keys(fields, len(low)), return_index=True, return_inverse=True)
    rows = np.stack([field[first] for field in fields], 1)
    codes = codes[order].astype(np.min_scalar_type(max(len(rows) - 1, 0)))
    head = np.array([len(low), len(rows), codes.itemsize], "<u8")
    store, name = file_system(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    written = f"{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(written, compression=None) as stream:
        for part in (head, rows.astype("<u8"), np.searchsorted(low, cells).astype("<u4"), low.astype("<u4"), codes):
            stream.write(np.ascontiguousarray(part).tobytes())
    store.move(written, name)


class _Slice:
    """A stored slice, mapped into memory where the file system allows it."""

    def __init__(self, path: str):
        store, name = file_system(path)
        self.codes = None
        if store.get_file_info(name).type == fs.FileType.NotFound:
            return  # no n-gram fell into this slice
        if isinstance(store, fs.LocalFileSystem):
            data = np.asarray(np.memmap(name, np.uint8, "r"))  # a plain array is faster to index
        else:
            with store.open_input_file(name) as stream:
                data = np.frombuffer(stream.read(), np.uint8)
        n, n_rows, width = (int(x) for x in data[:24].view("<u8"))
        ends = np.cumsum([24, n_rows * 48, 4 * ((1 << CELL_BITS) + 1), 4 * n, width * n])
        self.rows = data[ends[0] : ends[1]].view("<u8").reshape(n_rows, 6)
        self.cells = data[ends[1] : ends[2]].view("<u4")
        self.low = data[ends[2] : ends[3]].view("<u4")
        self.codes = data[ends[3] : ends[4]].view(f"<u{width}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Field values of each key; zeros where it is absent."""
        found = np.zeros((len(keys), 6), np.uint64)
        if self.codes is None:
            return found
        cell = ((keys >> np.uint64(32)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)
        wanted, place, end = keys.astype(np.uint32), self.cells[cell].astype(np.int32), self.cells[cell + 1].astype(np.int32)
        step = 1 << int((end - place).max(initial=0)).bit_length() >> 1
        while step:  # all keys at once, each in its own range: on by a step while what lies before is smaller
            ahead = place + np.int32(step)
            on = ahead <= end
            on &= self.low[np.minimum(ahead, len(self.low)) - 1] < wanted
            np.copyto(place, ahead, where=on)
            step >>= 1
        hit = np.flatnonzero(place < end)
        hit = hit[self.low[place[hit]] == wanted[hit]]
        found[hit] = self.rows[self.codes[place[hit]]]
        return found


@dataclass(frozen=True)
class LanguageModel:
    """A stored model.  ``discounts`` holds, by n-gram length, what is taken from counts of 0, 1, 2 and more."""

    path: str
    order: int
    number: WordNumbers
    slice_bits: int
    discounts: tuple[tuple[float, float, float, float], ...]
    empty: tuple[int, ...]  # FIELDS of the empty n-gram

    @property
    def train_tokens(self) -> int:
        return self.empty[OCCURRENCES]

    @property
    def vocabulary(self) -> int:
        """Different tokens, the end mark included."""
        return self.empty[ONES] + self.empty[TWOS] + self.empty[MORE]


def discounts(ones: int, twos: int, threes: int, fours: int) -> tuple[float, float, float, float]:
    """Discounts from how many n-grams have a count of 1 to 4; 0.5, 1 and 1.5 where a corpus is too small to tell."""
    if not (ones and twos and threes and fours):
        return 0.0, 0.5, 1.0, 1.5
    share = ones / (ones + 2 * twos)
    found = (1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes)
    return 0.0, *(min(max(d, 0.0), float(k)) for k, d in enumerate(found, 1))


def train_model(texts: DataFrame, path: str, order: int = 3) -> LanguageModel:
    """Count the column ``text`` of all rows and store the model under ``path``.

    NULL texts count as empty: they have an end mark only.  Repeated rows
    count each time.  A table without rows gives a model that knows no token.
    """
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, max(0, math.ceil(math.log2(max(size, 1) / SLICE_BYTES))))
    number = number_words(texts, size)
    types = pa.schema([("slice", pa.int32()), ("level", pa.int32()), ("data", pa.binary()), ("totals", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                words = [np.concatenate(column) for column in zip(*held, strict=True)]
                held.clear()
                yield pa.RecordBatch.from_pylist(list(_messages(words, [np.ones(len(words[0]), np.uint64)], bits)), types)

        for batch in by_bytes(batches, "text"):
            offsets, sequence = token_sequences(batch.column("text"), order, number)
            last = np.ones(len(sequence), bool)
            for k in range(order - 1):
                last[offsets[:-1] + k] = False
            last = np.flatnonzero(last)
            held.append([sequence[last - k] for k in reversed(range(order))])
            if sum(len(part[0]) for part in held) >= FLUSH_NGRAMS:
                yield from flush()
        yield from flush()

    def merge(table: pa.Table) -> pa.Table:
        """One slice of a level: stored, and handed on to the level below."""
        known = table.filter(pc.is_null(table["data"])).select(types.names)
        table = table.filter(pc.is_valid(table["data"]))
        if not table.num_rows:
            return known
        own, level = table["slice"][0].as_py(), table["level"][0].as_py()
        longest = level == order
        widths = [WORD_BYTES] * level + [COUNT_BYTES] * (1 if longest else 6)
        parts = [_unpack(data.as_py(), widths) for data in table["data"]]
        for part in parts if level else ():
            part[0] = np.cumsum(part[0], dtype=np.uint64)
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        del parts
        keys, words, fields = _merged(columns[:level], columns[level:])
        if longest:
            fields = [fields[0], fields[0], *[np.zeros(len(keys), np.uint64)] * 4]
        _write_slice(f"{path}/{level}/{own}", keys, fields)
        counts = fields[COUNT]
        totals = [int((counts == k).sum()) for k in range(1, 5)] if level else [int(f[0]) for f in fields]
        rows = [{"slice": own, "level": level, "data": None, "totals": totals}]
        if level:
            seen = counts > 0
            words, counts, occurrences = [word[seen] for word in words], counts[seen], fields[OCCURRENCES][seen]
            one, none = np.ones(len(counts), np.uint64), np.zeros(len(counts), np.uint64)
            followers = [counts, *((test).astype(np.uint64) for test in (counts == 1, counts == 2, counts > 2))]
            both = [[one, none], [occurrences, none], *([none, f] for f in followers)]
            below = [np.concatenate(pair) for pair in zip(words[1:], words[:-1], strict=True)]
            rows += _messages(below, [np.concatenate(pair) for pair in both], bits)
        return pa.concat_tables([known, pa.Table.from_pylist(rows, types)])

    counted = texts.mapInArrow(count, PARTS)
    for _ in range(order + 1):
        counted = counted.groupBy("slice").applyInArrow(merge, PARTS)
    totals = counted.groupBy("level").agg(F.array(*(F.sum(F.get("totals", F.lit(k))) for k in range(6))).alias("totals"))
    found = {row["level"]: row["totals"] for row in totals.collect()}  # one row a level
    by_length = tuple(discounts(*found.get(n, [0] * 6)[:4]) for n in range(1, order + 1))
    return LanguageModel(path, order, number, bits, by_length, tuple(found.get(0, [0] * 6)))


class _Lookup:
    """Finds n-grams in the stored slices; ``keep`` of them stay open."""

    def __init__(self, model: LanguageModel, keep: int = 4096):
        self._model, self._keep = model, keep
        self._open: OrderedDict[tuple[int, int], _Slice] = OrderedDict()

    def __call__(self, level: int, keys: np.ndarray) -> np.ndarray:
        """What the level knows of each of the ascending ``keys``."""
        own = _slices(keys, self._model.slice_bits).astype(np.int64)
        edges = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True]))) if len(own) else []
        found = np.zeros((len(keys), 6), np.uint64)
        for begin, end in zip(edges, edges[1:], strict=False):
            name = (level, int(own[begin]))
            if name not in self._open:
                self._open[name] = _Slice(f"{self._model.path}/{level}/{name[1]}")
                if len(self._open) > self._keep:
                    self._open.popitem(last=False)
            self._open.move_to_end(name)
            found[begin:end] = self._open[name].find(keys[begin:end])
        return found


def _probabilities(model: LanguageModel, find: _Lookup, sequence: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the token at each place in ``last`` after its context, and its occurrences in training."""
    occurrences = np.zeros(len(last), np.uint64)
    contexts, context = np.array([model.empty], np.uint64), np.zeros(len(last), np.int64)
    chance = np.full(len(last), 1 / (model.vocabulary + 1))
    ends = np.zeros(len(sequence), bool)  # where n-grams end that are looked up: at a token, or as its context one place before
    ends[last] = ends[last - 1] = True
    row, ends = np.cumsum(ends) - 1, np.flatnonzero(ends)
    stored_bits = ~(np.uint64((1 << (20 - model.slice_bits)) - 1) << KEY_BITS)  # without the others, ascending keys follow the order of the files
    for level in range(1, model.order + 1):
        at = ends if level < model.order else last
        keys = placed_keys([sequence[at - k] for k in reversed(range(level))], len(at)) & stored_bits
        keys, place = np.unique(keys, return_inverse=True)
        found = find(level, keys)  # all that follows from an n-gram alone is worked out once for its many places
        own = place[row[last]] if level < model.order else place
        if level == 1:
            occurrences = found[:, OCCURRENCES][own]
        discount = np.array(model.discounts[level - 1])
        kept = found[:, COUNT].astype(float) - discount[np.minimum(found[:, COUNT], np.uint64(3)).astype(np.int64)]
        total, freed = contexts[:, SUM].astype(float)[context], (contexts[:, ONES:] @ discount[1:])[context]
        chance = np.where(total > 0, (kept[own] + freed * chance) / np.maximum(total, 1), chance)
        if level < model.order:
            contexts, context = found, place[row[last - 1]]
    return chance, occurrences


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """log10 probability of every whole text, by the model and by smoothed single words.

    Returns for each row ``doc_id``, ``n_tokens`` (words and one end mark),
    ``n_known`` (those that occur in training), ``base_score`` (add-one
    smoothed word frequencies) and ``score``.  Perplexity is
    ``10 ** (-score / n_tokens)``.  NULL and empty texts are scored by their
    end mark; repeated rows are scored each; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _Lookup(model)
        for batch in by_bytes(batches, "text", 4_000_000):
            offsets, sequence = token_sequences(batch.column("text"), model.order, model.number)
            last = np.ones(len(sequence), bool)
            for k in range(model.order - 1):
                last[offsets[:-1] + k] = False
            chance, occurrences = _probabilities(model, find, sequence, np.flatnonzero(last))
            ends = offsets - np.arange(len(offsets)) * (model.order - 1)
            base = (occurrences + 1.0) / (model.train_tokens + model.vocabulary + 1)
            sums = [per_text(ends, occurrences > 0), *(np.add.reduceat(np.log10(p), ends[:-1]) for p in (base, chance))]
            arrays = [batch.column("doc_id"), pa.array(np.diff(ends)), *(pa.array(column) for column in sums)]
            yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in SCORES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(score, SCORES)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; the rest is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train_model(docs.where(~held_out), scratch_path(spark, "language-model"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
