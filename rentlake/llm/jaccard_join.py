"""Near-duplicate documents: a grouped prefix join on word-shingle sets.

Two sets of Jaccard similarity t share at least one of their rarest shingles:
with shingles in one global order, a set of n only has to show its first
n - ceil(t n) + 1, its prefix.  The join runs in these steps:

1. Shingle frequencies over all documents are counted in a fixed number of
   hash cells; they define the order, rare first.  Cells that mix several
   shingles only cost speed, never a link.
2. Documents with the same set are one member; members with the same prefix
   and size are one group, and only groups are posted under their prefix.
3. Groups that meet under a shingle are filtered by size and expanded into
   their members.  Each member carries a parity bitmap of its set; two bitmaps
   differ in at most as many bits as the sets differ in shingles, which rules
   out dissimilar pairs without the texts.
4. What remains is verified on the texts, nearest candidates first.  Members
   already linked are not compared again, so a group of n near copies costs
   about n verifications instead of n squared.  The first two rounds search one
   block of each member, so that near copies are linked before the many blocks
   they share are searched.  Rounds over all blocks repeat, each with 32
   times as many candidates a member, until none is left unverified.

Blocks of over BLOCK members are cut into chunks that meet pairwise in
separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.words import distinct_per_text, hash_words, mix, split_words, window_hashes
from rentlake.operators.graph import edge_components
from rentlake.session import stored

CELL_BITS, CELL_ROWS = 21, 64
BLOCK = 2048
PAIRS = 500_000  # candidate pairs a task holds at once
FIRST_CANDIDATES = 8  # of each member, in the single blocks that are searched first
FILTER_BITS = 1 << 23
FREQUENT = 1_000_000
SETS = "row long, doc_id long, n int, set_high long, set_low long, prefix array<long>, bits binary"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and sorted distinct shingle hashes of each text, A-Z lower-cased."""
    offsets, found = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    return distinct_per_text(*window_hashes(offsets, hash_words(found), words))


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Occurrences of all shingles of all texts, in 2**CELL_BITS hash cells."""
    width = (1 << CELL_BITS) // CELL_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in by_bytes(batches, "text"):
            offsets, found = split_words(pc.ascii_lower(batch.column("text")))
            _, hashes = window_hashes(offsets, hash_words(found), words)
            cells += np.bincount((hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
        if cells.any():
            counts = [zstandard.compress(row.tobytes()) for row in cells.reshape(CELL_ROWS, width)]
            salt = pa.array(np.full(CELL_ROWS, TaskContext.get().partitionId() % 64), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(range(CELL_ROWS), pa.int32()), salt, pa.array(counts)], ["cell", "salt", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zstandard.decompress(counts.as_py()), np.int64) for counts in table["counts"])
        return pa.table({"cell": table["cell"][:1], "salt": table["salt"][:1], "counts": [zstandard.compress(total.tobytes())]})

    schema = "cell int, salt int, counts binary"
    partial = docs.select("text").mapInArrow(count, schema).groupBy("cell", "salt").applyInArrow(add, schema)
    rows = partial.groupBy("cell").applyInArrow(add, schema).collect()  # CELL_ROWS rows of fixed size
    cells = np.zeros((CELL_ROWS, width), np.int64)
    for row in rows:
        cells[row["cell"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
    return np.minimum(cells.ravel(), np.iinfo(np.uint32).max).astype(np.uint32)


def _parity_bits(shingles: np.ndarray) -> bytes:
    """Bit k is set when an odd number of shingles falls on it; one to two bits a shingle."""
    width = 1 << max(8, len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def document_sets(docs: DataFrame, frequencies: np.ndarray, words: int, percent: int) -> DataFrame:
    """Size, set identity, prefix and parity bitmap of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in by_bytes(batches, "text"):
            offsets, shingles = shingle_sets(batch.column("text"), words)
            sizes = np.diff(offsets)
            order = frequencies[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
            high, low = np.zeros((2, len(sizes)), np.uint64)
            if len(shingles):
                full = offsets[:-1][sizes > 0]
                high[sizes > 0] = np.add.reduceat(mix(shingles), full)
                low[sizes > 0] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), full)
            prefixes, bits = [], []
            for begin, end in zip(offsets, offsets[1:], strict=False):
                own, n = shingles[begin:end], end - begin
                rare = np.argsort(order[begin:end], kind="stable")[: n - -(-percent * n // 100) + 1 if n else 0]
                prefixes.append(own[rare].view(np.int64))
                bits.append(_parity_bits(own) if n else b"")
            ends = np.concatenate(([0], np.cumsum([len(prefix) for prefix in prefixes])))
            arrays = [
                pa.array(np.arange(row, row + len(sizes))), batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes))), pa.array(bits, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "n", "set_high", "set_low", "prefix", "bits"])
            row += len(sizes)

    return docs.mapInArrow(describe, SETS)


def postings(leaders: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """(``token``, ``grp``) of the prefix shingles under which groups of fitting sizes meet, or several members of one group.

    ``leaders`` has ``grp``, ``n``, ``members`` and ``prefix`` of one document
    a group.  Postings of a shingle pass one task as a sorted stream, except
    that frequent shingles, which certainly repeat, are spread and kept
    unseen.
    """
    frequent = max(FREQUENT, 4 * int(frequencies.mean()))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            token, lengths = lists.flatten(), np.diff(lists.offsets.to_numpy())
            grp = np.repeat(batch.column("grp").to_numpy(), lengths)
            first = np.zeros(len(token), bool)
            first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
            inside = first & (np.repeat(batch.column("members").to_numpy(), lengths) > 1)
            cell = (token.to_numpy().view(np.uint64) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
            salt = np.where(frequencies[cell] > frequent, 1 + grp % 1024, 0)
            n = np.repeat(batch.column("n").to_numpy(), lengths)
            arrays = [token, pa.array(grp), pa.array(n), pa.array(inside), pa.array(salt, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, ["token", "grp", "n", "inside", "salt"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.RecordBatch | None = None  # the final row waits for its successor
        waits = False  # whether that row already met its predecessor
        for batch in chain(batches, [None]):
            rows = [part for part in (last, batch) if part is not None]
            if not rows:
                return
            table = pa.Table.from_batches(rows).combine_chunks()
            done = table.num_rows - (batch is not None)
            token, n = table["token"].to_numpy(), table["n"].to_numpy().astype(np.int64)
            fits = (token[1:] == token[:-1]) & (100 * n[:-1] >= percent * n[1:])
            meets = np.append(fits, False) | np.insert(fits, 0, waits)
            kept = meets | table["inside"].to_numpy() | (table["salt"].to_numpy() > 0)
            waits = bool(meets[-1])
            last = table.slice(done).to_batches()[0] if batch is not None else None
            yield from table.slice(0, done).filter(pa.array(kept[:done])).select(["token", "grp"]).to_batches()

    schema = "token long, grp long, n int, inside boolean, salt int"
    posted = leaders.select("grp", "n", "members", "prefix").mapInArrow(post, schema)
    return posted.repartition("token", "salt").sortWithinPartitions("token", "n").mapInArrow(keep, "token long, grp long")


def _near(n: np.ndarray, bits: list[bytes], component: np.ndarray, percent: int, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """For each member of a block its nearest candidates in other components, how far apart they are, and whether it has more."""
    order = np.argsort(n, kind="stable")
    n, component, bits = n[order].astype(np.int64), component[order], [bits[k] for k in order]
    widths = np.array([len(b) for b in bits])
    folded: dict[int, np.ndarray] = {}
    for width in np.unique(widths):  # at this width: its own bitmaps and the next wider ones folded
        rows = np.zeros((len(bits), width // 8), np.uint64)
        for k in np.flatnonzero((widths == width) | (widths == 2 * width)):
            row = np.frombuffer(bits[k], np.uint64)
            rows[k] = row if len(row) == width // 8 else row[: width // 8] ^ row[width // 8 :]
        folded[width] = rows
    for k in range(len(bits)):
        begin = np.searchsorted(n, -(-percent * n[k] // 100))
        others = np.arange(begin, np.searchsorted(n, 100 * n[k] // percent, "right"))
        others = others[component[others] != component[k]]
        if not len(others):
            continue
        split = np.searchsorted(widths[others], widths[k])  # widths rise with n; narrower bitmaps come first
        apart = np.concatenate([
            np.bitwise_count(folded[width][part] ^ folded[width][k]).sum(1)
            for width, part in ((widths[k] // 2, others[:split]), (widths[k], others[split:])) if len(part)
        ])
        close = apart * (100 + percent) <= (100 - percent) * (n[others] + n[k])
        nearest = np.argsort(apart[close], kind="stable")
        if len(nearest):
            yield int(order[k]), order[others[close][nearest[:most]]], apart[close][nearest[:most]], len(nearest) > most


def _few_between(pairs: np.ndarray, apart: np.ndarray, component: np.ndarray, most: int) -> tuple[np.ndarray, bool]:
    """The nearest ``most`` different ``pairs`` (two rows of places in ``component``) between the same two components, and whether there are more."""
    pairs = np.sort(pairs, axis=0)
    _, first = np.unique(pairs[0] * len(component) + pairs[1], return_index=True)
    pairs = pairs[:, first]
    low, high = np.sort(component[pairs], axis=0)
    order = np.lexsort((apart[first], high, low))
    low, high = low[order], high[order]
    begin = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (high[1:] != high[:-1]))))
    rank = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
    return pairs[:, order[rank < most]], bool(rank.max() >= most)


def open_blocks(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks`` (``token``, ``doc_id``, ``component``) whose block spans several components, with its ``size``.

    Similar documents share many shingles and so meet in many blocks.  Of blocks
    with the same members, told by sums of their hashes, one is enough.
    """
    member = F.xxhash64("doc_id")
    sizes = blocks.groupBy("token").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.sum(F.shiftrightunsigned(member, 32)).alias("upper"), F.sum(member.bitwiseAND(F.lit(0xFFFFFFFF))).alias("lower"),
    )
    different = sizes.where("low != high").groupBy("size", "upper", "lower").agg(F.min("token").alias("token"))
    return blocks.join(different.select("token", "size"), "token")


def candidate_pairs(blocks: DataFrame, members: DataFrame, percent: int, most: int) -> DataFrame:
    """Nearest unlinked candidates of each block's members.

    ``blocks`` comes from ``open_blocks``.  One link joins two components, so a
    block names only the nearest ``most`` ** 2 pairs between the same two.
    Returns ``a``, ``b`` for a candidate pair and a row with the ``token`` of
    each block that has more candidates.
    """

    def pair_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
        """The different pairs found so far, which are then forgotten."""
        a, b = np.concatenate(pairs, axis=1)
        pairs.clear()
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        return pa.RecordBatch.from_arrays([pa.nulls(int(new.sum()), pa.int64()), pa.array(a[new]), pa.array(b[new])], ["token", "a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):  # a block may span batches; None closes the last one
            table = pa.Table.from_batches(rest if batch is None else [*rest, batch], schema=(batch or rest[0]).schema) if batch or rest else None
            if table is None or not table.num_rows:
                continue
            token, part = table["token"].to_numpy(), table["part"].to_numpy()
            edges = np.flatnonzero((token[1:] != token[:-1]) | (part[1:] != part[:-1])) + 1
            edges = [0, *edges.tolist(), *([table.num_rows] if batch is None else [])]
            rest = table.slice(edges[-1]).combine_chunks().to_batches()
            doc_id, component, n = (table[name].to_numpy() for name in ("doc_id", "component", "n"))
            bits = table["bits"].slice(0, edges[-1]).to_pylist()
            pairs: list[np.ndarray] = []
            open_tokens: list[int] = []
            held = 0
            for begin, end in zip(edges, edges[1:], strict=False):
                if end - begin == 1:
                    continue
                own, of, unfinished = doc_id[begin:end], component[begin:end], False
                found = _near(n[begin:end], bits[begin:end], of, percent, most)
                while some := list(islice(found, max(1, PAIRS // most))):
                    members, others, apart, more = zip(*some, strict=True)
                    places = np.stack((np.repeat(members, [len(o) for o in others]), np.concatenate(others)))
                    few, left = _few_between(places, np.concatenate(apart), of, most**2)
                    unfinished |= left or any(more)
                    pairs.append(np.sort(own[few], axis=0))
                    held += few.shape[1]
                    if held >= PAIRS:
                        yield pair_batch(pairs)
                        held = 0
                if unfinished:
                    open_tokens.append(token[begin])
            if pairs:
                yield pair_batch(pairs)
            if open_tokens:
                none = pa.nulls(len(open_tokens), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(open_tokens, pa.int64()), none, none], ["token", "a", "b"])

    chunks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.least(own, other) * F.col("chunks") + F.greatest(own, other)
    )
    dealt = (
        blocks.withColumn("chunks", chunks).select("token", "doc_id", "component", F.explode(meets).alias("part"))
        .join(members.select("doc_id", "n", "bits"), "doc_id")
        .repartition("token", "part").sortWithinPartitions("token", "part", "doc_id")  # so that equal blocks name equal pairs
    )
    return dealt.mapInArrow(search, "token long, a long, b long")


def likely_rows(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``key`` may be in ``ids``: a scan-side filter before a join.

    The ids are folded into FILTER_BITS bits, so what is broadcast has the
    same size for any number of ids.
    """

    def with_bit(rows: DataFrame) -> DataFrame:
        bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
        return rows.withColumns({"_bucket": F.shiftright(bit, 15), "_bit": bit.bitwiseAND(F.lit(32767))})

    filled = with_bit(ids).groupBy("_bucket").agg(F.call_function("bitmap_construct_agg", F.col("_bit")).alias("_bits"))
    found = F.expr("shiftright(cast(conv(hex(substring(_bits, cast(_bit DIV 8 AS int) + 1, 1)), 16, 10) AS int), cast(_bit % 8 AS int)) & 1")
    return with_bit(docs).join(F.broadcast(filled), "_bucket").where(found == 1).select(*docs.columns)


def verified_links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough, by their whole sets."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(by_bytes(batches, "text_a"), "text_b"):
            a, sets_a = shingle_sets(batch.column("text_a"), words)
            b, sets_b = shingle_sets(batch.column("text_b"), words)
            similar = []
            for k in range(batch.num_rows):
                one, two = sets_a[a[k] : a[k + 1]], sets_b[b[k] : b[k + 1]]
                both = len(np.intersect1d(one, two, assume_unique=True))
                similar.append(both > 0 and 100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    texts = likely_rows(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns for each row ``doc_id``, ``n_shingles`` (distinct shingles of
    ``words`` words; a shorter text is one shingle) and ``component_id``, the
    least ``doc_id`` reachable over links.  NULL and empty texts have no
    shingles and stand alone; rows without a ``doc_id`` link to nothing.
    Repeated rows share their component.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    frequencies = shingle_frequencies(texts, words)
    sets = stored(document_sets(texts, frequencies, words, percent), "shingle-sets")

    same, first = ["set_high", "set_low", "n"], F.min(F.struct("doc_id", "row")).alias("first")
    keyed = sets.where("n > 0 AND doc_id IS NOT NULL").select("row", "doc_id", *same, F.xxhash64("prefix").alias("prefix_key"))
    distinct = stored(keyed.groupBy(*same, "prefix_key").agg(first).select(*same, "prefix_key", "first.*"), "distinct-sets")
    groups = distinct.groupBy("prefix_key", "n").agg(first, F.count(F.lit(1)).alias("members"))
    groups = stored(groups.select("prefix_key", "n", "first.row", F.col("first.doc_id").alias("grp"), "members"), "groups")
    leaders = sets.select("row", "prefix").join(groups.select("row", "n", "grp", "members"), "row")
    posted = postings(leaders, frequencies, percent)
    expanded = distinct.join(groups.select("prefix_key", "n", "grp"), ["prefix_key", "n"]).select("grp", "doc_id")
    blocks = stored(posted.join(expanded, "grp").select("token", "doc_id"), "blocks")
    met = distinct.select("doc_id", "row").join(blocks.select("doc_id").distinct(), "doc_id")
    members = stored(likely_rows(sets.select("row", "n", "bits"), met, "row").join(met, "row").select("doc_id", "n", "bits"), "members")

    def labelled(rows: DataFrame) -> DataFrame:
        known = rows.select("token", "doc_id").join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        return known.select("token", "doc_id", F.coalesce("component", "doc_id").alias("component"))

    def candidates(opened: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
        """The candidate pairs, and the labels once the similar ones among them are linked."""
        found = stored(candidate_pairs(opened, members, percent, most), "candidates")
        similar = stored(verified_links(found.where("b IS NOT NULL").select("a", "b").distinct(), texts, words, percent), "links")
        return found, labels if similar.isEmpty() else edge_components(similar.union(labels))

    # Every member starts alone.  Labels are links to the least member, so each round adds its links to them.
    labels = stored(distinct.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("component")).where("false"), "labels")
    opened, most = stored(open_blocks(labelled(blocks)), "blocks"), 1
    # Near copies meet in most of their blocks.  One open block a member links nearly all of them, a second one most of the rest.
    for _ in range(2):
        one_each = opened.groupBy("doc_id").agg(F.min("token").alias("token"))
        _, labels = candidates(open_blocks(labelled(one_each)), FIRST_CANDIDATES)
        opened = stored(open_blocks(labelled(opened)), "blocks")
    while not opened.isEmpty():
        found, labels = candidates(opened, most)
        rest = opened.join(found.where("b IS NULL").select("token").distinct(), "token", "left_semi")
        opened, most = stored(open_blocks(labelled(rest)), "blocks"), most * 32

    named = distinct.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    named = named.select(*same, F.coalesce("component", "doc_id").alias("component"))
    return sets.join(named, same, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near-duplicates: the least ``doc_id`` of each group stays.

    Rows without a ``doc_id`` all stay; of rows that repeat an id one stays.
    """
    groups = near_duplicates(docs, words, percent)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id IS NULL")).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
