"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  Those of one group (a language, say) form a tree in their
order; up to FAN_OUT consecutive nodes are digested into their parent until
one is left.  The groups' roots form the last tree in the same way.

The trees are built by time-forward processing.  Nodes are labelled in the
order in which a sweep over the leaves completes them, and a priority queue
ordered by label delivers each digest to its parent when the sweep gets there.
A second sweep in reversed order delivers to each node the proof of its parent,
which it passes on with the siblings' digests, down to the leaves.

The queue is external: Spark's sort brings leaves, nodes and messages of a
whole tree into label order across tasks, and what a task keeps in memory are
the messages under way inside a stretch of FAN_OUT**LEVELS leaves.  A tree of
any size therefore spreads over all executors, and each pass climbs LEVELS levels.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.session import stored

FAN_OUT, LEVELS = 8, 4
BLOCK = FAN_OUT**LEVELS
STEPS = "array<struct<before: string, after: string>>"
NODES = "tree string, size long, block long, place long, level int, head boolean, digest string, children array<string>"
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest_of(*columns: str | Column) -> Column:
    """Digest of a row's values: each as ``-`` if NULL, else its length in bytes, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def root_from(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _parent_digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _height(size: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while size > 1:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def _sweep_up(leaves: Iterator[tuple[str, int, int, str]]) -> Iterator[tuple]:
    """Nodes of successive blocks, from leaves (tree, size, place, digest) in order.

    The queue holds (last place below the parent, parent's level, sender's
    place, sender's digest): a parent's label and a message for it.
    """
    queue: list[tuple[int, int, int, str]] = []
    tree, size, block = "", 0, -1

    def settle(place: float) -> Iterator[tuple]:
        while queue and queue[0][0] < place:
            last, level = queue[0][:2]
            children = []
            while queue and queue[0][:2] == (last, level):
                children.append(heapq.heappop(queue)[3])
            own = last // FAN_OUT**level
            yield from send(own, level, _parent_digest(children), children)

    def send(place: int, level: int, digest: str, children: list[str]) -> Iterator[tuple]:
        head = level == min(LEVELS, _height(size))
        if level or head:
            yield tree, size, block, place, level, head, digest, children
        if not head:
            width = FAN_OUT ** (level + 1)
            last = (place // FAN_OUT + 1) * width - 1
            heapq.heappush(queue, (last, level + 1, place, digest))

    for next_tree, next_size, place, digest in leaves:
        if (next_tree, place // BLOCK) != (tree, block):
            yield from settle(float("inf"))
            tree, size, block = next_tree, next_size, place // BLOCK
        yield from settle(place)
        yield from send(place, 0, digest, [])
    yield from settle(float("inf"))


def _tree_nodes(leaves: DataFrame) -> DataFrame:
    """Inner nodes of every block of ``leaves`` (``tree``, ``size``, ``place``, ``digest``); a lone leaf is its own head."""
    names = [field.split()[0] for field in NODES.split(", ")]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        nodes: list[tuple] = []
        for node in _sweep_up(rows):
            nodes.append(node)
            if len(nodes) == BLOCK:
                yield _batch(nodes)
                nodes = []
        if nodes:
            yield _batch(nodes)

    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.list_(pa.string())]

    def _batch(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes, strict=True), types, strict=True)], names)

    block = F.expr(f"place DIV {BLOCK}").alias("block")
    dealt = leaves.select("tree", "size", "place", "digest", block).repartition("tree", "block").sortWithinPartitions("tree", "place")
    return dealt.drop("block").mapInArrow(sweep, NODES)


def _leaf_proofs(leaves: DataFrame, nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``row``, ``proof``, ``subroot`` and ``root`` of every leaf.

    ``above`` has the same for the head of each block, which its ``row`` names
    by ``tree`` and ``block``.
    """
    row_type = leaves.schema["row"].dataType

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, int, list]] = []  # (-last place below, -level, place, proof)
        subroot = root = None
        for batch in batches:
            proofs, subroots, roots, leaf = [], [], [], []
            columns = [batch.column(name).to_pylist() for name in ("place", "level", "children", "above")]
            for place, level, children, message in zip(*columns, strict=True):
                if message is not None:
                    subroot, root = message["subroot"], message["root"]
                    proof = message["proof"]
                else:
                    proof = heapq.heappop(waiting)[3]
                leaf.append(children is None)
                if children is None:
                    proofs.append(proof)
                    subroots.append(subroot)
                    roots.append(root)
                elif not level:  # a lone leaf: what reaches its head is for itself
                    heapq.heappush(waiting, (-place, 0, place, proof))
                for k, _ in enumerate(children or ()):
                    step = {"before": "".join(children[:k]), "after": "".join(children[k + 1 :])}
                    own, width = place * FAN_OUT + k, FAN_OUT ** (level - 1)
                    heapq.heappush(waiting, (1 - (own + 1) * width, 1 - level, own, [step, *proof]))
            kept = batch.column("row").filter(pa.array(leaf, pa.bool_()))
            arrays = [kept, pa.array(proofs, _STEPS), pa.array(subroots, pa.string()), pa.array(roots, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "proof", "subroot", "root"])

    message = F.struct("proof", "subroot", "root")
    arriving = above.select("row.tree", "row.block", F.lit(True).alias("head"), message.alias("above"))
    last = (F.col("place") + 1) * F.pow(F.lit(FAN_OUT), F.col("level")).cast("long") - 1
    inner = nodes.join(arriving, ["tree", "block", "head"], "left").select(
        "tree", "block", "place", "level", last.alias("last"), "children", "above", F.lit(None).cast(row_type).alias("row")
    )
    outer = leaves.select(
        "tree", F.expr(f"place DIV {BLOCK}").alias("block"), "place", F.lit(0).alias("level"), F.col("place").alias("last"),
        F.lit(None).cast("array<string>").alias("children"), F.lit(None).cast(inner.schema["above"].dataType).alias("above"), "row",
    )
    falling = ["tree", "block", F.desc("last"), F.desc("level"), F.col("children").isNull()]
    dealt = inner.union(outer).repartition("tree", "block").sortWithinPartitions(*falling)
    schema = f"row {row_type.simpleString()}, proof {STEPS}, subroot string, root string"
    return dealt.select("place", "level", "children", "above", "row").mapInArrow(sweep, schema)


def _prove(leaves: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Proofs of ``leaves`` up to their tree's root, where ``finish`` takes over."""
    if (leaves.agg(F.max("size")).first()[0] or 1) == 1:
        return finish(leaves)
    nodes = stored(_tree_nodes(leaves), "merkle-nodes")
    size = F.ceil(F.col("size") / BLOCK).cast("long")
    heads = nodes.where("head").select("tree", size.alias("size"), F.col("block").alias("place"), "digest", F.struct("tree", "block").alias("row"))
    return _leaf_proofs(leaves, nodes, _prove(heads, finish))


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` in the order of their ``tree`` and its ``size``.

    Rows are sorted by ranges, so a large tree spans many tasks; running totals
    are taken over one row per tree and task.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumn("at", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("at", 33).alias("part")
    parts = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    joined = placed.withColumn("part", part).join(parts, ["tree", "part"])
    return joined.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def merkle_manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` (of the row's group) and ``root`` (of all rows).

    ``leaf`` names the column of leaf digests (see ``digest_of``).  Groups are
    ordered by the column ``group`` as text, rows of a group by the column
    ``order``, NULL first in both; ties go by digest, so repeated rows have
    interchangeable places.  An empty table has no rows and no root.
    ``root_from`` recomputes the root from a leaf and its proof.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(F.struct(*rows.columns).alias("row"), tree.alias("tree"), F.col(leaf).alias("digest")), "merkle-digests")
    numbered = _numbered(leaves, [F.col(f"row.{order}").asc_nulls_first(), F.col("digest")])

    def finish_all(top: DataFrame) -> DataFrame:
        return top.select("row", F.array().cast(STEPS).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))

    def finish_group(tops: DataFrame) -> DataFrame:
        subroots = tops.select(F.struct("row", "digest").alias("row"), F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
        proved = _prove(_numbered(subroots, [F.col("name")]), finish_all)
        return proved.select("row.row", "proof", F.col("row.digest").alias("subroot"), "root")

    return _prove(numbered, finish_group).select("row.*", "proof", "subroot", "root")
