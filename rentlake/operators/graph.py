"""Connected components of large graphs by alternating star contraction.

Each round links every node to the least node it can see (once looking at
larger neighbours, once at smaller ones), which halves the length of chains:
the number of rounds grows with the logarithm of a chain's length, not with
the length itself.  All steps are grouped minima, which Spark pre-aggregates
per task, and equi-joins, whose hot keys adaptive execution can split.  Before
each round, every task joins up the edges it reads; edges that fit one task
need no round at all.  Every round is written to the session's shared folder,
so lineage stays short.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.session import stored

log = logging.getLogger(__name__)

JOINED_EDGES = 500_000  # that a task joins up at once


def _least_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to ``n`` - 1 the least one that the edges reach from it."""
    least = np.arange(n)
    while (least[a] != least[b]).any():
        one, two = least[a], least[b]
        np.minimum.at(least, np.maximum(one, two), np.minimum(one, two))
        while (least[least] != least).any():
            least = least[least]
    return least


def _joined_up(edges: DataFrame) -> DataFrame:
    """Fewer edges (``a`` > ``b``) with the same components: of those a task reads together, each node's link to the least one."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if not held or batch is not None and sum(map(len, held)) < JOINED_EDGES:
                continue
            table = pa.Table.from_batches(held)
            held.clear()
            nodes = pc.unique(pa.chunked_array([*table["a"].chunks, *table["b"].chunks], table["a"].type))
            nodes = nodes.take(pc.sort_indices(nodes))
            least = _least_reachable(*(pc.index_in(table[end], nodes).to_numpy() for end in ("a", "b")), len(nodes))
            linked = np.flatnonzero(least != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(least[linked]))], ["a", "b"])

    return edges.select("a", "b").mapInArrow(link, edges.select("a", "b").schema)


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step on edges (``a`` > ``b``)."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    roots = large.groupBy("a").agg(F.min("b").alias("m"))
    below = large.join(roots, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.union(roots.select("a", F.col("m").alias("b"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every linked node has one link and is itself the root of none."""
    ends = edges.selectExpr("a AS id", "1 AS up", "0 AS down").union(edges.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 OR (up = 1 AND down = 1)").limit(1).count() == 0


def edge_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a``, ``b``, either order).

    Returns ``id``, ``component`` (the least node reachable) for every node
    that is not itself the least of its component.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    ordered, rounds = stored(ordered, "components"), 0
    while (n := ordered.count()) >= JOINED_EDGES:
        ordered = stored(_joined_up(ordered.coalesce(1 + n // JOINED_EDGES)).distinct(), "components")
        if _settled(ordered):
            break
        ordered, rounds = stored(_contract(ordered), "components"), rounds + 1
    else:
        ordered = stored(_joined_up(ordered.coalesce(1)), "components")
    log.info("components settled after %d rounds", rounds)
    return ordered.select(F.col("a").alias("id"), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    Nodes (advert ids, suburb spellings ...) are linked when they share a key
    (a URL, a long description, a spelling variant).  ``nodes`` has column
    ``id``; ``links`` has ``id`` and ``key`` (one row per node and key it
    carries).  Each node is linked to the least node of its keys, so no pairs
    are formed.  Returns ``id``, ``component``.
    """
    links = stored(links.select("id", "key").distinct(), "links")
    least = links.groupBy("key").agg(F.min("id").alias("least"))
    edges = links.join(least, "key").select(F.col("id").alias("a"), F.col("least").alias("b"))
    return nodes.select("id").distinct().join(edge_components(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size``: nodes sharing the component (joined back, so a
    huge component never gathers its nodes in one task)."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")
