"""Previous, next and latest earlier values along an ordered key without per-key windows.

``Window.partitionBy(key)`` sends every row of a key to one task, so one key
holding a third of all rows would hold a third of the data in one task.  The
functions here instead range-partition the rows on ``(key, order)``: a hot key
then spans several consecutive partitions.  Neighbours inside a partition
come from a window over ``(partition, key)``; for the first (or last) row of
a key in a partition the neighbour is the edge row of the adjacent non-empty
partition, taken from a small table of per-partition edges (two rows per
partition) that is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.session import ensure_checkpoint_dir


def _ranged(df: DataFrame, key: str, order: list[str], partitions: int | None) -> DataFrame:
    """Range-partition once and checkpoint: the partitioner samples its bounds
    each time it runs, so both consumers (rows and partition edges) must read
    the same materialised partitions."""
    ensure_checkpoint_dir(df.sparkSession)
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, key, *order).withColumn("_p", F.spark_partition_id()).checkpoint()


def _edge_struct(key: str, order: list[str], values: list[str]) -> Column:
    return F.struct(F.col(key).alias("k"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])


def with_neighbours(
    df: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
    partitions: int | None = None,
) -> DataFrame:
    """Add, for every value column ``v``, ``prev_v`` and ``next_v``: the value
    on the previous and next row of the same ``key`` in ``order`` (NULL at
    the ends), plus ``has_prev`` and ``has_next``.  Rows are unique in
    ``(key, *order)``.  ``partitions`` defaults to the session's shuffle
    partition count."""
    ranged = _ranged(df, key, order, partitions)
    local = Window.partitionBy("_p", key).orderBy(*order)
    marked = ranged.select(
        "*",
        *[F.lag(v).over(local).alias(f"_lp_{v}") for v in values],
        *[F.lead(v).over(local).alias(f"_ln_{v}") for v in values],
        (F.row_number().over(local) == 1).alias("_first_here"),
        (F.row_number().over(local.orderBy(*[F.desc(c) for c in order])) == 1).alias("_last_here"),
    )
    edge = _edge_struct(key, order, values)
    edges = ranged.groupBy("_p").agg(F.min(edge).alias("_head"), F.max(edge).alias("_tail"))
    # Nearest non-empty partitions on either side (edges has no empty ones).
    across = Window.orderBy("_p")
    edges = edges.select(
        "_p",
        F.lag("_tail").over(across).alias("_before"),
        F.lead("_head").over(across).alias("_after"),
    )
    joined = marked.join(F.broadcast(edges), "_p", "left")
    before_same = F.col("_first_here") & (F.col("_before.k") == F.col(key))
    after_same = F.col("_last_here") & (F.col("_after.k") == F.col(key))
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_first_here"), F.when(before_same, F.col(f"_before.{v}"))).otherwise(F.col(f"_lp_{v}")).alias(
                f"{prefix_prev}{v}"
            )
            for v in values
        ],
        *[
            F.when(F.col("_last_here"), F.when(after_same, F.col(f"_after.{v}"))).otherwise(F.col(f"_ln_{v}")).alias(
                f"{prefix_next}{v}"
            )
            for v in values
        ],
        (~F.col("_first_here") | F.coalesce(before_same, F.lit(False))).alias("has_prev"),
        (~F.col("_last_here") | F.coalesce(after_same, F.lit(False))).alias("has_next"),
    )
    return out


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], time: str, partitions: int | None = None) -> DataFrame:
    """Every row of ``left`` with ``found``: the latest row of ``right`` with equal
    ``keys`` (NULL equals NULL) and a strictly earlier ``time``, else NULL.

    ``found`` is a struct of ``time`` and the other columns of ``right``.  Both
    sides are sorted together by key and time, over ranges, so that a key with
    very many rows spans several tasks.  The last value is carried along inside
    a range; what a range inherits from those before it comes from one row per
    range.  Rows of ``right`` are unique in ``keys`` and ``time``.
    """
    key = F.struct(*keys).alias("_key")
    values = F.struct(time, *(c for c in right.columns if c not in (*keys, time)))
    row = F.struct(*left.columns)
    # At one time, left rows come first: they do not see right rows of that time.
    sides = left.select(key, F.col(time).alias("_time"), F.lit(0).alias("_side"), F.xxhash64(row).alias("_spread"), row.alias("_row"))
    known = right.select(key, F.col(time).alias("_time"), F.lit(1).alias("_side"), F.lit(0).cast("long").alias("_spread"), values.alias("_found"))
    ranged = _ranged(sides.unionByName(known, allowMissingColumns=True), "_key", ["_time", "_side", "_spread"], partitions)

    ends = ranged.where("_side = 1").groupBy("_p").agg(F.max(F.struct("_key", "_time", "_found")).alias("end"))
    ends = ranged.select("_p").distinct().join(ends, "_p", "left")
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    inherited = ends.select("_p", F.max("end").over(before).alias("_before"))
    so_far = Window.partitionBy("_p", "_key").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = ranged.withColumn("_last", F.last("_found", ignorenulls=True).over(so_far)).where("_side = 0")
    joined = carried.join(F.broadcast(inherited), "_p")
    same_key = F.col("_before").isNotNull() & F.col("_before._key").eqNullSafe(F.col("_key"))
    return joined.select("_row.*", F.coalesce("_last", F.when(same_key, F.col("_before._found"))).alias("found"))


def nearest_values(df: DataFrame, key: str, order: list[str], columns: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with every NULL in ``columns`` filled from the nearest earlier row
    of the same ``key`` that has a value, else from the nearest later one.

    Works over ranges like ``as_of_join``: what a range needs from others is one
    row per range and side.  Rows with equal ``order`` are copies.
    """
    ranged = _ranged(df, key, order, partitions)
    held = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(key).alias("k"), *order, F.col(c).alias("value"))) for c in columns}
    edges = ranged.groupBy("_p").agg(*(F.max(h).alias(f"_max_{c}") for c, h in held.items()), *(F.min(h).alias(f"_min_{c}") for c, h in held.items()))
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("_p").rowsBetween(1, Window.unboundedFollowing)
    edges = edges.select(
        "_p", *(F.max(f"_max_{c}").over(earlier).alias(f"_before_{c}") for c in columns), *(F.min(f"_min_{c}").over(later).alias(f"_after_{c}") for c in columns)
    )
    forward = Window.partitionBy("_p", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("_p", key).orderBy(*(F.desc(c) for c in order)).rowsBetween(Window.unboundedPreceding, 0)
    seen = ranged.select("*", *(F.last(c, ignorenulls=True).over(w).alias(f"_{name}_{c}") for name, w in (("prev", forward), ("next", backward)) for c in columns))

    def across(edge: str) -> Column:
        return F.when(F.col(f"{edge}.k") == F.col(key), F.col(f"{edge}.value"))

    filled = {c: F.coalesce(f"_prev_{c}", across(f"_before_{c}"), f"_next_{c}", across(f"_after_{c}")) for c in columns}
    return seen.join(F.broadcast(edges), "_p").select(*((filled[c].alias(c) if c in filled else F.col(c)) for c in df.columns))
