"""What a re-delivered file changed against its previous delivery.

Both deliveries are summarised by digests over ranges of advert ids, which add
up to a digest of the whole file: a tree of two levels.  Files with equal
digests are left at that; of the others, only ranges that differ are compared
advert by advert.  Digests are sums of line hashes, so the order of lines does
not matter and how often each is written does, and no range gathers in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.session import stored
from rentlake.sources.feed import LINE_KEYS

RANGES = 1024


def successive_deliveries(drops: DataFrame) -> DataFrame:
    """Each delivery of a file name but the first, with the one just before it."""
    order = Window.partitionBy("file_name").orderBy("delivered_at", "drop_id")
    return drops.select("drop_id", "file_name", F.lag("drop_id").over(order).alias("previous_drop_id")).where("previous_drop_id IS NOT NULL")


def _digest(*columns: Column) -> Column:
    """An order-free digest of a group's lines: their number and sums of two hashes.

    NULLs are hashed as such, not skipped as ``xxhash64`` alone would.
    """
    marked = [c for column in columns for c in (column, column.isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.struct(F.count(F.lit(1)).alias("lines"), *(s.alias(f"sum{k}") for k, s in enumerate(sums)))


def redelivery_changes(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Adverts added, removed or changed by each later delivery of a file, and in which columns."""
    content = [c for c in lines.columns if c not in LINE_KEYS]
    pairs = stored(successive_deliveries(drops), "deliveries")
    concerned = pairs.select(F.explode(F.array("drop_id", "previous_drop_id")).alias("drop_id")).distinct()
    ranged = lines.join(concerned, "drop_id", "left_semi").withColumn("range", F.pmod(F.xxhash64("listingId"), F.lit(RANGES)).cast("int"))
    leaves = stored(ranged.groupBy("drop_id", "range").agg(_digest(*map(F.col, content)).alias("digest")), "range-digests")

    whole = leaves.groupBy("drop_id").agg(F.struct(*(F.sum(f"digest.{f}").alias(f) for f in ("lines", "sum0", "sum1"))).alias("digest"))
    files = pairs.join(whole.withColumnRenamed("digest", "after"), "drop_id", "left").join(
        whole.select(F.col("drop_id").alias("previous_drop_id"), F.col("digest").alias("before")), "previous_drop_id", "left"
    )
    altered = files.where(~F.col("after").eqNullSafe(F.col("before"))).select(*pairs.columns)

    def sides(pairs: DataFrame) -> DataFrame:
        """Each pair twice: by the later delivery (``later``) and by the earlier one."""
        side = F.array(F.struct("drop_id", F.lit(True).alias("later")), F.struct(F.col("previous_drop_id").alias("drop_id"), F.lit(False).alias("later")))
        return pairs.select(F.col("drop_id").alias("pair"), F.explode(side).alias("side")).select("pair", "side.*")

    def of(later: bool, column: str) -> Column:
        return F.max(F.when(F.col("later") == F.lit(later), F.col(column)))

    compared = leaves.join(sides(altered), "drop_id").groupBy("pair", "range").agg(of(True, "digest").alias("after"), of(False, "digest").alias("before"))
    differing = compared.where(~F.col("after").eqNullSafe(F.col("before"))).select("pair", "range")

    opened = ranged.join(sides(altered), "drop_id").join(differing, ["pair", "range"], "left_semi")
    values = [F.collect_set(F.xxhash64(F.col(c), F.col(c).isNull())).alias(f"v_{c}") for c in content]
    adverts = opened.groupBy("pair", "listingId", "later").agg(_digest(*map(F.col, content)).alias("digest"), *values)
    names = ["digest", *(f"v_{c}" for c in content)]
    after = adverts.where("later").select("pair", "listingId", *(F.col(c).alias(f"after_{c}") for c in names))
    before = adverts.where("NOT later").select("pair", "listingId", *(F.col(c).alias(f"before_{c}") for c in names))
    both = after.join(before, ["pair", "listingId"], "full").where("NOT (after_digest <=> before_digest)")

    change = F.when(F.col("before_digest").isNull(), "added").when(F.col("after_digest").isNull(), "removed").otherwise("changed")
    differs = [F.when(F.array_sort(f"after_v_{c}") != F.array_sort(f"before_v_{c}"), F.lit(c)) for c in content]
    found = both.select(
        F.col("pair").alias("drop_id"),
        "listingId",
        change.alias("change"),
        F.coalesce("before_digest.lines", F.lit(0)).cast("long").alias("lines_before"),
        F.coalesce("after_digest.lines", F.lit(0)).cast("long").alias("lines_after"),
        F.when(change == "changed", F.concat_ws(",", *differs)).alias("changed_columns"),
    )
    return found.join(altered, "drop_id").select(
        "drop_id", "listingId", "file_name", "previous_drop_id", "change", "lines_before", "lines_after", "changed_columns"
    )
