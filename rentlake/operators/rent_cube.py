"""Rents of any month and market level from stored daily summaries.

A summary holds the number of listings, the exact sum of their rents and a
quantile sketch, per day, state, suburb and property type.  Summaries merge, so
every level and period comes from them without reading a listing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.stats import round_half_up
from rentlake.sources.lake import GOLD, Lake

SUMMARIES = "daily_rents"
GROUP = ["state", "locality", "property_type"]
SKETCH_SIZE = 2000  # ranks are off by well under half a percent
QUANTILES = {"rent_p25": 0.25, "rent_p50": 0.5, "rent_p75": 0.75}
LEVELS = {
    "country": [],
    "state": ["state"],
    "state_type": ["state", "property_type"],
    "state_locality": ["state", "locality"],
    "state_locality_type": ["state", "locality", "property_type"],
}


def add_daily_summaries(listings: DataFrame, lake: Lake, load: int) -> None:
    """Summarise the valid ``listings`` (Silver rows with ``snapshot_date``) of one load of files.

    Each load has its own partitions.  Loading the same files again under
    their number replaces what that load stored, so a repeated or resumed load
    adds nothing twice, and no earlier file or summary is read.
    """
    rent = F.col("weekly_rent")
    daily = listings.where("has_valid_price").groupBy("snapshot_date", *GROUP).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(rent).cast("decimal(28,4)").alias("total"),
        F.call_function("kll_sketch_agg_double", rent.cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    numbered = daily.withColumn("load", F.lit(load)).repartition("snapshot_date")
    path = lake.path(GOLD, SUMMARIES)
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def _merged(summaries: DataFrame, *group: str) -> DataFrame:
    return summaries.groupBy(*group).agg(
        F.sum("listings").alias("listings"),
        F.sum("total").cast("decimal(28,4)").alias("total"),
        F.call_function("kll_merge_agg_double", F.col("sketch")).alias("sketch"),
    )


def rent_cube(summaries: DataFrame) -> DataFrame:
    """Listings, mean and quartiles per level, group and month, and over all months (``month`` NULL).

    Days are merged into months first; all coarser groups come from those.
    """
    months = _merged(summaries.withColumn("month", F.trunc("snapshot_date", "month")), "month", *GROUP)
    views = [
        F.struct(
            F.lit(level).alias("level"),
            (F.col("month") if monthly else F.lit(None).cast("date")).alias("month"),
            *((F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in GROUP),
        )
        for level, columns in LEVELS.items()
        for monthly in (True, False)
    ]
    viewed = months.select(F.explode(F.array(*views)).alias("view"), "listings", "total", "sketch").select("view.*", "listings", "total", "sketch")
    mean = F.col("total") / F.col("listings").cast("decimal(12,0)")
    quantiles = [
        F.call_function("kll_sketch_get_quantile_double", F.col("sketch"), F.lit(p)).cast("decimal(18,4)").alias(name)
        for name, p in QUANTILES.items()
    ]
    return _merged(viewed, "level", "month", *GROUP).select(
        "level", "month", *GROUP, "listings", round_half_up(mean, 2).alias("avg_weekly_rent"), *quantiles
    )
