"""The state summary as every daily refresh published it.

A refresh covers all files delivered by then.  Listings are counted once, per
state and rent and by the first refresh that saw them; a published version sums
the counts up to its time.  A replay of all refreshes thus reads the listings
once, and late files change later versions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.stats import exact_pct, round_half_up
from rentlake.operators.gold import rank_desc, state_rows
from rentlake.sources.lake import GOLD, Lake

RUN_HOUR = 23
HISTORY = "gold_state_history"
_DAY, _HOUR = 86_400_000_000, 3_600_000_000


def first_run(delivered_at: Column) -> Column:
    """The first daily refresh (RUN_HOUR, UTC) at or after a delivery."""
    days = F.ceil((F.unix_micros(delivered_at) - RUN_HOUR * _HOUR) / F.lit(_DAY).cast("decimal(20,0)"))
    return F.timestamp_micros((days * _DAY + RUN_HOUR * _HOUR).cast("long"))


def publishing_runs(drops: DataFrame) -> list[int]:
    """Refreshes with at least one new file, in microseconds: at most one a day."""
    runs = drops.select(first_run(F.col("delivered_at")).alias("run_at")).distinct().select(F.unix_micros("run_at").alias("t"))
    return sorted(row["t"] for row in runs.collect())


def published_versions(silver: DataFrame, runs: list[int]) -> DataFrame:
    """The state summary of each of ``runs`` (microseconds), from Silver rows with their file's ``delivered_at``."""
    rows = state_rows(silver).select("state", "locality", "weekly_rent", F.unix_micros(first_run(F.col("delivered_at"))).alias("first"))
    later = F.explode(F.filter(F.array(*(F.lit(run).cast("long") for run in runs)), lambda run: run >= F.col("first"))).alias("run")

    rents = rows.groupBy("state", "weekly_rent", "first").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum(F.col("weekly_rent") * F.col("n").cast("decimal(12,0)")).cast("decimal(28,4)")
    summed = rents.select("state", "weekly_rent", "n", later).groupBy("run", "state").agg(
        F.sum("n").alias("total_listings"),
        round_half_up(total / F.sum("n").cast("decimal(12,0)"), 2).alias("avg_weekly_rent"),
        round_half_up(F.percentile("weekly_rent", F.lit(0.5), F.col("n")).cast("decimal(24,6)"), 2).alias("median_weekly_rent"),
    )
    suburbs = rows.groupBy("state", "locality").agg(F.min("first").alias("first")).groupBy("state", "first").agg(F.count(F.lit(1)).alias("n"))
    suburbs = suburbs.select("state", "n", later).groupBy("run", "state").agg(F.sum("n").alias("unique_localities"))
    national = F.sum("total_listings").over(Window.partitionBy("run"))
    return summed.join(suburbs, ["run", "state"]).select(
        F.timestamp_micros("run").alias("run_at"), "state", "total_listings", "unique_localities", "avg_weekly_rent", "median_weekly_rent",
        rank_desc("avg_weekly_rent", "run").alias("national_rent_rank"),
        round_half_up(exact_pct(F.col("total_listings"), national), 1).alias("pct_of_national_market"),
    )


def publish(versions: DataFrame, lake: Lake) -> DataFrame:
    """Store each version in a partition of its own, leaving all others as they are, and return the history."""
    lake.replace_partitions(versions.withColumn("run_date", F.to_date("run_at")), GOLD, HISTORY, "run_date")
    return lake.read(GOLD, HISTORY).drop("run_date")
