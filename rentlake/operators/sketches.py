"""Frequency sketches: heavy hitters without a group-by over every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys a sketch follows at once.  Counts are off by at most about 3.5 / TRACKED
# of the rows (0.035%), and exact while there are fewer distinct keys than this.
TRACKED = 10_000


def heavy_hitters(keys: DataFrame, top: int, tracked: int = TRACKED) -> DataFrame:
    """The ``top`` most frequent values of column ``key`` with estimated
    counts ``n``, from one pass.  NULL keys are left out; ties go to the
    lowest key."""
    found = keys.where("key IS NOT NULL").agg(F.expr(f"approx_top_k(key, {tracked}, {tracked})").alias("found"))
    return (
        found.select(F.inline("found"))
        .select(F.col("item").alias("key"), F.col("count").alias("n"))
        .orderBy(F.desc("n"), "key")
        .limit(top)
    )
