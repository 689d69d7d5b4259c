"""Asking rents against what the suburb's market was known to be before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.sequences import as_of_join

SUBURB = ["locality", "state"]


def rent_vs_prior_market(listings: DataFrame) -> DataFrame:
    """Every valid listing beside its suburb's median rent on the latest earlier day with listings.

    ``listings`` are Silver rows with ``drop_id``, ``line_no`` and
    ``snapshot_date``.  Nothing of the same or a later day influences a row,
    so late files change later comparisons only.
    """
    valid = listings.where("has_valid_price").select("drop_id", "line_no", "snapshot_date", *SUBURB, "weekly_rent")
    market = valid.groupBy(*SUBURB, "snapshot_date").agg(F.percentile("weekly_rent", F.lit(0.5)).alias("median"))
    gap = (F.col("weekly_rent").cast("double") / F.col("found.median") - 1) * 100
    return as_of_join(valid, market, SUBURB, "snapshot_date").select(
        *valid.columns, F.col("found.snapshot_date").alias("prior_date"), F.col("found.median").alias("prior_median"), gap.alias("gap_pct")
    )
