"""Expected rents of small suburbs predict later adverts better than their own medians."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlake.operators.affordability import affordability
from rentlake.plans.common import DEFAULT_TRAIN_CUTOFF, open_feed, silver_frame

SUBURB = ["locality", "state"]


def later_errors(spark, feed_dir: str, **options):
    """Adverts first seen after the cut-off in suburbs of one to nine earlier rows: how many, and both mean errors."""
    listings = silver_frame(open_feed(spark, feed_dir), keep=("snapshot_date", "listingId")).where("has_valid_price AND trim(state) != ''")
    early = F.col("snapshot_date") < F.lit(DEFAULT_TRAIN_CUTOFF)
    before = listings.where(early)
    medians = before.groupBy(*SUBURB).agg(F.count(F.lit(1)).alias("n"), F.percentile("weekly_rent", F.lit(0.5)).alias("own")).where("n < 10")
    new = listings.where(~early).join(before.select("listingId"), "listingId", "left_anti").join(medians, SUBURB)
    scored = new.join(affordability(listings, DEFAULT_TRAIN_CUTOFF, **options).drop("listings"), SUBURB)
    return scored.agg(
        F.count(F.lit(1)), F.avg(F.abs(F.col("weekly_rent") - F.col("backtest_rent"))), F.avg(F.abs(F.col("weekly_rent") - F.col("own")))
    ).first()


def test_small_suburbs_are_predicted_better(spark, data_dir):
    n, expected, own_median = later_errors(spark, f"{data_dir}/sf0.1")
    assert n >= 500
    assert expected < own_median
