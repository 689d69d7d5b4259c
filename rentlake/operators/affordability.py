"""How affordable each suburb is within its state, also where few listings tell.

A suburb's median says little when it rests on a handful of rents.  The
expected rent is therefore pulled from the suburb's median towards the state's,
the more so the fewer listings there are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_WEIGHT = 2  # the state's median counts as much as this many listings of the suburb


def expected_rents(listings: DataFrame, state_weight: float = STATE_WEIGHT) -> DataFrame:
    """Listings, expected rent and state median per suburb of ``listings`` with a state."""
    middle = F.percentile("weekly_rent", F.lit(0.5))
    suburbs = listings.groupBy("locality", "state").agg(F.count(F.lit(1)).alias("listings"), middle.alias("own"))
    states = listings.groupBy("state").agg(middle.alias("state_median"))
    share = F.col("listings") / (F.col("listings") + F.lit(float(state_weight)))
    expected = F.col("state_median") + share * (F.col("own") - F.col("state_median"))
    return suburbs.join(states, "state").select("locality", "state", "listings", expected.alias("expected_rent"), "state_median")


def affordability(listings: DataFrame, backtest_from: date, state_weight: float = STATE_WEIGHT) -> DataFrame:
    """Affordability score per suburb (100: as the state, more: cheaper).

    ``backtest_rent`` is the expected rent as known from files before
    ``backtest_from``, to be held against the rents of later files.
    """
    valid = listings.where("has_valid_price AND trim(state) != ''").select("locality", "state", "weekly_rent", "snapshot_date")
    earlier = expected_rents(valid.where(F.col("snapshot_date") < F.lit(backtest_from)), state_weight)
    earlier = earlier.select("locality", "state", F.col("expected_rent").alias("backtest_rent"))
    score = F.col("state_median") / F.col("expected_rent") * 100
    return expected_rents(valid, state_weight).join(earlier, ["locality", "state"], "left").select(
        "locality", "state", "listings", "expected_rent", score.alias("affordability_score"), "backtest_rent"
    )
