"""Gold: market summaries by suburb, by property type and by state.

Each summary is one ``groupBy().agg()`` over filtered Silver rows -- a single
shuffle on the group keys with map-side partial aggregation, so a hot suburb
is pre-aggregated in every task before it is shuffled.  The exact median and
the dominant type keep per-group value counts, which are merged across tasks
and grow with distinct values, not rows.  Ranks and shares are windows over
the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.stats import (
    exact_mean,
    exact_pct,
    exact_scaled_mean,
    interpolated_percentile,
    round_half_up,
    sample_stddev,
)

RENT_COL = "weekly_rent"
MONEY = "decimal(18,4)"


def rent() -> Column:
    return F.col(RENT_COL)


# Demand bands of a suburb by listing count (lower bound inclusive) and the
# mean weekly rent from which a busy suburb counts as premium.
HIGH_DEMAND_MIN = 50
MODERATE_DEMAND_MIN = 20
LOW_DEMAND_MIN = 5
PREMIUM_MEAN_MIN = 600
MARKET_SIGNALS = (
    "High Demand - Premium",
    "High Demand - Affordable",
    "Moderate Demand - Premium",
    "Moderate Demand - Affordable",
    "Low Demand",
    "Sparse Market",
)

AFFORDABLE_BELOW = 500
LUXURY_ABOVE = 1200


def valid_listings(silver: DataFrame) -> DataFrame:
    """Silver rows with a valid (positive) rent."""
    return silver.where(F.col("has_valid_price"))


def rent_statistics(median: bool = True) -> list[Column]:
    """Count, mean, median, min, max and annualised mean of weekly rent."""
    aggs = [
        F.count(F.lit(1)).alias("total_listings"),
        round_half_up(exact_mean(rent()), 2).alias("avg_weekly_rent"),
    ]
    if median:
        aggs.append(round_half_up(interpolated_percentile(rent(), 0.5), 2).alias("median_weekly_rent"))
    aggs += [
        F.min(rent()).cast(MONEY).alias("min_weekly_rent"),
        F.max(rent()).cast(MONEY).alias("max_weekly_rent"),
    ]
    return aggs


def annual_rent() -> Column:
    return round_half_up(exact_scaled_mean(rent(), 52), 2).alias("avg_annual_rent")


def room_mean(col: str, name: str) -> Column:
    return round_half_up(exact_mean(F.col(col), scale=0), 1).alias(name)


def tier_share(tier: str, name: str) -> Column:
    return round_half_up(
        exact_pct(F.count_if(F.col("price_tier") == F.lit(tier)), F.count(F.lit(1))), 1
    ).alias(name)


def market_signal(n: Column, mean: Column) -> Column:
    """Demand band by listing count; busy bands split on the unrounded mean."""
    premium = F.when(mean >= F.lit(PREMIUM_MEAN_MIN), F.lit(" - Premium")).otherwise(F.lit(" - Affordable"))
    return (
        F.when(n >= HIGH_DEMAND_MIN, F.concat(F.lit("High Demand"), premium))
        .when(n >= MODERATE_DEMAND_MIN, F.concat(F.lit("Moderate Demand"), premium))
        .when(n >= LOW_DEMAND_MIN, F.lit("Low Demand"))
        .otherwise(F.lit("Sparse Market"))
    )


def rank_desc(metric: str, *partition: str) -> Column:
    """Rank by ``metric`` descending (ties share a rank, gaps follow)."""
    w = Window.partitionBy(*partition).orderBy(F.desc(metric)) if partition else Window.orderBy(F.desc(metric))
    return F.rank().over(w).cast("bigint")


def suburb_rows(silver: DataFrame) -> DataFrame:
    """Silver rows that feed the suburb summary."""
    return valid_listings(silver).where(F.col("has_valid_locality"))


def suburb_summary(silver: DataFrame) -> DataFrame:
    """One row per (locality, state) of valid listings; NULL state is a group."""
    return rank_suburbs(suburb_aggregates(suburb_rows(silver)))


def suburb_aggregates(rows: DataFrame) -> DataFrame:
    """The suburb summary without its rank column."""
    agg = rows.groupBy("locality", "state").agg(
        *rent_statistics(),
        round_half_up(sample_stddev(rent()), 2).alias("stddev_weekly_rent"),
        annual_rent(),
        F.count_distinct("property_type").alias("property_type_count"),
        F.mode("property_type", deterministic=True).alias("dominant_property_type"),
        room_mean("bedrooms", "avg_bedrooms"),
        room_mean("bathrooms", "avg_bathrooms"),
        tier_share("Budget", "pct_budget"),
        tier_share("Mid-Range", "pct_mid_range"),
        tier_share("Premium", "pct_premium"),
        tier_share("Luxury", "pct_luxury"),
        market_signal(F.count(F.lit(1)), exact_mean(rent())).alias("market_signal"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    return agg.select(
        "locality",
        F.col("locality").alias("suburb"),
        "state",
        "total_listings",
        "avg_weekly_rent",
        "median_weekly_rent",
        "min_weekly_rent",
        "max_weekly_rent",
        "stddev_weekly_rent",
        "avg_annual_rent",
        "property_type_count",
        "dominant_property_type",
        "avg_bedrooms",
        "avg_bathrooms",
        "pct_budget",
        "pct_mid_range",
        "pct_premium",
        "pct_luxury",
        "market_signal",
        "last_ingested_at",
    )


def rank_suburbs(agg: DataFrame) -> DataFrame:
    """Add each suburb's rank by mean rent within its state."""
    return agg.withColumn("rent_rank_in_state", rank_desc("avg_weekly_rent", "state"))


CHANGE_WATCHED = ("total_listings", "avg_weekly_rent", "market_signal", "rent_rank_in_state")


def suburb_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two suburb summaries: suburbs only ``after`` has
    ('new'), and those with another count, mean rent, signal or rank
    ('changed').  A NULL state matches a NULL state."""
    old = before.select(F.col("locality").alias("_locality"), F.col("state").alias("_state"), *[F.col(c).alias(f"_{c}") for c in CHANGE_WATCHED])
    same_suburb = F.col("locality").eqNullSafe(F.col("_locality")) & F.col("state").eqNullSafe(F.col("_state"))
    is_new = F.col("_total_listings").isNull()
    moved = F.lit(False)
    for name in CHANGE_WATCHED:
        moved = moved | ~F.col(name).eqNullSafe(F.col(f"_{name}"))
    return after.join(old, same_suburb, "left").where(is_new | moved).select(
        "locality",
        "state",
        F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        (F.col("total_listings") - F.coalesce("_total_listings", F.lit(0))).alias("listings_added"),
        F.col("_avg_weekly_rent").alias("avg_weekly_rent_before"),
        F.col("avg_weekly_rent").alias("avg_weekly_rent_after"),
        F.col("_market_signal").alias("market_signal_before"),
        F.col("market_signal").alias("market_signal_after"),
        F.col("_rent_rank_in_state").alias("rent_rank_before"),
        F.col("rent_rank_in_state").alias("rent_rank_after"),
    )


def property_type_summary(silver: DataFrame) -> DataFrame:
    """One row per (property_type, state) of valid listings with a type."""
    rows = valid_listings(silver).where(F.col("property_type").isNotNull())
    beds = F.col("bedrooms")
    per_bedroom = F.when(beds > 0, rent() / beds.cast("decimal(10,0)"))
    agg = rows.groupBy("property_type", "state").agg(
        *rent_statistics(),
        annual_rent(),
        room_mean("bedrooms", "avg_bedrooms"),
        room_mean("bathrooms", "avg_bathrooms"),
        room_mean("parking_spaces", "avg_parking"),
        round_half_up(F.sum(per_bedroom) / F.count(per_bedroom).cast("decimal(12,0)"), 2).alias(
            "avg_rent_per_bedroom"
        ),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    state_total = F.sum("total_listings").over(Window.partitionBy("state"))
    return agg.select(
        "property_type",
        "state",
        "total_listings",
        "avg_weekly_rent",
        "median_weekly_rent",
        "min_weekly_rent",
        "max_weekly_rent",
        "avg_annual_rent",
        "avg_bedrooms",
        "avg_bathrooms",
        "avg_parking",
        "avg_rent_per_bedroom",
        round_half_up(exact_pct(F.col("total_listings"), state_total), 1).alias("pct_of_state_market"),
        "last_ingested_at",
        rank_desc("avg_weekly_rent", "state").alias("rent_rank_in_state"),
    )


def state_rows(silver: DataFrame) -> DataFrame:
    """Valid listings with a locality and a non-blank state."""
    return (
        valid_listings(silver)
        .where(F.col("has_valid_locality"))
        .where(F.col("state").isNotNull() & (F.trim("state") != F.lit("")))
    )


def state_summary(silver: DataFrame) -> DataFrame:
    """One row per state of valid listings, ranked nationally."""
    agg = state_rows(silver).groupBy("state").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_distinct("locality").alias("unique_localities"),
        F.count_distinct("property_type").alias("property_types_available"),
        *rent_statistics()[1:],
        annual_rent(),
        round_half_up(exact_pct(F.count_if(rent() < AFFORDABLE_BELOW), F.count(F.lit(1))), 1).alias(
            "pct_affordable_under_500"
        ),
        round_half_up(exact_pct(F.count_if(rent() > LUXURY_ABOVE), F.count(F.lit(1))), 1).alias(
            "pct_luxury_over_1200"
        ),
        room_mean("bedrooms", "avg_bedrooms"),
        room_mean("bathrooms", "avg_bathrooms"),
        F.mode("property_type", deterministic=True).alias("dominant_property_type"),
        F.max("locality").alias("sample_locality"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    national = F.sum("total_listings").over(Window.partitionBy())
    return agg.select(
        "state",
        "total_listings",
        "unique_localities",
        "property_types_available",
        "avg_weekly_rent",
        "median_weekly_rent",
        "min_weekly_rent",
        "max_weekly_rent",
        "avg_annual_rent",
        "pct_affordable_under_500",
        "pct_luxury_over_1200",
        "avg_bedrooms",
        "avg_bathrooms",
        "dominant_property_type",
        "sample_locality",
        "last_ingested_at",
        rank_desc("avg_weekly_rent").alias("national_rent_rank"),
        round_half_up(exact_pct(F.col("total_listings"), national), 1).alias("pct_of_national_market"),
    )


def state_rent_ranking(silver: DataFrame) -> DataFrame:
    """States ranked by mean weekly rent, in rank order: the analysts'
    acceptance query.  Same filters and values as the state summary, without
    its costlier statistics."""
    agg = state_rows(silver).groupBy("state").agg(
        round_half_up(exact_mean(rent()), 2).alias("avg_weekly_rent"),
        F.count(F.lit(1)).alias("total_listings"),
    )
    return agg.select(
        "state", "avg_weekly_rent", "total_listings", rank_desc("avg_weekly_rent").alias("national_rent_rank")
    ).orderBy("national_rent_rank", "state")


def ordered_report(summary: DataFrame, kind: str) -> DataFrame:
    """A stored summary in report order: suburbs and states by mean rent,
    highest first; property types by state, then mean rent.  NULL states
    sort last, as they would in the analysts' database."""
    if kind == "property_type":
        return summary.orderBy(F.asc_nulls_last("state"), F.desc("avg_weekly_rent"), "property_type")
    keys = ["locality", "state"] if kind == "suburb" else ["state"]
    return summary.orderBy(F.desc("avg_weekly_rent"), *[F.asc_nulls_last(k) for k in keys])
