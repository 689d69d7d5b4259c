"""Market reports over Silver listings.

Every report is a grouped aggregation with map-side partial aggregation, so
skewed groups (one suburb holds about a tenth of all rows, one state about
40%) are combined inside each task before the shuffle.  Where a report needs
a per-group statistic next to each row (outlier flags, suburb averages) the
group statistics are joined back rather than computed with a window, so no
single task has to hold a hot group's rows; adaptive execution splits a
skewed join partition if one appears.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.parsing import amenity_items
from rentlake.functions.stats import exact_mean, exact_pct, interpolated_percentile, lower_median, round_half_up

RENT = "weekly_rent"

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def rent() -> Column:
    return F.col(RENT)


def valid(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("has_valid_price"))


def agency_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def rent_by_bedrooms(silver: DataFrame) -> DataFrame:
    """Listings, mean, median and 90th-percentile rent by state and bedrooms."""
    return valid(silver).groupBy("state", "bedrooms").agg(
        F.count(F.lit(1)).alias("total_listings"),
        round_half_up(exact_mean(rent()), 2).alias("avg_weekly_rent"),
        round_half_up(interpolated_percentile(rent(), 0.5), 2).alias("median_weekly_rent"),
        round_half_up(interpolated_percentile(rent(), 0.9), 2).alias("p90_weekly_rent"),
    )


def agency_market_share(silver: DataFrame) -> DataFrame:
    """Agencies ranked within each state by listings, with share and mean rent."""
    rows = valid(silver).where(
        F.col("state").isNotNull() & F.col("agency_name").isNotNull() & (F.trim("agency_name") != F.lit(""))
    )
    per_agency = rows.groupBy("state", agency_key(F.col("agency_name")).alias("agency_key")).agg(
        F.count(F.lit(1)).alias("listings"),
        round_half_up(exact_mean(rent()), 2).alias("avg_weekly_rent"),
    )
    in_state = Window.partitionBy("state")
    return per_agency.select(
        "state",
        "agency_key",
        "listings",
        (F.col("listings") * F.lit(100.0) / F.sum("listings").over(in_state)).cast("double").alias("share_pct"),
        "avg_weekly_rent",
        F.rank().over(in_state.orderBy(F.desc("listings"))).cast("bigint").alias("rank_in_state"),
    )


def postcode_rent_summary(silver: DataFrame) -> DataFrame:
    """Listings, mean and median rent and distinct suburbs per postcode."""
    return valid(silver).groupBy("postcode").agg(
        F.count(F.lit(1)).alias("total_listings"),
        round_half_up(exact_mean(rent()), 2).alias("avg_weekly_rent"),
        round_half_up(interpolated_percentile(rent(), 0.5), 2).alias("median_weekly_rent"),
        F.count_distinct("locality").alias("localities"),
    )


def _amenity_rows(silver: DataFrame, *cols: str) -> DataFrame:
    return silver.where(F.col("amenities").isNotNull()).select(*cols, amenity_items(F.col("amenities")).alias("items"))


def amenity_frequency(silver: DataFrame) -> DataFrame:
    """How many Silver rows advertise each amenity, per state."""
    listed = _amenity_rows(silver, "state")
    per_state = listed.groupBy("state").agg(F.count(F.lit(1)).alias("listed_rows"))
    counts = (
        listed.select("state", F.explode("items").alias("amenity"))
        .groupBy("state", "amenity")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    joined = counts.join(per_state, counts.state.eqNullSafe(per_state.state)).select(
        counts.state, "amenity", "rows", "listed_rows"
    )
    return joined.select(
        "state", "amenity", "rows", (F.col("rows") * F.lit(100.0) / F.col("listed_rows")).cast("double").alias("pct_of_state")
    )


def amenity_rent_uplift(silver: DataFrame) -> DataFrame:
    """Mean rent of listings advertising each amenity versus listings whose
    amenity list omits it.  The 'without' side is derived from the totals,
    so no listing is paired with any amenity it lacks."""
    listed = _amenity_rows(valid(silver), RENT)
    # One row of totals, attached to every amenity by a constant key.
    totals = listed.agg(F.count(F.lit(1)).alias("all_rows"), F.sum(RENT).alias("all_sum")).withColumn("k", F.lit(1))
    per_item = (
        listed.select(RENT, F.explode("items").alias("amenity"))
        .groupBy("amenity")
        .agg(F.count(F.lit(1)).alias("with_rows"), F.sum(RENT).alias("with_sum"))
        .withColumn("k", F.lit(1))
    )
    j = per_item.join(F.broadcast(totals), "k")
    without_rows = F.col("all_rows") - F.col("with_rows")
    avg_with = (F.col("with_sum") / F.col("with_rows")).cast("double")
    avg_without = F.when(without_rows > 0, ((F.col("all_sum") - F.col("with_sum")) / without_rows).cast("double"))
    out = j.select(
        "amenity",
        F.col("with_rows").cast("bigint"),
        without_rows.cast("bigint").alias("without_rows"),
        avg_with.alias("avg_with"),
        avg_without.alias("avg_without"),
    )
    return out.withColumn("uplift_pct", (F.col("avg_with") / F.col("avg_without") - F.lit(1.0)) * F.lit(100.0))


def tier_mix_by_state(silver: DataFrame) -> DataFrame:
    """Share of each price tier in each state's Silver rows."""
    counts = silver.groupBy("state", "price_tier").agg(F.count(F.lit(1)).alias("rows"))
    state_rows = F.sum("rows").over(Window.partitionBy("state"))
    return counts.select("state", "price_tier", "rows", round_half_up(exact_pct(F.col("rows"), state_rows), 1).alias("pct_of_state"))


def rent_percentiles_by_type(silver: DataFrame, points=(0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Exact interpolated rent percentiles per property type."""
    rows = valid(silver).where(F.col("property_type").isNotNull())
    names = [f"p{int(round(p * 100))}" for p in points]
    return rows.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("n"),
        *[round_half_up(interpolated_percentile(rent(), p), 2).alias(n) for p, n in zip(points, names)],
    )


def fat_finger_prices(silver: DataFrame, min_group: int = 8, fence: float = 3.0) -> DataFrame:
    """Listings whose rent lies above q3 + fence x IQR of their suburb.

    Quartiles are computed per suburb first (pre-aggregated value counts),
    then joined back to the listings of suburbs with enough rows."""
    rows = valid(silver)
    stats = (
        rows.groupBy("locality", "state")
        .agg(
            F.count(F.lit(1)).alias("n"),
            interpolated_percentile(rent(), 0.25).alias("q1"),
            interpolated_percentile(rent(), 0.75).alias("q3"),
        )
        .where(F.col("n") >= min_group)
        .withColumnRenamed("locality", "g_locality")
        .withColumnRenamed("state", "g_state")
    )
    cond = (rows.locality == stats.g_locality) & rows.state.eqNullSafe(stats.g_state)
    joined = rows.join(stats, cond)
    limit = F.col("q3") + F.lit(fence) * (F.col("q3") - F.col("q1"))
    return joined.where(rent() > limit).select(
        "_source_file", "locality", "state", RENT, F.col("q3").cast("double").alias("group_q3")
    )


def suburb_type_rent_matrix(silver: DataFrame) -> DataFrame:
    """Mean rent per (suburb, property type) beside the suburb's mean.

    Sums and counts are computed once at the finest grain; the suburb level
    is rolled up from them, so the listings are shuffled only once."""
    rows = valid(silver).where(F.col("has_valid_locality"))
    fine = rows.groupBy("locality", "state", "property_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(RENT).cast("decimal(24,4)").alias("s")
    )
    suburb = Window.partitionBy("locality", "state")
    sub_sum = F.sum("s").over(suburb)
    sub_n = F.sum("rows").over(suburb)
    group_mean = F.col("s") / F.col("rows").cast("decimal(12,0)")
    suburb_mean = sub_sum / sub_n.cast("decimal(12,0)")
    return fine.select(
        "locality",
        "state",
        "property_type",
        "rows",
        round_half_up(group_mean, 2).alias("avg_weekly_rent"),
        round_half_up(suburb_mean, 2).alias("suburb_avg"),
        (group_mean / suburb_mean).cast("double").alias("ratio_to_suburb"),
    )


def busiest_suburb(silver: DataFrame) -> DataFrame:
    """The (locality, state) with most valid listings (state not NULL); ties
    go to the lowest locality, then state."""
    counts = valid(silver).where(F.col("state").isNotNull()).groupBy("locality", "state").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.agg(F.min(F.struct(F.negative("n").alias("neg_n"), "locality", "state")).alias("b"))
    return best.select(F.col("b.locality").alias("locality"), F.col("b.state").alias("state"))


def hot_suburb_drilldown(silver: DataFrame) -> DataFrame:
    """The busiest suburb's listings by property type and bedrooms."""
    rows = valid(silver)
    target = busiest_suburb(silver)
    in_suburb = rows.join(F.broadcast(target), ["locality", "state"], "left_semi")
    return in_suburb.groupBy("locality", "state", "property_type", "bedrooms").agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_up(interpolated_percentile(rent(), 0.5), 2).alias("median_weekly_rent"),
    )


def approx_localities_by_state(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and sketch-estimated distinct suburbs and URLs per state."""
    return silver.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("locality", rsd).cast("bigint").alias("est_localities"),
        F.approx_count_distinct("source_url", rsd).cast("bigint").alias("est_urls"),
    )


def approx_median_rent_by_suburb(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch median (a real rent of the group, rank error <= n/accuracy)."""
    return valid(silver).groupBy("locality", "state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(rent(), 0.5, accuracy).cast("decimal(18,4)").alias("approx_median"),
    )


def approx_rent_deciles_by_state(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch deciles of rent per state, one row per (state, decile)."""
    points = [d / 10 for d in range(1, 10)]
    agg = valid(silver).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(rent(), points, accuracy).alias("q")
    )
    return agg.select("state", "rows", F.posexplode("q").alias("i", "rent")).select(
        "state", (F.col("i") + 1).cast("int").alias("decile"), "rows", F.col("rent").cast("decimal(18,4)").alias("rent")
    )


def sampled_state_mean_rent(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Mean rent per state from a Bernoulli row sample, with its standard error.

    A row is drawn by a hash of the seed, its ``drop_id`` and ``line_no`` and
    its number among copies of that line, so the same seed draws the same rows
    however the data are partitioned.
    """
    copies = Window.partitionBy("drop_id", "line_no").orderBy("weekly_rent", "state")
    draw = F.xxhash64(F.lit(seed), "drop_id", "line_no", F.row_number().over(copies))
    rows = valid(silver).select("drop_id", "line_no", "state", "weekly_rent").withColumn("draw", F.pmod(draw, F.lit(1_000_000_000)))
    sample = rows.where(F.col("draw") < int(fraction * 1_000_000_000))
    agg = sample.groupBy("state").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.avg(rent().cast("double")).alias("est_mean"),
        F.stddev_samp(rent().cast("double")).alias("sd"),
    )
    return agg.select("state", "sampled_rows", "est_mean", (F.col("sd") / F.sqrt("sampled_rows")).alias("std_error"))


TRIM_SCHEMA = "state string, kept_rows bigint, iterations int, trimmed_mean double"


def _trim_histogram(pdf: pd.DataFrame, sigmas: float, min_rows: int) -> pd.DataFrame:
    """Iterative sigma clipping over one state's (rent, count) histogram."""
    rents = pdf["rent"].astype("float64").to_numpy()
    counts = pdf["n"].astype("float64").to_numpy()
    keep = counts > 0
    iterations = 0
    while True:
        n = counts[keep].sum()
        mean = (rents[keep] * counts[keep]).sum() / n
        if n < min_rows:
            break
        var = (counts[keep] * (rents[keep] - mean) ** 2).sum() / (n - 1)
        sd = math.sqrt(var)
        drop = keep & (abs(rents - mean) > sigmas * sd)
        if not drop.any():
            break
        keep = keep & ~drop
        iterations += 1
    n = counts[keep].sum()
    mean = (rents[keep] * counts[keep]).sum() / n
    return pd.DataFrame(
        {"state": [pdf["state"].iloc[0]], "kept_rows": [int(n)], "iterations": [iterations], "trimmed_mean": [float(mean)]}
    )


def trimmed_mean_rent_by_state(silver: DataFrame, sigmas: float = 3.0, min_rows: int = 3) -> DataFrame:
    """Mean rent per state after repeatedly discarding rents beyond
    ``sigmas`` sample deviations, until none is dropped or fewer than
    ``min_rows`` remain.

    The rents are first reduced to a (state, rent, count) histogram with
    partial aggregation; the iteration then runs per state on that compact
    histogram, whose size is bounded by the distinct rents of the state.
    """
    hist = valid(silver).groupBy("state", F.col(RENT).alias("rent")).agg(F.count(F.lit(1)).alias("n"))
    return hist.groupBy("state").applyInPandas(lambda pdf: _trim_histogram(pdf, sigmas, min_rows), TRIM_SCHEMA)


def monthly_suburb_rents(silver_dated: DataFrame) -> DataFrame:
    """Suburb rent statistics per snapshot month with the change on the
    previous calendar month.  ``silver_dated`` carries ``snapshot_date``."""
    rows = valid(silver_dated).where(F.col("has_valid_locality"))
    monthly = rows.groupBy("locality", "state", F.trunc("snapshot_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_up(exact_mean(rent()), 2).alias("avg_weekly_rent"),
        round_half_up(interpolated_percentile(rent(), 0.5), 2).alias("median_weekly_rent"),
    )
    w = Window.partitionBy("locality", "state").orderBy("month")
    prev_avg = F.lag("avg_weekly_rent").over(w)
    prev_month = F.lag("month").over(w)
    change = F.when(
        prev_month == F.add_months(F.col("month"), -1),
        (F.col("avg_weekly_rent") / prev_avg - F.lit(1)) * F.lit(100),
    )
    return monthly.select("locality", "state", "month", "rows", "avg_weekly_rent", "median_weekly_rent", change.cast("double").alias("change_pct"))


def rolling_median_rent(silver_dated: DataFrame, days: int = 28) -> DataFrame:
    """Median rent per state over the trailing ``days`` days of snapshots,
    for every snapshot day on which the state has rows.

    Rows are reduced to a (state, day, rent) histogram; each histogram entry
    is copied to the window ends it falls in (at most ``days`` of them) and
    the weighted exact median is taken per (state, window end).  Window ends
    without rows of their own day are left out."""
    rows = valid(silver_dated).where(F.col("state").isNotNull())
    hist = rows.groupBy("state", "snapshot_date", RENT).agg(F.count(F.lit(1)).alias("n"))
    ends = F.sequence("snapshot_date", F.date_add("snapshot_date", days - 1))
    spread = hist.select("state", RENT, "n", F.posexplode(ends).alias("days_before", "end_date"))
    windowed = spread.groupBy("state", F.col("end_date").alias("snapshot_date")).agg(
        F.sum("n").cast("bigint").alias("window_rows"),
        round_half_up(F.percentile(rent(), F.lit(0.5), F.col("n")).cast("decimal(24,6)"), 2).alias("median_weekly_rent"),
        F.min("days_before").alias("latest"),
    )
    return windowed.where("latest = 0").drop("latest")


def listing_age_by_state(silver_dated: DataFrame) -> DataFrame:
    """How long adverts had been listed when they were seen: per state, the
    lines with a parsed listing date, the lower median and maximum age in
    days at the file's snapshot day, and the lines dated after it."""
    dated = silver_dated.where(F.col("listed_date").isNotNull()).select(
        "state", F.datediff("snapshot_date", "listed_date").alias("age_days")
    )
    return dated.groupBy("state").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        lower_median("age_days").cast("int").alias("median_age_days"),
        F.max("age_days").cast("int").alias("max_age_days"),
        F.count_if(F.col("age_days") < 0).alias("future_dated_rows"),
    )
