"""Reports that count a home once: rent movements of the same adverts over
time, and suburb rents by property instead of by advert line.

Both first reduce the lines to one row per advert and month, or per property,
with partial aggregates of ordered structs; windows run over those rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.stats import exact_mean, interpolated_percentile, round_half_up
from rentlake.operators.adverts import ORDER, order_key
from rentlake.operators.gold import valid_listings

# Columns of lines and manifest that order the sightings of an advert.
SIGHTING = ("listingId", *ORDER)


def matched_rent_index(silver: DataFrame) -> DataFrame:
    """Rent level by state and month from adverts also priced the month before.

    ``silver`` carries the ``SIGHTING`` columns.  An advert's rent and state of
    a month are those of its latest line in it.  ``link`` is the geometric mean
    of the rent ratios; the index starts at 100 in a state's first month and
    stays level where no advert matches.  Lines of files that the manifest
    lacks have no month and are left out.
    """
    priced = valid_listings(silver).where("trim(state) != '' AND snapshot_date IS NOT NULL")
    latest = F.max(order_key(F.col("weekly_rent"), F.col("state"))).alias("latest")
    monthly = priced.groupBy("listingId", F.trunc("snapshot_date", "month").alias("month")).agg(latest)
    advert = Window.partitionBy("listingId").orderBy("month")
    rent = F.col("latest.weekly_rent").cast("double")
    follows = F.lag("month").over(advert) == F.add_months("month", -1)
    ratios = monthly.select(F.col("latest.state").alias("state"), "month", F.when(follows, F.ln(rent / F.lag(rent).over(advert))).alias("growth"))
    links = ratios.groupBy("state", "month").agg(F.count("growth").alias("matched_adverts"), F.avg("growth").alias("growth"))
    months = Window.partitionBy("state").orderBy("month")
    step = F.when(F.row_number().over(months) > 1, F.coalesce("growth", F.lit(0.0))).otherwise(0.0)
    return links.withColumn("step", step).select(
        "state",
        "month",
        "matched_adverts",
        F.exp("growth").alias("link"),
        (F.lit(100.0) * F.exp(F.sum("step").over(months))).alias("rent_index"),
    )


def suburb_property_summary(silver: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rents of each suburb with every property counted once.

    ``silver`` carries the ``SIGHTING`` columns; ``clusters`` maps ``listingId``
    to the ``cluster_id`` of its property.  A property lies where its latest
    line puts it, at that line's rent; ``listing_rows`` counts all its lines.
    """
    rows = valid_listings(silver).select(*SIGHTING, "locality", "state", "weekly_rent")
    latest = F.max(order_key(F.col("locality"), F.col("state"), F.col("weekly_rent"))).alias("latest")
    adverts = rows.groupBy("listingId").agg(latest, F.count(F.lit(1)).alias("lines"))
    properties = adverts.join(clusters.select("listingId", "cluster_id"), "listingId").groupBy("cluster_id").agg(
        F.max("latest").alias("latest"), F.sum("lines").alias("lines")
    )
    return properties.select("latest.*", "lines").groupBy("locality", "state").agg(
        F.count(F.lit(1)).alias("properties"),
        F.sum("lines").alias("listing_rows"),
        round_half_up(exact_mean(F.col("weekly_rent")), 2).alias("avg_weekly_rent"),
        round_half_up(interpolated_percentile(F.col("weekly_rent"), 0.5), 2).alias("median_weekly_rent"),
    )
