"""Entity and frequency jobs, each ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import clusters, matched
from rentlake.operators.market import agency_key
from rentlake.operators.sketches import heavy_hitters
from rentlake.plans.common import open_feed, silver_frame

TOP_AGENCIES = 20


def advert_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advert ids grouped transitively by shared URL or long description."""
    return clusters.advert_clusters(open_feed(spark, tables_dir).lines)


def heavy_hitter_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agencies with most listings nationally, found with sketches."""
    silver = silver_frame(open_feed(spark, tables_dir))
    keys = silver.where(F.col("agency_name").isNotNull() & (F.trim("agency_name") != F.lit(""))).select(
        agency_key(F.col("agency_name")).alias("key")
    )
    return heavy_hitters(keys, TOP_AGENCIES).select(
        F.col("key").alias("agency_key"), F.col("n").cast("bigint").alias("est_listings")
    )


def locality_fuzzy_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt suburb names within a state, clustered to a canonical name."""
    return clusters.locality_fuzzy_clusters(silver_frame(open_feed(spark, tables_dir)))


def cross_posted_adverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of advert ids for one property, with how many agencies posted them."""
    feed = open_feed(spark, tables_dir)
    return clusters.cross_posted_adverts(feed.lines, feed.drops)


def suburb_property_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suburb rents with repeated and cross-posted adverts of a property counted once."""
    feed = open_feed(spark, tables_dir)
    return matched.suburb_property_summary(silver_frame(feed, keep=matched.SIGHTING), clusters.advert_clusters(feed.lines))
