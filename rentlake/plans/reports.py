"""Market report jobs over Silver listings, each ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import affordability, bundles, market, matched, prior_market
from rentlake.operators import rent_cube as cube
from rentlake.operators.deliveries import arrival_waves
from rentlake.plans.common import DEFAULT_TRAIN_CUTOFF, open_feed, silver_frame
from rentlake.session import fresh_lake, stored
from rentlake.sources.lake import GOLD

SAMPLE_SEED = 42


def _silver(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return silver_frame(open_feed(spark, tables_dir), keep=keep)


def rent_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, mean, median and p90 rent by state and bedroom count."""
    return market.rent_by_bedrooms(_silver(spark, tables_dir))


def agency_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letting agencies ranked within each state by listing count."""
    return market.agency_market_share(_silver(spark, tables_dir))


def postcode_rent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, mean and median rent and suburbs per postcode."""
    return market.postcode_rent_summary(_silver(spark, tables_dir))


def amenity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each amenity is advertised per state."""
    return market.amenity_frequency(_silver(spark, tables_dir))


def amenity_rent_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rent with versus without each amenity."""
    return market.amenity_rent_uplift(_silver(spark, tables_dir))


def tier_mix_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-tier shares of each state's Silver rows."""
    return market.tier_mix_by_state(_silver(spark, tables_dir))


def rent_percentiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rent percentiles per property type."""
    return market.rent_percentiles_by_type(_silver(spark, tables_dir))


def fat_finger_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings far above their suburb's rent range."""
    return market.fat_finger_prices(_silver(spark, tables_dir))


def suburb_type_rent_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rent per suburb and property type beside the suburb mean."""
    return market.suburb_type_rent_matrix(_silver(spark, tables_dir))


def hot_suburb_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest suburb by property type and bedrooms."""
    return market.hot_suburb_drilldown(_silver(spark, tables_dir))


def approx_localities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch counts of distinct suburbs and advert URLs per state."""
    return market.approx_localities_by_state(_silver(spark, tables_dir))


def approx_median_rent_by_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch median rent per suburb."""
    return market.approx_median_rent_by_suburb(_silver(spark, tables_dir))


def approx_rent_deciles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch rent deciles per state."""
    return market.approx_rent_deciles_by_state(_silver(spark, tables_dir))


def sampled_state_mean_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State mean rent estimated from a 1% row sample, with standard error."""
    return market.sampled_state_mean_rent(_silver(spark, tables_dir, keep=("drop_id", "line_no")), seed=SAMPLE_SEED)


def trimmed_mean_rent_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State mean rent after iterative three-sigma clipping."""
    return market.trimmed_mean_rent_by_state(_silver(spark, tables_dir))


def monthly_suburb_rents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suburb rent statistics per snapshot month with month-on-month change."""
    return market.monthly_suburb_rents(_silver(spark, tables_dir, keep=("snapshot_date",)))


def rolling_median_rent_28d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's median rent over a trailing 28-day window of snapshots."""
    return market.rolling_median_rent(_silver(spark, tables_dir, keep=("snapshot_date",)), days=28)


def listing_age_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long adverts had been listed at their snapshot, per state."""
    return market.listing_age_by_state(_silver(spark, tables_dir, keep=("snapshot_date",)))


def matched_rent_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rent index per state from adverts seen in consecutive months."""
    return matched.matched_rent_index(_silver(spark, tables_dir, matched.SIGHTING))


def rent_vs_prior_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking rents against the suburb's latest earlier market."""
    return prior_market.rent_vs_prior_market(_silver(spark, tables_dir, keep=("drop_id", "line_no", "snapshot_date")))


def rent_cube(spark: SparkSession, tables_dir: str, loads: int = 2) -> DataFrame:
    """Rents per month and market level, from daily summaries stored in ``loads`` loads of arriving files."""
    lake = fresh_lake(spark, "rent-cube")
    feed = open_feed(spark, tables_dir)
    arrivals = stored(arrival_waves(feed.drops, loads), "arrivals")
    listings = silver_frame(feed, keep=("drop_id", "snapshot_date"))
    for load in range(1, loads + 1):
        arrived = arrivals.where(F.col("wave") == load)
        cube.add_daily_summaries(listings.join(arrived, "drop_id", "left_semi"), lake, load)
    return cube.rent_cube(lake.read(GOLD, cube.SUMMARIES))


def amenity_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenities advertised together, and how well they predict each other."""
    return bundles.amenity_bundles(_silver(spark, tables_dir))


def suburb_affordability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Affordability of each suburb within its state, steady for small suburbs."""
    return affordability.affordability(_silver(spark, tables_dir, keep=("snapshot_date",)), DEFAULT_TRAIN_CUTOFF)
