"""Data-quality, profiling and delivery audit jobs, each ``(spark, tables_dir)``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators import deliveries, profiling, quality, redeliveries
from rentlake.operators.bronze import load_bronze
from rentlake.operators.silver import dropped_rows
from rentlake.plans.common import DEFAULT_AS_OF, bronze_frame, feed_spec, open_feed, silver_frame
from rentlake.session import fresh_lake
from rentlake.sources.lake import BRONZE
from rentlake.spec import TRUNCATE_AND_INSERT

# Load time and reference time of the Bronze freshness report.
BRONZE_LOADED_AT = datetime(2026, 5, 1, tzinfo=timezone.utc)
BRONZE_AS_OF = datetime(2026, 5, 2, 6, tzinfo=timezone.utc)


def config_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset's mapped headers: present in the feed or not, and filled cells."""
    feed = open_feed(spark, tables_dir)
    return profiling.column_mapping(feed.column_map, feed.lines)


def quality_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows flagged by every configured quality rule over Bronze."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    return quality.rule_flags(bronze_frame(feed, spec), spec)


def ingest_gate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pre-load gate figures and verdicts, from one pass over Bronze."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    return quality.gate_summary(bronze_frame(feed, spec), spec)


def null_token_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and null-token cells per mapped raw column."""
    feed = open_feed(spark, tables_dir)
    return profiling.null_token_census(feed.lines, feed_spec(feed))


def dq_warnings_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality warnings per delivered file name."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    return profiling.warnings_by_file(bronze_frame(feed, spec), spec)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and lengths of every Bronze string column."""
    return profiling.column_profile(bronze_frame(open_feed(spark, tables_dir)))


def column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch distinct counts of every raw feed column in one pass."""
    return profiling.column_profile_approx(open_feed(spark, tables_dir).lines)


def room_count_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw bedrooms text with the count it parses to."""
    return profiling.room_count_audit(bronze_frame(open_feed(spark, tables_dir)))


def property_type_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw property-type spellings with their Silver value."""
    return profiling.property_type_normalisation(bronze_frame(open_feed(spark, tables_dir)))


def locality_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings folding into each title-cased suburb name."""
    return profiling.locality_spelling_variants(bronze_frame(open_feed(spark, tables_dir)))


def unparseable_price_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes of advertised prices that fail to parse."""
    return profiling.unparseable_price_patterns(bronze_frame(open_feed(spark, tables_dir)))


def state_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver state values outside the eight state and territory codes."""
    return profiling.state_code_anomalies(silver_frame(open_feed(spark, tables_dir)))


def strip_html_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered description with markup removed."""
    return profiling.strip_html_descriptions(open_feed(spark, tables_dir).lines)


def silver_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that Silver drops for a missing or blank locality."""
    return dropped_rows(bronze_frame(open_feed(spark, tables_dir)))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age grade of the newest successful load."""
    return quality.freshness(open_feed(spark, tables_dir).runs, DEFAULT_AS_OF)


def bronze_table_freshness(
    spark: SparkSession, tables_dir: str, loaded_at: datetime = BRONZE_LOADED_AT, as_of: datetime = BRONZE_AS_OF
) -> DataFrame:
    """Age grade of the stored Bronze table by its own newest load time."""
    feed, lake = open_feed(spark, tables_dir), fresh_lake(spark, "freshness")
    spec = feed_spec(feed)
    load_bronze(bronze_frame(feed, spec, loaded_at=loaded_at), spec, lake, TRUNCATE_AND_INSERT)
    return quality.table_freshness(lake.read(BRONZE, spec.bronze_table), "_ingested_at", as_of)


def drop_manifest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file: lines present versus declared, and load status."""
    feed = open_feed(spark, tables_dir)
    return deliveries.manifest_reconcile(feed.drops, feed.lines, feed.runs)


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness, arrival order and re-delivery of every file."""
    return deliveries.late_delivery_report(open_feed(spark, tables_dir).drops)


def run_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion attempts per day."""
    return deliveries.run_history_daily(open_feed(spark, tables_dir).runs)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once, and whether the deliveries agree."""
    feed = open_feed(spark, tables_dir)
    return deliveries.redelivered_files(feed.drops, feed.lines)


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-delivered file changed against its previous delivery."""
    feed = open_feed(spark, tables_dir)
    return redeliveries.redelivery_changes(feed.lines, feed.drops)


def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines written more than once in the same file."""
    return deliveries.exact_duplicate_lines(open_feed(spark, tables_dir).lines)


def file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each file's lines whose key fields all parse."""
    return deliveries.file_completeness(bronze_frame(open_feed(spark, tables_dir), keep=("drop_id",)))


def listing_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-date parse coverage and range per delivered file."""
    feed = open_feed(spark, tables_dir)
    return deliveries.listing_date_coverage(feed.lines, feed.drops)


def agency_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality of each sending agency's lines."""
    return deliveries.agency_data_quality(bronze_frame(open_feed(spark, tables_dir)))
