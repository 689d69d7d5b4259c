"""Shared pieces of the runnable jobs: default run parameters and the
Bronze and Silver frames every downstream job starts from."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators.bronze import bronze_rows
from rentlake.operators.silver import silver_rows
from rentlake.session import use_utc
from rentlake.sources.feed import Feed
from rentlake.spec import DatasetSpec, load_spec

DATASET = "rental_listings"

# Run id and load time stamped on Bronze rows when a job is run without its
# own; a second load (append or reload scenarios) uses the second pair.
DEFAULT_RUN_ID = "run-0001"
DEFAULT_LOAD_TIME = datetime(2026, 3, 1, tzinfo=timezone.utc)
SECOND_RUN_ID = "run-0002"
SECOND_LOAD_TIME = datetime(2026, 3, 2, tzinfo=timezone.utc)

# Reference time for freshness grading, the day after the snapshot period.
DEFAULT_AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)
# Split points for incremental refresh, partition reload and model training.
DEFAULT_CUTOFF = date(2026, 3, 15)
DEFAULT_RELOAD_DAY = date(2026, 2, 14)
DEFAULT_TRAIN_CUTOFF = date(2026, 4, 1)


def open_feed(spark: SparkSession, tables_dir: str) -> Feed:
    use_utc(spark)
    return Feed(spark, tables_dir)


def feed_spec(feed: Feed, dataset: str = DATASET, **options) -> DatasetSpec:
    """The dataset's configuration as it stands now: a changed rule takes effect at once."""
    return load_spec(feed.column_map, feed.rules, dataset, **options)


def bronze_frame(
    feed: Feed,
    spec: DatasetSpec | None = None,
    run_id: str = DEFAULT_RUN_ID,
    loaded_at=DEFAULT_LOAD_TIME,
    keep: tuple[str, ...] = (),
    lines: DataFrame | None = None,
) -> DataFrame:
    spec = spec or feed_spec(feed)
    return bronze_rows(lines if lines is not None else feed.lines, feed.drops, spec, run_id, loaded_at, keep)


def silver_frame(
    feed: Feed,
    spec: DatasetSpec | None = None,
    run_id: str = DEFAULT_RUN_ID,
    loaded_at=DEFAULT_LOAD_TIME,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    return silver_rows(bronze_frame(feed, spec, run_id, loaded_at, keep), keep)
