"""Load invariants: gates stop a load before any write, truncate-and-insert is
idempotent, append doubles, an unknown strategy writes nothing, and a
partition reload replaces one day only."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rentlake.operators.bronze import IngestGateError, bronze_rows, load_bronze
from rentlake.plans.common import feed_spec, open_feed
from rentlake.plans.loads import bronze_snapshot_partitions, latest_snapshot_day
from rentlake.sources.lake import BRONZE, Lake, UnknownLoadStrategy
from rentlake.spec import APPEND, TRUNCATE_AND_INSERT

T1 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture()
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / f"lake-{uuid.uuid4().hex}"))


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return open_feed(spark, os.path.join(data_dir, "sf0.001"))


def bronze(feed, run_id="run-1", loaded_at=T1, lines=None):
    return bronze_rows(lines if lines is not None else feed.lines, feed.drops, feed_spec(feed), run_id, loaded_at)


def test_truncate_twice_then_append_doubles(feed, lake):
    spec = feed_spec(feed)
    n = feed.lines.count()
    first = load_bronze(bronze(feed), spec, lake, TRUNCATE_AND_INSERT).load
    second = load_bronze(bronze(feed), spec, lake, TRUNCATE_AND_INSERT).load
    third = load_bronze(bronze(feed, "run-2", T2), spec, lake, APPEND).load
    assert (first.rows_written, first.target_rows, first.matches) == (n, n, True)
    assert (second.rows_written, second.target_rows) == (n, n)
    assert (third.rows_written, third.target_rows, third.matches) == (n, 2 * n, False)
    stored = lake.read(BRONZE, spec.bronze_table)
    assert stored.groupBy("_pipeline_run_id").count().orderBy("_pipeline_run_id").collect() == [("run-1", n), ("run-2", n)]


def test_row_count_gate_stops_before_writing(feed, lake):
    spec = feed_spec(feed)
    load_bronze(bronze(feed), spec, lake, TRUNCATE_AND_INSERT)
    few = feed.lines.orderBy("drop_id", "line_no").limit(99)
    with pytest.raises(IngestGateError):
        load_bronze(bronze(feed, "run-2", T2, lines=few), spec, lake, TRUNCATE_AND_INSERT)
    stored = lake.read(BRONZE, spec.bronze_table)
    assert stored.where(F.col("_pipeline_run_id") == "run-2").count() == 0
    assert stored.count() == feed.lines.count()


def test_exactly_one_hundred_rows_pass(feed, lake):
    spec = feed_spec(feed)
    hundred = feed.lines.orderBy("drop_id", "line_no").limit(100)
    assert load_bronze(bronze(feed, lines=hundred), spec, lake, TRUNCATE_AND_INSERT).load.target_rows == 100


def test_unknown_strategy_writes_nothing(feed, lake):
    spec = feed_spec(feed)
    load_bronze(bronze(feed), spec, lake, TRUNCATE_AND_INSERT)
    before = sorted(map(tuple, lake.read(BRONZE, spec.bronze_table).collect()), key=repr)
    with pytest.raises(UnknownLoadStrategy, match="upsert"):
        load_bronze(bronze(feed, "run-2", T2), spec, lake, "upsert")
    assert sorted(map(tuple, lake.read(BRONZE, spec.bronze_table).collect()), key=repr) == before


def test_new_table_keeps_its_first_schema_on_append(feed, lake):
    spec = feed_spec(feed)
    load_bronze(bronze(feed), spec, lake, APPEND)
    shuffled = bronze(feed, "run-2", T2)
    reordered = shuffled.select(*reversed(shuffled.columns))
    load_bronze(reordered, spec, lake, APPEND)
    stored = lake.read(BRONZE, spec.bronze_table)
    assert stored.columns == bronze(feed).columns


def test_partition_reload_replaces_one_day(spark, feed, data_dir):
    out = bronze_snapshot_partitions(spark, os.path.join(data_dir, "sf0.001"))
    day = latest_snapshot_day(feed.drops)
    by_day = out.groupBy((F.col("snapshot_date") == F.lit(day)).alias("reloaded"), "_pipeline_run_id").count().collect()
    assert {(r.reloaded, r._pipeline_run_id) for r in by_day} == {(True, "run-0002"), (False, "run-0001")}
    assert out.count() == feed.lines.join(feed.drops.select("drop_id"), "drop_id").count()


def test_refresh_stops_before_any_write_when_a_gate_fails(spark, data_dir, tmp_path):
    from rentlake.plans.loads import refresh
    from rentlake.sources.feed import Feed

    # A feed folder whose listing table keeps only 50 of the sf0.001 lines.
    source = os.path.join(data_dir, "sf0.001")
    small = tmp_path / "feed"
    for name in ("listing_drops", "ingest_runs", "dataset_columns", "quality_rules", "data_tests"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(str(small / f"{name}.parquet"))
    spark.read.parquet(os.path.join(source, "rental_listings.parquet")).orderBy("drop_id", "line_no").limit(50).write.parquet(
        str(small / "rental_listings.parquet")
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(IngestGateError):
        refresh(Feed(spark, str(small)), lake)
    assert not os.path.exists(tmp_path / "lake")
