"""Loads that are repeated, partial or changed between runs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentlake.functions.stats import round_half_up, sample_stddev
from rentlake.operators import market
from rentlake.plans import loads
from rentlake.plans.common import feed_spec, open_feed, silver_frame
from rentlake.plans.loads import gold_incremental_refresh, resume_pending
from rentlake.session import fresh_lake
from rentlake.sources.feed import Feed

TABLES = ("rental_listings", "listing_drops", "ingest_runs", "dataset_columns", "quality_rules", "data_tests")


@pytest.fixture
def own_feed(spark, small_feed, tmp_path):
    """A copy of the feed whose tables a test may replace."""

    def write(**changes):
        for name in TABLES:
            table = spark.read.parquet(f"{small_feed}/{name}.parquet")
            changes.get(name, lambda df: df)(table).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_second_resume_adds_nothing(spark, small_feed):
    feed, lake = open_feed(spark, small_feed), fresh_lake(spark, "twice")
    first = resume_pending(feed, lake).count()
    assert first > 0
    assert resume_pending(feed, lake).count() == first


@pytest.mark.parametrize("stopped", ["load_bronze", "record_planned_runs"])
def test_stopped_resume_is_finished_once(spark, small_feed, monkeypatch, stopped):
    feed, lake = open_feed(spark, small_feed), fresh_lake(spark, "stopped")
    calls, step = [], getattr(loads, stopped)

    def stops(*args, **kwargs):  # before the rows are written, or before their runs are recorded
        calls.append(stopped)
        if len(calls) == (1 if stopped == "load_bronze" else 2):
            raise KeyboardInterrupt
        return step(*args, **kwargs)

    monkeypatch.setattr(loads, stopped, stops)
    with pytest.raises(KeyboardInterrupt):
        resume_pending(feed, lake)
    expected = resume_pending(feed, fresh_lake(spark, "whole")).count()
    assert resume_pending(feed, lake).count() == expected
    assert resume_pending(feed, lake).count() == expected


@pytest.mark.parametrize("lines", [5, 0])
def test_few_or_no_pending_lines_are_no_error(spark, small_feed, own_feed, lines):
    runs = spark.read.parquet(f"{small_feed}/ingest_runs.parquet").where("status = 'success'")
    drops = spark.read.parquet(f"{small_feed}/listing_drops.parquet")
    pending = drops.join(runs, "drop_id", "left_anti").agg(F.min("drop_id")).first()[0]

    def few(df):
        rows = df.where(F.col("drop_id") == pending).dropDuplicates(["line_no"]).orderBy("line_no").limit(lines)
        return df.join(runs, "drop_id", "left_semi").select(*df.columns).union(rows)

    assert resume_pending(open_feed(spark, own_feed(rental_listings=few)), fresh_lake(spark, "few")).count() == lines


def test_changed_rules_take_effect(spark, own_feed):
    folder = own_feed()
    before = len(feed_spec(open_feed(spark, folder)).rules)
    own_feed(quality_rules=lambda df: df.where("rule != 'none'").limit(1))
    assert before > len(feed_spec(Feed(spark, folder)).rules)


def test_deviation_is_rounded_once(spark):
    rents = spark.createDataFrame([(Decimal("400.0000"),), (Decimal("538.6000"),)], "r decimal(18,4)")
    assert rents.agg(round_half_up(sample_stddev(F.col("r")), 2)).first()[0] == Decimal("98.00")


def test_same_seed_same_sample_for_any_partitioning(spark, small_feed):
    silver = silver_frame(open_feed(spark, small_feed), keep=("drop_id", "line_no")).cache()
    samples = [
        sorted(map(str, market.sampled_state_mean_rent(silver.repartition(n), 0.1).select("state", "sampled_rows").collect()))
        for n in (4, 16)
    ]
    assert samples[0] == samples[1]


def test_reconciled_loads_share_the_clean_rows(spark, data_dir, monkeypatch):
    sources, load = [], loads.load_bronze
    monkeypatch.setattr(loads, "load_bronze", lambda bronze, *args: sources.append(set(bronze.inputFiles())) or load(bronze, *args))
    rows = loads.load_reconcile(spark, f"{data_dir}/sf0.001").collect()
    assert [row.target_rows // row.rows_written for row in rows] == [1, 1, 2]
    assert len(sources) == 3 and all("/bronze-rows-" in path for files in sources for path in files)
