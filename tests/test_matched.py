"""Datasets loaded side by side, and reports that count a home once."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentlake.operators.matched import matched_rent_index, suburb_property_summary
from rentlake.plans import loads

SILVER = (
    "listingId string, snapshot_date date, delivered_at timestamp, drop_id long, line_no long, "
    "locality string, state string, weekly_rent decimal(18,4), has_valid_price boolean"
)


def line(advert, month, rent, state="NSW", locality="Glen", line_no=1):
    day = dt.date(2026, month, 5)
    return (advert, day, dt.datetime(2026, month, 6), month, line_no, locality, state, Decimal(rent), True)


def test_index_follows_the_same_adverts(spark):
    rows = [
        line("a", 1, 400), line("b", 1, 900), line("a", 2, 440), line("c", 2, 5000),
        line("a", 4, 880), line("d", 4, 100, " "), line("a", 4, 870, line_no=0),
    ]
    found = matched_rent_index(spark.createDataFrame(rows, SILVER)).orderBy("month").collect()
    assert [(r.month.month, r.matched_adverts) for r in found] == [(1, 0), (2, 1), (4, 0)]
    assert [r.rent_index for r in found] == pytest.approx([100, 110, 110])
    assert found[1].link == pytest.approx(1.1) and found[2].link is None


def test_property_counts_once_where_it_was_last_seen(spark):
    rows = [line("a", 1, 400), line("a", 1, 400), line("b", 2, 500, None, "Hill"), line("c", 1, 300)]
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "listingId string, cluster_id string")
    found = suburb_property_summary(spark.createDataFrame(rows, SILVER), clusters).orderBy("locality").collect()
    assert [tuple(r) for r in found] == [("Glen", "NSW", 1, 1, 300, 300), ("Hill", None, 1, 3, 500, 500)]


def test_refused_dataset_leaves_the_others_loaded(spark, small_feed, tmp_path):
    for name in os.listdir(small_feed):
        if name != "quality_rules.parquet":
            os.symlink(os.path.join(small_feed, name), tmp_path / name)
    rules = spark.read.parquet(os.path.join(small_feed, "quality_rules.parquet"))
    legacy = (F.col("dataset") == "rental_listings_legacy") & (F.col("check_type") == "min_row_count")
    strict = rules.withColumn("threshold", F.when(legacy, 10**9).otherwise(F.col("threshold")))
    strict.withColumn("action", F.when(legacy, "raise_error").otherwise(F.col("action"))).write.parquet(f"{tmp_path}/quality_rules.parquet")
    stored = loads.bronze_ingest_all_datasets(spark, str(tmp_path))
    assert [r.dataset for r in stored.select("dataset").distinct().collect()] == ["rental_listings"]
