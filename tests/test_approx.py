"""Sketch and sample jobs meet their stated error bounds against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from rentlake.plans import audits, reports
from rentlake.plans.common import open_feed, silver_frame


@pytest.fixture(scope="module")
def feed_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def valid_rents(spark, feed_dir):
    silver = silver_frame(open_feed(spark, feed_dir))
    return silver, silver.where("has_valid_price")


def within(est, exact, rel=0.05, absolute=5):
    return abs(est - exact) <= (rel * exact if exact >= 100 else absolute)


def test_distinct_estimates(spark, feed_dir, valid_rents):
    silver, _ = valid_rents
    exact = {
        r.state: r
        for r in silver.where("state is not null").groupBy("state").agg(
            F.count_distinct("locality").alias("loc"), F.count_distinct("source_url").alias("url"), F.count(F.lit(1)).alias("n")
        ).collect()
    }
    for r in reports.approx_localities_by_state(spark, feed_dir).collect():
        assert r.rows == exact[r.state].n
        assert within(r.est_localities, exact[r.state].loc)
        assert within(r.est_urls, exact[r.state].url)


def test_column_distinct_estimates(spark, feed_dir):
    lines = open_feed(spark, feed_dir).table("rental_listings")
    got = {r.column_name: r for r in audits.column_profile_approx(spark, feed_dir).collect()}
    assert len(got) == len(lines.columns)
    exact = lines.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in lines.columns]).first()
    for c in lines.columns:
        assert got[c].rows == lines.count()
        assert within(got[c].est_distinct, exact[c])


def rank_ok(values, v, p, e):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return v in values and le >= math.ceil((p - e) * n) and lt <= math.floor((p + e) * n)


def test_approx_median_rank_error(spark, feed_dir, valid_rents):
    _, valid = valid_rents
    groups = {}
    for r in valid.select("locality", "state", "weekly_rent").collect():
        groups.setdefault((r.locality, r.state), []).append(r.weekly_rent)
    for r in reports.approx_median_rent_by_suburb(spark, feed_dir).collect():
        values = groups[(r.locality, r.state)]
        assert r.rows == len(values)
        assert rank_ok(values, r.approx_median, 0.5, 0.01)


def test_approx_deciles_rank_error(spark, feed_dir, valid_rents):
    _, valid = valid_rents
    groups = {}
    for r in valid.select("state", "weekly_rent").collect():
        groups.setdefault(r.state, []).append(r.weekly_rent)
    rows = reports.approx_rent_deciles_by_state(spark, feed_dir).collect()
    by_state = {}
    for r in rows:
        assert rank_ok(groups[r.state], r.rent, r.decile / 10, 0.005)
        by_state.setdefault(r.state, []).append((r.decile, r.rent))
    for state, ds in by_state.items():
        ds.sort()
        assert [d for d, _ in ds] == list(range(1, 10))
        assert all(a[1] <= b[1] for a, b in zip(ds, ds[1:]))


def test_sampled_means_are_within_four_standard_errors(spark, feed_dir, valid_rents):
    _, valid = valid_rents
    exact = {r.state: float(r.m) for r in valid.groupBy("state").agg(F.avg("weekly_rent").alias("m")).collect()}
    first = reports.sampled_state_mean_rent(spark, feed_dir).collect()
    again = reports.sampled_state_mean_rent(spark, feed_dir).collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)
    total = sum(r.sampled_rows for r in first)
    assert 0.005 * valid.count() < total < 0.02 * valid.count()
    for r in first:
        if r.sampled_rows >= 200:
            assert abs(r.est_mean - exact[r.state]) <= 4 * r.std_error


def brute_trimmed(values, sigmas=3.0, min_rows=3):
    kept, iterations = list(values), 0
    while len(kept) >= min_rows:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / (len(kept) - 1))
        rest = [x for x in kept if abs(x - m) <= sigmas * s]
        if len(rest) == len(kept):
            break
        kept, iterations = rest, iterations + 1
    return len(kept), iterations, sum(kept) / len(kept)


def test_trimmed_mean_matches_brute_force(spark, data_dir):
    feed_dir = os.path.join(data_dir, "odd")
    valid = silver_frame(open_feed(spark, feed_dir)).where("has_valid_price")
    groups = {}
    for r in valid.select("state", "weekly_rent").collect():
        groups.setdefault(r.state, []).append(float(r.weekly_rent))
    got = {r.state: r for r in reports.trimmed_mean_rent_by_state(spark, feed_dir).collect()}
    assert set(got) == set(groups)
    for state, values in groups.items():
        kept, iterations, mean = brute_trimmed(values)
        assert (got[state].kept_rows, got[state].iterations) == (kept, iterations)
        assert math.isclose(got[state].trimmed_mean, mean, rel_tol=1e-9)
