"""Physical plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import os

from rentlake.operators import gold
from rentlake.operators.bronze import bronze_rows, gate_aggregates
from rentlake.operators.silver import silver_rows
from rentlake.plans.common import feed_spec, open_feed


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def raw_feed(spark, data_dir):
    feed = open_feed(spark, os.path.join(data_dir, "sf0.001"))
    lines = feed.table("rental_listings")
    return feed, lines


def test_silver_is_one_narrow_stage(spark, data_dir):
    feed, lines = raw_feed(spark, data_dir)
    silver = silver_rows(bronze_rows(lines, feed.drops, feed_spec(feed), "r", "2026-03-01T00:00:00Z"))
    plan = plan_of(silver)
    assert "Exchange hashpartitioning" not in plan
    assert "EvalPython" not in plan


def test_gate_pass_reads_only_rule_columns(spark, data_dir):
    feed, lines = raw_feed(spark, data_dir)
    spec = feed_spec(feed)
    bronze = bronze_rows(lines, feed.drops, spec, "r", "2026-03-01T00:00:00Z")
    plan = plan_of(bronze.agg(*gate_aggregates(bronze, spec)))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "price_display" in line]
    assert schemas and all("description" not in s and "amenities" not in s for s in schemas)


def test_gold_pre_aggregates_and_skips_the_manifest(spark, data_dir):
    feed, lines = raw_feed(spark, data_dir)
    silver = silver_rows(bronze_rows(lines, feed.drops, feed_spec(feed), "r", "2026-03-01T00:00:00Z"))
    plan = plan_of(gold.suburb_summary(silver))
    assert "partial_percentile" in plan and "partial_sum" in plan
    assert "Join" not in plan
    assert "EvalPython" not in plan


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from rentlake.__main__ import main

    out = str(tmp_path / "ranking")
    main(["medallion.state_rent_ranking", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
