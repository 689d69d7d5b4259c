"""Gate and freshness boundaries on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from rentlake.operators.quality import freshness, gate_summary
from rentlake.spec import DatasetSpec, QualityRule

SPEC = DatasetSpec(
    name="rental_listings",
    columns=(),
    rules=(QualityRule("row_count_minimum", None, "min_row_count", 100, "raise_error"),),
)
T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def bronze(spark, rows: int, null_localities: int):
    # Made-up Bronze rows: only the columns the gates read.
    data = [(None if i < null_localities else f"Suburb {i}", T, "run-1", "") for i in range(rows)]
    return spark.createDataFrame(data, "locality string, _ingested_at timestamp, _pipeline_run_id string, _dq_warnings string")


@pytest.mark.parametrize(
    "rows,nulls,count_ok,rate_warning",
    [(100, 20, True, False), (100, 21, True, True), (99, 0, False, False), (100, 0, True, False)],
)
def test_gate_boundaries(spark, rows, nulls, count_ok, rate_warning):
    r = gate_summary(bronze(spark, rows, nulls), SPEC).first()
    assert (r.total_rows, r.null_locality_rows, r.row_count_ok, r.null_rate_warning, r.frame_ok) == (
        rows, nulls, count_ok, rate_warning, True
    )


@pytest.mark.parametrize(
    "hours,status",
    [(24, "pass"), (25, "pass"), (26, "warn"), (48, "warn"), (49, "error")],
)
def test_freshness_grades(spark, hours, status):
    as_of = T + dt.timedelta(hours=hours)
    # Made-up load attempts: one success at T, one later failure, one stopped run.
    runs = spark.createDataFrame(
        [("a", T, "success"), ("b", T + dt.timedelta(hours=1), "failed"), ("c", None, "running")],
        "run_id string, finished_at timestamp, status string",
    )
    r = freshness(runs, as_of).first()
    assert (r.age_hours, r.status) == (float(hours), status)


def test_freshness_without_success_is_an_error(spark):
    runs = spark.createDataFrame([("b", T, "failed")], "run_id string, finished_at timestamp, status string")
    r = freshness(runs, T).first()
    assert (r.loaded_at, r.age_hours, r.status) == (None, None, "error")
