"""Data-quality operators: rule flags, load gates, declared data tests and
source freshness.

Each returns a DataFrame.  Rule and test declarations come from fixed-size
configuration tables; every check is folded into one aggregate per table, so
a table is scanned once however many tests it carries.
"""

from __future__ import annotations

from collections import OrderedDict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.bronze import rule_message, timestamp_literal
from rentlake.spec import DEFAULT_MIN_ROWS, MIN_ROW_COUNT, DatasetSpec

NOT_NULL_TEST = "not_null"
UNIQUE_TEST = "unique"
ACCEPTED_VALUES_TEST = "accepted_values"

FRESHNESS_WARN_HOURS = 25
FRESHNESS_ERROR_HOURS = 48


def rows_of(one_row: DataFrame, rows: list[dict[str, Column]]) -> DataFrame:
    """Turn a one-row aggregate into several report rows in a single pass:
    each dict gives the columns of one output row, as expressions over the
    aggregate's columns."""
    structs = [F.struct(*[v.alias(k) for k, v in r.items()]) for r in rows]
    return one_row.select(F.inline(F.array(*structs)))


def rule_flags(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per configured rule: how many Bronze rows it flags.

    Row rules only warn, so they always pass; a minimum-row-count rule
    passes when the row count reaches its threshold.  Unsupported check
    types, and rules on a column Bronze lacks, are reported as skipped.
    """
    cols = bronze.columns
    aggs = [F.count(F.lit(1)).alias("n")]
    plan = []
    for i, rule in enumerate(spec.rules):
        msg = rule_message(rule, cols)
        if msg is not None:
            aggs.append(F.count_if(msg.isNotNull()).alias(f"f{i}"))
            plan.append((rule, "checked", F.col(f"f{i}"), F.lit(True)))
        elif rule.check_type == MIN_ROW_COUNT:
            threshold = DEFAULT_MIN_ROWS if rule.threshold is None else rule.threshold
            plan.append((rule, "checked", F.lit(None).cast("bigint"), F.col("n") >= F.lit(threshold)))
        else:
            plan.append((rule, "skipped", F.lit(None).cast("bigint"), F.lit(None).cast("boolean")))
    one = bronze.agg(*aggs)
    return rows_of(
        one,
        [
            OrderedDict(
                rule=F.lit(rule.rule),
                check_type=F.lit(rule.check_type),
                status=F.lit(status),
                flagged_rows=flagged.cast("bigint"),
                passed=passed.cast("boolean"),
            )
            for rule, status, flagged, passed in plan
        ],
    )


def gate_summary(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The pre-load gate figures and verdicts as one row."""
    min_rules = spec.min_row_rules
    threshold = DEFAULT_MIN_ROWS
    if min_rules and min_rules[0].threshold is not None:
        threshold = min_rules[0].threshold
    key = F.col(spec.key_column) if spec.key_column in bronze.columns else F.lit(None)
    one = bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_dq_warnings") != F.lit("")).alias("warned_rows"),
        F.count_if(key.isNull()).alias("null_locality_rows"),
        F.count_if(F.col("_ingested_at").isNull() | F.col("_pipeline_run_id").isNull()).alias("frame_nulls"),
    )
    rate = F.when(F.col("total_rows") > 0, F.col("null_locality_rows") / F.col("total_rows"))
    return one.select(
        "total_rows",
        "warned_rows",
        "null_locality_rows",
        rate.cast("double").alias("locality_null_rate"),
        (F.col("total_rows") >= F.lit(threshold)).alias("row_count_ok"),
        F.coalesce(rate > F.lit(spec.null_rate_limit), F.lit(False)).alias("null_rate_warning"),
        ((F.col("total_rows") > 0) & (F.col("frame_nulls") == 0)).alias("frame_ok"),
    )


def _test_failures(df: DataFrame, test) -> tuple[str, Column | None, DataFrame | None]:
    """How to count one test's failures: an aggregate over the table, or a
    separate one-row frame (uniqueness needs its own grouping)."""
    if test.column_name not in df.columns:
        return "missing", None, None
    c = F.col(test.column_name)
    if test.test_type == NOT_NULL_TEST:
        return "agg", F.count_if(c.isNull()), None
    if test.test_type == ACCEPTED_VALUES_TEST:
        values = list(test.accepted_values or [])
        bad = F.when(c.isNotNull() & ~c.isin(*values), c) if values else F.when(c.isNotNull(), c)
        return "agg", F.count_distinct(bad), None
    if test.test_type == UNIQUE_TEST:
        dupes = df.where(c.isNotNull()).groupBy(c).count().where(F.col("count") > 1)
        return "frame", None, dupes.agg(F.count(F.lit(1)).alias("failures"))
    return "missing", None, None


def data_test_report(models: dict[str, DataFrame], tests: DataFrame) -> DataFrame:
    """Evaluate declared data tests over the given tables.

    ``tests`` has one row per test (``test_name``, ``model``,
    ``column_name``, ``test_type``, ``accepted_values``, ``severity``).
    Failures: NULL rows for ``not_null``; distinct non-NULL values occurring
    more than once for ``unique``; distinct non-NULL values outside the list
    for ``accepted_values``.  A test on an unknown table or column reports
    NULL failures and fails.
    """
    declared = tests.select("test_name", "model", "column_name", "test_type", "accepted_values").collect()
    parts: list[DataFrame] = []
    by_model: dict[str, list] = OrderedDict()
    for t in declared:
        by_model.setdefault(t.model, []).append(t)
    for model, model_tests in by_model.items():
        df = models.get(model)
        aggs, rows = [], []
        for i, t in enumerate(model_tests):
            kind, agg, frame = ("missing", None, None) if df is None else _test_failures(df, t)
            if kind == "agg":
                aggs.append(agg.alias(f"t{i}"))
                rows.append(OrderedDict(test_name=F.lit(t.test_name), failures=F.col(f"t{i}").cast("bigint")))
            elif kind == "frame":
                parts.append(frame.select(F.lit(t.test_name).alias("test_name"), F.col("failures").cast("bigint")))
            else:
                rows.append(OrderedDict(test_name=F.lit(t.test_name), failures=F.lit(None).cast("bigint")))
        if rows:
            base = df.agg(*aggs) if aggs else tests.sparkSession.range(1)
            parts.append(rows_of(base, rows))
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    report = tests.select("test_name", "model", "column_name", "test_type").join(failures, "test_name", "left")
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return report.select("test_name", "model", "column_name", "test_type", "failures", status.alias("status"))


def freshness(
    runs: DataFrame,
    as_of: datetime | str,
    warn_after_hours: float = FRESHNESS_WARN_HOURS,
    error_after_hours: float = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Grade the age of the newest successful load against ``as_of``.

    'error' beyond ``error_after_hours``, 'warn' beyond ``warn_after_hours``,
    else 'pass' (a limit itself gets the milder grade); with no successful
    load the age is NULL and the grade is 'error'.
    """
    done = runs.where(F.col("status") == F.lit("success"))
    return table_freshness(done, "finished_at", as_of, warn_after_hours, error_after_hours)


def table_freshness(
    table: DataFrame,
    loaded_at: str,
    as_of: datetime | str,
    warn_after_hours: float = FRESHNESS_WARN_HOURS,
    error_after_hours: float = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Grade any table by the greatest time in its ``loaded_at`` column, as ``freshness`` does."""
    newest = table.agg(F.max(loaded_at).alias("loaded_at"))
    age = (F.unix_micros(timestamp_literal(as_of)) - F.unix_micros(F.col("loaded_at"))) / F.lit(3_600_000_000.0)
    graded = newest.select("loaded_at", age.cast("double").alias("age_hours"))
    status = (
        F.when(F.col("age_hours").isNull(), F.lit("error"))
        .when(F.col("age_hours") > F.lit(float(error_after_hours)), F.lit("error"))
        .when(F.col("age_hours") > F.lit(float(warn_after_hours)), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return graded.select("loaded_at", "age_hours", status.alias("status"))
