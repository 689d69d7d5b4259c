"""Bronze: map delivered columns, clean text, stamp lineage, flag quality.

Bronze keeps every delivered line, repeats included; rows are flagged, never
dropped.  The whole transformation is one narrow projection (no shuffle), so
it fuses into a single scan stage; the only join attaches the file name from
the delivery manifest.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import null_if_token, strip_markup, strip_whitespace
from rentlake.sources.feed import lines_with_files
from rentlake.sources.lake import BRONZE, Lake, LoadResult, check_strategy
from rentlake.spec import (
    DEFAULT_MIN_ROWS,
    MIN_ROW_COUNT,
    NOT_EMPTY_STRING,
    NOT_NULL,
    RAISE_ERROR,
    DatasetSpec,
    QualityRule,
)

log = logging.getLogger(__name__)


class IngestGateError(RuntimeError):
    """A pre-load gate failed; nothing was written."""


def timestamp_literal(value: datetime | str) -> Column:
    """A timestamp literal for a run-level instant (an aware datetime or an
    ISO-8601 string with an offset), independent of the session time zone."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        value = value.isoformat()
    return F.lit(value).cast("timestamp")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces with '_', lower-case, then strip ('Listed Date' ->
    'listed_date'; a leading space becomes '_')."""
    return df.toDF(*[c.replace(" ", "_").lower().strip() for c in df.columns])


def map_columns(df: DataFrame, spec: DatasetSpec, keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Select the mapped columns by exact, case-sensitive header name and
    rename them; a mapped header the frame lacks becomes an all-NULL column.

    Returns the mapped frame (``keep`` columns first) and the missing headers.
    Spark resolves names case-insensitively, so presence is tested against
    the frame's exact column names before any column is referenced.
    """
    present = set(df.columns)
    cols, missing = [], []
    for m in spec.columns:
        if m.csv_name in present:
            cols.append(F.col(f"`{m.csv_name}`").cast("string").alias(m.target_name))
        else:
            cols.append(F.lit(None).cast("string").alias(m.target_name))
            missing.append(m.csv_name)
    if missing:
        log.warning("%s: mapped headers absent from the input: %s", spec.name, ", ".join(missing))
    return df.select(*[F.col(k) for k in keep], *cols), missing


def clean_cell(c: Column, strip_html: bool = True) -> Column:
    """Null tokens become NULL; otherwise markup is removed (when enabled) and
    Unicode whitespace stripped.  A blank cell becomes '', never NULL."""
    value = null_if_token(c)
    if strip_html:
        value = strip_markup(value)
    return strip_whitespace(value)


def rule_message(rule: QualityRule, df_columns: list[str]) -> Column | None:
    """The warning a row-level rule attaches to a row, or None when the rule
    cannot run (unsupported check type or a column the frame lacks)."""
    if rule.column is None or rule.column not in df_columns:
        return None
    c = F.col(rule.column)
    if rule.check_type == NOT_NULL:
        return F.when(c.isNull(), F.lit(f"WARN:{rule.rule}:null_{rule.column}"))
    if rule.check_type == NOT_EMPTY_STRING:
        return F.when(
            c.isNull() | (strip_whitespace(c) == F.lit("")),
            F.lit(f"WARN:{rule.rule}:empty_{rule.column}"),
        )
    return None


def warnings_column(df_columns: list[str], rules) -> Column:
    """'|'-joined warnings of a row in rule order; '' when clean."""
    messages = [m for m in (rule_message(r, df_columns) for r in rules) if m is not None]
    if not messages:
        return F.lit("")
    return F.concat_ws("|", *messages)


def bronze_rows(
    lines: DataFrame,
    drops: DataFrame | None,
    spec: DatasetSpec,
    run_id: str,
    loaded_at: datetime | str,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Bronze rows of delivered lines: the mapped columns cleaned, then
    ``_ingested_at``, ``_source_file`` (the delivered file's name),
    ``_pipeline_run_id`` and ``_dq_warnings``.

    ``keep`` names extra line or manifest columns (``drop_id``, ``line_no``,
    ``snapshot_date`` ...) to carry after the Bronze columns.  With
    ``drops=None`` the lines already carry their file's ``file_name``.
    """
    if drops is None:
        joined = lines
    else:
        manifest_cols = tuple(c for c in keep if c in drops.columns and c not in ("drop_id", *lines.columns))
        joined = lines_with_files(lines, drops, "file_name", *manifest_cols)
    carried = tuple(dict.fromkeys(("file_name", *keep)))
    mapped, _ = map_columns(joined, spec, keep=carried)
    cleaned = mapped.select(
        *[F.col(k) for k in carried],
        *[clean_cell(F.col(t), spec.strip_html).alias(t) for t in spec.target_names],
    )
    named = normalize_column_names(cleaned)
    targets = [t.replace(" ", "_").lower().strip() for t in spec.target_names]
    stamped = named.select(
        *[F.col(t) for t in targets],
        timestamp_literal(loaded_at).alias("_ingested_at"),
        F.col("file_name").alias("_source_file"),
        F.lit(run_id).alias("_pipeline_run_id"),
        *[F.col(k) for k in keep],
    )
    return stamped.withColumn("_dq_warnings", warnings_column(targets, spec.row_rules)).select(
        *targets, "_ingested_at", "_source_file", "_pipeline_run_id", "_dq_warnings", *keep
    )


def bronze_columns(spec: DatasetSpec) -> list[str]:
    return [*spec.target_names, "_ingested_at", "_source_file", "_pipeline_run_id", "_dq_warnings"]


@dataclass(frozen=True)
class GateFigures:
    total_rows: int
    warned_rows: int
    null_key_rows: int
    frame_null_rows: int
    flagged: dict[str, int]

    @property
    def null_rate(self) -> float:
        return self.null_key_rows / self.total_rows if self.total_rows else 0.0


def gate_aggregates(bronze: DataFrame, spec: DatasetSpec) -> list[Column]:
    """Aggregates behind every pre-load gate, for one pass over Bronze.

    Only the rule, key and audit columns are referenced, so the scan reads
    just those columns and cleans just those cells.
    """
    cols = bronze.columns
    aggs = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_dq_warnings") != F.lit("")).alias("warned_rows"),
        (
            F.count_if(F.col(spec.key_column).isNull())
            if spec.key_column in cols
            else F.lit(0).cast("bigint")
        ).alias("null_key_rows"),
        F.count_if(F.col("_ingested_at").isNull() | F.col("_pipeline_run_id").isNull()).alias(
            "frame_null_rows"
        ),
    ]
    for i, rule in enumerate(spec.row_rules):
        msg = rule_message(rule, cols)
        if msg is not None:
            aggs.append(F.count_if(msg.isNotNull()).alias(f"flag_{i}"))
    return aggs


def gate_figures(bronze: DataFrame, spec: DatasetSpec) -> GateFigures:
    row = bronze.agg(*gate_aggregates(bronze, spec)).first()
    flagged = {}
    for i, rule in enumerate(spec.row_rules):
        key = f"flag_{i}"
        if key in row.asDict():
            flagged[rule.rule] = int(row[key])
    return GateFigures(
        int(row.total_rows), int(row.warned_rows), int(row.null_key_rows), int(row.frame_null_rows), flagged
    )


def enforce_gates(
    figures: GateFigures, spec: DatasetSpec, required: list[str], present: list[str], whole: bool = True
) -> None:
    """Raise before any write when a blocking gate fails; log the rest.

    The least number of rows is asked of a ``whole`` dataset only, not of the
    few files that a partial load brings.
    """
    for rule, n in figures.flagged.items():
        log.info("%s: rule %s flagged %d rows", spec.name, rule, n)
    for rule in spec.rules:
        if not rule.supported:
            log.warning("%s: rule %s has unsupported check %r; skipped", spec.name, rule.rule, rule.check_type)
    log.info("%s: %d rows, %d with warnings", spec.name, figures.total_rows, figures.warned_rows)
    min_rules = spec.min_row_rules or [QualityRule("row_count_minimum", None, MIN_ROW_COUNT, DEFAULT_MIN_ROWS, RAISE_ERROR)]
    for rule in min_rules if whole else []:
        threshold = DEFAULT_MIN_ROWS if rule.threshold is None else rule.threshold
        if figures.total_rows < threshold:
            msg = f"{spec.name}: {figures.total_rows} rows is below the minimum of {threshold} ({rule.rule})"
            if rule.action == RAISE_ERROR:
                raise IngestGateError(msg)
            log.warning(msg)
    if figures.null_rate > spec.null_rate_limit:
        log.warning(
            "%s: %.1f%% of %s values are NULL (limit %.0f%%)",
            spec.name,
            100 * figures.null_rate,
            spec.key_column,
            100 * spec.null_rate_limit,
        )
    absent = [c for c in required if c not in present]
    if figures.total_rows == 0 or figures.frame_null_rows or absent:
        raise IngestGateError(
            f"{spec.name}: frame contract broken (rows={figures.total_rows}, "
            f"rows without load time or run id={figures.frame_null_rows}, missing columns={absent})"
        )


@dataclass(frozen=True)
class IngestResult:
    gates: GateFigures
    load: LoadResult


def load_bronze(
    bronze: DataFrame,
    spec: DatasetSpec,
    lake: Lake,
    strategy: str | None = None,
    table: str | None = None,
    whole: bool = True,
) -> IngestResult:
    """Gate, then load Bronze rows into ``bronze.<table>``.

    The strategy is checked first and the gates are evaluated in one
    aggregate pass, so a failure leaves the target untouched.  Then the layer
    and table are created if absent and the rows written by the strategy,
    and the target is counted against the rows written.
    """
    strategy = strategy or spec.load_strategy
    check_strategy(strategy)
    figures = gate_figures(bronze, spec)
    required = [spec.key_column, "_ingested_at", "_source_file", "_pipeline_run_id", "_dq_warnings"]
    enforce_gates(figures, spec, required, bronze.columns, whole)
    result = lake.load(bronze.select(*bronze_columns(spec)), BRONZE, table or spec.bronze_table, strategy)
    return IngestResult(figures, result)
