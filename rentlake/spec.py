"""Dataset specifications: column map, row and table quality rules, load options.

A spec is built from the fixed-size configuration tables (``dataset_columns``
and ``quality_rules``).  Those tables hold a few dozen rows whatever the size
of the feed, so they are read to the driver once and turned into Column
expressions; the listing rows themselves never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRUNCATE_AND_INSERT = "truncate_and_insert"
APPEND = "append"
LOAD_STRATEGIES = (TRUNCATE_AND_INSERT, APPEND)

NOT_NULL = "not_null"
NOT_EMPTY_STRING = "not_empty_string"
MIN_ROW_COUNT = "min_row_count"
ROW_CHECKS = (NOT_NULL, NOT_EMPTY_STRING)
SUPPORTED_CHECKS = (NOT_NULL, NOT_EMPTY_STRING, MIN_ROW_COUNT)

RAISE_ERROR = "raise_error"
LOG_WARNING = "log_warning"

DEFAULT_MIN_ROWS = 100
DEFAULT_NULL_RATE_LIMIT = 0.2

# Audit columns appended to every Bronze row, in order.
AUDIT_COLUMNS = ("_ingested_at", "_source_file", "_pipeline_run_id", "_dq_warnings")


@dataclass(frozen=True)
class ColumnMapping:
    position: int
    csv_name: str
    target_name: str


@dataclass(frozen=True)
class QualityRule:
    rule: str
    column: str | None
    check_type: str
    threshold: int | None = None
    action: str = LOG_WARNING

    @property
    def supported(self) -> bool:
        return self.check_type in SUPPORTED_CHECKS


@dataclass(frozen=True)
class DatasetSpec:
    """Everything ingestion needs to know about one dataset."""

    name: str
    columns: tuple[ColumnMapping, ...]
    rules: tuple[QualityRule, ...] = ()
    load_strategy: str = TRUNCATE_AND_INSERT
    strip_html: bool = True
    key_column: str = "locality"
    null_rate_limit: float = DEFAULT_NULL_RATE_LIMIT
    bronze_table: str = "rental_listings"
    extra: dict = field(default_factory=dict)

    @property
    def target_names(self) -> list[str]:
        return [c.target_name for c in self.columns]

    @property
    def row_rules(self) -> list[QualityRule]:
        return [r for r in self.rules if r.check_type in ROW_CHECKS]

    @property
    def min_row_rules(self) -> list[QualityRule]:
        return [r for r in self.rules if r.check_type == MIN_ROW_COUNT]


def _first_occurrences(rows, key) -> list:
    """Drop repeated config rows (copies), keeping first-occurrence order."""
    seen, kept = set(), []
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            kept.append(r)
    return kept


def load_spec(column_map: DataFrame, rules: DataFrame, dataset: str, **options) -> DatasetSpec:
    """Build the spec of ``dataset`` from the configuration tables.

    Repeated configuration rows are copies and count once.  Columns follow
    their configured position; rules are ordered by name, which is the order
    their warnings are joined in.
    """
    cols = (
        column_map.where(F.col("dataset") == dataset)
        .select("position", "csv_name", "target_name")
        .distinct()
        .orderBy("position")
        .collect()
    )
    # The rules table carries no order column, so rules run (and their
    # warnings join) in rule-name order, whatever the table's row order.
    rule_rows = sorted(
        _first_occurrences(
            rules.where(F.col("dataset") == dataset)
            .select("rule", "column_name", "check_type", "threshold", "action")
            .collect(),
            ["rule"],
        ),
        key=lambda r: r.rule,
    )
    return DatasetSpec(
        name=dataset,
        columns=tuple(ColumnMapping(int(r.position), r.csv_name, r.target_name) for r in cols),
        rules=tuple(
            QualityRule(
                r.rule,
                r.column_name,
                r.check_type,
                None if r.threshold is None else int(r.threshold),
                r.action,
            )
            for r in rule_rows
        ),
        **options,
    )
