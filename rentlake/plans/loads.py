"""Load scenarios and refreshes, each ``(spark, tables_dir)``.

Every job works in a new lake under the session's shared folder, so it
starts from empty targets, and returns what it stored, read back.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import quality, typed_bronze, unmapped
from rentlake.operators.bronze import IngestGateError, bronze_columns, load_bronze, timestamp_literal
from rentlake.operators.incremental import refresh_touched_states
from rentlake.operators.silver import silver_rows
from rentlake.operators.gold import property_type_summary, state_summary, suburb_summary
from rentlake.plans.common import (
    DEFAULT_CUTOFF,
    DEFAULT_LOAD_TIME,
    DEFAULT_RUN_ID,
    SECOND_LOAD_TIME,
    SECOND_RUN_ID,
    bronze_frame,
    feed_spec,
    open_feed,
)
from rentlake.plans.medallion import GOLD_TABLES, SILVER_TABLE, build_models
from rentlake.session import ensure_checkpoint_dir, fresh_lake, stored
from rentlake.sources.feed import Feed
from rentlake.sources.lake import BRONZE, GOLD, SILVER, Lake, UnknownLoadStrategy
from rentlake.spec import APPEND, TRUNCATE_AND_INSERT

log = logging.getLogger(__name__)

META = "meta"
RUNS_TABLE = "ingest_runs"
PLANNED_TABLE = "planned_runs"


def bronze_append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two append loads of the same feed: every line lands twice."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    lake = fresh_lake(spark, "append")
    load_bronze(bronze_frame(feed, spec, DEFAULT_RUN_ID, DEFAULT_LOAD_TIME), spec, lake, APPEND)
    load_bronze(bronze_frame(feed, spec, SECOND_RUN_ID, SECOND_LOAD_TIME), spec, lake, APPEND)
    return lake.read(BRONZE, spec.bronze_table)


def bronze_ingest_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed once for every configured dataset, each in its own Bronze
    table by its own column map and rules, and return all stored rows.

    A dataset that a gate refuses is logged and leaves its table unwritten;
    the others are loaded all the same.
    """
    feed = open_feed(spark, tables_dir)
    lake = fresh_lake(spark, "datasets")
    landed = None
    for name in sorted(row[0] for row in feed.column_map.select("dataset").distinct().collect()):
        spec = feed_spec(feed, name, bronze_table=name)
        rows = bronze_frame(feed, spec)
        try:
            load_bronze(rows, spec, lake, TRUNCATE_AND_INSERT)
            rows = lake.read(BRONZE, name)
        except IngestGateError as err:
            log.error("dataset %s not loaded: %s", name, err)
            rows = rows.where("false")
        named = rows.select(F.lit(name).alias("dataset"), *bronze_columns(spec))
        landed = named if landed is None else landed.unionByName(named, allowMissingColumns=True)
    return landed


def bronze_upsert_rejected(spark: SparkSession, tables_dir: str, strategy: str = "upsert") -> DataFrame:
    """A load with an unsupported strategy fails and leaves Bronze as it was."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    lake = fresh_lake(spark, "upsert")
    load_bronze(bronze_frame(feed, spec), spec, lake, TRUNCATE_AND_INSERT)
    try:
        load_bronze(bronze_frame(feed, spec, SECOND_RUN_ID, SECOND_LOAD_TIME), spec, lake, strategy)
    except UnknownLoadStrategy as err:
        log.warning("load rejected: %s", err)
    else:
        raise RuntimeError(f"load strategy {strategy!r} was accepted")
    return lake.read(BRONZE, spec.bronze_table)


def pending_drops(drops: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered files without a successful load attempt (stopped attempts
    count as not done; files never attempted are pending)."""
    done = runs.where(F.col("status") == F.lit("success")).select("drop_id")
    return drops.join(done, "drop_id", "left_anti")


def _rows(lake: Lake, table: str) -> int:
    return lake.read(BRONZE, table).count() if lake.exists(BRONZE, table) else 0


def record_planned_runs(lake: Lake, table: str) -> None:
    """Log the planned runs whose rows have reached Bronze.

    A load writes its plan, then its rows in one commit, then this log.  If it
    stopped in between, the table's growth since the plan tells whether the
    rows arrived.  Expects one load at a time.
    """
    if not lake.exists(META, PLANNED_TABLE):
        return
    planned = lake.read(META, PLANNED_TABLE)
    if lake.exists(META, RUNS_TABLE):
        planned = planned.join(lake.read(META, RUNS_TABLE).select("drop_id"), "drop_id", "left_anti")
    landed = stored(planned.where(F.col("rows_before") < _rows(lake, table)).drop("rows_before"), "landed-runs")
    if not landed.isEmpty():
        landed.write.mode("append").parquet(lake.path(META, RUNS_TABLE))


def resume_pending(feed: Feed, lake: Lake, run_id: str = DEFAULT_RUN_ID, loaded_at=DEFAULT_LOAD_TIME) -> DataFrame:
    """Append the Bronze rows of every pending file and record one new
    successful run per loaded file.  Returns the appended rows' table.

    Runs recorded in the lake count as well as the feed's own log, so a
    second resume adds nothing, also when the first was stopped before its
    runs were recorded; with nothing pending the table stays as it is.
    """
    spec = feed_spec(feed)
    record_planned_runs(lake, spec.bronze_table)
    pending = pending_drops(feed.drops, feed.runs).select("drop_id")
    if lake.exists(META, RUNS_TABLE):
        pending = pending_drops(pending, lake.read(META, RUNS_TABLE))
    # Held as rows: the run log they are read from is appended to below.
    pending = stored(pending, "pending-files")
    if feed.lines.join(pending, "drop_id", "left_semi").isEmpty():
        lake.ensure_table(bronze_frame(feed, spec).select(*bronze_columns(spec)).schema, BRONZE, spec.bronze_table)
        return lake.read(BRONZE, spec.bronze_table)
    lines = feed.lines.join(pending, "drop_id", "left_semi")
    bronze = bronze_frame(feed, spec, run_id, loaded_at, keep=("drop_id",), lines=lines)
    written = bronze.groupBy("drop_id").agg(F.count(F.lit(1)).alias("rows_written"))
    runs = written.select(
        F.concat(F.lit(f"{run_id}-"), F.col("drop_id").cast("string")).alias("run_id"),
        "drop_id",
        timestamp_literal(loaded_at).alias("started_at"),
        timestamp_literal(loaded_at).alias("finished_at"),
        F.lit("success").alias("status"),
        F.lit(APPEND).alias("load_strategy"),
        F.col("rows_written").cast("bigint"),
        F.lit(_rows(lake, spec.bronze_table)).cast("bigint").alias("rows_before"),
    )
    lake.materialize(runs, META, PLANNED_TABLE)
    load_bronze(bronze.select(*bronze_columns(spec)), spec, lake, APPEND, whole=False)
    record_planned_runs(lake, spec.bronze_table)
    return lake.read(BRONZE, spec.bronze_table)


def bronze_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only the delivered files that have no successful load yet."""
    return resume_pending(open_feed(spark, tables_dir), fresh_lake(spark, "resume"))


def latest_snapshot_day(drops: DataFrame) -> date:
    return drops.agg(F.max("snapshot_date")).first()[0]


def load_by_snapshot_day(feed: Feed, lake: Lake, day: date | None, run_id: str, loaded_at) -> None:
    """Write Bronze partitioned by snapshot day; with ``day`` given, only that
    day's files are loaded and only that day's partition is replaced."""
    spec = feed_spec(feed)
    lines = feed.lines
    if day is not None:
        files = feed.drops.where(F.col("snapshot_date") == F.lit(day)).select("drop_id")
        lines = lines.join(files, "drop_id", "left_semi")
    bronze = bronze_frame(feed, spec, run_id, loaded_at, keep=("snapshot_date",), lines=lines)
    figures = quality.gate_summary(bronze, spec).first()
    if day is None and not figures.row_count_ok:
        raise RuntimeError(f"{spec.name}: {figures.total_rows} rows is below the minimum row count")
    lake.replace_partitions(bronze.select(*bronze_columns(spec), "snapshot_date"), BRONZE, spec.bronze_table, "snapshot_date")


def bronze_snapshot_partitions(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    """Store Bronze by snapshot day, then reload one day (by default the
    newest) with a second run, replacing only that day's partition."""
    feed = open_feed(spark, tables_dir)
    lake = fresh_lake(spark, "partitions")
    load_by_snapshot_day(feed, lake, None, DEFAULT_RUN_ID, DEFAULT_LOAD_TIME)
    reload_day = day or latest_snapshot_day(feed.drops)
    load_by_snapshot_day(feed, lake, reload_day, SECOND_RUN_ID, SECOND_LOAD_TIME)
    reloaded = lake.spark.read.option("basePath", lake.path(BRONZE, "rental_listings")).parquet(
        lake.path(BRONZE, "rental_listings")
    )
    return reloaded.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))


def load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate, truncate, append: rows written against the target count."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    lake = fresh_lake(spark, "reconcile")
    bronze = stored(bronze_frame(feed, spec), "bronze-rows")  # cleaned once for all three loads
    results = [
        load_bronze(bronze, spec, lake, strategy).load
        for strategy in (TRUNCATE_AND_INSERT, TRUNCATE_AND_INSERT, APPEND)
    ]
    rows = [(i + 1, r.strategy, r.rows_written, r.target_rows, r.matches, r.non_empty) for i, r in enumerate(results)]
    return spark.createDataFrame(
        rows, "load_seq int, strategy string, rows_written bigint, target_rows bigint, matches boolean, non_empty boolean"
    )


def refresh(feed: Feed, lake: Lake, run_id: str = DEFAULT_RUN_ID, loaded_at=DEFAULT_LOAD_TIME) -> dict[str, DataFrame]:
    """The whole refresh in order: gated Bronze load, Silver, the three Gold
    tables, then the declared data tests (logged; failures roll nothing back).

    A failed gate raises before any table is written."""
    spec = feed_spec(feed)
    load_bronze(bronze_frame(feed, spec, run_id, loaded_at), spec, lake, TRUNCATE_AND_INSERT)
    stored = {"bronze": lake.read(BRONZE, spec.bronze_table), **build_models(lake, spec.bronze_table)}
    report = quality.data_test_report(stored_models(stored), feed.tests)
    for r in report.where(F.col("status") != F.lit("pass")).collect():
        log.warning("data test %s failed with %s failures", r.test_name, r.failures)
    return stored


def stored_models(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: stored[name] for name in (SILVER_TABLE, *GOLD_TABLES)}


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full refresh and report the row count of every stored table."""
    stored = refresh(open_feed(spark, tables_dir), fresh_lake(spark, "refresh"))
    names = {"bronze": "bronze", SILVER_TABLE: "silver", **{t: t for t in GOLD_TABLES}}
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(names[k]).alias("table_name"), "row_count") for k, df in stored.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def data_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared data tests over Silver and the three Gold tables.

    Silver is built from the feed in one pass and written once, since all
    three Gold tables and its own tests read it; each Gold table is read by
    its tests only, so it is computed inside the test aggregate, not stored."""
    feed = open_feed(spark, tables_dir)
    lake = fresh_lake(spark, "data-tests")
    silver = lake.materialize(silver_rows(bronze_frame(feed)), SILVER, SILVER_TABLE)
    models = {
        SILVER_TABLE: silver,
        "gold_suburb_summary": suburb_summary(silver),
        "gold_property_type": property_type_summary(silver),
        "gold_state_summary": state_summary(silver),
    }
    return quality.data_test_report(models, feed.tests)


SUBURB_TABLE = "gold_suburb_summary"
STATE_KEY = "state_key"


def with_state_key(summary: DataFrame) -> DataFrame:
    return summary.withColumn(STATE_KEY, F.coalesce(F.concat(F.lit("state-"), F.col("state")), F.lit("none")))


def gold_incremental_refresh(spark: SparkSession, tables_dir: str, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Build the suburb summary from files up to ``cutoff``, then append the
    later files and refresh only the affected suburbs and states.

    The summary is stored partitioned by a key of the state, which tells a
    blank state from none (folder names alone would not).  The refresh recomputes the
    touched suburbs, re-ranks the touched states, checkpoints that result
    (cutting its lineage to the table it read) and replaces only those
    states' partitions; every other state's files are left untouched."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    lake = fresh_lake(spark, "incremental")
    ensure_checkpoint_dir(spark)
    early = feed.drops.where(F.col("snapshot_date") <= F.lit(cutoff)).select("drop_id")
    late = feed.drops.where(~(F.col("snapshot_date") <= F.lit(cutoff))).select("drop_id")

    batch1 = bronze_frame(feed, spec, lines=feed.lines.join(early, "drop_id", "left_semi"))
    lake.materialize(batch1, BRONZE, spec.bronze_table)
    silver = lake.materialize(silver_rows(lake.read(BRONZE, spec.bronze_table)), SILVER, SILVER_TABLE)
    first = suburb_summary(silver)
    schema = first.schema
    lake.replace_partitions(with_state_key(first), GOLD, SUBURB_TABLE, STATE_KEY)

    batch2 = bronze_frame(feed, spec, lines=feed.lines.join(late, "drop_id", "left_semi"))
    batch2.write.mode("append").parquet(lake.path(BRONZE, spec.bronze_table))
    arrived = silver_rows(batch2)
    arrived.write.mode("append").parquet(lake.path(SILVER, SILVER_TABLE))
    previous = lake.read(GOLD, SUBURB_TABLE, schema).select(*schema.names)
    touched = refresh_touched_states(previous, lake.read(SILVER, SILVER_TABLE), arrived).checkpoint()
    lake.replace_partitions(with_state_key(touched), GOLD, SUBURB_TABLE, STATE_KEY)
    return lake.read(GOLD, SUBURB_TABLE, schema).select(
        "locality", "state", "total_listings", "avg_weekly_rent", "median_weekly_rent", "market_signal", "rent_rank_in_state"
    )


def bronze_unmapped_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stored with each line's unmapped columns, and what these hold per snapshot."""
    feed = open_feed(spark, tables_dir)
    spec = feed_spec(feed)
    lines = unmapped.with_unmapped(feed.lines, spec)
    bronze = bronze_frame(feed, spec, keep=(unmapped.UNMAPPED, "snapshot_date"), lines=lines)
    return unmapped.unmapped_report(fresh_lake(spark, "unmapped").materialize(bronze, BRONZE, spec.bronze_table))


# The column map lands every column as text; these types make it a contract.
ENFORCED_TYPES = {
    "price_display_raw": "NUMERIC",
    "listed_date_raw": "DATE",
    "bedrooms_raw": "INTEGER",
    "bathrooms_raw": "INTEGER",
    "parking_raw": "INTEGER",
}


def bronze_typed_quarantine(spark: SparkSession, tables_dir: str, types: dict[str, str] | None = None) -> DataFrame:
    """Every line landed once: typed where it fits the column map, else in quarantine with its reasons."""
    feed = open_feed(spark, tables_dir)
    enforced = F.create_map(*(F.lit(x) for pair in (types or ENFORCED_TYPES).items() for x in pair))
    column_map = feed.column_map.withColumn("bronze_type", F.coalesce(F.try_element_at(enforced, F.col("target_name")), "bronze_type"))
    columns = typed_bronze.typed_columns(column_map, feed_spec(feed).name)
    judged = typed_bronze.judged_rows(bronze_frame(feed, keep=("drop_id", "line_no")), columns)
    landed = typed_bronze.land_typed(judged, fresh_lake(spark, "typed"))
    return landed.select(
        "drop_id",
        "line_no",
        (F.col("verdict") == typed_bronze.ACCEPTED).alias("accepted"),
        "reasons",
        F.col("price_display_raw").alias("weekly_rent"),
        F.col("listed_date_raw").alias("listed_date"),
        F.col("bedrooms_raw").alias("bedrooms"),
        F.col("bathrooms_raw").alias("bathrooms"),
        F.col("parking_raw").alias("parking_spaces"),
    )
