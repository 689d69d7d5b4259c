"""Delivery audits: the manifest against the delivered lines, arrival
lateness and order, re-deliveries, duplicate lines, load attempts and
per-file data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.parsing import ISO_DATE_PREFIX
from rentlake.functions.stats import lower_median
from rentlake.functions.text import strip_whitespace
from rentlake.functions.parsing import parse_price, starts_with_digit
from rentlake.operators.silver import has_locality
from rentlake.session import ensure_checkpoint_dir

LATE_AFTER_HOURS = 48
MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000


def hours_after_snapshot(delivered_at: Column, snapshot_date: Column) -> Column:
    """Hours from the snapshot day's midnight (UTC) to arrival, as a double."""
    midnight_micros = F.unix_date(snapshot_date).cast("bigint") * F.lit(MICROS_PER_DAY)
    return ((F.unix_micros(delivered_at) - midnight_micros) / F.lit(MICROS_PER_HOUR)).cast("double")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def manifest_reconcile(drops: DataFrame, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Each delivered file: lines present versus declared, and load status."""
    actual = lines.groupBy("drop_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    attempts = runs.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.col("status") == F.lit("success")).alias("loaded")
    )
    j = drops.join(actual, "drop_id", "left").join(attempts, "drop_id", "left")
    declared = F.col("declared_rows")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = F.when(declared.isNull(), F.lit("unknown")).when(declared == actual_rows, F.lit("ok")).otherwise(F.lit("mismatch"))
    return j.select(
        "drop_id",
        "file_name",
        actual_rows.alias("actual_rows"),
        declared.cast("bigint").alias("declared_rows"),
        status.alias("count_status"),
        F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, the sizing knob for range scans."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def arrival_waves(drops: DataFrame, waves: int) -> DataFrame:
    """``drop_id`` and ``wave`` (1..waves): files split into ``waves`` groups of
    roughly equal count in order of arrival.  Cut points come from one
    approximate-quantile aggregate, so no task sees the whole manifest."""
    t = F.unix_micros("delivered_at")
    if waves <= 1:
        return drops.select("drop_id", F.lit(1).alias("wave"))
    cuts = drops.agg(F.percentile_approx(t, [i / waves for i in range(1, waves)], 10_000).alias("cuts"))
    wave = F.lit(1)
    for i in range(waves - 1):
        wave = wave + (t > F.col("cuts")[i]).cast("int")
    return drops.join(F.broadcast(cuts.withColumn("k", F.lit(1))), F.lit(1) == F.col("k")).select(
        "drop_id", wave.alias("wave")
    )


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over rows whose ``order_col`` is
    strictly smaller (NULL if none).

    A distributed prefix scan: rows are range-partitioned on ``order_col``
    (equal keys share a partition), each partition's maximum is computed and
    turned into an exclusive prefix over the few partition summaries, and
    within a partition a range window supplies the rest.  No single task sees
    more than one range partition.
    """
    key = F.unix_micros(F.col(order_col)) if dict(df.dtypes)[order_col].startswith("timestamp") else F.col(order_col)
    partitions = partitions or shuffle_partitions(df)
    # Materialised once: the range partitioner samples its bounds on every
    # run, and both consumers below must see the same partitions.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.withColumn("_k", key).repartitionByRange(partitions, "_k").withColumn("_p", F.spark_partition_id()).checkpoint()
    per_part = ranged.groupBy("_p").agg(F.max(value_col).alias("_pmax"))
    prefix = per_part.select(
        "_p", F.max("_pmax").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    inside = Window.partitionBy("_p").orderBy("_k").rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value_col).over(inside))
    joined = local.join(F.broadcast(prefix), "_p", "left")
    best = F.greatest(F.col("_local"), F.col("_before"))
    return joined.withColumn(out, best).drop("_k", "_p", "_local", "_before")


def late_delivery_report(drops: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Lateness of every file against its snapshot day, whether a file with a
    later snapshot arrived strictly earlier, and whether it re-delivers an
    earlier file of the same name."""
    scanned = running_max_before(drops, "delivered_at", "snapshot_date", "_max_snapshot_before")
    same_name = Window.partitionBy("file_name").orderBy("delivered_at", "drop_id")
    delay = hours_after_snapshot(F.col("delivered_at"), F.col("snapshot_date"))
    return scanned.select(
        "drop_id",
        "file_name",
        delay.alias("delay_hours"),
        (delay > F.lit(float(late_after_hours))).alias("late"),
        F.coalesce(F.col("_max_snapshot_before") > F.col("snapshot_date"), F.lit(False)).alias("out_of_order"),
        (F.row_number().over(same_name) > 1).alias("redelivery"),
    )


def late_file_alerts(drops: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Files that arrived more than ``late_after_hours`` after their snapshot day."""
    hours = hours_after_snapshot(F.col("delivered_at"), F.col("snapshot_date"))
    return drops.select("drop_id", "file_name", "snapshot_date", "delivered_at", hours.alias("hours_late")).where(
        F.col("hours_late") > F.lit(float(late_after_hours))
    )


def run_history_daily(runs: DataFrame) -> DataFrame:
    """Load attempts per UTC day: outcomes, lower-median duration, rows written."""
    status = F.col("status")
    # Whole seconds, truncated toward zero.
    seconds = ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000)).cast("bigint")
    dated = runs.select(
        utc_day(F.col("started_at")).alias("day"),
        "status",
        "rows_written",
        F.when(F.col("finished_at").isNotNull(), seconds).alias("seconds"),
    )
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == F.lit("success")).alias("succeeded"),
        F.count_if(status == F.lit("failed")).alias("failed"),
        F.count_if(status == F.lit("running")).alias("stopped"),
        lower_median("seconds").cast("bigint").alias("median_seconds"),
        F.coalesce(F.sum(F.when(status == F.lit("success"), F.col("rows_written"))), F.lit(0)).cast("bigint").alias("rows_written"),
    )


def line_fingerprint(lines: DataFrame, exclude: tuple[str, ...] = ("drop_id",)) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a line's content (all columns but
    ``exclude``), with NULLs marked so that NULL never equals any text."""
    parts = []
    for c in lines.columns:
        if c in exclude:
            continue
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    return F.xxhash64(*parts), F.hash(*parts).cast("bigint") * F.lit(2654435761).cast("bigint")


def redelivered_files(drops: DataFrame, lines: DataFrame) -> DataFrame:
    """File names delivered more than once, and whether every delivery
    carried the same multiset of lines.

    Each delivery's multiset is summarised by order-independent sums of two
    line hashes and its line count; deliveries are identical when those
    summaries agree.  Only the summaries are shuffled, never the lines.
    """
    h1, h2 = line_fingerprint(lines)
    per_drop = lines.select("drop_id", h1.cast("decimal(20,0)").alias("h1"), h2.cast("decimal(20,0)").alias("h2")).groupBy(
        "drop_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("h1").alias("s1"), F.sum("h2").alias("s2"))
    files = drops.select("drop_id", "file_name", "delivered_at").join(per_drop, "drop_id", "left")
    summary = F.struct(
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("s1"), F.lit(0).cast("decimal(30,0)")).alias("s1"),
        F.coalesce(F.col("s2"), F.lit(0).cast("decimal(30,0)")).alias("s2"),
    )
    agg = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("delivered_at", "drop_id")).alias("first"),
        F.count_distinct(summary).alias("variants"),
    )
    return agg.where(F.col("deliveries") >= 2).select(
        "file_name",
        F.col("deliveries").cast("bigint"),
        F.col("first.drop_id").alias("first_drop_id"),
        (F.col("variants") == 1).alias("identical"),
    )


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines written more than once in the same file.

    Lines are identified by (drop_id, line_no), and lines sharing those are
    copies, so only the two keys are shuffled."""
    return (
        lines.groupBy("drop_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("listingId").alias("listingId"))
        .where(F.col("copies") > 1)
        .select("drop_id", "line_no", "listingId", "copies")
    )


def file_completeness(bronze_with_drop: DataFrame) -> DataFrame:
    """Share of each file's lines whose key fields all parse as in Silver."""
    complete = (
        parse_price(F.col("price_display_raw")).isNotNull()
        & F.lower(F.trim("property_type")).isNotNull()
        & has_locality(F.col("locality"))
        & has_locality(F.col("state"))
        & starts_with_digit(F.col("bedrooms_raw"))
    )
    agg = bronze_with_drop.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(complete, F.lit(False))).alias("complete_rows")
    )
    return agg.withColumn("complete_pct", (F.col("complete_rows") * F.lit(100.0) / F.col("rows")).cast("double"))


def listing_date_coverage(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """Per file: listing dates that parse (ISO prefix), their range, dates
    after the snapshot and the lower-median age in days."""
    text = strip_whitespace(F.col("listedDate"))
    parsed = F.when(text.rlike(ISO_DATE_PREFIX), F.substring(text, 1, 10).try_cast("date"))
    dated = lines.select("drop_id", parsed.alias("listed")).join(drops.select("drop_id", "snapshot_date"), "drop_id")
    aged = dated.withColumn("age", F.datediff("snapshot_date", "listed"))
    return aged.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("listed").alias("parsed_rows"),
        F.min("listed").alias("min_listed_date"),
        F.max("listed").alias("max_listed_date"),
        F.count_if(F.col("listed") > F.col("snapshot_date")).alias("after_snapshot_rows"),
        lower_median("age").cast("int").alias("median_age_days"),
    )



def agency_data_quality(bronze: DataFrame) -> DataFrame:
    """Data quality by sending agency: how many of each agency's lines lose
    their price, locality, bedroom count or listing date to parsing, and the
    share of complete lines (as for files).  Agencies are keyed by their
    trimmed, lower-cased name; lines without an agency are left out."""
    named = bronze.where(F.col("agency_name").isNotNull() & (F.trim("agency_name") != F.lit("")))
    price_ok = parse_price(F.col("price_display_raw")).isNotNull()
    locality_ok = has_locality(F.col("locality"))
    bedrooms_ok = starts_with_digit(F.col("bedrooms_raw"))
    date_text = F.trim("listed_date_raw")
    date_bad = date_text.isNotNull() & (date_text != F.lit("")) & ~F.coalesce(date_text.rlike(ISO_DATE_PREFIX), F.lit(False))
    complete = price_ok & F.col("property_type").isNotNull() & locality_ok & has_locality(F.col("state")) & bedrooms_ok
    agg = named.groupBy(F.lower(F.trim("agency_name")).alias("agency_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~price_ok).alias("bad_price_rows"),
        F.count_if(~locality_ok).alias("no_locality_rows"),
        F.count_if(~bedrooms_ok).alias("bad_bedroom_rows"),
        F.count_if(date_bad).alias("bad_date_rows"),
        F.count_if(F.coalesce(complete, F.lit(False))).alias("complete_rows"),
    )
    return agg.withColumn("complete_pct", (F.col("complete_rows") * F.lit(100.0) / F.col("rows")).cast("double"))
