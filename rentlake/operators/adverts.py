"""Advert histories: sightings of each advert across delivered files.

A sighting is a delivered line; sightings are ordered by their file's
snapshot day, its arrival time, the file id and the line number.  A line
written twice in the same file is one sighting.  Per-advert aggregates
(first and latest sighting, counts) use partial aggregation of ordered
structs, and sequences of sightings (price versions and changes) use a
range-partitioned neighbour scan, so no advert gathers its rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.parsing import PRICE_PATTERN, RENT_TYPE
from rentlake.functions.stats import lower_median
from rentlake.functions.text import strip_whitespace
from rentlake.operators.profiling import clean_state
from rentlake.operators.sequences import with_neighbours

ORDER = ("snapshot_date", "delivered_at", "drop_id", "line_no")
CLOSED_AFTER_DAYS = 7


def sightings(lines: DataFrame, drops: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct (drop_id, line_no) with its file's snapshot day
    and arrival time, plus ``cols`` of the line."""
    distinct = lines.select("drop_id", "line_no", "listingId", *cols).dropDuplicates(["drop_id", "line_no"])
    return distinct.join(drops.select("drop_id", "snapshot_date", "delivered_at"), "drop_id")


def order_key(*extra: Column) -> Column:
    """A struct that sorts sightings in order (then carries ``extra``)."""
    return F.struct(*[F.col(c) for c in ORDER], *extra)


def parsed_price(text: Column) -> Column:
    t = strip_whitespace(text)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast(RENT_TYPE))


def advert_state(seen: DataFrame) -> DataFrame:
    """Mergeable per-advert state: latest sighting (as an ordered struct
    carrying the price text), first and last snapshot day, sightings."""
    return seen.groupBy("listingId").agg(
        F.max(order_key(F.col("price_display"))).alias("last"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("sightings"),
    )


def merged_state(states: DataFrame) -> DataFrame:
    """One state per advert from the states of different files.

    The merge is associative and commutative: the latest sighting wins by
    sighting order (a late file with an older snapshot never overwrites a
    newer one), first and last days widen and sightings add, so merging
    files in any delivery order gives the same table.  Each file must be
    merged once; callers keep the merged file ids to resume safely.
    """
    return states.groupBy("listingId").agg(
        F.max("last").alias("last"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").cast("bigint").alias("sightings"),
    )


def current_adverts(state: DataFrame) -> DataFrame:
    """The current-adverts table from advert state."""
    return state.select(
        "listingId",
        F.col("last.drop_id").alias("drop_id"),
        F.col("last.line_no").alias("line_no"),
        F.col("last.price_display").alias("price_display"),
        parsed_price(F.col("last.price_display")).alias("weekly_rent"),
        "first_seen",
        "last_seen",
        "sightings",
    )


def price_history(seen: DataFrame) -> DataFrame:
    """Versions of each advert's price text: consecutive sightings with the
    same whitespace-stripped text (NULL equal to NULL) form one version.

    Neighbouring sightings come from a range-partitioned scan, not a window
    per advert, so an advert with very many sightings is spread over tasks."""
    texts = seen.select("listingId", *ORDER, strip_whitespace(F.col("price_display")).alias("price_text"))
    paired = with_neighbours(texts, "listingId", list(ORDER), ["price_text"])
    starts = paired.where(~F.col("has_prev") | ~F.col("price_text").eqNullSafe(F.col("prev_price_text")))
    versions = with_neighbours(
        starts.select("listingId", *ORDER, "price_text"), "listingId", list(ORDER), ["snapshot_date"]
    )
    return versions.select(
        "listingId",
        "price_text",
        F.col("snapshot_date").alias("valid_from"),
        F.col("next_snapshot_date").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
    )


def price_changes(seen: DataFrame) -> DataFrame:
    """Consecutive priced sightings of an advert whose parsed prices differ."""
    priced = seen.select("listingId", *ORDER, parsed_price(F.col("price_display")).alias("price")).where(
        F.col("price").isNotNull()
    )
    paired = with_neighbours(priced, "listingId", list(ORDER), ["snapshot_date", "price"])
    return paired.where(F.col("has_prev") & (F.col("prev_price") != F.col("price"))).select(
        "listingId",
        F.col("prev_snapshot_date").alias("from_date"),
        F.col("snapshot_date").alias("to_date"),
        F.col("prev_price").alias("from_price"),
        F.col("price").alias("to_price"),
    )


def days_on_market(seen: DataFrame, drops: DataFrame, closed_after_days: int = CLOSED_AFTER_DAYS) -> DataFrame:
    """Per state, adverts whose last sighting is at least ``closed_after_days``
    before the newest snapshot in the manifest, with the lower median and the
    maximum of days between first and last sighting.  An advert's state is
    that of its latest sighting."""
    adverts = seen.groupBy("listingId").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.max(order_key(F.col("state"))).alias("last"),
    )
    # One row: the newest snapshot day, attached by a constant key.
    newest = drops.agg(F.max("snapshot_date").alias("newest")).withColumn("k", F.lit(1))
    closed = (
        adverts.withColumn("k", F.lit(1))
        .join(F.broadcast(newest), "k")
        .where(F.date_add(F.col("last_seen"), closed_after_days) <= F.col("newest"))
    )
    listed = closed.select(
        clean_state(F.col("last.state"), tokens_as_null=False).alias("state"),
        F.datediff("last_seen", "first_seen").alias("days"),
    )
    return listed.groupBy("state").agg(
        F.count(F.lit(1)).alias("adverts"),
        lower_median("days").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def weekly_new_adverts(seen: DataFrame) -> DataFrame:
    """Adverts first seen in each week (Monday start), by first-seen state."""
    first = seen.groupBy("listingId").agg(F.min(order_key(F.col("state"))).alias("first"))
    week = F.to_date(F.date_trunc("week", F.col("first.snapshot_date")))
    return first.groupBy(clean_state(F.col("first.state")).alias("state"), week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_adverts")
    )


def first_sightings(arrivals: DataFrame) -> DataFrame:
    """Each advert's earliest-arriving line, by (delivered_at, drop_id, line_no)."""
    first = F.min(F.struct("delivered_at", "drop_id", "line_no", "price_display", "url"))
    agg = arrivals.groupBy("listingId").agg(first.alias("f"))
    return agg.select(
        "listingId",
        F.col("f.drop_id").alias("drop_id"),
        F.col("f.line_no").alias("line_no"),
        F.col("f.price_display").alias("price_display"),
        F.col("f.url").alias("url"),
        F.col("f.delivered_at").alias("first_delivered_at"),
    )
