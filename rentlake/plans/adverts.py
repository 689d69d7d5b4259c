"""Advert history jobs, each ``(spark, tables_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import adverts, map_tiles, nearby
from rentlake.operators.deliveries import arrival_waves
from rentlake.plans.common import open_feed
from rentlake.session import fresh_lake, stored
from rentlake.sources.lake import GOLD, Lake


def _seen(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    feed = open_feed(spark, tables_dir)
    return adverts.sightings(feed.lines, feed.drops, *cols)


STATE_TABLE = "advert_state"
FILES_TABLE = "advert_merged_files"
MERGES_TABLE = "advert_merges"
MERGES = "merge int, part string, whole boolean, adverts bigint"
ARRIVAL_WAVES = 3


def _merges(lake: Lake) -> list[Row]:
    """Every confirmed part in order; the table has one row for each run that added a part."""
    return lake.read(GOLD, MERGES_TABLE).orderBy("merge").collect() if lake.exists(GOLD, MERGES_TABLE) else []


def _read_parts(lake: Lake, table: str, merges: list[Row]) -> DataFrame:
    return lake.spark.read.parquet(*[f"{lake.path(GOLD, table)}/{m.part}" for m in merges])


def _add_part(lake: Lake, merges: list[Row], part: str, state: DataFrame) -> list[Row]:
    """Store a part of the state and confirm it: one row in one file, which appears at once or not at all."""
    counted = Observation()
    state.observe(counted, F.count(F.lit(1)).alias("adverts")).write.parquet(f"{lake.path(GOLD, STATE_TABLE)}/{part}")
    row = Row(merge=len(merges) + 1, part=part, whole=not merges or part.startswith("whole"), adverts=counted.get["adverts"])
    lake.spark.createDataFrame([row], MERGES).coalesce(1).write.mode("append").parquet(lake.path(GOLD, MERGES_TABLE))
    return [*merges, row]


def _live(merges: list[Row]) -> list[Row]:
    """The parts that make up the state: the last whole one and those after it."""
    return merges[max(k for k, merge in enumerate(merges) if merge.whole) :]


def merge_arrivals(feed, lake: Lake, drop_ids: DataFrame) -> DataFrame:
    """Merge the files in ``drop_ids`` into the stored advert state and return the new state.

    A merge writes only the state of the arriving adverts, as a part of its
    own; readers merge the parts.  Once the parts since the last whole one
    hold more adverts than it does, all are rewritten as one, so over time the
    writing stays in proportion to what arrives.

    A part counts from the moment its row is in the table of merges, which is
    written last.  A run stopped at any point before leaves a part that nobody
    reads, and its files are merged by the next run.  Files merged before are
    skipped.  One run at a time may merge.
    """
    merges, part = _merges(lake), f"merge-{uuid.uuid4().hex}"
    new = drop_ids.select("drop_id").distinct()
    loaded = [merge for merge in merges if merge.part.startswith("merge")]
    if loaded:
        new = new.join(_read_parts(lake, FILES_TABLE, loaded), "drop_id", "left_anti")
    files_path = f"{lake.path(GOLD, FILES_TABLE)}/{part}"
    new.write.parquet(files_path)
    files = lake.spark.read.schema(new.schema).parquet(files_path)
    fresh = adverts.sightings(feed.lines.join(files, "drop_id", "left_semi"), feed.drops, "price_display")
    merges = _add_part(lake, merges, part, adverts.advert_state(fresh))

    whole, *since = _live(merges)
    if sum(merge.adverts for merge in since) > whole.adverts:
        state = adverts.merged_state(_read_parts(lake, STATE_TABLE, [whole, *since]))
        merges = _add_part(lake, merges, f"whole-{uuid.uuid4().hex}", state)
    return adverts.merged_state(_read_parts(lake, STATE_TABLE, _live(merges)))


def advert_current_upsert(spark: SparkSession, tables_dir: str, waves: int = ARRIVAL_WAVES) -> DataFrame:
    """Current-adverts table: the newest sighting of every advert wins.

    Files are merged into the stored table in ``waves`` groups in order of
    arrival, as successive runs would merge them."""
    feed = open_feed(spark, tables_dir)
    lake = fresh_lake(spark, "current-adverts")
    arrivals = stored(arrival_waves(feed.drops, waves), "arrivals")
    for wave in range(1, waves + 1):
        state = merge_arrivals(feed, lake, arrivals.where(F.col("wave") == wave))
    return adverts.current_adverts(state)


def advert_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of each advert's asking price."""
    return adverts.price_history(_seen(spark, tables_dir, "price_display"))


def advert_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asking-price change across successive sightings."""
    return adverts.price_changes(_seen(spark, tables_dir, "price_display"))


def days_on_market_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long closed adverts stayed listed, per state."""
    feed = open_feed(spark, tables_dir)
    return adverts.days_on_market(adverts.sightings(feed.lines, feed.drops, "state"), feed.drops)


def weekly_new_adverts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adverts first seen in each week, by state."""
    return adverts.weekly_new_adverts(_seen(spark, tables_dir, "state"))


def nearby_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each advert's rent against its five nearest comparable adverts."""
    return nearby.nearby_comparables(nearby.located_adverts(_seen(spark, tables_dir, *nearby.RAW_COLUMNS)))


def rent_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rents per map tile at every zoom level."""
    return map_tiles.rent_map_tiles(nearby.located_adverts(_seen(spark, tables_dir, *nearby.RAW_COLUMNS)))
