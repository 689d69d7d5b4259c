"""Advert campaigns from a stream of delivered files.

A campaign is an unbroken spell of an advert on the market: successive
snapshots at most GAP_DAYS apart.  Each micro-batch merges its lines with the
campaigns still open and stores the result under the batch's number, in one
commit.  A batch that is repeated after a stop starts from the state before it
and replaces what it had stored, so nothing counts twice.

Files are late when their snapshot lies more than LATE_DAYS behind the newest
one ahead of them.  This follows from the manifest alone, so it does not depend
on how many files a micro-batch takes.  Their lines go to a table of their own.
Campaigns that no punctual file can extend any more are closed: they are stored
once and leave the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlake.operators.deliveries import running_max_before
from rentlake.session import stored
from rentlake.sources.lake import GOLD, Lake
from rentlake.streaming.ingest import replace_batch

GAP_DAYS, LATE_DAYS = 14, 7
CAMPAIGNS, LATE_LINES = "listing_campaigns", "late_lines"


def late_files(drops: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """``drop_id`` of files whose snapshot is over ``late_days`` older than the newest of the files delivered before."""
    scanned = running_max_before(drops.select("drop_id", "delivered_at", "snapshot_date"), "delivered_at", "snapshot_date", "_earlier")
    same_time = Window.partitionBy("delivered_at").orderBy("drop_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("_earlier", F.max("snapshot_date").over(same_time))
    return scanned.withColumn("newest", newest).where(F.datediff("newest", "snapshot_date") > late_days).select("drop_id")


def merged_campaigns(spells: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Spells (``listingId``, ``started``, ``ended``, ``sightings``) joined where at most ``gap_days`` lie between them.

    Spells are sums over an advert's lines of a day or longer, so an advert has
    at most as many as the days since its campaigns closed.
    """
    order = Window.partitionBy("listingId").orderBy("started", "ended")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("started", before) > gap_days, F.lit(True)).cast("int")
    numbered = spells.withColumn("_begins", begins).withColumn("campaign", F.sum("_begins").over(order))
    return numbered.groupBy("listingId", "campaign").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("sightings").cast("long").alias("sightings")
    ).drop("campaign")


def _state_before(lake: Lake, batch: int | None) -> DataFrame | None:
    """Campaigns still open after the newest batch (before ``batch``, where given)."""
    if not lake.exists(GOLD, CAMPAIGNS):
        return None
    campaigns = lake.read(GOLD, CAMPAIGNS)
    if batch is not None:
        campaigns = campaigns.where(F.col("batch") < batch)
    newest = campaigns.agg(F.max("batch")).first()[0]
    return None if newest is None else campaigns.where((F.col("batch") == newest) & F.col("is_open")).drop("batch", "is_open")


def add_batch(lines: DataFrame, late: DataFrame, lake: Lake, batch: int) -> None:
    """Merge one micro-batch of whole files into the stored campaigns; ``late`` names the late files."""
    late = stored(late, "late-files")  # one small row a file: the lines are not shuffled to meet it
    replace_batch(lines.join(late, "drop_id", "left_semi"), lake.path(GOLD, LATE_LINES), batch)
    punctual = lines.join(late, "drop_id", "left_anti").select("drop_id", "line_no", "listingId", "snapshot_date").dropDuplicates(["drop_id", "line_no"])
    spells = punctual.groupBy("listingId", F.col("snapshot_date").alias("started")).agg(F.count(F.lit(1)).alias("sightings"))
    spells = spells.select("listingId", "started", F.col("started").alias("ended"), "sightings")
    state = _state_before(lake, batch)
    merged = merged_campaigns(spells if state is None else spells.unionByName(state))
    newest = spells.agg(F.max("ended")).first()[0]
    if newest is None:
        return  # only late lines: the state stays as it is
    open_still = F.datediff(F.lit(newest), "ended") <= GAP_DAYS + LATE_DAYS
    replace_batch(merged.withColumn("is_open", open_still), lake.path(GOLD, CAMPAIGNS), batch)


def listing_campaigns(lake: Lake) -> DataFrame:
    """All campaigns so far: the closed ones and those still open."""
    closed = lake.read(GOLD, CAMPAIGNS).where("NOT is_open")
    return closed.select("listingId", "started", "ended", "sightings").unionByName(_state_before(lake, None))


def campaign_stream(lines: DataFrame, manifest: Callable[[SparkSession], DataFrame], lake: Lake, checkpoint: str) -> StreamingQuery:
    """Follow ``lines`` as their files arrive, in order of delivery.

    ``manifest`` reads the manifest anew for each micro-batch: it must name at
    least the files delivered up to the newest one that has landed.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, late_files(manifest(batch.sparkSession)), lake, batch_id)

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True).start()
