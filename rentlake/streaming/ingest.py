"""Structured Streaming over delivered files as they arrive.

Input is a stream of delivered lines: the feed's columns plus the manifest
columns of the file each line came from (``drop_id``, ``file_name``,
``snapshot_date``, ``delivered_at``), as a landing area of per-file Parquet
drops provides them.  Every query keeps its progress in a checkpoint, so a
stopped query restarted on the same checkpoint resumes where it stopped:
no file is processed twice and none is skipped.

* ``bronze_stream`` -- the Bronze rows of each arriving file, appended to a
  Parquet table through the exactly-once file sink.
* ``lines_by_state_day`` -- running line counts per (state, snapshot day),
  with no watermark, so late files still add to their day.
* ``first_sightings`` -- each advert once, from its earliest-arriving line,
  with the table of emitted adverts as the record of those seen.
* ``late_file_alerts`` -- a stateless filter over arriving manifest rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rentlake.operators.bronze import bronze_columns, bronze_rows
from rentlake.operators.deliveries import late_file_alerts as late_files
from rentlake.operators.profiling import clean_state
from rentlake.spec import DatasetSpec


def arriving(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``landing``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, checkpoint: str, run_once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for key, value in sink.items():
        if key == "output_mode":
            writer = writer.outputMode(value)
        elif key == "foreach_batch":
            writer = writer.foreachBatch(value)
        elif key == "format":
            writer = writer.format(value)
        else:
            writer = writer.option(key, value)
    if run_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def bronze_stream(
    lines: DataFrame,
    spec: DatasetSpec,
    run_id: str,
    loaded_at: datetime | str,
    table_path: str,
    checkpoint: str,
    run_once: bool = True,
) -> StreamingQuery:
    """Append the Bronze rows of every arriving file to ``table_path``.

    The row-level quality flags are the batch ones, applied per line."""
    bronze = bronze_rows(lines, None, spec, run_id, loaded_at).select(*bronze_columns(spec))
    return _start(bronze, checkpoint, run_once, format="parquet", path=table_path, output_mode="append")


def lines_by_state_day(lines: DataFrame, table_path: str, checkpoint: str, run_once: bool = True) -> StreamingQuery:
    """Keep running line counts per (state, snapshot day) in a table.

    Counts live in the state store; after every micro-batch the complete
    result replaces the table, so a replayed batch rewrites the same rows."""
    counts = lines.groupBy(clean_state(F.col("state")).alias("state"), "snapshot_date").agg(
        F.count(F.lit(1)).alias("lines")
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return _start(counts, checkpoint, run_once, output_mode="complete", foreach_batch=publish)


ARRIVAL_ORDER = ("delivered_at", "drop_id", "line_no")
FIRST_SIGHTING_SCHEMA = (
    "listingId string, drop_id bigint, line_no bigint, price_display string, url string, "
    "first_delivered_at timestamp, batch bigint"
)


def replace_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store the rows of one micro-batch under its number; a repeated batch replaces what it had stored."""
    writer = rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def first_sightings(lines: DataFrame, table_path: str, checkpoint: str, run_once: bool = True) -> StreamingQuery:
    """Emit each advert once, from its earliest-arriving line.

    Files arrive in delivery order, so an advert's first micro-batch holds
    its first sighting; within that batch the earliest line by (arrival
    time, file id, line number) wins.  The table itself, partitioned by
    ``batch``, is the record of seen adverts, so re-listings, repeated lines
    and re-delivered files emit nothing, across restarts too."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        line = F.struct(*ARRIVAL_ORDER, "price_display", "url")
        first = batch.groupBy("listingId").agg(F.min(line).alias("line")).select(
            "listingId", "line.drop_id", "line.line_no", "line.price_display", "line.url",
            F.col("line.delivered_at").alias("first_delivered_at"),
        )
        if batch_id > 0:
            stored = batch.sparkSession.read.schema(FIRST_SIGHTING_SCHEMA).parquet(table_path)
            first = first.join(stored.where(F.col("batch") < batch_id), "listingId", "left_anti")
        replace_batch(first, table_path, batch_id)

    return _start(lines, checkpoint, run_once, foreach_batch=emit)


def late_file_alerts(drops: DataFrame, table_path: str, checkpoint: str, run_once: bool = True) -> StreamingQuery:
    """Append an alert for every arriving file delivered more than two days
    after its snapshot day."""
    return _start(late_files(drops), checkpoint, run_once, format="parquet", path=table_path, output_mode="append")
