"""The delivered listing feed and its companion tables.

A feed directory holds one Parquet table per name:

* ``rental_listings`` -- one row per line of a delivered CSV file, every
  column as the typed text, plus ``drop_id`` and ``line_no``;
* ``listing_drops`` -- the manifest: one row per delivered file;
* ``ingest_runs`` -- one row per load attempt of a file;
* ``dataset_columns``, ``quality_rules``, ``data_tests`` -- configuration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES = "rental_listings"
DROPS = "listing_drops"
RUNS = "ingest_runs"
COLUMN_MAP = "dataset_columns"
RULES = "quality_rules"
TESTS = "data_tests"

# Columns that identify a delivered line; all other columns are file content.
LINE_KEYS = ("drop_id", "line_no")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Feed:
    """Lazy handles on the feed tables under ``base``."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base, name))

    @property
    def lines(self) -> DataFrame:
        return spread(self.table(LINES))

    @property
    def drops(self) -> DataFrame:
        return self.table(DROPS)

    @property
    def runs(self) -> DataFrame:
        return self.table(RUNS)

    @property
    def column_map(self) -> DataFrame:
        return self.table(COLUMN_MAP)

    @property
    def rules(self) -> DataFrame:
        return self.table(RULES)

    @property
    def tests(self) -> DataFrame:
        return self.table(TESTS)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when its files yield fewer splits than
    the cluster's default parallelism (a few large row groups).

    Cleaning delivered text is CPU-bound, so idle cores cost more than one
    round-robin exchange of a small input.  A large feed already splits into
    many more partitions than cores, and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        # Hash on the line keys: a retried task rebuilds the same partitions.
        keys = [k for k in LINE_KEYS if k in df.columns]
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def lines_with_files(lines: DataFrame, drops: DataFrame, *drop_cols: str) -> DataFrame:
    """Attach manifest columns (by default the file name) to every line.

    The manifest has one row per file, so this is a many-to-one equi-join on
    ``drop_id``; Catalyst broadcasts the manifest while its estimated size is
    under the broadcast threshold and falls back to a shuffle join beyond it.
    Lines whose file is missing from the manifest are kept with NULLs.
    """
    cols = drop_cols or ("file_name",)
    # drop_id is unique in the manifest; stating it lets Catalyst remove the
    # join entirely from plans that never use the manifest's columns.
    manifest = drops.select("drop_id", *cols).dropDuplicates(["drop_id"])
    return lines.join(manifest, on="drop_id", how="left")


def sighting_order_cols() -> list:
    """Order of sightings: file snapshot, arrival, file id, line number."""
    return [F.col("snapshot_date"), F.col("delivered_at"), F.col("drop_id"), F.col("line_no")]
