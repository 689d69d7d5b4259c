"""Session helpers: UTC time, the shared storage folder and fresh lake roots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rentlake.sources.lake import Lake


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: load times and snapshot days are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that store tables or cut lineage write under it, never under a
    machine-local temporary folder.  It comes from ``spark.checkpoint.dir``
    (or a checkpoint directory set on the SparkContext); failing both, the
    warehouse folder where Spark keeps managed tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a directory, using the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def fresh_lake(spark: SparkSession, purpose: str = "lake") -> Lake:
    """A new, empty lake root under the shared folder, for one run."""
    return Lake(spark, f"{shared_dir(spark).rstrip('/')}/rentlake/{purpose}-{uuid.uuid4().hex}")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under the shared folder (streaming checkpoints, landing areas)."""
    return f"{shared_dir(spark).rstrip('/')}/rentlake/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Cuts lineage: later steps read the files, which every executor can reach,
    and a lost executor recomputes nothing before them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
