"""Layer tables stored as Parquet directories under one lake root.

Layout: ``<root>/<layer>/<table>``, with layers ``bronze``, ``silver`` and
``gold``.  The operations mirror what the ingestion and model jobs need:
create a table shaped like a frame if absent (never altering an existing one),
replace all rows, append rows, replace single partitions, and materialise a
model result with its own schema.  Every write goes through Spark's file
commit protocol, so a lost executor retries its task without leaving partial
files behind.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentlake.spec import LOAD_STRATEGIES, TRUNCATE_AND_INSERT

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


class UnknownLoadStrategy(ValueError):
    """Raised before anything is written when a load strategy is not supported."""


@dataclass(frozen=True)
class LoadResult:
    table: str
    strategy: str
    rows_written: int
    target_rows: int

    @property
    def matches(self) -> bool:
        return self.rows_written == self.target_rows

    @property
    def non_empty(self) -> bool:
        return self.target_rows > 0


def check_strategy(strategy: str) -> None:
    if strategy not in LOAD_STRATEGIES:
        raise UnknownLoadStrategy(
            f"unsupported load strategy {strategy!r}; expected one of {', '.join(LOAD_STRATEGIES)}"
        )


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table's folder holds data files; one that cannot be read raises."""
        try:
            self.spark.read.parquet(self.path(layer, table)).schema
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def ensure_table(self, schema: StructType, layer: str, table: str) -> bool:
        """Create an empty table with ``schema`` if absent; True when created.

        An existing table is left exactly as it is.
        """
        if self.exists(layer, table):
            return False
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(layer, table))
        log.info("created table %s.%s", layer, table)
        return True

    def _align(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Select the target's columns by name, in its order and types."""
        target = self.read(layer, table).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target])

    def load(self, df: DataFrame, layer: str, table: str, strategy: str = TRUNCATE_AND_INSERT) -> LoadResult:
        """Load ``df`` with ``strategy`` and reconcile the target's row count.

        ``truncate_and_insert`` replaces every row and keeps the table's
        definition, so a re-run adds no duplicates; ``append`` adds rows with
        no duplicate check.  Any other strategy raises before the target is
        touched.  Rows written are counted on the write itself through an
        observation; a target count that differs is logged, not raised, since
        it is normal after an append.
        """
        check_strategy(strategy)
        # An absent table is created by this write, shaped like the frame;
        # an existing one keeps its definition and the frame is aligned to it.
        existing = self.exists(layer, table)
        obs = Observation(f"load_{layer}_{table}_{uuid.uuid4().hex}")
        source = self._align(df, layer, table) if existing else df
        aligned = source.observe(obs, F.count(F.lit(1)).alias("rows"))
        mode = "overwrite" if strategy == TRUNCATE_AND_INSERT else "append"
        aligned.write.mode(mode).parquet(self.path(layer, table))
        written = int(obs.get["rows"])
        target_rows = self.read(layer, table).count()
        result = LoadResult(f"{layer}.{table}", strategy, written, target_rows)
        if not result.matches:
            log.warning(
                "%s: target holds %d rows after writing %d (%s)", result.table, target_rows, written, strategy
            )
        if not result.non_empty:
            log.error("%s is empty after the load", result.table)
        return result

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_col: str) -> None:
        """Write ``df`` partitioned by ``partition_col``, replacing only the
        partitions that ``df`` contains and leaving every other one alone.

        Rows are rebalanced on the partition column first, so each task
        writes few partitions, and adaptive execution splits a partition
        value that holds a large share of the rows across several tasks."""
        (
            df.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(self.path(layer, table))
        )

    def materialize(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Store a model result, replacing both schema and rows, and return
        a DataFrame reading the stored table back."""
        df.write.mode("overwrite").parquet(self.path(layer, table))
        return self.read(layer, table)

    def replace(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replace a table with a result that may itself read the table.

        Spark will not overwrite a path it is reading, so the result is
        first written to a staging table beside it, then copied over the
        target; the staging copy is kept as the previous run's snapshot.
        """
        staging = f"{table}__staging"
        df.write.mode("overwrite").parquet(self.path(layer, staging))
        self.read(layer, staging).write.mode("overwrite").parquet(self.path(layer, table))
        return self.read(layer, table)


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    num_partitions: int | None = None,
) -> None:
    """Replace the rows of a relational table with ``df``.

    The table is created if absent; otherwise it is truncated and its
    definition kept (``truncate=true``), then rows are inserted in batches of
    ``batch_size``.  ``num_partitions`` bounds the concurrent connections.
    """
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
