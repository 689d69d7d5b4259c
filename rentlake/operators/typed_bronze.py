"""Bronze with enforced types: rows that fit the column map, and a quarantine for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.parsing import parse_iso_date, parse_price
from rentlake.sources.lake import BRONZE, Lake

ACCEPTED, QUARANTINE = "accepted", "quarantine"
TYPED_TABLE = "typed_rental_listings"


@dataclass(frozen=True)
class TypedColumn:
    """A Bronze column as the column map declares it."""

    name: str
    bronze_type: str
    nullable: bool


def typed_columns(column_map: DataFrame, dataset: str) -> list[TypedColumn]:
    """Types and nullability of a dataset's columns, in configured order (a few dozen rows)."""
    rows = column_map.where(F.col("dataset") == dataset).dropDuplicates(["position"]).orderBy("position").collect()
    return [TypedColumn(row["target_name"], row["bronze_type"].upper(), row["nullable"]) for row in rows]


def typed_value(text: Column, bronze_type: str) -> Column:
    """``text`` in its declared type; NULL where it does not fit.  Types other than numbers and dates hold any text."""
    if bronze_type == "NUMERIC":
        return parse_price(text)
    if bronze_type == "DATE":
        return parse_iso_date(text)
    if bronze_type == "INTEGER":
        return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))
    return text


def judged_rows(bronze: DataFrame, columns: list[TypedColumn], keys: tuple[str, ...] = ("drop_id", "line_no")) -> DataFrame:
    """Typed values of every Bronze row with its ``reasons`` and ``verdict``; rejected rows keep their ``original`` text."""
    typed = bronze.withColumn("typed", F.struct(*(typed_value(F.col(c.name), c.bronze_type).alias(c.name) for c in columns)))
    reasons = []
    for c in columns:
        text, fits = F.col(c.name), F.col(f"typed.{c.name}").isNotNull()
        missing = F.when(text.isNull(), F.lit(None if c.nullable else f"null:{c.name}"))
        reasons.append(missing.when(~fits, f"type:{c.name}"))
    judged = typed.withColumn("reasons", F.concat_ws("|", *reasons))
    rejected = F.col("reasons") != ""
    return judged.select(
        *keys,
        "reasons",
        "typed.*",
        F.when(rejected, F.struct(*(c.name for c in columns))).alias("original"),
        F.when(rejected, QUARANTINE).otherwise(ACCEPTED).alias("verdict"),
    )


def land_typed(judged: DataFrame, lake: Lake, table: str = TYPED_TABLE) -> DataFrame:
    """Store accepted rows and the quarantine, and return both, read back.

    They are two partitions of one write: a single commit lands every line
    exactly once, or none when the load fails.  ``<table>/verdict=accepted`` is
    the typed table, ``<table>/verdict=quarantine`` holds the rejected lines.
    """
    judged.write.mode("overwrite").partitionBy("verdict").parquet(lake.path(BRONZE, table))
    return lake.read(BRONZE, table, judged.schema)
