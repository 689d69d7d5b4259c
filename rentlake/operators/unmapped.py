"""Delivered columns that the column map does not name, kept with their Bronze rows.

The values travel in one VARIANT column, by column name, so a new column in the
feed needs no change of code or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import null_if_token, strip_whitespace
from rentlake.sources.feed import LINE_KEYS
from rentlake.spec import DatasetSpec

UNMAPPED = "_unmapped"
INTEGER, DECIMAL, DATE = r"\A-?[0-9]+\z", r"\A-?[0-9]+(\.[0-9]+)?\z", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def with_unmapped(lines: DataFrame, spec: DatasetSpec) -> DataFrame:
    """``lines`` with the text of all columns that ``spec`` does not map (names are case-sensitive)."""
    mapped = {column.csv_name for column in spec.columns}
    names = [c for c in lines.columns if c not in mapped and c not in LINE_KEYS]
    cells = [part for name in names for part in (F.lit(name), F.col(f"`{name}`").cast("string"))]
    values = F.create_map(*cells) if names else F.lit(None).cast("map<string,string>")
    return lines.withColumn(UNMAPPED, F.to_variant_object(values))


def unmapped_report(bronze: DataFrame) -> DataFrame:
    """Per snapshot and unmapped column: lines, filled cells and the narrowest type that fits them."""
    cells = bronze.where("snapshot_date IS NOT NULL").lateralJoin(
        bronze.sparkSession.tvf.variant_explode(F.col(UNMAPPED).outer())
    ).select("snapshot_date", F.col("key").alias("column_name"), F.col("value").cast("string").alias("cell"))
    text = strip_whitespace(null_if_token(F.col("cell")))
    date = F.when(F.col("text").rlike(DATE), F.col("text").try_cast("date"))
    counts = {"integers": F.col("text").rlike(INTEGER), "decimals": F.col("text").rlike(DECIMAL), "dates": date.isNotNull()}
    counted = cells.withColumn("text", F.when(text != "", text)).groupBy("snapshot_date", "column_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count("text").alias("filled"), *(F.count_if(test).alias(name) for name, test in counts.items())
    )
    kind = F.when(F.col("filled") == 0, F.lit(None).cast("string"))
    for name, label in (("integers", "integer"), ("decimals", "decimal"), ("dates", "date")):
        kind = kind.when(F.col(name) == F.col("filled"), label)
    return counted.select("snapshot_date", "column_name", "lines", "filled", kind.otherwise("text").alias("value_type"))
