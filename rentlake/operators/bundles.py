"""Amenities that are advertised together: frequent sets and how well items predict each other."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.parsing import amenity_items
from rentlake.session import stored


def amenity_bundles(listings: DataFrame, min_per_mille: int = 2, min_rows: int = 10) -> DataFrame:
    """Every bundle of two or more amenities with each of its items as consequent of the others.

    A bundle occurs in at least ``min_per_mille`` thousandths of the listings
    with amenities, and in ``min_rows`` of them.
    """
    baskets = stored(listings.select(amenity_items(F.col("amenities")).alias("items")).where(F.size("items") > 0), "amenities")
    n = baskets.count()
    least = max(min_rows, -(-n * min_per_mille // 1000))
    # Half a row below the least count: the miner rounds its share of the rows up.
    model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(n, 1), 1.0)).fit(baskets)
    found = model.freqItemsets.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq")
    sets = stored(found, "amenity-sets")

    def named(name: str) -> DataFrame:
        return sets.select(F.array_join("items", ",").alias(name), F.col("freq").alias(f"{name}_rows"))

    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("rows"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_join(F.array_remove("items", F.col("consequent")), ","))
    confidence = F.col("rows") / F.col("antecedent_rows")
    return rules.join(named("antecedent"), "antecedent").join(named("consequent"), "consequent").select(
        "antecedent", "consequent", "rows", confidence.alias("confidence"), (confidence / (F.col("consequent_rows") / n)).alias("lift")
    )
