"""Current rents per web map tile, at every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_ZOOM, LAST_ZOOM = 4, 14


def rent_map_tiles(adverts: DataFrame, first: int = FIRST_ZOOM, last: int = LAST_ZOOM) -> DataFrame:
    """Adverts and median rent per tile from zoom ``first`` to ``last``.

    Rents are counted per smallest tile first.  A wider tile holds four of the
    next zoom, so its number follows by halving, and a country-wide tile merges
    counts of rents instead of adverts.
    """
    tiles = float(1 << last)
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.asinh(F.tan(F.radians("latitude"))) / math.pi) / 2

    def number(share):
        return F.least(F.greatest(F.floor(share * tiles), F.lit(0)), F.lit((1 << last) - 1)).cast("long")

    rents = adverts.groupBy(number(across).alias("x"), number(down).alias("y"), "weekly_rent").agg(F.count(F.lit(1)).alias("n"))
    zoomed = rents.withColumn("zoom", F.explode(F.sequence(F.lit(first), F.lit(last))))
    wider = [F.expr(f"shiftright({c}, {last} - zoom)").alias(c) for c in ("x", "y")]
    return zoomed.select("zoom", *wider, "weekly_rent", "n").groupBy("zoom", "x", "y").agg(
        F.sum("n").alias("adverts"), F.percentile("weekly_rent", F.lit(0.5), F.col("n")).alias("median_weekly_rent")
    )
