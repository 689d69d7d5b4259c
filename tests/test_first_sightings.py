"""Each advert once from a stream of delivered lines, across restarts and repeated micro-batches."""

from __future__ import annotations

from datetime import datetime

from rentlake.session import scratch_path
from rentlake.streaming import ingest

SCHEMA = "listingId string, drop_id long, line_no long, price_display string, url string, delivered_at timestamp"


def test_each_advert_once_from_its_first_line(spark):
    landing, table, progress = (scratch_path(spark, name) for name in ("landing", "sightings", "progress"))
    days = [datetime(2026, 1, day) for day in (1, 2, 3)]
    # Made-up adverts: "a" twice in its first file and again later, "b" without a price, "c" new in the last file.
    deliveries = [
        [("a", 1, 2, "$410", "u2", days[0]), ("a", 1, 1, "$400", "u1", days[0]), ("b", 2, 1, None, None, days[1])],
        [("a", 3, 1, "$390", "u3", days[2]), ("c", 3, 2, "$500", None, days[2]), ("c", 3, 2, "$500", None, days[2])],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = ingest.arriving(spark, landing, spark.read.parquet(landing).schema)
        ingest.first_sightings(stream, table, progress).awaitTermination()
    got = sorted(tuple(row) for row in spark.read.parquet(table).select("listingId", "line_no", "price_display", "url", "batch").collect())
    assert got == [("a", 1, "$400", "u1", 0), ("b", 1, None, None, 0), ("c", 2, "$500", None, 1)]
