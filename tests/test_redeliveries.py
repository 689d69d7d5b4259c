"""Differences between deliveries of a file, on made-up lines."""

from __future__ import annotations

from datetime import datetime

from rentlake.operators.redeliveries import redelivery_changes


def test_changes_between_deliveries(spark):
    # Made-up adverts: (file, line, advert, price, suburb); file 2 re-delivers 1, file 3 re-delivers 2, and 5 equals 4.
    lines = [
        (1, 2, "a", "500", "X"), (1, 3, "b", "600", None), (1, 4, "c", "700", "Y"), (1, 4, "c", "700", "Y"), (1, 5, "d", "1", "Z"),
        (2, 2, "d", "1", "Z"), (2, 3, "a", "550", "X"), (2, 4, "b", "600", ""), (2, 5, "c", "700", "Y"), (2, 6, "e", None, None),
        (4, 2, "a", "1", "X"), (4, 3, "b", None, "X"), (5, 2, "b", None, "X"), (5, 3, "a", "1", "X"),
    ]
    drops = [(1, "f.csv", 1), (2, "f.csv", 2), (3, "f.csv", 2), (4, "g.csv", 1), (5, "g.csv", 3), (6, "once.csv", 1)]
    feed = spark.createDataFrame(lines, "drop_id long, line_no long, listingId string, price string, locality string")
    manifest = spark.createDataFrame([(i, name, datetime(2026, 1, day)) for i, name, day in drops], "drop_id long, file_name string, delivered_at timestamp")
    found = {(row.drop_id, row.listingId): tuple(row[2:]) for row in redelivery_changes(feed, manifest).collect()}
    assert found == {
        (2, "a"): ("f.csv", 1, "changed", 1, 1, "price"),
        (2, "b"): ("f.csv", 1, "changed", 1, 1, "locality"),
        (2, "c"): ("f.csv", 1, "changed", 2, 1, ""),
        (2, "e"): ("f.csv", 1, "added", 0, 1, None),
        **{(3, advert): ("f.csv", 2, "removed", 1, 0, None) for advert in "abcde"},
    }
