"""The rent cube against all rents of each group, within the stated rank error."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from rentlake.operators.rent_cube import LEVELS, SUMMARIES, add_daily_summaries, rent_cube
from rentlake.plans import reports
from rentlake.plans.common import open_feed, silver_frame
from rentlake.session import fresh_lake
from rentlake.sources.lake import GOLD

RANK_ERROR = 0.01


def check_cube(found, listings) -> None:
    rents = defaultdict(list)
    for row in listings:
        for level, columns in LEVELS.items():
            group = tuple(row[c] if c in columns else None for c in ("state", "locality", "property_type"))
            for month in (row.snapshot_date.replace(day=1), None):
                rents[(level, month, *group)].append(row.weekly_rent)
    assert len(found) == len(rents)
    for row in found:
        own = sorted(rents[tuple(row[:5])])
        assert row.listings == len(own)
        assert row.avg_weekly_rent == (sum(own) / len(own)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row.rent_p25 <= row.rent_p50 <= row.rent_p75
        for p, value in ((0.25, row.rent_p25), (0.5, row.rent_p50), (0.75, row.rent_p75)):
            below, up_to = bisect.bisect_left(own, value), bisect.bisect_right(own, value)
            assert up_to > below, "not one of the group's rents"
            assert up_to >= math.ceil((p - RANK_ERROR) * len(own))
            assert below <= math.floor((p + RANK_ERROR) * len(own))


def valid_listings(spark, feed_dir: str):
    return silver_frame(open_feed(spark, feed_dir), keep=("drop_id", "snapshot_date")).where("has_valid_price")


def test_cube_from_stored_days(spark, data_dir):
    feed_dir = f"{data_dir}/sf0.01"
    listings = valid_listings(spark, feed_dir).select("snapshot_date", "state", "locality", "property_type", "weekly_rent")
    check_cube(reports.rent_cube(spark, feed_dir).collect(), listings.collect())


def test_repeated_load_adds_nothing(spark, small_feed):
    lake, listings = fresh_lake(spark, "cube"), valid_listings(spark, small_feed)
    for load, part in ((1, 0), (2, 1), (1, 0)):
        add_daily_summaries(listings.where(f"drop_id % 2 = {part}"), lake, load)
    found = rent_cube(lake.read(GOLD, SUMMARIES)).where("level = 'country' AND month IS NULL").first()
    assert found.listings == listings.count()
