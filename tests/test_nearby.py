"""Nearest comparable adverts against comparing every pair, where many share a place."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest

from rentlake.operators import nearby


def metres(a, b) -> int:
    (lat1, lon1), (lat2, lon2) = a, b
    across = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    along = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return round(2 * nearby.EARTH_RADIUS_M * math.asin(math.sqrt(across + along)))


def test_crowded_and_lonely_places(spark, monkeypatch):
    monkeypatch.setattr(nearby, "PART_ADVERTS", 40)  # deal crowded cubes over several tasks
    rng = random.Random(3)
    # Made-up adverts: one tower block, a crowded suburb, open country, and both sides of the date line near a pole.
    places = [(-33.9, 151.2)] * 60 + [(-33.9 + rng.gauss(0, 0.003), 151.2 + rng.gauss(0, 0.003)) for _ in range(300)]
    places += [(-33.9 + rng.uniform(-0.4, 0.4), 151.2 + rng.uniform(-0.4, 0.4)) for _ in range(80)]
    places += [(89.99, lon) for lon in (-180.0, -179.5, 0.0, 179.9, 180.0)]
    rows = [(f"id{rng.randrange(10**9)}-{k}", float(rng.randrange(300, 900)), "flat", 1 + k % 2, *place) for k, place in enumerate(places)]
    schema = "listingId string, weekly_rent double, property_type string, bedrooms int, latitude double, longitude double"
    found = {row.listingId: row for row in nearby.nearby_comparables(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == len(rows)
    for own, rent, _, bedrooms, *place in rows:
        others = sorted((metres(place, other[4:]), other[0], other[1]) for other in rows if other[0] != own and other[3] == bedrooms)
        others = [other for other in others if other[0] <= 5000][:5]
        row = found[own]
        assert (row.comparables, row.farthest_m) == (len(others), others[-1][0] if others else None)
        if others:
            middle = median(other[2] for other in others)
            assert (row.median_rent, row.gap_pct) == (middle, pytest.approx((rent / middle - 1) * 100))


def test_every_advert_is_stored_a_few_times_only(spark, monkeypatch):
    rows_stored, stored = [], nearby.stored

    def counted(df, purpose):
        kept = stored(df, purpose)
        rows_stored.append(kept.count())
        return kept

    monkeypatch.setattr(nearby, "stored", counted)
    rng = random.Random(5)
    rows = [(f"id{k}", 500.0, "flat", 2, -33.9 + rng.gauss(0, 0.01), 151.2 + rng.gauss(0, 0.01)) for k in range(200)]  # made-up adverts
    schema = "listingId string, weekly_rent double, property_type string, bedrooms int, latitude double, longitude double"
    assert nearby.nearby_comparables(spark.createDataFrame(rows, schema)).count() == len(rows)
    assert sum(rows_stored) <= 3 * len(rows)
