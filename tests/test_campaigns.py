"""Campaigns from streamed files: any batch size and a stop inside a batch give the same rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from rentlake.session import fresh_lake
from rentlake.sources.lake import GOLD
from rentlake.streaming import campaigns


def plain_campaigns(files, lines):
    newest, late, days = date.min, set(), {}
    for drop_id, _, snapshot in sorted(files, key=lambda f: (f[1], f[0])):
        if (newest - snapshot).days > 7 and newest != date.min:
            late.add(drop_id)
        newest = max(newest, snapshot)
    snapshots = {drop_id: snapshot for drop_id, _, snapshot in files}
    for drop_id, _, advert in set(lines):
        if drop_id not in late:
            days.setdefault(advert, []).append(snapshots[drop_id])
    found = set()
    for advert, seen in days.items():
        spell = []
        for day in [*sorted(seen), date.max]:
            if spell and (day - spell[-1]).days > 14:
                found.add((advert, spell[0], spell[-1], len(spell)))
                spell = []
            spell.append(day)
    return found, late


@pytest.mark.parametrize("files_a_batch", [3, 17, 60])
def test_batches_and_stops_change_nothing(spark, monkeypatch, files_a_batch):
    rng = random.Random(4)
    # Made-up deliveries: some late by a week or more, two at the same time; adverts come, go and return.
    files = []
    for k in range(60):
        snapshot = date(2026, 1, 1) + timedelta(days=2 * k)
        files.append((k, datetime(2026, 1, 1) + timedelta(days=2 * k + rng.choice([0, 0, 0, 0, 6, 8, 10])), snapshot))
    lines = [(k, n, f"advert{rng.randrange(25)}") for k in range(60) for n in range(4)]
    lines += lines[::9]  # written twice
    expected, late = plain_campaigns(files, lines)
    drops = spark.createDataFrame(files, "drop_id long, delivered_at timestamp, snapshot_date date")
    seen = spark.createDataFrame(lines, "drop_id long, line_no long, listingId string").join(drops, "drop_id")
    late_drops = campaigns.late_files(drops).persist()
    assert {row.drop_id for row in late_drops.collect()} == late

    lake = fresh_lake(spark, "campaigns")
    in_order = [drop_id for drop_id, *_ in sorted(files, key=lambda f: (f[1], f[0]))]
    for batch, begin in enumerate(range(0, 60, files_a_batch)):
        arriving = seen.where(seen.drop_id.isin(in_order[begin : begin + files_a_batch]))
        if batch == 1:  # stopped after the batch was stored, before the stream noted it
            campaigns.add_batch(arriving, late_drops, lake, batch)
        campaigns.add_batch(arriving, late_drops, lake, batch)
    assert {tuple(row) for row in campaigns.listing_campaigns(lake).collect()} == expected
    assert lake.read(GOLD, campaigns.LATE_LINES).count() == sum(drop_id in late for drop_id, *_ in lines)


def test_late_files_are_known_before_lines_are_joined(spark, monkeypatch):
    plans, replace = [], campaigns.replace_batch
    monkeypatch.setattr(
        campaigns, "replace_batch",
        lambda rows, *args: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or replace(rows, *args),
    )
    # Made-up deliveries: the second file is a month late.
    files = [(1, datetime(2026, 2, 1), date(2026, 2, 1)), (2, datetime(2026, 2, 2), date(2026, 1, 2))]
    drops = spark.createDataFrame(files, "drop_id long, delivered_at timestamp, snapshot_date date")
    lines = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "drop_id long, line_no long, listingId string").join(drops, "drop_id")
    campaigns.add_batch(lines, campaigns.late_files(drops), fresh_lake(spark, "campaigns"), 0)
    assert "Window" not in plans[0]
