"""The current-adverts merge is independent of delivery order and resumes
without merging a file twice."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rentlake.operators import adverts
from rentlake.plans.adverts import merge_arrivals
from rentlake.plans.common import open_feed
from rentlake.sources.lake import Lake


def bag(df):
    return sorted(map(tuple, adverts.current_adverts(df).collect()), key=repr)


def test_merge_order_and_resume(spark, data_dir, tmp_path):
    feed = open_feed(spark, os.path.join(data_dir, "odd"))
    seen = adverts.sightings(feed.lines, feed.drops, "price_display")
    one_shot = bag(adverts.advert_state(seen))

    ids = [r.drop_id for r in feed.drops.select("drop_id").orderBy("drop_id").collect()]
    half = len(ids) // 2
    first, second = ids[:half], ids[half:]

    def frame(values):
        return spark.createDataFrame([(v,) for v in values], "drop_id bigint")

    lake = Lake(spark, str(tmp_path / f"lake-{uuid.uuid4().hex}"))
    merge_arrivals(feed, lake, frame(second))
    merge_arrivals(feed, lake, frame(first))
    # A resumed run repeats the last batch: the ledger keeps it from counting twice.
    state = merge_arrivals(feed, lake, frame(first))
    assert bag(state) == one_shot
    assert state.agg(F.sum("sightings")).first()[0] == seen.count()


@pytest.mark.parametrize("stopped_at", range(1, 6))
def test_merge_stopped_at_any_write_is_redone(spark, data_dir, tmp_path, monkeypatch, stopped_at):
    feed = open_feed(spark, os.path.join(data_dir, "odd"))
    one_shot = bag(adverts.advert_state(adverts.sightings(feed.lines, feed.drops, "price_display")))
    lake = Lake(spark, str(tmp_path / f"lake-{uuid.uuid4().hex}"))
    everything = feed.drops.select("drop_id").distinct()
    one = everything.orderBy("drop_id").limit(1)
    writes, parquet = [], DataFrameWriter.parquet

    def stops(writer, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == 3 + stopped_at:  # the first merge writes three times, the second five times
            raise KeyboardInterrupt
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stops)
    merge_arrivals(feed, lake, one)
    with pytest.raises(KeyboardInterrupt):
        merge_arrivals(feed, lake, everything)
    assert bag(merge_arrivals(feed, lake, everything)) == one_shot


def test_merge_writes_what_arrives(spark, data_dir, tmp_path):
    feed = open_feed(spark, os.path.join(data_dir, "odd"))
    lake = Lake(spark, str(tmp_path / "lake"))
    last = feed.drops.agg(F.max("drop_id").alias("drop_id"))
    merge_arrivals(feed, lake, feed.drops.join(last, "drop_id", "left_anti"))
    merge_arrivals(feed, lake, last)
    arrived = feed.lines.join(last, "drop_id", "left_semi").select("listingId").distinct().count()
    merges = lake.read("gold", "advert_merges").orderBy("merge").collect()
    assert [(m.merge, m.whole) for m in merges] == [(1, True), (2, False)]
    assert merges[1].adverts == arrived < merges[0].adverts
