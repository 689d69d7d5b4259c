"""Heavy hitters against exact counts, and spelling clusters on made-up names."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rentlake.operators.clusters import locality_fuzzy_clusters
from rentlake.operators.sketches import heavy_hitters
from rentlake.plans.entities import heavy_hitter_agencies


def test_heavy_hitters_match_exact_counts(spark):
    # Skewed made-up keys: one key holds a third of the rows, then a long tail.
    rows = [("hot",)] * 3000 + [(f"k{i % 400}",) for i in range(6000)] + [("warm",)] * 500 + [(None,)] * 10
    keys = spark.createDataFrame(rows, "key string").repartition(7)
    got = [(r.key, r.n) for r in heavy_hitters(keys, 2).collect()]
    exact = keys.where("key is not null").groupBy("key").count().orderBy(F.desc("count"), "key").limit(2).collect()
    assert got == [(r.key, r["count"]) for r in exact] == [("hot", 3000), ("warm", 500)]
    # With far fewer counters than keys the heavy ones still lead, at nearly their counts.
    few = [(r.key, r.n) for r in heavy_hitters(keys, 2, tracked=50).collect()]
    assert [key for key, _ in few] == ["hot", "warm"]
    assert all(abs(n - true) <= 3.5 / 50 * 9500 for (_, n), true in zip(few, (3000, 500), strict=True))
    assert heavy_hitters(keys.where("key is null"), 2).count() == 0


def test_heavy_hitter_agencies_cover_two_percent(spark, data_dir):
    from rentlake.plans.common import open_feed, silver_frame
    from rentlake.operators.market import agency_key

    feed_dir = os.path.join(data_dir, "sf0.01")
    got = {r.agency_key: r.est_listings for r in heavy_hitter_agencies(spark, feed_dir).collect()}
    silver = silver_frame(open_feed(spark, feed_dir))
    keys = silver.where(F.col("agency_name").isNotNull() & (F.trim("agency_name") != "")).select(
        agency_key(F.col("agency_name")).alias("k")
    )
    total = keys.count()
    exact = {r.k: r["count"] for r in keys.groupBy("k").count().collect()}
    for k, n in exact.items():
        if n >= 0.02 * total:
            assert k in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * total


def test_fuzzy_clusters_fold_one_edit_spellings(spark):
    # Made-up suburb spellings: two typos of one name, one distinct name, another state.
    rows = [("Marrowick", "NSW")] * 5 + [("Marowick", "NSW")] * 2 + [("Marrowikc", "NSW")] + [("Dunmore", "NSW")] * 3
    rows += [("Marowick", "VIC")]
    # Different suburbs one letter apart stay apart.
    rows += [("Tarrowvale", "NSW")] * 9 + [("Harrowvale", "NSW")] + [("Tarrowdale", "NSW")]
    # One name with and without hyphens, and short names.
    rows += [("Brighton-Le-Sands", "NSW")] * 3 + [("Brighton Le Sands", "NSW")] * 2 + [("Kew", "VIC")] * 4 + [("Keww", "VIC"), ("--", "VIC")]
    silver = spark.createDataFrame(rows, "locality string, state string")
    got = {(r.state, r.locality): r.canonical_locality for r in locality_fuzzy_clusters(silver).collect()}
    assert got[("NSW", "Marowick")] == "Marrowick"
    assert got[("NSW", "Marrowikc")] == "Marrowick"
    assert got[("NSW", "Dunmore")] == "Dunmore"
    assert got[("VIC", "Marowick")] == "Marowick"
    assert got[("NSW", "Brighton Le Sands")] == "Brighton-Le-Sands"
    assert got[("VIC", "Keww")] == "Kew"
    assert got[("VIC", "--")] == "--"
    assert got[("NSW", "Harrowvale")] == "Harrowvale"
    assert got[("NSW", "Tarrowdale")] == "Tarrowdale"
