"""Neighbours along a key from the range-partitioned scan equal a per-key window,
also when one key spans many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rentlake.operators.sequences import as_of_join, nearest_values, with_neighbours


@pytest.mark.parametrize("partitions", [3, 8, 17])
def test_hot_key_spanning_partitions(spark, partitions):
    # Made-up sequence: key 'hot' holds most rows, a few small keys around it.
    rows = [("hot", i, f"v{i % 7}") for i in range(3000)]
    rows += [(f"k{j}", i, None if i % 3 == 0 else f"w{i}") for j in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, t int, v string")
    got = with_neighbours(df, "key", ["t"], ["v"], partitions=partitions)
    w = Window.partitionBy("key").orderBy("t")
    want = df.select(
        "key",
        "t",
        "v",
        F.lag("v").over(w).alias("prev_v"),
        F.lead("v").over(w).alias("next_v"),
        (F.row_number().over(w) > 1).alias("has_prev"),
        F.lead("t").over(w).isNotNull().alias("has_next"),
    )
    cols = ["key", "t", "v", "prev_v", "next_v", "has_prev", "has_next"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.select(*cols).collect()), key=repr)
    spread = df.repartitionByRange(8, "key", "t").where("key = 'hot'").select(F.spark_partition_id()).distinct()
    assert spread.count() >= 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_values_carried_across_ranges(spark, partitions):
    rng = random.Random(8)
    # One key holds most rows; keys and values may be missing.
    left = [(rng.choice(["hot"] * 8 + ["b", None]), rng.randrange(60), k) for k in range(300)]
    right = {(rng.choice(["hot", "b", "c", None]), rng.randrange(60)): k for k in range(40)}
    known = spark.createDataFrame([(*key, value) for key, value in right.items()], "k string, t int, v int")
    joined = as_of_join(spark.createDataFrame(left, "k string, t int, n int"), known, ["k"], "t", partitions)
    for row in joined.collect():
        earlier = [(t, v) for (k, t), v in right.items() if k == row.k and t < row.t]
        assert row.found == (max(earlier) if earlier else None)

    sparse = [(rng.choice(["hot"] * 8 + ["b"]), t, rng.choice([None, None, None, t])) for t in range(200)]
    filled = nearest_values(spark.createDataFrame(sparse, "k string, t int, v int"), "k", ["t"], ["v"], partitions)
    for row in filled.collect():
        held = [v for k, _, v in sparse if k == row.k and v is not None]
        before = [v for v in held if v <= row.t]
        assert row.v == (max(before) if before else min(held, default=None))
