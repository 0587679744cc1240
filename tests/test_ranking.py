"""The skew-proof rank equals the per-key window rank when a hot key spans partitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from telemetra.operators.ranking import rank_within_sorted
from telemetra.operators.snapshot import rank_by_recency, rank_by_recency_window
from telemetra.schema import HISTORY_SCHEMA

LOADED = dt.datetime(2024, 6, 1, 1, 0, tzinfo=dt.timezone.utc)


def _rows(n_hot=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n_hot):
        minute = rng.randrange(60) if i % 7 else None
        rows.append(("hot", dt.date(2024, 5, 1 + i % 20), rng.randrange(24), minute,
                     1.0, 2.0, 200.0, float(i % 50), 1.0, "lean", "hot.csv", LOADED))
    for v in range(40):
        for j in range(5):
            rows.append((f"v{v}", dt.date(2024, 5, 2), 3, j, 1.0, 2.0, 200.0, 1.0, 1.0, "lean", "f.csv", LOADED))
    rows += [("v0", dt.date(2024, 5, 2), 3, 1, 1.0, 2.0, 200.0, 1.0, 1.0, "lean", "f.csv", LOADED)] * 3
    rows += [(None, None, None, None, None, None, None, None, None, None, "n.csv", LOADED)] * 4
    return rows


def test_hot_key_spanning_partitions(spark):
    df = spark.createDataFrame(_rows(), HISTORY_SCHEMA)
    got = rank_by_recency(df)
    expected = rank_by_recency_window(df)
    # Identical rows may take their consecutive ranks in any order; compare
    # the multiset of (row, rank) pairs, which is order-free for such rows.
    assert_same_rows(spark_rows(got), spark_rows(expected))
    ranks = got.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"), F.max("recency_rank").alias("m"),
                                          F.count_distinct("recency_rank").alias("d"))
    assert all(r["n"] == r["m"] == r["d"] for r in ranks.collect())


def test_many_partitions_small_keys(spark):
    df = spark.createDataFrame([(k % 3, i) for k in range(200) for i in range(3)], "k long, v long")
    out = rank_within_sorted(df, ["k"], [F.col("k").asc(), F.col("v").desc()], "r", num_partitions=16)
    for row in out.groupBy("k", "v").agg(F.collect_list("r").alias("rs")).collect():
        assert len(row["rs"]) == 200 // 3 + (1 if row["k"] < 200 % 3 else 0)
    per_key = out.groupBy("k").agg(F.count_distinct("r").alias("d"), F.count(F.lit(1)).alias("n"))
    assert all(r["d"] == r["n"] for r in per_key.collect())
