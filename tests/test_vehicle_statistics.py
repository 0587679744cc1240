"""Readings are compared with their vehicle's statistics where they lie: no task
has to sort all readings of a vehicle that holds a large share of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from telemetra.queries import series as SE
from telemetra.schema import HISTORY_SCHEMA, conform

READINGS = 20_000


@pytest.fixture()
def busy_vehicle(spark, workdir):
    """A table folder in which one vehicle has nine of ten readings and two glitches."""
    n = F.col("id")
    rows = spark.range(READINGS).select(
        F.when(n % 10 == 0, F.concat(F.lit("v"), n % 70)).otherwise("busy").alias("vehicle_id"),
        F.lit("2024-05-01").alias("date"), (n % 24).alias("hour"), (n % 60).alias("minute"),
        *(F.lit(1.0).alias(c) for c in ("latitude", "longitude")),
        F.when(n == 5, 0.0).otherwise(220 + F.rand(1)).alias("tire_pressure"),
        F.when(n == 7, 6553.5).otherwise(50 + F.rand(2)).alias("speed"),
        F.lit(10.0).alias("temperature"), F.lit("lean").alias("gas_composition"),
        F.concat(n, F.lit(".csv")).alias("source_file"), F.lit("2024-05-02 00:00:00").alias("loaded_at"),
    )
    conform(rows, HISTORY_SCHEMA).write.parquet(f"{workdir}/readings.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the readings, more than the statistics
    yield workdir
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _sorts_readings(df) -> bool:
    return "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_speed_outliers_of_a_busy_vehicle(spark, busy_vehicle):
    found = SE.speed_zscore_outliers(spark, busy_vehicle)
    assert not _sorts_readings(found)
    assert [(r["vehicle_id"], r["speed"]) for r in found.collect()] == [("busy", 6553.5)]
