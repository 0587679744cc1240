"""Streams fed in several batches and across a restart equal the batch queries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from telemetra.operators import metrics as M
from telemetra.operators.series import trips
from telemetra.operators.snapshot import latest_per_key
from telemetra.queries.dedupe import dedupe_history
from telemetra.schema import HISTORY_COLUMNS
from telemetra.streaming import jobs as J


def _write_parts(spark, history, folder, parts, start=0):
    """Split rows into ``parts`` files, newest loads first, so late rows arrive last."""
    import pyarrow.parquet as pq

    ordered = history.withColumn("__p", F.pmod(F.xxhash64(*HISTORY_COLUMNS), F.lit(parts)))
    for i in range(parts):
        table = ordered.where(F.col("__p") == i).drop("__p").toArrow()
        pq.write_table(table, f"{folder}/part-{start + i:03d}.parquet")


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/readings.parquet").select(*HISTORY_COLUMNS)


def _run_twice(spark, history, tmp, start_fn, *args):
    """First half of the files, stop, then the rest on the same checkpoint."""
    src = f"{tmp}/src"
    os.makedirs(src)
    half_a = history.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0)
    half_b = history.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == 1)
    _write_parts(spark, half_a, src, 3, 0)
    stream = J.history_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    q = start_fn(stream, *args)
    q.awaitTermination()
    _write_parts(spark, half_b, src, 3, 10)
    stream = J.history_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    q = start_fn(stream, *args)
    q.awaitTermination()
    assert q.exception() is None


def test_stream_latest_equals_batch(spark, history, tmp_path):
    tmp = str(tmp_path)
    _run_twice(spark, history, tmp, J.start_latest, f"{tmp}/latest", f"{tmp}/ck")
    got = spark.read.parquet(f"{tmp}/latest").select(*HISTORY_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(latest_per_key(history)))


def test_stream_means_and_distinct_equal_batch(spark, history, tmp_path):
    tmp = str(tmp_path)
    _run_twice(spark, history, tmp, J.start_daily_means, f"{tmp}/m", f"{tmp}/ck")
    got = spark.read.parquet(f"{tmp}/m/daily_means").select(*M.GROUP_KEYS, *M.MEAN_METRICS)
    assert_same_rows(spark_rows(got), spark_rows(M.daily_metrics(history, list(M.MEAN_METRICS))))


def test_stream_gas_distinct_equals_batch(spark, history, tmp_path):
    tmp = str(tmp_path)
    _run_twice(spark, history, tmp, J.start_gas_distinct, f"{tmp}/g", f"{tmp}/ck")
    got = spark.read.parquet(f"{tmp}/g/gas_composition_count").select(*M.GROUP_KEYS, "gas_composition_count")
    assert_same_rows(spark_rows(got), spark_rows(M.gas_composition_count(history)))


def test_stream_refresh_and_dedupe_equal_batch(spark, history, tmp_path):
    tmp = str(tmp_path)
    _run_twice(spark, history, tmp, J.start_metric_refresh, f"{tmp}/r", f"{tmp}/ck")
    got = spark.read.parquet(f"{tmp}/r/daily_metrics").select(*M.GROUP_KEYS, *M.ALL_METRICS)
    assert_same_rows(spark_rows(got), spark_rows(M.daily_metrics(history, M.ALL_METRICS)))
    tmp2 = f"{tmp}/second"
    _run_twice(spark, history, tmp2, J.start_dedupe, f"{tmp2}/d", f"{tmp2}/ck")
    got = spark.read.parquet(f"{tmp2}/d").select(*HISTORY_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(dedupe_history(history)))


def test_stream_trips_equal_batch(spark, history, tmp_path):
    tmp = str(tmp_path)
    _run_twice(spark, history, tmp, J.start_trip_sessions, f"{tmp}/t", f"{tmp}/ck")
    cols = ["vehicle_id", "trip_start", "trip_end", "readings", "avg_speed", "max_speed"]
    got = spark.read.parquet(f"{tmp}/t/trips").select(*cols)
    assert_same_rows(spark_rows(got), spark_rows(trips(history).select(*cols)), rel=1e-6)


def test_stream_alerts_once_across_restart(spark, history, tmp_path):
    tmp = str(tmp_path)
    _run_twice(spark, history, tmp, J.start_overspeed_alerts, f"{tmp}/a", f"{tmp}/ck")
    got = spark.read.parquet(f"{tmp}/a")
    expected = history.where(F.col("speed") > J.DEFAULT_SPEED_LIMIT).select(
        "vehicle_id", "date", "hour", "minute", "speed", "source_file", "loaded_at"
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_stream_fleet_counts_equal_batch(spark, history, tmp_path):
    tmp = str(tmp_path)
    _run_twice(spark, history, tmp, J.start_hourly_fleet_counts, f"{tmp}/f", f"{tmp}/ck")
    got = spark.read.parquet(f"{tmp}/f/counts").select("date", "hour", "readings", "vehicles")
    expected = history.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("vehicle_id").cast("long").alias("vehicles")
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))
