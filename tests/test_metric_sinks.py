"""Metric-table writes: appending repeats groups, replacing dates is idempotent."""

from __future__ import annotations

import datetime as dt

from frames import assert_same_rows, spark_rows
from telemetra.plans.analytics import is_date_partitioned, write_metric

D1, D2 = dt.date(2021, 3, 5), dt.date(2021, 3, 6)
SCHEMA = "vehicle_id string, date date, avg_speed double"


def _read(spark, path):
    return spark.read.parquet(path).select("vehicle_id", "date", "avg_speed")


def test_replace_dates_on_partitioned_table(spark, tmp_path):
    path = str(tmp_path / "avg_speed")
    first = spark.createDataFrame(
        [("v1", D1, 10.0), ("v2", D1, 20.0), ("v1", D2, 30.0), ("v2", D2, 40.0), (None, None, 1.0)], SCHEMA
    )
    write_metric(first, path, "avg_speed", "append")
    assert is_date_partitioned(spark, path)
    new = spark.createDataFrame([("v1", D2, 35.0), ("v3", None, 2.0)], SCHEMA)
    write_metric(new, path, "avg_speed", "replace_dates")
    expected = spark.createDataFrame([("v1", D1, 10.0), ("v2", D1, 20.0), ("v1", D2, 35.0), ("v3", None, 2.0)], SCHEMA)
    assert_same_rows(spark_rows(_read(spark, path)), spark_rows(expected))
    write_metric(new, path, "avg_speed", "replace_dates")
    assert_same_rows(spark_rows(_read(spark, path)), spark_rows(expected))


def test_append_repeats_groups(spark, tmp_path):
    path = str(tmp_path / "avg_speed")
    rows = spark.createDataFrame([("v1", D1, 10.0), (None, D2, None)], SCHEMA)
    write_metric(rows, path, "avg_speed", "append")
    write_metric(rows, path, "avg_speed", "append")
    assert _read(spark, path).count() == 4
