"""Spark's CSV reader path agrees with the line judge on clean landed files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from telemetra.plans.analytics import run_daily_analytics
from telemetra.schema import TELEMETRY_COLUMNS
from telemetra.sources.csv_reader import read_readings, readings_csv_stream
from telemetra.sources.csv_render import write_landing_objects
from telemetra.sources.tables import read_history


@pytest.fixture(scope="module")
def landed(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    history = read_history(spark, small_dir)
    write_landing_objects(history, root)
    return root, history


def test_csv_reader_reads_rendered_history(spark, landed):
    root, history = landed
    got = read_readings(spark, f"{root}/*/*.csv").select(*TELEMETRY_COLUMNS)
    # Empty labels were written quoted; Spark's reader turns them into null.
    expected = history.select(*TELEMETRY_COLUMNS).withColumn(
        "gas_composition", F.when(F.col("gas_composition") != "", F.col("gas_composition"))
    )
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_csv_stream_reads_each_file_once(spark, landed, tmp_path):
    root, history = landed
    stream = readings_csv_stream(spark, root, max_files_per_trigger=5)
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True)
        .start(str(tmp_path / "out"))
    )
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == history.count()


def test_daily_analytics_for_selected_dates(spark, small_dir, tmp_path):
    history = read_history(spark, small_dir)
    day = history.where(F.col("date").isNotNull()).select(F.min("date")).collect()[0][0]
    out = run_daily_analytics(history, dt.date(2024, 6, 3), str(tmp_path), dates=[day])
    assert {r["date"] for r in out.collect()} == {day}
    assert {r["metric"] for r in out.collect()} == {"avg_speed", "avg_temperature", "avg_tire_pressure"}


def test_csv_reader_fails_on_a_malformed_row(spark, tmp_path):
    from telemetra.schema import LANDING_HEADER

    path = tmp_path / "bad.csv"
    path.write_text(LANDING_HEADER + "\nv1,2024-06-03,0,1,1.0,2.0,220.0,fast,15.0,lean\n")
    with pytest.raises(Exception):
        read_readings(spark, str(path)).collect()
