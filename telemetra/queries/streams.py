"""Streaming queries over the history table read as a stream.

Each function streams ``readings`` from the table folder through one of the
jobs in :mod:`telemetra.streaming.jobs` until all available data is
processed, then returns the table the job keeps. State, progress and tables
go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import metrics as M
from telemetra.schema import HISTORY_COLUMNS
from telemetra.sources.tables import table_path
from telemetra.sources.workspace import new_workspace
from telemetra.streaming import jobs as J

STREAM_DAILY_MEANS_SQL = """
SELECT vehicle_id, date, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature,
       avg(tire_pressure) AS avg_tire_pressure
FROM readings GROUP BY vehicle_id, date
"""
STREAM_OVERSPEED_ALERTS_SQL = """
SELECT vehicle_id, date, hour, minute, speed, source_file, loaded_at FROM readings WHERE speed > 130.0
"""
STREAM_TUMBLING_SPEED_SQL = """
WITH t AS (
  SELECT vehicle_id, make_timestamp(year(date), month(date), day(date), hour, minute - minute % 10, 0) AS window_start, speed
  FROM readings WHERE vehicle_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND minute IS NOT NULL
)
SELECT vehicle_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS readings, avg(speed) AS avg_speed
FROM t GROUP BY vehicle_id, window_start
"""
STREAM_HOURLY_FLEET_COUNTS_SQL = """
SELECT date, hour, CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM readings GROUP BY date, hour
"""


def _readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.history_stream(spark, table_path(tables_dir, "readings"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading per vehicle, kept up to date as history streams in."""
    ws = new_workspace(spark, "stream-latest")
    _run(J.start_latest(_readings_stream(spark, tables_dir), f"{ws}/latest", f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/latest").select(*HISTORY_COLUMNS)


def stream_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three daily mean metrics per vehicle and day, kept current."""
    ws = new_workspace(spark, "stream-means")
    _run(J.start_daily_means(_readings_stream(spark, tables_dir), ws, f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/daily_means").select(*M.GROUP_KEYS, *M.MEAN_METRICS)


def stream_gas_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact daily distinct gas-composition count per vehicle, kept current."""
    ws = new_workspace(spark, "stream-gas")
    _run(J.start_gas_distinct(_readings_stream(spark, tables_dir), ws, f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/gas_composition_count").select(*M.GROUP_KEYS, "gas_composition_count")


def stream_metric_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four metrics, with each batch's dates recomputed and replaced."""
    ws = new_workspace(spark, "stream-refresh")
    _run(J.start_metric_refresh(_readings_stream(spark, tables_dir), ws, f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/daily_metrics").select(*M.GROUP_KEYS, *M.ALL_METRICS)


def stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading once, with its earliest load."""
    ws = new_workspace(spark, "stream-dedupe")
    _run(J.start_dedupe(_readings_stream(spark, tables_dir), f"{ws}/deduplicated", f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/deduplicated").select(*HISTORY_COLUMNS)


def stream_overspeed_alerts(spark: SparkSession, tables_dir: str, limit: float = J.DEFAULT_SPEED_LIMIT) -> DataFrame:
    """An alert row for every streamed reading above the speed limit."""
    ws = new_workspace(spark, "stream-alerts")
    _run(J.start_overspeed_alerts(_readings_stream(spark, tables_dir), f"{ws}/alerts", f"{ws}/checkpoint", limit))
    return spark.read.parquet(f"{ws}/alerts")


def stream_tumbling_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute tumbling-window counts and mean speed per vehicle."""
    ws = new_workspace(spark, "stream-tumbling")
    _run(J.start_tumbling_speed(_readings_stream(spark, tables_dir), f"{ws}/windows", f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/windows").select("vehicle_id", "window_start", "window_end", "readings", "avg_speed")


def stream_hourly_fleet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live readings and distinct vehicles per day and hour."""
    ws = new_workspace(spark, "stream-fleet")
    _run(J.start_hourly_fleet_counts(_readings_stream(spark, tables_dir), ws, f"{ws}/checkpoint"))
    return spark.read.parquet(f"{ws}/counts").select("date", "hour", "readings", "vehicles")


def stream_trip_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = J.DEFAULT_TRIP_GAP_MINUTES) -> DataFrame:
    """Trips per vehicle from the stream, split at pauses longer than the gap."""
    ws = new_workspace(spark, "stream-trips")
    _run(J.start_trip_sessions(_readings_stream(spark, tables_dir), ws, f"{ws}/checkpoint", gap_minutes))
    return spark.read.parquet(f"{ws}/trips").select(
        "vehicle_id", "trip_start", "trip_end", "readings", "avg_speed", "max_speed"
    )


