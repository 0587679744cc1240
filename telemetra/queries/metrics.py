"""Daily metrics and fleet summaries over the whole history.

Each function takes a Spark session and a table folder and returns a lazy
DataFrame; the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.timefns import day_class
from telemetra.operators import metrics as M
from telemetra.plans.analytics import run_daily_analytics
from telemetra.sources.tables import read_history
from telemetra.sources.workspace import new_workspace

# Run date of the analytics job when none is given: the Monday on which the
# next runs happen, the day after the newest readings.
DEFAULT_RUN_DATE = _dt.date(2024, 6, 3)

DAILY_AVG_SPEED_SQL = """
SELECT vehicle_id, date, avg(speed) AS avg_speed FROM readings GROUP BY vehicle_id, date
"""
DAILY_AVG_TEMPERATURE_SQL = """
SELECT vehicle_id, date, avg(temperature) AS avg_temperature FROM readings GROUP BY vehicle_id, date
"""
DAILY_AVG_TIRE_PRESSURE_SQL = """
SELECT vehicle_id, date, avg(tire_pressure) AS avg_tire_pressure FROM readings GROUP BY vehicle_id, date
"""
DAILY_GAS_COMPOSITION_COUNT_SQL = """
SELECT vehicle_id, date, CAST(count(DISTINCT gas_composition) AS BIGINT) AS gas_composition_count
FROM readings GROUP BY vehicle_id, date
"""
DAILY_METRICS_WIDE_SQL = """
SELECT vehicle_id, date, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature,
       avg(tire_pressure) AS avg_tire_pressure,
       CAST(count(DISTINCT gas_composition) AS BIGINT) AS gas_composition_count
FROM readings GROUP BY vehicle_id, date
"""
# Monday 2024-06-03 is a weekday run: the three means in long form.
DAILY_ANALYTICS_SQL = """
SELECT 'avg_speed' AS metric, vehicle_id, date, avg(speed) AS value FROM readings GROUP BY vehicle_id, date
UNION ALL
SELECT 'avg_temperature', vehicle_id, date, avg(temperature) FROM readings GROUP BY vehicle_id, date
UNION ALL
SELECT 'avg_tire_pressure', vehicle_id, date, avg(tire_pressure) FROM readings GROUP BY vehicle_id, date
"""
WEEKDAY_WEEKEND_SPEED_SQL = """
SELECT vehicle_id,
       CASE WHEN date IS NULL THEN NULL WHEN isodow(date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_class,
       CAST(count(*) AS BIGINT) AS readings, avg(speed) AS avg_speed
FROM readings GROUP BY ALL
"""
FLEET_DAILY_SUMMARY_SQL = """
SELECT date, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, CAST(count(*) AS BIGINT) AS readings,
       avg(speed) AS avg_speed, max(speed) AS max_speed, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings GROUP BY date
"""
HOURLY_VEHICLE_SPEED_SQL = """
SELECT vehicle_id, date, hour, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT minute) AS BIGINT) AS minutes, avg(speed) AS avg_speed, max(speed) AS max_speed
FROM readings GROUP BY vehicle_id, date, hour
"""
DATE_HOUR_ROLLUP_SQL = """
SELECT CASE grouping(date, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       date, hour, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, avg(speed) AS avg_speed
FROM readings GROUP BY ROLLUP (date, hour)
"""
GAS_COMPOSITION_FREQUENCY_SQL = """
SELECT date, gas_composition, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM readings GROUP BY date, gas_composition
"""
TOP_SPEED_VEHICLES_PER_DAY_SQL = """
WITH m AS (
  SELECT date, vehicle_id, max(speed) AS max_speed FROM readings
  WHERE date IS NOT NULL AND speed IS NOT NULL GROUP BY date, vehicle_id
), r AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY max_speed DESC, vehicle_id ASC NULLS LAST)
         AS BIGINT) AS rank, vehicle_id, max_speed FROM m
)
SELECT * FROM r WHERE rank <= 10
"""


def daily_avg_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean speed per vehicle over the whole history."""
    return M.avg_speed(read_history(spark, tables_dir))


def daily_avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature per vehicle over the whole history."""
    return M.avg_temperature(read_history(spark, tables_dir))


def daily_avg_tire_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean tire pressure per vehicle over the whole history."""
    return M.avg_tire_pressure(read_history(spark, tables_dir))


def daily_gas_composition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct gas-composition labels per vehicle and day."""
    return M.gas_composition_count(read_history(spark, tables_dir))


def daily_metrics_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four daily metrics per vehicle and day from one aggregate."""
    return M.daily_metrics(read_history(spark, tables_dir), M.ALL_METRICS)


def daily_analytics(
    spark: SparkSession, tables_dir: str, run_date: _dt.date = DEFAULT_RUN_DATE, sink_dir: str | None = None
) -> DataFrame:
    """The daily metric run for ``run_date``: writes each metric table, returns long form.

    The run date's day class picks the metrics (weekday: the three means,
    weekend: the distinct gas-composition count); every date of history is
    recomputed. Each metric's rows are appended to a table named after it.
    """
    sink_dir = sink_dir or new_workspace(spark, "daily-analytics")
    return run_daily_analytics(read_history(spark, tables_dir), run_date, sink_dir)


def weekday_weekend_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per vehicle on weekday dates versus weekend dates, by row date."""
    h = read_history(spark, tables_dir)
    return (
        h.groupBy("vehicle_id", day_class("date").alias("day_class"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"))
    )


def fleet_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles reporting, readings, and speed and temperature statistics per day."""
    h = read_history(spark, tables_dir)
    return h.groupBy("date").agg(
        F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def hourly_vehicle_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, day and hour: readings, minutes covered, mean and max speed."""
    h = read_history(spark, tables_dir)
    return h.groupBy("vehicle_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("minute").cast("long").alias("minutes"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
    )


def date_hour_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading counts, vehicles and mean speed by (date, hour), by date, and in total."""
    h = read_history(spark, tables_dir)
    out = h.rollup("date", "hour").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        F.avg("speed").alias("avg_speed"),
    )
    level = F.when(F.col("__gid") == 0, "hour").when(F.col("__gid") == 1, "day").otherwise("total")
    return out.select(level.alias("level"), "date", "hour", "readings", "vehicles", "avg_speed")


def gas_composition_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and distinct vehicles per day and raw gas-composition label."""
    h = read_history(spark, tables_dir)
    return h.groupBy("date", "gas_composition").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
    )


def top_speed_vehicles_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each day, the ``k`` vehicles with the highest maximum speed.

    Maxima are aggregated first (map-side combined), so the per-day window
    sees one row per vehicle and day; Spark plans the ``rank <= k`` filter as
    a group limit applied before and after the shuffle.
    """
    h = read_history(spark, tables_dir)
    per_vehicle = (
        h.where(F.col("date").isNotNull() & F.col("speed").isNotNull())
        .groupBy("date", "vehicle_id")
        .agg(F.max("speed").alias("max_speed"))
    )
    w = Window.partitionBy("date").orderBy(F.col("max_speed").desc(), F.col("vehicle_id").asc_nulls_last())
    ranked = per_vehicle.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "vehicle_id", "max_speed")
