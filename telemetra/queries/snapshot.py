"""Queries about reading times and each vehicle's newest state.

Each function takes a Spark session and a table folder and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the tables as views; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.functions.timefns import day_class, iso_weekday, reading_time
from telemetra.operators.snapshot import latest_per_key, rank_by_recency
from telemetra.sources.tables import read_history

# SQL form of the reading time: date at hour:minute:00.
READING_TIME_SQL_EXPR = "make_timestamp(year(date), month(date), day(date), hour, minute, 0)"

# Recency order used by the latest snapshot and the recency rank.
RECENCY_ORDER_SQL = (
    f"{READING_TIME_SQL_EXPR} DESC NULLS LAST, date DESC NULLS LAST, hour DESC NULLS LAST, "
    "minute DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, "
    "tire_pressure DESC NULLS LAST, speed DESC NULLS LAST, temperature DESC NULLS LAST, "
    "gas_composition DESC NULLS LAST, source_file DESC NULLS LAST, loaded_at DESC NULLS LAST"
)

HISTORY_COLUMNS_SQL = (
    "vehicle_id, date, hour, minute, latitude, longitude, tire_pressure, speed, "
    "temperature, gas_composition, source_file, loaded_at"
)

LATEST_PER_VEHICLE_SQL = f"""
SELECT {HISTORY_COLUMNS_SQL}
FROM readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY {RECENCY_ORDER_SQL}) = 1
"""

RECENCY_RANK_SQL = f"""
SELECT {HISTORY_COLUMNS_SQL},
       CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY {RECENCY_ORDER_SQL}) AS BIGINT)
         AS recency_rank
FROM readings
"""

READING_TIME_SQL = f"""
SELECT vehicle_id, date, hour, minute, {READING_TIME_SQL_EXPR} AS reading_time
FROM readings
"""

ISO_WEEKDAY_SQL = """
SELECT DISTINCT date, CAST(isodow(date) AS BIGINT) AS iso_weekday FROM readings
"""

DAY_CLASS_SQL = """
SELECT DISTINCT date,
       CASE WHEN date IS NULL THEN NULL WHEN isodow(date) <= 5 THEN 'weekday' ELSE 'weekend' END
         AS day_class
FROM readings
"""


def latest_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest reading of every vehicle across all dates, whole row kept."""
    return latest_per_key(read_history(spark, tables_dir), ["vehicle_id"])


def recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading numbered per vehicle from newest to oldest."""
    return rank_by_recency(read_history(spark, tables_dir), ["vehicle_id"])


def reading_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's zone-less time, built from its date, hour and minute."""
    h = read_history(spark, tables_dir)
    return h.select("vehicle_id", "date", "hour", "minute", reading_time().alias("reading_time"))


def iso_weekday_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO weekday of each distinct reading date."""
    dates = read_history(spark, tables_dir).select("date").distinct()
    return dates.select("date", iso_weekday("date").alias("iso_weekday"))


def day_class_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday or weekend, for each distinct reading date."""
    dates = read_history(spark, tables_dir).select("date").distinct()
    return dates.select("date", day_class("date").alias("day_class"))

