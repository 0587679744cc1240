"""Sensor health and onboarding queries over the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefns import reading_epoch_seconds
from telemetra.sources.tables import read_history

# Values the sensors report when they fail: a saturated speed counter and a
# zero pressure reading. They stay in history as read.
GLITCH_SPEED = 6553.5
GLITCH_TIRE_PRESSURE = 0.0
# The id unprovisioned units report under.
PLACEHOLDER_VEHICLE_ID = "00000000-0000-0000-0000-000000000000"
# A reading loaded more than this many minutes after it was taken is late.
LATE_MINUTES = 1440

SENSOR_GLITCH_REPORT_SQL = f"""
SELECT vehicle_id, date, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE speed = {GLITCH_SPEED}) AS BIGINT) AS speed_glitches,
       CAST(count(*) FILTER (WHERE tire_pressure = {GLITCH_TIRE_PRESSURE}) AS BIGINT) AS pressure_glitches,
       count(*) FILTER (WHERE speed = {GLITCH_SPEED} OR tire_pressure = {GLITCH_TIRE_PRESSURE}) / count(*) AS glitch_share
FROM readings GROUP BY vehicle_id, date
HAVING count(*) FILTER (WHERE speed = {GLITCH_SPEED} OR tire_pressure = {GLITCH_TIRE_PRESSURE}) > 0
"""
PLACEHOLDER_ID_ACTIVITY_SQL = f"""
SELECT date, CAST(count(*) FILTER (WHERE vehicle_id = '{PLACEHOLDER_VEHICLE_ID}') AS BIGINT) AS readings,
       CAST(count(DISTINCT (latitude, longitude)) FILTER (
         WHERE vehicle_id = '{PLACEHOLDER_VEHICLE_ID}' AND latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS positions,
       CAST(count(DISTINCT (hour, minute)) FILTER (
         WHERE vehicle_id = '{PLACEHOLDER_VEHICLE_ID}' AND hour IS NOT NULL AND minute IS NOT NULL) AS BIGINT) AS minutes,
       count(*) FILTER (WHERE vehicle_id = '{PLACEHOLDER_VEHICLE_ID}') / count(*) AS share_of_day
FROM readings WHERE date IS NOT NULL GROUP BY date
HAVING count(*) FILTER (WHERE vehicle_id = '{PLACEHOLDER_VEHICLE_ID}') > 0
"""
LOAD_LAG_PER_RUN_SQL = f"""
WITH r AS (
  SELECT loaded_at, (epoch_us(loaded_at) - (epoch(date::TIMESTAMP)::BIGINT + hour * 3600 + minute * 60) * 1000000)
         / 60000000.0 AS lag FROM readings
)
SELECT loaded_at, CAST(count(*) AS BIGINT) AS rows, CAST(count(lag) AS BIGINT) AS timed_rows,
       min(lag) AS min_lag_minutes, avg(lag) AS avg_lag_minutes, max(lag) AS max_lag_minutes,
       CAST(count(*) FILTER (WHERE lag > {LATE_MINUTES}) AS BIGINT) AS late_rows
FROM r GROUP BY loaded_at
"""


def sensor_glitch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day with any glitch: readings, glitch counts and share."""
    h = read_history(spark, tables_dir)
    speed_g = F.col("speed") == F.lit(GLITCH_SPEED)
    tp_g = F.col("tire_pressure") == F.lit(GLITCH_TIRE_PRESSURE)
    either = F.coalesce(speed_g, F.lit(False)) | F.coalesce(tp_g, F.lit(False))
    agg = h.groupBy("vehicle_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(speed_g, 1)).alias("speed_glitches"),
        F.count(F.when(tp_g, 1)).alias("pressure_glitches"),
        F.count(F.when(either, 1)).alias("__any"),
    )
    return agg.where(F.col("__any") > 0).select(
        "vehicle_id", "date", "readings", "speed_glitches", "pressure_glitches",
        (F.col("__any") / F.col("readings")).alias("glitch_share"),
    )


def placeholder_id_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: readings, distinct positions and minutes under the placeholder id."""
    h = read_history(spark, tables_dir).where(F.col("date").isNotNull())
    p = F.col("vehicle_id") == F.lit(PLACEHOLDER_VEHICLE_ID)
    agg = h.groupBy("date").agg(
        F.count(F.when(p, 1)).alias("readings"),
        F.count_distinct(F.when(p, F.col("latitude")), F.when(p, F.col("longitude"))).cast("long").alias("positions"),
        F.count_distinct(F.when(p, F.col("hour")), F.when(p, F.col("minute"))).cast("long").alias("minutes"),
        F.count(F.lit(1)).alias("__all"),
    )
    return agg.where(F.col("readings") > 0).select(
        "date", "readings", "positions", "minutes", (F.col("readings") / F.col("__all")).alias("share_of_day")
    )


def load_lag_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run (its load time): rows, and how long after reading they arrived."""
    h = read_history(spark, tables_dir)
    lag = (F.unix_micros("loaded_at") - reading_epoch_seconds() * 1_000_000) / 60_000_000.0
    return h.withColumn("__lag", lag).groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("__lag").alias("timed_rows"),
        F.min("__lag").alias("min_lag_minutes"),
        F.avg("__lag").alias("avg_lag_minutes"),
        F.max("__lag").alias("max_lag_minutes"),
        F.count(F.when(F.col("__lag") > LATE_MINUTES, 1)).alias("late_rows"),
    )
