"""Time-series queries per vehicle: activity, staleness, lags, changes and trips."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.timefns import reading_epoch_seconds, reading_time
from telemetra.operators import series as SER
from telemetra.sources.tables import read_history
from telemetra.sources.workspace import materialize

# Defaults of the parameters, as the queries document them.
DEFAULT_AS_OF = _dt.datetime(2024, 6, 3, 0, 0, 0)
DEFAULT_SILENT_HOURS = 72
DEFAULT_LATE_MINUTES = 1440
DEFAULT_TRIP_GAP_MINUTES = 10
DEFAULT_DROP_PERCENT = 5.0
DEFAULT_Z = 4.0

_RT = "make_timestamp(year(date), month(date), day(date), hour, minute, 0)"
_EPOCH = "(epoch(date::TIMESTAMP)::BIGINT + hour * 3600 + minute * 60)"

VEHICLE_FIRST_LAST_SEEN_SQL = f"""
SELECT vehicle_id, min({_RT}) AS first_reading, max({_RT}) AS last_reading,
       CAST(count(DISTINCT date) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS readings
FROM readings GROUP BY vehicle_id
"""
STALE_VEHICLES_SQL = f"""
WITH v AS (SELECT vehicle_id, max({_RT}) AS last_reading, max({_EPOCH}) AS last_epoch FROM readings GROUP BY vehicle_id)
SELECT vehicle_id, last_reading,
       CAST(floor((epoch(TIMESTAMP '2024-06-03 00:00:00') - last_epoch) / 3600) AS BIGINT) AS hours_silent
FROM v WHERE last_reading IS NULL OR last_reading < TIMESTAMP '2024-06-03 00:00:00' - INTERVAL 72 HOUR
"""
LATE_READINGS_SQL = f"""
WITH r AS (SELECT *, epoch_us(loaded_at) - {_EPOCH} * 1000000 AS lag_us FROM readings)
SELECT vehicle_id, date, hour, minute, source_file, loaded_at, CAST(floor(lag_us / 60000000) AS BIGINT) AS lag_minutes
FROM r WHERE lag_us IS NOT NULL AND lag_us > 1440 * 60000000::BIGINT
"""
_POINTS_SPEED = f"""
points AS (
  SELECT vehicle_id, {_RT} AS reading_time, {_EPOCH} // 60 AS t, avg(speed) AS speed
  FROM readings WHERE vehicle_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
    AND minute IS NOT NULL AND speed IS NOT NULL
  GROUP BY ALL
)"""
SPEED_CHANGE_SQL = f"""
WITH {_POINTS_SPEED}, l AS (
  SELECT *, lag(reading_time) OVER w AS prev_time, lag(speed) OVER w AS prev_speed, lag(t) OVER w AS prev_t
  FROM points WINDOW w AS (PARTITION BY vehicle_id ORDER BY t)
)
SELECT vehicle_id, reading_time, prev_time, speed, prev_speed, speed - prev_speed AS delta,
       CAST(t - prev_t AS BIGINT) AS gap_minutes
FROM l WHERE prev_t IS NOT NULL
"""
ROLLING_SPEED_15MIN_SQL = f"""
WITH {_POINTS_SPEED}
SELECT vehicle_id, reading_time, CAST(count(*) OVER w AS BIGINT) AS points_in_window, avg(speed) OVER w AS rolling_avg_speed
FROM points WINDOW w AS (PARTITION BY vehicle_id ORDER BY t RANGE BETWEEN 14 PRECEDING AND CURRENT ROW)
"""
DISTANCE_TRAVELLED_SQL = f"""
WITH p AS (
  SELECT vehicle_id, date, {_EPOCH} AS t, avg(latitude) AS lat, avg(longitude) AS lon
  FROM readings WHERE vehicle_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND minute IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL
), l AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM p WINDOW w AS (PARTITION BY vehicle_id, date ORDER BY t)
)
SELECT vehicle_id, date, CAST(count(*) AS BIGINT) AS points,
       coalesce(sum(2 * 6371.0088 * asin(sqrt(
         pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)
       ))), 0.0) AS distance_km
FROM l GROUP BY vehicle_id, date
"""
TRIP_SESSIONS_SQL = f"""
WITH r AS (
  SELECT vehicle_id, {_RT} AS reading_time, {_EPOCH} // 60 AS t, speed FROM readings
  WHERE vehicle_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND minute IS NOT NULL
), p AS (SELECT DISTINCT vehicle_id, t FROM r),
s AS (
  SELECT vehicle_id, t, CASE WHEN t - lag(t) OVER w > 10 OR lag(t) OVER w IS NULL THEN 1 ELSE 0 END AS new_trip
  FROM p WINDOW w AS (PARTITION BY vehicle_id ORDER BY t)
), n AS (
  SELECT vehicle_id, t, sum(new_trip) OVER (PARTITION BY vehicle_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS trip FROM s
)
SELECT r.vehicle_id, min(r.reading_time) AS trip_start, max(r.reading_time) AS trip_end,
       CAST(count(*) AS BIGINT) AS readings, avg(r.speed) AS avg_speed, max(r.speed) AS max_speed
FROM r JOIN n USING (vehicle_id, t) GROUP BY r.vehicle_id, n.trip
"""
MINUTE_GAPS_SQL = """
SELECT vehicle_id, date, hour, min(minute) AS first_minute, max(minute) AS last_minute,
       CAST(count(DISTINCT minute) AS BIGINT) AS minutes_present,
       CAST(max(minute) - min(minute) + 1 - count(DISTINCT minute) AS BIGINT) AS missing
FROM readings
WHERE vehicle_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL AND minute IS NOT NULL
GROUP BY vehicle_id, date, hour
HAVING max(minute) - min(minute) + 1 - count(DISTINCT minute) > 0
"""
TIRE_PRESSURE_DROP_ALERTS_SQL = """
WITH d AS (
  SELECT vehicle_id, date, avg(tire_pressure) AS avg_tire_pressure FROM readings
  WHERE vehicle_id IS NOT NULL AND date IS NOT NULL AND tire_pressure IS NOT NULL GROUP BY vehicle_id, date
), l AS (
  SELECT *, lag(date) OVER w AS prev_date, lag(avg_tire_pressure) OVER w AS prev_avg_tire_pressure
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY date)
)
SELECT vehicle_id, date, prev_date, avg_tire_pressure, prev_avg_tire_pressure,
       100 * (prev_avg_tire_pressure - avg_tire_pressure) / prev_avg_tire_pressure AS drop_pct
FROM l WHERE prev_avg_tire_pressure > 0
  AND 100 * (prev_avg_tire_pressure - avg_tire_pressure) / prev_avg_tire_pressure > 5
"""
SPEED_ZSCORE_OUTLIERS_SQL = """
WITH s AS (
  SELECT vehicle_id, avg(speed) AS m, stddev_pop(speed) AS sd FROM readings
  WHERE vehicle_id IS NOT NULL AND speed IS NOT NULL GROUP BY vehicle_id
)
SELECT r.vehicle_id, r.date, r.hour, r.minute, r.speed, (r.speed - s.m) / s.sd AS z
FROM readings r JOIN s ON r.vehicle_id = s.vehicle_id
WHERE r.speed IS NOT NULL AND s.sd > 0 AND abs(r.speed - s.m) / s.sd > 4
"""


def vehicle_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: first and last reading time, active days and readings."""
    h = read_history(spark, tables_dir)
    rt = reading_time()
    return h.groupBy("vehicle_id").agg(
        F.min(rt).alias("first_reading"),
        F.max(rt).alias("last_reading"),
        F.count_distinct("date").cast("long").alias("active_days"),
        F.count(F.lit(1)).alias("readings"),
    )


def stale_vehicles(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_SILENT_HOURS,
) -> DataFrame:
    """Vehicles silent for more than ``hours`` before ``as_of`` (zone-less, UTC)."""
    h = read_history(spark, tables_dir)
    as_of_epoch = int(as_of.replace(tzinfo=_dt.timezone.utc).timestamp())
    last = h.groupBy("vehicle_id").agg(
        F.max(reading_time()).alias("last_reading"), F.max(reading_epoch_seconds()).alias("__last")
    )
    stale = F.col("__last").isNull() | (F.col("__last") < F.lit(as_of_epoch - hours * 3600))
    return last.where(stale).select(
        "vehicle_id",
        "last_reading",
        F.floor((F.lit(as_of_epoch) - F.col("__last")) / 3600).cast("long").alias("hours_silent"),
    )


def late_readings(spark: SparkSession, tables_dir: str, lag_minutes: int = DEFAULT_LATE_MINUTES) -> DataFrame:
    """Readings loaded more than ``lag_minutes`` after they were taken."""
    h = read_history(spark, tables_dir)
    lag_us = F.unix_micros("loaded_at") - reading_epoch_seconds() * 1_000_000
    return (
        h.withColumn("__lag", lag_us)
        .where(F.col("__lag").isNotNull() & (F.col("__lag") > lag_minutes * 60_000_000))
        .select(
            "vehicle_id",
            "date",
            "hour",
            "minute",
            "source_file",
            "loaded_at",
            F.floor(F.col("__lag") / 60_000_000).cast("long").alias("lag_minutes"),
        )
    )


def speed_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in speed between each vehicle's consecutive reading times."""
    return SER.speed_changes(read_history(spark, tables_dir))


def rolling_speed_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-minute trailing mean speed at every reading time of every vehicle."""
    return SER.rolling_speed(read_history(spark, tables_dir), 15)


def distance_travelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance each vehicle covered per day."""
    return SER.daily_distance(read_history(spark, tables_dir))


def trip_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = DEFAULT_TRIP_GAP_MINUTES) -> DataFrame:
    """Trips per vehicle, split where reporting pauses longer than the gap."""
    return SER.trips(read_history(spark, tables_dir), gap_minutes)


def minute_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and reporting hour, minutes missing between first and last."""
    h = read_history(spark, tables_dir)
    keys = ["vehicle_id", "date", "hour", "minute"]
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    agg = h.where(cond).groupBy("vehicle_id", "date", "hour").agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.count_distinct("minute").cast("long").alias("minutes_present"),
    )
    missing = F.col("last_minute") - F.col("first_minute") + 1 - F.col("minutes_present")
    return agg.withColumn("missing", missing).where(F.col("missing") > 0)


def tire_pressure_drop_alerts(
    spark: SparkSession, tables_dir: str, percent: float = DEFAULT_DROP_PERCENT
) -> DataFrame:
    """Days whose mean tire pressure fell more than ``percent`` from the previous day."""
    h = read_history(spark, tables_dir)
    daily = (
        h.where(F.col("vehicle_id").isNotNull() & F.col("date").isNotNull() & F.col("tire_pressure").isNotNull())
        .groupBy("vehicle_id", "date")
        .agg(F.avg("tire_pressure").alias("avg_tire_pressure"))
    )
    w = Window.partitionBy("vehicle_id").orderBy("date")
    prev = daily.select(
        "vehicle_id",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        "avg_tire_pressure",
        F.lag("avg_tire_pressure").over(w).alias("prev_avg_tire_pressure"),
    )
    drop = 100 * (F.col("prev_avg_tire_pressure") - F.col("avg_tire_pressure")) / F.col("prev_avg_tire_pressure")
    return (
        prev.where(F.col("prev_avg_tire_pressure") > 0)
        .withColumn("drop_pct", drop)
        .where(F.col("drop_pct") > percent)
    )


def speed_zscore_outliers(spark: SparkSession, tables_dir: str, z: float = DEFAULT_Z) -> DataFrame:
    """Readings whose speed lies more than ``z`` standard deviations from the vehicle mean.

    Per-vehicle statistics come from a map-side combined aggregate; joining
    them back is an equi-join on the vehicle. They are saved first, so that Spark
    knows their size and broadcasts them, or else adaptive execution splits the
    partition of a vehicle that holds a large share of the rows.
    """
    measured = F.col("speed").isNotNull() & ~F.isnan("speed")
    h = read_history(spark, tables_dir).where(measured & F.col("vehicle_id").isNotNull())
    stats = h.groupBy("vehicle_id").agg(F.avg("speed").alias("__m"), F.stddev_pop("speed").alias("__sd"))
    joined = h.join(materialize(stats.where(F.col("__sd") > 0), "speed-statistics"), "vehicle_id")
    score = (F.col("speed") - F.col("__m")) / F.col("__sd")
    return joined.withColumn("z", score).where(F.abs(F.col("z")) > z).select(
        "vehicle_id", "date", "hour", "minute", "speed", "z"
    )
