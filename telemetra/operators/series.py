"""Per-vehicle time series: points, consecutive changes, rolling means, trips.

Readings are first collapsed to *points*, one per (vehicle, reading time), by
a map-side combined aggregate. A vehicle then has at most one point per
minute of its history, so the windows below - which must see a vehicle's
points in time order - hold a bounded number of rows per vehicle however
many readings (repeats, placeholder ids reporting from many places) the
history holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timefns import reading_epoch_seconds, reading_time

# Mean Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0088


def timed(history: DataFrame) -> DataFrame:
    """History with ``reading_time`` (zone-less) and ``t`` (epoch minutes)."""
    return history.withColumn("reading_time", reading_time()).withColumn(
        "t", (reading_epoch_seconds() / 60).cast("long")
    )


def points(history: DataFrame, value_cols: dict[str, Column], require: list[str]) -> DataFrame:
    """One point per (vehicle_id, reading time) of rows where ``require`` are set.

    ``value_cols`` maps output names to aggregates over the point's rows.
    """
    h = timed(history)
    cond = F.col("vehicle_id").isNotNull() & F.col("reading_time").isNotNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    return (
        h.where(cond)
        .groupBy("vehicle_id", "reading_time", "t")
        .agg(*[agg.alias(name) for name, agg in value_cols.items()])
    )


def speed_changes(history: DataFrame) -> DataFrame:
    """Each point with the vehicle's previous point: speeds, delta, gap in minutes."""
    p = points(history, {"speed": F.avg("speed")}, ["speed"])
    w = Window.partitionBy("vehicle_id").orderBy("t")
    prev = p.select(
        "vehicle_id",
        "reading_time",
        "t",
        "speed",
        F.lag("reading_time").over(w).alias("prev_time"),
        F.lag("speed").over(w).alias("prev_speed"),
        F.lag("t").over(w).alias("prev_t"),
    )
    return prev.where(F.col("prev_t").isNotNull()).select(
        "vehicle_id",
        "reading_time",
        "prev_time",
        "speed",
        "prev_speed",
        (F.col("speed") - F.col("prev_speed")).alias("delta"),
        (F.col("t") - F.col("prev_t")).alias("gap_minutes"),
    )


def rolling_speed(history: DataFrame, minutes: int = 15) -> DataFrame:
    """Trailing mean over the points of the last ``minutes`` minutes, itself included."""
    p = points(history, {"speed": F.avg("speed")}, ["speed"])
    w = Window.partitionBy("vehicle_id").orderBy("t").rangeBetween(-(minutes - 1), 0)
    return p.select(
        "vehicle_id",
        "reading_time",
        F.count(F.lit(1)).over(w).alias("points_in_window"),
        F.avg("speed").over(w).alias("rolling_avg_speed"),
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    half = F.sqrt(a)
    half = F.when((half > 1) & ~F.isnan(half), F.lit(1.0)).otherwise(half)  # rounding can exceed 1; null stays null
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(half)


def daily_distance(history: DataFrame) -> DataFrame:
    """Distance covered per vehicle and day from consecutive mean positions."""
    p = points(
        history, {"lat": F.avg("latitude"), "lon": F.avg("longitude")}, ["latitude", "longitude"]
    ).withColumn("date", F.to_date("reading_time"))
    w = Window.partitionBy("vehicle_id", "date").orderBy("t")
    legs = p.select(
        "vehicle_id",
        "date",
        haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("leg"),
    )
    return legs.groupBy("vehicle_id", "date").agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("leg"), F.lit(0.0)).alias("distance_km")
    )


def trips(history: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Split each vehicle's timed rows into trips at gaps longer than ``gap_minutes``.

    Rows are pre-aggregated per (vehicle, reading time) into counts, sums and
    maxima, so the sessionizing window runs over points and the trip
    statistics still count every row.
    """
    p = points(
        history,
        {
            "n": F.count(F.lit(1)),
            "speed_sum": F.sum("speed"),
            "speed_n": F.count("speed"),
            "speed_max": F.max("speed"),
        },
        [],
    )
    return trips_from_points(p, gap_minutes)


def trips_from_points(p: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize points carrying ``n, speed_sum, speed_n, speed_max``."""
    w = Window.partitionBy("vehicle_id").orderBy("t")
    flagged = p.withColumn(
        "__new", F.coalesce((F.col("t") - F.lag("t").over(w)) > gap_minutes, F.lit(True)).cast("int")
    )
    numbered = flagged.withColumn("__trip", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("vehicle_id", "__trip").agg(
        F.min("reading_time").alias("trip_start"),
        F.max("reading_time").alias("trip_end"),
        F.sum("n").cast("long").alias("readings"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("avg_speed"),
        F.max("speed_max").alias("max_speed"),
    ).drop("__trip")
