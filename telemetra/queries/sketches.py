"""Approximate and exact distribution queries: distinct counts, quantiles, top labels.

The approximate forms use Spark's mergeable sketches (HyperLogLog for distinct
counts, frequent items for top labels, the Greenwald-Khanna summary behind
``percentile_approx``): each task builds a sketch of bounded size per group, only sketches cross the
shuffle, and a group holding a third of all rows costs no more memory than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.sources.tables import read_history

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
DEFAULT_TOP_K = 5
# Labels that the frequent-items sketch of a day holds at most.
LABELS_TRACKED = 10_000
# Log2 of the registers of a sketch that stays small while it has few values.
SPARSE_SKETCH_LOG_SIZE = 14

SPEED_PERCENTILES_EXACT_SQL = """
WITH c AS (
  SELECT vehicle_id, speed, count(*) AS k FROM readings WHERE speed IS NOT NULL GROUP BY vehicle_id, speed
), cum AS (
  SELECT vehicle_id, speed,
         sum(k) OVER (PARTITION BY vehicle_id ORDER BY speed ROWS UNBOUNDED PRECEDING) AS below,
         sum(k) OVER (PARTITION BY vehicle_id) AS n
  FROM c
)
SELECT vehicle_id, CAST(max(n) AS BIGINT) AS n,
       min(speed) FILTER (WHERE below * 100 >= 50 * n) AS p50,
       min(speed) FILTER (WHERE below * 100 >= 90 * n) AS p90,
       min(speed) FILTER (WHERE below * 100 >= 99 * n) AS p99
FROM cum GROUP BY vehicle_id
"""


def approx_distinct_vehicles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: exact readings and an estimate of distinct vehicle ids."""
    h = read_history(spark, tables_dir)
    return h.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("vehicle_id", DISTINCT_RSD).alias("vehicles_estimate"),
    )


def approx_gas_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct gas-composition labels per vehicle and day.

    A vehicle has a handful of labels a day, so each group gets a sketch that lists
    its few values and only takes full size when there are many.
    """
    h = read_history(spark, tables_dir)
    sketch = F.hll_sketch_agg("gas_composition", SPARSE_SKETCH_LOG_SIZE)
    return h.groupBy("vehicle_id", "date").agg(F.hll_sketch_estimate(sketch).alias("gas_composition_count_estimate"))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per vehicle."""
    h = read_history(spark, tables_dir).where(F.col("speed").isNotNull())
    agg = h.groupBy("vehicle_id").agg(
        F.count("speed").alias("n"),
        F.percentile_approx("speed", QUANTILES, QUANTILE_ACCURACY).alias("__q"),
    )
    return agg.select(
        "vehicle_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def speed_percentiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of speed per vehicle.

    Speeds are counted per (vehicle, value) first, so the cumulative window
    runs over distinct values - bounded by the sensor's resolution - rather
    than over every reading of a busy vehicle.
    """
    h = read_history(spark, tables_dir).where(F.col("speed").isNotNull())
    counts = h.groupBy("vehicle_id", "speed").agg(F.count(F.lit(1)).alias("__k"))
    w = Window.partitionBy("vehicle_id")
    cum = counts.select(
        "vehicle_id",
        "speed",
        F.sum("__k").over(w.orderBy("speed").rowsBetween(Window.unboundedPreceding, 0)).alias("__below"),
        F.sum("__k").over(w).alias("n"),
    )

    def nearest_rank(pct: int):
        reached = F.col("__below") * 100 >= F.col("n") * pct
        return F.min(F.when(reached, F.col("speed"))).alias(f"p{pct}")

    return cum.groupBy("vehicle_id").agg(
        F.max("n").cast("long").alias("n"), nearest_rank(50), nearest_rank(90), nearest_rank(99)
    )


def approx_top_gas_labels(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent raw labels per day, with estimated counts.

    A frequent-items sketch per day keeps at most ``LABELS_TRACKED`` labels, however
    many a day has. Counts are exact up to about that many labels, and off by at most
    3.5 / ``LABELS_TRACKED`` of the day's rows beyond.
    """
    h = read_history(spark, tables_dir).where(F.col("date").isNotNull() & F.col("gas_composition").isNotNull())
    top = F.call_function("approx_top_k", F.col("gas_composition"), F.lit(k), F.lit(LABELS_TRACKED))
    found = h.groupBy("date").agg(top.alias("top")).select("date", F.inline("top"))
    return found.toDF("date", "label", "count_estimate")
