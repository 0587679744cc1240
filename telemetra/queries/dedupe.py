"""Repeated readings, double loads and repeated metric rows.

Copies of a reading are rows equal in all ten telemetry columns (null equals
null, texts exact). Grouping on all ten columns combines repeats map-side, so
a reading resent a thousand times reaches the shuffle once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefns import reading_time
from telemetra.schema import TELEMETRY_COLUMNS
from telemetra.sources.tables import read_history, read_parquet_table, replace_table

_TEL = ", ".join(TELEMETRY_COLUMNS)
_RT = "make_timestamp(year(date), month(date), day(date), hour, minute, 0)"

DUPLICATE_READINGS_SQL = f"""
SELECT {_TEL}, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads
FROM readings GROUP BY ALL HAVING count(*) > 1
"""
HISTORY_DEDUPE_SQL = f"""
SELECT {_TEL}, source_file, loaded_at FROM readings
QUALIFY row_number() OVER (PARTITION BY {_TEL} ORDER BY loaded_at, source_file) = 1
"""
DOUBLE_LOADED_FILES_SQL = """
WITH f AS (
  SELECT source_file, CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads, CAST(count(*) AS BIGINT) AS rows,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM readings GROUP BY source_file HAVING count(DISTINCT loaded_at) > 1
)
SELECT f.*, EXISTS (SELECT 1 FROM archived_files a WHERE a.source_path = f.source_file) AS archived FROM f
"""
READINGS_PER_FILE_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, min({_RT}) AS first_reading, max({_RT}) AS last_reading
FROM readings GROUP BY source_file
"""
METRIC_TABLE_DEDUPE_SQL = """
SELECT vehicle_id, date, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT avg_speed) + max(CASE WHEN avg_speed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       count(DISTINCT avg_speed) + max(CASE WHEN avg_speed IS NULL THEN 1 ELSE 0 END) > 1 AS conflict,
       CASE WHEN count(DISTINCT avg_speed) + max(CASE WHEN avg_speed IS NULL THEN 1 ELSE 0 END) = 1
            THEN max(avg_speed) END AS avg_speed
FROM avg_speed GROUP BY vehicle_id, date
"""


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored more than once, with how many copies, files and loads.

    Distinct counts multiply the rows they are taken over, so a count per hash
    first leaves out readings that occur once.
    """
    h = read_history(spark, tables_dir).withColumn("__hash", F.xxhash64(*TELEMETRY_COLUMNS))
    several = h.groupBy("__hash").count().where("count > 1").select("__hash")
    agg = h.join(several, "__hash", "left_semi").groupBy(*TELEMETRY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").cast("long").alias("files"),
        F.count_distinct("loaded_at").cast("long").alias("loads"),
    )
    return agg.where(F.col("copies") > 1)


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct reading, keeping the copy loaded first.

    The earliest copy is the least ``(loaded_at, source_file)``.
    """
    first = F.min(F.struct("loaded_at", "source_file")).alias("__first")
    agg = history.groupBy(*TELEMETRY_COLUMNS).agg(first)
    return agg.select(*TELEMETRY_COLUMNS, "__first.source_file", "__first.loaded_at")


def history_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with repeated readings collapsed to their earliest load."""
    return dedupe_history(read_history(spark, tables_dir))


def double_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files appended by more than one load run, and whether archived."""
    h = read_history(spark, tables_dir)
    files = h.groupBy("source_file").agg(
        F.count_distinct("loaded_at").cast("long").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("loads") > 1)
    archived = (
        read_parquet_table(spark, tables_dir, "archived_files")
        .select(F.col("source_path").alias("source_file"))
        .distinct()
        .withColumn("__a", F.lit(True))
    )
    out = files.join(archived, "source_file", "left")
    return out.select(
        "source_file", "loads", "rows", "first_loaded_at", "last_loaded_at",
        F.coalesce("__a", F.lit(False)).alias("archived"),
    )


def readings_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, loads, load times, vehicles and reading-time range."""
    h = read_history(spark, tables_dir)
    rt = reading_time()
    return h.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loaded_at").cast("long").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("vehicle_id").cast("long").alias("vehicles"),
        F.min(rt).alias("first_reading"),
        F.max(rt).alias("last_reading"),
    )


def metric_copies(metric_rows: DataFrame, metric: str = "avg_speed") -> DataFrame:
    """Per (vehicle_id, date): copies, distinct values (null counts as one), conflict."""
    v = F.col(metric)
    agg = metric_rows.groupBy("vehicle_id", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).cast("long").alias("distinct_values"),
        F.max(v).alias("__v"),
    )
    return agg.select(
        "vehicle_id",
        "date",
        "copies",
        "distinct_values",
        (F.col("distinct_values") > 1).alias("conflict"),
        F.when(F.col("distinct_values") == 1, F.col("__v")).alias(metric),
    )


def collapse_metric_table(spark: SparkSession, source: str, target: str, metric: str = "avg_speed") -> DataFrame:
    """Write the non-conflicting groups of a metric table to ``target``, one row each.

    Returns the per-group report, read from what was computed; groups whose
    copies disagree are reported and left out of ``target``.
    """
    report = metric_copies(spark.read.parquet(source), metric)
    replace_table(report.where(~F.col("conflict")).select("vehicle_id", "date", metric), target)
    return report


def metric_table_dedupe(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Collapse the appended avg_speed table to one row per vehicle and day.

    The collapsed table is written to ``target`` (a new folder under the
    session's checkpoint folder when not given); the report is returned.
    """
    from telemetra.sources.workspace import new_workspace

    target = target or f"{new_workspace(spark, 'metric-dedupe')}/avg_speed"
    return collapse_metric_table(spark, f"{tables_dir.rstrip('/')}/avg_speed.parquet", target, "avg_speed")
