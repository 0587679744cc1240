"""Queries that read or replace whole tables: scans, latest, merges, refreshes.

Writes go to a fresh folder under the session's shared checkpoint folder
unless a target is given, so the source tables are never modified.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import normal_form
from telemetra.functions.timefns import utc_instant
from telemetra.operators import metrics as M
from telemetra.operators.snapshot import latest_of_history
from telemetra.plans.analytics import metric_table_path, write_metric
from telemetra.plans.latest import merge_latest
from telemetra.schema import HISTORY_COLUMNS, TELEMETRY_COLUMNS
from telemetra.sources.csv_render import write_landing_objects
from telemetra.sources.landing import list_landing, read_landing_lines, scan_readings
from telemetra.sources.tables import read_history, read_table, register_tables, replace_table
from telemetra.sources.workspace import new_workspace

HISTORY_VIEW = "history"
CATALOG_DATABASE = "telemetry"
# Cutoffs used when none is given: readings loaded after the first of June
# form the "new" part of history.
DEFAULT_MERGE_CUTOFF = _dt.datetime(2024, 6, 1, 0, 0, 0)
DEFAULT_REFRESH_CUTOFF = _dt.datetime(2024, 6, 1, 0, 0, 0)

_TEL = ", ".join(TELEMETRY_COLUMNS)
HISTORY_SCAN_SQL = f"SELECT {_TEL}, source_file, loaded_at FROM readings"
HISTORY_CSV_ROUNDTRIP_SQL = f"SELECT {_TEL}, source_file FROM readings"
METRICS_REFRESH_DATES_SQL = """
WITH touched AS (SELECT DISTINCT date FROM readings WHERE loaded_at > TIMESTAMPTZ '2024-06-01 00:00:00+00' AND date IS NOT NULL)
SELECT vehicle_id, date, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature,
       avg(tire_pressure) AS avg_tire_pressure, CAST(count(DISTINCT gas_composition) AS BIGINT) AS gas_composition_count
FROM readings WHERE date IN (SELECT date FROM touched) GROUP BY vehicle_id, date
"""


def history_scan(spark: SparkSession, tables_dir: str, view: str = HISTORY_VIEW) -> DataFrame:
    """Read the history table by catalog name and expose it under ``view``."""
    database = register_tables(spark, tables_dir, CATALOG_DATABASE, ["readings"])
    read_table(spark, f"{database}.readings", view=view)
    return spark.table(view).select(*HISTORY_COLUMNS)


def latest_rebuild(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the latest table with the newest reading of every vehicle."""
    target = target or f"{new_workspace(spark, 'latest')}/latest"
    replace_table(latest_of_history(read_history(spark, tables_dir)), target)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


def latest_merge(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = DEFAULT_MERGE_CUTOFF, target: str | None = None
) -> DataFrame:
    """Upsert the rows loaded after ``cutoff`` into the latest table built before it."""
    target = target or f"{new_workspace(spark, 'latest-merge')}/latest"
    history = read_history(spark, tables_dir)
    c = F.lit(utc_instant(cutoff)).cast("timestamp")
    replace_table(latest_of_history(history.where(F.col("loaded_at") <= c)), target)
    merge_latest(history.where(F.col("loaded_at") > c), target)
    return spark.read.parquet(target).select(*HISTORY_COLUMNS)


def touched_dates(history: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Distinct non-null dates of rows loaded after ``cutoff``."""
    c = F.lit(utc_instant(cutoff)).cast("timestamp")
    return history.where((F.col("loaded_at") > c) & F.col("date").isNotNull()).select("date").distinct()


def refresh_metric_dates(history: DataFrame, cutoff: _dt.datetime, sink_dir: str) -> DataFrame:
    """Recompute all four metrics for the touched dates and replace them in each table.

    The touched dates - one row per calendar day, a size bounded by the
    calendar - are broadcast into a semi join, so only the touched days of
    history are aggregated.
    """
    touched = touched_dates(history, cutoff)
    rows = history.join(F.broadcast(touched), "date", "left_semi")
    wide = M.daily_metrics(rows, M.ALL_METRICS).persist()
    for metric in M.ALL_METRICS:
        write_metric(wide.select("vehicle_id", "date", metric), metric_table_path(sink_dir, metric), metric, "replace_dates")
    return wide.select("vehicle_id", "date", *M.ALL_METRICS)


def metrics_refresh_dates(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = DEFAULT_REFRESH_CUTOFF, sink_dir: str | None = None
) -> DataFrame:
    """Refresh the four metric tables for the dates touched after ``cutoff``.

    Without ``sink_dir`` the metric tables are first built, in a fresh folder,
    from the rows loaded up to the cutoff, as an earlier run would have left
    them.
    """
    history = read_history(spark, tables_dir)
    if sink_dir is None:
        sink_dir = new_workspace(spark, "metrics-refresh")
        c = F.lit(utc_instant(cutoff)).cast("timestamp")
        before = M.daily_metrics(history.where(F.col("loaded_at") <= c), M.ALL_METRICS)
        for metric in M.ALL_METRICS:
            write_metric(before.select("vehicle_id", "date", metric), metric_table_path(sink_dir, metric), metric)
    return refresh_metric_dates(history, cutoff, sink_dir)


def history_csv_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write history as one CSV object per source file, then load the objects back."""
    root = root or f"{new_workspace(spark, 'csv-roundtrip')}/landing"
    write_landing_objects(read_history(spark, tables_dir), root)
    listing = list_landing(spark, root)
    return scan_readings(read_landing_lines(spark, root, listing, quoted_breaks=True), strict=True)


def vehicle_id_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """History with every vehicle id trimmed and lower-cased, and its daily metrics.

    Writes ``history`` and one table per daily metric under ``target``, so a
    vehicle reported under several spellings has one row per day.
    """
    target = target or new_workspace(spark, "vehicle-id-repair")
    history = read_history(spark, tables_dir)
    replace_table(history.withColumn("vehicle_id", normal_form(F.col("vehicle_id"))), f"{target}/history")
    repaired = spark.read.parquet(f"{target}/history").select(*HISTORY_COLUMNS)
    replace_table(M.daily_metrics(repaired, M.ALL_METRICS), f"{target}/daily_metrics")
    daily = spark.read.parquet(f"{target}/daily_metrics")
    for metric in M.ALL_METRICS:
        replace_table(daily.select(*M.GROUP_KEYS, metric), metric_table_path(target, metric))
    return repaired
