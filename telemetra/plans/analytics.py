"""The daily metric run and the metric-table sinks.

A run computes its metrics in one aggregate over all of history, keeps that
aggregate for the writes, and writes one table per metric with the columns
``vehicle_id, date, <metric>``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators import metrics as M
from telemetra.sources.tables import append_table, path_exists, replace_partitions, replace_table

METRIC_TYPES = {
    "avg_speed": "double",
    "avg_temperature": "double",
    "avg_tire_pressure": "double",
    "gas_composition_count": "bigint",
}


def metric_table_path(sink_dir: str, metric: str) -> str:
    return f"{sink_dir.rstrip('/')}/{metric}"


def write_metric(df: DataFrame, path: str, metric: str, mode: str = "append") -> None:
    """Write one metric frame (``vehicle_id, date, <metric>``).

    ``append`` adds every row, repeating groups already present (a table
    written that way by daily runs holds one copy per run). ``replace_dates``
    replaces every stored row whose date (null included) occurs in ``df`` by
    ``df``'s rows, so a rerun gives the same table. A table this function
    creates is partitioned by ``date``.
    """
    out = df.select("vehicle_id", "date", F.col(metric).cast(METRIC_TYPES[metric]).alias(metric))
    if mode == "append":
        if not path_exists(out.sparkSession, path) or is_date_partitioned(out.sparkSession, path):
            # At most one row per vehicle and day: one task, one file per date.
            append_table(out.repartition("date"), path, partition_by=["date"])
        else:
            append_table(out, path)
    elif mode == "replace_dates":
        replace_dates(out, path)
    else:
        raise ValueError(f"unknown metric write mode {mode!r}")


def is_date_partitioned(spark, path: str) -> bool:
    """Whether the dataset at ``path`` keeps its rows in ``date=`` folders."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith("date=") for st in fs.listStatus(p))


def replace_dates(new_rows: DataFrame, path: str) -> None:
    """Keep stored rows of dates absent from ``new_rows``; add ``new_rows``.

    On a date-partitioned table this is a dynamic partition overwrite: only
    the touched date folders are rewritten and stored rows are never read.
    On a flat table the touched dates - one row per day, a size bounded by
    the calendar - are broadcast into a null-safe anti join and the table is
    rewritten.
    """
    spark = new_rows.sparkSession
    if not path_exists(spark, path):
        append_table(new_rows.repartition("date"), path, partition_by=["date"])
        return
    if is_date_partitioned(spark, path):
        replace_partitions(new_rows.repartition("date"), path, ["date"])
        return
    stored = spark.read.parquet(path)
    touched = new_rows.select("date").distinct()
    kept = stored.join(F.broadcast(touched), stored["date"].eqNullSafe(touched["date"]), "left_anti")
    replace_table(kept.unionByName(new_rows), path)


def upsert_by_key(new_rows: DataFrame, path: str, keys: list[str]) -> None:
    """Replace every stored row whose key has a new row; keep all other rows.

    Keys match null-safely. The anti join shuffles both sides on the key.
    """
    spark = new_rows.sparkSession
    if not path_exists(spark, path):
        append_table(new_rows, path)
        return
    stored = spark.read.parquet(path)
    cond = [stored[k].eqNullSafe(new_rows[k]) for k in keys]
    kept = stored.join(new_rows.select(*keys), cond, "left_anti")
    replace_table(kept.unionByName(new_rows), path)


def run_daily_analytics(
    history: DataFrame,
    run_date: _dt.date,
    sink_dir: str,
    mode: str = "append",
    dates: list[_dt.date] | None = None,
) -> DataFrame:
    """Compute the run date's metrics, write each table, return them in long form.

    ``dates`` restricts the run to those reading days (the filter reaches the
    scan, and prunes date partitions of a partitioned history); by default
    every date is recomputed. Pair it with ``mode="replace_dates"`` for an
    incremental refresh that is safe to rerun.
    """
    metrics = M.metrics_for_run(run_date)
    if dates is not None:
        history = history.where(F.col("date").isin(list(dates)))
    wide = M.daily_metrics(history, metrics).persist(StorageLevel.MEMORY_AND_DISK)
    for metric, frame in M.split_metrics(wide, metrics).items():
        write_metric(frame, metric_table_path(sink_dir, metric), metric, mode)
    return M.to_long(wide, metrics)
