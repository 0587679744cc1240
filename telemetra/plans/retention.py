"""Keeping ``history`` small: old readings move to a cold table."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.plans.repair import COLD
from telemetra.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from telemetra.sources.catalog import ensure_sectioned, finish_replacements, quoted, replace_together


def move_old_readings(spark: SparkSession, database: str, cutoff: _dt.date) -> None:
    """Move the readings dated before ``cutoff`` from ``history`` to ``history_cold``.

    Readings without a date stay. The moved rows become a section of their own, so
    the cold table is never rewritten, and both tables change together. ``latest``
    and the metric tables stay as they are: the jobs that update them read both.
    """
    finish_replacements(spark, database)
    ensure_sectioned(spark, f"{database}.{COLD}", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_SCHEMA))
    history = spark.table(quoted(f"{database}.history")).select(*HISTORY_COLUMNS)
    old = F.coalesce(F.col("date") < F.lit(cutoff), F.lit(False))
    if history.where(old).isEmpty():
        return
    section = f"before-{cutoff}-{uuid.uuid4().hex[:12]}"
    replace_together(spark, database, {"history": history.where(~old)}, {(COLD, section): history.where(old)})


def stored_days(spark: SparkSession, database: str) -> DataFrame:
    """``date, table_name, rows, vehicles, latest_rows`` for every date of both tables."""
    days = None
    for name in ("history", COLD):
        rows = spark.table(quoted(f"{database}.{name}")).groupBy("date").agg(F.count("*").alias("rows"), F.count_distinct("vehicle_id").alias("vehicles"))
        part = rows.select("date", F.lit(name).alias("table_name"), "rows", "vehicles")
        days = part if days is None else days.unionByName(part)
    latest = spark.table(quoted(f"{database}.latest")).groupBy(F.col("date").alias("day")).agg(F.count("*").alias("latest_rows"))
    both = days.join(latest, F.col("date").eqNullSafe(F.col("day")), "left")
    return both.select("date", "table_name", "rows", "vehicles", F.coalesce("latest_rows", F.lit(0)).cast("bigint").alias("latest_rows"))
