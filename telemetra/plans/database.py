"""The analytics database: history, latest and the daily metrics, all by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import metrics as M
from telemetra.operators.snapshot import latest_of_history
from telemetra.plans.repair import all_readings, corrected_tables
from telemetra.schema import HISTORY_COLUMNS
from telemetra.sources.catalog import append_named, ensure_database, finish_replacements, quoted, replace_named, replace_together
from telemetra.sources.workspace import materialize

TABLES = ["history", "latest", *M.ALL_METRICS]


def save_analytics(batch: DataFrame, database: str) -> None:
    """Append ``batch`` to ``history`` and bring the other tables up to date.

    ``latest`` is replaced; each metric table gets the rows of a new run over all
    of history appended. Database and tables are created when absent, tables of
    other names are not touched.
    """
    spark = batch.sparkSession
    ensure_database(spark, database)
    finish_replacements(spark, database)
    append_named(batch.select(*HISTORY_COLUMNS), f"{database}.history")
    history = all_readings(spark, database)
    replace_named(latest_of_history(history), f"{database}.latest")
    daily = materialize(M.daily_metrics(history, M.ALL_METRICS), "daily-metrics")
    for metric in M.ALL_METRICS:
        append_named(daily.select(*M.GROUP_KEYS, metric), f"{database}.{metric}")


def add_readings(batch: DataFrame, database: str) -> None:
    """Append ``batch`` to ``history`` and recompute what it changes: the rows of its
    vehicles in ``latest``, and its vehicles' days in the metric tables, which
    keep one row each. Readings moved to the cold table still count.

    After a stop, see whether ``history`` holds the batch before running it again:
    a second run would append it twice.
    """
    spark = batch.sparkSession
    finish_replacements(spark, database)
    batch = materialize(batch.select(*HISTORY_COLUMNS), "added-readings")
    append_named(batch, f"{database}.history")
    changed = batch.select(*M.GROUP_KEYS).distinct()
    replace_together(spark, database, corrected_tables(spark, database, all_readings(spark, database), changed))


def describe_tables(spark: SparkSession, database: str, names: list[str] = TABLES) -> DataFrame:
    """``table_name, row_count, vehicles, first_date, last_date`` of each table."""
    parts = []
    for name in names:
        table = spark.table(quoted(f"{database}.{name}"))
        facts = table.agg(F.count("*").alias("row_count"), F.count_distinct("vehicle_id").alias("vehicles"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        parts.append(facts.select(F.lit(name).alias("table_name"), "*"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
