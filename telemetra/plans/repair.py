"""Taking rows out of history, and correcting what was derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import metrics as M
from telemetra.operators.snapshot import latest_of_history
from telemetra.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from telemetra.sources.catalog import finish_replacements, quoted, replace_together
from telemetra.sources.workspace import materialize

#: Table for the readings that are too old for ``history``.
COLD = "history_cold"


def repeated_loads(history: DataFrame) -> DataFrame:
    """``source_file, newest``: files that several loads appended, with the last load."""
    loads = history.groupBy("source_file").agg(F.max("loaded_at").alias("newest"), F.min("loaded_at").alias("oldest"))
    return loads.where("newest != oldest").select("source_file", "newest")


def all_readings(spark: SparkSession, database: str) -> DataFrame:
    """The rows of ``history`` and, where there is one, of its cold table."""
    history = spark.table(quoted(f"{database}.history")).select(*HISTORY_COLUMNS)
    return history.unionByName(cold_readings(spark, database))


def cold_readings(spark: SparkSession, database: str) -> DataFrame:
    """The readings moved out of ``history`` for their age; none without a cold table."""
    name = quoted(f"{database}.{COLD}")
    if not spark.catalog.tableExists(name):
        # the filter tells Spark that there are no rows, so a union with them costs nothing
        return spark.createDataFrame([], HISTORY_SCHEMA).where(F.lit(False))
    return spark.table(name).select(*HISTORY_COLUMNS)


def remove_repeated_loads(spark: SparkSession, database: str) -> None:
    """Keep only the last load of each file in ``history``, and correct ``latest``
    and the metric tables of the same database with it, as one change.

    Without repeated loads nothing is written.
    """
    finish_replacements(spark, database)
    history = spark.table(quoted(f"{database}.history")).select(*HISTORY_COLUMNS)
    repeated = materialize(repeated_loads(history), "repeated-loads")
    if repeated.isEmpty():
        return
    marked = history.join(repeated, "source_file", "left")
    removed = marked.where("loaded_at < newest").select(*HISTORY_COLUMNS)
    kept = marked.where("newest IS NULL OR loaded_at = newest").select(*HISTORY_COLUMNS)
    replace_history(spark, database, kept, removed)


def replace_history(spark: SparkSession, database: str, kept: DataFrame, removed: DataFrame, also: dict[str, DataFrame] | None = None) -> None:
    """Take ``removed`` out of ``history``, leaving ``kept``, and correct ``latest``
    and the metrics; ``also`` names further tables of the same change."""
    lost = materialize(removed.select(*M.GROUP_KEYS).distinct(), "changed-days")
    derived = corrected_tables(spark, database, kept.unionByName(cold_readings(spark, database)), lost)
    replace_together(spark, database, {"history": kept, **derived, **(also or {})})


def _matching(rows: DataFrame, keys: DataFrame, names: list[str], how: str) -> DataFrame:
    """Null-safe semi or anti join of ``rows`` with distinct ``keys``."""
    other = keys.select(*(F.col(n).alias(f"__{n}") for n in names)).distinct()
    condition = F.lit(True)
    for n in names:
        condition = condition & F.col(n).eqNullSafe(F.col(f"__{n}"))
    return rows.join(other, condition, how)


def corrected_tables(spark: SparkSession, database: str, readings: DataFrame, changed: DataFrame) -> dict[str, DataFrame]:
    """``latest`` and the metric tables with the groups in ``changed`` (``vehicle_id,
    date``) recomputed from ``readings`` and all other rows as they are.

    Readings only meet the changed vehicles and the changed dates, which are few; the
    changed groups, which may be many, meet the daily rows.
    """
    latest = spark.table(quoted(f"{database}.latest")).select(*HISTORY_COLUMNS)
    vehicles = materialize(changed.select("vehicle_id").distinct(), "changed-vehicles")
    new = latest_of_history(readings, of=_matching(readings, vehicles, ["vehicle_id"], "left_semi"))
    tables = {"latest": _matching(latest, vehicles, ["vehicle_id"], "left_anti").unionByName(new)}
    dates = F.broadcast(changed.select(F.col("date").alias("__day")).distinct())  # one row per day
    touched = readings.join(dates, F.col("date").eqNullSafe(F.col("__day")), "left_semi")
    daily = materialize(_matching(M.daily_metrics(touched, M.ALL_METRICS), changed, M.GROUP_KEYS, "left_semi"), "corrected-days")
    for metric in M.ALL_METRICS:
        columns = [*M.GROUP_KEYS, metric]
        stored = spark.table(quoted(f"{database}.{metric}")).select(*columns)
        tables[metric] = _matching(stored, changed, M.GROUP_KEYS, "left_anti").unionByName(daily.select(*columns))
    return tables
