"""Building, repairing and reviewing the analytics database.

Tables are saved by name, in a database of their own unless one is given.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import metrics as M
from telemetra.operators.revisions import restated_means
from telemetra.operators.snapshot import latest_states
from telemetra.plans.database import describe_tables, save_analytics
from telemetra.plans.repair import remove_repeated_loads
from telemetra.plans.retention import move_old_readings, stored_days
from telemetra.schema import HISTORY_COLUMNS
from telemetra.sources.catalog import append_named, ensure_database, quoted
from telemetra.sources.tables import read_history
from telemetra.sources.workspace import materialize

_ALL = ", ".join(HISTORY_COLUMNS)
DOUBLE_LOAD_REPAIR_SQL = f"""
SELECT {_ALL} FROM readings r WHERE loaded_at = (SELECT max(loaded_at) FROM readings o WHERE o.source_file = r.source_file)
"""
HISTORY_RETENTION_SQL = """
WITH ranked AS (
  SELECT date, row_number() OVER (PARTITION BY vehicle_id ORDER BY date + to_hours(CAST(hour AS INT)) + to_minutes(CAST(minute AS INT)) DESC NULLS LAST, date DESC NULLS LAST) AS r
  FROM readings
), latest AS (SELECT date, count(*) AS n FROM ranked WHERE r = 1 GROUP BY date)
SELECT r.date, CASE WHEN r.date < DATE '2024-05-01' THEN 'history_cold' ELSE 'history' END AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, CAST(coalesce(max(n), 0) AS BIGINT) AS latest_rows
FROM readings r LEFT JOIN latest l ON r.date IS NOT DISTINCT FROM l.date GROUP BY r.date
"""
METRIC_RESTATEMENT_SQL = """
WITH g AS (SELECT vehicle_id, date, min(loaded_at) AT TIME ZONE 'UTC' AS least FROM readings GROUP BY 1, 2),
runs AS (
  SELECT d + INTERVAL 20 HOUR AS run FROM (SELECT unnest(generate_series(TIMESTAMP '2024-02-26', TIMESTAMP '2024-07-01', INTERVAL 1 DAY)) AS d)
  WHERE isodow(d) <= 5
),
f AS (SELECT *, (SELECT min(run) FROM runs WHERE run >= least) AS first_run FROM g)
SELECT r.vehicle_id, r.date, first_run AT TIME ZONE 'UTC' AS first_run,
       avg(speed) FILTER (WHERE r.loaded_at AT TIME ZONE 'UTC' <= first_run) AS first_value, avg(speed) AS final_value,
       CAST(count(*) FILTER (WHERE r.loaded_at AT TIME ZONE 'UTC' > first_run) AS BIGINT) AS later_rows
FROM readings r JOIN f ON r.vehicle_id IS NOT DISTINCT FROM f.vehicle_id AND r.date IS NOT DISTINCT FROM f.date
GROUP BY ALL HAVING count(*) FILTER (WHERE r.loaded_at AT TIME ZONE 'UTC' > first_run) > 0
"""
DAILY_ANALYTICS_BACKFILL_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-05-27', DATE '2024-06-02', INTERVAL 1 DAY)) AS DATE) AS run_date),
d AS (
  SELECT vehicle_id, date, avg(speed) AS avg_speed, avg(temperature) AS avg_temperature,
         avg(tire_pressure) AS avg_tire_pressure, count(DISTINCT gas_composition) AS gas_composition_count
  FROM readings GROUP BY vehicle_id, date
)
SELECT run_date, 'avg_speed' AS metric, vehicle_id, date, avg_speed AS value FROM days, d WHERE isodow(run_date) <= 5
UNION ALL SELECT run_date, 'avg_temperature', vehicle_id, date, avg_temperature FROM days, d WHERE isodow(run_date) <= 5
UNION ALL SELECT run_date, 'avg_tire_pressure', vehicle_id, date, avg_tire_pressure FROM days, d WHERE isodow(run_date) <= 5
UNION ALL SELECT run_date, 'gas_composition_count', vehicle_id, date, CAST(gas_composition_count AS DOUBLE) FROM days, d WHERE isodow(run_date) > 5
"""
ANALYTICS_DATABASE_SQL = """
WITH d AS (SELECT DISTINCT vehicle_id, date FROM readings),
facts AS (SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, min(date) AS first_date, max(date) AS last_date FROM d),
newest AS (SELECT vehicle_id, coalesce(max(date) FILTER (WHERE hour IS NOT NULL AND minute IS NOT NULL), max(date)) AS date FROM readings GROUP BY 1)
SELECT 'history' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, min(date) AS first_date, max(date) AS last_date FROM readings
UNION ALL SELECT 'latest', CAST(count(*) AS BIGINT), CAST(count(DISTINCT vehicle_id) AS BIGINT), min(date), max(date) FROM newest
UNION ALL SELECT name, facts.* FROM facts, (VALUES ('avg_speed'), ('avg_temperature'), ('avg_tire_pressure'), ('gas_composition_count')) AS t(name)
"""


def _new_database(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:12]}"


def analytics_database(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Save history, latest and the four metric tables by name, and describe them."""
    database = database or _new_database("vehicle_analytics")
    save_analytics(read_history(spark, tables_dir), database)
    return describe_tables(spark, database)


def double_load_repair(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """History with one load per file; latest and the metrics are corrected with it.

    Without ``database``, one is first built from the table folder.
    """
    if database is None:
        database = _new_database("load_repair")
        save_analytics(read_history(spark, tables_dir), database)
    remove_repeated_loads(spark, database)
    return spark.table(quoted(f"{database}.history")).select(*HISTORY_COLUMNS)


def history_retention(spark: SparkSession, tables_dir: str, cutoff: _dt.date = _dt.date(2024, 5, 1), database: str | None = None) -> DataFrame:
    """Move readings dated before ``cutoff`` to the cold table, and describe both
    tables by date. Without ``database``, one is first built from the table folder."""
    if database is None:
        database = _new_database("retention")
        save_analytics(read_history(spark, tables_dir), database)
    move_old_readings(spark, database, cutoff)
    return stored_days(spark, database)


def metric_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean speeds that changed after the first scheduled run reported them."""
    return restated_means(read_history(spark, tables_dir))


def latest_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each vehicle's row in the latest table, and when it ended."""
    return latest_states(read_history(spark, tables_dir))


def daily_analytics_backfill(
    spark: SparkSession, tables_dir: str, first: _dt.date = _dt.date(2024, 5, 27), last: _dt.date = _dt.date(2024, 6, 2), database: str | None = None
) -> DataFrame:
    """The daily metric run of every date from ``first`` to ``last``.

    History is aggregated once; each run's rows are appended to the table named
    after their metric. Returns all runs in long form.
    """
    database = database or _new_database("analytics_backfill")
    ensure_database(spark, database)
    days = [first + _dt.timedelta(days=n) for n in range((last - first).days + 1)]
    runs = {m: [d for d in days if m in M.metrics_for_run(d)] for m in M.ALL_METRICS}
    used = [m for m in M.ALL_METRICS if runs[m]]
    columns = "run_date date, metric string, vehicle_id string, date date, value double"
    if not used:
        return spark.createDataFrame([], columns)
    daily = materialize(M.daily_metrics(read_history(spark, tables_dir), used), "backfilled-metrics")
    found = []
    for metric in used:
        each = daily.select(F.explode(F.lit(runs[metric])).alias("run_date"), *M.GROUP_KEYS, metric)
        append_named(each.drop("run_date"), f"{database}.{metric}")
        found.append(each.select("run_date", F.lit(metric).alias("metric"), *M.GROUP_KEYS, F.col(metric).cast("double").alias("value")))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
