"""Data-quality queries: truthiness, SQL assertions, table gates and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import is_blank, normal_form
from telemetra.functions.truthy import all_truthy as all_truthy_expr
from telemetra.operators.quality import CheckFailed, check_not_empty, check_query, run_checks, table_row_counts
from telemetra.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from telemetra.sources.tables import read_history, register_tables, register_views
from telemetra.sources.workspace import new_workspace

# Catalog database the table gates look the tables up in.
CATALOG_DATABASE = "telemetry"
TELEMETRY_TABLES = ["readings", "landing_lines", "landing_files", "archived_files", "load_runs", "avg_speed"]
# A name that is never registered, to show the 'missing' verdict.
ABSENT_TABLE = "no_such_table"
DEFAULT_CHECK_SQL = "SELECT count(*) FROM readings"

# Checks of the daily gate over history, by name.
GATE_CHECKS = {
    "history_not_empty": DEFAULT_CHECK_SQL,
    "vehicle_ids_filled": "SELECT count_if(vehicle_id IS NULL) = 0 FROM readings",
    "times_filled": "SELECT count_if(date IS NULL OR hour IS NULL OR minute IS NULL) = 0 FROM readings",
    "loaded_once": "SELECT count(*) = 0 FROM (SELECT source_file FROM readings GROUP BY source_file HAVING min(loaded_at) != max(loaded_at))",
    "recent_load": "SELECT loaded_at FROM readings WHERE loaded_at >= TIMESTAMP '2024-06-02 00:00:00Z'",
}

STRING_COLUMNS = ["vehicle_id", "gas_composition", "source_file"]
NUMERIC_COLUMNS = ["hour", "minute", "latitude", "longitude", "tire_pressure", "speed", "temperature"]

# The Unicode White_Space code points as a regular-expression class, for SQL
# engines without a White_Space property: U+0009-U+000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS_SQL = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

ALL_TRUTHY_SQL = """
SELECT *, coalesce(vehicle_id <> '', false) AND date IS NOT NULL AND coalesce(hour <> 0, false)
  AND coalesce(minute <> 0, false) AND coalesce(latitude <> 0, false) AND coalesce(longitude <> 0, false)
  AND coalesce(tire_pressure <> 0, false) AND coalesce(speed <> 0, false)
  AND coalesce(temperature <> 0, false) AND coalesce(gas_composition <> '', false)
  AND coalesce(source_file <> '', false) AND loaded_at IS NOT NULL AS all_truthy
FROM readings
"""
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM readings"
DAILY_VALIDATION_SQL = """
SELECT count(*) > 0 AS passed, CASE WHEN count(*) > 0 THEN 'ok' ELSE 'falsy_value' END AS reason,
       CAST(count(*) AS BIGINT) AS row_count
FROM readings
"""
VALIDATION_GATE_SQL = """
WITH facts AS (
  SELECT count(*) > 0 AS filled, count(*) FILTER (WHERE vehicle_id IS NULL) = 0 AS ids,
         count(*) FILTER (WHERE date IS NULL OR hour IS NULL OR minute IS NULL) = 0 AS times,
         count(*) FILTER (WHERE loaded_at >= TIMESTAMPTZ '2024-06-02 00:00:00+00') > 0 AS recent
  FROM readings
), loads AS (SELECT count(DISTINCT loaded_at) AS n FROM readings GROUP BY source_file)
SELECT name AS check_name, passed, CASE WHEN passed THEN 'ok' ELSE otherwise END AS reason FROM (
  SELECT 'history_not_empty' AS name, filled AS passed, 'falsy_value' AS otherwise FROM facts
  UNION ALL SELECT 'vehicle_ids_filled', ids, 'falsy_value' FROM facts
  UNION ALL SELECT 'times_filled', times, 'falsy_value' FROM facts
  UNION ALL SELECT 'loaded_once', (SELECT count(*) FROM loads WHERE n > 1) = 0, 'falsy_value'
  UNION ALL SELECT 'recent_load', recent, 'no_rows' FROM facts)
"""
UNTIMED_READINGS_SQL = """
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date IS NULL OR hour IS NULL OR minute IS NULL) AS BIGINT) AS untimed_rows,
       count(*) FILTER (WHERE date IS NULL OR hour IS NULL OR minute IS NULL) / count(*) AS untimed_share
FROM readings GROUP BY vehicle_id
"""


def _variants_sql(col: str, out: str) -> str:
    ws = WHITE_SPACE_CLASS_SQL
    return f"""
WITH raw AS (SELECT {col} AS raw, count(*) AS n FROM readings WHERE {col} IS NOT NULL GROUP BY {col})
SELECT lower(regexp_replace(raw, '^{ws}+|{ws}+$', '', 'g')) AS {out},
       CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows, list_sort(list(raw)) AS variant_list
FROM raw GROUP BY 1 HAVING count(*) >= 2
"""


GAS_LABEL_VARIANTS_SQL = _variants_sql("gas_composition", "normal_label")
VEHICLE_ID_VARIANTS_SQL = _variants_sql("vehicle_id", "normal_id")


def all_truthy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row with a flag: are all twelve values truthy?"""
    h = read_history(spark, tables_dir)
    return h.select(*HISTORY_COLUMNS, all_truthy_expr(HISTORY_SCHEMA).alias("all_truthy"))


def sql_assertion(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_CHECK_SQL, args=None) -> DataFrame:
    """Run a SQL check over the tables (as views) and report its verdict row."""
    register_views(spark, tables_dir, TELEMETRY_TABLES)
    return check_query(spark, sql, args)


def table_not_empty(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """For each named table: does it exist, and does it hold at least one row?"""
    database = register_tables(spark, tables_dir, CATALOG_DATABASE, TELEMETRY_TABLES)
    names = names or TELEMETRY_TABLES + [ABSENT_TABLE]
    qualified = table_row_counts(spark, [f"{database}.{n}" for n in names])
    prefix_len = len(database) + 2
    return qualified.withColumn("table_name", F.substring("table_name", prefix_len, 1 << 20))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the history table; one row even when it is empty."""
    return read_history(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


def daily_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily gate over the history table registered in the catalog."""
    database = register_tables(spark, tables_dir, CATALOG_DATABASE, ["readings"])
    return check_not_empty(spark, f"{database}.readings")


def validation_gate(spark: SparkSession, tables_dir: str, checks=None, record: str | None = None, strict: bool = False) -> DataFrame:
    """Judge a list of checks in one job and return the recorded verdicts.

    With ``strict``, as a scheduled job would run it, a failed check ends in an
    error after all verdicts are saved under ``record``.
    """
    register_views(spark, tables_dir, ["readings"])
    record = record or new_workspace(spark, "gate-verdicts")
    try:
        run_checks(spark, checks or GATE_CHECKS, record)
    except CheckFailed:
        if strict:
            raise
    return spark.read.parquet(record).select("check_name", "passed", "reason")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty and blank counts for every history column, in one pass."""
    h = read_history(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in HISTORY_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n_{c}"))
        if c in STRING_COLUMNS:
            aggs.append(F.count(F.when(F.length(c) == 0, 1)).alias(f"__e_{c}"))
            aggs.append(F.count(F.when(is_blank(F.col(c)), 1)).alias(f"__b_{c}"))
    totals = h.agg(*aggs)
    null_long = F.lit(None).cast("long")
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"__n_{c}").alias("nulls"),
            (F.col(f"__e_{c}") if c in STRING_COLUMNS else null_long).alias("empties"),
            (F.col(f"__b_{c}") if c in STRING_COLUMNS else null_long).alias("blanks"),
        )
        for c in HISTORY_COLUMNS
    ]
    return totals.select(F.inline(F.array(*rows)))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range and moments of each numeric column, NaN and zero counts, in one pass."""
    h = read_history(spark, tables_dir)
    aggs = []
    for c in NUMERIC_COLUMNS:
        v = F.col(c).cast("double")
        finite = F.when(~F.isnan(v), v)
        aggs += [
            F.count(v).alias(f"{c}__values"),
            F.count(F.when(F.isnan(v), 1)).alias(f"{c}__nans"),
            F.count(F.when(v == 0, 1)).alias(f"{c}__zeros"),
            F.min(finite).alias(f"{c}__min"),
            F.max(finite).alias(f"{c}__max"),
            F.avg(finite).alias(f"{c}__mean"),
            F.stddev_samp(finite).alias(f"{c}__stddev"),
        ]
    totals = h.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__values").alias("values"),
            F.col(f"{c}__nans").alias("nans"),
            F.col(f"{c}__zeros").alias("zeros"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
        )
        for c in NUMERIC_COLUMNS
    ]
    return totals.select(F.inline(F.array(*rows)))


def untimed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: rows lacking a date, hour or minute, and their share."""
    h = read_history(spark, tables_dir)
    untimed = F.col("date").isNull() | F.col("hour").isNull() | F.col("minute").isNull()
    agg = h.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(untimed, 1)).alias("untimed_rows")
    )
    return agg.withColumn("untimed_share", F.col("untimed_rows") / F.col("rows"))


def spelling_variants(history: DataFrame, column: str, out: str) -> DataFrame:
    """Normal forms reached by two or more distinct raw texts of ``column``.

    Raw texts are counted first (map-side combined), so the second grouping
    sees one row per distinct raw text and the variant lists stay as small as
    the number of spellings.
    """
    raw = history.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    grouped = raw.groupBy(normal_form(F.col(column)).alias(out)).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("__n").cast("long").alias("rows"),
        F.array_sort(F.collect_list(column)).alias("variant_list"),
    )
    return grouped.where(F.col("variants") >= 2)


def gas_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gas-composition labels written several ways (case or surrounding space)."""
    return spelling_variants(read_history(spark, tables_dir), "gas_composition", "normal_label")


def vehicle_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids written several ways (case or surrounding space)."""
    return spelling_variants(read_history(spark, tables_dir), "vehicle_id", "normal_id")
