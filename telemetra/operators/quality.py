"""Data-quality checks: SQL assertions and table presence.

A check runs a SQL query and passes only when every value of its first row is
truthy (see :mod:`telemetra.functions.truthy`). Spark computes the verdict;
only the one verdict row ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.truthy import all_truthy

class CheckFailed(AssertionError):
    """A data-quality check did not pass."""


def judge_first_row(result: DataFrame, query_text: str) -> DataFrame:
    """One verdict row for ``result``: ``query, passed, reason, first_row``.

    The first row in the result's own order is judged (any row when it has no
    order). No rows gives reason ``no_rows``; a falsy value gives
    ``falsy_value``; otherwise ``ok``.
    """
    n = len(result.columns)
    named = result.toDF(*[f"c{i}" for i in range(n)])
    schema = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(result.schema.fields)])
    first = named.limit(1)
    rendered = F.struct(*[F.col(f"c{i}") for i in range(n)]).cast("string") if n else F.lit("{}")
    judged = first.select(all_truthy(schema).alias("__ok"), rendered.alias("__row"))
    agg = judged.agg(
        F.count(F.lit(1)).alias("__n"), F.first("__ok").alias("__ok"), F.first("__row").alias("__row")
    )
    reason = F.when(F.col("__n") == 0, "no_rows").when(F.col("__ok"), "ok").otherwise("falsy_value")
    return agg.select(
        F.lit(query_text).alias("query"),
        (F.col("__n") > 0) & F.coalesce(F.col("__ok"), F.lit(False)),
        reason.alias("reason"),
        F.col("__row").alias("first_row"),
    ).toDF("query", "passed", "reason", "first_row")


def check_query(spark: SparkSession, sql: str, args: Mapping | None = None) -> DataFrame:
    """Run a Spark SQL check (with optional named arguments) and judge it."""
    result = spark.sql(sql, args=dict(args)) if args else spark.sql(sql)
    return judge_first_row(result, sql)


def require(verdict: DataFrame) -> dict:
    """Raise :class:`CheckFailed` unless the verdict passed; return it as a dict."""
    row = verdict.collect()[0].asDict()
    if not row.get("passed"):
        raise CheckFailed(
            f"check failed ({row.get('reason')}): query {row.get('query')!r} returned {row.get('first_row')}"
        )
    return row


def run_checks(spark: SparkSession, checks: Mapping[str, str], record: str) -> DataFrame:
    """Judge every named SQL check, save all verdicts, then fail if any failed.

    The verdicts (``check_name, query, passed, reason, first_row``) are written to
    the folder ``record`` before :class:`CheckFailed` is raised, so they can be
    read after a failed run. The error names each failed check, its query and the
    values it returned. Returns the saved verdicts.
    """
    judged = [check_query(spark, sql).select(F.lit(name).alias("check_name"), "*") for name, sql in checks.items()]
    verdicts = judged[0]
    for verdict in judged[1:]:
        verdicts = verdicts.unionByName(verdict)
    verdicts.write.mode("overwrite").parquet(record)
    saved = spark.read.parquet(record)
    failed = saved.where("NOT passed").orderBy("check_name").collect()  # one row per check
    if failed:
        told = "; ".join(f"{r['check_name']} ({r['reason']}): query {r['query']!r} returned {r['first_row']}" for r in failed)
        raise CheckFailed(f"{len(failed)} of {len(checks)} checks failed: {told}")
    return saved


def _table_state(spark: SparkSession, name: str) -> str:
    """'present', or 'missing' when the table or its database is absent."""
    parts = name.split(".")
    if len(parts) >= 2 and not spark.catalog.databaseExists(".".join(parts[:-1])):
        return "missing"
    return "present" if spark.catalog.tableExists(name) else "missing"


def table_row_counts(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``table_name, row_count, passed, reason`` for each name.

    A missing table or database is a verdict (``missing``, null count), not an
    error; other catalog errors propagate. Each present table is counted by
    its own aggregate; the results are unioned into one small frame.
    """
    parts = []
    for name in names:
        if _table_state(spark, name) == "missing":
            parts.append(spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
        else:
            parts.append(
                spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), "row_count"
                )
            )
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, passed boolean, reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    c = F.col("row_count")
    return out.select(
        "table_name",
        "row_count",
        (c.isNotNull() & (c > 0)).alias("passed"),
        F.when(c.isNull(), "missing").when(c == 0, "falsy_value").otherwise("ok").alias("reason"),
    )


def check_not_empty(spark: SparkSession, table: str) -> DataFrame:
    """The daily gate: the database and table exist and hold at least one row.

    One row: ``passed, reason, row_count``; ``missing`` with a null count when
    the database or table is absent.
    """
    if _table_state(spark, table) == "missing":
        return spark.createDataFrame([(False, "missing", None)], "passed boolean, reason string, row_count bigint")
    counted = spark.sql("SELECT count(*) AS row_count FROM IDENTIFIER(:t)", args={"t": table})
    n = F.col("row_count")
    return counted.select(
        (n != 0).alias("passed"),
        F.when(n == 0, "falsy_value").otherwise("ok").alias("reason"),
        n.cast("long").alias("row_count"),
    )


def require_not_empty(spark: SparkSession, table: str) -> dict:
    """Raise :class:`CheckFailed` unless ``table`` exists and holds a row."""
    row = check_not_empty(spark, table).collect()[0].asDict()
    if not row["passed"]:
        raise CheckFailed(
            f"check failed ({row['reason']}): query 'SELECT count(*) FROM {table}' returned {row['row_count']}"
        )
    return row
