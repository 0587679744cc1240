"""Verdicts of SQL checks and table gates, and the column profiles."""

from __future__ import annotations

import math

import pytest

from telemetra.operators.quality import CheckFailed, check_query, require, table_row_counts
from telemetra.queries import quality as QU

VERDICTS = [
    ("SELECT 3, -1, true", "ok"),
    ("SELECT '0', 'false', ' '", "ok"),
    ("SELECT double('nan'), array(0), DATE'1970-01-01'", "ok"),
    ("SELECT id FROM range(2) ORDER BY id DESC", "ok"),
    ("SELECT 1, 0", "falsy_value"),
    ("SELECT false", "falsy_value"),
    ("SELECT ''", "falsy_value"),
    ("SELECT array()", "falsy_value"),
    ("SELECT map()", "falsy_value"),
    ("SELECT CAST(NULL AS INT)", "falsy_value"),
    ("SELECT count(*) FROM range(0)", "falsy_value"),
    ("SELECT id FROM range(0)", "no_rows"),
    ("SELECT 1 AS a, 2 AS a", "ok"),
]


@pytest.mark.parametrize("sql,reason", VERDICTS)
def test_check_verdicts(spark, sql, reason):
    row = check_query(spark, sql).collect()[0]
    assert row["reason"] == reason
    assert row["passed"] == (reason == "ok")
    assert row["query"] == sql
    assert (row["first_row"] is None) == (reason == "no_rows")


def test_require_raises_with_query_and_values(spark):
    with pytest.raises(CheckFailed, match="SELECT 1, 0"):
        require(check_query(spark, "SELECT 1, 0"))
    assert require(check_query(spark, "SELECT 1"))["passed"]


def test_named_arguments(spark):
    row = check_query(spark, "SELECT :x > 2", {"x": 5}).collect()[0]
    assert row["reason"] == "ok"


def test_table_gates(spark, small_dir):
    out = {r["table_name"]: r for r in QU.table_not_empty(spark, small_dir).collect()}
    assert out[QU.ABSENT_TABLE]["reason"] == "missing"
    assert out[QU.ABSENT_TABLE]["row_count"] is None
    assert out["readings"]["passed"] and out["readings"]["reason"] == "ok"
    spark.sql("CREATE DATABASE IF NOT EXISTS gate_test")
    spark.sql("CREATE TABLE IF NOT EXISTS gate_test.empty_t (x INT) USING parquet")
    rows = {r["table_name"]: r for r in table_row_counts(spark, ["gate_test.empty_t", "nodb.t"]).collect()}
    assert rows["gate_test.empty_t"]["reason"] == "falsy_value"
    assert rows["nodb.t"]["reason"] == "missing"


def test_sql_assertion_over_tables(spark, small_dir):
    row = QU.sql_assertion(spark, small_dir).collect()[0]
    assert row["passed"] and row["reason"] == "ok"


def test_null_profile_matches_pandas(spark, odd_dir):
    pdf = spark.read.parquet(f"{odd_dir}/readings.parquet").toPandas()
    out = {r["column_name"]: r for r in QU.null_profile(spark, odd_dir).collect()}
    assert len(out) == 12
    for c in pdf.columns:
        assert out[c]["rows"] == len(pdf)
        assert out[c]["nulls"] == int(pdf[c].isna().sum())
    for c in QU.STRING_COLUMNS:
        s = pdf[c].dropna()
        assert out[c]["empties"] == int((s == "").sum())
        assert out[c]["blanks"] == int(((s != "") & (s.str.strip() == "")).sum())
    assert out["speed"]["empties"] is None


def test_numeric_profile_matches_pandas(spark, odd_dir):
    pdf = spark.read.parquet(f"{odd_dir}/readings.parquet").toPandas()
    out = {r["column_name"]: r for r in QU.numeric_profile(spark, odd_dir).collect()}
    for c in QU.NUMERIC_COLUMNS:
        s = pdf[c].dropna().astype(float)
        assert out[c]["values"] == len(s)
        assert out[c]["zeros"] == int((s == 0).sum())
        assert math.isclose(out[c]["mean"], s.mean(), rel_tol=1e-9)
        assert math.isclose(out[c]["stddev"], s.std(ddof=1), rel_tol=1e-6)
        assert out[c]["min_value"] == s.min() and out[c]["max_value"] == s.max()


def test_registering_tables_leaves_the_users_own_alone(spark, small_dir, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS telemetry")
    spark.range(3).write.mode("overwrite").saveAsTable("telemetry.readings")
    assert QU.daily_validation(spark, small_dir).first()["passed"]
    assert QU.daily_validation(spark, str(tmp_path)).first()["reason"] == "missing"
    assert spark.table("telemetry.readings").count() == 3
