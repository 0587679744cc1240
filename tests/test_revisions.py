"""Restated and audited metrics, states over time and the gate, on hand-computed rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.operators.quality import CheckFailed, run_checks
from telemetra.operators.revisions import audit_means, first_run_after, restated_means
from telemetra.operators.snapshot import latest_per_key, latest_states
from telemetra.queries import maintenance
from telemetra.schema import HISTORY_SCHEMA
from telemetra.sources.tables import read_history

DAY = dt.date(2024, 3, 8)


def reading(vehicle, loaded, speed=1.0, minute=0, day=DAY):
    return (vehicle, day, 7, minute, None, None, None, speed, None, None, "f", loaded)


def test_runs_skip_the_weekend(spark):
    friday = dt.datetime(2024, 3, 8, 20)
    times = {friday: friday, friday + dt.timedelta(microseconds=1): dt.datetime(2024, 3, 11, 20), dt.datetime(2024, 3, 10, 23): dt.datetime(2024, 3, 11, 20), dt.datetime(2024, 3, 12, 3): dt.datetime(2024, 3, 12, 20)}
    got = spark.createDataFrame([(t,) for t in times], "t timestamp").select("t", first_run_after(F.col("t")))
    assert {r[0]: r[1] for r in got.collect()} == times


def test_means_restated_over_a_weekend(spark):
    friday, sunday, monday = dt.datetime(2024, 3, 8, 21), dt.datetime(2024, 3, 10, 9), dt.datetime(2024, 3, 11, 21)
    rows = [reading("a", friday, 10.0), reading("a", sunday, 20.0), reading("a", monday, 60.0), reading("a", monday, None), reading("b", friday), reading("b", sunday), reading(None, friday, None), reading(None, monday, 5.0)]
    found = {r["vehicle_id"]: tuple(r)[2:] for r in restated_means(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()}
    run = dt.datetime(2024, 3, 11, 20)
    assert found == {"a": (run, 15.0, 30.0, 2), None: (run, None, 5.0, 1)}


def test_all_four_audit_verdicts(spark):
    now, nan = dt.datetime(2024, 3, 9), float("nan")
    history = spark.createDataFrame([reading("a", now, 10.0), reading("b", now, 10.0), reading("c", now), reading(None, now, None), reading("n", now, nan)], HISTORY_SCHEMA)
    stored = [("a", DAY, 10.0), ("a", DAY, 10.000001), ("b", DAY, 10.0), ("b", DAY, 11.0), ("b", DAY, None), (None, DAY, None), ("x", DAY, None), ("n", DAY, nan), ("a", None, 1.0)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in audit_means(spark.createDataFrame(stored, "vehicle_id string, date date, avg_speed double"), history).collect()}
    assert str(found.pop(("n", DAY))) == "(1, nan, 1, 'current')"
    assert found == {
        ("a", DAY): (2, 10.0, 2, "current"), ("b", DAY): (3, 10.0, 1, "stale"), ("c", DAY): (0, 1.0, 0, "missing"),
        (None, DAY): (1, None, 1, "current"), ("x", DAY): (1, None, 0, "orphan"), ("a", None): (1, None, 0, "orphan"),
    }


def test_states_over_time(spark):
    t = [dt.datetime(2024, 3, 9, h) for h in range(5)]
    rows = [reading("a", t[0], minute=5), reading("a", t[1], minute=3), reading("a", t[2], minute=9), reading("a", t[2], minute=9), reading("a", t[3], minute=9), reading(None, t[4], None, day=None)]
    found = [(r["vehicle_id"], r["minute"], r["loaded_at"], r["valid_to"]) for r in latest_states(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted([("a", 5, t[0], t[2]), ("a", 9, t[2], t[3]), ("a", 9, t[3], None), (None, 0, t[4], None)], key=str)


def test_timeline_equals_latest_at_any_time(spark, odd_dir):
    history = read_history(spark, odd_dir)
    states = maintenance.latest_timeline(spark, odd_dir).cache()
    for moment in ("2024-04-01 12:00:00", "2024-05-20 07:30:00", "2024-06-30 00:00:00"):
        shown = states.where(f"loaded_at <= '{moment}' AND (valid_to IS NULL OR valid_to > '{moment}')").drop("valid_to")
        want = latest_per_key(history.where(f"loaded_at <= '{moment}'"))
        assert shown.count() == want.count() and shown.exceptAll(want).isEmpty()


def test_every_verdict_is_saved_before_the_gate_fails(spark, workdir):
    checks = {"good": "SELECT 1", "zero": "SELECT 0, 'x'", "none": "SELECT 1 WHERE false", "last": "SELECT 'a'"}
    with pytest.raises(CheckFailed, match=r"2 of 4 checks failed: none \(no_rows\).*; zero \(falsy_value\): query \"SELECT 0, 'x'\" returned {0, x}"):
        run_checks(spark, checks, f"{workdir}/verdicts")
    saved = {r["check_name"]: (r["passed"], r["reason"]) for r in spark.read.parquet(f"{workdir}/verdicts").collect()}
    assert saved == {"good": (True, "ok"), "zero": (False, "falsy_value"), "none": (False, "no_rows"), "last": (True, "ok")}
    assert run_checks(spark, {"good": "SELECT 1"}, f"{workdir}/verdicts").count() == 1
