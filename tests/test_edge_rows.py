"""Metrics and the latest snapshot on hand-built edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from telemetra.functions.timefns import reading_time
from telemetra.operators import metrics as M
from telemetra.operators.snapshot import latest_per_key
from telemetra.schema import HISTORY_SCHEMA

FRI, SAT = dt.date(2021, 3, 5), dt.date(2021, 3, 6)
LOADED = dt.datetime(2021, 3, 7, tzinfo=dt.timezone.utc)


def _r(v, d, h, m, lat, lon, tp, sp, te, gas):
    return (v, d, h, m, lat, lon, tp, sp, te, gas, "f.csv", LOADED)


ROWS = [
    _r("v1", FRI, 23, 59, 1.0, 1.0, 200.0, 10.0, -4.0, "lean"),
    _r("v1", FRI, 9, 5, 1.0, 1.0, 220.0, 30.0, 4.0, "Lean"),
    _r("v1", SAT, 0, 0, 1.0, 1.0, 230.0, 50.0, 6.0, "rich"),
    _r("v2", FRI, 8, 9, 9.0, 1.0, 100.0, None, 1.0, None),
    _r("v2", FRI, 8, 10, 2.0, 1.0, 110.0, 40.0, 2.0, "lean"),
    _r("v2", FRI, 8, 10, 3.0, 1.0, 120.0, 20.0, 3.0, "lean"),
    _r("v3", FRI, None, None, None, None, None, None, None, None),
    _r("v4", FRI, 7, 0, 1.0, 1.0, 100.0, 10.0, 0.0, "lean"),
    _r("v4", FRI, 7, 0, 1.0, 1.0, 100.0, 10.0, 0.0, "lean"),
    _r("v4", FRI, None, 30, 1.0, 1.0, 400.0, 70.0, 9.0, "rich"),
    _r(None, SAT, 1, 1, 1.0, 1.0, 150.0, 0.0, 5.0, "rich"),
]


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(ROWS, HISTORY_SCHEMA)


def test_daily_metrics(history):
    got = {(r["vehicle_id"], r["date"]): tuple(r)[2:] for r in M.daily_metrics(history).collect()}
    assert got == {
        ("v1", FRI): (20.0, 0.0, 210.0, 2),
        ("v1", SAT): (50.0, 6.0, 230.0, 1),
        ("v2", FRI): (30.0, 2.0, 110.0, 1),
        ("v3", FRI): (None, None, None, 0),
        ("v4", FRI): (30.0, 3.0, 200.0, 2),
        (None, SAT): (0.0, 5.0, 150.0, 1),
    }


def test_latest_snapshot(history):
    got = {r["vehicle_id"]: (r["date"], r["hour"], r["minute"], r["speed"]) for r in latest_per_key(history).collect()}
    assert got == {
        "v1": (SAT, 0, 0, 50.0),
        "v2": (FRI, 8, 10, 20.0),
        "v3": (FRI, None, None, None),
        "v4": (FRI, 7, 0, 10.0),
        None: (SAT, 1, 1, 0.0),
    }


def test_run_date_picks_metrics():
    assert M.metrics_for_run(FRI) == M.WEEKDAY_METRICS
    assert M.metrics_for_run(SAT) == M.WEEKEND_METRICS
    assert M.metrics_for_run(dt.date(2021, 3, 7)) == M.WEEKEND_METRICS


@pytest.mark.parametrize("hour,minute", [(24, 0), (0, 60), (-1, 0)])
def test_out_of_range_time_raises(spark, hour, minute):
    df = spark.createDataFrame([(FRI, hour, minute)], "date date, hour bigint, minute bigint")
    with pytest.raises(Exception):
        df.select(reading_time()).collect()


def test_null_time_part_gives_null(spark):
    df = spark.createDataFrame([(FRI, None, 5), (None, 1, 5)], "date date, hour bigint, minute bigint")
    assert [r[0] for r in df.select(reading_time()).collect()] == [None, None]
    ok = spark.createDataFrame([(FRI, 23, 59)], "date date, hour bigint, minute bigint")
    assert ok.select(reading_time().alias("t")).collect()[0]["t"] == dt.datetime(2021, 3, 5, 23, 59)
