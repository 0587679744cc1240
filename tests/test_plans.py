"""Physical plans keep the shapes that matter on a large cluster."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from telemetra.operators import metrics as M
from telemetra.operators import snapshot
from telemetra.operators.snapshot import latest_per_key
from telemetra.queries import metrics as Q
from telemetra.queries import series as SE
from telemetra.queries.tables import touched_dates
from telemetra.schema import HISTORY_SCHEMA
from telemetra.sources.tables import read_history
from pyspark.sql import functions as F


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_latest_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(latest_per_key(read_history(spark, small_dir)))
    assert len(re.findall(r"WindowGroupLimit \(", plan)) == 2
    assert len(re.findall(r"Exchange \(", plan)) == 1


def test_latest_of_history_sorts_only_newest_readings(spark, monkeypatch):
    def reading(vehicle, hour, minute, speed):
        return (vehicle, dt.date(2024, 5, 1), hour, minute, 1.0, 2.0, 220.0, speed, 20.0, "CO", "f", dt.datetime(2024, 5, 2))

    timed = [reading(v, h, m, 50.0) for v in ("a", None) for h in range(3) for m in range(60)]
    rows = timed + [reading("a", 2, 59, 60.0), reading("a", None, 1, 99.0), reading("untimed", None, 1, 1.0), reading("untimed", 1, None, 2.0)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    sorted_rows = []

    def counted(df, keys):
        sorted_rows.append(df.count())
        return latest_per_key(df, keys)

    monkeypatch.setattr(snapshot, "latest_per_key", counted)
    got = snapshot.latest_of_history(history).select("vehicle_id", "hour", "minute", "speed").collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 2, 59, 60.0), (None, 2, 59, 50.0), ("untimed", 1, None, 2.0)], key=str)
    assert sorted_rows == [5]


def test_weekday_run_shuffles_once(spark, small_dir):
    wide = M.daily_metrics(read_history(spark, small_dir), M.WEEKDAY_METRICS)
    plan = plan_of(wide)
    assert len(re.findall(r"Exchange \(", plan)) == 1
    assert "partial_avg" in plan


def test_single_metric_reads_only_its_columns(spark, small_dir):
    plan = plan_of(Q.daily_avg_speed(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<vehicle_id:string,date:date,speed:double>"]


def test_top_k_is_a_group_limit(spark, small_dir):
    plan = plan_of(Q.top_speed_vehicles_per_day(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_null_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(SE.minute_gaps(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and all(f"IsNotNull({c})" in pushed[0] for c in ["vehicle_id", "date", "hour", "minute"])


def test_touched_dates_are_broadcast_into_a_semi_join(spark, small_dir):
    history = read_history(spark, small_dir)
    touched = touched_dates(history, dt.datetime(2024, 6, 1))
    rows = history.join(F.broadcast(touched), "date", "left_semi")
    plan = plan_of(rows)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
