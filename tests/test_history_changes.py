"""Retention, rollback and erasure, stopped at any step; all rows are made up."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import uuid

import pytest
from pyspark.sql import functions as F

from telemetra.operators import metrics as M
from telemetra.operators.snapshot import latest_per_key
from telemetra.plans import database, erasure, repair, retention, rollback
from telemetra.schema import HISTORY_SCHEMA, LANDING_HEADER
from telemetra.sources import catalog

OLD, NEW = dt.date(2024, 4, 30), dt.date(2024, 5, 2)
EARLY, LATE = dt.datetime(2024, 5, 19), dt.datetime(2024, 5, 21)
CUT = dt.datetime(2024, 5, 20)


def reading(vehicle="a", day=NEW, speed=50.0, file="f", loaded=EARLY):
    return (vehicle, day, 7, 0, 1.0, 2.0, 30.0, speed, 10.0, "CO", file, loaded)


def build(spark, rows):
    name = f"test_{uuid.uuid4().hex[:8]}"
    database.save_analytics(spark.createDataFrame(rows, HISTORY_SCHEMA), name)
    return name


def stored(spark, name):
    return sorted(map(tuple, spark.table(name).collect()), key=str)


def check_derived(spark, name, rows):
    """``latest`` and the metric tables equal those computed from ``rows`` at once."""
    all_rows = spark.createDataFrame(rows, HISTORY_SCHEMA)
    assert stored(spark, f"{name}.latest") == sorted(map(tuple, latest_per_key(all_rows).collect()), key=str)
    daily = M.daily_metrics(all_rows, M.ALL_METRICS)
    for metric in M.ALL_METRICS:
        assert stored(spark, f"{name}.{metric}") == sorted(map(tuple, daily.select(*M.GROUP_KEYS, metric).collect()), key=str)


def put(root, path, text):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", newline="") as out:
        out.write(text)


def objects(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if not name.startswith("."):  # a local disk's checksum files
                with open(os.path.join(folder, name), newline="") as text:
                    found[os.path.relpath(os.path.join(folder, name), root)] = text.read()
    return found


def stop_after(monkeypatch, module, name, calls=1):
    """Make the function fail once it has done its work ``calls`` times."""
    real, done = getattr(module, name), []

    def stops(*args, **kwargs):
        result = real(*args, **kwargs)
        done.append(1)
        if len(done) == calls:
            raise RuntimeError("stopped")
        return result

    monkeypatch.setattr(module, name, stops)


@pytest.mark.parametrize("step", [None, ("switch_version", 1), ("switch_version", 2)])
def test_old_readings_lie_in_one_table_only(spark, monkeypatch, step):
    rows = [reading(day=OLD), reading(day=OLD), reading("b", OLD), reading("b"), reading(None, None), reading("c", OLD, 7.0)]
    name = build(spark, rows)
    if step:
        stop_after(monkeypatch, catalog, *step)
        with pytest.raises(RuntimeError, match="stopped"):
            retention.move_old_readings(spark, name, dt.date(2024, 5, 1))
        monkeypatch.undo()
    for _ in range(2):
        retention.move_old_readings(spark, name, dt.date(2024, 5, 1))
        assert stored(spark, f"{name}.history") == sorted(rows[3:5], key=str)
        assert sorted(map(tuple, repair.cold_readings(spark, name).collect()), key=str) == sorted(rows[:3] + rows[5:], key=str)
    assert len(catalog.sections(spark, f"{name}.history_cold")) == 1
    check_derived(spark, name, rows)


def test_derived_tables_stay_complete_after_later_loads(spark):
    rows = [reading(day=OLD, speed=10.0), reading("b", OLD), reading("b")]
    name = build(spark, rows)
    retention.move_old_readings(spark, name, dt.date(2024, 5, 1))
    later = [reading(day=OLD, speed=30.0, file="late"), reading("c", loaded=LATE), reading(None, None)]
    database.add_readings(spark.createDataFrame(later, HISTORY_SCHEMA), name)
    check_derived(spark, name, rows + later)
    retention.move_old_readings(spark, name, dt.date(2024, 5, 3))
    assert stored(spark, f"{name}.history") == [later[2]]
    days = {(r["date"], r["table_name"]): tuple(r)[2:] for r in retention.stored_days(spark, name).collect()}
    assert days == {(None, "history"): (1, 0, 1), (OLD, "history_cold"): (3, 2, 1), (NEW, "history_cold"): (2, 2, 2)}


def plan_of(frame):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        frame.explain()
    return text.getvalue()


def test_corrections_do_not_shuffle_all_readings(spark, monkeypatch):
    """The changed groups, here too many to broadcast, meet daily rows, not readings."""
    rows = [reading(), reading("b", OLD), reading("b", OLD, 90.0, "g", LATE), reading("b", None, 5.0, "g", LATE), reading(None, OLD, 7.0, "g", LATE), reading(None, OLD)]
    name, plans, save = build(spark, rows), {}, repair.materialize
    assert "Union" not in plan_of(repair.all_readings(spark, name))

    def saved(frame, label):
        plans[label] = plan_of(frame)
        return save(frame, label)

    monkeypatch.setattr(repair, "materialize", saved)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = spark.table(f"{name}.history")
        repair.replace_history(spark, name, history.where(F.col("loaded_at") < CUT), history.where(F.col("loaded_at") > CUT))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joined, grouped = (plans["corrected-days"].index(step) for step in ("SortMergeJoin", "Aggregate("))
    assert joined < grouped  # plans name the last step first
    check_derived(spark, name, rows[:2] + rows[5:])


def test_another_rollback_waits_for_a_stopped_one(spark, workdir, monkeypatch):
    name = build(spark, [reading(file="x.csv", loaded=LATE)])
    put(f"{workdir}/cold", "s/x.csv", "x\n")
    archived = spark.createDataFrame([("s/x.csv", "x.csv", LATE)], "archive_key string, source_path string, archived_at timestamp")
    stop_after(monkeypatch, rollback, "return_objects")
    with pytest.raises(RuntimeError, match="stopped"):
        rollback.roll_back_loads(spark, name, CUT, archived, f"{workdir}/cold", f"{workdir}/landing")
    monkeypatch.undo()
    with pytest.raises(ValueError, match="stopped half way"):
        rollback.roll_back_loads(spark, name, LATE, archived, f"{workdir}/cold", f"{workdir}/landing")


def test_first_fields(spark):
    lines = {"a,b": "a", '"a ""x"", b",c': 'a "x", b', '"a" b,c': "a", "": None, ",x": None, "junk": "junk", "\ufeffa,b": "a", "a\r": "a", '"open,b': '"open'}
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", erasure.first_field(F.col("line"))).collect()
    assert {r[0]: r[1] for r in got} == lines


def test_kept_lines_are_copied_as_they_are():
    text = b"a\r\n\xff b\nc\n\nlast"
    for erased, want in [(set(), text), ({1}, b"\n\xff b\nc\n\nlast"), ({2, 3}, b"a\r\n\nlast"), ({5}, b"a\r\n\xff b\nc\n\n")]:
        assert b"".join(erasure.kept_lines(io.BytesIO(text), erased)) == want
    assert b"".join(erasure.kept_lines(io.BytesIO(b"only"), {1})) == b"\n"


@pytest.mark.parametrize("stopped", [False, True])
def test_vehicles_are_erased_everywhere(spark, workdir, monkeypatch, stopped):
    rows = [reading(), reading(" A　"), reading("b", OLD), reading("A", OLD), reading(None), reading("ab")]
    name = build(spark, rows)
    retention.move_old_readings(spark, name, dt.date(2024, 5, 1))
    landing, cold = f"{workdir}/landing", f"{workdir}/cold"
    put(landing, "x [1].csv", f"{LANDING_HEADER}\na,1\r\nb,2\n\" A \",junk\njunk a\n\na")
    put(landing, "no header.csv", "a,1\nb,2\n")
    put(landing, "clean.csv", "b,a\n")
    put(cold, "s/x.csv", f"{LANDING_HEADER}\na,\"two\nlines\"\nb,\"two\na,lines\"\n")
    listed = spark.createDataFrame([("a ",), (None,), ("z",), ("A",)], "vehicle_id string")
    run = lambda: {tuple(r)[:2]: tuple(r)[2:] for r in erasure.erase_vehicles(spark, listed, name, landing, cold).collect()}
    if stopped:
        stop_after(monkeypatch, catalog, "switch_version", 2)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
        monkeypatch.undo()
    found = run()
    files = {("landing", "x [1].csv"): (3, 4), ("landing", "no header.csv"): (1, 1), ("archive", "s/x.csv"): (1, 2)}
    assert {k: v for k, v in found.items() if k[0] in ("landing", "archive")} == files
    if not stopped:
        assert found["history", None] == (2, 2) and found["latest", None] == (3, 3) and found["avg_speed", None] == (3, 3)
        assert [v for k, v in found.items() if k[0] == "history_cold"] == [(1, 1)]
    left = [rows[2], rows[4], rows[5]]
    assert stored(spark, f"{name}.history") == sorted(left[1:], key=str) and [tuple(r) for r in repair.cold_readings(spark, name).collect()] == left[:1]
    check_derived(spark, name, left)
    assert objects(landing) == {"x [1].csv": f"{LANDING_HEADER}\nb,2\njunk a\n\n", "no header.csv": "\nb,2\n", "clean.csv": "b,a\n"}
    assert objects(cold) == {"s/x.csv": f"{LANDING_HEADER}\nb,\"two\na,lines\"\n"}
    assert run() == {}
