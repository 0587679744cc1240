"""Named tables: creation, switching, compaction and repair, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from telemetra.operators import metrics as M
from telemetra.operators.snapshot import latest_per_key
from telemetra.plans import compaction, database, repair
from telemetra.queries import quality, series, streams, tables
from telemetra.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from telemetra.sources import catalog
from telemetra.sources.tables import finish_replace, replace_table

DAY = dt.date(2024, 3, 4)


def reading(vehicle="a", day=DAY, minute=0, speed=50.0, file="f", hour_loaded=1, label="CO"):
    loaded = None if hour_loaded is None else dt.datetime(2024, 3, 5, hour_loaded)
    return (vehicle, day, 7, minute, 1.0, 2.0, 30.0, speed, 10.0, label, file, loaded)


def frame(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


@pytest.fixture()
def new_database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    catalog.ensure_database(spark, name)
    return name


def test_two_appends_keep_both_batches(spark, new_database):
    spark.range(3).write.saveAsTable(f"{new_database}.other")
    database.save_analytics(frame(spark, [reading(), reading()]), new_database)
    database.save_analytics(frame(spark, [reading("b"), reading(minute=5, speed=None)]), new_database)
    found = {r["table_name"]: (r["row_count"], r["vehicles"], r["first_date"]) for r in database.describe_tables(spark, new_database).collect()}
    assert found == {"history": (4, 2, DAY), "latest": (2, 2, DAY), **{m: (3, 2, DAY) for m in M.ALL_METRICS}}
    assert spark.table(f"{new_database}.other").count() == 3


def test_append_to_a_partitioned_table(spark, new_database):
    name = f"{new_database}.history"
    frame(spark, [reading()]).write.partitionBy("date").saveAsTable(name)
    catalog.append_named(frame(spark, [reading("b", dt.date(2024, 3, 5))]), name)
    assert sorted((r["vehicle_id"], str(r["date"])) for r in spark.table(name).collect()) == [("a", "2024-03-04"), ("b", "2024-03-05")]
    with pytest.raises(ValueError, match="partitioned"):
        catalog.replace_named(frame(spark, [reading()]), name)


def test_a_stopped_replacement_leaves_the_old_files(spark, new_database):
    name = f"{new_database}.t"
    catalog.replace_named(spark.range(5), name)
    fails = spark.range(10).withColumn("id", F.when(F.col("id") == 9, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        catalog.replace_named(fails, name)
    assert spark.table(name).count() == 5
    catalog.replace_named(spark.table(name).where("id < 2"), name)
    assert spark.table(name).count() == 2


def test_compaction_keeps_rows_in_few_files(spark, new_database):
    name = f"{new_database}.history"
    rows = [reading(f"v{i}", day, file=f"f{i % 4}") for i in range(40) for day in (DAY, dt.date(2024, 3, 6), None)] + [reading()] * 2
    catalog.replace_named(frame(spark, rows).repartition(12), name)
    before = sorted(spark.table(name).collect(), key=str)
    for _ in range(2):
        compaction.compact_table(spark, name, rows_per_file=30)
        assert sorted(spark.table(name).collect(), key=str) == before
        found = {r["date"]: tuple(r)[1:] for r in compaction.stored_dates(spark, name).collect()}
        assert {d: r[:2] for d, r in found.items()} == {DAY: (42, 5), dt.date(2024, 3, 6): (40, 4), None: (40, 4)}
        assert all(r[2] <= 2 for r in found.values())
    catalog.replace_named(spark.table(name).where("false"), name)
    compaction.compact_table(spark, name)
    assert spark.table(name).isEmpty()


def test_repair_corrects_only_what_lost_rows(spark, new_database):
    rows = [
        reading(speed=10.0, hour_loaded=1), reading(speed=10.0, hour_loaded=2), reading(speed=10.0, hour_loaded=2),
        reading("b", minute=9, speed=99.0, hour_loaded=1), reading("c", file="g"), reading(None, None, file="h"), reading(None, None, file="h", hour_loaded=3),
    ]
    database.save_analytics(frame(spark, rows), new_database)
    for table in ("latest", "avg_speed"):  # marks that show which rows are kept as they were
        stored = spark.table(f"{new_database}.{table}")
        value = "speed" if table == "latest" else "avg_speed"
        catalog.replace_named(stored.withColumn(value, F.when(F.col("vehicle_id") == "c", -1.0).otherwise(F.col(value))), f"{new_database}.{table}")
    kept = [rows[1], rows[2], rows[4], rows[6]]
    for _ in range(2):
        repair.remove_repeated_loads(spark, new_database)
        assert sorted(map(tuple, spark.table(f"{new_database}.history").collect()), key=str) == sorted(kept, key=str)
        latest = {r["vehicle_id"]: (r["speed"], r["loaded_at"]) for r in spark.table(f"{new_database}.latest").collect()}
        assert latest == {"a": (10.0, rows[1][-1]), "c": (-1.0, rows[4][-1]), None: (50.0, rows[6][-1])}
        assert {r["vehicle_id"]: r["avg_speed"] for r in spark.table(f"{new_database}.avg_speed").collect()} == {"a": 10.0, "c": -1.0, None: 50.0}
    want = latest_per_key(frame(spark, kept)).select("vehicle_id", "loaded_at").collect()
    assert {tuple(r) for r in want} == {(v, t) for v, (_, t) in latest.items()}


def test_a_stop_while_a_folder_is_replaced_loses_nothing(spark, workdir):
    path = f"{workdir}/latest"
    replace_table(spark.range(4), path)
    # as a stop during the second copy leaves it: the new rows are complete beside a half-written table
    spark.range(7).write.parquet(f"{path}.__next")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode("overwrite").parquet(path)
    finish_replace(spark, path)
    assert spark.read.parquet(path).count() == 7
    replace_table(spark.read.parquet(path).where("id > 4"), path)
    finish_replace(spark, path)
    assert spark.read.parquet(path).count() == 2


@pytest.mark.parametrize("layout", ["file", "folder", "by date"])
def test_every_layout_of_a_table_gives_the_same_rows(spark, workdir, layout):
    rows = frame(spark, [reading(speed=200.0), reading("b", dt.date(2024, 3, 5), speed=140.0), reading("b", None, speed=20.0)])
    path = f"{workdir}/readings.parquet"
    if layout == "file":
        rows.toPandas().to_parquet(path, coerce_timestamps="us")
    else:
        rows.write.partitionBy(*(["date"] if layout == "by date" else [])).parquet(path)
    rows.write.parquet(f"{path}.bak")  # a neighbour that is not part of the table
    assert tables.history_scan(spark, workdir).count() == 3
    assert tuple(quality.daily_validation(spark, workdir).first()) == (True, "ok", 3)
    assert quality.table_not_empty(spark, workdir, ["readings"]).first()["row_count"] == 3
    assert sorted(r["speed"] for r in streams.stream_overspeed_alerts(spark, workdir).collect()) == [140.0, 200.0]
    latest = streams.stream_latest(spark, workdir)
    assert latest.columns == HISTORY_COLUMNS and {(r["vehicle_id"], r["speed"]) for r in latest.collect()} == {("a", 200.0), ("b", 140.0)}


def test_distances_by_hand(spark, workdir):
    at = lambda vehicle, minute, lat, lon: (vehicle, DAY, 7, minute, lat, lon, None, None, None, None, "f", None)
    rows = [at("one", 0, 10.0, 10.0), at("two", 0, 0.0, 0.0), at("two", 1, 0.0, 180.0), at("two", 2, 0.0, 180.0), at("nan", 0, 1.0, 1.0), at("nan", 1, float("nan"), 1.0)]
    frame(spark, rows).write.parquet(f"{workdir}/readings.parquet")
    found = {r["vehicle_id"]: r["distance_km"] for r in series.distance_travelled(spark, workdir).collect()}
    assert found["one"] == 0 and found["two"] == pytest.approx(3.141592653589793 * 6371.0088) and found["nan"] != found["nan"]
