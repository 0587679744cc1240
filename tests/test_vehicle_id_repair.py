"""Daily metrics of a vehicle written in several spellings are merged."""

from __future__ import annotations

import datetime as dt

from telemetra.queries.tables import vehicle_id_repair
from telemetra.schema import HISTORY_SCHEMA


def test_spellings_become_one_vehicle(spark, tmp_path):
    day, loaded = dt.date(2024, 6, 1), dt.datetime(2024, 6, 2)
    rows = [(vid, day, 0, i, 1.0, 2.0, 220.0, speed, 15.0, "lean", "f", loaded) for i, (vid, speed) in enumerate([("AB", 10.0), (" ab ", 20.0), ("ab", 60.0), (None, 5.0), ("  ", 7.0)])]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{tmp_path}/readings.parquet")
    repaired = vehicle_id_repair(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted((str(r["vehicle_id"]), r["speed"]) for r in repaired.collect()) == [("", 7.0), ("None", 5.0), ("ab", 10.0), ("ab", 20.0), ("ab", 60.0)]
    speeds = {r["vehicle_id"]: r["avg_speed"] for r in spark.read.parquet(f"{tmp_path}/out/avg_speed").collect()}
    assert speeds == {"ab": 30.0, None: 5.0, "": 7.0}
