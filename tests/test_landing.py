"""Line judging and CSV parsing of landing objects, on lines built here."""

from __future__ import annotations

import datetime as dt

import pytest

from telemetra.sources.landing import MalformedLandingError, judge_lines, scan_readings
from telemetra.queries import landing as L

HEADER = "vehicle_id,date,hour,minute,latitude,longitude,tire_pressure,speed,temperature,gas_composition"

LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "v1,2024-06-03,0,5,1.5,-2.25,230.1,10.0,-3.5,lean"),
    ("a.csv", 3, "v1,2024-06-03,0,6,,,,,,"),
    ("a.csv", 4, ""),
    ("a.csv", 5, 'v1,2024-06-03,0,7,1e2,+.5,3.,-0.0,7,"rich, ""very"""'),
    ("a.csv", 6, "v1,2024-06-03,0,8,1,1,1,1,1,lean\r"),
    ("a.csv", 7, 'v1,2024-06-03,0,9,1,1,1,1,1,""'),
    ("b.csv", 1, "\ufeff" + HEADER + "\r"),
    ("b.csv", 2, "v2,2024-06-03,24,0,1,1,1,1,1,lean"),
    ("b.csv", 3, "v2,2024-06-03,1,60,1,1,1,1,1,lean"),
    ("b.csv", 4, "v2,2024/06/03,1,0,1,1,1,1,1,lean"),
    ("b.csv", 5, "v2,2024-02-30,1,0,1,1,1,1,1,lean"),
    ("b.csv", 6, "v2,2024-06-03,1,0,1,1,1,fast,1,lean"),
    ("b.csv", 7, "v2,2024-06-03,1,0,1,1,1,NaN,1,lean"),
    ("b.csv", 8, "v2,2024-06-03,1,0,1,1,1, 5,1,lean"),
    ("b.csv", 9, "v2,2024-06-03,1,0,1,1,1,5,1,lean,extra"),
    ("b.csv", 10, "v2,2024-06-03,1,0,1,1,1,5"),
    ("b.csv", 11, 'v2,2024-06-03,1,0,1,1,1,5,1,le"an'),
    ("b.csv", 12, "#$%^&*"),
    ("c.json", 1, '{"device": "x"}'),
]

EXPECTED = {
    ("a.csv", 1): "header",
    ("a.csv", 2): "ok",
    ("a.csv", 3): "ok",
    ("a.csv", 4): "blank",
    ("a.csv", 5): "ok",
    ("a.csv", 6): "ok",
    ("a.csv", 7): "ok",
    ("b.csv", 1): "header",
    ("b.csv", 2): "bad_value",
    ("b.csv", 3): "bad_value",
    ("b.csv", 4): "bad_value",
    ("b.csv", 5): "bad_value",
    ("b.csv", 6): "bad_value",
    ("b.csv", 7): "bad_value",
    ("b.csv", 8): "bad_value",
    ("b.csv", 9): "field_count",
    ("b.csv", 10): "field_count",
    ("b.csv", 11): "field_count",
    ("b.csv", 12): "field_count",
    ("c.json", 1): "header",
}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "path string, line_number bigint, line string")


def test_verdicts(lines):
    got = {(r["path"], r["line_number"]): r["verdict"] for r in judge_lines(lines).collect()}
    assert got == EXPECTED


def test_parsed_values(lines):
    rows = {
        r["line_number"]: r
        for r in judge_lines(lines).where("path = 'a.csv' AND verdict = 'ok'").collect()
    }
    r2 = rows[2]
    assert (r2["vehicle_id"], r2["date"], r2["hour"], r2["minute"]) == ("v1", dt.date(2024, 6, 3), 0, 5)
    assert (r2["latitude"], r2["longitude"], r2["temperature"]) == (1.5, -2.25, -3.5)
    assert all(rows[3][c] is None for c in ["latitude", "speed", "gas_composition"])
    r5 = rows[5]
    assert (r5["latitude"], r5["longitude"], r5["tire_pressure"]) == (100.0, 0.5, 3.0)
    assert r5["gas_composition"] == 'rich, "very"'
    assert rows[6]["gas_composition"] == "lean"
    # A quoted empty field is the empty text, not null.
    assert rows[7]["gas_composition"] == ""


def test_scan_skips_objects_with_bad_lines(lines):
    out = scan_readings(lines, strict=False).collect()
    assert {r["source_file"] for r in out} == {"a.csv"}
    assert len(out) == 5


def test_strict_scan_raises(lines):
    with pytest.raises(MalformedLandingError):
        scan_readings(lines, strict=True)


def test_strict_scan_passes_clean_objects(lines):
    clean = lines.where("path <> 'b.csv'")
    assert scan_readings(clean, strict=True).count() == 5


def test_file_validation_summary_counts(spark, small_dir):
    out = L.file_validation_summary(spark, small_dir)
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    assert out.count() == files.count()
    lines = spark.read.parquet(f"{small_dir}/landing_lines.parquet")
    total = out.agg({"lines": "sum"}).collect()[0][0]
    assert total == lines.count()
    for r in out.collect():
        judged = r["ok_lines"] + r["field_count_lines"] + r["bad_value_lines"] + r["blank_lines"]
        assert judged == max(r["lines"] - 1, 0)


def test_header_check(spark):
    from telemetra.sources.landing import header_ok

    df = spark.createDataFrame(
        [(HEADER,), ("\ufeff" + HEADER + "\r",), (HEADER + ",x",), (HEADER.upper(),)], "line string"
    )
    assert [r[0] for r in df.select(header_ok(df["line"])).collect()] == [True, True, False, False]
