"""Quotes, separators and line breaks in landed lines."""

from __future__ import annotations

import pytest

from telemetra.queries import tables
from telemetra.schema import HISTORY_SCHEMA
from telemetra.sources.landing import judge_lines

REST = "2024-06-03,1,2,3.0,4.0,30.5,60.0,21.5"


@pytest.mark.parametrize(
    ("label", "verdict", "value"),
    [
        ("plain", "ok", "plain"),
        ('"a,b"', "ok", "a,b"),
        ('""', "ok", ""),
        ("", "ok", None),
        ('""""', "ok", '"'),
        ('"a""b"', "ok", 'a"b'),
        ('"a\x01,\x01\x03,\x01\x02"', "ok", "a\x01,\x01\x03,\x01\x02"),
        ("a\x01\x03b", "ok", "a\x01\x03b"),
        ('"a\rb"', "ok", "a\rb"),
        ('"a b\u0085"', "ok", "a b\u0085"),
        ('"' + '""' * 100_000 + '"', "ok", '"' * 100_000),
        ('a"b', "field_count", None),
        ('a"b"', "field_count", None),
        ('"a"b', "field_count", None),
        ('"a" ', "field_count", None),
        ('"a', "field_count", None),
        ('a""b', "field_count", None),
        ('"a","b"', "field_count", None),
    ],
    ids=range(18),
)
def test_label_as_written(spark, label, verdict, value):
    lines = [("o", 2, f"id,{REST},{label}"), ("o", 3, f'"i,d",{REST},{label}\r')]
    for r in judge_lines(spark.createDataFrame(lines, "path string, line_number bigint, line string")).collect():
        assert (r["verdict"], r["gas_composition"]) == (verdict, value)
        assert r["vehicle_id"] == (None if verdict != "ok" else "id" if r["line_number"] == 2 else "i,d")


def test_line_breaks_survive_the_round_trip(spark, workdir):
    labels = ["a\nb", "\n", 'x"\n"', "a\rb", " ", "a,b", "", None, "\x01", '"' * 9000]
    rows = [(f"v{i}", None, i, None, 1.5, None, None, None, None, label, f"d {i % 3}/o.csv", None) for i, label in enumerate(labels)]
    frame = spark.createDataFrame(rows, HISTORY_SCHEMA)
    frame.write.parquet(f"{workdir}/readings.parquet")
    reloaded = tables.history_csv_roundtrip(spark, workdir)
    assert sorted(map(tuple, reloaded.collect())) == sorted(tuple(r)[:11] for r in rows)
