"""Landing areas and archives as plain folders with awkward names; all rows are made up."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid

import pytest

from telemetra.plans import restore
from telemetra.schema import LANDING_HEADER
from telemetra.sources.landing import list_landing, numbered_lines

RUN = dt.datetime(2024, 6, 3, 1)
LATER = dt.datetime(2024, 6, 3, 2)
STAMP = "20240603T010000"


def put(root, path, lines):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as out:
        out.write("".join(line + "\n" for line in lines).encode())


def row(vehicle, minute, label="lean"):
    return f"{vehicle},2024-06-03,0,{minute},1.0,2.0,220.0,10.5,15.0,{label}"


def test_every_object_is_listed(spark, workdir):
    root = f"{workdir}/in coming [1] 100%20"
    assert list_landing(spark, root).count() == 0
    names = ["a.csv", "_SUCCESS", "gw 1/.hidden", "gw 1/deep/x (2).csv", "gw%2F2/b.csv"]
    for name in names:
        put(root, name, [] if name == "_SUCCESS" else ["line"])
    for uri in (root, f"file://{root}", f"file:{root}/"):
        assert {r["path"]: r["size"] for r in list_landing(spark, uri).collect()} == {n: 0 if n == "_SUCCESS" else 5 for n in names}


def test_lines_are_numbered_and_joined_inside_quotes():
    body = 'h\n1,"a\nb"\r\n\nlast'.encode()
    assert list(numbered_lines(io.BytesIO(body))) == [(1, "h"), (2, '1,"a'), (3, 'b"\r'), (4, ""), (5, "last")]
    assert list(numbered_lines(io.BytesIO(body), True)) == [(1, "h"), (2, '1,"a\nb"\r'), (4, ""), (5, "last")]
    assert list(numbered_lines(io.BytesIO(b""))) == []


def test_history_is_restored_from_the_archive_alone(spark, workdir):
    root, database = f"{workdir}/archive", f"restored_{uuid.uuid4().hex[:8]}"
    put(root, f"{STAMP}/gw/a.csv", [LANDING_HEADER, row("a", 1, '"x, ""y""\nz "'), row("a", 1, ""), row("", 2)])
    put(root, "20240603T020000/gw/a.csv", [LANDING_HEADER, row("a", 7)])
    put(root, f"{STAMP}/gw/none.csv", [LANDING_HEADER])
    for _ in range(2):
        rows = restore.restore_history(spark, root, database).collect()
        assert sorted((r["vehicle_id"] or "", r["minute"], r["gas_composition"], r["source_file"], r["loaded_at"].hour) for r in rows if r["gas_composition"]) == [
            ("", 2, "lean", "gw/a.csv", 1), ("a", 1, 'x, "y"\nz ', "gw/a.csv", 1), ("a", 7, "lean", "gw/a.csv", 2)
        ]
        assert len(rows) == 4
        assert {r["vehicle_id"]: r["minute"] for r in spark.table(f"{database}.latest").collect()} == {"a": 7, None: 2}
