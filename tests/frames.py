"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duck_views(tables_dir: str, names=None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of a folder as a view."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if names is None or name in names:
                con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def duck_rows(con, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, [tuple(_norm(v) for v in row) for row in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _round_key(row, digits=6):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "num", f"{x:.{digits}g}"))
        else:
            out.append((x is None, type(x).__name__, str(x)))
    return tuple(out)


def assert_same_rows(actual: tuple, expected: tuple, rel=1e-9) -> None:
    """Compare two ``(columns, rows)`` results as multisets, floats approximately."""
    acols, arows = actual
    ecols, erows = expected
    assert list(acols) == list(ecols), f"columns differ: {acols} != {ecols}"
    assert len(arows) == len(erows), f"row counts differ: {len(arows)} != {len(erows)}"
    a_sorted = sorted(arows, key=_round_key)
    e_sorted = sorted(erows, key=_round_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        if not _close(ra, re_, rel=rel):
            # Fall back to an exact-key matching for rows whose floats sort apart.
            break
    else:
        return
    remaining = list(e_sorted)
    for ra in a_sorted:
        for i, re_ in enumerate(remaining):
            if _close(ra, re_, rel=rel):
                del remaining[i]
                break
        else:
            raise AssertionError(f"row not expected: {ra}")
    assert not remaining, f"rows missing: {remaining[:5]}"
