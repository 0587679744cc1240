"""Approximate queries stay within their stated error of a brute-force answer."""

from __future__ import annotations

import math

import numpy as np
import pytest

from telemetra.queries import sketches as SK


@pytest.fixture(scope="module")
def pdf(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/readings.parquet").toPandas()


def _key(v):
    return "<null>" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)


def test_distinct_vehicles_daily(spark, odd_dir, pdf):
    out = SK.approx_distinct_vehicles_daily(spark, odd_dir).collect()
    groups = pdf.groupby(pdf["date"].map(_key), dropna=False)
    exact = {d: (len(g), g["vehicle_id"].dropna().nunique()) for d, g in groups}
    assert len(out) == len(exact)
    for r in out:
        n, distinct = exact[_key(r["date"])]
        assert r["readings"] == n
        err = abs(r["vehicles_estimate"] - distinct)
        assert err <= (2 if distinct < 20 else 0.1 * distinct)


def test_gas_distinct(spark, odd_dir, pdf):
    out = SK.approx_gas_distinct(spark, odd_dir).collect()
    keyed = pdf.assign(k=pdf["vehicle_id"].map(_key) + "|" + pdf["date"].map(_key))
    exact = keyed.groupby("k")["gas_composition"].nunique().to_dict()
    assert len(out) == len(exact)
    for r in out:
        e = exact[_key(r["vehicle_id"]) + "|" + _key(r["date"])]
        assert abs(r["gas_composition_count_estimate"] - e) <= max(1, 0.05 * e)
        if e == 0:
            assert r["gas_composition_count_estimate"] == 0


def test_speed_quantiles(spark, odd_dir, pdf):
    out = SK.approx_speed_quantiles(spark, odd_dir).collect()
    s = pdf.dropna(subset=["speed"])
    groups = {k: np.sort(g["speed"].to_numpy()) for k, g in s.groupby(s["vehicle_id"].map(_key))}
    assert len(out) == len(groups)
    for r in out:
        vals = groups[_key(r["vehicle_id"])]
        n = len(vals)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo <= hi, "value must come from the multiset"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_gas_labels(spark, odd_dir, pdf):
    k = SK.DEFAULT_TOP_K
    out = SK.approx_top_gas_labels(spark, odd_dir).collect()
    s = pdf.dropna(subset=["date", "gas_composition"])
    by_date = {}
    for r in out:
        by_date.setdefault(r["date"], []).append(r)
    for d, g in s.groupby("date"):
        counts = g["gas_composition"].value_counts()
        n = len(g)
        rows = by_date.get(d.date() if hasattr(d, "date") else d, [])
        assert len(rows) == min(k, len(counts))
        assert len({r["label"] for r in rows}) == len(rows)
        for r in rows:
            assert abs(r["count_estimate"] - counts[r["label"]]) <= 0.001 * n
        kth = counts.sort_values(ascending=False).iloc[min(k, len(counts)) - 1]
        must = set(counts[counts > kth + 0.002 * n].index)
        assert must <= {r["label"] for r in rows}
