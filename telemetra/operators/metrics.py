"""Daily per-vehicle metrics.

Every metric groups all of history by ``(vehicle_id, date)``. A null key is
its own group, texts compare exactly (case and spaces matter), repeated rows
count each time in a mean and once in a distinct count. There is no filter,
rounding or ordering.

All requested metrics are computed in a single aggregate, so history is
scanned and shuffled once however many metric tables are written from it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timefns import day_class_of

GROUP_KEYS = ["vehicle_id", "date"]

# Metric name -> aggregate over one (vehicle_id, date) group.
MEAN_METRICS = {
    "avg_speed": "speed",
    "avg_temperature": "temperature",
    "avg_tire_pressure": "tire_pressure",
}
DISTINCT_METRICS = {"gas_composition_count": "gas_composition"}
ALL_METRICS = list(MEAN_METRICS) + list(DISTINCT_METRICS)

# Which metrics a run computes, by the day class of its run date.
WEEKDAY_METRICS = ["avg_speed", "avg_temperature", "avg_tire_pressure"]
WEEKEND_METRICS = ["gas_composition_count"]


def metric_expr(name: str) -> Column:
    if name in MEAN_METRICS:
        return F.avg(MEAN_METRICS[name]).alias(name)
    if name in DISTINCT_METRICS:
        return F.count_distinct(DISTINCT_METRICS[name]).cast("long").alias(name)
    raise ValueError(f"unknown metric {name!r}; known: {ALL_METRICS}")


def daily_metrics(history: DataFrame, metrics: Iterable[str] = ALL_METRICS) -> DataFrame:
    """One row per (vehicle_id, date) with one column per requested metric."""
    metrics = list(metrics)
    return history.groupBy(*GROUP_KEYS).agg(*[metric_expr(m) for m in metrics])


def avg_speed(history: DataFrame) -> DataFrame:
    return daily_metrics(history, ["avg_speed"])


def avg_temperature(history: DataFrame) -> DataFrame:
    return daily_metrics(history, ["avg_temperature"])


def avg_tire_pressure(history: DataFrame) -> DataFrame:
    return daily_metrics(history, ["avg_tire_pressure"])


def gas_composition_count(history: DataFrame) -> DataFrame:
    return daily_metrics(history, ["gas_composition_count"])


def metrics_for_run(run_date: _dt.date) -> list[str]:
    """The run date, not the rows' dates, picks the metrics."""
    return WEEKDAY_METRICS if day_class_of(run_date) == "weekday" else WEEKEND_METRICS


def to_long(wide: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Unpivot a wide metrics frame to ``metric, vehicle_id, date, value``."""
    metrics = list(metrics)
    cols = [F.col(m).cast("double").alias(m) for m in metrics]
    casted = wide.select(*GROUP_KEYS, *cols)
    return casted.unpivot(GROUP_KEYS, metrics, "metric", "value").select(
        "metric", *GROUP_KEYS, "value"
    )


def split_metrics(wide: DataFrame, metrics: Iterable[str]) -> dict[str, DataFrame]:
    """One ``vehicle_id, date, <metric>`` frame per metric, for the sinks."""
    return {m: wide.select(*GROUP_KEYS, m) for m in metrics}
