"""Newest reading of each vehicle, and the recency rank of every reading.

Order of recency: newest reading time first, a null time after every timed
row; ties go to the row greater in each remaining column in schema order
(date, hour, minute, latitude, longitude, tire_pressure, speed, temperature,
gas_composition, source_file, loaded_at), each compared descending with nulls
last. Rows still tied are identical, so the result never depends on row order
or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timefns import reading_time
from telemetra.sources.workspace import materialize

_RT = "__reading_time"


def _tie_break_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in keys and c != _RT]


def recency_order(df: DataFrame, keys: Sequence[str] = ("vehicle_id",)) -> list[Column]:
    """Sort expressions of recency, newest first, for ``df`` with a reading time."""
    cols = [F.col(_RT).desc_nulls_last()]
    cols += [F.col(f"`{c}`").desc_nulls_last() for c in _tie_break_columns(df, keys)]
    return cols


def with_reading_time(df: DataFrame) -> DataFrame:
    return df.withColumn(_RT, reading_time("date", "hour", "minute"))


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """One row per key: the whole newest row, every input column kept.

    ``row_number() = 1`` in recency order, which Spark plans as a group
    limit applied inside each input partition before the shuffle and again
    after it: a key holding a third of all rows reaches the shuffle as one
    row per input partition.
    """
    keys = list(keys)
    timed = with_reading_time(df)
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*recency_order(timed, keys))
    first = timed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return first.select(*[F.col(f"`{c}`") for c in df.columns])


def latest_of_history(history: DataFrame, keys: Sequence[str] = ("vehicle_id",), of: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`latest_per_key`, for a stored table of any size.

    The newest reading time of each key is saved first, and only rows of that time
    are sorted, so a task's memory depends on the number of keys, not of readings.
    ``history`` is read twice. ``of``, all rows of some of the keys, limits the result
    to those keys.
    """
    keys = list(keys)
    times = with_reading_time(history if of is None else of).groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(_RT).alias(_RT))
    newest = materialize(times.toDF(*[f"__newest_{i}" for i in range(len(keys) + 1)]), "newest-times")
    same = F.lit(True)
    for i, name in enumerate([*keys, _RT]):
        same = same & F.col(f"`{name}`").eqNullSafe(F.col(f"__newest_{i}"))
    rows = with_reading_time(history).join(newest, same, "left_semi").select(*[F.col(f"`{c}`") for c in history.columns])
    return latest_per_key(rows, keys)


def latest_states(df: DataFrame, key: str = "vehicle_id", loaded: str = "loaded_at") -> DataFrame:
    """Every newest row a key has had as loads arrived, with ``valid_to``, the load
    time of the state that replaced it (null for the current one).

    Each load first gives its own newest row per key, so the window over a key
    sees one row per load however many readings the key has.
    """
    timed = with_reading_time(latest_per_key(df, [key, loaded]))
    order = [_RT, *_tie_break_columns(timed, [key])]
    loads = Window.partitionBy(key).orderBy(loaded)
    # greater in the first column that differs; null is less than any value
    newest = timed.select(key, loaded, F.max(F.struct(*order)).over(loads.rowsBetween(Window.unboundedPreceding, 0)).alias("state"))
    changed = newest.withColumn("before", F.lag("state").over(loads)).where("before IS NULL OR state != before")
    states = changed.withColumn("valid_to", F.lead(loaded).over(loads))
    return states.select(*(F.col(c) if c == key else F.col(f"state.`{c}`").alias(c) for c in df.columns), "valid_to")


def rank_by_recency(
    df: DataFrame, keys: Sequence[str] = ("vehicle_id",), rank_col: str = "recency_rank"
) -> DataFrame:
    """Number each key's rows 1, 2, 3... from newest to oldest.

    A key that holds a large share of all rows is split over several tasks:
    rows are range-partitioned on (key, recency order), numbered inside each
    sorted partition, and shifted by the count of the key's rows in earlier
    partitions. Only the first key of a partition can continue from an earlier
    partition, so the shift table holds at most one row per partition and is
    broadcast with that bound.
    """
    from telemetra.operators.ranking import rank_within_sorted

    keys = list(keys)
    timed = with_reading_time(df)
    order = [F.col(f"`{k}`").asc_nulls_first() for k in keys] + recency_order(timed, keys)
    ranked = rank_within_sorted(timed, keys, order, rank_col)
    return ranked.select(*[F.col(f"`{c}`") for c in df.columns], F.col(rank_col))


def rank_by_recency_window(
    df: DataFrame, keys: Sequence[str] = ("vehicle_id",), rank_col: str = "recency_rank"
) -> DataFrame:
    """The same numbering with one window per key; the plain form, for checks."""
    keys = list(keys)
    timed = with_reading_time(df)
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*recency_order(timed, keys))
    return timed.select(
        *[F.col(f"`{c}`") for c in df.columns], F.row_number().over(w).cast("long").alias(rank_col)
    )
