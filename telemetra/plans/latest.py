"""Keeping the ``latest`` table current without rescanning history.

The stored snapshot holds one row per vehicle. Merging a batch unions that
snapshot with the batch's rows and keeps, per vehicle, the winner by the
recency order of :mod:`telemetra.operators.snapshot`. Because the winner of
a union is the winner of the winners, the merged table equals the snapshot
over all of history, whatever order batches arrive in; a late, older reading
never displaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemetra.operators.snapshot import latest_per_key
from telemetra.schema import HISTORY_COLUMNS
from telemetra.sources.tables import finish_replace, path_exists, replace_table


def merged_latest(state: DataFrame, batch: DataFrame, keys=("vehicle_id",)) -> DataFrame:
    """The winners of ``state`` and ``batch`` together, one row per key."""
    both = state.select(*HISTORY_COLUMNS).unionByName(batch.select(*HISTORY_COLUMNS))
    return latest_per_key(both, list(keys))


def merge_latest(batch: DataFrame, target: str, keys=("vehicle_id",)) -> None:
    """Upsert ``batch`` into the latest table at ``target`` (created when absent)."""
    spark = batch.sparkSession
    finish_replace(spark, target)
    if path_exists(spark, target):
        merged = merged_latest(spark.read.parquet(target), batch, keys)
    else:
        merged = latest_per_key(batch.select(*HISTORY_COLUMNS), list(keys))
    replace_table(merged, target)
