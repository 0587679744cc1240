"""Per-batch table maintenance used from ``foreachBatch``.

Every helper here is idempotent for a given batch: Spark may call a batch
function again with the same batch id after a failure, and running it twice
leaves the same tables as running it once. Tables are partitioned by a
calendar column (``date``) or a hash bucket, and a batch rewrites only the
partitions it touches; the set of touched partitions is one row per day or
bucket, a size bounded by the calendar or the bucket count, so it is safe to
broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.tables import path_exists
from telemetra.sources.workspace import delete_path


def staged_overwrite(df: DataFrame, path: str, partition_col: str, rows_per_partition_bounded: bool = True) -> None:
    """Overwrite the partitions present in ``df``, reading it from a staged copy.

    Staging first means ``df`` may itself read ``path``. When a partition
    holds a bounded number of rows (a metric table has at most one row per
    vehicle and day), rows are hashed on the partition column so each
    partition is one file. Otherwise every task writes its own files, so a
    partition holding most rows is still spread over many tasks.
    """
    spark = df.sparkSession
    staged = f"{path.rstrip('/')}.__staged_{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").parquet(staged)
    restaged = spark.read.parquet(staged)
    if rows_per_partition_bounded:
        restaged = restaged.repartition(partition_col)
    (
        restaged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    delete_path(spark, staged)


def in_partitions_of(stored: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """The stored rows in partitions that ``batch`` touches.

    The touched values, one per day or bucket at most, become literals of the
    filter, so Spark lists and reads only their folders.
    """
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    column = F.col(partition_col)
    known = column.isin([v for v in touched if v is not None])
    return stored.where(known | column.isNull() if None in touched else known)


def rewrite_partitions(
    batch: DataFrame,
    path: str,
    partition_col: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace each partition touched by ``batch`` with ``combine(stored ∪ batch)``.

    ``combine`` must return rows of the stored schema and be idempotent:
    ``combine(combine(x) ∪ y) == combine(x ∪ y)`` for rows ``y`` already in ``x``.
    """
    spark = batch.sparkSession
    if not path_exists(spark, path):
        staged_overwrite(combine(batch), path, partition_col, rows_per_partition_bounded=False)
        return
    stored = in_partitions_of(spark.read.parquet(path), batch, partition_col)
    merged = combine(stored.unionByName(batch, allowMissingColumns=False))
    staged_overwrite(merged, path, partition_col, rows_per_partition_bounded=False)


def upsert_partitioned(updates: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Replace stored rows whose key appears in ``updates``; keep all others.

    ``updates`` holds the complete new value of each key (as a streaming
    aggregation in update mode emits), so replaying a batch is harmless.
    """
    spark = updates.sparkSession
    keys = list(keys)
    if not path_exists(spark, path):
        staged_overwrite(updates, path, partition_col)
        return
    stored = in_partitions_of(spark.read.parquet(path), updates, partition_col)
    new_keys = updates.select(*[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)])
    cond = [stored[k].eqNullSafe(new_keys[f"__k_{i}"]) for i, k in enumerate(keys)]
    kept = stored.join(new_keys, cond, "left_anti")
    staged_overwrite(kept.unionByName(updates.select(*stored.columns)), path, partition_col)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write a batch's rows to their own ``batch=<id>`` folder, replacing a retry."""
    w = df.write.mode("overwrite")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(f"{path.rstrip('/')}/batch={batch_id}")
