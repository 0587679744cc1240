"""Skew-proof row numbering within groups.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a
key to one task, so a key holding a third of the table becomes one task
holding a third of the table. Here the rows are range-partitioned on
``(key, order)`` instead, which splits a hot key across several partitions;
each sorted partition is numbered in one streaming pass, and the numbers of a
key that started in an earlier partition are shifted by that key's row count
there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.sources.workspace import materialize

_PID = "__pid"


def _local_numbering(key_names: list[str], rank_col: str):
    """Arrow batch function: 1-based position of each row within its key run.

    Rows arrive sorted by key inside one partition; a run of equal keys may
    span Arrow batches, so the last key and its count carry over.
    """

    def number(batches):
        import numpy as np
        import pyarrow as pa

        carry_key = None
        carry_count = 0
        have_carry = False
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                yield rb.append_column(rank_col, pa.array([], pa.int64()))
                continue
            cols = [rb.column(k).to_pandas() for k in key_names]
            new_run = np.zeros(n, dtype=bool)
            for s in cols:
                prev = s.shift(1)
                same = (s == prev) | (s.isna() & prev.isna())
                new_run |= ~same.to_numpy(dtype=bool)
            first_key = tuple(None if _isna(s.iloc[0]) else s.iloc[0] for s in cols)
            continues = have_carry and first_key == carry_key
            new_run[0] = not continues
            idx = np.arange(n)
            start = np.maximum.accumulate(np.where(new_run, idx, 0))
            local = idx - start + 1
            if continues:
                later = np.flatnonzero(new_run)
                end = int(later[0]) if later.size else n
                local[:end] += carry_count
            carry_key = tuple(None if _isna(s.iloc[-1]) else s.iloc[-1] for s in cols)
            carry_count = int(local[-1])
            have_carry = True
            yield rb.append_column(rank_col, pa.array(local.astype("int64")))

    return number


def _isna(v) -> bool:
    import pandas as pd

    return v is None or (not isinstance(v, (str, bytes)) and bool(pd.isna(v)))


def rank_within_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1, 2, 3... within each key in the given ``order``.

    ``order`` must start with the keys themselves. The numbered rows are
    written to the shared checkpoint folder so that the partition each row
    was numbered in stays fixed while the shifts are computed, whatever
    adaptive execution or a lost executor does to the shuffle.
    """
    keys = list(keys)
    # Without an explicit count, adaptive execution may merge small adjacent
    # ranges; merged ranges stay contiguous, and each row's partition id is
    # written out with it, so the shifts below still line up.
    spread = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        spread.sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
    )
    out_schema = T.StructType(ranged.schema.fields + [T.StructField(rank_col, T.LongType(), False)])
    numbered = ranged.mapInArrow(_local_numbering(keys, rank_col), out_schema)
    numbered = materialize(numbered, "ranked")

    per_part = numbered.groupBy(_PID, *keys).agg(F.max(rank_col).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a partition can continue from an earlier one, so
    # at most one shift per partition survives this filter.
    shifts = (
        per_part.withColumn("__shift", F.sum("__n").over(before))
        .where(F.col("__shift") > 0)
        .select(_PID, *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)], "__shift")
    )
    cond = [numbered[_PID] == shifts[_PID]] + [
        numbered[k].eqNullSafe(shifts[f"__k_{i}"]) for i, k in enumerate(keys)
    ]
    joined = numbered.join(F.broadcast(shifts), cond, "left")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (numbered[rank_col] + F.coalesce(shifts["__shift"], F.lit(0))).cast("long").alias(rank_col),
    )
