"""Centroid clustering of vectors in whole numbers, by lookup tables.

Each component is scaled and rounded down to an integer, so every sum and
distance is exact and a run gives the same clusters on any cluster. In every
round a task tabulates, for each dimension, the squared difference between each
integer value that occurs there and each centroid. The distances of its vectors
are then gathers from those tables and sums.

Only the centroids, and one partial sum per task and centroid, leave the tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.workspace import materialize

#: Scaled components stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def kept_vectors(vectors: DataFrame, width: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id, levels``: vectors of ``width`` finite components in whole numbers.

    Vectors of another length, and those that are null or hold a null or
    non-finite component, are left out. A component of 2**27 or more after
    scaling is an error, since its distances would not fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    level = lambda x: F.floor(x.cast("double") * scale)
    fits = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    levels = F.when(fits, F.transform("embedding", lambda x: level(x).cast("int"))).otherwise(F.raise_error(F.lit("a vector is too large to cluster in whole numbers")))
    usable = vectors.where(F.coalesce((F.size("embedding") == width) & finite, F.lit(False)))
    return usable.select(F.col("vec_id").cast("bigint"), levels.alias("levels"))


def first_centroids(kept: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """The ``count`` vectors with the smallest SHA-256 of ``seed:vec_id``, in that
    order; equal ids go by their components, missing ids come last."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.select(key.alias("key"), "levels").orderBy(F.col("key").asc_nulls_last(), "levels").limit(count).collect()
    return np.array([r["levels"] for r in rows], np.int64)


def table_distances(levels: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, by way of lookup tables."""
    total = np.zeros((len(levels), len(centroids)), np.int64)
    for column, centres in zip(levels.T, centroids.T):
        low, high = int(column.min()), int(column.max())
        if high - low < 2 * len(column):
            values, place = np.arange(low, high + 1), column - low
        else:  # few of the values between the extremes occur
            values, place = np.unique(column, return_inverse=True)
        table = (values[:, None] - centres[None]) ** 2
        total += table[place]
    return total


def _rows_of(batch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("levels"))
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def moved_centroids(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: each centroid becomes the mean of its vectors, rounded down."""

    def add_up(batches):
        import pyarrow as pa

        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                levels = _rows_of(batch)
                cluster = table_distances(levels, centroids).argmin(axis=1)
                order = cluster.argsort(kind="stable")
                own, start = np.unique(cluster[order], return_index=True)
                sizes += np.bincount(cluster, minlength=len(centroids))
                sums[own] += np.add.reduceat(levels[order], start)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = kept.select("levels").mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part")).groupBy("cluster", "dimension").agg(F.sum("part").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in totals.collect():  # one number per centroid and dimension
        moved[r["cluster"], r["dimension"]] = r["total"] // r["n"]
    return moved


def assigned_vectors(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for the nearest centroid, the first among equals."""

    def assign(batches):
        import pyarrow as pa

        for batch in batches:
            found = table_distances(_rows_of(batch), centroids) if batch.num_rows else np.zeros((0, 1), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.argmin(axis=1).astype(np.int32)), pa.array(found.min(axis=1))], ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, count: int = 16, rounds: int = 3, width: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for
    each vector of ``vectors`` (``vec_id, embedding``) that can be clustered.

    See :func:`kept_vectors` for those that cannot. With fewer vectors than
    ``count`` there are as many clusters as vectors; an empty table gives no
    rows, repeated rows count each. A centroid without vectors stays where it is.
    The digest is that of the final centroid's components, joined by commas.
    """
    spark = vectors.sparkSession
    kept = materialize(kept_vectors(vectors, width, scale), "whole-number-vectors")
    centroids = first_centroids(kept, count)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved_centroids(kept, centroids)
    assigned = materialize(assigned_vectors(kept, centroids), "assigned-vectors")
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(number, sums.get(number, 0), sum(sums.values()), digest) for number, digest in enumerate(digests)]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
