"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.workspace import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every node's neighbours (only larger or only smaller ones) to the
    smallest node among them and itself. Links are ``(a, b)`` with a > b."""
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.withColumnRenamed("least", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a, b`` bigint): the
    smallest id it is connected to.

    Alternates large-star and small-star steps until nothing changes, which
    takes a number of rounds that grows with the logarithm of the graph. A node
    with many links is spread over tasks: minima combine before the shuffle,
    and skewed joins are split. Each round is written to the shared folder.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = now
        links = materialize(_stars(_stars(links, True).distinct(), False).distinct(), "links")


def component_links(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star of links for each component of a small graph given as a symmetric
    boolean matrix: as connected as the matrix, but one link per node."""
    label = np.arange(len(ids))
    reach = linked | np.eye(len(ids), dtype=bool)
    while True:
        least = np.where(reach, label, len(ids)).min(axis=1)
        least = least[least]
        if (least == label).all():
            moved = np.flatnonzero(label != np.arange(len(ids)))
            return ids[moved], ids[label[moved]]
        label = least
