"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in halves, each half has its own codebook, and a pair of codes
is a cell of a product grid. Every vector lies in one cell and, as a query,
visits cells by the sum of its two code distances, nearest first, until the
cells visited hold the target share of its neighbours. Each pair met that way
is verified by its cosine in double precision.

How far to go is measured, not set: sample vectors are moved away to exactly
the similarity asked for, in random directions, and the radius is the one that
reaches ``recall`` of them. A pair counts if either of its vectors reaches the
other, and closer pairs are easier to reach, so the recall achieved is higher.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import component_links, connected_components
from telemetra.sources.workspace import materialize

#: Most vectors of a cell, and most of its visitors, compared in one step.
BLOCK = 512


def unit_rows(vectors, width: int | None = None) -> np.ndarray:
    """An Arrow column of equally long vectors as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    if width and rows.shape[1] != width:
        rows = np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))[:, :width]
    return rows


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] + (codes**2).sum(1)[None] - 2 * rows @ codes.T


def _k_means(rows: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    codes = rows[np.linspace(0, len(rows) - 1, count).astype(int)].copy()
    for _ in range(steps):
        nearest = _distances(rows, codes).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, rows)
        codes[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return codes


class MultiIndex:
    """Two codebooks and the radius of a search, fitted to unit vectors."""

    def __init__(self, sample: np.ndarray, count: int, similarity: float, recall: float):
        self.width, self.half, self.count = sample.shape[1], max(1, sample.shape[1] // 2), min(count, len(sample))
        self.codes = [_k_means(part, self.count) for part in self._halves(sample)]
        away = np.random.default_rng(0).normal(size=sample.shape)
        away -= (away * sample).sum(1)[:, None] * sample
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
        moved = similarity * sample + np.sqrt(1 - similarity**2) * away
        own = [_distances(p, c) for p, c in zip(self._halves(sample), self.codes)]
        target = [_distances(p, c).argmin(axis=1) for p, c in zip(self._halves(moved), self.codes)]
        excess = sum(np.take_along_axis(d, t[:, None], 1)[:, 0] - d.min(axis=1) for d, t in zip(own, target))
        self.radius = float(np.quantile(excess, recall)) + 1e-9

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.half], rows[:, self.half :]

    def visit(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Own cell, and all cells to visit, of each vector.

        Both lists of code distances are sorted; for each first code the second
        ones are taken in order up to the radius.
        """
        first, second = (_distances(p, c) for p, c in zip(self._halves(rows), self.codes))
        bound = first.min(axis=1) + second.min(axis=1) + self.radius
        orders = first.argsort(axis=1), second.argsort(axis=1)
        cells = []
        for a, b, i, j, most in zip(first, second, *orders, bound):
            reach = np.searchsorted(b[j], most - a[i], side="right")
            reach = reach[: np.count_nonzero(reach)]
            at = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
            cells.append(np.repeat(i[: len(reach)], reach) * self.count + j[at])
        return first.argmin(axis=1) * self.count + second.argmin(axis=1), cells


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _place(index):
    def place(batches):
        import pyarrow as pa

        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            own, cells = np.zeros(len(sizes), np.int64), [None] * len(sizes)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                own[at], found = index.value.visit(unit_rows(batch.column("embedding").take(pa.array(at)), index.value.width))
                for i, visited in zip(at, found):
                    cells[i] = visited
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "own", "cells"])

    return place


def _compare(similarity: float):
    """Rows ``a, b, n``: ``n`` linked vectors counted for ``a``, or a link to ``b``."""

    def linked(group):
        import pyarrow as pa

        member = group.column("member").to_numpy(zero_copy_only=False)
        at = np.flatnonzero(~member), np.flatnonzero(member)
        if not len(at[0]) or not len(at[1]):
            return []
        rows = unit_rows(group.column("embedding"))
        node, own, copies = (group.column(c).to_numpy() for c in ("node", "own", "copies"))
        near = (rows[at[0]] @ rows[at[1]].T >= similarity) & (node[at[0]][:, None] != node[at[1]][None])
        visitor, met = np.nonzero(near)
        if not len(met):
            return []
        # a pair that its member finds too is counted there
        cells = group.column("cells").take(pa.array(at[1]))
        owner = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
        most = max(int(own.max()), int(cells.flatten().to_numpy().max())) + 1
        missed = ~np.isin(met * most + own[at[0]][visitor], owner * most + cells.flatten().to_numpy())
        counts = np.bincount(visitor, copies[at[1]][met], len(at[0])), np.bincount(met[missed], copies[at[0]][visitor[missed]], len(at[1]))
        both = np.zeros((len(node), len(node)), bool)
        both[at[0][visitor], at[1][met]] = both[at[1][met], at[0][visitor]] = True
        a, b = component_links(both, np.arange(len(node)))
        count = np.concatenate(counts).astype(np.int64)
        counted = np.concatenate([node[at[0]], node[at[1]]])[count > 0]
        nobody = np.full(len(counted), None)
        return [pa.record_batch([pa.array(np.append(counted, node[a])), pa.array([*nobody, *node[b].tolist()], pa.int64()), pa.array(np.append(count[count > 0], 0 * a))], ["a", "b", "n"])]

    def compare(batches):
        import pyarrow as pa

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            unit = table["unit"].to_numpy()
            cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1)]
            for start, end in zip(cuts, cuts[1:]):
                yield from linked(table.slice(start, end - start).combine_chunks().to_batches()[0])
            rest = table.slice(cuts[-1])
        if rest is not None and len(rest):
            yield from linked(rest.combine_chunks().to_batches()[0])

    return compare


def _blocks(count: Column) -> Column:
    return F.ceil(count / BLOCK)


def link_embeddings(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.95, sample_rows: int = 20_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors`` (``vec_id,
    embedding, label``).

    Vectors of one label are linked at a cosine of at least ``similarity``.
    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest id reachable. Vectors without a label or a
    direction, and those of different length, are linked with nothing. Equal
    vectors are indexed once. Codebooks and radius are fitted to at most
    ``sample_rows`` vectors; every vector is indexed and searched for.
    """
    spark = vectors.sparkSession
    good = F.col("label").isNotNull() & usable(F.col("embedding"))
    keyed = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding", F.when(good, F.xxhash64("label", "embedding")).alias("node"))
    nodes = keyed.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    nodes = materialize(nodes, "distinct-vectors")
    total = nodes.count()
    if not total:
        return keyed.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width = nodes.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()["width"]
    sample = nodes.where(F.size("embedding") == width).orderBy("node").limit(sample_rows).select("embedding").toArrow()
    count = int(np.clip(total**0.5 / 7, 1, 1024))
    index = spark.sparkContext.broadcast(MultiIndex(unit_rows(sample["embedding"].combine_chunks()), count, similarity, recall))

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in nodes.schema)}, own bigint, cells array<bigint>"
    placed = materialize(nodes.mapInArrow(_place(index), schema).withColumn("space", F.xxhash64("label", F.size("embedding"))), "placed-vectors")
    members = placed.groupBy("space", F.col("own").alias("cell")).agg(F.count("*").alias("members"))
    visits = placed.select("space", F.explode("cells").alias("cell")).groupBy("space", "cell").agg(F.count("*").alias("visitors"))
    sizes = materialize(members.join(visits, ["space", "cell"]), "cell-sizes")

    def units(rows: DataFrame, own_count: str, other_count: str, member: bool) -> DataFrame:
        """One row per unit a vector takes part in: its block with each other one."""
        own = F.pmod(F.xxhash64("node"), _blocks(F.col(own_count)))
        spread = rows.join(sizes, ["space", "cell"]).withColumn("mine", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), _blocks(F.col(other_count)) - 1)))
        blocks = ("mine", "other") if member else ("other", "mine")
        cells = F.col("cells") if member else F.array().cast("array<bigint>")
        return spread.select(F.xxhash64("space", "cell", *blocks).alias("unit"), F.lit(member).alias("member"), "node", "own", "copies", cells.alias("cells"), "embedding")

    asked = placed.withColumn("cell", F.explode("cells"))
    compared = units(placed.withColumn("cell", F.col("own")), "members", "visitors", True).unionByName(units(asked, "visitors", "members", False))
    found = compared.repartition("unit").sortWithinPartitions("unit").mapInArrow(_compare(similarity), "a bigint, b bigint, n bigint")
    found = materialize(found, "vector-links")
    components = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("id", "node")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    labelled = nodes.select("node", "copies", "least").join(components, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = labelled.join(smallest, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    # rows without a node get a key of their own, so that they do not meet in one task
    rows = keyed.select("vec_id", F.coalesce("node", F.xxhash64("vec_id", F.lit("none"))).alias("node"))
    component = F.coalesce("component_id", "vec_id")
    joined = rows.join(materialize(labelled, "labelled-vectors"), "node", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
