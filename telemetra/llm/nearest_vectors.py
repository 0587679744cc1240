"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is a tile
that one task works on. A tile's vectors are quantised to 8-bit integers; one
matrix product gives the distances between all of them, and what quantising
took from each vector bounds the error. Only pairs that may still be among the
nearest are computed again from the original vectors, in double precision, so
nothing is missed. The tiles' lists are merged per query with a heap.
"""

from __future__ import annotations

import heapq
import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.embedding_links import usable
from telemetra.sources.workspace import materialize

#: Most queries and candidates of a tile, and most of them multiplied at once.
QUERY_BLOCK, CANDIDATE_BLOCK = 8192, 131_072
QUERY_STEP, CANDIDATE_STEP = 512, 4096
#: Pairs computed again in one step.
PAIR_STEP = 65_536
FOUND_SCHEMA = "query bigint, query_id bigint, tile int, vec_id bigint, score double"


class Quantised:
    """Vectors as 8-bit integers with a scale each, and how far off they are."""

    def __init__(self, rows: np.ndarray):
        self.scale = np.abs(rows).max(axis=1) / 127
        levels = np.rint(rows / self.scale[:, None])
        self.levels = levels.astype(np.int8)
        self.squares = (levels**2).sum(axis=1) * self.scale**2
        off = np.linalg.norm(rows - levels * self.scale[:, None], axis=1)
        # rounding in double precision adds a little to the error
        self.error = off + 1e-6 * np.sqrt(self.squares)

    def distances(self, other: "Quantised") -> np.ndarray:
        """Distances between the quantised vectors. Products of 8-bit integers are
        whole numbers that the floating-point product holds exactly."""
        exact = np.float32 if 127**2 * self.levels.shape[1] < 1 << 24 else np.float64
        product = (self.levels.astype(exact) @ other.levels.astype(exact).T).astype(np.float64)
        squares = self.squares[:, None] + other.squares[None] - 2 * self.scale[:, None] * other.scale[None] * product
        return np.sqrt(np.maximum(squares, 0))


def _least(score: np.ndarray, ids: np.ndarray, query: np.ndarray, count: int) -> np.ndarray:
    """Places of each query's ``count`` nearest, nearest first, equal ones by id."""
    order = np.lexsort((ids, score, query))
    own = query[order]
    start = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else own
    rank = np.arange(len(own)) - np.repeat(start, np.diff(np.append(start, len(own))))
    return order[rank < count]


def search_tile(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, same: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` nearest ``rows`` of each query: query, row and distance.

    ``same`` holds each query's own row among ``rows``, or -1.
    """
    asked = Quantised(queries)
    query, at, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    bound = np.full(len(queries), np.inf)  # the distance of the last one found so far
    for start in range(0, len(rows), CANDIDATE_STEP):
        block = Quantised(rows[start : start + CANDIDATE_STEP])
        distance = asked.distances(block)
        own = np.flatnonzero((same >= start) & (same < start + distance.shape[1]))
        distance[own, same[own] - start] = np.inf
        error = asked.error[:, None] + block.error[None]
        if distance.shape[1] >= count:
            bound = np.minimum(bound, np.partition(distance + error, count - 1, axis=1)[:, count - 1])
        new_query, new = np.nonzero((distance - error <= bound[:, None]) & np.isfinite(distance))
        new += start
        cuts = range(0, len(new), PAIR_STEP)
        exact = [np.sqrt(((queries[new_query[c : c + PAIR_STEP]] - rows[new[c : c + PAIR_STEP]]) ** 2).sum(axis=1)) for c in cuts]
        query, at, score = np.append(query, new_query), np.append(at, new), np.concatenate([score, *exact])
        best = _least(score, ids[at], query, count)
        query, at, score = query[best], at[best], score[best]
        full = np.bincount(query, minlength=len(queries)) >= count
        last = np.zeros(len(queries))
        np.maximum.at(last, query, score)
        bound[full] = np.minimum(bound[full], last[full])
    return query, at, score


def _matrix(vectors) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _search(count: int):
    def search(queries, candidates):
        import pyarrow as pa

        found = [[] for _ in range(5)]
        if queries.num_rows and candidates.num_rows:
            rows, ids, row = _matrix(candidates["embedding"]), candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
            order = row.argsort()
            for start in range(0, queries.num_rows, QUERY_STEP):
                part = queries.slice(start, QUERY_STEP)
                asked = part["row"].to_numpy()
                place = order[np.minimum(np.searchsorted(row, asked, sorter=order), len(row) - 1)]
                query, at, score = search_tile(_matrix(part["embedding"]), rows, ids, np.where(row[place] == asked, place, -1), count)
                for column, values in zip(found, (asked[query], part["vec_id"].to_numpy()[query], part["tile"].to_numpy()[query], ids[at], score)):
                    column.append(values)
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        names = [f.split()[0] for f in FOUND_SCHEMA.split(", ")]
        return pa.table([pa.array(np.concatenate(c) if c else [], k) for c, k in zip(found, kinds)], names=names)

    return search


def _merge(count: int):
    """Merges the tiles' sorted lists of each query; rows come sorted by query and tile."""

    def merge(batches):
        import pyarrow as pa

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for (_, query_id), own in itertools.groupby(rows, key=lambda r: r[:2]):
            lists = [[(score, vec_id) for *_, vec_id, score in tile] for _, tile in itertools.groupby(own, key=lambda r: r[2])]
            best = itertools.islice(heapq.merge(*lists), count)
            done += [(query_id, rank, vec_id, score) for rank, (score, vec_id) in enumerate(best, 1)]
            if len(done) > 10_000:
                yield _ranked(pa, done)
                done = []
        yield _ranked(pa, done)

    return merge


def _ranked(pa, rows: list[tuple]):
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], ["query_id", "rank", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query, count: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` rows nearest to each query.

    ``vectors`` holds ``vec_id, embedding``; ``is_query`` is a column expression
    over them that picks the queries. Every other row is a candidate. ``score`` is
    the Euclidean distance, equal ones are ranked by id. Rows without an id or a
    direction (null, zero, or with a null or non-finite component) take no part;
    vectors of different length are not compared. Repeated rows are found, and
    searched for, each; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), "embedding", F.size("embedding").alias("width"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    rows = materialize(rows, "searched-vectors")
    sizes = rows.groupBy("width").agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked"))
    # small tables are cut finer, so that every core has a tile
    finest = F.least(F.ceil(F.col("n") / CANDIDATE_STEP), F.lit(2 * spark.sparkContext.defaultParallelism))
    blocks = sizes.where("asked > 0").select(
        "width",
        F.ceil(F.col("asked") / QUERY_BLOCK).cast("int").alias("down"),
        F.greatest(F.ceil(F.col("n") / CANDIDATE_BLOCK), finest).cast("int").alias("across"),
    )
    dealt = rows.join(materialize(blocks, "tile-grid"), "width")  # one row per vector length
    number = lambda count: F.pmod(F.xxhash64("row"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    # new names for the columns, so that the two sides can be told apart
    columns = [F.col(c).alias(c) for c in ("width", "down", "tile", "row", "vec_id", "embedding")]
    queries = dealt.where("is_query").withColumn("tile", every("across")).withColumn("down", number("down")).select(columns)
    candidates = dealt.withColumn("tile", number("across")).withColumn("down", every("down")).select(columns)
    key = ["width", "down", "tile"]
    found = queries.groupBy(key).cogroup(candidates.groupBy(key)).applyInArrow(_search(count), FOUND_SCHEMA)
    ordered = found.repartition("query").sortWithinPartitions("query", "tile", "score", "vec_id").select("query", "query_id", "tile", "vec_id", "score")
    return ordered.mapInArrow(_merge(count), "query_id bigint, rank int, vec_id bigint, score double")
