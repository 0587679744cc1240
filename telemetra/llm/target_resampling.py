"""Drawing documents so that they resemble a target text collection.

Words and word runs are hashed into buckets. A bucket's gain is the log ratio of
its share in the target to its share in the documents; a document's weight is
the mean gain of its features, looked up in one array. Adding Gumbel noise to
the weights and taking the highest scores draws without replacement, in
proportion to the weights.

The lowest score to be drawn is found by weighted median-of-medians selection:
each partition names the median of its remaining keys, the median of those,
weighted by the partitions' remaining sizes, splits what is left, and at least a
quarter of it is discarded. Only the winners are sorted.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.workspace import materialize

#: Lower-cases A-Z and turns ASCII characters that are in no word into spaces.
LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Distinct features whose bucket a task remembers.
REMEMBERED = 500_000
#: A key that orders documents: highest score first, then id, then row.
KEY = ["score", "doc_id", "row"]


class Features:
    """Hashes the runs of 1 to ``longest`` words of texts into ``buckets``."""

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest, self.known = buckets, longest, {}

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of each feature."""
        words = (text or "").encode().translate(LOWERED).split(b" ")
        words = [w for w in words if w]
        features = list(words)
        for n in range(2, self.longest + 1):
            features += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for feature in set(features).difference(self.known):
            self.known[feature] = zlib.crc32(feature) % self.buckets
        return len(words), np.fromiter(map(self.known.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""

    def count(batches):
        import pyarrow as pa

        features, total = Features(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features.of(text.as_py())[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in counted.collect():  # at most one row per bucket
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed shares in thousandths, rounded down."""
    buckets = len(source)
    up = (target + 1.0) * (source.sum() + float(buckets))
    return np.floor(1000 * np.log(up / ((source + 1.0) * (target.sum() + float(buckets))))).astype(np.int64)


def scored_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``row, doc_id, n_words, n_features, weight, score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        import pyarrow as pa

        gains = shared.value
        features = Features(len(gains), longest)
        for batch in batches:
            found = [features.of(text.as_py()) for text in batch.column(2)]
            sizes = np.array([len(b) for _, b in found], np.int64)
            sums = np.array([gains[b].sum() for _, b in found], np.int64)
            columns = [np.array([n for n, _ in found], np.int64), sizes, np.where(sizes > 0, sums // np.maximum(sizes, 1), 0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], ["row", "doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    weighed = rows.mapInArrow(weigh, "row bigint, doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def _split(keys: np.ndarray, pivot: tuple | None) -> list[np.ndarray]:
    """Sorted keys before and after ``pivot``; all are after none."""
    if pivot is None:
        return [keys[:0], keys]
    before, equal = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    for column, value in zip(keys.T, pivot):
        before |= equal & (column < value)
        equal &= column == value
    return [keys[before], keys[~before & ~equal]]


def cutoff_key(keys: DataFrame, rank: int) -> tuple:
    """The key at place ``rank`` (from 1) in ascending order of ``keys``, which
    has three bigint columns and no repeated row.

    Each round reads the keys once. A partition answers for both sides of the
    pivot, with the number of keys still in the running and their median, so the
    next pivot is known as soon as the side is.
    """
    names = keys.columns
    low = high = pivot = None
    while True:

        def medians(batches, low=low, high=high, pivot=pivot):
            import pyarrow as pa

            parts = [np.stack([c.to_numpy() for c in b.columns], axis=1) for b in batches if b.num_rows]
            left = np.concatenate(parts) if parts else np.zeros((0, 3), np.int64)
            left = left if low is None else _split(left, low)[1]
            left = left if high is None else _split(left, high)[0]
            found = []
            for side, own in enumerate(_split(left, pivot)):
                if len(own):
                    middle = own[np.lexsort(own.T[::-1])[(len(own) - 1) // 2]]
                    found.append((side, len(own), *middle.tolist()))
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["side", "n", *names])

        # one or two rows per partition
        answers = keys.mapInArrow(medians, ", ".join(f"{c} bigint" for c in ["side", "n", *names])).collect()
        before, side = sum(r["n"] for r in answers if r["side"] == 0), 1
        if pivot is not None:
            if rank == before + 1:
                return pivot
            if rank <= before:
                high, side = pivot, 0
            else:
                low, rank = pivot, rank - before - 1
        found = sorted((tuple(r)[2:], r["n"]) for r in answers if r["side"] == side)
        weights = np.cumsum([n for _, n in found])
        pivot = found[int(np.searchsorted(weights, weights[-1] / 2))][0]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``
    (``doc_id, text``); ``target`` has a ``text`` column.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down: ``rank`` counts them from the highest score, equal
    scores by ``doc_id``, missing ids last; it is null for all others. A null text has no words and weight 0.
    Repeated rows take part each; an empty table gives no rows, and with an empty
    target all buckets are equally likely there.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = materialize(scored_documents(docs, gains, longest, seed), "scored-documents")
    eligible = F.col("n_words") >= min_words
    drawn = percent * scored.where(eligible).count() // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*shown, F.lit(None).cast("bigint").alias("rank"))
    key = [(-F.col("score")).alias("score"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.col("row")]
    last = cutoff_key(scored.where(eligible).select(key), drawn)
    wins = eligible & (F.struct(key) <= F.struct(*(F.lit(v).cast("bigint").alias(c) for v, c in zip(last, KEY))))
    # position within the range-sorted partitions, then shifted by those before
    winners = scored.where(wins).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row").select(*shown, F.monotonically_increasing_id().alias("place"))
    winners = materialize(winners, "drawn-documents").withColumn("part", F.shiftright("place", 33))
    sizes = sorted(tuple(r) for r in winners.groupBy("part").count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    before = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts)], "part bigint, start bigint")
    place = F.col("place").bitwiseAND((1 << 33) - 1)
    ranked = winners.join(F.broadcast(before), "part").select(*shown, (F.col("start") + place + 1).alias("rank"))
    return ranked.unionByName(scored.where(~wins).select(*shown, F.lit(None).cast("bigint").alias("rank")))
