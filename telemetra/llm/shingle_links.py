"""Near-duplicate documents by Jaccard similarity of their word n-grams.

Candidates come from PartEnum signatures. Two sets of similar size with a
Jaccard similarity of at least t differ in at most k elements. Hash the domain
of n-grams into groups of partitions: some group then holds at most ``misses``
of the differences, so one of the subsets that leave out ``misses`` of its
partitions is equal in both sets, and its hash is a shared signature. The k
depends on size, so sets are signed per size band, and in the next band too
if they may be linked to a set there.

There are ``spare`` more groups than needed. A linked pair shares a signature
in each of them, so every set may leave out as many of its signatures, as long
as all sets go by the same order. First go those with the fewest n-grams that
are rare in a sample of the texts: they are what unrelated texts share by
chance or through a common passage.

No link is missed, and candidates are compared exactly, on 64-bit hashes of
the n-grams. Equal sets are one node of the graph.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.components import component_links, connected_components
from telemetra.llm.quality_rules import let, words_of
from telemetra.sources.workspace import delete_path, materialize, new_workspace

#: Most sets compared with one another in one step of a task, and most elements
#: that they hold together, unless a single set has more.
BLOCK, ELEMENTS = 2048, 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingles_of(text: Column, width: int) -> Column:
    """Sorted distinct hashes of the ``width``-word shingles of a text. Fewer
    words count as one shingle; a null or wordless text has none."""

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - width)
        return F.sort_array(F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))))

    def hashes(words: Column) -> Column:
        few = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= width, windows(words)).otherwise(few)

    return let(words_of(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)), hashes)


class Scheme:
    """Size bands and signatures for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent = percent
        self.parts, self.misses = (3, 1) if percent >= 85 else (1, 0)
        self.subsets = np.array([[p in s for p in range(self.parts)] for s in itertools.combinations(range(self.parts), self.parts - self.misses)])

    def bands(self, longest: int) -> list[tuple[int, int]]:
        """First and last size of each band, up to a band holding ``longest``."""
        found, low = [], 1
        while low <= longest:
            high = max(low, low * 10_000 // self.percent**2)
            found.append((low, high))
            low = high + 1
        return found

    def groups(self, high: int) -> tuple[int, int]:
        """Needed and spare groups for sets of at most ``high`` elements."""
        differences = 2 * high * (100 - self.percent) // (100 + self.percent)
        needed = differences // (self.misses + 1) + 1
        return needed, math.ceil(needed / 4)

    def signatures(self, shingles: np.ndarray, rare: np.ndarray, band: int, high: int) -> np.ndarray:
        """Signatures of one set (uint64 hashes, and which are rare) in a band."""
        needed, spare = self.groups(high)
        slots = (needed + spare) * self.parts
        slot = (_mix(shingles, 1) >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)
        sizes = np.bincount(slot.astype(np.int64), minlength=slots) + slots * np.bincount(slot.astype(np.int64), rare, slots).astype(np.int64)
        content = np.zeros(slots, np.uint64)
        np.add.at(content, slot.astype(np.int64), _mix(shingles, 2))
        content = _mix(content + np.arange(slots, dtype=np.uint64), band + 3)
        size = (sizes.reshape(-1, self.parts) @ self.subsets.T).ravel()
        chosen = np.where(self.subsets[None], content.reshape(-1, 1, self.parts), np.uint64(0)).sum(axis=2, dtype=np.uint64)
        value = _mix(chosen + np.arange(len(self.subsets), dtype=np.uint64), 0).ravel()
        return value[np.lexsort((value, size))[spare:]] if spare else value


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser: spreads every bit of ``x`` over the whole word."""
    x = x + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def common_shingles(docs: DataFrame, width: int, one_in: int = 10, most: int = 1_000_000) -> np.ndarray:
    """Sorted hashes of shingles that several texts hold, among one in ``one_in`` of
    the different texts; the ``most`` frequent at most. They only help to find fewer
    candidates; which documents are linked does not depend on them."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0).groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"))
    counts = sample.select(F.explode(shingles_of(F.col("text"), width)).alias("shingle")).groupBy("shingle").count().where("count > 2")
    return np.sort(counts.orderBy(F.desc("count"), "shingle").limit(most).select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def sign_documents(shingled: DataFrame, percent: int, common: np.ndarray) -> DataFrame:
    """``doc_id, node, n_shingles, signatures`` of documents with ``doc_id, node,
    shingles``. Of equal sets in one task only the first carries signatures; an
    empty set has none. ``common`` is sorted."""
    shared = shingled.sparkSession.sparkContext.broadcast(common)

    def sign(batches):
        import pyarrow as pa

        scheme, bands, seen, common = Scheme(percent), [], set(), np.append(shared.value, np.uint64(0))
        for batch in batches:
            values, sizes = batch.column(2).flatten().to_numpy().view(np.uint64), batch.column(2).value_lengths().to_numpy()
            offsets, found = np.append(0, np.cumsum(sizes)), []
            if not bands or bands[-1][1] < sizes.max(initial=1):
                bands = scheme.bands(int(sizes.max(initial=1)))
            highs = np.array([high for _, high in bands])
            for node, start, end in zip(batch.column(1).to_pylist(), offsets, offsets[1:]):
                if start == end or node in seen:
                    found.append(np.zeros(0, np.uint64))
                    continue
                seen.add(node)
                band, own = int(np.searchsorted(highs, end - start)), values[start:end]
                rare = common[np.searchsorted(common[:-1], own)] != own
                signed = [scheme.signatures(own, rare, band, bands[band][1])]
                low = bands[band][1] + 1  # the next band's first size
                if 100 * (end - start) >= percent * low:
                    signed.append(scheme.signatures(own, rare, band + 1, max(low, low * 10_000 // percent**2)))
                found.append(np.concatenate(signed))
            lengths = np.append(0, np.cumsum([len(f) for f in found]))
            signatures = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), signatures], ["doc_id", "node", "n_shingles", "signatures"])

    return shingled.select("doc_id", "node", "shingles").mapInArrow(sign, "doc_id bigint, node bigint, n_shingles bigint, signatures array<bigint>")


def candidate_links(signed: DataFrame) -> DataFrame:
    """``a, b``: each node linked to the smallest one it shares a signature with."""
    rows = signed.select("node", F.explode("signatures").alias("signature"))
    first = F.min("node").over(Window.partitionBy("signature").orderBy("node"))
    return rows.select("node", first.alias("first")).where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def likely_members(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows`` whose ``node`` may be in ``nodes``, before any shuffle.

    ``nodes`` becomes a bitmap of 2**24 bits in at most 2**18 rows, which is
    broadcast; with many more nodes it lets more rows pass, and loses none.
    """
    word, bit = F.shiftrightunsigned("node", 46), F.col("node").bitwiseAND(63).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    bitmap = nodes.groupBy(word.alias("word")).agg(bits.alias("bits"))
    met = F.call_function("shiftrightunsigned", F.col("bits"), bit).bitwiseAND(1) == 1
    return rows.withColumn("word", word).join(F.broadcast(bitmap), "word").where(met).drop("word", "bits")


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by way of the shared elements."""
    found, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count[place] > 1
    row, column = row[shared], column[place[shared]]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int((count > 1).sum()), 8192):
        part = (column >= start) & (column < start + 8192)
        holds = np.zeros((len(sets), 8192), np.float32)
        holds[row[part], column[part] - start] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def _verify(percent: int):
    def verify(batches):
        import pyarrow as pa

        def links(group):
            nodes = np.array([n for n, _ in group], np.int64)
            sets = [s for _, s in group]
            sizes = np.array([len(s) for s in sets])
            both = intersections(sets)
            linked = 100 * both >= percent * (sizes[:, None] + sizes[None] - both)
            return component_links(linked, nodes)

        group, unit = [], None
        for batch in batches:
            found = []
            for key, node, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if key != unit and group:
                    found.append(links(group))
                    group = []
                unit = key
                group.append((node, shingles.values.to_numpy()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])
        if group:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in links(group)], ["a", "b"])

    return verify


def comparison_units(clusters: DataFrame, percent: int) -> DataFrame:
    """``node, unit``: which sets are compared with one another.

    A cluster of candidates (``node, cluster, n``) of up to ``BLOCK`` sets and
    ``ELEMENTS`` elements is one unit. A larger one is cut into size bands, and
    those into blocks; two blocks of the same or of neighbouring bands make a
    unit, others cannot hold a linked pair. So no task ever holds more than two
    blocks at once.
    """
    total = clusters.groupBy("cluster").agg(((F.count("*") > BLOCK) | (F.sum("n") > ELEMENTS)).alias("large"))
    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int")
    placed = clusters.join(total, "cluster").withColumn("band", F.when(F.col("large"), band).otherwise(0))
    needed = F.greatest(F.ceil(2 * F.count("*") / BLOCK), F.ceil(2 * F.sum("n") / ELEMENTS))
    sizes = placed.groupBy("cluster", "band").agg(F.when(F.first("large"), needed).otherwise(1).alias("blocks"))
    near = sizes.select("cluster", (F.col("band") - F.lit(1)).alias("band"), F.col("blocks").alias("above"))
    below = sizes.select("cluster", (F.col("band") + F.lit(1)).alias("band"), F.col("blocks").alias("below"))
    sizes = sizes.join(near, ["cluster", "band"], "left").join(below, ["cluster", "band"], "left")
    placed = placed.join(sizes, ["cluster", "band"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    unit = lambda low, low_block, high, high_block: F.struct(low.alias("low"), low_block.alias("low_block"), high.alias("high"), high_block.alias("high_block"))
    others = lambda count: F.when(F.coalesce(count, F.lit(0)) > 0, F.sequence(F.lit(0).cast("bigint"), count - 1)).otherwise(F.array().cast("array<bigint>"))
    own, block = F.col("band"), F.col("block")
    units = F.concat(
        F.transform(others(F.col("blocks")), lambda o: unit(own, F.least(o, block), own, F.greatest(o, block))),
        F.transform(others(F.col("above")), lambda o: unit(own, block, own + 1, o)),
        F.transform(others(F.col("below")), lambda o: unit(own - 1, o, own, block)),
    )
    return placed.select("node", F.explode(units).alias("unit"), "cluster").select("node", F.xxhash64("cluster", "unit").alias("unit"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``percent`` / 100; the component id is the smallest ``doc_id``
    reachable by links, the document's own included. Texts without words are
    linked with nothing. Repeated rows are copies; an empty table gives no rows.
    """
    shingled = docs.select(F.col("doc_id").cast("bigint"), shingles_of(F.col("text").cast("string"), width).alias("shingles"))
    shingled = shingled.select("doc_id", F.xxhash64("shingles").alias("node"), "shingles")
    folder = new_workspace(docs.sparkSession, "signed-documents")
    sign_documents(shingled, percent, common_shingles(docs, width)).write.parquet(folder)
    signed = docs.sparkSession.read.parquet(folder)
    members = materialize(signed.drop("signatures"), "shingled-documents")
    links = materialize(candidate_links(signed), "candidate-links")
    delete_path(docs.sparkSession, folder)  # signatures take as much room as the texts
    clusters = connected_components(links).select(F.col("id").alias("node"), F.col("component").alias("cluster"))
    sizes = members.groupBy("node").agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("least"))
    clusters = materialize(clusters.join(sizes, "node"), "candidate-clusters")
    units = materialize(comparison_units(clusters, percent), "comparison-units")
    # one document stands for all with the same set
    chosen = likely_members(shingled, clusters).join(clusters.select("node", "least"), "node").where(F.col("doc_id").eqNullSafe(F.col("least"))).dropDuplicates(["node"]).select("node", "shingles")
    compared = chosen.join(units, "node").select("unit", "node", "shingles")
    links = compared.repartition("unit").sortWithinPartitions("unit", "node").mapInArrow(_verify(percent), "a bigint, b bigint")
    found = materialize(connected_components(links), "linked-sets")
    alone = F.when(F.col("n_shingles") == 0, F.lit(None)).otherwise(F.coalesce("component", "node"))
    labelled = members.join(found.withColumnRenamed("id", "node"), "node", "left").select("doc_id", "n_shingles", alone.alias("label"))
    least = labelled.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "label", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``document, text, key, repeated``: a bigint key for each different row of ``docs``.

    It is the row's ``doc_id``, unless that is missing or different rows share it;
    then it is a hash of the row, larger than usual ids. ``repeated`` tells whether
    rows equal to this one may exist.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(*docs.columns).alias("hash"))
    several = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"), (F.min("hash") != F.max("hash")).alias("shared")).where("n > 1").drop("n")
    marked = rows.join(materialize(several, "repeated-ids"), "doc_id", "left")
    own = F.col("doc_id").isNotNull() & ~F.coalesce("shared", F.lit(False))
    key = F.when(own, F.col("doc_id")).otherwise(F.col("hash").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))
    return marked.select("document", "text", key.alias("key"), (F.col("doc_id").isNull() | F.col("shared").isNotNull()).alias("repeated"))


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates, with their columns as they
    were. Of each group the smallest ``doc_id`` stays; rows without an id, and
    different rows that share one, come after all others. Rows equal in every
    column are one document; apart from that, texts without words all stay."""
    rows = keyed_rows(docs)
    linked = link_documents(rows.select(F.col("key").alias("doc_id"), "text"), width, percent)
    dropped = materialize(linked.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct(), "dropped-documents")
    kept = rows.join(dropped, "key", "left_anti")
    once = kept.where("repeated").dropDuplicates(["key"])
    return kept.where("NOT repeated").unionByName(once).select("document.*")
