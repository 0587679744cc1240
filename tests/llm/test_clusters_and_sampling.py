"""Clusters, nearest neighbours and resampling against plain versions of each."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from telemetra.llm import centroid_clusters, nearest_vectors, target_resampling

VECTORS = "vec_id bigint, embedding array<float>, row string, cluster string, rank int"


def made_up_vectors(count, width, seed=0):
    chance = np.random.default_rng(seed)
    vectors = [chance.normal(size=width).astype(np.float32).tolist() for _ in range(count)]
    vectors += [vectors[5], vectors[5], vectors[100]]  # copies: equal distances
    rows = [(i, v, "x", None, 1) for i, v in enumerate(vectors)]
    odd = [None, [float("nan")] * width, [None] * width, [1.0] * (width - 1), [], [float("inf")] + [0.0] * (width - 1)]
    return rows + [(1000 + 100 * i, v, None, None, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("rounds", [0, 3])
def test_clusters_equal_plain_k_means(spark, rounds):
    rows = made_up_vectors(300, 64)
    rows += [rows[7], (2000, [0.0] * 64, None, None, None), (2001, [900.0, -900.0] * 32, None, None, None)]
    kept = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v))
    centroids = [v for _, _, v in kept[:16]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for _, i, v in kept]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, k, d, sum(e for _, e, m in found if m == k), sum(e for _, e, _ in found), digest[k]) for i, d, k in found]
    frame = spark.createDataFrame(rows, VECTORS).repartition(5)
    assert sorted(map(tuple, centroid_clusters.cluster_vectors(frame, rounds=rounds).collect())) == sorted(want)
    assert centroid_clusters.cluster_vectors(frame.where("false")).isEmpty()


def test_wide_columns_and_large_values(spark):
    levels = np.array([[0, 5], [1 << 26, 5], [-(1 << 26), 7]])
    centroids = np.array([[3, 4], [1 << 26, 0]])
    assert centroid_clusters.table_distances(levels, centroids).tolist() == [[sum((int(a) - int(b)) ** 2 for a, b in zip(v, c)) for c in centroids] for v in levels]
    frame = spark.createDataFrame([(1, [1e9] * 64, None, None, None)], VECTORS)
    with pytest.raises(Exception, match="too large to cluster"):
        centroid_clusters.cluster_vectors(frame).collect()


@pytest.mark.parametrize(("width", "blocks"), [(16, (8192, 131_072, 4096)), (16, (3, 50, 20)), (1100, (8192, 131_072, 64))])
def test_nearest_equal_all_distances(spark, monkeypatch, width, blocks):
    for name, value in zip(("QUERY_BLOCK", "CANDIDATE_BLOCK", "CANDIDATE_STEP"), blocks):
        monkeypatch.setattr(nearest_vectors, name, value)
    rows = made_up_vectors(300, width)
    rows += [(3000, [0.0] * width, None, None, None), (None, rows[0][1], None, None, None), (4000, [1.0, 2.0], None, None, None), (4001, [1.0, 4.0], None, None, None)]
    usable = [(i, np.array(v, float)) for i, v, *_ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    want = []
    for n, (i, v) in enumerate(usable):
        if i % 5 == 0:
            others = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for m, (j, w) in enumerate(usable) if m != n and len(w) == len(v))
            want += [(i, rank, j, d) for rank, (d, j) in enumerate(others[:10], 1)]
    frame = spark.createDataFrame(rows, VECTORS)
    asked = frame.vec_id % 5 == 0
    got = sorted(map(tuple, nearest_vectors.nearest_vectors(frame, asked).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(want)], rel=1e-12)
    assert nearest_vectors.nearest_vectors(frame.where("false"), asked).isEmpty()


def plain_resample(docs, target, percent, min_words, longest, buckets=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *features(t)) for i, t in docs]
    s, t = (np.bincount([b for own in part for b in own], minlength=buckets) for part in ([f for *_, f in found], [features(x)[1] for x in target]))
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + buckets) / ((a + 1) * (t.sum() + buckets)))) for a, b in zip(s.tolist(), t.tolist())]
    rows = []
    for i, words, own in found:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    eligible = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = eligible[: percent * len(eligible) // 100]
    ranks = [(*r[:4], n) for n, r in enumerate(drawn, 1)]
    left = list(rows)
    for r in drawn:
        left.remove(r)
    return ranks + [(*r[:4], None) for r in left]


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (37, 2), (100, 1)])
def test_resampling_equals_a_plain_sort(spark, percent, longest):
    chance = np.random.default_rng(3)
    texts = [" ".join(chance.choice(["Spark", "reads", "ÄRGER", "x9", "d'or", "漢字", "table", "rows"], chance.integers(1, 60))) for _ in range(400)]
    rows = [*enumerate([*texts, None, "", " .,;", "word " * 30_000])]
    rows += [rows[3], rows[3], (None, texts[0])]
    target = ["reads rows of a TABLE", None, "rows, rows!"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, row string, score int").repartition(7)
    got = target_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_resample(rows, target, percent, 20, longest), key=key)


def test_resampling_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert target_resampling.resample(nothing, nothing).isEmpty()
    one = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert target_resampling.resample(one, nothing).first()["rank"] is None
