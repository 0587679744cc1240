"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from telemetra.llm import shingle_links


def brute_force(rows, width, percent):
    """``{(doc_id, n_shingles, component_id)}`` by comparing every pair."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        whole = {tuple(words)} if words else set()
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or whole)
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def near_copies(count, seed, vocabulary=400):
    """Made-up texts: two families of near-copies, unrelated ones and odd rows."""
    chance = random.Random(seed)
    families = [[f"w{chance.randrange(vocabulary)}" for _ in range(n)] for n in (60, 200)]
    rows = [(1000, None), (1001, ""), (1002, " \t "), (1003, "one"), (1004, "ONE"), (1005, "two words")]
    for doc_id in range(count):
        words = list(families[doc_id % 2])
        for _ in range(chance.randrange(6)):
            words[chance.randrange(len(words))] = f"x{chance.randrange(9999)}"
        rows.append((doc_id, " ".join(words if doc_id % 7 else chance.sample(words, 30))))
    return rows + [rows[-1]]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 512), (5, 80, 512), (3, 90, 16), (5, 80, 16)])
def test_same_groups_as_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(shingle_links, "BLOCK", block)  # small blocks: clusters are cut up
    rows = near_copies(120, seed=width)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(map(tuple, shingle_links.link_documents(docs, width, percent).collect()))
    assert got == brute_force(rows, width, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (1, text, "b"), (1, text, "b"), (2, "other words here", None), (None, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    kept = shingle_links.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text, "b"), (2, "other words here", None), (None, None, "c")], key=str)


def test_different_rows_with_one_id_both_stay(spark):
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(40))
    rows = [(1, text("a"), "x"), (1, text("b"), "x"), (2, text("b"), "y"), (None, text("c"), "x"), (None, text("d"), "x"), (None, text("d"), "y"), (5, None, "x"), (6, None, "x")]
    kept = shingle_links.keep_one_per_group(spark.createDataFrame(rows, "doc_id int, text string, key string")).collect()
    assert sorted((r["text"] or "")[:1] for r in kept) == ["", "", "a", "b", "c", "d"]
    assert {(r["doc_id"], r["text"]) for r in kept} >= {(1, text("a")), (2, text("b")), (5, None), (6, None)}


def test_large_sets_are_compared_in_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_links, "ELEMENTS", 500)
    rows = near_copies(60, seed=9)
    got = shingle_links.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 90)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert shingle_links.link_documents(docs).collect() == []
