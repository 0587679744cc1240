"""Document operators on small made-up rows: nulls, empty and long texts, repeated
rows, empty tables and extra columns."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from telemetra.llm import language_id, packing, personal_data, piece_encoding, quality_rules, queries, token_counts

TEXTS = [
    None,
    "",
    " \t\n",
    "one two three one two three",
    "Größe 漢字 🙂 <|endoftext|> İstanbul ΟΔΟΣ\r\nx",
    "a  b   c\n\n  ½ ﬁ",
    "long " * 5000,
    "mail jane.doe@example.org or +49 170 1234567",  # made up for the test
]
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, node string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", None, len(t or ""), "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_packing_keeps_every_token_once(docs, nothing):
    placed = packing.pack_documents(docs, capacity=256, with_ids=True).collect()
    tokenizer = library("byte_bpe_50k.json")
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in placed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        pieces = pieces[:: 2 if doc_id == 3 else 1]  # the repeated row is packed twice
        assert [i for r in pieces for i in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in sorted(placed, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256
    assert packing.pack_documents(nothing).isEmpty()


def test_very_long_white_space_is_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    placed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert sum(r["length"] for r in placed) == len(library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids) + 1


def test_pieces_lose_earlier_places(spark):
    pieces = spark.createDataFrame([(5, "x", 1), (3, "y", 2)], "length bigint, offset string, sequence_id int")
    assert sorted((r["length"], r["offset"]) for r in packing.pack_pieces(pieces.coalesce(1), 8).collect()) == [(3, 5), (5, 0)]


def test_sum_of_squares_takes_the_best_open_gap():
    def plain(lengths, capacity):
        gaps, places = [], []
        for length in lengths:
            squares = lambda g: sum(g.count(x) ** 2 for x in set(g) if x)
            choices = [(squares([*gaps[:i], gap - length, *gaps[i + 1 :]]), gap) for i, gap in enumerate(gaps) if gap >= length]
            if choices:
                gap = min(choices)[1]
                at = max(i for i, g in enumerate(gaps) if g == gap)
                gaps[at] -= length
            else:
                gaps.append(capacity - length)
                gap = capacity
            places.append(capacity - gap)
        return places, len(gaps)

    chance = np.random.default_rng(4)
    for _ in range(20):
        lengths = np.sort(chance.integers(1, 13, 40))[::-1]
        sequence, offset = packing.sum_of_squares(lengths, 12)
        assert (offset.tolist(), sequence.max() + 1) == plain(lengths.tolist(), 12)


def test_token_counts_equal_the_library(docs, nothing):
    tokenizer = library("word_bpe_49k.json")
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)]
    for common in (0, 5, 300_000):  # all pre-tokens joined, or all summed where they are read
        got = token_counts.count_tokens(docs, common=common).collect()
        assert sorted(map(tuple, got)) == sorted([*want, want[3]])
    assert token_counts.count_tokens(nothing).isEmpty()


def test_pieces_equal_the_library_and_decode(docs, nothing):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = piece_encoding.decode_ids(piece_encoding.encode_texts(docs, model), model).collect()
    own = piece_encoding.piece_model(open(model, "rb").read())
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r["ids"] == own.library.encode(TEXTS[r["doc_id"]] or "")
        assert r["decoded"] == (TEXTS[r["doc_id"]] or "")
    assert piece_encoding.encode_texts(nothing, model).isEmpty()


def test_quality_rules_reject_failing_sources(spark, docs, nothing):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good, "fine", None, 0, "") for i in range(40)] + [(100 + i, good if i < 2 else "short", "poor", None, 0, "") for i in range(40)]
    rows += [(200, good, None, None, 0, "")]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(40), 200]
    judged = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert (judged[0]["n_words"], judged[3]["n_repeat_words"], judged[6]["n_repeat_words"]) == (0, 6, 5000)
    assert quality_rules.judge_documents(nothing).isEmpty()


def test_personal_data_and_the_terms_that_reveal_it(spark, docs, nothing):
    # made-up people: only one of them is ever mentioned with a zeppelin
    rows = [(i, f"note {i} of many kinds, as the zeppelin owner jane@example.org said today", "s", None, 0, "") for i in range(6)]
    rows += [(10 + i, f"note {i} of many other kinds, as the owner bob{i}@example.org said today", "s", None, 0, "") for i in range(30)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean[0] == "note 0 of many kinds, as the  owner [email] said today"
    assert clean[10] == "note 0 of many other kinds, as the owner [email] said today"
    masked = personal_data.sanitise(docs)
    assert masked.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert texts[0] is None and texts[6] == TEXTS[6] and texts[7] == "mail [email] or [phone]"
    assert personal_data.sanitise(nothing).isEmpty()


def test_terms_beside_an_entity_are_whole_words(spark):
    # made-up people; long words push the telling one far away from the address
    filler = lambda i: " ".join(f"{c}{i}" * 60 for c in "abcdef")
    rows = [f"{i} zeppelins {filler(i)} jane@example.org {filler(i)} gondola {i}" for i in range(6)] + [f"{filler(50 + i)} bob{i}@example.org {filler(i)}" for i in range(30)]
    clean = personal_data.sanitise(spark.createDataFrame([(i, t, "s", None, 0, "") for i, t in enumerate(rows)], SCHEMA)).collect()
    assert not any("zeppelins" in r["text"] or "gondola" in r["text"] for r in clean)


def plain_spans(text):
    """Patterns as they are stated, each match judged by itself."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text or "") if good(m[0])]


def test_queries_equal_plain_versions(spark, odd_dir):
    """Quality measures and personal data of a whole table, through the queries."""
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    for r in queries.personal_data_spans(spark, odd_dir).collect():
        want = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in personal_data.PATTERNS] == [sum(s.startswith(k) for s in want) for k in personal_data.PATTERNS]
    for r in queries.document_quality(spark, odd_dir).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (r["base_failed"] and r["kept"])


def test_revealing_terms_are_counted_over_different_texts(spark):
    # made-up people; all texts open alike, and one of them has many copies
    opening = "a long and common opening that all of the letters here have"
    rows = [f"{opening} {i}: ask jane@example.org first. {'so it goes on ' * 8} {i} zeppelin jane@example.org" for i in range(3)]
    rows += [rows[0]] * 200 + [f"{opening} {i}: ask bob{i}@example.org" for i in range(60)]
    rows += [f"{' '.join(f'word{n}' for n in range(80))} gondola ann@example.org {i}" for i in range(50)]
    docs = spark.createDataFrame([(i, t, "s", None, 0, "") for i, t in enumerate(rows)], SCHEMA)
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert not any("zeppelin" in clean[i] for i in range(203))
    assert clean[len(rows) - 1] .endswith("gondola [email] 49")


def test_languages_on_held_out_texts(spark, docs, nothing):
    words = {"en": "the house and water with little children playing".split(), "de": "das haus und wasser mit kleinen kindern spielend".split()}
    chance = np.random.default_rng(0)
    text = lambda lang, n: " ".join(chance.choice(words[lang], n))
    train = [(i, text(lang, 40), None, lang, 0, "") for i in range(60) for lang in words]
    field = language_id.train(spark.createDataFrame(train, SCHEMA), words=5000)
    asked = [(0, text("en", 30), None, None, 0, ""), (1, text("de", 30), None, None, 0, ""), (2, text("en", 5) + " " + text("de", 20), None, None, 0, "")]
    got = language_id.identify_languages(spark.createDataFrame(asked, SCHEMA), field).collect()
    assert [r["lang_pred"] for r in got] == ["en", "de", "de"]
    assert got[2]["score"] == pytest.approx(0.8, abs=0.05)
    numbers = spark.createDataFrame([(1, "½ ²"), (2, "Ⅷ 12 _")], "doc_id bigint, text string")
    assert {r["lang_pred"] for r in language_id.identify_languages(numbers, field).collect()} == {"und"}
    odd = {r["doc_id"]: r for r in language_id.identify_languages(docs, field).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (0, 1, 2))
    assert language_id.identify_languages(nothing, language_id.train(nothing)).isEmpty()
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, language_id.train(nothing)).collect()} == {"und"}


def test_unlabelled_texts_need_a_trained_field(spark, docs, nothing):
    with pytest.raises(ValueError, match="trained on labelled texts"):
        language_id.keep_identified(docs)
    labelled = [(i, text, None, lang, 0, "") for i, (lang, text) in enumerate([("en", "the house and the water"), ("de", "das haus und das wasser")] * 5)]
    field = language_id.train(spark.createDataFrame(labelled, SCHEMA), words=2000)
    asked = spark.createDataFrame([(0, "the water and the house", None, None, 0, ""), (1, "123", None, None, 0, "")], SCHEMA)
    assert [r["doc_id"] for r in language_id.keep_identified(asked, field=field).collect()] == [0]
    assert language_id.keep_identified(nothing).isEmpty()


def test_forward_backward_equals_all_paths():
    import itertools

    field = language_id.WordField(["a", "b"])
    field.moves = np.array([[0.5, -0.3], [0.1, 0.9]])
    scores = np.random.default_rng(1).normal(size=(4, 2))
    paths = {p: np.exp(sum(scores[i, s] for i, s in enumerate(p)) + sum(field.moves[a, b] for a, b in zip(p, p[1:]))) for p in itertools.product((0, 1), repeat=4)}
    want = [[sum(v for p, v in paths.items() if p[i] == s) / sum(paths.values()) for s in (0, 1)] for i in range(4)]
    assert np.allclose(field.marginals(scores, np.array([4])), want)
