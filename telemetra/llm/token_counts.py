"""Token counts of documents without building their token ids.

A BPE tokenizer splits text into pre-tokens and merges inside each. So the
pieces of a pre-token are counted once for the whole corpus, and a document's
count is the sum over its pre-tokens of frequency times pieces.

The pre-tokens found in most documents (at most ``common`` of them) make up
nearly all of a text; their counts are broadcast and summed where the text is
read. Only the others are joined by a shuffle.
"""

from __future__ import annotations

import functools
import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.bpe import broadcast_file, tokenizer_path
from telemetra.sources.workspace import materialize


class PreTokenizer:
    """Splits text as a lower-casing word-level BPE file does, and counts the
    pieces of single pre-tokens with the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        config = json.loads(content)
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
        split = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split" or not split["invert"]:
            raise ValueError("not a lower-casing word-level BPE tokenizer")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in config["added_tokens"]))
        self.words = regex.compile(split["pattern"]["Regex"])
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.normalizer = None
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer.encode_special_tokens = True

    def split(self, text: str) -> tuple[Counter, int]:
        """Pre-token frequencies and the number of special tokens in a text."""
        from unicodedata import normalize

        parts = self.special.split(text) if "<|" in text else [text]
        found: Counter = Counter()
        for part in parts:
            # each character is lower-cased by itself: no final sigma
            lowered = normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            found.update(self.words.findall(lowered))
        return found, len(parts) - 1

    def pieces(self, pre_tokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(pre_tokens, add_special_tokens=False)]


@functools.lru_cache(maxsize=2)
def _pre_tokenizer(content: bytes) -> PreTokenizer:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PreTokenizer(content)


def piece_counts(docs: DataFrame, content) -> DataFrame:
    """``pre_token, n_docs, n_pieces`` for every distinct pre-token of ``text``."""

    def split(batches):
        import pyarrow as pa

        splitter = _pre_tokenizer(content.value)
        for batch in batches:
            seen: Counter = Counter()
            for text in batch.column(0):
                seen.update(splitter.split(text.as_py() or "")[0].keys())
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["pre_token", "n_docs"])

    def count(batches):
        import pyarrow as pa

        splitter = _pre_tokenizer(content.value)
        for batch in batches:
            counts = pa.array(splitter.pieces(batch.column(0).to_pylist()), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], ["pre_token", "n_docs", "n_pieces"])

    found = docs.select("text").mapInArrow(split, "pre_token string, n_docs bigint")
    distinct = found.groupBy("pre_token").agg(F.sum("n_docs").alias("n_docs"))
    return distinct.mapInArrow(count, "pre_token string, n_docs bigint, n_pieces int")


def most_common(vocabulary: DataFrame, most: int) -> DataFrame:
    """The pre-tokens found in most documents: at most ``most``, chosen by a
    least number of documents, which a small histogram gives."""
    level = F.floor(8 * F.log2("n_docs")).cast("int")
    sizes = vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # a few hundred rows
    total, least = 0, None
    for r in sizes:
        total += r["count"]
        if total > most:
            break
        least = r["level"]
    return vocabulary.where(F.lit(False) if least is None else level >= least)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, common: int = 300_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` per row of ``docs``.

    Counts equal the ``tokenizers`` library's without begin and end tokens; a
    special string inside a text is one token. A null text is an empty one, a
    repeated row is counted each time, an empty table gives no rows.
    """
    spark = docs.sparkSession
    content = broadcast_file(spark, tokenizer or tokenizer_path("word_bpe_49k.json"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    vocabulary = materialize(piece_counts(texts, content), "piece-counts")
    top = most_common(vocabulary, common).select("pre_token", "n_pieces").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top["pre_token"].to_pylist(), top["n_pieces"].to_pylist())))

    def sum_common(batches):
        import pyarrow as pa

        splitter, pieces = _pre_tokenizer(content.value), known.value
        for batch in batches:
            totals, rare, frequencies = [], [], []
            for text in batch.column(2):
                found, total = splitter.split(text.as_py())
                others = []
                for pre_token, n in found.items():
                    k = pieces.get(pre_token)
                    if k is None:
                        others.append((pre_token, n))
                    else:
                        total += k * n
                totals.append(total)
                rare.append([t for t, _ in others])
                frequencies.append([n for _, n in others])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(t.as_py().encode()) for t in batch.column(2)], pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(rare, pa.list_(pa.string())), pa.array(frequencies, pa.list_(pa.int32()))],
                ["row", "doc_id", "n_bytes", "n_tokens", "rare", "frequencies"],
            )

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    split = materialize(
        numbered.mapInArrow(sum_common, "row bigint, doc_id bigint, n_bytes bigint, n_tokens bigint, rare array<string>, frequencies array<int>"),
        "common-token-counts",
    )
    pairs = split.select("row", F.explode(F.arrays_zip("rare", "frequencies")).alias("pair"))
    pairs = pairs.select("row", F.col("pair.rare").alias("pre_token"), F.col("pair.frequencies").alias("n"))
    others = pairs.join(vocabulary.select("pre_token", "n_pieces"), "pre_token").groupBy("row").agg(F.sum(F.col("n") * F.col("n_pieces")).alias("n_rare"))
    total = F.col("n_tokens") + F.coalesce("n_rare", F.lit(0))
    return split.drop("rare", "frequencies").join(others, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"))
