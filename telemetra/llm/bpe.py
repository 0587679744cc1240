"""Byte-level BPE encoding with the vocabulary of a ``tokenizers`` JSON file.

Ids are those the ``tokenizers`` library gives for the file, special strings
inside a text included. The merges run in ``tiktoken``, which encodes the same
vocabulary several times faster on text full of unseen words.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
from pyspark.sql import SparkSession

#: How byte-level BPE splits a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str):
    """A vocabulary file's bytes (a few MB at most) as a broadcast variable, so
    that executors need no path of their own."""
    with open(path, "rb") as fh:
        return spark.sparkContext.broadcast(fh.read())


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=4)
def byte_level_encoding(content: bytes):
    """A ``tiktoken`` encoding for the JSON file's content."""
    import tiktoken

    config = json.loads(content)
    splitter = config["pre_tokenizer"]
    if config["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    to_byte = _byte_of_char()
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in config["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=4)
def _library(content: bytes):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content.decode())


def byte_level_ids(content: bytes, text: str) -> np.ndarray:
    """Token ids of a text. ``tiktoken`` gives up on runs of around a million white
    space characters; the slower ``tokenizers`` library encodes such texts."""
    try:
        return byte_level_encoding(content).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_library(content).encode(text, add_special_tokens=False).ids, np.uint32)
