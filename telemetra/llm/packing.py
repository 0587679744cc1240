"""Packing documents into fixed-length training sequences.

Pieces go to sequences by the sum-of-squares rule: among the open sequences a
piece fits into, it takes one from the residual gap that leaves the sum over
all gaps of (open sequences with that gap) squared smallest. Keeping the gaps
evenly spread leaves a partner for every later piece. Pieces are placed from
long to short, and a new sequence is opened only when none fits.

Each task packs its own share of the pieces. Shares are dealt without a key,
so no source or group of copies makes a share large, and hold tens of
thousands of pieces at the default partition size; a share wastes about two
sequences.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.llm.bpe import broadcast_file, byte_level_ids, tokenizer_path

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    Every length must be between 1 and ``capacity``.
    """
    open_with_gap = np.zeros(capacity + 1, np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    made = 0
    for at, length in enumerate(lengths.tolist()):
        before = open_with_gap[length:]
        after = open_with_gap[: capacity + 1 - length]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if before[0]:
            change[0] = 1 - 2 * before[0]  # a filled sequence leaves the count
        best = int(change.argmin())
        if before[best]:
            gap = length + best
            open_with_gap[gap] -= 1
            chosen = stacks[gap].pop()
        else:
            gap, chosen = capacity, made
            made += 1
        sequence[at], offset[at] = chosen, capacity - gap
        if gap > length:
            open_with_gap[gap - length] += 1
            stacks[gap - length].append(chosen)
    return sequence, offset


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` tokens.

    A document is its ids followed by id 0; a null text is an empty one. Only
    longer documents are cut, into pieces of ``capacity`` tokens of which the
    first may be shorter. ``with_ids`` adds the token ids themselves.
    """
    content = broadcast_file(docs.sparkSession, tokenizer)

    def encode(batches):
        import pyarrow as pa

        for batch in batches:
            rows: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(byte_level_ids(content.value, text.as_py() or ""), 0).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[start:end]
                    for column, value in zip(rows, (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), part)):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(r, k) for r, k in zip(rows, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array([p.astype(np.int32) for p in rows[5]], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    All other columns are kept, but not earlier ones of these names. Repeated
    rows are packed as often as they occur.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        batches = list(batches)
        if not batches:
            return
        share = pa.Table.from_batches(batches)
        plain = [n for n, t in zip(share.column_names, share.schema.types) if n != "length" and not pa.types.is_nested(t)]
        share = share.sort_by([("length", "descending"), *((n, "ascending") for n in plain)])
        sequence, offset = sum_of_squares(share["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 33
        share = share.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))
        yield from share.to_batches(max_chunksize=10_000)

    return pieces.hint("rebalance").mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per sequence with its token ids in order; needs ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and pack them into sequences.

    Returns one row per piece. An empty table gives no rows; other columns of
    ``docs`` are ignored.
    """
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    return pack_pieces(encode_pieces(docs, path, capacity, with_ids), capacity)
