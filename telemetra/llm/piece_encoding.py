"""SentencePiece encoding and decoding of whole tables, in numpy.

Text is cut wherever no piece of the vocabulary spans two neighbouring
characters; what lies between two cuts is a word. Each distinct word is encoded
once. Words of equal length advance together through a Viterbi pass: for every
end position, hashes of the substrings ending there probe the sorted keys of
the pieces, and the best piece is stored as the backpointer.

The vocabulary is one of BPE merges, whose scores rank merges and do not add up
along a path. A path is therefore allowed to put piece b after piece a only if
merging their joint text gives back exactly a and b. Exactly one path is left,
and it has the ids of the ``sentencepiece`` library.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.bpe import broadcast_file

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Inverse of ``BASE`` modulo 2**64, to shift a substring's hash to its start.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Characters encoded in one step of a task.
CHUNK = 500_000
#: Distinct words whose ids a Python worker remembers from step to step.
REMEMBERED = 500_000


def _powers(base: np.uint64, count: int) -> np.ndarray:
    found = np.full(count, base)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def _scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class PieceModel:
    """Pieces of a BPE model file, their hashes and how each was merged."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = sp = SentencePieceProcessor(model_proto=content)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        score_of = {sp.id_to_piece(i): sp.get_score(i) for i in ids}
        self.byte_ids = {int(sp.id_to_piece(i)[1:-1], 16): i for i in range(sp.get_piece_size()) if sp.is_byte(i)}
        self.shown = [self._bytes_of(i) for i in range(sp.get_piece_size())]
        splits = {p: _last_merge(p, score_of) for p in score_of}
        pieces = [p for p, s in splits.items() if s is not None]  # others are never produced
        hashes = np.array([self.hash_of(p) for p in pieces], np.uint64)
        order = hashes.argsort()
        self.keys, pieces = hashes[order], [pieces[i] for i in order]
        place = {p: i for i, p in enumerate(pieces)}
        id_of = {sp.id_to_piece(i): i for i in ids}
        self.ids = np.array([id_of[p] for p in pieces])
        self.lengths = np.array([len(p) for p in pieces])
        self.longest = int(self.lengths.max())
        self.shift = _powers(BASE, self.longest + 1)
        # a character is there from the start: it ranks before every merge
        self.scores = np.array([score_of[p] if len(p) > 1 else np.inf for p in pieces])
        self.left = np.array([place[splits[p][0]] if len(p) > 1 else -1 for p in pieces])
        self.right = np.array([place[splits[p][1]] if len(p) > 1 else -1 for p in pieces])
        letters = sorted({c for p in pieces for c in p})
        self.letter = np.zeros(0x110000, np.int32)  # 0: in no piece
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        pairs = {(ord(a), ord(b)) for p in pieces for a, b in zip(p, p[1:])}
        self.joined[tuple(self.letter[np.array(list(pairs)).T])] = True
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(_scatter(self.keys) >> np.uint64(42)).astype(np.int64)] = True
        self._forget()
        self.known_pairs, self.known_fits = np.full(1 << 21, -1), np.zeros(1 << 21, bool)

    def _forget(self) -> None:
        """Known words: sorted hashes, and where their ids lie in a flat array."""
        self.words, self.word_at, self.word_count, self.word_ids = np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))

    def _bytes_of(self, i: int) -> bytes:
        if self.library.is_byte(i):
            return bytes([int(self.library.id_to_piece(i)[1:-1], 16)])
        if self.library.is_unknown(i):
            return " ⁇ ".encode()
        return b"" if self.library.is_control(i) else self.library.id_to_piece(i).replace(SPACE, " ").encode()

    @staticmethod
    def hash_of(piece: str) -> int:
        points = _scatter(_points(piece).astype(np.uint64) + np.uint64(1))
        return int((points * _powers(BASE, len(points))).sum(dtype=np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of pieces with these hashes, -1 for none."""
        found = np.full(hashes.shape, -1)
        likely = self.maybe[(_scatter(hashes) >> np.uint64(42)).astype(np.int64)]
        asked = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == asked, at, -1)
        return found

    def fits(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of two pieces leaves just these two."""
        pair = before * len(self.keys) + after
        slot = (_scatter(pair.astype(np.uint64)) >> np.uint64(43)).astype(np.int64)
        new = np.flatnonzero(self.known_pairs[slot] != pair)
        result = self.known_fits[slot]
        if len(new):
            result[new] = self._judge(before[new], after[new])
            self.known_pairs[slot[new]], self.known_fits[slot[new]] = pair[new], result[new]
            # of two pairs in one slot the last stays, with its own result
            clash = self.known_pairs[slot[new]] != pair[new]
            self.known_pairs[slot[new][clash]] = -1
        return result

    def _judge(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Goes back through the merges of both pieces. At each state, the pieces
        that touch at the border would have merged if that ranked higher than
        the merge which in fact came next; among equals the leftmost is first."""
        result = np.ones(len(before), bool)
        active, x, y = np.arange(len(before)), before.copy(), after.copy()
        following, on_left = np.full(len(x), -np.inf), np.zeros(len(x), bool)
        while len(active):
            joint = self.find(self.keys[x] + self.keys[y] * self.shift[np.minimum(self.lengths[x], self.longest)])
            score = np.where(joint >= 0, self.scores[joint], -np.inf)
            merges = (joint >= 0) & ((score > following) | ((score == following) & ~on_left))
            result[active[merges]] = False
            on_left = self.scores[x] < self.scores[y]
            following = np.where(on_left, self.scores[x], self.scores[y])
            go = ~merges & np.isfinite(following)
            x, y = np.where(on_left, self.right[x], x)[go], np.where(on_left, y, self.left[y])[go]
            active, following, on_left = active[go], following[go], on_left[go]
        return result

    def _encode_words(self, sums: np.ndarray, back: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Viterbi over words of one length. Returns a matrix of piece places by
        end position: -1 where no piece ends, -2 for an unknown character."""
        piece, size = np.full((len(starts), length + 1), -1), np.zeros((len(starts), length + 1), np.int32)
        for end in range(1, length + 1):
            widths = np.arange(1, min(end, self.longest) + 1)
            begin = starts[:, None] + end - widths
            found = self.find((sums[starts + end][:, None] - sums[begin]) * back[begin])
            word, width = np.nonzero(found >= 0)
            after, before = found[word, width], piece[word, end - 1 - width]
            allowed = (before == -2) | (end - 1 == width)
            ask = np.flatnonzero(~allowed & (before >= 0))
            allowed[ask] = self.fits(before[ask], after[ask])
            best = np.zeros(len(starts), np.int32)
            np.maximum.at(best, word[allowed], (width[allowed] + 1).astype(np.int32))
            size[:, end] = np.maximum(best, 1)
            piece[:, end] = np.where(best > 0, found[np.arange(len(starts)), best - 1], -2)
        ends = np.zeros(piece.shape, bool)
        at, rows = np.full(len(starts), length), np.arange(len(starts))
        while len(rows):
            ends[rows, at] = True
            at = at - size[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        return np.where(ends, piece, -1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        normal = [self.library.normalize(t) if t else "" for t in texts]
        lengths = np.array([len(t) for t in normal], np.int64)
        points = _points("".join(normal)).astype(np.uint64)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        letter = self.letter[points]
        cut = np.append(True, ~self.joined[letter[:-1], letter[1:]])
        text_starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        cut[text_starts] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(points)))
        sums = np.append(np.uint64(0), np.cumsum(_scatter(points + np.uint64(1)) * _powers(BASE, len(points)), dtype=np.uint64))
        back = _powers(INVERSE, len(points))
        words = (sums[starts + sizes] - sums[starts]) * back[starts]
        distinct, first, word = np.unique(words, return_index=True, return_inverse=True)
        tokens, made = [self.word_ids], len(self.word_ids)
        counts, offsets = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        at = np.searchsorted(self.words, distinct)
        known = np.append(self.words, np.uint64(0))[at] == distinct
        known &= at < len(self.words)
        counts[known], offsets[known] = self.word_count[at[known]], self.word_at[at[known]]
        new = np.flatnonzero(~known)
        order = new[np.argsort(sizes[first[new]], kind="stable")]
        for group in np.split(order, np.flatnonzero(np.diff(sizes[first[order]])) + 1) if len(new) else []:
            begin, length = starts[first[group]], int(sizes[first[group[0]]])
            found = self._encode_words(sums, back, begin, length)
            row, end = np.nonzero(found != -1)
            place = found[row, end]
            ids = self.ids[place]
            unknown = np.flatnonzero(place == -2)
            if len(unknown):
                spelled = [[self.byte_ids[b] for b in chr(int(points[begin[row[u]] + end[u] - 1])).encode("utf-8", "replace")] for u in unknown]
                extra = np.array([len(s) for s in spelled])
                times = np.ones(len(ids), np.int64)
                times[unknown] = extra
                ids, row, is_byte = np.repeat(ids, times), np.repeat(row, times), np.repeat(place == -2, times)
                ids[is_byte] = np.concatenate(spelled)
            counts[group] = np.bincount(row, minlength=len(group))
            offsets[group] = made + np.cumsum(counts[group]) - counts[group]
            tokens.append(ids)
            made += len(ids)
        flat = np.concatenate(tokens)
        if len(self.words) + len(new) > REMEMBERED:
            self._forget()
        else:
            self._remember(distinct[new], offsets[new], counts[new], flat)
        times = counts[word]
        ends = np.cumsum(times)
        ids = flat[np.repeat(offsets[word] - (ends - times), times) + np.arange(ends[-1])]
        per_text = np.zeros(len(texts), np.int64)
        np.add.at(per_text, np.searchsorted(np.cumsum(lengths), starts, side="right"), times)
        return ids.astype(np.int32), per_text

    def _remember(self, words: np.ndarray, at: np.ndarray, count: np.ndarray, flat: np.ndarray) -> None:
        words = np.concatenate([self.words, words])
        order = words.argsort()
        self.words, self.word_ids = words[order], flat
        self.word_at, self.word_count = np.concatenate([self.word_at, at])[order], np.concatenate([self.word_count, count])[order]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.shown.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def _last_merge(piece: str, score_of: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that merging joins last to get a piece; None if it never does."""
    parts, last = list(piece), ("", piece)
    while len(parts) > 1:
        scores = [score_of.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        best = max(range(len(scores)), key=scores.__getitem__)
        if scores[best] == -np.inf:
            return None
        last = parts[best], parts[best + 1]
        parts[best : best + 2] = ["".join(last)]
    return last


@functools.lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _chunks(column):
    """Runs of texts of about ``CHUNK`` characters from an Arrow column, and their
    numbers of rows; only one run at a time is held as Python text."""
    part, size = [], 0
    for value in column:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= CHUNK:
            yield len(part), part
            part, size = [], 0
    if part:
        yield len(part), part


def encode_texts(docs: DataFrame, model: str, with_decoded: bool = False) -> DataFrame:
    """``doc_id, text, ids`` for every row of ``docs``, without begin or end ids.

    ``model`` is the path of a SentencePiece BPE model. A null text is an empty
    one, with no ids. Repeated rows are encoded each; an empty table gives none.
    ``with_decoded`` adds what the ids stand for, as :func:`decode_ids` does, but
    in the same pass and with the same copy of the model.
    """
    content = broadcast_file(docs.sparkSession, model)

    def encode(batches):
        import pyarrow as pa

        pieces = piece_model(content.value)
        for batch in batches:
            done = 0
            for size, part in _chunks(batch.column(1)):
                ids, counts = pieces.encode(part)
                ends = np.append(0, np.cumsum(counts))
                columns = [*(c.slice(done, size) for c in batch.columns), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
                if with_decoded:
                    columns.append(pa.array([pieces.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "ids", "decoded"][: len(columns)])
                done += size

    schema = "doc_id bigint, text string, ids array<int>" + (", decoded string" if with_decoded else "")
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``decoded`` to rows with ``ids``, in place of an earlier column of that
    name: the text they stand for. Null ids stand for null."""
    encoded = encoded.drop("decoded")
    content = broadcast_file(encoded.sparkSession, model)

    def decode(batches):
        import pyarrow as pa

        pieces = piece_model(content.value)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in (i.as_py() for i in batch.column("ids"))]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")
