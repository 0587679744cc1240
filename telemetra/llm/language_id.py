"""Language identification of texts that may switch language between words.

A linear-chain conditional random field labels every word. Its features are
the word itself (a learned lexicon), its affixes and its character n-grams; its
transitions say how likely a text stays in its language. Forward-backward gives
each word's language probabilities, whose mean over the text decides.

The field is trained with numpy on a bounded sample of labelled texts, cut
into runs and joined into code-switched ones, and sent to the executors, which
label whole texts.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}+")
UNDECIDED = "und"
#: Feature weights are kept in so many rows, by hash.
ROWS = 1 << 18
PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Distinct words whose scores a Python worker remembers.
REMEMBERED = 400_000
#: Words whose features a worker holds at once.
WORDS = 20_000


def features_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and how many each word has.

    Features are the word itself and its 2- to 4-grams between border marks; an
    n-gram with a mark is an affix.
    """
    marked = "".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass")
    points = np.append(np.frombuffer(marked, "<u4").astype(np.uint64), np.zeros(3, np.uint64))
    sizes = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1])
    left = np.repeat(ends, sizes) - place  # letters up to the end of the word
    hashes, present = np.zeros((len(place), 4), np.uint64), np.zeros((len(place), 4), bool)
    gram = points[: len(place)]
    for n in (2, 3, 4):
        gram = gram * PRIME + points[n - 1 : n - 1 + len(place)]
        hashes[:, n - 1], present[:, n - 1] = gram, left >= n
    spread = (points[: len(place)] * PRIME) ^ (points[: len(place)] << np.uint64(7))
    turned = spread * np.cumprod(np.full(len(place), PRIME), dtype=np.uint64)[np.repeat(sizes, sizes) - left]
    hashes[ends - sizes, 0], present[ends - sizes, 0] = np.add.reduceat(turned, ends - sizes), True
    hashes = (hashes + np.arange(4, dtype=np.uint64)) * PRIME
    hashes = (hashes ^ (hashes >> np.uint64(32))) * PRIME
    return (hashes[present] >> np.uint64(46)).astype(np.int64), np.add.reduceat(present.sum(axis=1), ends - sizes)


class WordField:
    """The conditional random field: feature weights and transitions."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((ROWS, len(labels)), np.float32)
        self.moves = np.zeros((len(labels), len(labels)))

    def scores(self, words: list[str]) -> np.ndarray:
        """Score of each label for each word, by its features alone."""
        rows, starts, scale = self._rows(words)
        return np.add.reduceat(self.weights[rows], starts) * scale[:, None]

    @staticmethod
    def _rows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, sizes = features_of(words)
        return rows, np.cumsum(sizes) - sizes, (1 / np.sqrt(sizes)).astype(np.float32)

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Label probabilities of each word by forward-backward.

        Texts must come longest first; ``scores`` holds the first words of all
        texts, then the second words, and so on, so that all texts advance
        together and no padding is needed.
        """
        return self._passes(scores, lengths)[0]

    def _passes(self, scores: np.ndarray, lengths: np.ndarray):
        """Marginals, and what the forward and backward pass carry."""
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        starts = np.cumsum(active) - active
        moves = np.exp(self.moves - self.moves.max()).astype(scores.dtype)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        state = np.ones((active[0], len(moves)), scores.dtype) / len(moves)
        for start, count in zip(starts.tolist(), active.tolist()):
            state = (state[:count] @ moves if start else state) * local[start : start + count]
            state /= state.sum(axis=1, keepdims=True)
            ahead[start : start + count] = state
        for start, count, before in zip(starts[:0:-1].tolist(), active[:0:-1].tolist(), starts[-2::-1].tolist()):
            state = (local[start : start + count] * behind[start : start + count]) @ moves.T
            behind[before : before + count] = state / state.sum(axis=1, keepdims=True)
        joint = ahead * behind
        return joint / joint.sum(axis=1, keepdims=True), ahead, local * behind, moves

    def _expected_moves(self, ahead: np.ndarray, carried: np.ndarray, moves: np.ndarray, texts: int) -> np.ndarray:
        """Expected number of each transition in equally long texts."""
        pair = ahead[:-texts, :, None] * moves * carried[texts:, None]
        return (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def fit(self, words: list[str], gold: np.ndarray, length: int = 64, batch: int = 64, rounds: int = 3, rate: float = 0.3) -> None:
        """Maximise the likelihood of labelled words, cut into equally long chains."""
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        rows, starts, scale = self._rows(list(distinct))
        sizes = np.diff(np.append(starts, len(rows)))
        chains = len(words) // length
        word = np.array([distinct[w] for w in words[: chains * length]]).reshape(chains, length)
        gold = gold[: chains * length].reshape(chains, length)
        seen, seen_moves = np.full(self.weights.shape, 1e-2, np.float32), np.full(self.moves.shape, 1e-2)
        order = np.random.default_rng(0)
        for _ in range(rounds):
            for part in np.array_split(order.permutation(chains), max(1, chains // batch)):
                own, place = np.unique(word[part].T.ravel(), return_inverse=True)  # all first words, all second ones, ...
                used = np.repeat(starts[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
                used, first = rows[used], np.cumsum(sizes[own]) - sizes[own]
                scores = (np.add.reduceat(self.weights[used], first) * scale[own, None])[place].astype(np.float64)
                found, ahead, carried, moves = self._passes(scores, np.full(len(part), length))
                moved = self._expected_moves(ahead, carried, moves, len(part))
                found[np.arange(len(found)), gold[part].T.ravel()] -= 1
                slope = np.zeros((len(own), len(self.labels)))
                np.add.at(slope, place, found / len(part))
                touched, at = np.unique(used, return_inverse=True)
                total = np.zeros((len(touched), len(self.labels)), np.float32)
                np.add.at(total, at, np.repeat((slope * scale[own, None]).astype(np.float32), sizes[own], axis=0))
                seen[touched] += total**2
                self.weights[touched] -= rate * total / np.sqrt(seen[touched])
                np.subtract.at(moved, (gold[part][:, :-1].ravel(), gold[part][:, 1:].ravel()), 1)
                seen_moves += (moved / len(part)) ** 2
                self.moves -= rate * moved / len(part) / np.sqrt(seen_moves)


def switched_words(runs: dict[str, list[str]], total: int, stay: float = 0.8) -> tuple[list[str], np.ndarray]:
    """``total`` words in runs of each language, and their labels."""
    chance = np.random.default_rng(0)
    labels = sorted(runs)
    shuffled = [[runs[label][i] for i in chance.permutation(len(runs[label]))] for label in labels]
    words, gold, used, at = [], [], [0] * len(labels), 0
    while len(words) < total:
        if chance.random() > stay:
            at = int(chance.integers(len(labels)))
        part = shuffled[at][used[at] % len(shuffled[at])].split(" ")
        used[at] += 1
        words += part
        gold += [at] * len(part)
    return words, np.array(gold)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def word_runs(labelled: DataFrame, sample_rows: int, words: int, length: int = 16) -> DataFrame:
    """``lang, run``: runs of up to ``length`` lower-case words, joined by a space.

    They come from ``sample_rows`` different texts of each language and make up
    at most ``words`` words of each. Texts and runs are picked by hash. Only the
    keys of texts are ranked; each chosen text is then cut up where it is read.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.xxhash64("text").alias("key"), "text")
    by_key = F.dense_rank().over(Window.partitionBy("lang").orderBy("key"))
    chosen = usable.select("lang", "key").withColumn("rank", by_key).where(F.col("rank") <= sample_rows).select("lang", "key").distinct()
    found = usable.join(F.broadcast(chosen), ["lang", "key"])  # sample_rows per language at most
    own = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    cut = lambda w: F.transform(F.sequence(F.lit(0), F.floor((F.size(w) - 1) / length).cast("int")), lambda i: F.array_join(F.slice(w, i * length + 1, length), " "))
    runs = found.select("lang", "key", own.alias("words")).select("lang", "key", F.posexplode(cut(F.col("words"))).alias("place", "run"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("key", "place"), "run"))
    return runs.withColumn("rank", rank).where(F.col("rank") <= words // length).select("lang", "run")


def train(labelled: DataFrame, sample_rows: int = 2000, words: int = 400_000) -> WordField:
    """Fit a field to ``text, lang`` rows.

    Of each language at most ``sample_rows`` different texts are used, chosen by
    the hash of the text, and ``words`` words altogether. Rows without a
    language or without a letter teach nothing.
    """
    found: dict[str, list[str]] = {}
    runs = word_runs(labelled, sample_rows, words // 2).toArrow()
    for lang, run in zip(runs["lang"].to_pylist(), runs["run"].to_pylist()):
        found.setdefault(lang, []).append(run)
    field = WordField(sorted(found))
    if len(found) > 1:
        field.fit(*switched_words({label: sorted(runs) for label, runs in found.items()}, words))
    return field


class Labeller:
    """Applies a field to texts, remembering the scores of words."""

    def __init__(self, field: WordField):
        self.field, self.place, self.scores = field, {}, np.zeros((0, len(field.labels)), np.float32)

    def _look_up(self, words: list[str]) -> np.ndarray:
        place = self.place
        new = [w for w in dict.fromkeys(words) if w not in place]
        if new:
            if len(place) > REMEMBERED:
                place.clear()
                new, self.scores = list(dict.fromkeys(words)), self.scores[:0]
            place.update(zip(new, range(len(place), len(place) + len(new))))
            # a few words at a time, since each has many features
            self.scores = np.concatenate([self.scores, *(self.field.scores(new[i : i + WORDS]) for i in range(0, len(new), WORDS))])
        return np.fromiter(map(place.__getitem__, words), np.int64, len(words))

    def shares(self, texts: list[str]) -> np.ndarray:
        """Share of each label in each text; zeros for a text without a letter."""
        result = np.zeros((len(texts), len(self.field.labels)))
        words, lengths = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = words_of(text)
            lengths[i] = len(own)
            words += own
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        if len(order) and self.field.labels:
            place, starts, sizes = self._look_up(words), np.cumsum(lengths) - lengths, lengths[order]
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            text = np.repeat(np.arange(len(order)), sizes)
            by_step = np.lexsort((text, step))
            place = place[(starts[order][text] + step)[by_step]]
            found = self.field.marginals(self.scores[place], sizes)
            for label in range(found.shape[1]):
                result[order, label] = np.bincount(text[by_step], found[:, label], len(order)) / sizes
        return result


def identify_languages(docs: DataFrame, field: WordField, batch_chars: int = 3_000_000) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its share of the words, 0 to 1) to ``docs``.

    A null text, and one without a letter, is ``und`` with score 0. Ties go to
    the first label in order. Repeated rows are labelled each; an empty table
    gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def label(batches):
        import pyarrow as pa

        labeller = Labeller(shared.value)
        names = np.array([*shared.value.labels, UNDECIDED], object)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            start, size, cuts = 0, 0, []
            for i, text in enumerate(texts):
                size += len(text)
                if size >= batch_chars or i + 1 == len(texts):
                    cuts.append((start, i + 1))
                    start, size = i + 1, 0
            shares = np.concatenate([labeller.shares(texts[a:b]) for a, b in cuts]) if cuts else np.zeros((0, len(names) - 1))
            top = shares.max(axis=1, initial=0)
            best = np.where(top > 0, shares.argmax(axis=1) if shares.shape[1] else 0, len(names) - 1)
            kept = [c for i, c in enumerate(batch.columns) if i not in drop]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names[best], pa.string()), pa.array(np.minimum(top, 1.0))], [*keep, "lang_pred", "score"])

    drop: set[int] = {i for i, c in enumerate(docs.columns) if c in ("lang_pred", "score")}
    keep = [c for c in docs.columns if c not in ("lang_pred", "score")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in keep)
    return docs.mapInArrow(label, f"{fields}, lang_pred string, score double")


def keep_identified(docs: DataFrame, min_score: float = 0.4, field: WordField | None = None) -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with their columns as
    they were: those without a letter go, and those of which no language has
    ``min_score`` of the words. Without a ``field``, one is trained on the rows'
    own ``lang``; if that teaches no language, texts cannot be judged, which is
    an error.
    """
    field = field or train(docs)
    if not field.labels and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no text has a language in lang: pass a field trained on labelled texts")
    labelled = identify_languages(docs.select("text", F.struct("*").alias("document")), field)
    return labelled.where((F.col("lang_pred") != UNDECIDED) & (F.col("score") >= min_score)).select("document.*")
