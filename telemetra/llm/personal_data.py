"""Personal data in text: fixed patterns, and terms that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Masking them is not enough when the words around them say whose they are, so
the corpus decides which words do: a term's disclosure of an entity is the
share of the entity's information content that seeing the term supplies,

    (log p(entity | term) - log p(entity)) / -log p(entity),

with probabilities from the texts in which they occur near each other. Above
``remove_at`` a term is removed, above ``generalise_at`` it is replaced by its
kind. Equal texts count as one everywhere, and a term needs texts that
are no near-copies of one another, so copies are no evidence.

Everything runs as Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.quality_rules import let, words_of
from telemetra.llm.shingle_links import likely_members, shingles_of
from telemetra.sources.workspace import materialize

#: Patterns by kind, in report order. Possessive repeats and the look-behinds
#: keep matching linear; they change no leftmost match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "remove", "generalise"]
SPAN = "array<struct<kind:int,start:int,end:int>>"
#: Shingle hashes by which near-copies are told.
SKETCH = 64


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


#: What a match must pass besides its pattern; failing matches are dropped.
CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"),
    "card": lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
}


def located(text: Column, pattern: Column, kind: int, valid) -> Column:
    """Spans (code points, end exclusive) of the matches that are ``valid``."""

    def place(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(state: Column, found: Column) -> Column:
            begin = state["at"] + found["gap"]
            end = begin + F.length(found["match"])
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
            spans = F.when(valid(found["match"]), F.array_append(state["spans"], span)).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        pairs = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        return F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, step)["spans"]

    none = F.array().cast(SPAN)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    return let(found, lambda m: F.when(F.exists(m, valid), place(m)).otherwise(none))


def pattern_spans(text: Column) -> Column:
    """Spans of all four kinds, by kind and then by start."""
    hints = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast(SPAN)
    parts = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = located(text, F.lit(pattern), number, CHECKS[kind])
        parts.append(F.when(hints[kind], spans).otherwise(none) if kind in hints else spans)
    return F.concat(*parts)


def repeated_texts(docs: DataFrame) -> DataFrame:
    """``text_key, text, more`` of each text found in several rows, once, with the
    number of further rows. Only rows whose text is likely to be repeated are
    shuffled with their text."""
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("node"), "text")
    several = materialize(texts.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node"), "repeated-texts")
    likely = likely_members(texts, several).select(text_key("text").alias("text_key"), "text")
    return likely.groupBy("text_key").agg(F.first("text").alias("text"), (F.count("*") - 1).alias("more")).where("more > 0")


def near_terms() -> Column:
    """Different pairs of an ``entity`` and a ``term`` near it in ``mentions``."""
    pairs = lambda m: F.transform(m["context"], lambda term: F.struct(m["entity"].alias("entity"), term.alias("term")))
    return F.array_distinct(F.flatten(F.transform("mentions", pairs)))


def term_counts(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``term, n_term``: in how many different texts each word occurs. Counts over
    all rows, less those of the further rows of repeated texts."""
    words = lambda: F.explode(F.array_distinct(words_of(F.lower("text")))).alias("term")
    rows = docs.select(words()).groupBy("term").agg(F.count("*").alias("n"))
    more = repeated.select(words(), "more").groupBy("term").agg((-F.sum("more")).alias("n"))
    return rows.unionByName(more).groupBy("term").agg(F.sum("n").alias("n_term"))


def disclosing_terms(found: DataFrame, docs: DataFrame, min_contexts: int, generalise_at: float) -> DataFrame:
    """``entity, term, disclosure`` of the terms that reveal an entity.

    ``found`` holds the ``mentions`` of each different text (``entity`` and
    ``context``, the words around it), ``docs`` the whole corpus as ``text``. A
    term counts with an entity if it is near it in at least ``min_contexts``
    different texts.
    """
    support = found.select(F.explode(F.array_distinct("mentions.entity")).alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    shared = found.select(F.explode(near_terms()).alias("pair")).groupBy("pair.entity", "pair.term").agg(F.count("*").alias("n_both"))
    shared = materialize(shared.where(F.col("n_both") >= min_contexts).join(support.where(F.col("n_entity") >= min_contexts), "entity"), "entity-terms")
    repeated = materialize(repeated_texts(docs), "text-copies")
    corpus = docs.where(F.col("text").isNotNull()).count() - (repeated.agg(F.sum("more")).first()[0] or 0)
    p_entity = F.col("n_entity") / F.lit(float(max(corpus, 2)))
    p_given = F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))
    disclosure = F.when(p_entity < 1, (F.log(p_given) - F.log(p_entity)) / -F.log(p_entity)).otherwise(F.lit(0.0))
    known = term_counts(docs, repeated).join(shared, "term")
    return known.select("entity", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= generalise_at)


def unlike(sketches: Column, enough: int) -> Column:
    """Up to ``enough`` of the ``sketches`` (smallest shingle hashes of texts) that
    share less than 80 % with one another."""

    def alike(a: Column, b: Column) -> Column:
        least = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
        return F.size(F.array_intersect(F.array_intersect(a, b), least)) >= 0.8 * F.size(least)

    def step(chosen: Column, sketch: Column) -> Column:
        return F.when((F.size(chosen) >= enough) | F.exists(chosen, lambda c: alike(c, sketch)), chosen).otherwise(F.array_append(chosen, sketch))

    return F.aggregate(sketches, F.array().cast("array<array<bigint>>"), step)


def without_near_copies(terms: DataFrame, found: DataFrame, min_contexts: int) -> DataFrame:
    """The ``terms`` that are near their entity in ``min_contexts`` texts which are
    no near-copies of one another."""
    pairs = found.select("text_key", F.explode(near_terms()).alias("pair")).select("text_key", "pair.*")
    pairs = materialize(pairs.join(terms.select("entity", "term"), ["entity", "term"]).distinct(), "term-texts")
    sketch = F.slice(shingles_of(F.col("text"), 5), 1, SKETCH).cast("array<bigint>")
    sketches = found.join(pairs.select("text_key").distinct(), "text_key", "left_semi").select("text_key", sketch.alias("sketch")).distinct()
    part = F.pmod(F.xxhash64("text_key"), F.lit(64)).alias("part")
    parts = pairs.join(sketches, "text_key").groupBy("entity", "term", part).agg(unlike(F.collect_set("sketch"), min_contexts).alias("sketches"))
    different = parts.groupBy("entity", "term").agg(unlike(F.flatten(F.collect_list("sketches")), min_contexts).alias("sketches"))
    return terms.join(different.where(F.size("sketches") >= min_contexts), ["entity", "term"], "left_semi")


def term_spans(docs: DataFrame, window: int = 8, min_contexts: int = 3, generalise_at: float = 0.7, remove_at: float = 0.9) -> DataFrame:
    """``text_key, term_spans`` for the texts holding terms that disclose an
    entity they mention. Equal texts have one row."""
    word = r"^\p{L}[\p{L}\p{M}'-]+$"

    def nearest(piece, whole: Column, end: bool) -> Column:
        """The ``window`` whole words next to an entity. Most lie in a short piece of
        the text; where one is cut off or missing there, a longer piece is read."""

        def found(size: int | None) -> Column:
            own = whole if size is None else piece(size)
            words = words_of(F.lower(own))
            return let(words, lambda w: F.slice(F.reverse(w) if end else w, 1, window))

        def enough(size: int) -> Column:
            # one word more than needed, so that the last one needed is whole
            return (F.length(piece(size)) < size) | (F.size(words_of(piece(size))) > window)

        short, long = 24 * window, 512 * window
        return F.when(enough(short), found(short)).when(enough(long), found(long)).otherwise(found(None))

    def mention(text: Column, span: Column) -> Column:
        before = lambda size: F.substring(text, F.greatest(F.lit(1), span["start"] - size + 1), F.least(span["start"], F.lit(size)))
        after = lambda size: F.substring(text, span["end"] + 1, F.lit(size))
        near = F.concat(nearest(before, F.substring(text, F.lit(1), span["start"]), True), nearest(after, F.substring(text, span["end"] + 1, F.length(text)), False))
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return F.struct(value.alias("entity"), F.filter(near, lambda w: w.rlike(word)).alias("context"))

    texts = docs.select("text").withColumn("spans", pattern_spans(F.col("text"))).where(F.size("spans") > 0)
    mentions = texts.select(text_key("text").alias("text_key"), "text", "spans").dropDuplicates(["text_key"])
    found = mentions.select("text_key", "text", F.transform("spans", lambda s: mention(F.col("text"), s)).alias("mentions"))
    found = materialize(found, "personal-mentions")
    terms = materialize(disclosing_terms(found, docs, min_contexts, generalise_at), "likely-terms")
    terms = materialize(without_near_copies(terms, found, min_contexts), "disclosing-terms")
    by_text = found.select("text_key", F.explode("mentions.entity").alias("entity")).join(terms, "entity")
    by_text = by_text.groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure"))
    spelled = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}'-])\Q"), F.col("term"), F.lit(r"\E(?![\p{L}\p{M}'-])"))
    everywhere = lambda kind: located(F.col("text"), F.col("pattern"), KINDS.index(kind), lambda _: F.lit(True))
    spans = F.when(F.col("disclosure") >= remove_at, everywhere("remove")).otherwise(everywhere("generalise"))
    placed = by_text.withColumn("pattern", spelled).join(found.select("text_key", "text"), "text_key")
    return placed.groupBy("text_key").agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("term_spans"))


def count_of(kind: str) -> Column:
    """Number of ``spans`` of one kind."""
    number = F.lit(KINDS.index(kind))
    return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("bigint")


def text_key(text: Column | str) -> Column:
    return F.md5(F.col(text) if isinstance(text, str) else text)


def with_spans(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` in a struct ``document``, with all its ``spans``.

    Spans are ordered by kind (as in ``KINDS``) and start. A null text has
    none. Repeated rows each keep theirs; an empty table gives no rows.
    """
    extra = materialize(term_spans(docs, **thresholds), "term-spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select(F.struct("*").alias("document"), text_key(text).alias("text_key"), pattern_spans(text).alias("spans"))
    joined = marked.join(extra, "text_key", "left")
    return joined.select("document", F.concat("spans", F.coalesce("term_spans", F.array().cast(SPAN))).alias("spans"))


def shown(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with personal data in ``text`` masked, e.g. ``[email]``; removed
    terms leave nothing, generalised ones leave ``[term]``. Where spans overlap,
    the first covers the others. ``n_chars``, if present, follows the text."""
    masks = F.array(*(F.lit(f"[{kind}]") for kind in PATTERNS), F.lit(""), F.lit("[term]"))
    found = with_spans(docs, **thresholds)
    text = F.col("document.text")

    def step(state: Column, span: Column) -> Column:
        clean = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.concat(state["out"], clean, F.get(masks, span["kind"]))
        new = F.struct(span["end"].alias("at"), added.alias("out"))
        covered = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], new).otherwise(covered)

    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    whole = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    masked = F.when(F.size("spans") > 0, whole).otherwise(text)
    changed = found.select("document", masked.alias("masked"))
    values = {"text": F.col("masked"), "n_chars": F.length("masked").cast("bigint")}
    return changed.select(*(values.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
