"""Quality rules for documents and for the hosts they come from.

A document's own text decides the base verdict. Failures are then counted per
source, each source's failure rate is shrunk towards the fleet of sources with
a beta prior fitted to all of them, and every document of a source whose
shrunk rate is too high is rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.sources.workspace import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than space and ``\\t`` to ``\\r``."""
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words that lie in a ``width``-word window found twice or more."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        def start_if_repeated(window, k):
            same = lambda other: F.coalesce(F.get(ordered, other)["hash"] == window["hash"], F.lit(False))
            return F.when(same(k - 1) | same(k + 1), window["start"])

        return let(F.array_sort(F.array_compact(F.transform(ordered, start_if_repeated))), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(ordered, repeated))

    def windows(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - width)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(width))))

    return let(words, lambda w: F.when(F.size(w) <= width, F.lit(0).cast("long")).otherwise(let(windows(w), count)))


def document_measures(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """Measures and base verdict added to ``docs``; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    measured = docs.withColumns(
        {
            "n_words": F.size(words_of(text)).cast("long"),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
            "n_repeat_words": repeated_window_words(words_of(text)),
        }
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """``source, n_docs, failure_rate, host_rejected`` for every named source.

    The rate is the posterior mean under a beta prior whose mean and spread
    are those of all sources' rates, weighted by their documents: a source
    with few documents is judged mostly by what is usual.
    """
    hosts = measured.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs"), F.sum("n_failed"), F.sum(rate * F.col("n_failed"))).first()
    n_docs, n_failed, squares = (float(x or 0) for x in total)
    mean = (n_failed + 1) / (n_docs + 2)
    spread = max(squares / max(n_docs, 1.0) - (n_failed / max(n_docs, 1.0)) ** 2, 1e-6)
    weight = min(max(mean * (1 - mean) / spread - 1, 2.0), 1e4)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("source", "n_docs", shrunk.alias("failure_rate"), (shrunk > max_failure_rate).alias("host_rejected"))


def judge_documents(docs: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """``doc_id``, ``source``, measures, ``base_failed`` and ``kept`` per document.

    Documents without a source are judged by their text alone. Repeated rows
    are judged each; an empty table gives no rows.
    """
    measured = materialize(document_measures(docs.select("doc_id", "text", "source")).drop("text"), "quality-measures")
    rejected = host_verdicts(measured, max_failure_rate).where("host_rejected").select("source", "host_rejected")
    judged = measured.join(rejected, "source", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull()).drop("host_rejected")


def keep_good_documents(docs: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were.

    Texts are judged twice, for their sources and then for themselves, which is
    cheaper than keeping a copy of all of them in between.
    """
    judged = materialize(document_measures(docs.select("text", "source")).select("source", "base_failed"), "quality-verdicts")
    rejected = host_verdicts(judged, max_failure_rate).where("host_rejected").select("source")
    measured = document_measures(docs.select(F.struct("*").alias("document"), "text", "source"))
    passing = measured.where(~F.col("base_failed")).join(materialize(rejected, "rejected-sources"), "source", "left_anti")
    return passing.select("document.*")
