"""One function per query over the tables folder: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (
    centroid_clusters,
    embedding_links,
    language_id,
    nearest_vectors,
    packing,
    page_text,
    personal_data,
    piece_encoding,
    quality_rules,
    shingle_links,
    target_resampling,
    token_counts,
    warc,
)
from telemetra.llm.bpe import tokenizer_path
from telemetra.sources.workspace import new_workspace


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in 2048-token sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = piece_encoding.encode_texts(_table(spark, tables_dir, "documents"), model, with_decoded=True)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", exact.alias("decodes_to_text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of document and source rules."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def token_counts_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = token_counts.count_tokens(_table(spark, tables_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.with_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < len(personal_data.PATTERNS))
    counts = [personal_data.count_of(kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    digest = F.sha2(personal_data.shown(base), 256).alias("base_sha256")
    return found.select("document.doc_id", *counts, digest, personal_data.shown(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    extracted = page_text.extract_text(_table(spark, tables_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_shared_lines")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the vectors of each label."""
    return embedding_links.link_embeddings(_table(spark, tables_dir, "embeddings"), similarity=0.93)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to."""
    folder = new_workspace(spark, "page-archives")
    manifest = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    field = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), field).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 90 % overlap of their three-word shingles."""
    return shingle_links.link_documents(_table(spark, tables_dir, "documents"), width=3, percent=90)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster after three rounds with 16 centroids."""
    return centroid_clusters.cluster_vectors(_table(spark, tables_dir, "embeddings"), count=16, rounds=3)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return nearest_vectors.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, count=10)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return target_resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=10)
