"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept: poor texts go, then texts in no
known language, then near-duplicates; personal data is masked; what is left is
packed. Between stages the documents are written as Parquet under the shared
checkpoint folder, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.llm import language_id, packing, personal_data, quality_rules, shingle_links
from telemetra.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the text rules, and those of failing sources."""
    return quality_rules.keep_good_documents(docs)


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    return shingle_links.keep_one_per_group(docs, width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and the terms that give it away."""
    return personal_data.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in 2048-token sequences, ids included."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_identified),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
