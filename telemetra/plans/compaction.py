"""Merging the many small files of a named table into few per date."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.catalog import finish_replacements, quoted, replace_named


def compact_table(spark: SparkSession, name: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite a table with a ``date`` column so that the rows of a date lie in one
    file, plus one for every ``rows_per_file`` rows, and files hold whole ranges of
    dates. Rows stay as they are; readers are switched at once.

    Large dates are cut into blocks of about equal size. The blocks of all dates
    are range-partitioned, so a file never holds part of a small date.
    """
    finish_replacements(spark, name.rpartition(".")[0] or spark.catalog.currentDatabase())
    table = spark.table(quoted(name))
    sizes = table.groupBy("date").agg(F.count("*").alias("n"))  # one row per calendar day
    total = sizes.agg(F.sum("n")).first()[0] or 0
    blocks = sizes.select(F.col("date").alias("day"), (F.floor(F.col("n") / rows_per_file) + 1).alias("blocks"))
    block = F.pmod(F.xxhash64(*table.columns), F.col("blocks"))
    dealt = table.join(F.broadcast(blocks), F.col("date").eqNullSafe(F.col("day"))).withColumn("block", block)
    ordered = dealt.repartitionByRange(max(1, math.ceil(total / rows_per_file)), "date", "block")
    replace_named(ordered.select(*table.columns), name)


def stored_dates(spark: SparkSession, name: str) -> DataFrame:
    """``date, rows, source_files, data_files`` as a history table is stored."""
    rows = spark.table(quoted(name)).select("date", "source_file", F.col("_metadata.file_path").alias("file"))
    return rows.groupBy("date").agg(F.count("*").alias("rows"), F.count_distinct("source_file").alias("source_files"), F.count_distinct("file").alias("data_files"))
