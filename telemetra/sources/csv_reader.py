"""Spark's own CSV reader over landed files, for trusted landing areas.

When the objects are known to be clean CSV with a header, Spark's
multi-file CSV scan is the cheapest way to read them: it splits files, binds
columns by position to a fixed schema, and with ``FAILFAST`` stops on the
first malformed row. Untrusted areas go through the line judge in
:mod:`telemetra.sources.landing` instead, which reports every bad line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.schema import TELEMETRY_COLUMNS, TELEMETRY_SCHEMA


def read_readings(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType = TELEMETRY_SCHEMA,
    sep: str = ",",
    header: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Typed readings from CSV files, with ``source_file`` = the file's path."""
    df = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", mode)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(paths)
    )
    return df.select(*TELEMETRY_COLUMNS, F.col("_metadata.file_path").alias("source_file"))


def readings_csv_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType = TELEMETRY_SCHEMA,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landing folder as a stream of typed readings, each file read once.

    The stream's checkpoint records which files were consumed. With
    ``archive_dir``, Spark moves each consumed file there (``cleanSource``);
    the move lags one batch behind and keeps the file's full source path.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("recursiveFileLookup", True)
    )
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(landing)
    return df.select(*TELEMETRY_COLUMNS, F.col("_metadata.file_path").alias("source_file"))
