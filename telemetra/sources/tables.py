"""Reading and writing the telemetry tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory). Catalog tables are used when a name is registered in
the session catalog. Writers pass ``format`` and options straight to Spark, so
any file system Spark can reach works the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemetra.schema import HISTORY_SCHEMA, conform
from telemetra.sources.workspace import delete_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_history(spark: SparkSession, tables_dir: str, name: str = "readings") -> DataFrame:
    """The history table with its twelve columns in table order."""
    return conform(read_parquet_table(spark, tables_dir, name), HISTORY_SCHEMA)


def read_table(
    spark: SparkSession,
    source: str,
    view: str | None = None,
    format: str | None = None,
    schema: T.StructType | str | None = None,
    **options,
) -> DataFrame:
    """Load a table by catalog name or by path and optionally expose it to SQL.

    A name known to the catalog is read with ``spark.table``; anything else is
    loaded as a path with ``format`` (Parquet by default).
    """
    if format is None and _is_catalog_table(spark, source):
        df = spark.table(source)
    else:
        reader = spark.read.format(format or "parquet").options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(source)
    if schema is not None and isinstance(schema, T.StructType):
        df = conform(df, schema)
    if view:
        df.createOrReplaceTempView(view)
    return df


def _is_catalog_table(spark: SparkSession, name: str) -> bool:
    if "/" in name or ":" in name:
        return False
    try:
        return spark.catalog.tableExists(name)
    except Exception:
        return False


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None, format: str = "parquet") -> None:
    """Append rows, creating the dataset when absent. No key is enforced."""
    w = df.write.mode("append").format(format)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace a dataset's whole content with ``df``, which may read ``path``.

    ``df`` is written to a sibling folder first, and copied over when complete. A
    stop during the copy leaves the sibling; :func:`finish_replace` then copies it
    again, so a table is never lost. Readers that must not notice the change need
    a named table (:mod:`telemetra.sources.catalog`).
    """
    spark = df.sparkSession
    df.write.mode("overwrite").format(format).save(_next(path))
    spark.read.format(format).load(_next(path)).write.mode("overwrite").format(format).save(path)
    delete_path(spark, _next(path))


def _next(path: str) -> str:
    return f"{path.rstrip('/')}.__next"


def finish_replace(spark: SparkSession, path: str, format: str = "parquet") -> None:
    """Finish a replacement that stopped half way. Call it before reading a table
    that an earlier run may have been replacing."""
    if path_exists(spark, f"{_next(path)}/_SUCCESS") and not path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        spark.read.format(format).load(_next(path)).write.mode("overwrite").format(format).save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], format: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; keep all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(format)
        .save(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and fs.getFileStatus(p).isFile()


def register_tables(spark: SparkSession, tables_dir: str, prefix: str, names: list[str]) -> str:
    """Register each ``<name>.parquet`` of a table folder in a fresh database.

    Returns the database's name, which starts with ``prefix``. The tables are
    external: the catalog points at the files and nothing is copied. Existing
    databases and tables are left alone; a table without a file stays absent.
    """
    database = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{database}`")
    for name in names:
        if path_exists(spark, table_path(tables_dir, name)):
            table = f"{database}.{name}"
            spark.catalog.createTable(table, path=table_path(tables_dir, name), source="parquet")
            if any(c.isPartition for c in spark.catalog.listColumns(table)):
                spark.catalog.recoverPartitions(table)  # until then it reads as empty
    return database


def register_views(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Expose each ``<name>.parquet`` of a table folder as a temporary view."""
    for name in names:
        read_parquet_table(spark, tables_dir, name).createOrReplaceTempView(name)
