"""Tables kept by name in the session catalog.

A table's files lie in a version folder of their own under the database's
location. Replacing a table writes a new version and then points the name at
it, which is a single change in the catalog: a reader, or a restart after a stop,
finds all of the old files or all of the new ones. Old versions stay on disk for
readers that still use them; remove them with the storage's own retention rules.

Several tables of a database change together by :func:`replace_together`: all new
files are written first, then noted in the table ``pending_versions``, then shown
one after the other. Jobs call :func:`finish_replacements` before they read, so a
change that stopped while it was being shown is completed first.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


PENDING = "pending_versions"
#: Partition column of tables that grow by whole sections; see :func:`ensure_sectioned`.
SECTION = "section"


def quoted(name: str) -> str:
    """A ``database.table`` name for use in SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")


def new_version(spark: SparkSession, name: str) -> str:
    """A folder for the next files of table ``name``."""
    database, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{location.rstrip('/')}/{table}/version-{uuid.uuid4().hex[:12]}"


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(quoted(name)) if c.isPartition]


def append_named(df: DataFrame, name: str) -> None:
    """Add rows to a table, creating it when absent. Columns go by name."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(quoted(name)):
        replace_named(df, name)
        return
    df.select(*(F.col(f"`{c}`") for c in spark.table(quoted(name)).columns)).write.insertInto(quoted(name))


def replace_named(df: DataFrame, name: str) -> None:
    """Make ``df`` the whole content of a table, creating it when absent.

    ``df`` may read the table itself. A table that is partitioned in the catalog
    keeps its partitions' places there, so it cannot be switched at once and is
    refused.
    """
    switch_version(df.sparkSession, name, write_version(df, name))


def write_version(df: DataFrame, name: str) -> str:
    """Write ``df`` as a new version of table ``name``, not shown yet; its folder."""
    spark = df.sparkSession
    if spark.catalog.tableExists(quoted(name)) and partition_columns(spark, name):
        raise ValueError(f"{name} is partitioned in the catalog and cannot be replaced at once")
    folder = new_version(spark, name)
    df.write.parquet(folder)
    return folder


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def switch_version(spark: SparkSession, name: str, folder: str) -> None:
    """Point table ``name`` at the complete files in ``folder``, creating it when absent."""
    if spark.catalog.tableExists(quoted(name)):
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION {_literal(folder)}")
        spark.catalog.refreshTable(quoted(name))
    else:
        spark.catalog.createTable(quoted(name), path=folder, source="parquet")


def ensure_sectioned(spark: SparkSession, name: str, columns: str) -> None:
    """Create a table that grows by whole sections, when absent. Each section is a
    partition with a folder of its own, so adding one rewrites no other."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}, {SECTION} STRING) USING parquet PARTITIONED BY ({SECTION})")


def sections(spark: SparkSession, name: str) -> list[str]:
    """The sections of a table, one for each job that added to it."""
    return [r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()]


def _switch_section(spark: SparkSession, name: str, section: str, folder: str) -> None:
    part = f"PARTITION ({SECTION} = {_literal(section)})"
    spark.sql(f"ALTER TABLE {quoted(name)} ADD IF NOT EXISTS {part} LOCATION {_literal(folder)}")
    spark.sql(f"ALTER TABLE {quoted(name)} {part} SET LOCATION {_literal(folder)}")
    spark.catalog.refreshTable(quoted(name))


def replace_together(spark: SparkSession, database: str, tables: Mapping[str, DataFrame], parts: Mapping[tuple[str, str], DataFrame] | None = None) -> None:
    """Replace whole ``tables``, and single sections of others (``parts``, by table
    and section), as one change: after a stop, all of it happens or none."""
    versions = [(table, None, write_version(df, f"{database}.{table}")) for table, df in tables.items()]
    for (table, section), df in (parts or {}).items():
        folder = new_version(spark, f"{database}.{table}")
        df.write.parquet(folder)
        versions.append((table, section, folder))
    noted = spark.createDataFrame(versions, "table_name string, section string, folder string")
    replace_named(noted.coalesce(1), f"{database}.{PENDING}")
    finish_replacements(spark, database)


def finish_replacements(spark: SparkSession, database: str) -> None:
    """Show the new versions that a change of several tables has noted, if any."""
    pending = f"{database}.{PENDING}"
    if not spark.catalog.tableExists(quoted(pending)):
        return
    versions = spark.table(quoted(pending)).collect()  # one row per table or section of one change
    for table, section, folder in versions:
        if section is None:
            switch_version(spark, f"{database}.{table}", folder)
        else:
            _switch_section(spark, f"{database}.{table}", section, folder)
    if versions:
        replace_named(spark.table(quoted(pending)).where("false"), pending)
