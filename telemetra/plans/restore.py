"""Rebuilding history from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.snapshot import latest_of_history
from telemetra.schema import HISTORY_COLUMNS, TELEMETRY_COLUMNS
from telemetra.sources.catalog import ensure_database, finish_replacements, quoted, replace_named
from telemetra.sources.landing import judged_lines, list_landing, read_landing_lines


def archived_readings(spark: SparkSession, archive: str, quoted_breaks: bool = True) -> DataFrame:
    """The readings of all objects of the archive, as the loads appended them.

    An object's key is ``<run stamp>/<source path>``: the stamp names the load's
    time in UTC. Lines that a load would reject are not readings. Use
    ``quoted_breaks=False`` if the archive holds salvaged objects, in whose bad
    lines a quote may stay open.
    """
    lines = judged_lines(read_landing_lines(spark, archive, list_landing(spark, archive), quoted_breaks))
    cut = F.instr("path", "/")
    loaded = F.to_timestamp(F.concat(F.substring("path", F.lit(1), cut - 1), F.lit("Z")), "yyyyMMdd'T'HHmmssX")
    source = F.substring("path", cut + 1, F.length("path"))
    return lines.where("verdict = 'ok'").select(*TELEMETRY_COLUMNS, source.alias("source_file"), loaded.alias("loaded_at"))


def restore_history(spark: SparkSession, archive: str, database: str, quoted_breaks: bool = True) -> DataFrame:
    """Replace ``history`` of a database with the archive's readings, then
    ``latest`` with what follows from them. Returns the restored history.

    Readings that were moved to a cold table come back, too; move them again or drop
    that table, or they count twice.
    """
    ensure_database(spark, database)
    finish_replacements(spark, database)
    replace_named(archived_readings(spark, archive, quoted_breaks), f"{database}.history")
    history = spark.table(quoted(f"{database}.history")).select(*HISTORY_COLUMNS)
    replace_named(latest_of_history(history), f"{database}.latest")
    return history
