"""Undoing loads: their rows leave history, their files wait to be loaded again."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefns import utc_instant
from telemetra.plans.repair import replace_history
from telemetra.schema import HISTORY_COLUMNS
from telemetra.sources.archive import return_objects
from telemetra.sources.catalog import finish_replacements, quoted, replace_named
from telemetra.sources.landing import list_landing
from telemetra.sources.workspace import materialize

#: Table of the moves that a rollback has begun; empty when it has ended.
MOVES = "rollback_moves"


def _finish_moves(spark: SparkSession, name: str, after: _dt.datetime, archive: str, landing: str) -> None:
    """Complete the moves of a rollback to the same time that had stopped."""
    if not spark.catalog.tableExists(quoted(name)):
        return
    other = spark.table(quoted(name)).where(F.col("after") != F.lit(after)).first()
    if other:
        raise ValueError(f"a rollback to {other['after']} has stopped half way; run it again first")
    return_objects(spark.table(quoted(name)), archive, landing)


def undone_files(history: DataFrame, archived: DataFrame, after: _dt.datetime) -> DataFrame:
    """``path, rows_removed, rows_kept, archive_key`` of every file that lost rows or
    was archived after ``after``. Of several such copies of a file, the last counts."""
    late = F.coalesce(F.col("loaded_at") > F.lit(after), F.lit(False))
    files = history.groupBy(F.col("source_file").alias("path")).agg(F.count_if(late).alias("rows_removed"), F.count_if(~late).alias("rows_kept"))
    copies = archived.where(F.col("archived_at") > F.lit(after)).groupBy(F.col("source_path").alias("path"))
    objects = copies.agg(F.max(F.struct("archived_at", "archive_key"))["archive_key"].alias("archive_key"))
    both = files.join(objects, "path", "full_outer").where("rows_removed > 0 OR archive_key IS NOT NULL")
    return both.select("path", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_removed", "rows_kept")), "archive_key")


def roll_back_loads(spark: SparkSession, database: str, after: _dt.datetime, archived: DataFrame, archive: str, landing: str) -> DataFrame:
    """Undo every load after the time ``after``.

    Rows loaded later leave ``history``; ``latest`` and the metrics are corrected
    with it. An object archived later (``archived``: ``archive_key, source_path,
    archived_at``) returns to its path in the landing area, unless history still
    holds rows of the file or another object waits there.

    Objects move first and history changes last, so a run that stopped is completed
    by running it again. Returns ``path, rows_removed, rows_kept, waiting`` for each
    file concerned.
    """
    finish_replacements(spark, database)
    after, moves = utc_instant(after), f"{database}.{MOVES}"
    _finish_moves(spark, moves, after, archive, landing)
    history = spark.table(quoted(f"{database}.history")).select(*HISTORY_COLUMNS)
    files = materialize(undone_files(history, archived, after), "undone-files")
    free = files.where("archive_key IS NOT NULL AND rows_kept = 0").join(list_landing(spark, landing), "path", "left_anti")
    replace_named(free.select("archive_key", "path", F.lit(after).alias("after")), moves)
    return_objects(spark.table(quoted(moves)), archive, landing)
    late = F.coalesce(F.col("loaded_at") > F.lit(after), F.lit(False))
    none = spark.table(quoted(moves)).where("false")
    if files.where("rows_removed > 0").isEmpty():
        replace_named(none, moves)
    else:
        replace_history(spark, database, history.where(~late), history.where(late), {MOVES: none})
    waiting = list_landing(spark, landing).select("path", F.lit(True).alias("found"))
    return files.join(waiting, "path", "left").select("path", "rows_removed", "rows_kept", F.coalesce("found", F.lit(False)).alias("waiting"))
