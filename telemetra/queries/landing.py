"""Queries over the landing area, the archive and the load runs' saved lists.

The landing area is read as two tables: ``landing_files`` (the object listing)
and ``landing_lines`` (the objects' lines). ``archived_files`` lists what the
load runs moved to the archive and ``load_runs`` the list each run saved.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.timefns import archive_key as archive_key_expr
from telemetra.functions.timefns import reading_time, run_stamp, run_stamp_of
from telemetra.sources.landing import header_ok, judge_lines, line_verdicts, scan_readings
from telemetra.sources.tables import read_parquet_table

# Time of the load run these queries prepare for, as UTC: the landing area
# holds what the run at 2024-06-03 00:00 onward finds.
DEFAULT_RUN_TIME = _dt.datetime(2024, 6, 3, 0, 0, 0)

LANDING_MANIFEST_SQL = """
SELECT path, size, updated_at, '20240603T000000/' || path AS archive_key FROM landing_files
"""
ARCHIVE_KEY_SQL = """
SELECT path, '20240603T000000/' || path AS archive_key FROM landing_files
"""
LANDING_ARCHIVE_RECONCILE_SQL = """
WITH arch AS (
  SELECT source_path, arg_max(archive_key, (archived_at, archive_key)) AS archived_as
  FROM archived_files GROUP BY source_path
), hist AS (SELECT DISTINCT source_file FROM readings)
SELECT f.path, a.archived_as, h.source_file IS NOT NULL AS in_history,
       CASE WHEN a.archived_as IS NOT NULL THEN 'reupload'
            WHEN h.source_file IS NOT NULL THEN 'loaded_not_archived' ELSE 'new' END AS class
FROM landing_files f
LEFT JOIN arch a ON a.source_path = f.path
LEFT JOIN hist h ON h.source_file = f.path
"""
RUN_MANIFEST_STATUS_SQL = """
WITH r AS (
  SELECT run_id, run_ts, path, stage, strftime(run_ts AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') || '/' || path AS key
  FROM load_runs
)
SELECT run_id, max(run_ts) AS run_ts, CAST(count(*) AS BIGINT) AS listed,
       CAST(count(*) FILTER (WHERE stage = 'listed') AS BIGINT) AS at_listed,
       CAST(count(*) FILTER (WHERE stage = 'loaded') AS BIGINT) AS at_loaded,
       CAST(count(*) FILTER (WHERE stage = 'archived') AS BIGINT) AS at_archived,
       CAST(count(a.archive_key) AS BIGINT) AS in_archive,
       count(*) FILTER (WHERE stage = 'archived') = count(*) AS complete
FROM r LEFT JOIN (SELECT DISTINCT archive_key FROM archived_files) a ON a.archive_key = r.key
GROUP BY run_id
"""
ARCHIVE_AUDIT_SQL = """
WITH runs AS (
  SELECT path, strftime(run_ts AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS stamp FROM load_runs WHERE stage = 'archived'
)
SELECT 'archive_only' AS side, a.source_path AS path, a.run_stamp
FROM archived_files a
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.path = a.source_path AND r.stamp = a.run_stamp)
UNION ALL
SELECT 'run_only', r.path, r.stamp
FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM archived_files a WHERE a.archive_key = r.stamp || '/' || r.path)
"""


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "landing_files").select("path", "size", "updated_at")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "landing_lines").select("path", "line_number", "line")


def manifest(files: DataFrame, stamp: str | None) -> DataFrame:
    """The object listing with each object's archive key under ``stamp``."""
    return files.select("path", "size", "updated_at", archive_key_expr("path", stamp).alias("archive_key"))


def landing_manifest(
    spark: SparkSession, tables_dir: str, run_time: _dt.datetime | None = DEFAULT_RUN_TIME
) -> DataFrame:
    """Every object waiting in the landing area, with its archive key for the run."""
    return manifest(_files(spark, tables_dir), run_stamp_of(run_time))


def archive_key(
    spark: SparkSession, tables_dir: str, run_time: _dt.datetime | None = DEFAULT_RUN_TIME
) -> DataFrame:
    """Each landing object's archive key: run stamp + '/' + its relative name."""
    stamp = run_stamp_of(run_time)
    return _files(spark, tables_dir).select("path", archive_key_expr("path", stamp).alias("archive_key"))


def landing_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line judged header, blank, ok, field_count or bad_value."""
    return line_verdicts(_lines(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed telemetry rows of every landing object free of bad lines.

    ``strict=True`` makes any bad line fail the whole scan instead, as a load
    does.
    """
    return scan_readings(_lines(spark, tables_dir), strict=strict)


def file_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing object: line counts by verdict, header check, vehicles, time range."""
    files = _files(spark, tables_dir)
    judged = judge_lines(_lines(spark, tables_dir))
    rt = reading_time("date", "hour", "minute")
    ok = F.col("verdict") == "ok"

    def n_of(v):
        return F.count(F.when(F.col("verdict") == v, 1)).alias(f"{v}_lines")

    stats = judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_number") == 1, header_ok(F.col("line")))).alias("header_ok"),
        n_of("ok"),
        n_of("field_count"),
        n_of("bad_value"),
        n_of("blank"),
        F.count_distinct(F.when(ok, F.col("vehicle_id"))).alias("vehicles"),
        F.min(F.when(ok, rt)).alias("first_reading"),
        F.max(F.when(ok, rt)).alias("last_reading"),
    )
    out = files.join(stats, "path", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "path",
        "size",
        F.coalesce("lines", zero).alias("lines"),
        "header_ok",
        F.coalesce("ok_lines", zero).alias("ok_lines"),
        F.coalesce("field_count_lines", zero).alias("field_count_lines"),
        F.coalesce("bad_value_lines", zero).alias("bad_value_lines"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
        F.coalesce(F.col("vehicles").cast("long"), zero).alias("vehicles"),
        "first_reading",
        "last_reading",
    )


def landing_archive_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each landing object: new, loaded but not archived, or a re-upload."""
    files = _files(spark, tables_dir).select("path")
    arch = read_parquet_table(spark, tables_dir, "archived_files")
    latest_arch = arch.groupBy(F.col("source_path").alias("path")).agg(
        F.max(F.struct("archived_at", "archive_key"))["archive_key"].alias("archived_as")
    )
    hist = (
        read_parquet_table(spark, tables_dir, "readings")
        .select(F.col("source_file").alias("path"))
        .distinct()
        .withColumn("__in", F.lit(True))
    )
    out = files.join(latest_arch, "path", "left").join(hist, "path", "left")
    in_hist = F.coalesce(F.col("__in"), F.lit(False))
    cls = (
        F.when(F.col("archived_as").isNotNull(), "reupload")
        .when(in_hist, "loaded_not_archived")
        .otherwise("new")
    )
    return out.select("path", "archived_as", in_hist.alias("in_history"), cls.alias("class"))


def run_manifest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load run: objects listed, how many reached each stage, and completion."""
    runs = read_parquet_table(spark, tables_dir, "load_runs")
    keys = (
        read_parquet_table(spark, tables_dir, "archived_files")
        .select(F.col("archive_key").alias("__key"))
        .distinct()
        .withColumn("__hit", F.lit(1))
    )
    keyed = runs.withColumn("__key", F.concat(run_stamp("run_ts"), F.lit("/"), F.col("path")))
    joined = keyed.join(keys, "__key", "left")

    def at(stage):
        return F.count(F.when(F.col("stage") == stage, 1)).alias(f"at_{stage}")

    agg = joined.groupBy("run_id").agg(
        F.max("run_ts").alias("run_ts"),
        F.count(F.lit(1)).alias("listed"),
        at("listed"),
        at("loaded"),
        at("archived"),
        F.count("__hit").alias("in_archive"),
    )
    return agg.select(
        "run_id",
        "run_ts",
        "listed",
        "at_listed",
        "at_loaded",
        "at_archived",
        "in_archive",
        (F.col("at_archived") == F.col("listed")).alias("complete"),
    )


def archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived objects no run recorded, and recorded archivings with no archive entry."""
    arch = read_parquet_table(spark, tables_dir, "archived_files")
    runs = (
        read_parquet_table(spark, tables_dir, "load_runs")
        .where(F.col("stage") == "archived")
        .select("path", run_stamp("run_ts").alias("stamp"))
    )
    archive_only = arch.join(
        runs,
        (arch["source_path"] == runs["path"]) & (arch["run_stamp"] == runs["stamp"]),
        "left_anti",
    ).select(F.lit("archive_only").alias("side"), F.col("source_path").alias("path"), "run_stamp")
    keyed = runs.withColumn("__key", F.concat("stamp", F.lit("/"), "path"))
    run_only = keyed.join(
        arch.select("archive_key"), keyed["__key"] == arch["archive_key"], "left_anti"
    ).select(F.lit("run_only").alias("side"), "path", F.col("stamp").alias("run_stamp"))
    return archive_only.unionByName(run_only)


ARCHIVE_SIZE_RECONCILE_SQL = """
SELECT a.archive_key, a.source_path, a.size AS archived_size, l.size AS listed_size,
       a.size = l.size AS sizes_equal, l.size - a.size AS missing_bytes
FROM archived_files a LEFT JOIN run_listings l ON l.run_stamp = a.run_stamp AND l.path = a.source_path
"""


def archive_size_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every archived object against the one its run listed, to find cut moves."""
    listed = read_parquet_table(spark, tables_dir, "run_listings").select(
        "run_stamp", F.col("path").alias("source_path"), F.col("size").alias("listed_size")
    )
    archived = read_parquet_table(spark, tables_dir, "archived_files").withColumnRenamed("size", "archived_size")
    return archived.join(listed, ["run_stamp", "source_path"], "left").select(
        "archive_key",
        "source_path",
        "archived_size",
        "listed_size",
        (F.col("archived_size") == F.col("listed_size")).alias("sizes_equal"),
        (F.col("listed_size") - F.col("archived_size")).alias("missing_bytes"),
    )
