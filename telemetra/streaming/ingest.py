"""Incremental ingest: landed objects reach history exactly once.

The stream carries the landing area's listing (``path, size, updated_at``
rows, as a lister drops them). Each batch takes the objects it has not seen
before, reads and judges their lines, records objects holding a bad line as
quarantined, appends the rows of every other object to history as the
batch's own load, records all of them as processed, and optionally archives
the loaded objects. Every write of a batch lands in a folder named after the
batch id and is overwritten on a retry, and the checkpoint records which
listing files were consumed, so stops and restarts neither lose nor repeat
an object.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.schema import LANDING_FILES_SCHEMA, TELEMETRY_COLUMNS
from telemetra.sources.archive import archive_objects
from telemetra.sources.history import with_loaded_at, write_batch
from telemetra.sources.landing import BAD_VERDICTS, judged_lines, read_landing_lines
from telemetra.sources.tables import path_exists
from telemetra.streaming.sinks import overwrite_batch


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing listings streamed from the Parquet files of ``folder``."""
    reader = spark.readStream.schema(LANDING_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    landing: str,
    history: str,
    quarantine: str,
    processed: str,
    archive: str | None = None,
    audit: str | None = None,
) -> None:
    """Ingest one batch of listed objects; safe to repeat for the same id.

    A batch repeated after it was processed, whose objects may have moved by
    then, only finishes archiving.
    """
    spark = batch.sparkSession
    objects = batch.select("path", "size").dropDuplicates(["path"])
    audit = audit or (f"{archive.rstrip('/')}.audit" if archive else None)
    if path_exists(spark, f"{processed.rstrip('/')}/batch={batch_id}/_SUCCESS"):
        _archive_loaded(spark, objects, batch_id, landing, processed, archive, audit)
        return
    if path_exists(spark, processed):
        done = spark.read.parquet(processed).where(F.col("batch") != batch_id).select("path")
        objects = objects.join(done, "path", "left_anti")
    objects = objects.persist(StorageLevel.MEMORY_AND_DISK)

    judged = judged_lines(read_landing_lines(spark, landing, objects))
    bad = (
        judged.where(F.col("verdict").isin(BAD_VERDICTS))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )
    status = objects.join(bad, "path", "left").select(
        "path",
        F.when(F.col("bad_lines").isNotNull(), "quarantined").otherwise("loaded").alias("status"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
    )
    overwrite_batch(status.where(F.col("status") == "quarantined"), quarantine, batch_id)

    rows = (
        judged.join(bad.select("path"), "path", "left_anti")
        .where(F.col("verdict") == "ok")
        .select(*TELEMETRY_COLUMNS, F.col("path").alias("source_file"))
    )
    write_batch(with_loaded_at(rows, _batch_time(spark)), history, f"stream-{batch_id}")
    overwrite_batch(status, processed, batch_id)

    _archive_loaded(spark, objects, batch_id, landing, processed, archive, audit)
    objects.unpersist()


def _archive_loaded(
    spark: SparkSession, objects: DataFrame, batch_id: int, landing: str, processed: str, archive: str | None, audit: str | None
) -> None:
    if archive:
        done = spark.read.parquet(f"{processed.rstrip('/')}/batch={batch_id}")
        loaded = objects.join(done.where(F.col("status") == "loaded").select("path"), "path")
        archive_objects(loaded, landing, archive, None, audit)


def _batch_time(spark: SparkSession):
    import datetime as _dt

    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def start_ingest(
    listings: DataFrame,
    landing: str,
    history: str,
    quarantine: str,
    processed: str,
    checkpoint: str,
    archive: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over a stream of landing listings."""

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, landing, history, quarantine, processed, archive)

    w = listings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
