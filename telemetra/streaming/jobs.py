"""Structured Streaming jobs over a stream of history rows or landed objects.

Each ``start_*`` function takes a streaming DataFrame, the tables it keeps and
a checkpoint folder, and returns the started query. No watermark is used:
late rows are never dropped and state never expires, because every metric is
defined over all rows that ever arrived. Progress (and aggregation state,
where Spark keeps it) lives in the checkpoint, so a stopped query restarted
on the same checkpoint resumes without repeating or losing a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.timefns import reading_time
from telemetra.operators import metrics as M
from telemetra.operators.series import points as collapse_points
from telemetra.operators.series import trips_from_points
from telemetra.plans.latest import merge_latest
from telemetra.queries.dedupe import dedupe_history
from telemetra.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from telemetra.sources.tables import is_file
from telemetra.streaming.sinks import in_partitions_of, overwrite_batch, rewrite_partitions, staged_overwrite, upsert_partitioned

# Hash buckets that spread vehicles over the trip tables' partitions.
TRIP_BUCKETS = 64
DEFAULT_SPEED_LIMIT = 130.0
DEFAULT_TRIP_GAP_MINUTES = 10


def history_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """History rows streamed from the Parquet files of ``folder``, which may be
    partitioned, or from a single file of that name."""
    if is_file(spark, folder):
        folder = f"{folder[:-1]}[{folder[-1]}]"  # a stream takes folders and patterns; this one matches the file only
    reader = spark.readStream.schema(HISTORY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*HISTORY_COLUMNS)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ------------------------------------------------------------------ latest


def start_latest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``target`` holding each vehicle's newest reading after every batch.

    The table is the state: each batch is merged into it by the recency
    order, which is idempotent and order-independent, so a late, older
    reading never displaces a newer one and a replayed batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, target)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


# ------------------------------------------------------------------ metrics


def start_daily_means(stream: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running means per (vehicle_id, date) kept in the metric tables.

    Spark keeps the running sums and counts per group in its state store and
    emits each changed group's new means; the batch upserts them.
    """
    agg = stream.groupBy("vehicle_id", "date").agg(
        *[F.avg(col).alias(name) for name, col in M.MEAN_METRICS.items()]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        upsert_partitioned(batch, f"{sink_dir}/daily_means", M.GROUP_KEYS, "date")
        for name in M.MEAN_METRICS:
            upsert_partitioned(batch.select(*M.GROUP_KEYS, name), f"{sink_dir}/{name}", M.GROUP_KEYS, "date")
        batch.unpersist()

    return _start(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def start_gas_distinct(stream: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Exact distinct gas-composition count per (vehicle_id, date), kept current.

    The state of a group is its set of distinct labels, so a repeated or late
    label never counts twice.
    """
    agg = stream.groupBy("vehicle_id", "date").agg(
        F.size(F.collect_set("gas_composition")).cast("long").alias("gas_composition_count")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_partitioned(batch, f"{sink_dir}/gas_composition_count", M.GROUP_KEYS, "date")

    return _start(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def start_metric_refresh(stream: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """After each batch, recompute all four metrics for the dates it touched.

    Arrived rows are kept by batch and date; a batch's dates (null included)
    are recomputed from every arrived row of those dates and replace those
    dates in the wide and per-metric tables.
    """
    seen = f"{sink_dir}/arrived"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        overwrite_batch(batch, seen, batch_id, "date")
        arrived = spark.read.schema(HISTORY_SCHEMA).option("basePath", seen).parquet(seen)
        rows = in_partitions_of(arrived, batch, "date")
        wide = M.daily_metrics(rows, M.ALL_METRICS).persist()
        _replace_dates(wide, f"{sink_dir}/daily_metrics")
        for name in M.ALL_METRICS:
            _replace_dates(wide.select(*M.GROUP_KEYS, name), f"{sink_dir}/{name}")
        wide.unpersist()

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)


def _replace_dates(rows: DataFrame, path: str) -> None:
    staged_overwrite(rows, path, "date")


# ------------------------------------------------------------------ dedupe and alerts


def start_dedupe(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep one row per distinct reading, carrying its earliest load.

    Copies share their date, so each batch rewrites only the date partitions
    it touches, deduplicating stored and new rows together.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rewrite_partitions(dedupe_history(batch), target, "date", dedupe_history)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def start_overspeed_alerts(
    stream: DataFrame, target: str, checkpoint: str, limit: float = DEFAULT_SPEED_LIMIT, available_now: bool = True
) -> StreamingQuery:
    """Append one alert per reading above ``limit`` to a Parquet file sink.

    A stateless filter into the file sink, whose commit log makes each alert
    appear exactly once across restarts.
    """
    alerts = stream.where(F.col("speed").isNotNull() & (F.col("speed") > F.lit(limit))).select(
        "vehicle_id", "date", "hour", "minute", "speed", "source_file", "loaded_at"
    )
    return _start(alerts.writeStream.format("parquet").outputMode("append").option("path", target), checkpoint, available_now)


# ------------------------------------------------------------------ windows


def start_tumbling_speed(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ten-minute tumbling windows per vehicle by reading time, kept current."""
    timed = stream.where(
        F.col("vehicle_id").isNotNull() & F.col("date").isNotNull() & F.col("hour").isNotNull() & F.col("minute").isNotNull()
    )
    start = F.make_timestamp_ntz(
        F.year("date"), F.month("date"), F.dayofmonth("date"),
        F.col("hour").cast("int"), (F.col("minute") - F.col("minute") % 10).cast("int"), F.lit(0),
    )
    valid = F.col("hour").between(0, 23) & F.col("minute").between(0, 59)
    start = F.when(valid, start).otherwise(reading_time())
    agg = timed.groupBy("vehicle_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "vehicle_id",
            "window_start",
            F.timestamp_add("MINUTE", F.lit(10), F.col("window_start")).alias("window_end"),
            "readings",
            "avg_speed",
            F.to_date("window_start").alias("window_date"),
        )
        upsert_partitioned(rows, target, ["vehicle_id", "window_start"], "window_date")

    return _start(agg.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now)


def start_hourly_fleet_counts(stream: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Readings and exact distinct vehicles per (date, hour), kept current.

    The state lives in two tables partitioned by date instead of in Spark's
    state store, so no state row grows with the fleet: the distinct
    (date, hour, vehicle_id) triples seen so far, and each batch's row counts
    per (date, hour). After a batch, the counts of the dates it touched are
    recomputed from both and replace those dates in ``counts``. Every write
    is keyed by the batch id or is a set union, so a replayed batch changes
    nothing, and a vehicle seen again in a later batch is not counted twice.
    """
    seen = f"{sink_dir}/seen_vehicles"
    logged = f"{sink_dir}/batch_counts"
    counts = f"{sink_dir}/counts"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        triples = batch.select("date", "hour", "vehicle_id").distinct()
        rewrite_partitions(triples, seen, "date", lambda df: df.distinct())
        per_hour = batch.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("n"))
        overwrite_batch(per_hour, logged, batch_id, "date")
        all_counts = in_partitions_of(spark.read.option("basePath", logged).parquet(logged), batch, "date")
        readings = all_counts.groupBy("date", "hour").agg(F.sum("n").cast("long").alias("readings"))
        vehicles = in_partitions_of(spark.read.parquet(seen), batch, "date").groupBy("date", "hour").agg(
            F.count("vehicle_id").alias("vehicles")
        )
        cond = [readings["date"].eqNullSafe(vehicles["date"]), readings["hour"].eqNullSafe(vehicles["hour"])]
        rows = readings.join(vehicles, cond, "left").select(
            readings["date"], readings["hour"], "readings", F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles")
        )
        staged_overwrite(rows, counts, "date")

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)


# ------------------------------------------------------------------ trips


def start_trip_sessions(
    stream: DataFrame, sink_dir: str, checkpoint: str, gap_minutes: int = DEFAULT_TRIP_GAP_MINUTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Trips per vehicle, recomputed for the vehicles each batch touches.

    Each batch's rows are collapsed to per-minute points (counts, speed sums,
    maxima) and logged under the batch id, bucketed by vehicle. The trips of
    every touched bucket are then rebuilt from all logged points of that
    bucket, so a late row can extend a trip or join two, and a replayed batch
    rewrites the same log folder and the same trips.
    """
    log = f"{sink_dir}/points"
    trips_path = f"{sink_dir}/trips"

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = collapse_points(
            batch,
            {"n": F.count(F.lit(1)), "speed_sum": F.sum("speed"), "speed_n": F.count("speed"), "speed_max": F.max("speed")},
            [],
        ).withColumn("bucket", F.pmod(F.xxhash64("vehicle_id"), F.lit(TRIP_BUCKETS)))
        overwrite_batch(pts, log, batch_id, "bucket")
        buckets = pts.select("bucket").distinct()
        logged = spark.read.option("basePath", log).parquet(log).drop("batch")
        logged = logged.join(F.broadcast(buckets), "bucket", "left_semi")
        merged = logged.groupBy("bucket", "vehicle_id", "reading_time", "t").agg(
            F.sum("n").alias("n"), F.sum("speed_sum").alias("speed_sum"),
            F.sum("speed_n").alias("speed_n"), F.max("speed_max").alias("speed_max"),
        )
        trips = trips_from_points(merged, gap_minutes).withColumn(
            "bucket", F.pmod(F.xxhash64("vehicle_id"), F.lit(TRIP_BUCKETS))
        )
        staged_overwrite(trips, trips_path, "bucket")

    return _start(stream.writeStream.foreachBatch(rebuild), checkpoint, available_now)
