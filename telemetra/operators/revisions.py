"""How metrics change after they were first reported, and stored ones that are out of date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.metrics import GROUP_KEYS, MEAN_METRICS

_HOUR = 3_600_000_000


def first_run_after(time: Column, hour: int = 20) -> Column:
    """The first scheduled run at or after ``time``: Monday to Friday at ``hour``
    UTC. Counted in microseconds, so the session's time zone does not matter."""
    day = F.ceil((F.unix_micros(time) - hour * _HOUR) / F.lit(24 * _HOUR))
    weekday = F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday; Monday is 0
    day = day + F.when(weekday >= 5, 7 - weekday).otherwise(0)
    return F.timestamp_micros((day * 24 + hour) * _HOUR)


def restated_means(history: DataFrame, metric: str = "avg_speed", hour: int = 20) -> DataFrame:
    """Groups that got rows after a run had first reported them: ``vehicle_id, date,
    first_run, first_value, final_value, later_rows``.

    History is first summed up per group and load, so the window over a group sees
    one row per load.
    """
    value = MEAN_METRICS[metric]
    loads = history.groupBy(*GROUP_KEYS, "loaded_at").agg(F.sum(value).alias("total"), F.count(value).alias("n"), F.count("*").alias("rows"))
    first = first_run_after(F.min("loaded_at").over(Window.partitionBy(*GROUP_KEYS)), hour)
    early = F.col("loaded_at") <= F.col("first_run")
    groups = loads.withColumn("first_run", first).groupBy(*GROUP_KEYS, "first_run").agg(
        F.try_divide(F.sum(F.when(early, F.col("total"))), F.sum(F.when(early, F.col("n")))).alias("first_value"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("final_value"),
        F.coalesce(F.sum(F.when(~early, F.col("rows"))), F.lit(0)).alias("later_rows"),
    )
    return groups.where("later_rows > 0")


def audit_means(stored: DataFrame, history: DataFrame, metric: str = "avg_speed", tolerance: float = 1e-6) -> DataFrame:
    """Compare a stored metric table with history: ``vehicle_id, date, stored_rows,
    history_value, agreeing_rows, status``.

    ``status`` is ``orphan`` when history lacks the group, ``missing`` when the
    table does, ``current`` when every stored row agrees within ``tolerance`` of
    the value, else ``stale``. Null keys match null; null agrees with null, NaN
    with NaN.
    """
    copies = stored.groupBy(F.col("vehicle_id").alias("stored_id"), F.col("date").alias("stored_date"), F.col(metric).alias("stored_value")).agg(F.count("*").alias("copies"))
    groups = history.groupBy(*GROUP_KEYS).agg(F.avg(MEAN_METRICS[metric]).alias("history_value"), F.lit(True).alias("known"))
    pairs = groups.join(copies, F.col("vehicle_id").eqNullSafe(F.col("stored_id")) & F.col("date").eqNullSafe(F.col("stored_date")), "full_outer")
    was, now = F.col("stored_value"), F.col("history_value")
    near = ~F.isnan(was) & ~F.isnan(now) & (F.abs(was - now) <= tolerance * F.abs(now))
    agrees = F.col("known") & (was.eqNullSafe(now) | F.coalesce(near, F.lit(False)))
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    key = [F.when(F.col("known"), F.col(own)).otherwise(F.col(other)).alias(own) for own, other in (("vehicle_id", "stored_id"), ("date", "stored_date"))]
    judged = pairs.select(*key, "history_value", "known", "copies", agrees.alias("agrees")).groupBy(*GROUP_KEYS).agg(
        number(F.col("copies")).alias("stored_rows"), F.max("history_value").alias("history_value"),
        number(F.when(F.col("agrees"), F.col("copies"))).alias("agreeing_rows"), F.max("known").alias("known"),
    )
    status = F.when(F.col("known").isNull(), "orphan").when(F.col("stored_rows") == 0, "missing").when(F.col("agreeing_rows") == F.col("stored_rows"), "current").otherwise("stale")
    return judged.select(*GROUP_KEYS, "stored_rows", "history_value", "agreeing_rows", status.alias("status"))
