"""A stream batch that Spark repeats after its objects were archived."""

from __future__ import annotations
from telemetra.streaming.sinks import in_partitions_of


def test_only_touched_partitions_are_read(spark, tmp_path):
    rows = spark.sql("SELECT id, IF(id = 0, NULL, date_add(DATE'2024-06-01', int(id))) AS date FROM range(5)")
    rows.write.partitionBy("date").parquet(f"{tmp_path}/t")
    found = in_partitions_of(spark.read.parquet(f"{tmp_path}/t"), rows.where("id IN (0, 3)"), "date")
    assert {r["id"] for r in found.collect()} == {0, 3}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan
