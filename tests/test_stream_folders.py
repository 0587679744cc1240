"""Streams read a table of part files like a table in one file."""

from __future__ import annotations

from telemetra.queries import streams


def test_table_as_a_folder_of_files(spark, small_dir, tmp_path):
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    readings.repartition(3).write.parquet(f"{tmp_path}/readings.parquet")
    one, many = (streams.stream_overspeed_alerts(spark, d) for d in (small_dir, str(tmp_path)))
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).isEmpty()
