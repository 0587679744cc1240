"""Render history rows back into landing-style CSV objects.

One object per ``source_file``: the header line, then one line per row,
fields in schema order. Null is an empty field; a text is quoted (inner
quotes doubled) when it holds a comma, a quote or a line break, and the
empty text is written ``""`` so that it reads back as empty, not null.
Doubles are written in Java's shortest round-trip form, so they parse back
bit-identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.schema import LANDING_HEADER, MEASURE_COLUMNS, TELEMETRY_COLUMNS
from telemetra.sources.store import open_store


def _text_field(c: Column) -> Column:
    needs_quotes = c.contains(",") | c.contains('"') | c.contains("\r") | c.contains("\n") | (c == "")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def render_line(df: DataFrame) -> Column:
    """The CSV line of each row's ten telemetry columns."""
    fields = []
    for name in TELEMETRY_COLUMNS:
        c = F.col(name)
        if name in ("vehicle_id", "gas_composition"):
            fields.append(_text_field(c))
        elif name == "date":
            fields.append(F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("")))
        elif name in MEASURE_COLUMNS:
            fields.append(F.coalesce(c.cast("string"), F.lit("")))
        else:
            fields.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws(",", *fields)


def _object_writer(root: str):
    """Writes runs of equal paths. An object's lines lie side by side in a column's
    memory, so each run is written as one piece."""

    def write(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        store, base = open_store(root)
        current, out, written, folder = None, None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column("path"))
            texts = batch.column("text").cast(pa.large_binary())
            _, offsets, data = texts.buffers()
            places = np.frombuffer(offsets, np.int64)[texts.offset :][[0, *runs.run_ends.to_pylist()]].tolist()
            data = memoryview(data or b"")
            for path, begin, end in zip(runs.values.to_pylist(), places, places[1:]):
                if path != current:
                    if out is not None:
                        out.close()
                    current = path
                    full = f"{base}/{current}"
                    if full.rsplit("/", 1)[0] != folder:
                        folder = full.rsplit("/", 1)[0]
                        store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(full)
                    out.write(f"{LANDING_HEADER}\n".encode())
                    written.append(current)
                out.write(data[begin:end])
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(written, pa.string())], ["path"])

    return write


def write_objects(lines: DataFrame, root: str) -> None:
    """Write one CSV object per ``path`` under ``root``: the header, then each
    ``line`` of that path; a null line adds nothing.

    Every object is written start to end by exactly one task, streaming.
    Nothing but task status returns to the driver; list ``root`` to see the
    objects.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_placed_objects(lines.select("path", "line").repartition(n, "path"), root)


def write_placed_objects(lines: DataFrame, root: str) -> None:
    """:func:`write_objects` for ``lines`` that have each path in a single partition."""
    ordered = lines.select("path", F.coalesce(F.concat("line", F.lit("\n")), F.lit("")).alias("text")).sortWithinPartitions("path")
    ordered.mapInArrow(_object_writer(root), "path string").write.format("noop").mode("overwrite").save()


def write_landing_objects(history: DataFrame, root: str) -> None:
    """Write the rows of each ``source_file`` as one CSV object under ``root``."""
    write_objects(history.select(F.col("source_file").alias("path"), render_line(history).alias("line")), root)
