"""The landing area: its object listing, its lines, and the CSV rules for them.

Landed objects are comma-separated text with one header line naming the ten
telemetry columns. The landing area is modelled as two DataFrames:

* ``files``: ``path, size, updated_at`` - one row per object, relative paths;
* ``lines``: ``path, line_number, line`` - one row per line, 1-based.

:func:`list_landing` and :func:`read_landing_lines` build them from a real
folder; tables of the same shape can be used directly.

Every line is judged before anything is loaded:

* line 1 of every object is ``header``, whatever it holds;
* a later line that is empty (after dropping one trailing ``\\r``) is ``blank``;
* not exactly ten fields, or a stray quote, is ``field_count``;
* a field that does not fit its column is ``bad_value``: ``date`` must be
  ``yyyy-MM-dd`` and a real day, ``hour`` an integer 0-23, ``minute`` 0-59,
  the five measures decimal numbers (sign, point and exponent allowed; no
  NaN, infinity or spaces);
* anything else is ``ok``. Empty fields are null; nothing is trimmed.

Fields split on commas; a field wholly in double quotes may hold commas and
doubled quotes, and loses its enclosing quotes. Parsing is all built-in Spark
expressions, so it runs inside generated code on the executors.
"""

from __future__ import annotations

import io
import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.schema import LANDING_HEADER, MEASURE_COLUMNS, TELEMETRY_COLUMNS
from telemetra.sources.store import open_store
from telemetra.sources.workspace import checkpoint_root, new_workspace

#: Most lines, and characters in them, that a task hands on at once.
MOST_LINES, MOST_CHARS = 20_000, 8_000_000

# Stand for a comma inside quotes, and for the first of these characters itself,
# while a line is split at its other commas.
_COMMA, _MARK, _PLAIN_MARK = "\x01\x03", "\x01", "\x01\x02"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

VERDICTS = ["header", "blank", "ok", "field_count", "bad_value"]
BAD_VERDICTS = ["field_count", "bad_value"]


def _unquote(field: Column) -> Column:
    """A field without its enclosing quotes; an empty field is null, ``""`` is ''."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field == "", F.lit(None)).when(quoted, inner).otherwise(field)


def _quoted_line_fields(parts: Column) -> Column:
    """Fields of a line given as the ``parts`` between its quotes; null if a quote
    is stray. Parts with an odd position are inside quotes. Each other one must
    end where a field begins and begin where one ends, or be the nothing inside
    a doubled quote."""
    last = F.size(parts) - 1
    outside = F.filter(F.transform(parts, lambda p, i: F.struct(p.alias("text"), i.alias("at"))), lambda p: p["at"] % 2 == 0)
    ends = lambda p: (p["at"] == last) | (p["text"] == "") | p["text"].endswith(",")
    begins = lambda p: (p["at"] == 0) | (p["text"] == "") | p["text"].startswith(",")
    hide = lambda p: F.replace(F.replace(p, F.lit(_MARK), F.lit(_PLAIN_MARK)), F.lit(","), F.lit(_COMMA))
    show = lambda f: F.replace(F.replace(f, F.lit(_COMMA), F.lit(",")), F.lit(_PLAIN_MARK), F.lit(_MARK))
    marked = F.transform(parts, lambda p, i: F.when(i % 2 == 1, hide(p)).otherwise(F.replace(p, F.lit(_MARK), F.lit(_PLAIN_MARK))))
    fields = F.transform(F.split(F.array_join(marked, '"'), ",", -1), lambda f: _unquote(show(f)))
    return F.when((last % 2 == 0) & F.forall(outside, lambda p: ends(p) & begins(p)), fields)


def line_fields(text: Column) -> Column:
    """The fields of a line, or null when a quote is stray. Long fields and any
    number of doubled quotes take time in proportion to the line's length."""
    plain = F.transform(F.split(text, ",", -1), lambda f: F.when(f != "", f))
    return F.when(text.contains('"'), _quoted_line_fields(F.split(text, '"', -1))).otherwise(plain)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Judge and parse every line.

    Returns the input columns plus ``verdict`` and the ten telemetry columns,
    typed, filled only on ``ok`` lines.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    df = lines.withColumn("__text", text)
    df = df.withColumn("__fields", line_fields(F.col("__text")))
    n_fields = F.size("__fields")
    df = df.select(
        *lines.columns,
        "__text",
        n_fields.alias("__n"),
        *[F.get(F.col("__fields"), i).alias(f"__s_{c}") for i, c in enumerate(TELEMETRY_COLUMNS)],
    )

    s = {c: F.col(f"__s_{c}") for c in TELEMETRY_COLUMNS}
    date_v = F.to_date(F.try_to_timestamp(s["date"], F.lit("yyyy-MM-dd")))
    hour_v = s["hour"].try_cast("long")
    minute_v = s["minute"].try_cast("long")
    measures = {c: s[c].try_cast("double") for c in MEASURE_COLUMNS}

    ok_date = s["date"].isNull() | (s["date"].rlike(DATE_PATTERN) & date_v.isNotNull())
    ok_hour = s["hour"].isNull() | (s["hour"].rlike(INTEGER_PATTERN) & hour_v.between(0, 23))
    ok_minute = s["minute"].isNull() | (s["minute"].rlike(INTEGER_PATTERN) & minute_v.between(0, 59))
    ok_values = ok_date & ok_hour & ok_minute
    for c in MEASURE_COLUMNS:
        ok_values = ok_values & (s[c].isNull() | (s[c].rlike(DECIMAL_PATTERN) & measures[c].isNotNull()))

    verdict = (
        F.when(F.col("line_number") == 1, "header")
        .when(F.col("__text") == "", "blank")
        .when(F.col("__n").isNull() | (F.col("__n") != 10), "field_count")
        .when(~ok_values, "bad_value")
        .otherwise("ok")
    )
    df = df.withColumn("verdict", verdict)
    ok = F.col("verdict") == "ok"
    typed = {
        "vehicle_id": s["vehicle_id"],
        "date": date_v,
        "hour": hour_v,
        "minute": minute_v,
        **measures,
        "gas_composition": s["gas_composition"],
    }
    out_cols = [F.col(c) for c in lines.columns] + [F.col("verdict")]
    out_cols += [F.when(ok, typed[c]).alias(c) for c in TELEMETRY_COLUMNS]
    return df.select(*out_cols)


def judged_lines(lines: DataFrame) -> DataFrame:
    """:func:`judge_lines`, computed once and checkpointed.

    Later steps filter on the verdict. Without a boundary Catalyst would push
    those filters below the parse and inline the whole field split into every
    reference; the checkpoint (in the session's shared checkpoint folder)
    parses each line exactly once and also cuts the lineage back to the
    landing objects, which a load moves away.
    """
    checkpoint_root(lines.sparkSession)
    return judge_lines(lines).checkpoint(eager=True)


def line_verdicts(lines: DataFrame) -> DataFrame:
    """``path, line_number, verdict`` for every line."""
    return judge_lines(lines).select("path", "line_number", "verdict")


class MalformedLandingError(ValueError):
    """A landing object holds a line with the wrong field count or a bad value."""


def bad_objects(judged: DataFrame) -> DataFrame:
    """Objects holding at least one ``field_count`` or ``bad_value`` line."""
    return (
        judged.where(F.col("verdict").isin(BAD_VERDICTS))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("bad_lines"))
    )


def require_clean(judged: DataFrame) -> None:
    """Raise :class:`MalformedLandingError` naming the first bad line, if any."""
    first = (
        judged.where(F.col("verdict").isin(BAD_VERDICTS))
        .select("path", "line_number", "verdict")
        .limit(1)
        .collect()
    )
    if first:
        r = first[0]
        raise MalformedLandingError(
            f"landing object {r['path']!r} line {r['line_number']} is {r['verdict']}; nothing was loaded"
        )


def scan_readings(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Typed telemetry rows, one per ``ok`` line, with ``source_file`` = path.

    Objects holding any bad line give no rows. With ``strict`` (the default),
    any bad line anywhere makes the scan raise instead, before any row is
    returned.
    """
    judged = judged_lines(lines)
    if strict:
        require_clean(judged)
        clean = judged
    else:
        bad = bad_objects(judged).select("path")
        clean = judged.join(bad, "path", "left_anti")
    return clean.where(F.col("verdict") == "ok").select(
        *TELEMETRY_COLUMNS, F.col("path").alias("source_file")
    )


def header_ok(first_line: Column) -> Column:
    """Line 1, minus a leading byte-order mark and a trailing ``\\r``, is the header."""
    cleaned = F.regexp_replace(F.regexp_replace(first_line, "^\ufeff", ""), "\r\\z", "")
    return cleaned == F.lit(LANDING_HEADER)


_LISTED = "path string, size bigint, micros bigint, is_folder boolean"


def _folder_lister(root: str):
    def list_folders(batches):
        import pyarrow as pa
        from pyarrow import fs

        store, base = open_store(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                infos = store.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                infos = [i for i in infos if i.type in (fs.FileType.File, fs.FileType.Directory)]
                columns = [
                    pa.array([i.path[len(base) + 1 :] for i in infos], pa.string()),
                    pa.array([i.size or 0 for i in infos], pa.int64()),
                    pa.array([(i.mtime_ns or 0) // 1000 for i in infos], pa.int64()),
                    pa.array([i.type == fs.FileType.Directory for i in infos], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "size", "micros", "is_folder"])

    return list_folders


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root``: relative ``path``, ``size``, ``updated_at``.

    ``root`` is a path or URI in plain text. Folders are listed by tasks, one level
    after the other, and the listing is kept in the shared checkpoint folder; the
    driver holds none of it. Zero-byte objects and names starting with ``.`` or
    ``_`` are included. A root that does not exist has no objects.
    """
    folder = new_workspace(spark, "object-listing")
    parts = spark.sparkContext.defaultParallelism
    waiting = spark.createDataFrame([("",)], "path string")
    for level in itertools.count():
        place = f"{folder}/level={level}"
        waiting.mapInArrow(_folder_lister(root), _LISTED).write.parquet(place)
        waiting = spark.read.schema(_LISTED).parquet(place).where("is_folder").select("path")
        if waiting.isEmpty():
            break
        waiting = waiting.repartition(parts)
    objects = spark.read.schema(_LISTED).parquet(folder).where("NOT is_folder")
    return objects.select("path", "size", F.timestamp_micros("micros").alias("updated_at"))


def numbered_lines(stream, quoted_breaks: bool = False):
    """Line numbers from 1 and lines of a binary stream, read piece by piece.

    With ``quoted_breaks``, lines are joined while a quote is open.
    """
    start, part, quotes = 1, [], 0
    for number, line in enumerate(io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline="\n"), start=1):
        part.append(line)
        quotes += line.count('"')
        if not (quoted_breaks and quotes % 2):
            yield start, "".join(part).removesuffix("\n")
            start, part, quotes = number + 1, [], 0
    if part:
        yield start, "".join(part).removesuffix("\n")


def _line_reader(root: str, quoted_breaks: bool):
    def read(batches):
        import pyarrow as pa

        def batch_of(rows):
            columns = zip(*rows) if rows else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.string()))], ["path", "line_number", "line"])

        store, base = open_store(root)
        rows, chars = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(f"{base}/{path}") as stream:
                    for number, line in numbered_lines(stream, quoted_breaks):
                        rows.append((path, number, line))
                        chars += len(line)
                        if len(rows) >= MOST_LINES or chars >= MOST_CHARS:
                            yield batch_of(rows)
                            rows, chars = [], 0
        yield batch_of(rows)

    return read


def read_landing_lines(spark: SparkSession, root: str, files: DataFrame, quoted_breaks: bool = False) -> DataFrame:
    """The lines of the listed objects: ``path, line_number, line``.

    Objects are read by tasks, piece by piece. A final ``\\n`` ends the last
    line rather than starting an empty one; a ``\\r`` before it stays in the
    line. Every listed name is read, hidden-looking ones included. With
    ``quoted_breaks``, for objects known to be well-formed, a line break inside
    quotes belongs to the field.
    """
    listed = files.where(F.col("size") > 0).select("path")
    parts = max(1, spark.sparkContext.defaultParallelism)
    return listed.repartition(parts).mapInArrow(_line_reader(root, quoted_breaks), "path string, line_number bigint, line string")
