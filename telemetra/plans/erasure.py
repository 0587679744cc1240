"""Erasing vehicles from every place that holds their readings.

Tables are switched to new files. Their old files stay until the storage's own
retention rules remove them; an erasure is complete only then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import normal_form
from telemetra.operators import metrics as M
from telemetra.plans.repair import COLD
from telemetra.sources.catalog import SECTION, finish_replacements, quoted, replace_together, sections
from telemetra.sources.landing import line_fields, list_landing, read_landing_lines
from telemetra.sources.store import open_store, put_object
from telemetra.sources.workspace import materialize

_ERASED = "place string, path string, erased bigint, kept bigint"


def first_field(line: Column) -> Column:
    """The first field of a line, also of one that is not well-formed."""
    text = F.regexp_replace(line, "^\ufeff|\r\\z", "")
    quoted_start = F.regexp_extract(text, '^"([^"]*)"', 1)
    plain = F.substring_index(text, ",", 1)
    start = F.when(quoted_start != "", quoted_start).otherwise(plain)
    # only a line with quotes needs all its fields found
    return F.when(text.contains('"'), F.coalesce(F.get(line_fields(text), F.lit(0)), F.when(start != "", start))).otherwise(F.when(plain != "", plain))


def _marked(rows: DataFrame, vehicle: Column, listed: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: true where the normal form of ``vehicle`` is a listed one."""
    return rows.join(listed, normal_form(vehicle) == F.col("normal_id"), "left").withColumn("listed", F.col("normal_id").isNotNull()).drop("normal_id")


def _erase_rows(spark: SparkSession, database: str, listed: DataFrame) -> DataFrame:
    """Take the vehicles out of all tables of the database as one change."""
    found, tables, parts = [], {}, {}
    frames = {(name, None): spark.table(quoted(f"{database}.{name}")) for name in ("history", "latest", *M.ALL_METRICS) if spark.catalog.tableExists(quoted(f"{database}.{name}"))}
    if spark.catalog.tableExists(quoted(f"{database}.{COLD}")):
        cold = spark.table(quoted(f"{database}.{COLD}"))
        frames |= {(COLD, s): cold.where(F.col(SECTION) == s).drop(SECTION) for s in sections(spark, f"{database}.{COLD}")}
    for (name, section), rows in frames.items():
        marked = _marked(rows, F.col("vehicle_id"), listed)
        erased, kept = marked.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
        if erased:
            left = marked.where("NOT listed").drop("listed")
            found.append((name, section, erased, kept))
            if section is None:
                tables[name] = left
            else:
                parts[name, section] = left
    if found:
        replace_together(spark, database, tables, parts)
    return spark.createDataFrame(found, _ERASED)


def kept_lines(stream, erased: set[int]):
    """The lines of a binary stream, as they are, without those of the given numbers.
    An erased first line leaves an empty one, so no other becomes the header."""
    rest, number = b"", 1
    for piece in iter(lambda: stream.read(1 << 20), b""):
        *lines, rest = (rest + piece).split(b"\n")
        for line in lines:
            if number not in erased:
                yield line + b"\n"
            elif number == 1:
                yield b"\n"
            number += 1
    if rest and number not in erased:
        yield rest
    elif rest and number == 1:
        yield b"\n"


def _rewriter(root: str):
    def rewrite(batches):
        store, base = open_store(root)
        for pdf in batches:
            for path, spans in zip(pdf["path"], pdf["spans"]):
                erased = {n for span in spans for n in range(span["line_number"], span["line_number"] + span["height"])}
                with store.open_input_stream(f"{base}/{path}") as stream:
                    put_object(store, f"{base}/{path}", kept_lines(stream, erased))
            yield pdf[["path"]]

    return rewrite


def _erase_lines(spark: SparkSession, place: str, root: str, listed: DataFrame, quoted_breaks: bool) -> DataFrame:
    """Rewrite the objects under ``root`` that hold lines of the vehicles.

    The numbers of an object's erased lines are held in memory while it is rewritten.
    """
    lines = read_landing_lines(spark, root, list_landing(spark, root), quoted_breaks)
    height = (F.length("line") - F.length(F.replace("line", F.lit("\n"), F.lit(""))) + 1).alias("height")
    narrow = lines.select("path", "line_number", height, first_field(F.col("line")).alias("vehicle_id"))
    span = F.when(F.col("listed"), F.struct("line_number", "height"))
    objects = _marked(narrow, F.col("vehicle_id"), listed).groupBy("path").agg(
        F.count_if("listed").alias("erased"), F.count_if(~F.col("listed")).alias("kept"), F.collect_list(span).alias("spans")
    )
    affected = materialize(objects.where("erased > 0"), "affected-objects")
    parts = max(1, spark.sparkContext.defaultParallelism)
    affected.select("path", "spans").repartition(parts).mapInPandas(_rewriter(root), "path string").write.format("noop").mode("overwrite").save()
    return affected.select(F.lit(place).alias("place"), "path", "erased", "kept")


def erase_vehicles(spark: SparkSession, vehicles: DataFrame, database: str, landing: str, archive: str, quoted_breaks: bool = True) -> DataFrame:
    """Erase the vehicles in ``vehicles`` (``vehicle_id``) from the tables of a
    database and from all landed and archived objects.

    Ids match in their normal form (trimmed, lower-case); null matches nothing. Every
    line of an object counts whose first field matches, well-formed or not. Tables
    change together and each object at once; after a stop, run the job again.
    Returns ``place, path, erased, kept`` for each table (``path``: the section of the
    cold table, else null) and object that lost something in this run. Use
    ``quoted_breaks=False`` if quotes may stay open in archived lines.
    """
    finish_replacements(spark, database)
    listed = materialize(vehicles.select(normal_form(F.col("vehicle_id")).alias("normal_id")).where("normal_id IS NOT NULL").distinct(), "erased-vehicles")
    rows = _erase_rows(spark, database, listed)
    return rows.unionByName(_erase_lines(spark, "landing", landing, listed, False)).unionByName(_erase_lines(spark, "archive", archive, listed, quoted_breaks))
