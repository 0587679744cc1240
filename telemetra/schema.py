"""Column names and Spark schemas of the telemetry tables.

Landing files carry ten telemetry columns, bound by position. The history
table adds where each row came from (``source_file``) and when the load run
appended it (``loaded_at``). Every column is nullable: sensors drop values and
the loader keeps whatever it reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten telemetry columns, in landing-file order.
TELEMETRY_COLUMNS = [
    "vehicle_id",
    "date",
    "hour",
    "minute",
    "latitude",
    "longitude",
    "tire_pressure",
    "speed",
    "temperature",
    "gas_composition",
]

# History = telemetry + lineage of each row.
HISTORY_COLUMNS = TELEMETRY_COLUMNS + ["source_file", "loaded_at"]

# The five decimal measures of a reading.
MEASURE_COLUMNS = ["latitude", "longitude", "tire_pressure", "speed", "temperature"]

# The header line every landing file is expected to start with.
LANDING_HEADER = ",".join(TELEMETRY_COLUMNS)

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("hour", T.LongType(), True),
        T.StructField("minute", T.LongType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("tire_pressure", T.DoubleType(), True),
        T.StructField("speed", T.DoubleType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("gas_composition", T.StringType(), True),
    ]
)

HISTORY_SCHEMA = T.StructType(
    TELEMETRY_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

SCANNED_SCHEMA = T.StructType(
    TELEMETRY_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)]
)

METRIC_SCHEMAS = {
    "avg_speed": "vehicle_id string, date date, avg_speed double",
    "avg_temperature": "vehicle_id string, date date, avg_temperature double",
    "avg_tire_pressure": "vehicle_id string, date date, avg_tire_pressure double",
    "gas_composition_count": "vehicle_id string, date date, gas_composition_count bigint",
}

LANDING_FILES_SCHEMA = "path string, size bigint, updated_at timestamp"
LANDING_LINES_SCHEMA = "path string, line_number bigint, line string"


def conform(df, schema: T.StructType = HISTORY_SCHEMA):
    """Select ``schema``'s columns in its order, cast to its types.

    Partitioned Parquet moves partition columns to the end and CSV inference
    picks ``int`` for small whole numbers; both are undone here.
    """
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
