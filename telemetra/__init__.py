"""Vehicle-telemetry analytics on Spark.

Loads landed CSV readings into a history table (in batches or as a stream),
archives consumed files, keeps each vehicle's newest state, computes daily
per-vehicle metrics and runs SQL data-quality checks, all as Spark DataFrame,
Spark SQL and Structured Streaming jobs.
"""

__version__ = "0.1.0"
