"""quayside: incremental file ingestion into Parquet tables on Apache Spark.

Batch loads that take each landed file once, checkpointed streams over a
landing folder, schema inference with four drift policies, a rescue column
for values that do not fit, and reports on what was landed and loaded.
Everything runs as DataFrame / Spark SQL / Structured Streaming jobs.
"""

__version__ = "0.1.0"
