"""Streaming reports run against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.lake import Lake, read_current
from stratum.session import fresh_dir
from stratum.streaming.audit import audit_stream, failure_counts, track_failures


def streaming_audit_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running failure counts per table over the audit log read as a stream.

    The stream is run until it has caught up, then restarted from its
    checkpoint (which must find nothing new and keep its counts).
    """
    lake = Lake(fresh_dir(spark, "lake"))
    checkpoint = fresh_dir(spark, "checkpoint")
    for _ in range(2):
        stream = audit_stream(spark, f"{tables_dir}/ingestion_log.parquet*")
        track_failures(stream, lake, "monitoring", "audit_failures", checkpoint)
    current = read_current(spark, lake, "monitoring", "audit_failures")
    if current is None:
        empty = spark.read.parquet(f"{tables_dir}/ingestion_log.parquet").limit(0)
        return failure_counts(empty)
    return current


STREAMING_AUDIT_FAILURES_SQL = """
SELECT lower(trim(table_name)) AS table_name, count(*)::BIGINT AS failures,
       max(timestamp) AS last_failure
FROM ingestion_log WHERE success = false GROUP BY 1
"""
