"""Streaming views of the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.functions.expressions import canonical_table
from stratum.lake import Lake, path_exists, version_dirs, write_version
from stratum.operators.audit import AUDIT_SCHEMA
from stratum.streaming.landed import batch_tag


def audit_stream(
    spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files_per_trigger=None
) -> DataFrame:
    """Audit-log files arriving in ``folder`` (matching ``file_pattern``) as a stream.

    ``folder`` may be a glob, which also finds a log that is a single file.
    """
    reader = spark.readStream.schema(AUDIT_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def failure_counts(log: DataFrame) -> DataFrame:
    """Failed loads per table (trimmed, lower-cased) and the latest failure."""
    failed = log.where(F.col("success") == F.lit(False))
    return failed.groupBy(canonical_table(F.col("table_name")).alias("table_name")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.max("timestamp").alias("last_failure"),
    )


def track_failures(
    stream: DataFrame,
    lake: Lake,
    database: str,
    table: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Keep a table of running failure counts up to date as audit rows arrive.

    The counts are streaming state kept in the checkpoint, so a restart goes
    on from the last committed batch.  Every batch writes the complete,
    current counts as a new version of ``database.table`` (skipped when that
    batch's version exists, so a replayed batch changes nothing).
    """
    spark = stream.sparkSession

    def publish(counts: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_path, batch_id)
        base = lake.versions_path(database, table)
        for name in version_dirs(spark, lake, database, table):
            if name.endswith(tag) and path_exists(spark, f"{base}/{name}/_SUCCESS"):
                return
        write_version(spark, lake, database, table, counts, tag=tag)

    query = (
        failure_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
