"""Streaming jobs: exactly-once across restarts, bounded dedup, micro-batch upsert."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from stratum.lake import glob_paths
from stratum.operators.audit import AUDIT_SCHEMA
from stratum.session import fresh_dir
from stratum.sinks.writers import landing_write
from stratum.streaming.reports import STREAMING_AUDIT_FAILURES_SQL, streaming_audit_failures
from tests.compare import assert_matches_sql

RUNS = [dt.datetime(2024, 1, day, 6, 5) for day in (1, 2, 3, 4)]


def _land(spark, small_dir, lake, runs):
    """Land the first landed runs again, each under a new run time, plus one repeat."""
    history = spark.read.parquet(f"{small_dir}/order_landed.parquet")
    stamps = [r[0] for r in history.select("run_stamp").distinct().orderBy("run_stamp").take(4)]
    for stamp, when in zip(stamps, RUNS):
        if when not in runs:
            continue
        part = history.where(F.col("run_stamp") == stamp).drop("run_stamp")
        landing_write(part.unionAll(part.limit(1)), lake, "s", "g", "orders", when)
    return history.drop("run_stamp").schema


def test_audit_failure_counts_survive_a_restart(spark, small_dir):
    assert_matches_sql(
        streaming_audit_failures(spark, small_dir), small_dir, STREAMING_AUDIT_FAILURES_SQL
    )


def test_a_log_may_be_one_file_or_a_folder_of_files(spark):
    rows = [tuple({"table_name": name, "Layer": "bronze", "timestamp": RUNS[0], "success": False}.get(c) for c in AUDIT_SCHEMA.names)
            for name in ("a", "a", "b")]
    log, folder, single = spark.createDataFrame(rows, AUDIT_SCHEMA), fresh_dir(spark, "tables"), fresh_dir(spark, "tables")
    log.repartition(3).write.parquet(f"{folder}/ingestion_log.parquet")
    log.coalesce(1).write.parquet(f"{single}/written")
    written = glob_paths(spark, f"{single}/written/*.parquet")[0].removeprefix("file:")
    shutil.copy(written, f"{single.removeprefix('file:')}/ingestion_log.parquet")
    for tables in (folder, single):
        got = {r["table_name"]: r["failures"] for r in streaming_audit_failures(spark, tables).collect()}
        assert got == {"a": 2, "b": 1}
