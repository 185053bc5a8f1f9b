"""Writers for every layer: landing batches, snapshots, tables, JDBC, audit.

Each writer is one Spark write; none collects data to the driver.  Writes
that replace data only ever replace what they own: a landing run's own
folder, a snapshot's own stamped folder, or a new table version.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stratum.lake import COMPRESSION, Lake, write_version
from stratum.operators.audit import AUDIT_SCHEMA


def landing_write(
    df: DataFrame, lake: Lake, domain: str, classification: str, table: str, run_time
) -> str:
    """Write an extracted batch unchanged to its run-stamped landing folder.

    Only this run's folder is replaced; other runs stay.
    """
    path = lake.landing_path(domain, classification, run_time, table)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return path


def snapshot_write(
    df: DataFrame,
    lake: Lake,
    layer: str,
    domain: str,
    classification: str,
    table: str,
    run_time,
) -> str:
    """Keep a run-stamped copy of what a layer wrote in this run."""
    path = lake.snapshot_path(layer, domain, classification, table, run_time)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return path


def table_overwrite(
    spark: SparkSession, lake: Lake, name: str, df: DataFrame
) -> str:
    """Create or fully replace the catalog table ``database.table``.

    The new contents go to a new version folder, so ``df`` may read the
    table it replaces; rows missing from ``df`` disappear from the name.
    """
    database, table = name.split(".", 1)
    return write_version(spark, lake, database, table, df)


def partition_overwrite(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` of a partitioned dataset.

    Dynamic partition overwrite rewrites the partition folders that receive
    rows and leaves every other partition folder as it was.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def partitioned_write(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Write a new partitioned dataset (fails if ``path`` already exists)."""
    df.write.mode("errorifexists").partitionBy(*partition_columns).parquet(path)


def jdbc_publish(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Copy ``df`` to a serving database table, replacing what was there.

    The table is truncated rather than dropped, so grants and indexes on it
    survive.  Partitions insert in parallel (``num_partitions`` caps the
    number of connections); readers may see a partial table until the write
    finishes, as each partition commits on its own.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def audit_frame(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Load records as rows of the audit-log schema (missing fields NULL)."""
    names = AUDIT_SCHEMA.fieldNames()
    rows = [tuple(record.get(name) for name in names) for record in records]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def audit_append(df: DataFrame, path: str) -> None:
    """Append rows to the audit log; earlier rows are never rewritten."""
    df.select(*AUDIT_SCHEMA.fieldNames()).write.mode("append").parquet(path)
