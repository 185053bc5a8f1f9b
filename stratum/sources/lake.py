"""Readers for the lake: landing batches and layer tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.lake import Lake, glob_paths, stamp_from_path


def landed_runs(spark: SparkSession, lake: Lake, domain: str, classification: str, table: str) -> list[str]:
    """Run stamps with a complete landed batch of ``table``, oldest first.

    A batch is complete once its folder has the ``_SUCCESS`` marker.
    """
    written = glob_paths(spark, f"{lake.landing_glob(domain, classification, table)}/_SUCCESS")
    return sorted("/".join(path.split("/")[-6:-2]) for path in written)


def landing_scan(
    spark: SparkSession,
    lake: Lake,
    domain: str,
    classification: str,
    table: str,
    runs: Sequence[str] | None = None,
) -> DataFrame:
    """Read one table's landed batches of the chosen runs (default: all).

    Only the chosen runs' folders are listed and read -- never the folder of
    a whole domain, where other tables land too.  Each row's ``run_stamp``
    comes from the folder it was read from and is the first column.  A column
    that only some runs have is NULL in the others; a chosen run that is
    missing is an error.
    """
    if runs is None:
        runs = landed_runs(spark, lake, domain, classification, table)
    paths = [
        f"{lake.root}/landing/{domain}/{classification}/{stamp}/{table}.parquet" for stamp in runs
    ]
    there = set(landed_runs(spark, lake, domain, classification, table))
    missing = [stamp for stamp in runs if stamp not in there]
    if missing or not paths:
        raise FileNotFoundError(f"no landed batch of {table} for runs {missing or 'chosen'}")
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    columns = [c for c in df.columns if c != "run_stamp"]
    return df.select(
        stamp_from_path("_metadata.file_path", table).alias("run_stamp"),
        *[F.col(c) for c in columns],
    )


def layer_table_scan(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a bronze, silver or gold table by catalog name."""
    return spark.table(name)


def snapshot_scan(
    spark: SparkSession, lake: Lake, layer: str, domain: str, classification: str, table: str
) -> DataFrame:
    """All run snapshots of a layer table, with the run stamp of each row."""
    paths = glob_paths(spark, lake.snapshot_glob(layer, domain, classification, table))
    if not paths:
        raise FileNotFoundError(f"no {layer} snapshot of {table}")
    df = spark.read.parquet(*paths)
    prefix = f"/{layer}/{domain}/{classification}/{table}/"
    stamp = F.regexp_extract(
        F.col("_metadata.file_path"),
        prefix.replace(".", r"\.") + r"(\d{4}/\d{2}/\d{2}/\d{4})/",
        1,
    )
    columns = [c for c in df.columns if c != "run_stamp"]
    return df.select(stamp.alias("run_stamp"), *[F.col(c) for c in columns])
