"""Load jobs run against a folder of source tables.

Each function starts a fresh lake below the session's shared folder, takes
the control table and the source tables from ``tables_dir`` (a folder with
one Parquet dataset per table, standing in for the source database), runs
the load and returns what it wrote, read back from the lake.

No serving database is configured here, so gold is not published; pass a
:class:`~stratum.plans.jobs.ServingDatabase` to the jobs to publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import stamp_of
from stratum.lake import Lake
from stratum.plans import jobs
from stratum.session import fresh_dir
from stratum.sources.lake import landing_scan
from stratum.sources.tables import ParquetSource, read_table

# Run time of these loads: the morning after the last logged daily run.
RUN_TIME = "2024-07-01 06:05:00"


def new_context(spark: SparkSession, tables_dir: str, run_time=RUN_TIME) -> jobs.LoadContext:
    """A load context with a fresh lake and the table folder as source."""
    lake = Lake(fresh_dir(spark, "lake"))
    ctx = jobs.LoadContext(spark, lake, run_time, source=ParquetSource(tables_dir))
    jobs.init_control(ctx, read_table(spark, tables_dir, "meta_data"))
    return ctx


def _row(ctx: jobs.LoadContext, stage: str, table: str) -> dict:
    rows = [
        r.asDict()
        for r in jobs.active_loads(jobs.current_control(ctx), stage)
        .where(F.col("table_name") == table)
        .collect()
    ]
    if len(rows) != 1:
        raise LookupError(f"expected one active {stage} control row for {table}, found {len(rows)}")
    return rows[0]


def source_to_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract order_header past its control mark into a landing batch.

    Returns the landed batch read back from its stamped folder.
    """
    ctx = new_context(spark, tables_dir)
    row = _row(ctx, "bronze", "order_header")
    jobs.source_to_landing(ctx, row)
    landed = landing_scan(
        spark, ctx.lake, row["domain"], row["classification"], "order_header",
        [stamp_of(ctx.run_time)],
    )
    return landed.drop("run_stamp")


def customer_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take customer_master through landing, bronze, silver and gold.

    The table is loaded in full, so silver and gold replace their contents.
    Returns gold, read by its catalog name.
    """
    ctx = new_context(spark, tables_dir)
    jobs.medallion_load(ctx, tables=["customer_master"])
    row = _row(ctx, "SilverToGold", "customer_master")
    gold = ctx.lake.layer_name("gold", row["domain"], row["classification"], "customer_master")
    return spark.table(gold)


# Tables that the source system holds.
SOURCE_TABLES = ("order_header", "order_line", "customer_master")


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run over every active control row, and what it did for each.

    Tables that the source lacks, and tables with control rows that fail
    validation, are logged as failed and the others go on.  Up to four tables
    of a stage load at once.
    """
    ctx = new_context(spark, tables_dir)
    ctx.source = ParquetSource(tables_dir, SOURCE_TABLES)
    jobs.medallion_load(ctx, parallel_tables=4)
    return jobs.load_report(ctx)


SOURCE_TO_LANDING_SQL = """
SELECT * FROM order_header
WHERE updated_at > (SELECT last_ingested_time FROM meta_data
                    WHERE is_active = 1 AND Layer = 'bronze' AND table_name = 'order_header')
"""

CUSTOMER_FULL_LOAD_SQL = """
SELECT *, TIMESTAMP '2024-07-01 06:05:00' AS inserttimestamp,
       (SELECT source_system FROM meta_data WHERE is_active = 1
          AND Layer = 'LandingToBronze' AND table_name = 'customer_master') AS source_system_name
FROM customer_master
"""
