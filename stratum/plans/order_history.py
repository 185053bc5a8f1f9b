"""Full order history, and repair of order silver from its source.

Incremental silver holds only the current state of an order, and misses what a
mark-based extract cannot see: late rows, rows without a watermark and rows
that the source no longer has.  These jobs keep what silver loses and bring it
back in line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.functions.expressions import as_datetime, stamp_of, stamp_to_time, ts_lit
from stratum.lake import Lake, read_current, run_tag, write_version
from stratum.operators.history import key_versions, latest_run_rows, repaired_rows
from stratum.session import fresh_dir
from stratum.sinks.writers import audit_append, audit_frame
from stratum.sources.tables import read_table

RUN = "run_stamp"
KEY = "order_id"
REPAIR_TIME = "2024-07-01 06:05:00"


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order with the time it was valid.

    Rows of runs that hold an order in different rows are written to a
    quarantine folder below the shared folder and give no version.
    """
    landed = read_table(spark, tables_dir, "order_landed")
    versions, ambiguous = key_versions(landed, RUN, KEY)
    ambiguous.write.parquet(fresh_dir(spark, "quarantined-orders"))
    return versions.select(
        KEY,
        stamp_to_time(F.col(RUN)).alias("valid_from"),
        stamp_to_time(F.col("next_run")).alias("valid_to"),
        "is_current",
        *[c for c in landed.columns if c not in (RUN, KEY)],
    )


ORDER_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_landed WHERE order_id IS NOT NULL),
p AS (
  SELECT *, row(order_no, customer_id, status, net_amount, currency, order_ts, updated_at,
                remarks) AS r
  FROM d QUALIFY count(*) OVER (PARTITION BY run_stamp, order_id) = 1
),
v AS (
  SELECT *, strptime(run_stamp, '%Y/%m/%d/%H%M') AS valid_from FROM p
  WINDOW w AS (PARTITION BY order_id ORDER BY run_stamp)
  QUALIFY row_number() OVER w = 1 OR lag(r) OVER w IS DISTINCT FROM r
)
SELECT order_id, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current,
       order_no, customer_id, status, net_amount, currency, order_ts, updated_at, remarks
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
"""


def repair_silver(
    spark: SparkSession, lake: Lake, domain: str, classification: str, table: str,
    source: DataFrame, key: str, run_time: str, source_system: str | None = None,
) -> DataFrame:
    """Write a silver version that equals the source and log what changed.

    Rows that are right already keep the run, or the lineage columns, of the
    load that wrote them.  Marks stay as they are, batches that wait for silver
    still wait, and repairing again changes nothing.
    """
    database = lake.layer_database("silver", domain, classification)
    silver = read_current(spark, lake, database, table)
    changes = Observation()
    stamps = {
        RUN: F.lit(stamp_of(run_time)), "inserttimestamp": ts_lit(run_time),
        "source_system_name": F.lit(source_system).cast("string"),
    }
    stamps = {name: value for name, value in stamps.items() if name in silver.columns}
    repaired = repaired_rows(silver, source, key, stamps).observe(
        changes,
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("change") == "inserted").alias("inserted"),
        F.count_if(F.col("change") == "updated").alias("updated"),
    )
    write_version(spark, lake, database, table, repaired.drop("change"), tag=f"repair-{run_tag(run_time)}")
    counts = changes.get
    record = {
        "table_name": table, "domain": domain, "classification": classification, "Layer": "silver",
        "Total_row_count": counts["total"],
        "Records_inserted": counts["inserted"],
        "Records_updated": counts["updated"],
        "Records_deleted": silver.join(source.select(key), key, "left_anti").count(),
        "timestamp": as_datetime(run_time), "success": True,
    }
    audit_append(audit_frame(spark, [record]), lake.audit_path())
    return read_current(spark, lake, database, table)


def repaired_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order silver, as the landed runs left it, repaired from the source table."""
    lake = Lake(fresh_dir(spark, "lake"))
    before = latest_run_rows(read_table(spark, tables_dir, "order_landed"), RUN, KEY)
    write_version(spark, lake, lake.layer_database("silver", "sales", "general"), "order_header", before)
    source = read_table(spark, tables_dir, "order_header").drop("is_deleted")
    return repair_silver(spark, lake, "sales", "general", "order_header", source, KEY, REPAIR_TIME)


REPAIRED_ORDERS_SQL = """
WITH latest AS (
  SELECT order_id, max(run_stamp) AS run_stamp FROM order_landed
  WHERE order_id IS NOT NULL GROUP BY order_id
),
silver AS (SELECT DISTINCT l.* FROM order_landed l JOIN latest USING (order_id, run_stamp)),
one AS (SELECT * FROM silver QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
SELECT CASE WHEN o.order_id IS NOT NULL
             AND row(h.order_no, h.customer_id, h.status, h.net_amount, h.currency, h.order_ts,
                     h.updated_at, h.remarks)
                 IS NOT DISTINCT FROM
                 row(o.order_no, o.customer_id, o.status, o.net_amount, o.currency, o.order_ts,
                     o.updated_at, o.remarks)
            THEN o.run_stamp ELSE '2024/07/01/0605' END AS run_stamp,
       h.order_id, h.order_no, h.customer_id, h.status, h.net_amount, h.currency, h.order_ts,
       h.updated_at, h.remarks
FROM order_header h LEFT JOIN one o ON h.order_id = o.order_id
"""
