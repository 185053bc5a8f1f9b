"""Reports over order lines: their order's status at a change, and ranges for the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.asof import as_of
from stratum.operators.ranges import balanced_ranges
from stratum.sources.tables import read_table


def order_status_at_line_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status an order had when each of its lines was last changed.

    It finds lines that were edited after their order was shipped or invoiced.
    A version that landed late counts from its change, not from its run.
    """
    lines = read_table(spark, tables_dir, "order_line").select("order_id", "line_no", "quantity", "updated_at")
    versions = read_table(spark, tables_dir, "order_landed").select("order_id", "updated_at", "run_stamp", "status")
    found = as_of(lines, versions, "order_id", "updated_at", ["run_stamp", "status"])
    return found.select(
        *lines.columns, F.col("version.status").alias("order_status"), F.col("version.updated_at").alias("version_at")
    )


ORDER_STATUS_AT_LINE_CHANGE_SQL = """
WITH v AS (
  SELECT order_id, updated_at, status FROM order_landed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY run_stamp DESC, status DESC NULLS LAST) = 1
)
SELECT l.order_id, l.line_no, l.quantity, l.updated_at, v.status AS order_status, v.updated_at AS version_at
FROM order_line l ASOF LEFT JOIN v ON l.order_id = v.order_id AND l.updated_at >= v.updated_at
"""


def extract_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ranges of similar size by which order lines can be extracted in parallel."""
    return balanced_ranges(read_table(spark, tables_dir, "order_line"), "order_id")
