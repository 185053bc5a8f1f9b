"""Merge checks run on source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators.merge import merge_conflicts as find_conflicts
from stratum.sources.tables import read_table


def merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of order_line that would make an upsert of it into itself ambiguous.

    ``(order_id, line_no)`` is the control table's merge key of order lines;
    the table is both target and batch, as after a rerun that lands the whole
    table again.
    """
    lines = read_table(spark, tables_dir, "order_line")
    return find_conflicts(lines, lines, "order_id, line_no")


MERGE_CONFLICTS_SQL = """
WITH b AS (SELECT order_id, line_no, count(*) AS source_rows FROM order_line
           WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL
           HAVING count(*) > 1)
SELECT b.order_id, b.line_no, b.source_rows::BIGINT AS source_rows,
       b.source_rows::BIGINT AS target_rows
FROM b
"""
