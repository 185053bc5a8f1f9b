"""Named reports over the control table, alone or against the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import control as ops
from stratum.sources.tables import read_table

AS_OF = "2024-07-01 00:00:00"


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meta_data")


def active_loads(
    spark: SparkSession, tables_dir: str, stage: str = "BronzeToSilver"
) -> DataFrame:
    """Control rows the silver stage must load, with layer table names."""
    return ops.active_loads(_control(spark, tables_dir), stage)


ACTIVE_LOADS_SQL = """
SELECT sno, table_name, database, domain, classification, merge_strategy, merge_key,
       watermark_column, last_ingested_time, source_system, notebook_name,
       'bronze_' || domain || '_' || classification || '.' || table_name AS bronze_name,
       'silver_' || domain || '_' || classification || '.' || table_name AS silver_name,
       domain || '_' || classification || '.' || table_name AS gold_name
FROM meta_data WHERE is_active = 1 AND Layer = 'BronzeToSilver'
"""


def control_table_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control rows that would load wrongly or fail, with their reasons."""
    return ops.validation_reasons(_control(spark, tables_dir))


CONTROL_TABLE_VALIDATION_SQL = """
WITH c AS (
  SELECT *, count(*) FILTER (WHERE is_active = 1)
              OVER (PARTITION BY Layer, lower(trim(table_name))) AS peers
  FROM meta_data
),
r AS (
  SELECT sno, table_name, Layer, list_sort(list_filter([
    CASE WHEN merge_strategy IS DISTINCT FROM 'INC' AND upper(trim(merge_strategy)) = 'INC'
         THEN 'strategy_not_exact' END,
    CASE WHEN merge_strategy = 'INC' AND coalesce(trim(merge_key), '') = ''
         THEN 'inc_without_key' END,
    CASE WHEN merge_strategy = 'INC' AND coalesce(trim(watermark_column), '') = ''
         THEN 'inc_without_watermark' END,
    CASE WHEN is_active IS NULL THEN 'null_active' END,
    CASE WHEN Layer IS NULL
           OR Layer NOT IN ('bronze', 'LandingToBronze', 'BronzeToSilver', 'SilverToGold')
         THEN 'unknown_layer' END,
    CASE WHEN is_active = 1 AND peers > 1 THEN 'duplicate_active' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM c
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def stale_active_tables(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Active landing rows whose table has not loaded in the last three days."""
    return ops.stale_tables(
        _control(spark, tables_dir), read_table(spark, tables_dir, "ingestion_log"), as_of
    )


STALE_ACTIVE_TABLES_SQL = """
WITH s AS (
  SELECT lower(trim(table_name)) AS n,
         max(timestamp) FILTER (WHERE timestamp <= TIMESTAMP '2024-07-01 00:00:00')
           AS last_success,
         count(*) FILTER (WHERE timestamp BETWEEN TIMESTAMP '2024-06-28 00:00:00'
                                              AND TIMESTAMP '2024-07-01 00:00:00') AS recent
  FROM ingestion_log WHERE success AND Layer IN ('bronze', 'landing') GROUP BY 1
)
SELECT c.sno, c.table_name, s.last_success
FROM meta_data c LEFT JOIN s ON lower(trim(c.table_name)) = s.n
WHERE c.is_active = 1 AND c.Layer = 'bronze' AND coalesce(s.recent, 0) = 0
"""


def mark_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental control rows whose stored mark differs from the logged one."""
    return ops.mark_mismatches(
        _control(spark, tables_dir), read_table(spark, tables_dir, "ingestion_log")
    )


MARK_CONSISTENCY_CHECK_SQL = """
WITH m AS (
  SELECT lower(trim(table_name)) AS n, watermark_to AS logged_mark
  FROM ingestion_log
  WHERE success AND Layer IN ('bronze', 'landing') AND watermark_to IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(table_name))
                             ORDER BY timestamp DESC, watermark_to DESC) = 1
)
SELECT c.sno, c.table_name, c.last_ingested_time, m.logged_mark
FROM meta_data c LEFT JOIN m ON lower(trim(c.table_name)) = m.n
WHERE c.Layer = 'bronze' AND c.merge_strategy = 'INC'
  AND c.last_ingested_time IS DISTINCT FROM m.logged_mark
"""
