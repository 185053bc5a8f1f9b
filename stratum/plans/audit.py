"""Named reports over the audit log ``ingestion_log``.

Each function reads the log from a table folder and returns one report; the
``*_SQL`` constant beside it states the same result in plain SQL over the
tables as views, and the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import audit as ops
from stratum.sources.tables import read_table

# As-of time of the freshness reports.
AS_OF = "2024-07-01 00:00:00"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingestion_log")


def latest_run_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's most recent load record, with its JSON form."""
    return ops.latest_records(_log(spark, tables_dir))


LATEST_RUN_RECORD_SQL = """
SELECT domain, classification, table_name, database, Layer, Total_row_count,
       Records_inserted, Records_updated, Records_deleted, timestamp,
       to_json({'table_name': table_name, 'database': database, 'domain': domain,
                'classification': classification, 'Layer': Layer,
                'Total_row_count': Total_row_count, 'Records_inserted': Records_inserted,
                'Records_updated': Records_updated, 'Records_deleted': Records_deleted,
                'timestamp': CAST(timestamp AS VARCHAR)}) AS record
FROM ingestion_log
QUALIFY row_number() OVER (
  PARTITION BY domain, classification, table_name
  ORDER BY timestamp DESC,
           CASE Layer WHEN 'gold' THEN 3 WHEN 'silver' THEN 2
                      WHEN 'bronze' THEN 1 WHEN 'landing' THEN 1 END DESC NULLS LAST) = 1
"""


def run_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The success or failure message of every load record."""
    return ops.status_messages(_log(spark, tables_dir))


RUN_STATUS_REPORT_SQL = """
SELECT table_name, Layer, timestamp, success,
       CASE WHEN success THEN 'Data Ingestion Succeeded for table: ' || table_name
                              || '. Total Rows Processed: '
                              || coalesce(CAST(Total_row_count AS VARCHAR), 'None')
            WHEN NOT success THEN 'Data Ingestion Failed for table: ' || table_name
                              || '. Check the logs for more details.'
       END AS message
FROM ingestion_log
"""


def table_freshness(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Last attempt, last success and staleness per table and layer."""
    return ops.freshness(_log(spark, tables_dir), as_of)


TABLE_FRESHNESS_SQL = """
SELECT lower(trim(table_name)) AS table_name,
       CASE WHEN Layer = 'landing' THEN 'bronze' ELSE Layer END AS layer,
       max(timestamp) AS last_attempt,
       max(timestamp) FILTER (WHERE success) AS last_success,
       (epoch_us(TIMESTAMP '2024-07-01 00:00:00')
        - epoch_us(max(timestamp) FILTER (WHERE success))) / 3600000000.0
         AS hours_since_success
FROM ingestion_log GROUP BY 1, 2
"""


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per day and layer from successful load records."""
    return ops.daily_volume(_log(spark, tables_dir))


DAILY_LOAD_VOLUME_SQL = """
SELECT CAST(timestamp AS DATE) AS load_date,
       CASE WHEN Layer = 'landing' THEN 'bronze' ELSE Layer END AS layer,
       count(*)::BIGINT AS loads,
       coalesce(sum(Total_row_count), 0)::BIGINT AS rows_loaded,
       coalesce(sum(Records_inserted), 0)::BIGINT AS rows_inserted,
       coalesce(sum(Records_updated), 0)::BIGINT AS rows_updated
FROM ingestion_log WHERE success GROUP BY 1, 2
"""


def failure_rate_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure counts and rate of load attempts per table and layer."""
    return ops.failure_rates(_log(spark, tables_dir))


FAILURE_RATE_BY_TABLE_SQL = """
SELECT lower(trim(table_name)) AS table_name,
       CASE WHEN Layer = 'landing' THEN 'bronze' ELSE Layer END AS layer,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE NOT success)::BIGINT AS failures,
       count(*) FILTER (WHERE success IS NULL)::BIGINT AS unknown,
       CASE WHEN count(success) > 0
            THEN count(*) FILTER (WHERE NOT success) / count(success)::DOUBLE END
         AS failure_rate
FROM ingestion_log GROUP BY 1, 2
"""


def load_duration_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each table's daily run took across its layers."""
    return ops.run_durations(_log(spark, tables_dir))


LOAD_DURATION_BY_RUN_SQL = """
SELECT lower(trim(table_name)) AS table_name, CAST(timestamp AS DATE) AS run_date,
       min(timestamp) AS first_logged, max(timestamp) AS last_logged,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1000000.0
         AS duration_seconds,
       count(DISTINCT CASE WHEN Layer = 'landing' THEN 'bronze' ELSE Layer END)::BIGINT
         AS layers_logged,
       coalesce(bool_or(NOT success), false) AS failed
FROM ingestion_log GROUP BY 1, 2
"""


def duplicate_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows written more than once, with their number of copies."""
    return ops.repeated_rows(_log(spark, tables_dir))


DUPLICATE_AUDIT_ROWS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM ingestion_log GROUP BY ALL HAVING count(*) > 1
"""


def run_stamp_collision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing loads of one table that share a minute."""
    return ops.stamp_collisions(_log(spark, tables_dir))


RUN_STAMP_COLLISION_SQL = """
SELECT table_name, date_trunc('minute', timestamp) AS stamp_minute, count(*)::BIGINT AS loads
FROM (SELECT DISTINCT * FROM ingestion_log WHERE Layer IN ('bronze', 'landing'))
GROUP BY 1, 2 HAVING count(*) > 1
"""


def row_count_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads whose row count departs sharply from recent history."""
    return ops.count_anomalies(_log(spark, tables_dir))


ROW_COUNT_ANOMALY_SQL = """
WITH d AS (
  SELECT DISTINCT *, CASE WHEN Layer = 'landing' THEN 'bronze' ELSE Layer END AS load_layer
  FROM ingestion_log WHERE success AND Total_row_count IS NOT NULL
),
w AS (
  SELECT table_name, load_layer AS layer, timestamp, Total_row_count,
         count(*) OVER win AS n,
         avg(Total_row_count::DOUBLE) OVER win AS trailing_mean,
         stddev_pop(Total_row_count::DOUBLE) OVER win AS trailing_stddev
  FROM d
  WINDOW win AS (PARTITION BY table_name, load_layer
                 ORDER BY timestamp NULLS FIRST,
                          database NULLS FIRST,
                          domain NULLS FIRST,
                          classification NULLS FIRST,
                          Layer NULLS FIRST,
                          Total_row_count NULLS FIRST,
                          Records_inserted NULLS FIRST,
                          Records_updated NULLS FIRST,
                          Records_deleted NULLS FIRST,
                          success NULLS FIRST,
                          watermark_from NULLS FIRST,
                          watermark_to NULLS FIRST
                 ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, layer, timestamp, Total_row_count, trailing_mean, trailing_stddev
FROM w
WHERE n >= 14 AND trailing_stddev > 0
  AND abs(Total_row_count - trailing_mean) > 3 * trailing_stddev
"""


def audit_rollup_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows by domain, classification and layer with subtotals."""
    return ops.rollup_totals(_log(spark, tables_dir))


AUDIT_ROLLUP_BY_DOMAIN_SQL = """
SELECT domain, classification, Layer,
       bit_count(grouping_id(domain, classification, Layer))::INTEGER AS level,
       count(*)::BIGINT AS loads, coalesce(sum(Total_row_count), 0)::BIGINT AS rows_loaded
FROM ingestion_log WHERE success
GROUP BY ROLLUP (domain, classification, Layer)
"""


def batch_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of load sizes."""
    return ops.size_quantiles(_log(spark, tables_dir))


def pending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs whose next layer has not succeeded yet."""
    return ops.pending_layers(_log(spark, tables_dir))


PENDING_RUNS_SQL = """
WITH r AS (
  SELECT lower(trim(table_name)) AS table_name, CAST(timestamp AS DATE) AS run_date,
         bool_or(Layer IN ('bronze', 'landing')) AS f, bool_or(Layer = 'silver') AS s,
         bool_or(Layer = 'gold') AS g
  FROM ingestion_log WHERE success GROUP BY 1, 2
)
SELECT table_name, run_date, 'silver' AS pending_layer FROM r WHERE f AND NOT s
UNION ALL
SELECT table_name, run_date, 'gold' FROM r WHERE s AND NOT g
"""


def watermark_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table's mark recovered from the last successful landing record."""
    return ops.restored_marks(_log(spark, tables_dir))


WATERMARK_RESTORE_SQL = """
SELECT lower(trim(table_name)) AS table_name, watermark_to AS restored_mark,
       timestamp AS logged_at
FROM ingestion_log
WHERE success AND Layer IN ('bronze', 'landing') AND watermark_to IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(trim(table_name))
                           ORDER BY timestamp DESC, watermark_to DESC) = 1
"""


def watermark_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing runs whose mark range goes backwards, leaves a gap or overlaps."""
    return ops.mark_range_issues(_log(spark, tables_dir))


WATERMARK_REGRESSION_SQL = """
WITH d AS (
  SELECT DISTINCT * FROM ingestion_log
  WHERE success AND Layer IN ('bronze', 'landing') AND watermark_to IS NOT NULL
),
p AS (
  SELECT table_name, timestamp, watermark_from, watermark_to,
         lag(watermark_to) OVER w AS prev_watermark_to, row_number() OVER w AS pos
  FROM d
  WINDOW w AS (PARTITION BY table_name
               ORDER BY timestamp NULLS FIRST,
                        watermark_to NULLS FIRST,
                        database NULLS FIRST,
                        domain NULLS FIRST,
                        classification NULLS FIRST,
                        Layer NULLS FIRST,
                        Total_row_count NULLS FIRST,
                        Records_inserted NULLS FIRST,
                        Records_updated NULLS FIRST,
                        Records_deleted NULLS FIRST,
                        success NULLS FIRST,
                        watermark_from NULLS FIRST)
),
i AS (
  SELECT *, CASE WHEN watermark_to < watermark_from THEN 'backwards'
                 WHEN pos > 1 AND watermark_from IS NULL THEN 'gap'
                 WHEN pos > 1 AND watermark_from > prev_watermark_to THEN 'gap'
                 WHEN pos > 1 AND watermark_from < prev_watermark_to THEN 'overlap'
            END AS issue
  FROM p
)
SELECT table_name, timestamp, watermark_from, watermark_to, prev_watermark_to, issue
FROM i WHERE issue IS NOT NULL
"""


def layer_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs where silver did not receive the rows landing loaded."""
    return ops.layer_count_gaps(_log(spark, tables_dir))


LAYER_COUNT_RECONCILIATION_SQL = """
WITH r AS (
  SELECT lower(trim(table_name)) AS table_name, CAST(timestamp AS DATE) AS run_date,
         sum(Total_row_count) FILTER (WHERE Layer IN ('bronze', 'landing')) AS landing_rows,
         sum(Total_row_count) FILTER (WHERE Layer = 'silver') AS silver_rows,
         count(*) FILTER (WHERE Layer IN ('bronze', 'landing')) AS landing_loads,
         count(*) FILTER (WHERE Layer = 'silver') AS silver_loads
  FROM ingestion_log WHERE success GROUP BY 1, 2
)
SELECT table_name, run_date, landing_rows::BIGINT AS landing_rows,
       silver_rows::BIGINT AS silver_rows, (silver_rows - landing_rows)::BIGINT AS difference
FROM r
WHERE landing_loads > 0 AND silver_loads > 0
  AND landing_rows IS DISTINCT FROM silver_rows
"""


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a table had no successful landing load."""
    return ops.landing_gaps(_log(spark, tables_dir))


LANDING_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT lower(trim(table_name)) AS table_name, CAST(timestamp AS DATE) AS last_load_day
  FROM ingestion_log WHERE success AND Layer IN ('bronze', 'landing')
),
p AS (
  SELECT table_name, last_load_day,
         lead(last_load_day) OVER (PARTITION BY table_name ORDER BY last_load_day)
           AS next_load_day
  FROM d
)
SELECT table_name, last_load_day, next_load_day,
       (next_load_day - last_load_day - 1)::INTEGER AS missed_days
FROM p WHERE next_load_day - last_load_day > 1
"""
