"""Reports and rebuilds over the landed history of the order header.

``order_landed`` holds every batch the landing stage received for
``order_header``: one ``run_stamp`` per daily run, then the source columns.
These jobs answer what silver looks like after the backlog, how each run
looked, and where the history breaks the loader's assumptions.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import stamp_to_time
from stratum.operators.history import latest_version_per_key, replay_history
from stratum.operators.quality import (
    exact_repeat_reasons,
    profile_columns,
)
from stratum.operators.watermark import late_rows, mark_progression
from stratum.sources.tables import read_table

RUN = "run_stamp"
KEY = "order_id"
WATERMARK = "updated_at"


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_landed")


# --------------------------------------------------------------------------
# Replays


def replay_landed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of order_header rebuilt from every landed run, oldest first."""
    return replay_history(_landed(spark, tables_dir), RUN, KEY)


REPLAY_LANDED_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_landed)
SELECT * FROM (
  SELECT * FROM d WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_stamp DESC) = 1
)
UNION ALL
SELECT * FROM d WHERE order_id IS NULL
"""

POINT_IN_TIME_RUN = "2024/03/31/0605"


def point_in_time_silver(
    spark: SparkSession, tables_dir: str, as_of_run: str = POINT_IN_TIME_RUN
) -> DataFrame:
    """Silver as it stood right after run ``as_of_run``.

    The run filter is a plain predicate on the scan, so Parquet skips row
    groups of later runs.
    """
    return replay_history(_landed(spark, tables_dir), RUN, KEY, upto_run=as_of_run)


POINT_IN_TIME_SILVER_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_landed WHERE run_stamp <= '2024/03/31/0605')
SELECT * FROM (
  SELECT * FROM d WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_stamp DESC) = 1
)
UNION ALL
SELECT * FROM d WHERE order_id IS NULL
"""


def latest_landed_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest landed version of each order by watermark, then run stamp."""
    landed = _landed(spark, tables_dir)
    return latest_version_per_key(landed, KEY, [WATERMARK, RUN]).select(
        KEY, RUN, *[c for c in landed.columns if c not in (KEY, RUN)]
    )


LATEST_VERSION_PER_KEY_SQL = """
SELECT order_id, run_stamp, order_no, customer_id, status, net_amount, currency,
       order_ts, updated_at, remarks
FROM order_landed WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY updated_at DESC NULLS LAST, run_stamp DESC) = 1
"""


def source_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the source and the silver built from history disagree.

    Silver is the replay of every landed run with NULL keys dropped.  A full
    outer join on the key lists keys on one side only and keys whose values
    differ (NULL equal to NULL, text compared exactly).
    """
    silver = replay_history(_landed(spark, tables_dir), RUN, KEY, keep_null_keys=False)
    source = read_table(spark, tables_dir, "order_header")
    compared = [c for c in silver.columns if c not in (RUN, KEY)]
    s = silver.select(KEY, *compared).alias("s")
    o = source.select(KEY, *compared).alias("o")
    differs = F.lit(False)
    for name in compared:
        differs = differs | ~F.col(f"s.{name}").eqNullSafe(F.col(f"o.{name}"))
    joined = o.join(s, F.col(f"o.{KEY}") == F.col(f"s.{KEY}"), "full_outer")
    issue = (
        F.when(F.col(f"s.{KEY}").isNull(), F.lit("missing_in_silver"))
        .when(F.col(f"o.{KEY}").isNull(), F.lit("extra_in_silver"))
        .when(differs, F.lit("differs"))
    )
    return (
        joined.select(
            F.coalesce(F.col(f"o.{KEY}"), F.col(f"s.{KEY}")).alias(KEY),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


SOURCE_SILVER_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_landed WHERE order_id IS NOT NULL),
s AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_stamp DESC) = 1
)
SELECT coalesce(o.order_id, s.order_id) AS order_id,
       CASE WHEN s.order_id IS NULL THEN 'missing_in_silver'
            WHEN o.order_id IS NULL THEN 'extra_in_silver'
            ELSE 'differs' END AS issue
FROM order_header o FULL OUTER JOIN s ON o.order_id = s.order_id
WHERE s.order_id IS NULL OR o.order_id IS NULL
   OR o.order_no IS DISTINCT FROM s.order_no
   OR o.customer_id IS DISTINCT FROM s.customer_id
   OR o.status IS DISTINCT FROM s.status
   OR o.net_amount IS DISTINCT FROM s.net_amount
   OR o.currency IS DISTINCT FROM s.currency
   OR o.order_ts IS DISTINCT FROM s.order_ts
   OR o.updated_at IS DISTINCT FROM s.updated_at
   OR o.remarks IS DISTINCT FROM s.remarks
"""


# --------------------------------------------------------------------------
# Marks and late rows


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark before and after each landing run, all runs successful."""
    return mark_progression(_landed(spark, tables_dir), RUN, WATERMARK)


WATERMARK_ADVANCE_SQL = """
WITH r AS (SELECT run_stamp, max(updated_at) AS m FROM order_landed GROUP BY run_stamp)
SELECT run_stamp,
       max(m) OVER (ORDER BY run_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS watermark_from,
       max(m) OVER (ORDER BY run_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS watermark_to
FROM r
"""


def late_row_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows at or below the mark before their run, with their lag."""
    return late_rows(_landed(spark, tables_dir), RUN, KEY, WATERMARK)


LATE_ROW_DETECTION_SQL = """
WITH r AS (SELECT run_stamp, max(updated_at) AS m FROM order_landed GROUP BY run_stamp),
k AS (
  SELECT run_stamp,
         max(m) OVER (ORDER BY run_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS mark_before
  FROM r
)
SELECT l.run_stamp, l.order_id, l.updated_at, k.mark_before,
       (epoch_us(k.mark_before) - epoch_us(l.updated_at)) / 1000000.0 AS lag_seconds
FROM order_landed l JOIN k USING (run_stamp)
WHERE l.updated_at IS NOT NULL AND l.updated_at <= k.mark_before
"""


# --------------------------------------------------------------------------
# Per-run records and profiles


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing load record of each landed run.

    Inserted equals the batch size and updated and deleted are zero, as a
    landing load appends a new folder.
    """
    per_run = _landed(spark, tables_dir).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("Total_row_count")
    )
    return per_run.select(
        RUN,
        F.lit("order_header").alias("table_name"),
        F.lit("erp").alias("database"),
        F.lit("sales").alias("domain"),
        F.lit("general").alias("classification"),
        F.lit("landing").alias("Layer"),
        F.col("Total_row_count"),
        F.col("Total_row_count").alias("Records_inserted"),
        F.lit(0).cast("bigint").alias("Records_updated"),
        F.lit(0).cast("bigint").alias("Records_deleted"),
        stamp_to_time(F.col(RUN)).alias("timestamp"),
    )


LOAD_METRICS_SQL = """
SELECT run_stamp, 'order_header' AS table_name, 'erp' AS database, 'sales' AS domain,
       'general' AS classification, 'landing' AS Layer,
       count(*)::BIGINT AS Total_row_count, count(*)::BIGINT AS Records_inserted,
       0::BIGINT AS Records_updated, 0::BIGINT AS Records_deleted,
       strptime(run_stamp, '%Y/%m/%d/%H%M') AS timestamp
FROM order_landed GROUP BY run_stamp
"""


def merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted and updated counts of each landed run merged into order_header.

    Every run is measured against the same target.  The target's keys are
    reduced to one row per key before the join, so repeated target keys do
    not change the counts.  Rows with a NULL key never match and skip the join.
    """
    landed = _landed(spark, tables_dir).dropDuplicates().select(RUN, KEY)
    target_keys = (
        read_table(spark, tables_dir, "order_header")
        .where(F.col(KEY).isNotNull())
        .select(KEY)
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    matched = landed.where(F.col(KEY).isNotNull()).join(target_keys, KEY, "left").select(RUN, "_hit")
    unkeyed = landed.where(F.col(KEY).isNull()).select(RUN, F.lit(None).cast("boolean").alias("_hit"))
    return matched.union(unkeyed).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("Total_row_count"),
        F.count_if(F.col("_hit").isNull()).alias("Records_inserted"),
        F.count_if(F.col("_hit").isNotNull()).alias("Records_updated"),
        F.lit(0).cast("bigint").alias("Records_deleted"),
    )


MERGE_METRICS_SQL = """
WITH b AS (SELECT DISTINCT * FROM order_landed),
t AS (SELECT DISTINCT order_id FROM order_header WHERE order_id IS NOT NULL)
SELECT b.run_stamp, count(*)::BIGINT AS Total_row_count,
       count(*) FILTER (WHERE t.order_id IS NULL)::BIGINT AS Records_inserted,
       count(*) FILTER (WHERE t.order_id IS NOT NULL)::BIGINT AS Records_updated,
       0::BIGINT AS Records_deleted
FROM b LEFT JOIN t ON b.order_id = t.order_id
GROUP BY b.run_stamp
"""


def landed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed row once, all columns compared, NULLs equal."""
    return _landed(spark, tables_dir).dropDuplicates()


LANDED_DEDUP_SQL = "SELECT DISTINCT * FROM order_landed"


def batch_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows to quarantine: NULL key, NULL watermark or a repeated copy."""
    flagged = exact_repeat_reasons(
        _landed(spark, tables_dir),
        null_checks={"null_key": KEY, "null_watermark": WATERMARK},
    )
    return flagged.where(F.size("reasons") > 0)


BATCH_VALIDATION_QUARANTINE_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_stamp, order_id, order_no, customer_id, status, net_amount,
                 currency, order_ts, updated_at, remarks) AS copy_no
  FROM order_landed
),
r AS (
  SELECT * EXCLUDE (copy_no),
         list_sort(list_filter([
           CASE WHEN copy_no > 1 THEN 'repeated_row' END,
           CASE WHEN order_id IS NULL THEN 'null_key' END,
           CASE WHEN updated_at IS NULL THEN 'null_watermark' END], lambda x: x IS NOT NULL))
           AS reasons
  FROM n
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def landed_run_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, keys, NULL keys, repeats and watermark range of each landed run.

    Rows are first reduced to distinct rows with their copy count (combined
    map-side, so a row copied many times costs one row per task), and the
    run summary is computed from those.
    """
    landed = _landed(spark, tables_dir)
    distinct_rows = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_n"))
    stats = distinct_rows.groupBy(RUN).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct(KEY).alias("distinct_keys"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("_n")).otherwise(F.lit(0))).alias(
            "null_key_rows"
        ),
        F.min(WATERMARK).alias("min_updated_at"),
        F.max(WATERMARK).alias("max_updated_at"),
    )
    return stats.select(
        RUN,
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_keys",
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
        "min_updated_at",
        "max_updated_at",
    )


LANDED_RUN_INVENTORY_SQL = """
WITH d AS (SELECT run_stamp, count(*) AS n FROM (SELECT DISTINCT * FROM order_landed)
           GROUP BY run_stamp)
SELECT l.run_stamp, count(*)::BIGINT AS rows,
       count(DISTINCT order_id)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_key_rows,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows,
       min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at
FROM order_landed l JOIN d USING (run_stamp)
GROUP BY l.run_stamp
"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values per landed run and column."""
    return profile_columns(_landed(spark, tables_dir), RUN)


COLUMN_NULL_PROFILE_SQL = """
SELECT run_stamp, column_name, rows::BIGINT AS rows, s.n::BIGINT AS null_count,
       s.d::BIGINT AS distinct_count
FROM (UNPIVOT (
  SELECT run_stamp, count(*) AS rows,
    {'n': count(*) - count(order_id), 'd': count(DISTINCT order_id)} AS order_id,
    {'n': count(*) - count(order_no), 'd': count(DISTINCT order_no)} AS order_no,
    {'n': count(*) - count(customer_id), 'd': count(DISTINCT customer_id)} AS customer_id,
    {'n': count(*) - count(status), 'd': count(DISTINCT status)} AS status,
    {'n': count(*) - count(net_amount), 'd': count(DISTINCT net_amount)} AS net_amount,
    {'n': count(*) - count(currency), 'd': count(DISTINCT currency)} AS currency,
    {'n': count(*) - count(order_ts), 'd': count(DISTINCT order_ts)} AS order_ts,
    {'n': count(*) - count(updated_at), 'd': count(DISTINCT updated_at)} AS updated_at,
    {'n': count(*) - count(remarks), 'd': count(DISTINCT remarks)} AS remarks
  FROM order_landed GROUP BY run_stamp
) ON order_id, order_no, customer_id, status, net_amount, currency, order_ts,
     updated_at, remarks
INTO NAME column_name VALUE s)
"""


def approx_distinct_customers_per_run(
    spark: SparkSession, tables_dir: str, relative_sd: float = 0.01
) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct customers per landed run.

    The sketch is merged map-side, so the shuffle carries one small register
    array per run and task, however many customers a run touches.
    """
    return _landed(spark, tables_dir).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", relative_sd).alias("approx_customers"),
    )


def top_changed_orders(
    spark: SparkSession, tables_dir: str, top: int = 20
) -> DataFrame:
    """The orders landed in the most runs: the keys that churn most.

    Versions per order come from a two-level aggregation (distinct
    (order, run) pairs, then per order), and the top list is taken with a
    bounded ``limit`` after a global sort, which Spark runs as a per-task
    top-k followed by a merge of those small lists.
    """
    landed = _landed(spark, tables_dir).where(F.col(KEY).isNotNull())
    per_order = (
        landed.select(KEY, RUN)
        .distinct()
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("versions"), F.max(RUN).alias("last_run"))
    )
    ranked = per_order.orderBy(F.col("versions").desc(), F.col(KEY).asc()).limit(top)
    return ranked.select(
        F.row_number()
        .over(Window.orderBy(F.col("versions").desc(), F.col(KEY).asc()))
        .cast("int")
        .alias("rank"),
        KEY,
        "versions",
        "last_run",
    )


TOP_CHANGED_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY versions DESC, order_id)::INTEGER AS rank,
       order_id, versions, last_run
FROM (SELECT order_id, count(DISTINCT run_stamp)::BIGINT AS versions,
             max(run_stamp) AS last_run
      FROM order_landed WHERE order_id IS NOT NULL GROUP BY order_id)
ORDER BY versions DESC, order_id LIMIT 20
"""


def late_row_rate_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed run: rows, late rows and their share, and the largest lag.

    A late row's watermark was already at or below the mark before its run,
    so a strict incremental extract misses it.  The rate per run shows how
    much lateness a stream over the landed runs must allow.
    """
    landed = _landed(spark, tables_dir)
    late = late_rows(landed, RUN, KEY, WATERMARK).groupBy(RUN).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lag_seconds").alias("max_lag_seconds")
    )
    per_run = landed.groupBy(RUN).agg(F.count(F.lit(1)).alias("rows"))
    joined = per_run.join(late, RUN, "left")
    late_count = F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        RUN,
        "rows",
        late_count.alias("late_rows"),
        (late_count / F.col("rows").cast("double")).alias("late_share"),
        "max_lag_seconds",
    )


LATE_ROW_RATE_BY_RUN_SQL = """
WITH r AS (SELECT run_stamp, max(updated_at) AS m, count(*) AS n
           FROM order_landed GROUP BY run_stamp),
k AS (
  SELECT run_stamp, n,
         max(m) OVER (ORDER BY run_stamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS mark_before
  FROM r
),
l AS (
  SELECT l.run_stamp, count(*) AS late_rows,
         max((epoch_us(k.mark_before) - epoch_us(l.updated_at)) / 1000000.0) AS max_lag
  FROM order_landed l JOIN k USING (run_stamp)
  WHERE l.updated_at IS NOT NULL AND l.updated_at <= k.mark_before
  GROUP BY l.run_stamp
)
SELECT k.run_stamp, k.n::BIGINT AS rows, coalesce(l.late_rows, 0)::BIGINT AS late_rows,
       coalesce(l.late_rows, 0) / k.n::DOUBLE AS late_share, l.max_lag AS max_lag_seconds
FROM k LEFT JOIN l USING (run_stamp)
"""


def deleted_orders_in_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders the source flags as deleted that incremental silver still holds.

    An incremental upsert never removes a key, and the landed batches do not
    carry the soft-delete flag, so silver holds every non-NULL order id ever
    landed, written last by the newest run that landed it.  Deleted source
    orders are therefore matched against one row per landed order (a
    map-side combined ``max`` of the run, safe for hot keys) instead of a
    replay of the history.
    """
    deleted = (
        read_table(spark, tables_dir, "order_header")
        .where(F.col("is_deleted"))
        .select(KEY, "customer_id", "status", WATERMARK)
    )
    last_runs = (
        _landed(spark, tables_dir)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max(RUN).alias("last_landed_run"))
    )
    return deleted.join(last_runs, KEY, "inner")


DELETED_ORDERS_IN_SILVER_SQL = """
SELECT h.order_id, h.customer_id, h.status, h.updated_at, l.last_landed_run
FROM order_header h
JOIN (SELECT order_id, max(run_stamp) AS last_landed_run FROM order_landed
      WHERE order_id IS NOT NULL GROUP BY order_id) l USING (order_id)
WHERE h.is_deleted
"""
