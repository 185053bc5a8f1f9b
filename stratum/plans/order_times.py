"""How long orders stay in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import none_null
from stratum.operators.medians import exact_medians
from stratum.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds


def status_changes(versions: DataFrame) -> DataFrame:
    """Each move of an order to another status, and how long it had kept the one before.

    ``versions`` has ``order_id``, ``updated_at``, ``run_stamp`` and ``status``.
    Rows lacking an order, a time or a status do not count.  Of versions changed at
    the same time the one landed last counts, so copies of a row change nothing.
    """
    status = F.upper(F.trim("status"))
    known = versions.where(none_null(["order_id", "updated_at", "status"]))
    states = known.groupBy("order_id", "updated_at").agg(F.max(F.struct("run_stamp", status.alias("status"))).alias("v"))
    in_time = Window.partitionBy("order_id").orderBy("updated_at")
    stays = states.select(
        "order_id", "updated_at", F.col("v.status").alias("from_status"), F.lag("v.status").over(in_time).alias("earlier")
    ).where(~F.col("from_status").eqNullSafe(F.col("earlier")))
    moved = stays.select(
        "order_id",
        "from_status",
        F.lead("from_status").over(in_time).alias("to_status"),
        (F.lead("updated_at").over(in_time) - F.col("updated_at")).alias("stay"),
    )
    seconds = F.col("stay").cast("interval second").cast("decimal(18,6)")
    return moved.where(F.col("to_status").isNotNull()).select(
        "order_id", "from_status", "to_status", (seconds * 1_000_000).cast("long").alias("micros")
    )


def order_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, mean and exact median duration of each change of status, in hours.

    Late-landed versions count from their change, not from their run.
    """
    landed = read_table(spark, tables_dir, "order_landed").select("order_id", "updated_at", "run_stamp", "status")
    changes = status_changes(landed)
    pair = ["from_status", "to_status"]
    means = changes.groupBy(*pair).agg(F.count(F.lit(1)).alias("transitions"), (F.avg("micros") / HOUR).alias("avg_hours"))
    return means.join(exact_medians(changes, pair, "micros", HOUR), pair).select(
        *pair, "transitions", "avg_hours", (F.col("median") / HOUR).alias("median_hours")
    )


ORDER_CYCLE_TIMES_SQL = """
WITH v AS (
  SELECT order_id, updated_at, upper(trim(status)) AS status FROM order_landed
  WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY run_stamp DESC, upper(trim(status)) DESC) = 1
),
s AS (
  SELECT * FROM v
  QUALIFY lag(status) OVER (PARTITION BY order_id ORDER BY updated_at) IS DISTINCT FROM status
),
t AS (
  SELECT status AS from_status, lead(status) OVER w AS to_status,
         date_diff('microsecond', updated_at, lead(updated_at) OVER w) / 3600000000.0 AS hours
  FROM s WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*)::BIGINT AS transitions, avg(hours)::DOUBLE AS avg_hours,
       median(hours)::DOUBLE AS median_hours
FROM t WHERE to_status IS NOT NULL GROUP BY 1, 2
"""
