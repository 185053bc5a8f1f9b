"""Order silver and gold kept current from the changes of landed runs.

A daily load that rewrites a whole table costs more every day.  These jobs
touch what a run changes: months of silver, totals of gold.  They take one run
or a backlog of runs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.lake import Lake, next_version, read_current, write_version
from stratum.operators.changes import run_changes
from stratum.session import fresh_dir
from stratum.sources.tables import read_table

RUN = "run_stamp"
KEY = "order_id"
PLACE = ("silver_sales_general", "order_header_by_month")
NO_MONTH = "none"


def merge_by_part(spark: SparkSession, lake: Lake, place: tuple[str, str], batch: DataFrame, run: str, key: str, part: Column) -> DataFrame:
    """Merge landed runs into a table stored in parts; returns the table's parts.

    ``part`` (a date or number) tells where a row is stored.  Only parts that a
    run puts a row into or takes one out of are written anew; all others keep
    their files.  A part is a folder, and the table is the list of its parts:
    ``part``, ``folder``, ``row_count`` and ``last_written_by``, the last run that
    changed it.  A new list takes effect at once when it is complete.

    Repeated rows of a run count once.  Rows of a key that a run holds in
    different rows are written to a quarantine folder.  Rows without a key are
    added.  The list has a row per part and passes through the driver.
    """
    name = F.coalesce(part.cast("string"), F.lit(NO_MONTH)).alias("part")
    base = f"{lake.root}/parts/{'/'.join(place)}/{next_version(spark, lake, *place)}"
    changes, aside = run_changes(batch, run, key)
    aside.write.parquet(f"{base}/quarantine")
    changes.withColumn("part", name).write.parquet(f"{base}/changes")
    changes = spark.read.parquet(f"{base}/changes")
    parts = read_current(spark, lake, *place)
    folders = [] if parts is None else parts.collect()
    events = changes.select("part", F.col(run).alias("at")).union(changes.where("replaced_by is not null").select("part", "replaced_by"))
    if folders:
        # Only keys and places of the stored rows are read to find those that a run replaces.
        keys = changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(run).alias("at"))
        held = stored_parts(spark, [row["folder"] for row in folders]).select(key, name)
        events = events.union(held.join(keys, key).select("part", "at"))
    touched = {row["part"]: row["at"] for row in events.groupBy("part").agg(F.max("at").alias("at")).collect()}

    columns = batch.columns
    rows = changes.where("replaced_by is null").select(*columns, "part")
    old = [row["folder"] for row in folders if row["part"] in touched]
    if old:
        kept = stored_parts(spark, old)
        rest = kept.where(F.col(key).isNotNull()).join(changes.select(key), key, "left_anti").select(columns)
        rows = rows.union(rest.union(kept.where(F.col(key).isNull()).select(columns)).select(*columns, name))
    # One file for each part and task that has rows of it; a large part is written by several tasks.
    rows.repartition("part", F.pmod(F.xxhash64(key), F.lit(8))).write.partitionBy("part").parquet(f"{base}/rows")
    counts = spark.read.option("basePath", f"{base}/rows").schema("part string").parquet(f"{base}/rows").groupBy("part").count().collect()
    written = [(row["part"], f"{base}/rows/part={row['part']}", row["count"], touched[row["part"]]) for row in counts]
    written += [tuple(row) for row in folders if row["part"] not in touched]
    table = spark.createDataFrame(written, "part string, folder string, row_count long, last_written_by string")
    write_version(spark, lake, *place, table.coalesce(1))
    return read_current(spark, lake, *place)


def stored_parts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The rows of some parts of a table."""
    return spark.read.parquet(*folders)


def monthly_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order silver by month: the months' rows and the last run that changed each.

    The first run fills the table, a backlog of runs follows, and then the last
    run alone, as on an ordinary day.
    """
    landed = read_table(spark, tables_dir, "order_landed")
    first, last = landed.agg(F.min(RUN), F.max(RUN)).first()
    lake, parts = Lake(fresh_dir(spark, "lake")), None
    for when in (F.col(RUN) == first, (F.col(RUN) > first) & (F.col(RUN) < last), (F.col(RUN) == last) & (F.col(RUN) > first)):
        parts = merge_by_part(spark, lake, PLACE, landed.where(when), RUN, KEY, F.trunc("order_ts", "month"))
    return parts.select(
        F.when(F.col("part") != NO_MONTH, F.col("part")).cast("date").alias("order_month"), "row_count", "last_written_by"
    )


# Rows that take part, with the run that replaces each.
CHANGES_SQL = """
d AS (SELECT DISTINCT * FROM order_landed),
c AS (SELECT *, order_id IS NOT NULL AND count(*) OVER (PARTITION BY run_stamp, order_id) > 1 AS aside FROM d),
v AS (
  SELECT *, CASE WHEN order_id IS NOT NULL THEN lead(run_stamp) OVER w END AS replaced_by,
         order_id IS NOT NULL AND lag(run_stamp) OVER w IS NOT NULL AS was_held
  FROM c WHERE NOT aside WINDOW w AS (PARTITION BY order_id ORDER BY run_stamp)
)"""

MONTHLY_SILVER_SQL = f"""
WITH {CHANGES_SQL},
e AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month, run_stamp AS changed_by, replaced_by IS NULL AS stays FROM v
  UNION ALL
  SELECT CAST(date_trunc('month', order_ts) AS DATE), replaced_by, false FROM v WHERE replaced_by IS NOT NULL
)
SELECT order_month, count(*) FILTER (stays) AS row_count, max(changed_by) AS last_written_by
FROM e GROUP BY order_month HAVING count(*) FILTER (stays) > 0
"""


def gold_totals_by_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order totals by status and currency after each run that changed them.

    A new row adds to its group and the row it replaces is taken off its own,
    so silver is never recounted.  The changed totals are written run by run to
    the lake; a group's newest row is its current total.
    """
    changes, aside = run_changes(read_table(spark, tables_dir, "order_landed"), RUN, KEY)
    aside.write.parquet(fresh_dir(spark, "quarantined-orders"))
    group = ["status", "currency"]
    one = lambda sign: (F.lit(sign).cast("long").alias("orders"), F.when(F.col("net_amount").isNotNull(), F.lit(sign)).cast("long").alias("amounts"), (F.col("net_amount") * sign).cast("decimal(18,2)").alias("amount"))
    steps = F.array(
        F.struct(F.col(RUN).alias(RUN), *one(1)), F.struct(F.col("replaced_by").alias(RUN), *one(-1))
    )
    moved = changes.select(*group, F.explode(steps).alias("step")).select(*group, "step.*").where(F.col(RUN).isNotNull())
    per_run = moved.groupBy(RUN, *group).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "amounts", "amount")))
    so_far = Window.partitionBy(*group).orderBy(RUN)
    totals = per_run.select(
        RUN, *group, F.sum("orders").over(so_far).alias("order_count"), F.sum("amounts").over(so_far).alias("amount_count"),
        F.sum("amount").over(so_far).cast("decimal(28,2)").alias("total"),
        ((F.col("orders") != 0) | (F.col("amounts") != 0) | (F.col("amount") != 0)).alias("changed"),
    )
    lake = Lake(fresh_dir(spark, "lake"))
    changed = totals.where("changed").select(
        RUN, *group, "order_count", "amount_count", F.when(F.col("amount_count") > 0, F.col("total")).alias("net_amount_total")
    )
    write_version(spark, lake, "sales_general", "order_totals", changed)
    return read_current(spark, lake, "sales_general", "order_totals")


GOLD_TOTALS_BY_CHANGE_SQL = f"""
WITH {CHANGES_SQL},
r AS (SELECT DISTINCT run_stamp FROM d),
g AS (SELECT DISTINCT status, currency FROM v),
t AS (
  SELECT r.run_stamp, g.status, g.currency, count(v.run_stamp) AS order_count, count(v.net_amount) AS amount_count,
         sum(v.net_amount) AS total
  FROM r CROSS JOIN g LEFT JOIN v
    ON v.status IS NOT DISTINCT FROM g.status AND v.currency IS NOT DISTINCT FROM g.currency
   AND v.run_stamp <= r.run_stamp AND (v.replaced_by IS NULL OR v.replaced_by > r.run_stamp)
  GROUP BY ALL
)
SELECT run_stamp, status, currency, order_count, amount_count, CAST(total AS DECIMAL(28, 2)) AS net_amount_total
FROM t WINDOW w AS (PARTITION BY status, currency ORDER BY run_stamp)
QUALIFY order_count != coalesce(lag(order_count) OVER w, 0) OR amount_count != coalesce(lag(amount_count) OVER w, 0)
     OR total IS DISTINCT FROM lag(total) OVER w
"""


def catch_up(spark: SparkSession, lake: Lake, history: DataFrame, stopped: Column) -> DataFrame:
    """Apply all landed runs to order silver though its stage was ``stopped`` on some.

    A run that is not stopped applies every batch that silver lacks, oldest
    first.  Writes silver, the quarantined rows and, for each batch, the run that
    applied it with its counts; returns these.  Batches after the last run that
    was not stopped wait, and have nulls.
    """
    following = Window.orderBy(RUN).rowsBetween(0, Window.unboundedFollowing)
    # One row per run in this window, not one per landed row.
    runs = history.select(RUN).distinct().withColumn("applied_by", F.first(F.when(~stopped, F.col(RUN)), ignorenulls=True).over(following))
    write_version(spark, lake, "state", "order_batches", runs)
    runs = read_current(spark, lake, "state", "order_batches")
    last = runs.agg(F.max("applied_by")).first()[0]
    changes, aside = run_changes(history.where(F.col(RUN) <= F.lit(last)), RUN, KEY)
    folder = fresh_dir(spark, "quarantined-orders")
    aside.write.parquet(folder)
    silver = changes.where("replaced_by is null").drop("replaced_by", "was_held")
    write_version(spark, lake, "silver_sales_general", "order_header", silver)
    counted = changes.groupBy(RUN).agg(F.count_if(~F.col("was_held")).alias("Records_inserted"), F.count_if("was_held").alias("Records_updated"))
    held = spark.read.parquet(folder).groupBy(RUN).agg(F.count("*").alias("quarantined_rows"))
    count = lambda name: F.when(F.col("applied_by").isNotNull(), F.coalesce(name, F.lit(0))).alias(name)
    report = runs.join(counted, RUN, "left").join(held, RUN, "left").select(
        RUN, "applied_by", *map(count, ("quarantined_rows", "Records_inserted", "Records_updated"))
    )
    write_version(spark, lake, "state", "order_batches", report)
    return read_current(spark, lake, "state", "order_batches")


def run_summaries(history: DataFrame) -> DataFrame:
    """One small row per landed run that answers questions about any span of runs.

    ``customers`` is a sketch of the distinct customers (standard error 0.8 %) and
    ``amounts`` one of the amounts' distribution (ranks within about 1 %).  Sketches
    of several runs merge into that of their span, at any later time.
    """
    return history.groupBy(RUN).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("customer_id", 14).alias("customers"),
        F.kll_sketch_agg_double(F.col("net_amount").cast("double"), 400).alias("amounts"),
    )


def span_activity(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge run summaries into spans: runs, rows, customers and median amount.

    ``spans`` lists the runs of each: ``span`` (its name) and the run column.
    """
    merged = spans.join(summaries, RUN).groupBy("span").agg(
        F.count("*").alias("runs"), F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.kll_merge_agg_double("amounts", 400).alias("amounts"),
    )
    known = F.kll_sketch_get_n_double("amounts") > 0
    median = F.when(known, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select("span", "runs", "row_count", "approx_customers", median.alias("approx_median_amount"))


def order_activity_by_span(spark: SparkSession, tables_dir: str, length: int = 30) -> DataFrame:
    """Active customers and median order amount over the last 30 runs, at each run.

    Landed rows are read once, for the summaries; spans come from these alone.
    """
    lake = Lake(fresh_dir(spark, "lake"))
    write_version(spark, lake, "monitoring", "order_runs", run_summaries(read_table(spark, tables_dir, "order_landed")))
    summaries = read_current(spark, lake, "monitoring", "order_runs")
    # One row per run in this window.
    last = Window.orderBy(RUN).rowsBetween(1 - length, 0)
    spans = summaries.select(F.col(RUN).alias("span"), F.collect_list(RUN).over(last).alias("runs")).select("span", F.explode("runs").alias(RUN))
    return span_activity(summaries, spans).withColumnRenamed("span", RUN)
