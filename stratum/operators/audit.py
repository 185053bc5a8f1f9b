"""Operators over the audit log (one row per load attempt of a table and layer).

The log has thirteen columns: the ten fields of a load record, ``success``,
and the mark range ``watermark_from`` / ``watermark_to`` of incremental
landing runs.  The log is small next to the data it describes, but every
operator here is still an aggregation or a window partitioned by table, so
it scales with the number of tables and runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.expressions import canonical_layer, canonical_table, layer_rank, ts_lit

# The ten fields of a load record, in log order; also the keys of its JSON form.
RECORD_FIELDS = (
    "table_name",
    "database",
    "domain",
    "classification",
    "Layer",
    "Total_row_count",
    "Records_inserted",
    "Records_updated",
    "Records_deleted",
    "timestamp",
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("classification", T.StringType()),
        T.StructField("Layer", T.StringType()),
        T.StructField("Total_row_count", T.LongType()),
        T.StructField("Records_inserted", T.LongType()),
        T.StructField("Records_updated", T.LongType()),
        T.StructField("Records_deleted", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("watermark_from", T.TimestampNTZType()),
        T.StructField("watermark_to", T.TimestampNTZType()),
    ]
)

LANDING_LAYERS = ("bronze", "landing")


def record_json(prefix: str = "") -> Column:
    """The load record as a JSON object; NULL fields are written as null."""
    fields = [
        F.col(f"{prefix}{name}").cast("string").alias(name)
        if name == "timestamp"
        else F.col(f"{prefix}{name}").alias(name)
        for name in RECORD_FIELDS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def latest_records(log: DataFrame) -> DataFrame:
    """Each table's most recent record, grouped by domain, classification, name.

    Latest timestamp wins; on a tie the later layer (gold, silver, then
    bronze/landing).  A struct ``max`` picks the winner in one map-side
    combinable aggregation.
    """
    group = ["domain", "classification", "table_name"]
    rest = [c for c in RECORD_FIELDS if c not in group and c != "timestamp"]
    winner = F.max(
        F.struct(
            F.col("timestamp"),
            layer_rank(F.col("Layer")).alias("_rank"),
            *[F.col(c) for c in rest],
        )
    ).alias("_w")
    picked = log.groupBy(*group).agg(winner).select(
        *group, *[F.col(f"_w.{c}").alias(c) for c in rest], F.col("_w.timestamp").alias("timestamp")
    )
    return picked.select(
        *group,
        *[c for c in RECORD_FIELDS if c not in group],
        record_json().alias("record"),
    )


def status_messages(log: DataFrame) -> DataFrame:
    """The team-channel message of every log row (NULL when success is NULL)."""
    count_text = F.coalesce(F.col("Total_row_count").cast("string"), F.lit("None"))
    message = (
        F.when(
            F.col("success"),
            F.concat(
                F.lit("Data Ingestion Succeeded for table: "),
                F.col("table_name"),
                F.lit(". Total Rows Processed: "),
                count_text,
            ),
        )
        .when(
            ~F.col("success"),
            F.concat(
                F.lit("Data Ingestion Failed for table: "),
                F.col("table_name"),
                F.lit(". Check the logs for more details."),
            ),
        )
    )
    return log.select("table_name", "Layer", "timestamp", "success", message.alias("message"))


def freshness(log: DataFrame, as_of) -> DataFrame:
    """Last attempt, last success and hours since success per table and layer."""
    grouped = log.groupBy(
        canonical_table(F.col("table_name")).alias("table_name"),
        canonical_layer(F.col("Layer")).alias("layer"),
    ).agg(
        F.max("timestamp").alias("last_attempt"),
        F.max(F.when(F.col("success"), F.col("timestamp"))).alias("last_success"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("last_success"), ts_lit(as_of)) / F.lit(
        3_600_000_000.0
    )
    return grouped.select("*", hours.alias("hours_since_success"))


def daily_volume(log: DataFrame) -> DataFrame:
    """Successful loads and rows per calendar day and layer."""
    ok = log.where(F.col("success"))
    return ok.groupBy(
        F.to_date("timestamp").alias("load_date"),
        canonical_layer(F.col("Layer")).alias("layer"),
    ).agg(
        F.count(F.lit(1)).alias("loads"),
        F.coalesce(F.sum("Total_row_count"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("Records_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(F.sum("Records_updated"), F.lit(0)).cast("bigint").alias("rows_updated"),
    )


def failure_rates(log: DataFrame) -> DataFrame:
    """Attempts, failures, unknown outcomes and failure rate per table and layer."""
    grouped = log.groupBy(
        canonical_table(F.col("table_name")).alias("table_name"),
        canonical_layer(F.col("Layer")).alias("layer"),
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("success")).alias("failures"),
        F.count_if(F.col("success").isNull()).alias("unknown"),
    )
    known = F.col("attempts") - F.col("unknown")
    return grouped.select(
        "*",
        F.when(known > 0, F.col("failures") / known.cast("double")).alias("failure_rate"),
    )


def run_durations(log: DataFrame) -> DataFrame:
    """Span of each table's daily run across its layers."""
    grouped = log.groupBy(
        canonical_table(F.col("table_name")).alias("table_name"),
        F.to_date("timestamp").alias("run_date"),
    ).agg(
        F.min("timestamp").alias("first_logged"),
        F.max("timestamp").alias("last_logged"),
        F.count_distinct(canonical_layer(F.col("Layer"))).alias("layers_logged"),
        F.coalesce(F.bool_or(~F.col("success")), F.lit(False)).alias("failed"),
    )
    return grouped.select(
        "table_name",
        "run_date",
        "first_logged",
        "last_logged",
        (
            F.timestamp_diff("MICROSECOND", F.col("first_logged"), F.col("last_logged"))
            / F.lit(1_000_000.0)
        ).alias("duration_seconds"),
        "layers_logged",
        "failed",
    )


def repeated_rows(log: DataFrame) -> DataFrame:
    """Groups of identical log rows with their number of copies."""
    return (
        log.groupBy(*log.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def stamp_collisions(log: DataFrame) -> DataFrame:
    """Landing loads of one table within one minute (their folders collide)."""
    landing = log.where(F.col("Layer").isin(*LANDING_LAYERS)).dropDuplicates()
    return (
        landing.groupBy(
            "table_name", F.date_trunc("minute", F.col("timestamp")).alias("stamp_minute")
        )
        .agg(F.count(F.lit(1)).alias("loads"))
        .where(F.col("loads") > 1)
    )


def count_anomalies(log: DataFrame, history: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Loads whose count is more than ``sigmas`` deviations from recent history.

    For every load with at least ``history`` earlier loads of the same table
    and layer, the trailing mean and population deviation of the previous
    ``history`` counts are compared with its own count.
    """
    ok = (
        log.where(F.col("success") & F.col("Total_row_count").isNotNull())
        .dropDuplicates()
        .withColumn("_layer", canonical_layer(F.col("Layer")))
    )
    order = [F.col("timestamp")] + [
        F.col(c) for c in log.columns if c not in ("timestamp", "table_name")
    ]
    window = (
        Window.partitionBy("table_name", "_layer").orderBy(*order).rowsBetween(-history, -1)
    )
    x = F.col("Total_row_count").cast("double")
    stats = ok.select(
        "table_name",
        F.col("_layer").alias("layer"),
        "timestamp",
        "Total_row_count",
        F.count(F.lit(1)).over(window).alias("_n"),
        F.avg(x).over(window).alias("trailing_mean"),
        F.stddev_pop(x).over(window).alias("trailing_stddev"),
    )
    return stats.where(
        (F.col("_n") >= history)
        & (F.col("trailing_stddev") > 0)
        & (F.abs(x - F.col("trailing_mean")) > F.lit(sigmas) * F.col("trailing_stddev"))
    ).drop("_n")


def rollup_totals(log: DataFrame) -> DataFrame:
    """Loads and rows by domain, classification and layer with subtotals."""
    ok = log.where(F.col("success"))
    rolled = ok.rollup("domain", "classification", "Layer").agg(
        F.count(F.lit(1)).alias("loads"),
        F.coalesce(F.sum("Total_row_count"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.select(
        "domain",
        "classification",
        "Layer",
        F.bit_count(F.col("_gid")).cast("int").alias("level"),
        "loads",
        "rows_loaded",
    )


def size_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful load sizes per table and layer.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side, so the cost does not grow with the number of loads.
    """
    ok = log.where(F.col("success") & F.col("Total_row_count").isNotNull())
    grouped = ok.groupBy(
        canonical_table(F.col("table_name")).alias("table_name"),
        canonical_layer(F.col("Layer")).alias("layer"),
    ).agg(
        F.count(F.lit(1)).alias("loads"),
        F.percentile_approx("Total_row_count", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(
        "table_name",
        "layer",
        "loads",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def pending_layers(log: DataFrame) -> DataFrame:
    """Daily runs whose next layer has not succeeded yet."""
    ok = log.where(F.col("success"))
    runs = ok.groupBy(
        canonical_table(F.col("table_name")).alias("table_name"),
        F.to_date("timestamp").alias("run_date"),
    ).agg(
        F.bool_or(F.col("Layer").isin(*LANDING_LAYERS)).alias("_first"),
        F.bool_or(F.col("Layer") == "silver").alias("_silver"),
        F.bool_or(F.col("Layer") == "gold").alias("_gold"),
    )
    pending = F.array(
        F.when(F.col("_first") & ~F.col("_silver"), F.lit("silver")),
        F.when(F.col("_silver") & ~F.col("_gold"), F.lit("gold")),
    )
    return runs.select(
        "table_name", "run_date", F.explode(pending).alias("pending_layer")
    ).where(F.col("pending_layer").isNotNull())


def restored_marks(log: DataFrame) -> DataFrame:
    """Each table's mark as the last successful landing run recorded it."""
    landed = log.where(
        F.col("success")
        & F.col("Layer").isin(*LANDING_LAYERS)
        & F.col("watermark_to").isNotNull()
    )
    return (
        landed.groupBy(canonical_table(F.col("table_name")).alias("table_name"))
        .agg(F.max(F.struct("timestamp", "watermark_to")).alias("_w"))
        .select(
            "table_name",
            F.col("_w.watermark_to").alias("restored_mark"),
            F.col("_w.timestamp").alias("logged_at"),
        )
    )


def mark_range_issues(log: DataFrame) -> DataFrame:
    """Landing runs whose mark range goes backwards, leaves a gap or overlaps."""
    landed = log.where(
        F.col("success")
        & F.col("Layer").isin(*LANDING_LAYERS)
        & F.col("watermark_to").isNotNull()
    ).dropDuplicates()
    tie_break = [c for c in landed.columns if c not in ("table_name", "timestamp", "watermark_to")]
    window = Window.partitionBy("table_name").orderBy(
        "timestamp", "watermark_to", *tie_break
    )
    with_prev = landed.select(
        "table_name",
        "timestamp",
        "watermark_from",
        "watermark_to",
        F.lag("watermark_to").over(window).alias("prev_watermark_to"),
        F.row_number().over(window).alias("_pos"),
    )
    frm, to, prev = F.col("watermark_from"), F.col("watermark_to"), F.col("prev_watermark_to")
    later = F.col("_pos") > 1
    issue = (
        F.when(to < frm, F.lit("backwards"))
        .when(later & frm.isNull(), F.lit("gap"))
        .when(later & (frm > prev), F.lit("gap"))
        .when(later & (frm < prev), F.lit("overlap"))
    )
    return with_prev.select(
        "table_name", "timestamp", "watermark_from", "watermark_to", "prev_watermark_to",
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def layer_count_gaps(log: DataFrame) -> DataFrame:
    """Daily runs whose silver batch size differs from what landing loaded.

    Per table (trimmed, lower-cased) and calendar day with successful rows of
    both stages, the landing rows (``bronze``/``landing``) are compared with
    the silver batch rows; a difference means rows were lost or added
    between the layers, or a stage ran on another day's batch.
    """
    ok = log.where(F.col("success"))
    per_run = ok.groupBy(
        canonical_table(F.col("table_name")).alias("table_name"),
        F.to_date("timestamp").alias("run_date"),
    ).agg(
        F.sum(F.when(F.col("Layer").isin(*LANDING_LAYERS), F.col("Total_row_count"))).alias(
            "landing_rows"
        ),
        F.sum(F.when(F.col("Layer") == "silver", F.col("Total_row_count"))).alias("silver_rows"),
        F.count_if(F.col("Layer").isin(*LANDING_LAYERS)).alias("_landing_loads"),
        F.count_if(F.col("Layer") == "silver").alias("_silver_loads"),
    )
    both = per_run.where((F.col("_landing_loads") > 0) & (F.col("_silver_loads") > 0))
    return both.where(~F.col("landing_rows").eqNullSafe(F.col("silver_rows"))).select(
        "table_name",
        "run_date",
        F.col("landing_rows").cast("bigint").alias("landing_rows"),
        F.col("silver_rows").cast("bigint").alias("silver_rows"),
        (F.col("silver_rows") - F.col("landing_rows")).cast("bigint").alias("difference"),
    )


def landing_gaps(log: DataFrame) -> DataFrame:
    """Stretches of calendar days without a successful landing, per table.

    A load's day is the date of its logged time.  Days with at least one
    successful landing-stage load are reduced to distinct (table, day) pairs
    first -- at most one row per table and calendar day, however many loads
    or retries the log holds -- and consecutive pairs more than one day apart
    form a gap: ``missed_days`` days between ``last_load_day`` and
    ``next_load_day``.
    """
    days = (
        log.where(F.col("success") & F.col("Layer").isin(*LANDING_LAYERS))
        .select(
            canonical_table(F.col("table_name")).alias("table_name"),
            F.to_date("timestamp").alias("last_load_day"),
        )
        .distinct()
    )
    following = Window.partitionBy("table_name").orderBy("last_load_day")
    paired = days.select(
        "table_name",
        "last_load_day",
        F.lead("last_load_day").over(following).alias("next_load_day"),
    )
    missed = F.date_diff("next_load_day", "last_load_day") - F.lit(1)
    return paired.where(missed > 0).select(
        "table_name", "last_load_day", "next_load_day", missed.cast("int").alias("missed_days")
    )
