"""Operators over the control table ``meta_data``.

One control row per source table and stage says what to load: the stage
(``Layer``), whether the row is active, the strategy, merge key, watermark
column and current mark, the lineage value and the gold job.  Only control
rows ever reach the driver, and only for the stage being run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.expressions import INCREMENTAL, LAYER_STAGES, canonical_table, ts_lit
from stratum.operators.audit import LANDING_LAYERS, restored_marks
from stratum.operators.quality import reason_array

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("classification", T.StringType()),
        T.StructField("merge_strategy", T.StringType()),
        T.StructField("merge_key", T.StringType()),
        T.StructField("watermark_column", T.StringType()),
        T.StructField("last_ingested_time", T.TimestampNTZType()),
        T.StructField("keyvault_name", T.StringType()),
        T.StructField("secret_name", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("notebook_name", T.StringType()),
        T.StructField("is_active", T.IntegerType()),
        T.StructField("Layer", T.StringType()),
    ]
)

LOAD_FIELDS = (
    "sno",
    "table_name",
    "database",
    "domain",
    "classification",
    "merge_strategy",
    "merge_key",
    "watermark_column",
    "last_ingested_time",
    "source_system",
    "notebook_name",
)


def bronze_name() -> Column:
    """Catalog name of the bronze table; NULL if any part is NULL."""
    return F.concat(
        F.lit("bronze_"), F.col("domain"), F.lit("_"), F.col("classification"),
        F.lit("."), F.col("table_name"),
    )


def silver_name() -> Column:
    return F.concat(
        F.lit("silver_"), F.col("domain"), F.lit("_"), F.col("classification"),
        F.lit("."), F.col("table_name"),
    )


def gold_name() -> Column:
    return F.concat(
        F.col("domain"), F.lit("_"), F.col("classification"), F.lit("."), F.col("table_name")
    )


def active_loads(control: DataFrame, stage: str) -> DataFrame:
    """Control rows the stage must load, with their layer table names.

    Active means ``is_active = 1`` (NULL is not active); the stage compares
    exactly.  Values are not trimmed or case-folded, and a table listed twice
    yields two rows.
    """
    rows = control.where((F.col("is_active") == 1) & (F.col("Layer") == F.lit(stage)))
    return rows.select(
        *LOAD_FIELDS,
        bronze_name().alias("bronze_name"),
        silver_name().alias("silver_name"),
        gold_name().alias("gold_name"),
    )


def _blank(column: str) -> Column:
    return F.col(column).isNull() | (F.trim(F.col(column)) == F.lit(""))


def validation_reasons(control: DataFrame) -> DataFrame:
    """Control rows that would load wrongly or fail, with sorted reasons."""
    strategy = F.col("merge_strategy")
    exact = strategy == F.lit(INCREMENTAL)
    same_table = Window.partitionBy("Layer", canonical_table(F.col("table_name")))
    active = F.col("is_active") == 1
    active_peers = F.count(F.when(active, F.lit(1))).over(same_table)
    checks = {
        "strategy_not_exact": ~F.coalesce(exact, F.lit(False))
        & (F.upper(F.trim(strategy)) == F.lit(INCREMENTAL)),
        "inc_without_key": F.coalesce(exact, F.lit(False)) & _blank("merge_key"),
        "inc_without_watermark": F.coalesce(exact, F.lit(False)) & _blank("watermark_column"),
        "null_active": F.col("is_active").isNull(),
        "unknown_layer": F.col("Layer").isNull() | ~F.col("Layer").isin(*LAYER_STAGES),
        "duplicate_active": F.coalesce(active, F.lit(False)) & (active_peers > 1),
    }
    checks = {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}
    flagged = control.select("sno", "table_name", "Layer", reason_array(checks).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def stale_tables(control: DataFrame, log: DataFrame, as_of, days: int = 3) -> DataFrame:
    """Active landing control rows without a successful load in the last days."""
    t = ts_lit(as_of)
    since = t - F.expr(f"INTERVAL {int(days)} DAYS")
    successes = (
        log.where(F.col("success") & F.col("Layer").isin(*LANDING_LAYERS))
        .groupBy(canonical_table(F.col("table_name")).alias("_name"))
        .agg(
            F.max(F.when(F.col("timestamp") <= t, F.col("timestamp"))).alias("last_success"),
            F.count_if((F.col("timestamp") >= since) & (F.col("timestamp") <= t)).alias("_recent"),
        )
    )
    rows = control.where((F.col("is_active") == 1) & (F.col("Layer") == F.lit("bronze")))
    joined = rows.select(
        "sno", "table_name", canonical_table(F.col("table_name")).alias("_name")
    ).join(successes, "_name", "left")
    return joined.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "sno", "table_name", "last_success"
    )


def mark_mismatches(control: DataFrame, log: DataFrame) -> DataFrame:
    """Incremental landing control rows whose mark differs from the logged one."""
    logged = restored_marks(log).select(
        F.col("table_name").alias("_name"), F.col("restored_mark").alias("logged_mark")
    )
    rows = control.where(
        (F.col("Layer") == F.lit("bronze")) & (F.col("merge_strategy") == F.lit(INCREMENTAL))
    ).select(
        "sno", "table_name", "last_ingested_time",
        canonical_table(F.col("table_name")).alias("_name"),
    )
    joined = rows.join(logged, "_name", "left")
    return joined.where(
        ~F.col("last_ingested_time").eqNullSafe(F.col("logged_mark"))
    ).select("sno", "table_name", "last_ingested_time", "logged_mark")
