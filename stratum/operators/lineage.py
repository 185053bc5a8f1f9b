"""Lineage columns added when a batch enters bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.expressions import ts_lit

LINEAGE_COLUMNS = ("inserttimestamp", "source_system_name")


def lineage_columns(df: DataFrame, run_time, source_system: str | None) -> DataFrame:
    """Append the run time and the source system to every row.

    The two columns come last, in that order.  Same-named input columns are
    replaced rather than duplicated.  Both values are constants, so Catalyst
    folds them into the projection.
    """
    base = df.drop(*LINEAGE_COLUMNS)
    return base.select(
        *base.columns,
        ts_lit(run_time).alias("inserttimestamp"),
        F.lit(source_system).cast("string").alias("source_system_name"),
    )
