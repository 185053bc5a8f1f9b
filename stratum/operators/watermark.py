"""High-water-mark operators.

The mark of an incremental table is the largest watermark value it has loaded.
An extract keeps only rows *strictly* past the mark, so ties with the mark and
NULL watermarks never load incrementally; only a full load brings them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import INCREMENTAL, as_datetime

BROADCAST_RUNS = 100_000  # marks sent to every worker, at most (a few MB)


def is_incremental(strategy: str | None) -> bool:
    """Only the exact value 'INC' selects an incremental load."""
    return strategy == INCREMENTAL


def mark_literal(df: DataFrame, column: str, mark):
    """The mark as a literal of the watermark column's own type.

    The literal is cast, never the column, so the comparison stays a plain
    column-versus-constant predicate that Parquet and JDBC scans push down.
    """
    data_type = df.schema[column].dataType
    if hasattr(mark, "isoformat"):
        mark = mark.isoformat(sep=" ") if hasattr(mark, "hour") else mark.isoformat()
    return F.lit(str(mark)).cast(data_type)


def watermark_filter(
    df: DataFrame, strategy: str | None, column: str | None, mark
) -> DataFrame:
    """Rows of a batch that an extract with this strategy and mark loads.

    Incremental with a mark: rows whose ``column`` is strictly greater than
    the mark.  Incremental without a mark (first load), or any other strategy:
    every row.
    """
    if not is_incremental(strategy) or mark is None:
        return df
    if not column:
        raise ValueError("an incremental load needs a watermark column")
    return df.where(F.col(column) > mark_literal(df, column, mark))


def mark_progression(
    batches: DataFrame,
    run_column: str,
    watermark_column: str,
    start_mark=None,
) -> DataFrame:
    """The mark before and after each run, when runs load in ascending order.

    After a run the mark is the greater of the previous mark and the largest
    non-NULL watermark the run landed, so it never moves backwards and a run
    without watermarks keeps it.  The per-run maxima are one row per run, so
    the ordered window below works on a table the size of the run list.
    """
    start = as_datetime(start_mark) if isinstance(start_mark, str) else start_mark
    per_run = batches.groupBy(run_column).agg(
        F.max(watermark_column).alias("_run_max")
    )
    upto = Window.orderBy(run_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = Window.orderBy(run_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_col = F.lit(start).cast("timestamp_ntz") if start is not None else F.lit(
        None
    ).cast("timestamp_ntz")
    return per_run.select(
        run_column,
        F.greatest(start_col, F.max("_run_max").over(before)).alias("watermark_from"),
        F.greatest(start_col, F.max("_run_max").over(upto)).alias("watermark_to"),
    )


def late_rows(
    batches: DataFrame,
    run_column: str,
    key_column: str,
    watermark_column: str,
) -> DataFrame:
    """Landed rows at or below the mark that stood before their run started.

    The mark before a run is the largest non-NULL watermark of all earlier
    runs.  A strict incremental extract never returns such rows, so they only
    arrive through reruns or backfills.  The marks are one row per run; up to
    ``BROADCAST_RUNS`` of them are broadcast, so landed rows are not shuffled.
    """
    marks = mark_progression(batches, run_column, watermark_column).select(
        run_column, F.col("watermark_from").alias("mark_before")
    )
    runs = batches.select(run_column).distinct().limit(BROADCAST_RUNS + 1).count()
    joined = batches.select(run_column, key_column, watermark_column).join(
        F.broadcast(marks) if runs <= BROADCAST_RUNS else marks, run_column, "inner"
    )
    return joined.where(
        F.col(watermark_column).isNotNull()
        & F.col("mark_before").isNotNull()
        & (F.col(watermark_column) <= F.col("mark_before"))
    ).select(
        run_column,
        key_column,
        watermark_column,
        "mark_before",
        (
            F.timestamp_diff("MICROSECOND", F.col(watermark_column), F.col("mark_before"))
            / F.lit(1_000_000.0)
        ).alias("lag_seconds"),
    )
