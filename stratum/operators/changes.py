"""What each landed run changes in a table that follows the runs.

A run's row replaces the row that holds its key.  With the run in which each
row came and the run in which it was replaced, silver, its counts and its totals
after any run follow without merging run by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_changes(history: DataFrame, run: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows that the runs put into the table, and rows that are set aside.

    Exact repeats within a run count once.  A run that holds a key in different
    rows changes nothing for that key; these rows come back as the second
    table.  The first adds ``replaced_by``, the next run with the row's key
    (null for rows that stay), and ``was_held``, whether an earlier run had it.
    Rows without a key are added and never replaced.

    Each run is reduced to a row per key first, combined map-side, so the
    window holds at most one row per run and key.
    """
    others = [c for c in history.columns if c not in (run, key)]
    keyed, row = history.where(F.col(key).isNotNull()), F.struct(*others)
    per_run = keyed.groupBy(key, run).agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
    clear = F.col("_row").eqNullSafe(F.col("_other"))
    in_order = Window.partitionBy(key).orderBy(run)
    applied = per_run.where(clear).select(
        run, key, "_row.*", F.lead(run).over(in_order).alias("replaced_by"), F.lag(run).over(in_order).isNotNull().alias("was_held")
    )
    added = history.where(F.col(key).isNull()).dropDuplicates().withColumns(
        {"replaced_by": F.lit(None).cast("string"), "was_held": F.lit(False)}
    )
    ambiguous = per_run.where(~clear).select(key, run)
    aside = keyed.dropDuplicates().join(ambiguous, [key, run], "left_semi")
    return applied.unionByName(added), aside.select(history.columns)
