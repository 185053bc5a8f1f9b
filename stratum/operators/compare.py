"""Comparisons between two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys inserted, updated or deleted between two full snapshots.

    A full outer join on the key; ``update`` when any non-key column differs
    (NULL equal to NULL, text compared exactly).  Unchanged keys give no
    row.  Both snapshots are assumed to hold each key once.
    """
    keys = list(keys)
    compared = [c for c in new.columns if c not in keys]
    o = old.select(*keys, *compared, F.lit(True).alias("_in")).alias("o")
    n = new.select(*keys, *compared, F.lit(True).alias("_in")).alias("n")
    condition = None
    for k in keys:
        part = F.col(f"o.{k}") == F.col(f"n.{k}")
        condition = part if condition is None else condition & part
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (
        F.when(F.col("o._in").isNull(), F.lit("insert"))
        .when(F.col("n._in").isNull(), F.lit("delete"))
        .when(differs, F.lit("update"))
    )
    joined = o.join(n, condition, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in keys],
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def full_load_counts(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What a full reload did to silver: total, inserted, updated, deleted.

    ``Records_inserted`` counts batch rows whose key is not in the old table,
    ``Records_updated`` batch rows whose key is, and ``Records_deleted`` old
    rows whose key is not in the batch.  Both sides are reduced to distinct
    keys with a row count before the single full outer join.
    """
    keys = list(keys)
    old_keys = old.groupBy(*keys).agg(F.count(F.lit(1)).alias("_old"))
    new_keys = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("_new"))
    joined = new_keys.join(old_keys, keys, "full_outer")
    return joined.agg(
        F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("Total_row_count"),
        F.coalesce(F.sum(F.when(F.col("_old").isNull(), F.col("_new"))), F.lit(0))
        .cast("bigint")
        .alias("Records_inserted"),
        F.coalesce(F.sum(F.when(F.col("_old").isNotNull(), F.col("_new"))), F.lit(0))
        .cast("bigint")
        .alias("Records_updated"),
        F.coalesce(F.sum(F.when(F.col("_new").isNull(), F.col("_old"))), F.lit(0))
        .cast("bigint")
        .alias("Records_deleted"),
    )
