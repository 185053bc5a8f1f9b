"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(values: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """The exact median of a whole-number column per group, as ``median``.

    Values are first counted in slots of ``width``; only the slots that hold the
    middle of a group are then sorted, so no group is ever sorted whole.  For an
    even number of values the median is the mean of the two in the middle.  NULL
    values do not count, and a group without any value gives no row.
    """
    slot = F.floor(F.col(value) / F.lit(width)).alias("slot")
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value"), slot).agg(
        F.count(F.lit(1)).alias("n")
    )
    group = Window.partitionBy(*keys)
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    slots = counts.groupBy(*keys, "slot").agg(F.sum("n").alias("in_slot")).select(
        *keys,
        "slot",
        F.sum("in_slot").over(group).alias("total"),
        (F.sum("in_slot").over(group.orderBy("slot")) - F.col("in_slot")).alias("before"),
        "in_slot",
    )
    middle = slots.where((F.col("before") <= high) & (F.col("before") + F.col("in_slot") > low)).drop("in_slot")
    left, right = counts.alias("c"), middle.alias("m")
    same = F.col("c.slot") == F.col("m.slot")
    for key in keys:
        same = same & F.col(f"c.{key}").eqNullSafe(F.col(f"m.{key}"))
    in_order = Window.partitionBy(*keys, "slot").orderBy("value")
    ranked = left.join(right, same).select(*[f"c.{k}" for k in keys], "c.slot", "value", "n", "total", "before")
    last = F.col("before") + F.sum("n").over(in_order)
    ranked = ranked.select(*keys, "value", "total", (last - F.col("n")).alias("first"), last.alias("last"))
    holds = [((F.col("first") <= rank) & (rank < F.col("last"))).cast("int") for rank in (low, high)]
    return ranked.groupBy(*keys).agg((F.sum(F.col("value") * (holds[0] + holds[1])) / 2).alias("median"))
