"""Bursts: runs of changes that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.expressions import none_null


def change_bursts(changes: DataFrame, owner: str, item: str, at: str, days: int = 1, least: int = 3) -> DataFrame:
    """Bursts of at least ``least`` changes of one owner, each within ``days`` of the one before.

    A change is a distinct combination of owner, item and time; rows with a NULL
    in one of them take no part.  Changes of one calendar day always belong
    together, so days are summed up first and only those summaries are put in
    order: an owner with a large share of all rows costs one row a day there.

    Returns the owner, ``burst_start``, ``burst_end``, ``changes`` and ``items``
    (distinct ones).
    """
    if days < 1:
        raise ValueError("bursts need a gap of whole days")
    known = changes.where(none_null([owner, item, at])).select(
        F.col(owner).alias("owner"), F.col(item).alias("item"), F.col(at).alias("at"), F.to_date(at).alias("day")
    ).distinct()
    # One row per owner, day and item serves the sums as well as the distinct items.
    by_item = known.groupBy("owner", "day", "item").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    by_day = by_item.groupBy("owner", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("owner").orderBy("day")
    gap = F.col("first") - F.lag("last").over(in_time)
    opens = F.when(gap.isNull() | (gap > F.make_dt_interval(F.lit(days))), F.col("first"))
    starts = by_day.select("owner", "day", opens.alias("opens")).select(
        "owner", "day", F.last("opens", ignorenulls=True).over(in_time).alias("burst_start")
    )
    per_item = by_item.join(starts, ["owner", "day"]).groupBy("owner", "burst_start", "item").agg(
        F.max("last").alias("last"), F.sum("n").alias("n")
    )
    bursts = per_item.groupBy("owner", "burst_start").agg(
        F.max("last").alias("burst_end"), F.sum("n").alias("changes"), F.count(F.lit(1)).alias("items")
    )
    return bursts.where(F.col("changes") >= least).withColumnRenamed("owner", owner)
