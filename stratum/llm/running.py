"""Running totals over ordered groups of any size."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.text import stored


def all_of(conditions: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a & b, conditions, F.lit(True))


def running(rows: DataFrame, within: list[str], order: list[str], **sums: str | Column) -> DataFrame:
    """Add running sums over the rows before each row of its group, in order.

    For ``name=column`` the result has ``name``, the sum of the earlier rows,
    and ``name_total``, that of the whole group; ``at=F.lit(1)`` numbers the
    rows from 0.  Nulls come first in the order, form a group of their own and
    add nothing.  Rows that tie in ``order`` may follow each other either way.

    A group is not gathered in one task: rows are sorted into ranges, each
    range is summed alone, and only the ranges' totals are added up in order.
    ``rows`` must not have columns named ``range_no`` or like the results.
    """
    values = {name: F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(0)) for name, column in sums.items()}
    ranges = stored(
        rows.withColumns(values).repartitionByRange(*within, *order).withColumn("range_no", F.spark_partition_id()), "ranges"
    )
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    before = earlier(Window.partitionBy(*within).orderBy("range_no"))
    of_range = ranges.groupBy("range_no", *within).agg(*(F.sum(name).alias(name) for name in sums)).select(
        F.col("range_no").alias("part_no"),
        *(F.col(key).alias(f"part_{key}") for key in within),
        *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in sums),
        *(F.sum(name).over(Window.partitionBy(*within)).alias(f"{name}_total") for name in sums),
    )
    here = earlier(Window.partitionBy("range_no", *within).orderBy(*order))
    local = ranges.withColumns({name: F.coalesce(F.sum(name).over(here), F.lit(0)) for name in sums})
    same = all_of([F.col("range_no") == F.col("part_no"), *(F.col(key).eqNullSafe(F.col(f"part_{key}")) for key in within)])
    return local.join(of_range, same).select(
        *rows.columns,
        *(column for name in sums for column in ((F.col(name) + F.col(f"{name}_before")).alias(name), F.col(f"{name}_total"))),
    )
