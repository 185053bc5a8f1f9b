"""Divide a table into key ranges of similar size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1024


def balanced_ranges(table: DataFrame, key: str, parts: int = 16, most: float = 1.5) -> DataFrame:
    """Ranges of a whole-number key for a parallel extract.

    With ``t`` = rows / ``parts``, a range holds at most ``most * t`` rows; a key
    that alone has more is ``is_hot`` and gets a range of its own.  Two ranges
    side by side hold more than ``most * t`` together, so there are at most
    ``2 * parts / most + 1`` of them.  Returns ``range_no`` from 1, ``lower_id``
    and ``upper_id`` (inclusive), ``row_count`` and ``is_hot``.  Rows without a
    key are in no range; an empty table has none.

    Keys are first counted in about a thousand cells between quantiles, where
    every frequent key has a cell of its own; only these counts reach the
    driver, however large the table.
    """
    spark = table.sparkSession
    keys = table.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("key")).agg(F.count("*").alias("n"))
    shares = [i / CELLS for i in range(1, CELLS)]
    quantiles, rows = table.agg(F.percentile_approx(F.col(key).cast("long"), shares, 20 * CELLS), F.count(key)).first()
    frequent = [row["key"] for row in keys.where(F.col("n") > rows / CELLS).collect()]
    bounds = sorted({*(quantiles or []), *frequent, *(k - 1 for k in frequent)})
    # The number of bounds below a key, found by halving.
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    sorted_bounds = F.lit(bounds) if bounds else F.array().cast("array<long>")
    cell = F.aggregate(
        F.lit(steps or [1]), F.lit(0),
        lambda at, step: F.when(F.get(sorted_bounds, at + step - 1) < F.col("key"), at + step).otherwise(at),
    )
    cells = keys.groupBy(cell.alias("cell")).agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("n").alias("n"))
    limit, ranges = most * rows / parts, []
    for row in sorted(cells.collect(), key=lambda row: row["low"]):
        if ranges and ranges[-1][2] + row["n"] <= limit:
            ranges[-1][1:] = row["high"], ranges[-1][2] + row["n"]
        else:
            ranges.append([row["low"], row["high"], row["n"]])
    found = [(number, *one, one[2] > limit) for number, one in enumerate(ranges, 1)]
    return spark.createDataFrame(found, "range_no int, lower_id long, upper_id long, row_count long, is_hot boolean")
