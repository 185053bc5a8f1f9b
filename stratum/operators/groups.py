"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import fresh_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest member of each linked row's group: columns ``member`` and ``root``.

    ``links`` has the long columns ``a`` and ``b``.  In turns every row hands its larger
    neighbours, then its smaller ones, to the smallest of them, until all hang
    on their root.  Only minima are gathered per row, so a row with very many
    links is no burden.  Every turn is written to the shared folder, which cuts
    the lineage.  Rows linked only with themselves, or with NULL, have no group.
    """
    spark = links.sparkSession

    def written(pairs: DataFrame) -> DataFrame:
        folder = fresh_dir(spark, "groups")
        pairs.distinct().write.parquet(folder)
        return spark.read.schema("high long, low long").parquet(folder)

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    current = written(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    before, now = None, state(current)
    while now != before:
        # The least neighbour of a row, or the row itself, takes its larger neighbours.
        ways = current.union(current.select("low", "high")).toDF("row", "other")
        least = ways.groupBy("row").agg(F.min("other").alias("least")).select("row", F.least("row", "least").alias("least"))
        current = written(ways.where("other > row").join(least, "row").select("other", "least").toDF("high", "low"))
        # The least neighbour takes the row and all its smaller neighbours.
        least = current.groupBy("high").agg(F.min("low").alias("least"))
        moved = current.join(least, "high").where("low != least").select("low", "least")
        current = written(least.union(moved).toDF("high", "low"))
        before, now = now, state(current)
    roots = current.select("low", "low").distinct()
    return current.union(roots).toDF("member", "root")
