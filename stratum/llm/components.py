"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``root``.

    ``links`` has long columns ``a`` and ``b``.  In each round every node joins
    its smallest neighbour, and links are drawn between what has merged, until
    none is left.  With node ids that are hashes the number of rounds grows
    with the logarithm of the largest component.
    """
    labels = None
    edges = stored(links.where("a != b").distinct(), "links")
    while not edges.isEmpty():
        ways = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = stored(
            ways.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("parent")),
            "parents",
        )
        if labels is None:
            labels = parent.toDF("node", "root")
        else:
            joined = labels.join(parent, labels.root == parent.a, "left")
            labels = stored(joined.select("node", F.coalesce("parent", "root").alias("root")), "labels")
        left, right = parent.toDF("a", "pa"), parent.toDF("b", "pb")
        merged = edges.join(left, "a").join(right, "b").where("pa != pb")
        edges = stored(
            merged.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links"
        )
    if labels is None:
        return edges.toDF("node", "root")
    return labels
