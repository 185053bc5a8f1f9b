"""Nearest neighbours of vectors with vantage-point trees.

Vectors are cut into shards of bounded size, each with a tree of its own.  An
inner node has a vantage point and a radius that halves the vectors below it;
a leaf holds a few hundred.  A search leaves out a half that the triangle
inequality rules out.  ``factor`` relaxes the rule: 1 keeps the search exact,
less skips halves that are unlikely to hold a nearer vector.

Queries are searched in blocks of bounded size against every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.text import stored
from stratum.session import fresh_dir
from stratum.sources.tables import read_table

SHARD = 16_384  # vectors per tree
LEAF = 256
BLOCK = 16_384  # queries per pass
TREES = "ids binary, vectors binary, width int, nodes binary"


def build_tree(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors and the nodes over it.

    A node (start, end, inner, outer, radius) covers the vectors from start to
    end; the first is its vantage point, those within the radius of it belong
    to the node ``inner``, the others to ``outer``.  Leaves have no children.
    """
    order, nodes = np.arange(len(vectors)), [[0, len(vectors), -1, -1, 0.0]]
    for node in nodes:
        start, end = node[:2]
        if end - start <= leaf:
            continue
        rows = order[start:end]
        # The vector farthest from the first one sees the others spread out most.
        far = int(np.linalg.norm(vectors[rows] - vectors[rows[0]], axis=1).argmax())
        rows[[0, far]] = rows[[far, 0]]
        apart = np.linalg.norm(vectors[rows[1:]] - vectors[rows[0]], axis=1)
        by = np.argsort(apart, kind="stable")
        rows[1:] = rows[1:][by]
        half = len(by) // 2
        node[2:] = [len(nodes), len(nodes) + 1, float(apart[by[half - 1]])]
        nodes += [[start + 1, start + 1 + half, -1, -1, 0.0], [start + 1 + half, end, -1, -1, 0.0]]
    return order, np.array(nodes, float)


class Search:
    """The ``k`` nearest vectors of one shard for a block of queries."""

    def __init__(self, vectors, ids, nodes, queries, own, k, factor):
        self.vectors, self.ids, self.nodes = vectors, ids, nodes
        self.queries, self.own, self.factor = queries, own, factor
        self.near = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(0, np.arange(len(queries)))

    def offer(self, some: np.ndarray, start: int, end: int) -> np.ndarray:
        """Measure queries against the vectors from start to end; keep the nearest."""
        apart = np.empty((len(some), end - start))
        for at in range(0, len(some), 64):
            part = self.queries[some[at : at + 64], None] - self.vectors[None, start:end]
            apart[at : at + 64] = np.sqrt(np.einsum("qvd,qvd->qv", part, part))
        ids = np.broadcast_to(self.ids[start:end], apart.shape)
        other = np.where(ids == self.own[some, None], np.inf, apart)
        near = np.concatenate([self.near[some], other], axis=1)
        found = np.concatenate([self.found[some], np.where(np.isinf(other), np.iinfo(np.int64).max, ids)], axis=1)
        best = np.lexsort((found, near))[:, : self.near.shape[1]]
        self.near[some] = np.take_along_axis(near, best, axis=1)
        self.found[some] = np.take_along_axis(found, best, axis=1)
        return apart

    def visit(self, number: int, some: np.ndarray) -> None:
        start, end, inner, outer, radius = self.nodes[number]
        if not len(some):
            return
        if inner < 0:
            self.offer(some, int(start), int(end))
            return
        apart = self.offer(some, int(start), int(start) + 1)[:, 0]
        inside = apart <= radius
        self.visit(int(inner), some[inside])
        self.visit(int(outer), some[~inside])
        # The other half is at least this far away; it may tie with the last one kept.
        open_ = np.abs(apart - radius) <= self.factor * self.near[some, -1] + 1e-9 * (self.factor == 1)
        self.visit(int(outer), some[inside & open_])
        self.visit(int(inner), some[~inside & open_])


def usable(vector: str, width: int | None = None) -> Column:
    """True for vectors that are complete, finite and not all zero."""
    numbers = F.col(vector)
    fine = (
        F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    return F.coalesce(fine if width is None else fine & (F.size(numbers) == width), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one width."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def build_trees(vectors: DataFrame) -> DataFrame:
    """A stored table with one row per shard of ``id`` and ``vector``.

    Tasks cut their rows into shards as they read them, without a shuffle.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def trees(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, count
            while count >= max(least, 1):
                ids = np.concatenate([w[0] for w in waiting])
                table = np.concatenate([w[1] for w in waiting])
                waiting, count = [(ids[SHARD:], table[SHARD:])], max(0, len(ids) - SHARD)
                ids, table = ids[:SHARD], table[:SHARD]
                order, nodes = build_tree(table)
                row = [ids[order].tobytes(), table[order].tobytes(), table.shape[1], nodes.tobytes()]
                yield pa.RecordBatch.from_pylist([dict(zip(("ids", "vectors", "width", "nodes"), row))], pa.schema(
                    [("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32()), ("nodes", pa.binary())]))

        for batch in batches:
            if batch.num_rows:
                waiting.append((batch.column("id").to_numpy(), matrix(batch.column("vector"))))
                count += batch.num_rows
                yield from trees(SHARD)
        yield from trees(1)

    return stored(vectors.mapInArrow(build, TREES), "vantage-trees")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``.

    Both have ``id`` and ``vector``; a row never answers itself.  Distance is
    Euclidean in double precision, ties go to the smaller id.  Null, zero,
    non-finite and null-holding vectors and null ids take no part, nor do
    vectors as wide as no query.
    """
    spark = vectors.sparkSession
    asked = queries.where(usable("vector") & F.col("id").isNotNull())
    folder = fresh_dir(spark, "neighbours")
    result = "query_id long, vec_id long, score double"
    spark.createDataFrame([], result).write.parquet(folder)
    for width in sorted(r[0] for r in asked.select(F.size("vector")).distinct().collect()):
        trees = build_trees(vectors.where(usable("vector", width) & F.col("id").isNotNull()).select("id", "vector"))
        block = asked.where(F.size("vector") == width)
        blocks = -(-block.count() // BLOCK)
        for number in range(blocks):
            part = block.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).select("id", "vector").toArrow()
            part = part.combine_chunks()
            if not part.num_rows:
                continue
            shared = spark.sparkContext.broadcast(
                (part["id"].to_numpy(), matrix(part["vector"].combine_chunks()))
            )

            def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                own, table = shared.value
                for row in (row for batch in batches for row in batch.to_pylist()):
                    tree = Search(
                        np.frombuffer(row["vectors"]).reshape(-1, row["width"]), np.frombuffer(row["ids"], np.int64),
                        np.frombuffer(row["nodes"]).reshape(-1, 5), table, own, k, factor,
                    )
                    query, place = np.nonzero(np.isfinite(tree.near))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[query]), pa.array(tree.found[query, place]), pa.array(tree.near[query, place])],
                        ["query_id", "vec_id", "score"],
                    )

            found = trees.mapInArrow(search, result)
            found.write.mode("append").parquet(folder)
            shared.unpersist()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        spark.read.schema(result).parquet(folder)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 100 == 0), k=10, factor=0.8)
