"""The prefix trie of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node.  Shared beginnings need to be
stored, trained on or computed only once; the trie tells how much that saves.

Equal conversations are counted once and the distinct ones sorted by their
turns, so that those with a common beginning stand together.  Between two
neighbours runs an edge, as deep as the beginning that they share.  The edges
are taken from the deepest up, and each unites the groups on its two sides
(union-find): the groups' nodes rise to the depth of the edge and become one
node, a branching.  This happens slab by slab.  Only nodes over a slab's first
or last conversation can reach into the next slab; they keep what hangs below
them, and the small trees of such nodes are merged across all slabs.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.mixing import word_count
from stratum.llm.running import running
from stratum.llm.text import stored

SLAB = 50_000  # distinct conversations joined into trees at once
IDS = 10_000  # ids written out at once
NOTHING = hashlib.sha256().hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
TEXTS = ("node", "parent", "ends")
FIELDS = ["node", "parent", "depth", "words", "ends", "conv_id", "parent_conv_id", *SUMS]
NODES = ", ".join(f"{name} {'string' if name in TEXTS else 'long'}" for name in FIELDS)
ENDS = pa.schema([("name", pa.string()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])


def sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order: ``conv_id``, ``path`` (digests) and ``words``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", digest.alias("digest"), word_count(text).alias("words"))
    ordered = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))


def equal_conversations(convs: DataFrame) -> DataFrame:
    """Distinct conversations: ``path``, ``words``, ``n_convs``, ``conv_id`` (the smallest) and ``ends``.

    ``ends`` is the SHA-256 of all their ids, ascending and joined by commas.
    The ids of a conversation that many share are written out some thousand at
    a time, and the digest runs over these pieces in order.
    """
    name = F.sha2(F.array_join("path", ""), 256)
    placed = running(convs.select(name.alias("name"), "conv_id"), ["name"], ["conv_id"], at=F.lit(1).cast("long"))
    pieces = placed.groupBy("name", F.floor(F.col("at") / IDS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, parts in itertools.groupby(rows, lambda row: row["name"]):
            one = next(parts)
            digest = hashlib.sha256(one["ids"].encode())
            for part in parts:
                digest.update(b"," + part["ids"].encode())
                one["n_convs"] += part["n_convs"]
            yield name, one["conv_id"], one["n_convs"], digest.hexdigest()

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(digests(batches), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], schema=ENDS)

    ordered = pieces.repartition("name").sortWithinPartitions("name", "piece")
    ends = ordered.mapInArrow(tables, "name string, conv_id long, n_convs long, ends string")
    paths = convs.select(name.alias("name"), "path", "words").groupBy("name").agg(F.first("path").alias("path"), F.first("words").alias("words"))
    return paths.join(ends, "name").drop("name")


def shared(a: list, b: list) -> int:
    """The number of first items that two lists have in common."""
    for depth, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return depth
    return min(len(a), len(b))


class Forest:
    """Trie nodes over sorted distinct conversations, grown by union-find.

    A node is a place in the lists below.  Nodes that turned out to be one are
    linked by ``same``; the first of them counts.
    """

    def __init__(self, rows: Sequence[dict]):
        self.depth, self.row, self.n_convs, self.conv_id, self.ends = [], [], [], [], []
        self.parent, self.same = [], []
        for place, row in enumerate(rows):
            self.add(len(row["path"]), place, row["n_convs"], row["conv_id"], row["ends"])
        edges = [shared(a["path"], b["path"]) for a, b in zip(rows, rows[1:])]
        group, top = list(range(len(rows))), list(range(len(rows)))
        for left in sorted(range(len(edges)), key=edges.__getitem__, reverse=True):
            a, b = find(group, left), find(group, left + 1)
            group[b] = a
            top[a] = self.unite(self.rise(top[a], edges[left]), self.rise(top[b], edges[left]))
        self.rise(top[find(group, 0)], 0)

    def add(self, depth: int, row: int, n_convs: int, conv_id: int, ends: str | None) -> int:
        self.same.append(len(self.depth))
        for values, value in zip(
            (self.depth, self.row, self.n_convs, self.conv_id, self.ends, self.parent), (depth, row, n_convs, conv_id, ends, -1)
        ):
            values.append(value)
        return len(self.depth) - 1

    def rise(self, node: int, depth: int) -> int:
        """The node's ancestor at a depth; the nodes up to there have one child each."""
        while self.depth[node] > depth:
            above = self.add(self.depth[node] - 1, self.row[node], self.n_convs[node], self.conv_id[node], None)
            self.parent[node] = above
            node = above
        return node

    def unite(self, a: int, b: int) -> int:
        self.same[b] = a
        self.n_convs[a] += self.n_convs[b]
        self.conv_id[a] = min(self.conv_id[a], self.conv_id[b])
        self.ends[a] = self.ends[a] or self.ends[b]
        return a

    def above(self, node: int) -> int:
        """The parent of a node, or -1."""
        return find(self.same, self.parent[node]) if self.parent[node] >= 0 else -1


def find(links: list[int], item: int) -> int:
    while links[item] != item:
        links[item] = links[links[item]]
        item = links[item]
    return item


def tally(depth, parent, n_convs, words, whole, children, leaves, saved) -> None:
    """Add up children, leaves and saved words from the deepest nodes to the root.

    Only ``whole`` nodes, whose subtrees are complete, count themselves and
    pass their sums on.
    """
    order = np.argsort(-depth, kind="stable")
    for here in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        here = here[whole[here]]
        saved[here] += (n_convs[here] - 1) * words[here]
        leaves[here] = np.maximum(leaves[here], 1)
        here = here[parent[here] >= 0]
        np.add.at(children, parent[here], 1)
        np.add.at(leaves, parent[here], leaves[here])
        np.add.at(saved, parent[here], saved[here])


def slab_nodes(rows: Sequence[dict]) -> pa.RecordBatch:
    """The trie nodes of some sorted conversations.

    Nodes over the first or the last one are named, as neighbouring slabs may
    hold more of them; their sums leave out what hangs below other such nodes.
    """
    forest = Forest(rows)
    names: dict[int, str] = {}
    for end in {0, len(rows) - 1}:
        digest, path = hashlib.sha256(), [NOTHING]
        for turn in rows[end]["path"]:
            digest.update(turn.encode())
            path.append(digest.hexdigest())
        node = find(forest.same, end)
        while node >= 0:
            names[node] = path[forest.depth[node]]
            node = forest.above(node)
    kept = [node for node, same in enumerate(forest.same) if node == same]
    place = {node: at for at, node in enumerate(kept)}
    above = [forest.above(node) for node in kept]
    pick = lambda values: np.array([values[node] for node in kept], np.int64)
    depth, n_convs, conv_id = pick(forest.depth), pick(forest.n_convs), pick(forest.conv_id)
    parent = np.array([place.get(node, -1) for node in above], np.int64)
    words = np.array([rows[forest.row[node]]["words"][forest.depth[node] - 1] if forest.depth[node] else 0 for node in kept], np.int64)
    children, leaves, saved = np.zeros((3, len(kept)), np.int64)
    whole = np.array([node not in names for node in kept])
    tally(depth, parent, n_convs, words, whole, children, leaves, saved)
    return pa.RecordBatch.from_arrays([
        pa.array([names.get(node) for node in kept], pa.string()), pa.array([names.get(node) for node in above], pa.string()),
        pa.array(depth), pa.array(words), pa.array([forest.ends[node] for node in kept], pa.string()), pa.array(conv_id),
        pa.array(conv_id[parent], mask=parent < 0), *map(pa.array, (n_convs, children, leaves, saved)),
    ], FIELDS)


def slabs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for slab in itertools.batched(rows, size):
        yield slab_nodes(slab)


def merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the nodes that slabs had in common: few for each slab, so one task holds them all."""
    found = list(batches)
    if not found:
        return
    table = pa.Table.from_batches(found)
    place = {node: at for at, node in enumerate(table["node"].to_pylist())}
    parent = np.array([place.get(node, -1) for node in table["parent"].to_pylist()], np.int64)
    column = {name: table[name].to_numpy().copy() for name in ("depth", "words", "conv_id", *SUMS)}
    tally(column["depth"], parent, column["n_convs"], column["words"], np.ones(len(table), bool), *(column[name] for name in SUMS[1:]))
    column |= {name: table[name].combine_chunks() for name in ("node", "parent", "ends")}
    column["parent_conv_id"] = pa.array(column["conv_id"][parent], mask=parent < 0)
    yield pa.RecordBatch.from_arrays([pa.array(column[name]) for name in FIELDS], FIELDS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, slab: int = SLAB) -> DataFrame:
    """All nodes of the prefix trie, from the root, which has no turns.

    ``turns`` has ``conv_id``, ``turn`` (order, null first), ``role`` and
    ``text``; null role and text are empty, turns of equal number are ordered
    by a digest, repeated ones stay.  ``conversations`` may name more ids, of
    conversations without turns.  Rows without a conversation are left out; no
    conversations have no trie.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``.  ``parent_conv_id`` names its parent, ``n_convs`` counts
    the conversations that start with it, ``n_children`` and ``n_leaves`` nodes
    below it (a leaf counts itself), ``saved_tokens`` the words that need not
    be repeated in it and below, and ``ends_sha256`` is the digest of the ids of
    conversations that end there.

    A conversation's turns must fit in a row, at 40 bytes a turn.  Trees are
    grown over ``slab`` distinct conversations at a time.
    """
    convs = sequences(turns.where("conv_id is not null"))
    if conversations is not None:
        none = F.array().cast("array<string>").alias("path"), F.array().cast("array<long>").alias("words")
        others = conversations.where("conv_id is not null").select("conv_id").distinct()
        convs = convs.union(others.join(convs, "conv_id", "left_anti").select("conv_id", *none))
    distinct = stored(equal_conversations(stored(convs, "conversations")), "distinct-conversations")
    nodes = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(functools.partial(slabs, size=slab), NODES), "trie-slabs")

    first = [F.first(name).alias(name) for name in ("parent", "depth", "words")]
    common = nodes.where("node is not null").groupBy("node").agg(
        *first, F.max("ends").alias("ends"), F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in SUMS)
    )
    common = stored(common.repartition(1).mapInArrow(merged_nodes, NODES), "trie-merged")
    inner = nodes.where("node is null")
    named = common.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = inner.where("parent is not null").join(named, "parent").withColumn("parent_conv_id", F.col("above")).select(FIELDS)
    return common.union(inner.where("parent is null")).union(below).select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")
    )
