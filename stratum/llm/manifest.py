"""A Merkle manifest of a dataset: one digest for all rows, and proof for each.

Every row is a leaf of its group's binary tree and the groups' roots are the
leaves of one more tree, whose root stands for the dataset.  A row is checked
against the root with the digests of its siblings alone.

A node is labelled by the interval of leaf ranks it covers, so a tree needs no
pointers: a node's ancestors are the nodes whose intervals hold its own, and
its siblings cover what is left of its parent's interval without its own.
Levels are handled in buckets of eight.  The nodes of a bucket below one top
node form a block; a block is joined with the block of the next bucket whose
interval contains it, so a row meets its ancestors in one join for eight levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.running import running
from stratum.llm.text import stored

LEVELS = 8
SPAN = 2**LEVELS  # leaves of a block
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values, each as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def blocks(nodes: DataFrame) -> DataFrame:
    """Join up to SPAN neighbours under one top node.

    ``nodes`` has ``tree``, ``at`` (place in the tree's level), ``width`` (nodes
    of that level), ``digest`` and ``held`` (anything to keep).  The result has
    a block's ``nodes``, its ``levels`` from the lowest, each a list of digests,
    and itself as a node of the next bucket.  A level of one node is the top.
    """
    members = F.array_sort(F.collect_list(F.struct("at", "digest", "held")))
    found = nodes.groupBy("tree", "width", F.floor(F.col("at") / SPAN).alias("block")).agg(members.alias("nodes"))

    def climb(state: Column, _: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.size(state["row"]), F.lit(2))
        above = F.transform(pairs, lambda first: F.sha2(F.array_join(F.slice(state["row"], first, 2), ""), 256))
        higher = F.struct(
            above.alias("row"),
            F.floor((state["width"] + 1) / 2).alias("width"),
            F.concat(state["levels"], F.array(state["row"])).alias("levels"),
        )
        return F.when(state["width"] > 1, higher).otherwise(state)

    start = F.struct(
        F.transform("nodes", lambda node: node["digest"]).alias("row"), "width",
        F.array().cast("array<array<string>>").alias("levels"),
    )
    top = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), start, climb)
    return found.withColumn("top", top).select(
        "tree", F.col("block").alias("at"), F.col("top.width").alias("width"),
        F.element_at("top.row", 1).alias("digest"), "nodes", F.col("top.levels").alias("levels"),
    )


def siblings(levels: Column, at: Column) -> Column:
    """Per level, what the parent's interval holds before and after the node's own."""

    def difference(level: Column, number: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), number)
        own = F.floor(at / size)  # the node covers leaves own * size to (own + 1) * size
        start = own - own % 2  # its parent covers start * size to (start + 2) * size
        nodes = lambda first, end: F.array_join(F.slice(level, (first + 1).cast("int"), (end - first).cast("int")), "")
        return F.struct(nodes(start, own).alias("before"), nodes(own + 1, start + 2).alias("after"))

    return F.transform(levels, difference)


def climbed(nodes: DataFrame, widest: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every bucket of levels, and the top node of each tree."""
    buckets = []
    while True:
        buckets.append(stored(blocks(nodes), "manifest-blocks"))
        nodes = buckets[-1].select("tree", "at", "width", "digest", F.lit(None).cast("string").alias("held"))
        widest = -(-widest // SPAN)
        if widest <= 1:
            return buckets, nodes.select("tree", "digest")


def descended(buckets: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Carry ``proof`` and ``held`` of each tree's top down to its leaves.

    Returns ``tree``, ``node`` (at, digest, held), ``proof`` and ``above``, what
    the tree's top holds.
    """
    above = tops.select("tree", F.lit(0).cast("long").alias("at"), "proof", "above")
    for bucket in reversed(buckets):
        upper = above.select(F.col("tree").alias("upper"), F.col("at").alias("block"), F.col("proof").alias("rest"), "above")
        inside = F.col("tree").eqNullSafe(F.col("upper")) & (F.col("at") == F.col("block"))
        found = bucket.select("tree", "at", "nodes", "levels").join(upper, inside).select(
            "tree", F.explode("nodes").alias("node"), "levels", "rest", "above"
        )
        proof = F.concat(siblings(F.col("levels"), F.col("node.at") % SPAN), F.col("rest"))
        nodes = found.select("tree", "node", proof.alias("proof"), "above")
        above = nodes.select("tree", F.col("node.at").alias("at"), "proof", "above")
    return nodes


def largest(nodes: DataFrame) -> int:
    return nodes.agg(F.coalesce(F.max("width"), F.lit(0))).first()[0]


def proofs(leaves: DataFrame) -> DataFrame:
    """Each leaf with its proof: the siblings of its ancestors up to the root.

    ``leaves`` has ``tree`` (the group, a string), ``key`` (their order within
    it), ``leaf`` (a digest) and ``held`` (a string to keep).  Returns ``key``,
    ``leaf``, ``held``, ``subroot``, ``root`` and ``proof``, a list of (before,
    after) from the leaf up.  Null keys and groups come first; leaves that
    share a key are ordered by digest; each repeated row is a leaf of its own.
    No leaves give no rows.
    """
    placed = running(leaves, ["tree"], ["key", "leaf"], at=F.lit(1).cast("long"))
    nodes = stored(
        placed.select("tree", "at", F.col("at_total").alias("width"), F.col("leaf").alias("digest"), F.struct("key", "held").alias("held")),
        "manifest-leaves",
    )
    buckets, subroots = climbed(nodes, largest(nodes))

    groups = running(subroots, [], ["tree"], at=F.lit(1).cast("long"))
    of_groups = stored(
        groups.select(F.lit("").alias("tree"), "at", F.col("at_total").alias("width"), "digest", F.col("tree").alias("held")), "manifest-groups"
    )
    group_buckets, root = climbed(of_groups, largest(of_groups))
    top = root.select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("above"))
    group_proofs = descended(group_buckets, top).select(
        F.col("node.held").alias("tree"), "proof", F.struct(F.col("node.digest").alias("subroot"), F.col("above").alias("root")).alias("above")
    )
    return descended(buckets, stored(group_proofs, "manifest-tops")).select(
        F.col("node.held.key").alias("key"), F.col("node.digest").alias("leaf"), F.col("node.held.held").alias("held"),
        "above.subroot", "above.root", "proof",
    )


def verified_rows(leaves: DataFrame) -> DataFrame:
    """Check rows against the manifest of their dataset.

    ``leaves`` is as for ``proofs``; ``held`` is the digest of the row as it is
    now.  A row is ``verified`` if that digest and its siblings still lead to
    the root.
    """
    checked = proofs(leaves).withColumn("folded_root", folded(F.col("held"), F.col("proof")))
    return checked.select(
        "key", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
