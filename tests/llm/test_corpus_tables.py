"""Manifest, conversation trie and source mix against plain Python.

Texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from stratum.llm import manifest, mixing, prefix_trie
from stratum.llm.running import running

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_running_sums_follow_the_order_of_each_group(spark):
    rows = [(g, i, i % 5 or None) for g in ("a", "b", None) for i in range(40)]
    random.Random(1).shuffle(rows)
    got = running(spark.createDataFrame(rows, "g string, i int, n int"), ["g"], ["i"], before=F.col("n"), at=F.lit(1)).collect()
    sizes = [i % 5 for i in range(40)]
    assert sorted((str(r["g"]), r["i"], r["before"], r["before_total"], r["at"], r["at_total"]) for r in got) == sorted(
        (str(g), i, sum(sizes[:i]), sum(sizes), i, 40) for g in ("a", "b", None) for i in range(40)
    )


def tree(nodes):
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        run = level[at - at % 2 : at - at % 2 + 2]
        yield "".join(run[: at % 2]), "".join(run[at % 2 + 1 :])
        at //= 2


def test_manifest_equals_a_tree_built_in_memory(spark):
    # 600 rows need two buckets of levels; one row was changed, one is repeated.
    rows = [("x", i, sha(str(i))) for i in range(600)] + [(None, 5, sha("a")), ("y", None, sha("b")), ("y", 1, sha("c")), ("y", 1, sha("c"))]
    leaves = spark.createDataFrame(rows, "tree string, key long, leaf string")
    changed = F.when((F.col("tree") == "x") & (F.col("key") == 77), F.lit("0")).otherwise(F.col("leaf"))
    got = manifest.verified_rows(leaves.withColumn("held", changed).withColumn("node", F.lit(1))).collect()
    groups = [[r for r in rows if r[0] == name] for name in (None, "x", "y")]
    trees = [tree([leaf for _, _, leaf in group]) for group in groups]
    top = tree([levels[-1][0] for levels in trees])
    want = []
    for number, group in enumerate(groups):
        for at, (_, key, leaf) in enumerate(group):
            runs = [*siblings(trees[number], at), *siblings(top, number)]
            root = "0" if key == 77 else leaf
            for before, after in runs:
                root = sha(before, root, after)
            want.append((key, leaf, trees[number][-1][0], top[-1][0], sha(*(a + b for a, b in runs)), root, key != 77))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert manifest.proofs(leaves.limit(0).withColumn("held", F.lit(""))).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    row = spark.createDataFrame([("é", None, 7)], "a string, b string, c long")
    assert row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("2:é-1:7")


@pytest.mark.parametrize("slab", [3, 50_000])
def test_trie_equals_all_prefixes(spark, slab):
    rng = random.Random(2)
    convs = {c: [(rng.choice("ua"), " ".join("w" * rng.randint(0, 3))) for _ in range(rng.randint(0, 5))] for c in range(-3, 120)}
    convs |= {c: [("u", "same start"), ("a", None)] for c in range(200, 260)}
    rows = [(c, None if t == 0 else t, role, text) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "of no conversation")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in [*convs, None]], "conv_id long")
    members = collections.defaultdict(list)
    for c, own in sorted(convs.items()):
        for depth in range(len(own) + 1):
            members[tuple((role, text or "") for role, text in own[:depth])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(WORD.findall(node[-1][1])) if node else 0
    want = [
        (min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), children[node], leaves[node], saved[node],
         sha(",".join(str(c) for c in inside if len(convs[c]) == len(node))))
        for node, inside in members.items()
    ]
    got = prefix_trie.prefix_trie(turns.withColumn("path", F.lit(1)), ids, slab=slab).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_ids_of_a_frequent_conversation_are_digested_in_order(spark):
    ids = spark.range(25_000).select(F.col("id").alias("conv_id"), F.array().cast("array<string>").alias("path"), F.array().cast("array<long>").alias("words"))
    row = prefix_trie.equal_conversations(ids).first()
    assert (row["conv_id"], row["n_convs"], row["ends"]) == (0, 25_000, sha(",".join(map(str, range(25_000)))))


def test_mix_meets_its_targets_evenly(spark):
    rng = random.Random(3)
    rows = [(i, " \n".join("w" for _ in range(rng.randint(1, 900))), rng.choice("aaaaaabbcd")) for i in range(400)]
    rows += [(900, None, "a"), (901, "  ", None), (902, "one two", None), (902, "one two", None), (903, "x " * 9000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("own"))
    kept, pieces = (table.collect() for table in mixing.mix(docs))
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    # The weights 3, 1, 2, 3 and 1 of a, b, c, d and null; c, d and null reach their limits.
    left = 1.5 * sum(sizes.values()) - 2 * (sizes["c"] + sizes["d"] + sizes[None])
    want = {"a": min(2 * sizes["a"], left * 3 / 4), "c": 2 * sizes["c"], "d": 2 * sizes["d"], None: 2 * sizes[None]}
    want["b"] = left - want["a"]
    assert want["b"] < 2 * sizes["b"]
    source_of = {i: source for i, _, source in rows}
    assert len(kept) == len(rows)
    assert all(abs(r["target"] - want[source_of[r["doc_id"]]]) < 1e-6 for r in kept)
    taken, of_source, slots = collections.Counter(), collections.Counter(), {}
    row_of = {tuple(r["row_no"]): r for r in kept}
    for piece in pieces:
        row = row_of[tuple(piece["row_no"])]
        taken[tuple(piece["row_no"])] += piece["words"]
        of_source[source_of[row["doc_id"]]] += piece["words"]
        assert 0 <= piece["first_word"] < piece["first_word"] + piece["words"] <= row["size"]
        slots[piece["slot"]] = source_of[row["doc_id"]]
    assert all(want[s] - 1 < of_source[s] <= want[s] for s in want)
    assert all(n <= 2 * row_of[key]["size"] for key, n in taken.items())
    # Every first part of the mix holds each source nearly at its share.
    assert sorted(slots) == list(range(len(slots)))
    for source in "ab":
        share, seen = sum(s == source for s in slots.values()) / len(slots), 0
        for number in range(len(slots)):
            seen += slots[number] == source
            assert abs(seen - share * (number + 1)) < 4


def test_mix_gives_texts_again_and_alike(spark):
    docs = spark.createDataFrame([(1, "a b\tc", "x"), (2, "d e", "x"), (3, "f", "y"), (4, None, "z")], "doc_id long, text string, source string")
    texts = [sorted(tuple(r) for r in mixing.mixed_texts(docs, *mixing.mix(docs)).collect()) for _ in range(2)]
    assert texts[0] == texts[1]
    assert collections.Counter(text for _, _, _, text in texts[0])["f"] == 2
    rows, pieces = mixing.mix(docs.limit(0))
    assert rows.count() == pieces.count() == 0
    rows, pieces = mixing.mix(docs.where("doc_id = 4"))
    assert [r["target"] for r in rows.collect()] == [0.0] and pieces.count() == 0
