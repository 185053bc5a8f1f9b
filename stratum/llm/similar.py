"""Link documents that share most of their word n-grams, exactly.

Every document is the set of its n-grams (hashed).  The sets are ordered by how
common an n-gram is, rarest first; two sets as similar as asked must then share
an n-gram among the first few of both.  These prefixes form an inverted index
with each set's size and position, by which whole blocks of a list are skipped.

Sets that resemble each other stand in the same lists again and again, so the
lists are not paired out.  First, each set is compared with one leader, the
most typical set of the lists it stands in.  A set linked to its leader takes
over the leader's links: only sets of different components are still compared
with each other, and each list is entered only from the sets outside its
largest component.  A group of any number of copies so costs one comparison
per copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import components
from stratum.llm.text import distinct, mix, most_common, repeats, small_batches, stored, text_bytes, word_hashes
from stratum.sources.tables import read_table

# Odd factors that tell an n-gram's places and its length apart.
WEIGHTS = mix(np.arange(64, dtype=np.uint64), 5) | np.uint64(1)
CHUNK = 2_000_000  # n-grams counted at once
COMMON = 2**20  # n-grams known to be common, at most (12 MB)
LONG_LIST = 32  # lists from here on are entered by position only
FILTER_BITS = 2**26  # of the filter that selects documents to compare (8 MB)


def shingles(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams.

    A text of fewer words is one n-gram of all of them, an empty one has none.
    """
    for words in word_hashes(texts):
        size = min(width, len(words))
        if size:
            last = len(words) - size + 1
            total = words[:last] * WEIGHTS[size]
            for step in range(1, size):
                total = total * WEIGHTS[0] + words[step : last + step]
            words = mix(total)
        yield distinct(words)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as (node, doc_id, text): equal rows, and only they, share a node."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(F.xxhash64(doc_id, "text").alias("node"), doc_id.alias("doc_id"), "text")


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and document counts of the most common n-grams.

    Tasks report what repeats among some thousand documents; the sums of all
    tasks decide.  This only sets the order of n-grams, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def repeated() -> pa.RecordBatch:
            found, times = repeats(waiting)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["token", "n"])

        for batch in small_batches(batches):
            for own in shingles(text_bytes(batch.column(0)), width):
                waiting.append(own)
                size += len(own)
                if size >= CHUNK:
                    yield repeated()
                    size = 0
        if waiting:
            yield repeated()

    counts = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n >= 4"), "common-shingles")
    return most_common(counts, "token", COMMON, least=4)


def prefix_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set size and its rarest n-grams, as many as a link needs."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = common.value
        for batch in small_batches(batches):
            sizes, rarest = [], []
            for own in shingles(text_bytes(batch.column("text")), width):
                rank = np.zeros(len(own), np.int64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
                    rank = np.where(tokens[at] == own, counts[at], 0)
                keep = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                sizes.append(len(own))
                rarest.append(own[np.argsort(rank, kind="stable")[:keep]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(rarest, pa.list_(pa.int64()))],
                ["node", "doc_id", "n", "prefix"],
            )

    return stored(keyed(docs).mapInArrow(prefixes, "node long, doc_id long, n long, prefix array<long>"), "prefixes")


def least_overlap(n: Column, m: Column, percent: int) -> Column:
    """The fewest common n-grams with which sets of these sizes are linked."""
    return F.ceil(percent * (n + m) / (100 + percent) - 1e-9)


def after_prefix(n: Column, percent: int) -> Column:
    return F.ceil(percent * n / 100 - 1e-9) - 1


def linked(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are as similar as asked, by exact comparison.

    Only documents in a pair are needed.  A filter of fixed size picks them
    while the texts are read; what it lets through by chance joins nothing.
    """
    pairs = stored(pairs, "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    slot = F.pmod(F.col("node"), F.lit(FILTER_BITS))
    words = nodes.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {FILTER_BITS}) & 31 as int))")).alias("bits")
    ).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            node = batch.column("node").to_numpy()
            slots = node % FILTER_BITS
            some = np.flatnonzero(wanted.value[slots >> 5] >> (slots & 31).astype(np.uint32) & 1)
            texts = text_bytes(batch.column("text").take(pa.array(some)))
            # Half of each hash is enough to tell two documents' n-grams apart.
            halves = [distinct(own.astype(np.uint32)).view(np.int32) for own in shingles(texts, width)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(halves, pa.list_(pa.int32()))], ["node", "tokens"]
            )

    chosen = stored(keyed(docs).mapInArrow(sets, "node long, tokens array<int>").dropDuplicates(["node"]), "sets")
    both = pairs.join(chosen.toDF("a", "ta"), "a").join(chosen.toDF("b", "tb"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("ta", "tb")).alias("k"), (F.size("ta") + F.size("tb")).alias("all"))
    return shared.where(100 * F.col("k") >= percent * (F.col("all") - F.col("k"))).select("a", "b")


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Each document's number of n-grams and its component of linked documents.

    Two documents are linked if 100 x common n-grams >= ``percent`` x n-grams
    of either.  ``component_id`` is the smallest ``doc_id`` that can be reached
    by links.  Null and empty texts have no n-grams and no links; repeated rows
    are each returned; null ids never name a component unless all its ids are
    null.
    """
    table = prefix_table(docs, width, percent)
    # Lists are kept apart by size: what differs more can't be linked to a leader.
    band = F.floor(F.log("n") / math.log(100 / percent))
    postings = table.dropDuplicates(["node"]).select("node", "n", F.posexplode("prefix").alias("pos", "token")).withColumn("band", band)
    lists = postings.groupBy("token").agg(F.count("*").alias("k")).where("k > 1")
    shared = stored(postings.join(lists, "token"), "postings")

    leaders = shared.groupBy("token", "band").agg(F.min(F.struct("pos", "node", "n")).alias("leader"))
    met = (
        shared.join(leaders, ["token", "band"])
        .where(F.col("node") != F.col("leader.node"))
        .groupBy("node", "n", F.col("leader.node").alias("other"), F.col("leader.n").alias("m"))
        .agg(F.count("*").alias("common"))
    )
    enough = F.col("common") + F.greatest(after_prefix(F.col("n"), percent), after_prefix(F.col("m"), percent)) >= least_overlap(F.col("n"), F.col("m"), percent)
    first = met.where(enough).groupBy("node").agg(F.max(F.struct("common", "other")).alias("best"))
    links = stored(linked(docs, first.select(F.col("node").alias("a"), F.col("best.other").alias("b")), width, percent), "links")
    groups = components(links)

    rest = linked(docs, remaining_pairs(shared, groups, percent), width, percent)
    groups = components(links.union(rest))
    named = table.join(groups, "node", "left")
    names = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component"))
    return named.join(names, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def remaining_pairs(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different components that may still be linked.

    Of every list, the sets outside its largest component meet all others.  A
    pair must pass the bound by position where it first meets, and share
    enough n-grams within the prefixes; what long lists hide counts in favour.
    """
    inside = shared.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = inside.groupBy("token", "root").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("token").agg(
        F.max(F.struct("members", "root")).alias("top"), F.count("*").alias("parts")
    ).where("parts > 1").select("token", F.col("top.root").alias("top"))
    hidden = shared.groupBy("node").agg(F.sum((F.col("k") > LONG_LIST).cast("int")).alias("hidden"))
    mixed = stored(inside.join(largest, "token").join(hidden, "node"), "mixed-lists")

    a = mixed.where("root != top").select("token", "k", *(F.col(c).alias(f"a_{c}") for c in ("node", "n", "pos", "root", "hidden")))
    b = mixed.select("token", "top", *(F.col(c).alias(f"b_{c}") for c in ("node", "n", "pos", "root", "hidden")))
    n, m = F.col("a_n"), F.col("b_n")
    need = least_overlap(n, m, percent)
    passes = F.least(n - F.col("a_pos"), m - F.col("b_pos")) >= need
    pairs = a.join(b, "token").where(
        (F.col("a_root") != F.col("b_root"))
        & ((F.col("a_node") < F.col("b_node")) | (F.col("b_root") == F.col("top")))
        & (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & (passes | (F.col("k") <= LONG_LIST))
    )
    counted = pairs.groupBy(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).agg(
        F.count("*").alias("common"), F.max(passes).alias("passes"),
        F.max(F.least("a_hidden", "b_hidden")).alias("hidden"), F.max(need).alias("need"),
        F.max(F.greatest(after_prefix(n, percent), after_prefix(m, percent))).alias("after"),
    )
    return counted.where("passes and common + hidden + after >= need").select("a", "b")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word n-grams."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
