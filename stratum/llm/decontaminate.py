"""Find benchmark passages in documents.

Each benchmark item is cut into windows of ten words.  A document holds a
window only if it holds the window's rarest word, so that one word is the
window's entry in the join with the documents' words; where it meets, the
window's length and the word's place in it say where the window would stand,
and the words there are compared.

Only Spark column expressions are used.  Words are runs of letters, digits and
non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.text import stored
from stratum.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 200_000  # windows that are sent to every worker, at most (30 MB)


def words_of(text: Column) -> Column:
    """A text's words in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS, -1), "")


def small_letters(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def if_small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table if it has few rows; else leave the join to Spark."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct (item_id, passage, length): all windows of each item.

    An item of fewer words is one window; one without words has none.
    """
    words = items.select("item_id", words_of(small_letters(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (
        words.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), width).alias("part"))
        .select("item_id", F.array_join("part", " ").alias("passage"), F.size("part").alias("length"))
        .distinct()
    )


def entries(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Each passage with its rarest word among all documents and that word's place."""
    places = passages.select("passage", "length", F.posexplode(F.split("passage", " ")).alias("place", "word"))
    wanted = stored(places.select("word").distinct(), "benchmark-words")
    seen = docs.select(F.explode(words_of(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
    counts = seen.join(if_small(wanted), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("entry")
    return (
        places.withColumn("word", F.lower("word")).join(counts, "word", "left")
        .groupBy("passage", "length").agg(rarest)
        .select("passage", "length", "entry.word", "entry.place")
    )


def passage_hits(docs: DataFrame, items: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Where passages stand in documents, and which items they come from.

    Documents' words meet the passages' entries alone; texts are read again
    only for documents in which a passage may stand.
    """
    windows = stored(item_windows(items, width), "benchmark-windows")
    index = stored(entries(windows.select("passage", "length").distinct(), docs), "passage-entries")
    at = docs.select("node", F.posexplode(words_of(F.col("text"))).alias("at", "own"))
    start = F.col("at") - F.col("place")
    possible = (
        at.select("node", "at", F.lower("own").alias("word")).join(if_small(index), "word").where(start >= 0)
        .groupBy("node").agg(F.collect_set(F.struct(start.alias("start"), "length", "passage")).alias("places"))
    )
    there = lambda words, at: small_letters(F.array_join(F.slice(words, at["start"] + 1, at["length"]), " "))
    # The words are handed to the filter whole, so each text is cut once.
    real = F.transform(F.array(words_of(F.col("text"))), lambda words: F.filter("places", lambda at: there(words, at) == at["passage"]))
    found = docs.join(stored(possible, "passage-places"), "node").select("node", F.explode(F.flatten(real)).alias("at"))
    hits = found.select(
        "node", "at.start", (F.col("at.start") + F.col("at.length")).alias("end"), F.xxhash64("at.passage").alias("window")
    )
    return stored(hits, "passage-hits"), windows.select("item_id", F.xxhash64("passage").alias("window"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Benchmark words and items found in each document.

    Returns ``doc_id``, ``node`` (equal for equal rows), ``n_words``, ``n_hit``
    (words inside any window), ``n_items`` and ``items`` (sorted ids as text).
    Null and empty texts have no words; repeated rows are each answered; items
    without an id hit but are not listed.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("node"))
    hits, windows = passage_hits(docs, items, width)
    # Of overlapping windows each counts only the words past all earlier ones.
    earlier = Window.partitionBy("node").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("node", "start", "end").distinct()
        .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("node")
        .agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "done"), F.lit(0))).alias("n_hit"))
    )
    found = (
        hits.select("node", "window").distinct().join(windows, "window")
        .groupBy("node").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    counted = docs.select("doc_id", "node", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(covered.join(found, "node", "left"), "node", "left").select(
        "doc_id", "node", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the benchmark that each document repeats."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
