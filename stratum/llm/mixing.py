"""Mix sources of text to target weights, evenly at every point of the mix.

Each source is a stream of its documents in shuffled order, read again from
the start when it ends, and cut into blocks of equally many words.  The mix is
a row of slots, one per block.  Slot ``i`` takes the point ``i * g mod n``,
where ``g`` is the golden part of the number of slots ``n`` and shares no
factor with it; the point falls into one source's part of the cumulative
weights.  So every source gets exactly its number of slots, and any stretch of
the mix holds the sources in nearly the same shares as the whole.  A source's
slots take its blocks in order: no word comes a second time before all others
of its source came once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.running import running
from stratum.llm.text import stored
from stratum.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]++"
BLANKS = " \t\n\x0b\x0c\r"
BLOCK = 2048  # words of a block


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none for null.

    Every word is replaced by one letter, which needs no list of words.
    """
    letters = F.translate(F.regexp_replace(text, WORD, "w"), BLANKS, "")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """How much to take of each source: columns ``source``, ``total`` and ``target``.

    ``weights`` apply to the sources in order of their names, again and again,
    null last.  Together the targets are ``share`` times all sizes.  None is
    above ``most`` times its source's size; what that leaves is shared among
    the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("total")).withColumn("unnamed", F.col("source").isNull())
    numbered = running(sources, [], ["unnamed", "source"], place=F.lit(1))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighed = numbered.select("source", "total", weight.alias("weight"), (F.col("total") * most).alias("limit"))
    # Sources reach their limits in order of limit / weight as the level rises.
    weighed = weighed.withColumn("level", F.col("limit") / F.col("weight"))
    filled = stored(running(weighed, [], ["level", "source"], full=F.col("limit"), used=F.col("weight"), all=F.col("total")), "source-levels")
    open_weight = F.col("used_total") - F.col("used")
    limited = F.col("full") + F.col("level") * open_weight <= share * F.col("all_total")
    # What the limited sources leave is shared by the others; all are limited only if all are empty.
    reached = filled.where(~limited).agg(
        F.max((share * F.col("all_total") - F.col("full")) / open_weight)
    ).first()[0]
    target = F.when(limited, F.col("limit")).otherwise(F.least(F.col("weight") * F.lit(reached), "limit"))
    return filled.select("source", "total", target.cast("double").alias("target"))


def golden_step(slots: int) -> int:
    """The number nearest the golden part of ``slots`` that shares no factor with it."""
    step = max(1, round(slots * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, slots) > 1:
        step += 1
    return step


def schedule(quotas: DataFrame) -> DataFrame:
    """The order of the mix, one row per slot: ``slot``, ``source_no`` and ``block``.

    ``quotas`` has ``source_no`` and ``blocks``, how many slots a source gets.
    """
    bounds = stored(running(quotas, [], ["source_no"], start=F.col("blocks")), "mix-bounds")
    slots = bounds.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    wide = lambda number: F.lit(number).cast("decimal(19,0)")
    point = (F.col("id").cast("decimal(19,0)") * wide(golden_step(slots)) % wide(max(slots, 1))).cast("long")
    # A point finds its source through the cell of a coarse grid that both lie in.
    cell = max(1, slots // 4096)
    last = F.col("start") + F.col("blocks") - 1
    parts = bounds.where("blocks > 0").select(
        "source_no", "start", last.alias("last"),
        F.explode(F.sequence(F.floor(F.col("start") / cell), F.floor(last / cell))).alias("cell"),
    )
    points = bounds.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    owned = points.withColumn("cell", F.floor(F.col("point") / cell)).join(parts, "cell").where("point between start and last")
    return running(owned.select("slot", "source_no"), ["source_no"], ["slot"], block=F.lit(1).cast("long")).drop("block_total")


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Mix documents (``doc_id``, ``text``, ``source``) to the targets of their sources.

    Returns two tables.  The first has a row per document: ``row_no`` (unique),
    ``doc_id``, ``text_hash``, ``size`` in words, and its source's
    ``source_size`` and ``target``.  The second is the mix: which words of which
    row stand where, as ``slot``, ``place`` (order within the slot), ``row_no``,
    ``first_word`` and ``words``.  Null and empty texts have no words and are not
    in the mix; repeated rows are mixed as documents of their own; the same
    documents always give the same mix.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("text_hash")), "text-sizes"
    )
    targets = source_targets(sizes, weights, share, most).withColumn("words_taken", F.floor("target"))
    blocks = F.ceil(F.col("words_taken") / BLOCK)
    sources = stored(targets.withColumns({"source_no": F.xxhash64("source"), "blocks": blocks}), "mix-sources")

    shuffled = running(sizes, ["source"], ["text_hash", "doc_id"], start=F.col("size"), at=F.lit(1).cast("long"))
    named = sources.select(F.col("source").alias("of_source"), "source_no", "total", "target", "words_taken")
    laid = stored(
        shuffled.join(named, F.col("source").eqNullSafe(F.col("of_source"))).select(
            F.struct("source_no", "at").alias("row_no"), "doc_id", "text_hash", "size", "start", "source_no",
            F.col("total").alias("source_size"), "target", "words_taken",
        ),
        "mix-documents",
    )
    # Where a document stands in its source's stream each time that is read.
    passes = F.sequence(F.lit(0).cast("long"), F.floor((F.col("words_taken") - 1) / F.col("source_size")))
    read = laid.where("size > 0 and words_taken > 0").withColumn("pass", F.explode(passes))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    read = read.withColumns({"begin": begin, "end": F.least(begin + F.col("size"), "words_taken")}).where("begin < end")
    cut = F.sequence(F.floor(F.col("begin") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))
    pieces = read.select("row_no", "source_no", "begin", "end", F.explode(cut).alias("block"))
    first = F.greatest("begin", F.col("block") * BLOCK)
    pieces = pieces.select(
        "row_no", "source_no", "block", (first - F.col("block") * BLOCK).alias("place"), (first - F.col("begin")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * BLOCK) - first).alias("words"),
    )
    order = schedule(sources.select("source_no", "blocks"))
    return laid.drop("start", "source_no", "words_taken"), pieces.join(order, ["source_no", "block"]).select(
        "slot", "place", "row_no", "first_word", "words"
    )


def mixed_texts(docs: DataFrame, rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix as text: ``slot``, ``place``, ``doc_id`` and ``text``.

    Words of a piece are joined by single blanks.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("text_hash"), "text").dropDuplicates(["text_hash"])
    words = F.array_remove(F.split("text", f"[{BLANKS}]+"), "")
    found = pieces.join(rows.select("row_no", "doc_id", "text_hash"), "row_no").join(texts, "text_hash")
    piece = F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("words").cast("int"))
    return found.select("slot", "place", "doc_id", F.array_join(piece, " ").alias("text"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    rows, pieces = mix(read_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
