"""Score texts with a bigram model kept in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to powers of two.  A count of level
``q`` is stored as the keys (n-gram, 1) to (n-gram, q) in a Bloom filter;
asking for one level after the other until one is missing gives the count back.
The filter grows with the number of keys.  It is stored in parts of a fixed
size, and a worker holds one of them at a time.  The probability of a word blends how often
it follows the word before with how frequent it is.

Beside it every text gets an exact unigram score.  A table of bounded size holds
the exact counts of the most frequent words, all others are joined with theirs.
The table also remembers what the filter answers for its words, so each word
scores the same in or out of it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import held_out, mix, most_common, stored, text_bytes, word_hashes
from stratum.session import fresh_dir
from stratum.sources.tables import read_table

END = mix(np.zeros(1, np.uint64), 13)  # stands for the end of a text
CHUNK = 2_000_000  # tokens counted at once
KNOWN = 2**20  # words in the broadcast table, at most (16 MB)
FILTER_BITS = 2**28  # of a part of the Bloom filter (32 MB)
PART_KEYS = FILTER_BITS // 8  # in a part, about
PROBES = 3
SEGMENTS = 256  # of a part, built apart
BLOCK = 250_000  # tokens scored at once for each part of the filter
SLICE = 2**15  # n-grams looked up together, few enough for the processor's cache
BLEND = 0.6  # weight of the word pair


def tokens(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of each text's words and of its end."""
    return (np.concatenate([words, END]) for words in word_hashes(texts))


def word_pairs(words: np.ndarray) -> np.ndarray:
    return mix(mix(words[:-1], 2) + words[1:])


def ngram_counts(texts: DataFrame) -> DataFrame:
    """Counts of all words (size 1) and of all word pairs (size 2)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            pairs = [word_pairs(w) for w in waiting]
            for length, grams in ((1, waiting), (2, pairs)):
                found, times = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), length, np.int8)), pa.array(times)],
                    ["gram", "size", "n"],
                )

        for batch in batches:
            for words in tokens(text_bytes(batch.column(0))):
                waiting.append(words)
                size += len(words)
                if size >= CHUNK:
                    yield from counted()
                    waiting, size = [], 0
        if waiting:
            yield from counted()

    partial = texts.select("text").mapInArrow(count, "gram long, size tinyint, n long")
    return stored(partial.groupBy("gram", "size").agg(F.sum("n").alias("n")), "ngrams")


def bit_positions(grams: np.ndarray, level: int, probe: int) -> np.ndarray:
    """The bit, within its segment, that a probe reads for each n-gram at a level."""
    return (mix(grams, level * PROBES + probe) & np.uint64(FILTER_BITS // SEGMENTS - 1)).view(np.int64)


def build_filter(counts: DataFrame, part_keys: int = PART_KEYS) -> tuple[str, int]:
    """Store a filter of all counts; returns its folder and its number of parts."""
    level = F.floor(F.log2("n")).cast("int") + 1
    keys = counts.agg(F.coalesce(F.sum(level), F.lit(0))).first()[0]
    parts = -(-keys // part_keys)

    def build(table: pa.Table) -> pa.Table:
        bits = np.zeros(FILTER_BITS // SEGMENTS, bool)
        grams, top = table["gram"].to_numpy().view(np.uint64), table["level"].to_numpy()
        for one in range(1, int(top.max()) + 1):
            some = grams[top >= one]
            for probe in range(PROBES):
                bits[bit_positions(some, one, probe)] = True
        segment = table["segment"][0].as_py()
        return pa.table({
            "part": pa.array([segment // SEGMENTS], pa.int32()), "segment": pa.array([segment % SEGMENTS], pa.int32()),
            "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()]),
        })

    segment = F.pmod("gram", F.lit(max(parts, 1) * SEGMENTS)).cast("int")
    split = counts.select("gram", level.alias("level"), segment.alias("segment"))
    built = split.groupBy("segment").applyInArrow(build, "part int, segment int, bits binary")
    folder = fresh_dir(counts.sparkSession, "ngram-filter")
    built.repartition("part").write.partitionBy("part").parquet(folder)
    return folder, parts


@functools.lru_cache(maxsize=1)
def filter_part(folder: str, part: int) -> np.ndarray:
    """The bytes of one part of a stored filter, one row per segment."""
    table = np.zeros((SEGMENTS, FILTER_BITS // SEGMENTS // 8), np.uint8)
    store, path = fs.FileSystem.from_uri(f"{folder}/part={part}")
    for file in store.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if file.extension == "parquet":
            with store.open_input_file(file.path) as source:
                for batch in parquet.ParquetFile(source).iter_batches(64, columns=["segment", "bits"]):
                    for segment, bits in zip(batch["segment"].to_pylist(), batch["bits"]):
                        table[segment] = np.frombuffer(bits.as_buffer(), np.uint8)
    return table


def stored_levels(folder: str, parts: int, grams: np.ndarray) -> np.ndarray:
    """Levels read back from the filter, 0 for n-grams it lacks."""
    levels = np.zeros(len(grams), np.int8)
    segments = grams.view(np.int64) % (max(parts, 1) * SEGMENTS)
    for part in range(parts):
        inside = np.flatnonzero(segments // SEGMENTS == part)
        if not len(inside):
            continue
        table = filter_part(folder, part)
        for start in range(0, len(inside), SLICE):
            open_, level = inside[start : start + SLICE], 1
            asked, rows = grams[open_], segments[open_] % SEGMENTS
            while len(open_):
                for probe in range(PROBES):
                    at = bit_positions(asked, level, probe)
                    there = table[rows, at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
                    open_, asked, rows = open_[there], asked[there], rows[there]
                levels[open_], level = level, level + 1
    return levels


def level_counts(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for."""
    return np.where(levels > 1, 0.75 * 2.0**levels, levels)


def estimated_counts(folder: str, parts: int, grams: np.ndarray) -> np.ndarray:
    """Counts read back from the filter, 0 for n-grams it lacks."""
    return level_counts(stored_levels(folder, parts, grams))


def frequent_words(words: DataFrame, folder: str, parts: int, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes (sorted), exact counts and filter levels of the most frequent words."""
    known, times = most_common(words, "gram", limit)
    if not len(known):
        return known, times, np.zeros(0, np.int8)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = stored_levels(folder, parts, batch.column("gram").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("gram"), pa.array(levels)], ["gram", "level"])

    # Each part of the filter is read by one task.
    part = F.floor(F.pmod("gram", F.lit(parts * SEGMENTS)) / SEGMENTS)
    same = words.where(F.col("n") >= int(times.min())).select("gram").repartition(part).sortWithinPartitions(part)
    answers = same.mapInArrow(ask, "gram long, level tinyint").toArrow()
    order = np.argsort(answers["gram"].to_numpy().view(np.uint64))
    return known, times, answers["level"].to_numpy()[order]


def language_scores(docs: DataFrame, training: DataFrame, frequent: int = KNOWN) -> DataFrame:
    """Exact unigram and blended bigram log10 probabilities of whole texts.

    Returns ``doc_id``, ``n_tokens`` (with the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.  Null and empty
    texts consist of their end; repeated rows are each scored.  With no
    training texts every token counts as unseen.  ``frequent`` bounds the table of
    frequent words; it sets the speed, not the scores.
    """
    spark = docs.sparkSession
    counts = ngram_counts(training)
    words = counts.where("size = 1").select("gram", "n")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm = total + 0.5 * (kinds + 1)
    folder, parts = build_filter(counts)
    shared = spark.sparkContext.broadcast(frequent_words(words, folder, parts, frequent))
    block = min(BLOCK * max(parts, 1), CHUNK)  # so that parts are read less often

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times, levels = shared.value
        row = TaskContext.get().partitionId() << 40

        def scored(ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal row
            grams, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            found = np.zeros(len(grams), bool)
            count = np.zeros(len(grams))
            exact = np.zeros(len(grams))
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                found = known[at] == grams
                exact[found] = np.log10(times[at[found]] + 0.5)
                count[found] = level_counts(levels[at[found]])
            asked = estimated_counts(folder, parts, np.concatenate([grams[~found], word_pairs(grams)]))
            count[~found], pairs = np.split(asked, [len(grams) - np.count_nonzero(found)])
            chance = (count + 0.5) / norm
            follows = np.zeros(len(grams))
            follows[1:] = pairs / np.maximum(count[:-1], 1)
            blended = BLEND * np.minimum(follows, 1) + (1 - BLEND) * chance
            blended[starts] = chance[starts]
            rare = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(np.add.reduceat(~found, starts, dtype=np.int64)))), pa.int32()),
                pa.array(grams[~found].view(np.int64)),
            )
            rows = row + np.arange(len(texts))
            row += len(texts)
            return pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(ids, pa.int64()), pa.array(sizes),
                 pa.array(np.add.reduceat(found, starts, dtype=np.int64)),
                 pa.array(np.add.reduceat(exact, starts)), pa.array(np.add.reduceat(np.log10(blended), starts)), rare],
                ["row", "doc_id", "n_tokens", "n_found", "logs", "score", "rare"],
            )

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, words in zip(batch.column("doc_id").to_pylist(), tokens(text_bytes(batch.column("text")))):
                ids.append(doc_id)
                texts.append(words)
                size += len(words)
                if size > block:
                    yield scored(ids, texts)
                    ids, texts, size = [], [], 0
            if texts:
                yield scored(ids, texts)

    table = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            score, "row long, doc_id long, n_tokens long, n_found long, logs double, score double, rare array<long>"
        ),
        "scored-texts",
    )
    rare = (
        table.select("row", F.explode("rare").alias("gram"))
        .join(words, "gram", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    )
    return table.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(norm))).alias("base_score"),
        "score",
    )


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt without the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = language_scores(docs, docs.where(~held_out("doc_id", 5)))
    return scored.select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
