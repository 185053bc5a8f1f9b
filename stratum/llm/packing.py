"""Pack documents into as few training sequences as possible.

The plan depends only on how many pieces there are of each length, a table of
at most ``capacity`` rows whatever the input.  It is made by minimum bin slack:
each sequence starts with the longest piece left, and a subset-sum search over
bit sets finds the lengths that fill the rest best.  The combination is used as
often as the counts allow, then the search goes on with what remains.

Pieces find their place by their rank among the pieces of the same length.
They carry their token ids along, so a sequence is its pieces' ids in order of
``offset``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.text import release_memory, small_batches, stored, text_bytes
from stratum.llm.tokens import text_encoder, tokenizer_path
from stratum.sources.tables import read_table

PIECES = (
    "doc_id long, piece int, start long, length long, ids binary, part int, part_rank long"
)


def document_pieces(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Token ids of the pieces that documents are cut into.

    Each text (null: empty) is encoded whole and ended by ``end_id``; only
    documents longer than ``capacity`` are cut.  ``part`` and ``part_rank``
    number the pieces of one length within the task that made them.
    """
    path = tokenizer or tokenizer_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        end = np.array([end_id])
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in small_batches(batches):
            rows = []
            texts = text_bytes(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = np.concatenate([ids, end]).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    some = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(some), some.tobytes(), part, seen[len(some)]))
                    seen[len(some)] += 1
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                names = [field.split()[0] for field in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names
                )
        # Most chunks are rare, so a later task gains little from them.
        encoder.forget()
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths that together come closest to ``room``.

    Bit ``s`` of a set tells whether some choice adds up to ``s``.  Lengths
    are added from the longest on, in doubling bundles, until the room can be
    filled exactly or all are in; the choice is then read backwards.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            bundle = min(bundle, left)
            steps.append((reach, length, bundle))
            reach |= (reach << (length * bundle)) & full
            left, bundle = left - bundle, bundle * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, bundle in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + bundle
            total -= length * bundle
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, per sequence, first sequence, offset).

    The pieces of a length from ``first rank`` on go, ``per sequence`` at a
    time, to consecutive sequences, side by side from ``offset``.  Every
    combination uses up a length or halves a count, so the plan's size depends
    on the capacity, not on the number of pieces.
    """
    counts = {int(k): int(v) for k, v in counts.items() if v}
    used, plan, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        rest = {k: v - (k == longest) for k, v in counts.items() if v > (k == longest)}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` is a stored table as made by :func:`document_pieces`.
    """
    per_part = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # One row per length, at most ``capacity`` of them.
    totals = per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()
    plan = packing_plan({r["length"]: r["n"] for r in totals}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids",
        (F.col("before") + F.col("part_rank")).alias("rank"),
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = plan[:, 0] * 2**48 + plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = plan[np.searchsorted(first, length * 2**48 + rank, side="right") - 1]
            since = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")),
                    pa.array(row[:, 3] + since // row[:, 2]),
                    pa.array(row[:, 4] + since % row[:, 2] * length),
                ],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    return ranked.mapInArrow(
        place,
        "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long",
    )


def packed_documents(
    docs: DataFrame, capacity: int = 2048, end_id: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Returns each piece's ``ids`` (32 bits each, little-endian) with its
    ``sequence_id`` and ``offset`` there.
    A null text packs as an empty one, its end id alone; rows with null or
    repeated ``doc_id`` are all packed; an empty table gives no rows.
    """
    return pack(stored(document_pieces(docs, capacity, end_id, tokenizer), "pieces"), capacity)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with the crc32 of their ids in place of the ids."""
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and checksums of all documents' pieces in sequences of at most 2048 tokens."""
    return with_checksums(packed_documents(read_table(spark, tables_dir, "documents")))
