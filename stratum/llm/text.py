"""Shared pieces of the text jobs: words, stable hashes and stored tables.

Texts reach Python as Arrow batches of UTF-8 bytes.  Words are cut with byte
translation, which handles a gigabyte in seconds, and whatever depends on the
word alone is worked out once per distinct word and remembered.
"""

from __future__ import annotations

import ctypes
import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.session import fresh_dir

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Lower-cases A-Z and blanks every ASCII character but letters and digits.
LOWER_ALNUM = bytes(
    LOWER[c] if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Python workers stay for later tasks, and allocators keep what was freed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that only their texts are held as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
            release_memory()


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(LOWER).split()


def alnum_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(LOWER_ALNUM).split()


class Remembered(dict):
    """A dictionary that computes missing values and holds at most 2 x ``limit``.

    When it is full, its entries step back and only those asked for again
    return, so a worker's memory stays bounded and frequent words stay known.
    """

    def __init__(self, compute: Callable, limit: int = 350_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Words are hashed as polynomials over the whole text at once: byte ``i`` adds
# its key times BASE^i to a running sum, and a word is the difference of two
# sums, divided by the power at its start.
BYTE_KEYS = mix(np.arange(256, dtype=np.uint64), 11) | np.uint64(1)
BASE = 0xA0761D6478BD642F
GROUP = 2**18  # bytes hashed together
LONG_WORD = 256  # bytes


@functools.lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i < size."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        both.append(np.cumprod(row, dtype=np.uint64))
    return both[0], both[1]


def word_hashes(texts: list[bytes], table: bytes = LOWER) -> list[np.ndarray]:
    """Stable 64-bit hashes of each text's words.

    ``table`` translates the bytes first: with LOWER words stand between ASCII
    white space, with LOWER_ALNUM they are runs of letters and digits.
    """
    hashes, group, size = [], [], 0
    for number, text in enumerate(texts, 1):
        group.append(text)
        size += len(text) + 1
        if size >= GROUP or number == len(texts):
            hashes += hash_group(group, table)
            group, size = [], 0
    return hashes


def hash_group(texts: list[bytes], table: bytes) -> list[np.ndarray]:
    joined = np.frombuffer(b" ".join([b"", *texts, b""]).translate(table), np.uint8)
    found, starts, _ = find_words(joined)
    cuts = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return [found[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]


def find_words(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of some bytes that begin and end with a space."""
    up, down = powers(max(2 * GROUP, 1 << (len(joined) - 1).bit_length()))
    word = (joined != 32) & ((joined < 9) | (joined > 13))
    edges = np.flatnonzero(word[1:] != word[:-1])
    sums = BYTE_KEYS[joined]
    sums *= up[: len(joined)]
    np.cumsum(sums, out=sums)
    before, last = edges[::2], edges[1::2]
    hashes = mix((sums[last] - sums[before]) * down[before])
    # Long words can be made to agree in such sums, so they get a digest.
    for place in np.flatnonzero(last - before > LONG_WORD).tolist():
        digest = hashlib.blake2b(joined[before[place] + 1 : last[place] + 1].tobytes(), digest_size=8)
        hashes[place] = int.from_bytes(digest.digest(), "little")
    return hashes, before + 1, last + 1


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; much faster than numpy's own for short arrays."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def repeats(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Values that stand twice or more in the parts, and how often; empties the list.

    It sorts in place and keeps places of repeated values only, which takes a
    third of the memory of numpy's own count.
    """
    values = np.concatenate(parts)
    parts.clear()
    values.sort()
    same = values[1:] == values[:-1]
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    return values[first], last - first + 1


def held_out(key: str, folds: int) -> Column:
    """True for the rows kept from training: crc32 of the key as text, mod ``folds``, is 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 1, F.lit(False))


def most_common(counts: DataFrame, key: str, limit: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Keys (sorted) and counts ``n`` of the most frequent rows, at most ``limit``.

    The least count is a power of two, the lowest that keeps the bound.
    """
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r["level"]: r["count"] for r in counts.where(F.col("n") >= least).groupBy(level.alias("level")).count().collect()}
    floor, total = max(sizes, default=0) + 1, 0
    while floor > 0 and total + sizes.get(floor - 1, 0) <= limit:
        floor -= 1
        total += sizes.get(floor, 0)
    table = counts.where(F.col("n") >= max(2**floor, least)).select(key, "n").toArrow()
    keys = table[key].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table does not have, whatever its case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The result no longer depends on earlier stages, so a lost executor costs a
    read of the stored files instead of a recomputation.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
