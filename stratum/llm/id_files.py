"""Token-id files with keyed access.

Documents are written in ascending key order as shards.  A shard has two files
in a shared folder:

* ``*.ids``: the raw ids of its documents, one after another, little-endian,
  two bytes each if the vocabulary allows it, else four;
* ``*.index.npz``: the documents' keys and id offsets, and a minimal perfect
  hash over the distinct keys whose slots hold a fingerprint and the position
  of the key's first document.

Looking a key up takes a few hash probes, whatever the size of the shard; a
key that the shard lacks is refused by its fingerprint (one in 2^32 is not).

Null texts count as empty and yield the end id alone.  Repeated keys keep all
their documents, next to each other in the order of their text's hash.  A null key is stored as the smallest
64-bit integer and read back as null.  An empty table gives no files.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.text import mix, stored, text_bytes
from stratum.llm.tokens import text_encoder, tokenizer_path
from stratum.session import fresh_dir
from stratum.sources.tables import read_table

NULL_KEY = -(2**63)
MANIFEST = "shard int, ids_file string, index_file string, width int, n_docs long, n_ids long"
# Positions per key at each level of the hash: more take space, fewer take levels.
SPREAD = 1.5


class KeyIndex:
    """A minimal perfect hash: ``n`` distinct keys to the slots 0 to n-1.

    Each level is a bit array.  A key whose position no other key shares sets
    its bit there; the rest move on to the next level.  The slot of a key is
    the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words = words
        self.sizes = sizes
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        rest, levels, sizes = keys.astype(np.int64).view(np.uint64), [], []
        while len(rest):
            size = -(-int(len(rest) * SPREAD + 1) // 64) * 64
            at = (mix(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, np.uint8)
            bits[at[alone]] = 1
            levels.append(np.packbits(bits, bitorder="little").view("<u8"))
            sizes.append(size)
            rest = rest[~alone]
        return cls(np.concatenate(levels or [np.empty(0, "<u8")]), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key that was not indexed, any slot or -1."""
        keys = keys.astype(np.int64).view(np.uint64)
        slots, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = (mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = word[found] & ((np.uint64(1) << bit[found]) - np.uint64(1))
            slots[open_[found]] = self.before[at[found] >> 6] + np.bitwise_count(below)
            open_, start = open_[~found], start + size
        return slots


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64), 101) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """Keyed access to the documents of one shard."""

    def __init__(self, ids_file: str, index_file: str):
        store, path = fs.FileSystem.from_uri(index_file)
        with store.open_input_file(path) as source:
            index = np.load(io.BytesIO(source.read()))
        self.keys, self.offsets = index["keys"], index["offsets"]
        self.prints, self.first = index["fingerprints"], index["first"]
        self.dtype = np.dtype(str(index["dtype"]))
        self.hash = KeyIndex(index["words"], index["sizes"])
        store, path = fs.FileSystem.from_uri(ids_file)
        self.ids_source = store.open_input_file(path)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key's first document in the shard, or -1."""
        if not len(self.first) or not len(keys):
            return np.full(len(keys), -1)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == fingerprints(keys))
        return np.where(known, self.first[slots], -1)

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at a position of the shard."""
        start, end = self.offsets[position : position + 2]
        width = self.dtype.itemsize
        raw = self.ids_source.read_at(int(end - start) * width, int(start) * width)
        return np.frombuffer(raw, self.dtype)

    def close(self) -> None:
        self.ids_source.close()


def write_id_files(
    docs: DataFrame,
    end_id: int,
    tokenizer: str | None = None,
    folder: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode whole texts and write them as id files; returns their manifest.

    Rows are range-partitioned by key and the text's hash, so documents come
    in ascending key order over all shards and even a key with many rows is
    spread.  A retried task writes new files; the manifest names only those of
    the attempt that ended.
    """
    spark = docs.sparkSession
    folder = folder or fresh_dir(spark, "id-files")
    path = tokenizer or tokenizer_path()
    columns = [F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        store, at = fs.FileSystem.from_uri(folder)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], encoder.dtype)
        keys, sizes, out = [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(at, recursive=True)
                out = store.open_output_stream(f"{at}/{name}.ids")
            keys.append(batch.column("key").to_numpy())
            for ids in encoder.encode(text_bytes(batch.column("text"))):
                out.write(np.concatenate([ids, end]).tobytes())
                sizes.append(len(ids) + 1)
        if out is None:
            return
        out.close()
        keys = np.concatenate(keys)
        offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        distinct, position = np.unique(keys, return_index=True)
        index = KeyIndex.build(distinct)
        slots = index.slots(distinct)
        prints, first = np.empty(len(distinct), np.uint32), np.empty(len(distinct), np.int64)
        prints[slots], first[slots] = fingerprints(distinct), position
        packed = io.BytesIO()
        np.savez(
            packed, keys=keys, offsets=offsets, words=index.words, sizes=index.sizes,
            fingerprints=prints, first=first, dtype=encoder.dtype.str,
        )
        with store.open_output_stream(f"{at}/{name}.index.npz") as target:
            target.write(packed.getvalue())
        row = [shard, f"{folder}/{name}.ids", f"{folder}/{name}.index.npz",
               encoder.dtype.itemsize, len(keys), int(offsets[-1])]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip(row, [pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()])],
            ["shard", "ids_file", "index_file", "width", "n_docs", "n_ids"],
        )

    ordered = (
        docs.select(*columns)
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("key", "tie")
        .sortWithinPartitions("key", "tie")
        .select("key", "text")
    )
    return stored(ordered.mapInArrow(write, MANIFEST), "id-manifest")


def read_id_files(manifest: DataFrame) -> DataFrame:
    """One row per document, read back from the files through the key index.

    ``start`` is the number of ids of all documents before it.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row["ids_file"], row["index_file"])
            first = shard.find(shard.keys)
            if not np.array_equal(shard.keys[first], shard.keys) or (first < 0).any():
                raise ValueError(f"the key index of {row['index_file']} is damaged")
            # Copies of a key follow its first document.
            run = np.searchsorted(shard.keys, shard.keys, side="left")
            at = first + np.arange(len(run)) - run
            crcs = [zlib.crc32(shard.ids(p).astype("<u4").tobytes()) for p in at]
            shard.close()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard.keys, mask=shard.keys == NULL_KEY),
                    pa.array(row["base"] + shard.offsets[at]),
                    pa.array(np.diff(shard.offsets)[at]),
                    pa.array(crcs, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    # One shard per task, however small the manifest's own files are.
    spread = shards.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids, each ended by id 1, and read the files back."""
    return read_id_files(write_id_files(read_table(spark, tables_dir, "documents"), end_id=1))
