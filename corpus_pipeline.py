"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept; its result is written as Parquet and read again.  All stages
but the last return documents with the columns they came with, whatever these
are named.  An empty table passes through all of them.

Run it with ``run(spark, tables_dir)`` on a folder that holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.decontaminate import contamination
from stratum.llm.packing import packed_documents
from stratum.llm.quality import learn_quality, quality_scores
from stratum.llm.secrets import find_secrets, redacted
from stratum.llm.similar import similar_documents
from stratum.llm.text import stored, unused
from stratum.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject (score under 0.5).

    Null texts score as empty ones; repeated rows share their score.
    """
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality_scores(docs, model).where("quality_score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group that shares 80 % of its five-word n-grams.

    Rows that repeat an id and its text count once; rows without an id stay.
    """
    groups = stored(similar_documents(docs, width=5, percent=80), "groups")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if not repeated.isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    copies = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item.

    Null texts hold nothing and stay; repeated rows stay or go together.
    """
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    dirty = stored(found.where("n_hit > 0").select("node").distinct(), "contaminated")
    name = unused(docs, "node")
    marked = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    return marked.join(dirty.withColumnRenamed("node", name), name, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts by a mask; all rows stay, null texts as they are."""
    secrets = unused(docs, "secrets")
    found = find_secrets(docs, to=secrets)
    text = redacted(F.col("text"), F.col(secrets))
    masked = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, cut and packed into sequences of at most 2048.

    A null text packs as an empty one; repeated rows are each packed.
    """
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
