"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, limit: int) -> DataFrame:
    """Texts and labels of at most ``limit`` training documents.

    Held-out rows and null labels are left out.  The sample is the rows with
    the smallest hash of their id, the same in every run; it is small enough to
    meet the documents by broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id", folds))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
