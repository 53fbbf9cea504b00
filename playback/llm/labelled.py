"""Bounded samples of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id", usable: Column | None = None) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled ids, drawn by hash of the id.

    Labels that are null and ids labelled twice with different values are left out. ``usable`` may narrow
    the labels further. The chosen ids are few by definition, so they are sent to the documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable) if usable is not None else known
    agreed = known.groupBy("doc_id").agg(F.min(label).alias("low"), F.max(label).alias("label")).where("low = label")
    chosen = agreed.select("doc_id", F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
