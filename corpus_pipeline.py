"""From raw documents to packed training sequences, one stage after another.

Each stage works on what its predecessor kept: poor texts go, of near copies one stays, strings that an earlier
document has are cut out, documents with benchmark items go, and the rest is cut and packed. All stages but
the last return the columns of ``documents``. Every stage's result is written before the next one reads it, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playback.llm.contamination import without_items
from playback.llm.packing import document_pieces
from playback.llm.quality_classifier import good_documents
from playback.llm.repeats import without_repeats
from playback.llm.simhash import without_near_copies
from playback.llm.tables import table
from playback.plans.workspace import new_work_dir, remove_own_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return without_near_copies(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings that a document with a smaller id has."""
    return without_repeats(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_items(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return document_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables; the packed pieces of what they kept."""
    docs, written = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if written:
            remove_own_dir(spark, written)
        written = folder
    return docs
