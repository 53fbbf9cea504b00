"""Text quality from supervised subword embeddings.

Every word and every character n-gram inside a word (counted in UTF-8 bytes) has a learned vector in
a hashed table; a word pair that says the same word twice has one vector, whatever the word. A document is
the mean of its vectors; a softmax layer over it gives the probability of each
label. Vectors and layer are learned together by stochastic gradient descent, one document at a
time, on a bounded sample of labelled documents. Scoring covers whole texts: with two labels, each vector's
part in the score is a single number, so a document's score is the mean of one table look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.llm.keys import KEY, id_and_text
from playback.llm.labelled import labelled_sample
from playback.llm.tables import table
from playback.llm.text_arrays import LOWER, SPACE, Chunk, chunks

BUCKETS = 1 << 16
NGRAM_BYTES = (3, 4, 5)
#: Most labelled documents that are learned from.
TRAIN_ROWS = 6000


def feature_buckets(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte position and table row of every feature: words, words said again, then n-grams of each length."""
    data = LOWER[chunk.data]
    start, end = chunk.split(SPACE)
    hashes = chunk.substring_hashes(data)
    mask = np.uint64(BUCKETS - 1)
    word, row = hashes.of(start, end), chunk.row_of(start)
    yield start, (word & mask).astype(np.int64)
    again = start[1:][(word[1:] == word[:-1]) & (row[1:] == row[:-1])]
    yield again, np.zeros(len(again), dtype=np.int64)
    left = np.zeros(len(data), dtype=np.int64)  # bytes from here to the end of the word; 0 outside
    size = end - start
    at = np.repeat(end, size)
    inside = np.flatnonzero(~SPACE[data])
    left[inside] = at - inside
    for n in NGRAM_BYTES:
        here = np.flatnonzero(left >= n)
        yield here, ((hashes.of(here, here + n) + np.uint64(n)) & mask).astype(np.int64)


def document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``label, buckets, weights`` for each text: its distinct features and their shares."""
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            found = list(feature_buckets(chunk))
            row = np.concatenate([chunk.row_of(at) for at, _ in found])
            key, count = np.unique(row * BUCKETS + np.concatenate([b for _, b in found]), return_counts=True)
            row, bucket = key // BUCKETS, key % BUCKETS
            bounds = np.searchsorted(row, np.arange(chunk.rows + 1))
            total = np.maximum(np.bincount(row, weights=count, minlength=chunk.rows), 1)
            offsets = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).slice(chunk.first, chunk.rows),
                    pa.ListArray.from_arrays(offsets, pa.array(bucket, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array((count / total[row]).astype(np.float32))),
                ],
                ["label", "buckets", "weights"],
            )


@dataclass
class SubwordModel:
    """Table of vectors (``BUCKETS`` x dimensions), layer (dimensions x 2) and its bias."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def feature_scores(self) -> np.ndarray:
        """What each feature adds to the log odds of label 1."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def fit(rows: pa.Table, dimensions: int = 16, epochs: int = 5, rate: float = 16.0, seed: int = 1) -> SubwordModel:
    """Learn from ``label, buckets, weights``.

    Without labels of both kinds only their share is learned; without any, every text counts as good.
    """
    labels = rows["label"].to_numpy().astype(np.int64) if rows.num_rows else np.zeros(0, dtype=np.int64)
    share = np.bincount(labels, minlength=2)[:2] + np.array([0.01, 1.0])
    rng = np.random.default_rng(seed)
    model = SubwordModel(rng.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions, np.zeros((dimensions, 2)), np.log(share / share.sum()))
    if len(set(labels.tolist())) < 2:
        return model
    lists = [rows[c].combine_chunks() for c in ("buckets", "weights")]
    buckets, weights = (a.flatten().to_numpy() for a in lists)
    bounds = np.concatenate(([0], np.cumsum(np.diff(lists[0].offsets.to_numpy()))))
    steps = epochs * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = rng.permutation(len(labels))
        row = order[step % len(labels)]
        at, share = buckets[bounds[row] : bounds[row + 1]], weights[bounds[row] : bounds[row + 1]]
        mean = share @ model.vectors[at]
        odds = mean @ model.layer + model.bias
        wrong = np.exp(odds - odds.max())
        wrong /= wrong.sum()
        wrong[labels[row]] -= 1
        pace = rate * (1 - step / steps)
        back = model.layer @ wrong
        model.layer -= 0.1 * pace * np.outer(mean, wrong)
        model.bias -= 0.01 * pace * wrong
        model.vectors[at] -= pace * np.outer(share, back)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None, max_rows: int = TRAIN_ROWS, id_col: str = "doc_id", text_col: str = "text") -> SubwordModel:
    """Fit on at most ``max_rows`` labelled documents; ``usable`` says which labels may be learned from."""
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sample = labelled_sample(picked, labels, label, max_rows, usable=usable)
    features = sample.select("text", "label").mapInArrow(document_features, "label int, buckets array<int>, weights array<float>")
    return fit(features.toArrow())


def score(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: probability of label 1 for every row's whole text; blank and null texts get the labels' share."""
    scores, prior = model.feature_scores(), float(model.bias[1] - model.bias[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.zeros(0)]
            for chunk in chunks(batch.column(1)):
                total, count = np.zeros(chunk.rows), np.zeros(chunk.rows)
                for at, bucket in feature_buckets(chunk):
                    bounds = np.searchsorted(at, chunk.bounds)
                    sums = np.concatenate(([0.0], np.cumsum(scores[bucket], dtype=np.float64)))
                    total += sums[bounds[1:]] - sums[bounds[:-1]]
                    count += np.diff(bounds)
                odds.append(total / np.maximum(count, 1) + prior)
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], ["doc_id", "score"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, score double")


def held_out() -> Column:
    """A quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from the labels of those that aren't held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = score(docs, train(docs, labels, usable=~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those whose text scores under ``threshold``; rows without an id stay."""
    keyed = docs.withColumn(KEY, id_and_text("doc_id", "text"))
    scored = score(keyed, train(docs, labels, usable=~held_out()), KEY)
    poor = scored.where(F.col("score") < threshold).select(F.col("doc_id").alias(KEY)).distinct()
    return keyed.join(poor, KEY, "left_anti").select(docs.columns)
