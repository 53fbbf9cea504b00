"""The language of a text by its nearest centroid.

A text is the normalised TF-IDF vector of its words and of the three-byte strings in and around them, hashed to
``BUCKETS`` places. Every language has several centroids, found by clustering the vectors of a bounded sample of its
documents by cosine, so that prose, tables and shouted text of one language need not share a centre. The
centroid at the smallest cosine distance names the language; a text further from all of them than a given
distance, or without any letter, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playback.llm.tables import table
from playback.llm.text_arrays import LOWER, Chunk, chunks

UNKNOWN = "und"
BUCKETS = 1 << 13
#: Most documents that are learned from, of one language and in all.
LANGUAGE_ROWS = 500
TRAIN_ROWS = 4000
CENTROIDS = 4
#: Bytes of one text whose features are found at once.
PIECE_BYTES = 1 << 20

# Everything but letters and the bytes of characters beyond ASCII is a space, large ASCII letters are small.
_PLAIN = np.where(np.arange(256) >= 0x80, np.arange(256), 0x20).astype(np.uint8)
_PLAIN[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = LOWER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]]
_GAP = np.arange(256) == 0x20


def plain_letters(data: np.ndarray) -> np.ndarray:
    """The bytes with separators as spaces and letters in lower case, those of Latin-1 like É included."""
    out = _PLAIN[data]
    large = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[large] += 0x20
    return out


def _buckets(piece: Chunk) -> np.ndarray:
    """Row and bucket of every feature, as one number."""
    piece.data = plain_letters(piece.data)
    start, end = piece.split(_GAP)
    hashes = piece.substring_hashes()
    three = np.flatnonzero(~_GAP[piece.data[1:-1]]) if len(piece.data) > 2 else np.zeros(0, np.int64)
    row = piece.row_of(three)
    inside = three + 3 <= piece.bounds[row + 1]
    three, row = three[inside], row[inside]
    found = np.concatenate((hashes.of(start, end), hashes.of(three, three + 3) + np.uint64(1)))
    return np.concatenate((piece.row_of(start), row)) * BUCKETS + (found & np.uint64(BUCKETS - 1)).astype(np.int64)


def feature_counts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and count of the features of each text; very long texts are read piece by piece."""
    if chunk.rows > 1 or len(chunk.data) <= PIECE_BYTES:
        key, count = np.unique(_buckets(chunk), return_counts=True)
        return key // BUCKETS, key % BUCKETS, count
    total = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(chunk.data), PIECE_BYTES):
        piece = chunk.data[at : at + PIECE_BYTES]
        total += np.bincount(_buckets(Chunk(0, piece, np.array([0, len(piece)]))), minlength=BUCKETS)
    bucket = np.flatnonzero(total)
    return np.zeros(len(bucket), dtype=np.int64), bucket, total[bucket]


def document_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, buckets, counts`` of each ``text, lang``."""
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            row, bucket, count = feature_counts(chunk)
            offsets = pa.array(np.searchsorted(row, np.arange(chunk.rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (bucket, count)]
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(chunk.first, chunk.rows), *lists], ["lang", "buckets", "counts"])


@dataclass
class Centroids:
    """Inverse document frequency of each bucket, and the language and unit vector of each centroid."""

    idf: np.ndarray
    languages: list[str]
    vectors: np.ndarray


def clusters(rows: np.ndarray, most: int, rounds: int = 10) -> np.ndarray:
    """Up to ``most`` unit vectors, each the direction of the unit ``rows`` that are nearest to it."""
    centres = rows[:1]
    while len(centres) < min(most, len(rows)):  # begin far apart
        centres = np.vstack((centres, rows[np.argmin((rows @ centres.T).max(axis=1))]))
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def fit(rows: pa.Table, centroids: int = CENTROIDS) -> Centroids:
    """Cluster the documents of each language in ``lang, buckets, counts``; the language with most documents comes first."""
    counts = np.zeros((rows.num_rows, BUCKETS), dtype=np.float32)
    for i in range(rows.num_rows):
        counts[i, rows["buckets"][i].values.to_numpy()] = rows["counts"][i].values.to_numpy()
    idf = (1 + np.log((1 + rows.num_rows) / (1 + np.count_nonzero(counts, axis=0)))).astype(np.float32)
    counts *= idf
    norm = np.linalg.norm(counts, axis=1)
    counts, lang = counts[norm > 0] / norm[norm > 0, None], np.array(rows["lang"].to_pylist(), dtype=object)[norm > 0]
    names = sorted(set(lang.tolist()), key=lambda name: (-(lang == name).sum(), name))
    found = [clusters(counts[lang == name], centroids) for name in names]
    return Centroids(idf, [n for n, c in zip(names, found, strict=True) for _ in c], np.vstack([np.zeros((0, BUCKETS), np.float32), *found]))


def train(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", centroids: int = CENTROIDS) -> Centroids:
    """Learn from at most ``LANGUAGE_ROWS`` documents of each language and ``TRAIN_ROWS`` in all, drawn by hash of the id.

    Where there are more languages than that allows, each first gets as many as all others. ``usable`` says which
    rows may be learned from; those without a text or a language never are.
    """
    named = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    named = named.where(usable) if usable is not None else named
    # Ids first: the texts of documents that aren't drawn are not moved. Of a large language, only about twice the ids
    # needed are put in order.
    hashed = F.xxhash64(id_col)
    sizes = named.groupBy(F.col(lang_col).alias("of_lang")).agg(F.count(F.lit(1)).alias("rows"))
    few = named.select(id_col, lang_col).join(sizes, F.col(lang_col) == F.col("of_lang"))
    few = few.where(F.pmod(hashed, F.lit(1 << 40)) / (1 << 40) * F.col("rows") <= 2 * LANGUAGE_ROWS).select(id_col, lang_col)
    drawn = F.row_number().over(Window.partitionBy(lang_col).orderBy(hashed, id_col))
    ids = few.withColumn("drawn", drawn).where(F.col("drawn") <= LANGUAGE_ROWS)
    ids = ids.orderBy("drawn", lang_col).limit(TRAIN_ROWS).select(F.col(id_col).alias("drawn_id"), F.col(lang_col).alias("drawn_lang")).distinct()
    same = (F.col(id_col) == F.col("drawn_id")) & (F.col(lang_col) == F.col("drawn_lang"))
    sample = named.join(F.broadcast(ids), same, "left_semi").select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    # Rows with the same id could exceed the bound once more.
    vectors = sample.limit(2 * TRAIN_ROWS).mapInArrow(document_vectors, "lang string, buckets array<int>, counts array<int>")
    return fit(vectors.toArrow(), centroids)


def predict(docs: DataFrame, model: Centroids, max_distance: float = 1.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the language of the nearest centroid and its cosine, for every row's whole text.

    The language is ``und`` and the score 0 for null texts, texts without a letter, and texts at a cosine distance above
    ``max_distance``; at 1 every text with a letter gets a language, the most frequent one if nothing in it
    is known. Without any learned language all texts are ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.idf, model.vectors))
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, vectors = shared.value
        for batch in batches:
            has_letter = batch.column(2).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                here = slice(chunk.first, chunk.first + chunk.rows)
                row, bucket, count = feature_counts(chunk)
                weight = count * idf[bucket]
                norm = np.sqrt(np.bincount(row, weights=weight**2, minlength=chunk.rows))
                cosine = np.zeros((len(vectors) + 1, chunk.rows))
                for k, vector in enumerate(vectors):
                    cosine[k] = np.bincount(row, weights=weight * vector[bucket], minlength=chunk.rows) / np.maximum(norm, 1e-9)
                nearest = cosine[:-1].argmax(axis=0) if len(vectors) else np.zeros(chunk.rows, dtype=np.int64)
                best = np.clip(cosine[nearest, np.arange(chunk.rows)], 0, 1)
                rejected = ~has_letter[here].astype(bool) | (1 - best > max_distance)
                nearest, best = np.where(rejected, len(vectors), nearest), np.where(rejected, 0.0, best)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.rows), pa.array(languages[nearest], pa.string()), pa.array(best)],
                    ["doc_id", "lang_pred", "score"],
                )

    letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), letter.alias("has_letter"))
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out() -> Column:
    """A fifth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = table(spark, tables_dir, "documents")
    return predict(docs, train(docs, ~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
