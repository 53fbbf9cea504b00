"""Document statistics, fixed rules on them, and boosted trees for what passes the rules.

The statistics are computed for whole texts, many at a time, from flat arrays. The trees are learned from the
statistics of a bounded sample of labelled documents; more symbols, repeated lines or repeated words can never
improve a document's verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.llm import boosted_trees
from playback.llm.labelled import labelled_sample
from playback.llm.tables import table
from playback.llm.text_arrays import SPACE, Chunk, chunks, mixed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits", "n_lines")
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Most labelled documents that the trees are learned from.
TRAIN_ROWS = 20_000
#: A document is kept if its chance of good quality is at least this.
KEEP_CHANCE = 0.5


def _bytes(*parts: bytes | range) -> np.ndarray:
    marked = np.zeros(256, dtype=bool)
    for part in parts:
        marked[list(part)] = True
    return marked


_SYMBOLS = _bytes(b"#*$%&|<>")
_UPPER, _DIGITS, _NEWLINE = _bytes(range(65, 91)), _bytes(range(48, 58)), _bytes(b"\n")
_MARKS = _bytes(b"!?.,;:'\"()[]{}-_/\\=+~^`@")
_CHARACTER = ~_bytes(range(0x80, 0xC0))  # bytes that begin a character


def _repeats(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur earlier in the same text, and which occur more than once in it."""
    order = np.lexsort((key, row))
    same = np.zeros(len(key) + 1, dtype=bool)
    same[1:-1] = (key[order[1:]] == key[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    earlier, several = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    earlier[order], several[order] = same[:-1], same[:-1] | same[1:]
    return earlier, several


def statistics(chunk: Chunk) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    data, hashes = chunk.data, chunk.substring_hashes()
    start, end = chunk.split(SPACE)
    row = chunk.row_of(start)
    word = hashes.of(start, end)

    repeated = np.zeros(len(word) + 1, dtype=np.int64)
    n = len(word) - WINDOW_WORDS + 1
    if n > 0:
        window = np.zeros(n, dtype=np.uint64)
        for i in range(WINDOW_WORDS):
            window = mixed(window + word[i : i + n])
        whole = np.flatnonzero(row[:n] == row[WINDOW_WORDS - 1 :])
        _, several = _repeats(row[whole], window[whole])
        at = whole[several]
        repeated += np.bincount(at, minlength=len(repeated)) - np.bincount(at + WINDOW_WORDS, minlength=len(repeated))
    covered = row[np.cumsum(repeated)[:-1] > 0]

    line, line_end = chunk.split(_NEWLINE)
    with_word = np.searchsorted(start, line_end) > np.searchsorted(start, line)
    line, line_end = line[with_word], line_end[with_word]
    line_row = chunk.row_of(line)
    earlier, _ = _repeats(line_row, hashes.of(line, line_end))

    count = lambda rows: np.bincount(rows, minlength=chunk.rows)
    return np.stack(
        [
            count(row),
            chunk.per_row(_CHARACTER[data] & ~SPACE[data]),
            chunk.per_row(_SYMBOLS[data]),
            count(line_row[earlier]),
            count(covered),
            *(chunk.per_row(kind[data]) for kind in (_UPPER, _MARKS, _DIGITS)),
            count(line_row),
        ],
        axis=1,
    )


#: Features of the trees and how the chance of good quality may move with them (0: either way).
FEATURES = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated words": -1, "capitals": 0, "marks": 0, "digits": 0, "words a line": 0}


def features(counts: np.ndarray) -> np.ndarray:
    """Shares and sizes that don't depend on a text's length, but for the number of words."""
    words, chars, symbols, dup_lines, repeats, upper, marks, digits, lines = counts.T.astype(np.float64)
    per = lambda a, b: a / np.maximum(b, 1)
    return np.stack(
        [np.log1p(words), per(chars, words), per(symbols, chars), per(dup_lines, lines), per(repeats, words), per(upper, chars), per(marks, chars), per(digits, chars), np.log1p(per(words, lines))],
        axis=1,
    )


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``COUNTS`` (long) for every row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([np.zeros((0, len(COUNTS)), dtype=np.int64), *(statistics(c) for c in chunks(batch.column(1)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in np.ascontiguousarray(counts.T))], ["doc_id", *COUNTS])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAIN_ROWS) -> boosted_trees.Trees:
    """Trees for the chance of ``label``, from the statistics of at most ``max_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, label, max_rows)
    counted = document_statistics(sample.select(F.struct("doc_id", "label").alias("doc_id"), "text")).select("doc_id.label", *COUNTS).toPandas()
    signs = np.array(list(FEATURES.values()))
    return boosted_trees.fit(features(counted[list(COUNTS)].to_numpy()), counted["label"].to_numpy(dtype=np.float64), signs)


def judge(counted: DataFrame, model: boosted_trees.Trees) -> DataFrame:
    """``counted`` with ``base_failed`` (too short or too repetitive), ``chance`` and ``kept``."""
    names = counted.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(names.index(c)).to_numpy() for c in COUNTS], axis=1)
            chance = 1 / (1 + np.exp(-model.log_odds(features(counts))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*names, "chance"])

    schema = counted.withColumn("chance", F.lit(0.0)).schema
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.mapInArrow(run, schema).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("chance") >= KEEP_CHANCE))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    docs = table(spark, tables_dir, "documents")
    judged = judge(document_statistics(docs), train(docs, table(spark, tables_dir, "labels")))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "chance")
