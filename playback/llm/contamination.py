"""Documents that hold benchmark items, found by greedy string tiling.

Texts are compared as lower-cased runs of letters and digits; in scripts without spaces every character is a word. A document and an item that share a seed
of ``SEED_WORDS`` words in a row are tiled: the longest common run of words is marked in both, then the longest
among what is still unmarked, and so on while runs of at least a seed remain. The share of the item's words that
are marked decides, so passages that were taken apart and put in another order count like whole ones.

Seeds are Karp-Rabin hashes of word windows. The benchmark's seeds go to the documents, in blocks of bounded
size, so that documents are never shuffled and a passage that very many of them hold costs nothing extra.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.llm.keys import KEY, id_and_text
from playback.llm.tables import table
from playback.llm.text_arrays import LOWER, Chunk, chunks, marked_runs, mixed, run_bounds, runs

SEED_WORDS = 5
MIN_COVERAGE = 0.8
#: Benchmark text sent to the documents at once.
BLOCK_BYTES = 16 << 20

_BETWEEN_WORDS = np.ones(256, dtype=bool)
_BETWEEN_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_PART, _BETWEEN, _ALONE = 0, 1, 2
#: Scripts without spaces: Thai and Lao, Tibetan, Burmese, Khmer, kana, Han.
_UNSPACED = [(0x0E00, 0x0F00), (0x0F00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x20000, 0x32000)]
_CHARACTERS = np.zeros(0x110000, dtype=np.uint8)
for _low, _high in _UNSPACED:
    _CHARACTERS[_low:_high] = _ALONE
_CHARACTERS[[c for c in range(128, 0x10000) if unicodedata.category(chr(c))[0] in "PZ"]] = _BETWEEN
_FILTER_BITS = 20


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the text it is in."""
    inside, bounds = ~_BETWEEN_WORDS[chunk.data], chunk.bounds
    lead = np.flatnonzero(chunk.data >= 0xC0)
    if len(lead):
        first = chunk.data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for i in range(1, 4):
            following = chunk.data[np.minimum(lead + i, len(chunk.data) - 1)] & 0x3F
            code = np.where(size > i, code << 6 | following, code)
        kind = _CHARACTERS[np.minimum(code, len(_CHARACTERS) - 1)]
        stop = np.minimum(lead + size, len(chunk.data))
        for i in range(4):
            at = lead[(kind == _BETWEEN) & (size > i)] + i
            inside[at[at < len(inside)]] = False
        bounds = np.concatenate([bounds, lead[kind == _ALONE], stop[kind == _ALONE]])
    start, end = marked_runs(inside, bounds)
    return chunk.substring_hashes(LOWER[chunk.data]).of(start, end), chunk.row_of(start)


def seed_hashes(words: np.ndarray, row: np.ndarray, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words inside one text, and their first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    window = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        window = window * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    whole = np.flatnonzero(row[:n] == row[size - 1 :])
    return mixed(window[whole]), whole


class Seeds:
    """The seeds of some benchmark items, sorted, with their item and place in it; items shorter than a seed as a whole."""

    def __init__(self, texts: pa.Array):
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self.sizes = np.zeros(len(texts), dtype=np.int64)
        short: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for chunk in chunks(texts):
            words, row = word_hashes(chunk)
            self.sizes[chunk.first : chunk.first + chunk.rows] = np.bincount(row, minlength=chunk.rows)
            seeds, first = seed_hashes(words, row)
            found.append((seeds, row[first] + chunk.first, first - np.searchsorted(row, row[first])))
            for size in range(1, SEED_WORDS):
                hashes, first = seed_hashes(words, row, size)
                whole = self.sizes[row[first] + chunk.first] == size
                if whole.any():
                    short.setdefault(size, []).append((hashes[whole], row[first][whole] + chunk.first))
        seeds, item, place = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.seeds & np.uint64((1 << _FILTER_BITS) - 1)] = True
        #: By number of words: sorted hashes of whole items, and the items.
        self.short = {}
        for size, parts in short.items():
            hashes, item = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.short[size] = hashes[order], item[order]

    def short_items(self, words: np.ndarray, row: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a text and an item of ``least_words`` or more, but fewer than a seed, that stands in it."""
        found = [np.zeros((0, 2), dtype=np.int64)]
        for size, (hashes, item) in self.short.items():
            if size >= least_words:
                windows, first = seed_hashes(words, row, size)
                low, high = (np.searchsorted(hashes, windows, side=s) for s in ("left", "right"))
                for step in range(int((high - low).max(initial=0))):
                    here = np.flatnonzero(low + step < high)
                    found.append(np.unique(np.stack((row[first[here]], item[low[here] + step]), axis=1), axis=0))
        return tuple(np.unique(np.concatenate(found), axis=0).T)

    def shared(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a given seed and an equal one here, as positions in both."""
        maybe = np.flatnonzero(self.filter[seeds & np.uint64((1 << _FILTER_BITS) - 1)])
        low, high = (np.searchsorted(self.seeds, seeds[maybe], side=s) for s in ("left", "right"))
        count = high - low
        each = np.repeat(np.arange(len(maybe)), count)
        return maybe[each], low[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)


def tile(matches: list[tuple[int, int, int]], least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of common runs ``(length, text_at, item_at)``: longest first, without overlap in either."""
    heap = [(-length, a, b) for length, a, b in matches]
    heapq.heapify(heap)
    used_text, used_item, tiles = set(), set(), []
    while heap:
        length, a, b = heapq.heappop(heap)
        length = -length
        free = [a + i not in used_text and b + i not in used_item for i in range(length)]
        if all(free):
            tiles.append((length, a, b))
            used_text.update(range(a, a + length))
            used_item.update(range(b, b + length))
            continue
        start = 0
        for i in range(length + 1):  # what is left of the run between marks goes back in line
            if i == length or not free[i]:
                if i - start >= least:
                    heapq.heappush(heap, (start - i, a + start, b + start))
                start = i + 1
    return tiles


def _common_runs(text_at: np.ndarray, item_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Maximal runs of shared words from the places of shared seeds."""
    order = np.lexsort((text_at, text_at - item_at))
    a, b = text_at[order], item_at[order]
    starts = runs(a - b, a - np.arange(len(a)))
    sizes = np.diff(np.append(starts, len(a))) + SEED_WORDS - 1
    return list(zip(sizes.tolist(), a[starts].tolist(), b[starts].tolist(), strict=True))


def find_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id", text_col: str = "text", least_words: int = 1) -> DataFrame:
    """``doc_id, item_id, coverage, n_tiles, item_words``: documents with at least ``min_coverage`` of a benchmark item's words.

    One row per document row and item. Items under ``SEED_WORDS`` words are found where they stand as a whole; ordinary
    texts repeat them by chance, so judge them by ``item_words`` or leave out those under ``least_words``. Null texts hold nothing, and
    items without a word are in no text. Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text")).where("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, item_id long, coverage double, n_tiles int, item_words long"

    def search(block: pa.Table) -> DataFrame:
        shared = spark.sparkContext.broadcast((block["item_id"].combine_chunks(), Seeds(block["text"])))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_ids, items = shared.value
            for batch in batches:
                doc, item, coverage, tiles = [], [], [], []
                for chunk in chunks(batch.column(1)):
                    words, row = word_hashes(chunk)
                    seeds, first = seed_hashes(words, row)
                    at, hit = items.shared(seeds)
                    at = first[at]
                    order = np.lexsort((items.item[hit], row[at]))
                    at, hit = at[order], hit[order]
                    starts = runs(row[at], items.item[hit])
                    for a, b in run_bounds(starts, len(at)):
                        found = tile(_common_runs(at[a:b], items.place[hit[a:b]]))
                        size = items.sizes[items.item[hit[a]]]
                        share = sum(t[0] for t in found) / size
                        if share >= min_coverage and size >= least_words:
                            doc.append(chunk.first + int(row[at[a]]))
                            item.append(int(items.item[hit[a]]))
                            coverage.append(float(share))
                            tiles.append(len(found))
                    short_row, short_item = items.short_items(words, row, least_words)
                    doc += (short_row + chunk.first).tolist()
                    item += short_item.tolist()
                    coverage += [1.0] * len(short_row)
                    tiles += [1] * len(short_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc, pa.int64())), item_ids.take(pa.array(item, pa.int64())), pa.array(coverage, pa.float64()), pa.array(tiles, pa.int32()), pa.array(items.sizes[np.array(item, dtype=np.int64)])],
                    ["doc_id", "item_id", "coverage", "n_tiles", "item_words"],
                )

        return picked.mapInArrow(run, schema)

    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (search(items.where(block_of == b).toArrow()) for b in range(blocks)))


def without_items(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, least_words: int = SEED_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark item of ``least_words`` or more; rows without an id stay.

    Shorter items don't count unless asked for, as clean documents hold them by chance.
    """
    keyed = docs.withColumn(KEY, id_and_text("doc_id", "text"))
    found = find_items(keyed, benchmark, min_coverage, KEY, least_words=least_words).select(F.col("doc_id").alias(KEY)).distinct()
    return keyed.join(found, KEY, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds four fifths of a benchmark item, in whatever order."""
    return find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
