"""Near copies of texts by SimHash fingerprints, compared with bit-sliced counters.

A text's fingerprint has bit i set when more than half of its word shingles' hashes have it. Two
texts are linked when their fingerprints differ in at most ``radius`` bits, and a group is a
connected component of such links.

How links are found, exactly and without comparing all pairs:

* Equal fingerprints are one node, so groups of exact copies cost nothing further.
* The 64 bits are cut into blocks, more than ``radius`` of them. Two fingerprints within the radius
  agree on all but ``radius`` blocks, so they meet under at least one combination of the others.
* Fingerprints that meet are compared bit-sliced: 64 of them stand side by side in one machine word
  per bit, a few words of counters take up the differences by carry-save additions, and words
  whose 64 counts all exceed the radius are dropped on the way.
* A combination shared by very many fingerprints is cut into tiles; each pair of tiles is one
  bounded piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.llm.groups import whole_groups
from playback.llm.keys import KEY, id_and_text
from playback.llm.tables import table
from playback.llm.text_arrays import runs
from playback.operators.graph import connected_components

HASH_SEED = 42
#: Most fingerprints of one key that are compared in one piece of work.
TILE_ROWS = 8192
#: Expected fingerprints per key above which longer keys are used.
KEY_ROWS = 64
_SLICE = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text (A-Z lower-cased, words parted by ASCII white space); 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 14):
        part = hashes[at : at + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` (long) for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, fp long")


def block_combinations(radius: int, rows: int) -> list[int]:
    """Bit masks such that any two values within ``radius`` agree under at least one of them.

    More blocks give longer keys and more of them; the fewest are used that leave about
    ``KEY_ROWS`` of ``rows`` evenly spread values per key.
    """
    for blocks in range(radius + 1, min(64, radius + 5) + 1):
        cuts = [64 * i // blocks for i in range(blocks + 1)]
        masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
        keys = [sum(c) for c in combinations(masks, blocks - radius)]
        if rows >> min(k.bit_count() for k in keys) <= KEY_ROWS:
            break
    return keys


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_pairs(group: np.ndarray, fp: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of the same group (``group`` is sorted) whose values differ in at most ``radius`` bits.

    Every pair comes once, in slices; this is the bit-sliced comparison the module describes.
    """
    starts = runs(group)
    sizes = np.diff(np.append(starts, len(group)))
    lane = np.arange(len(group)) - np.repeat(starts, sizes)
    words_of = -(-sizes // 64)
    first_word = np.cumsum(words_of) - words_of
    word = np.repeat(first_word, sizes) + lane // 64
    word_start = runs(word)
    shift = (lane % 64).astype(np.uint64)
    one = np.uint64(1)
    planes = [np.bitwise_or.reduceat(((fp >> np.uint64(b)) & one) << shift, word_start) for b in range(64)]
    lanes = np.bitwise_or.reduceat(one << shift, word_start)

    # A row meets the later lanes of its own word and all later words of its group.
    last_word = np.repeat(first_word + words_of, sizes)
    meets = np.where(np.repeat(sizes, sizes) > 1, last_word - word, 0)
    total = np.cumsum(meets)
    order = [16 * (i % 4) + i // 4 for i in range(64)]
    counter_bits = radius.bit_length()
    spare = (1 << counter_bits) - 1 - radius  # counters start here, so that they overflow beyond the radius
    row_from = 0
    while row_from < len(fp):
        row_to = int(np.searchsorted(total, (total[row_from - 1] if row_from else 0) + _SLICE, side="right"))
        row_to = max(row_to, row_from + 1)
        count = meets[row_from:row_to]
        row = np.repeat(np.arange(row_from, row_to), count)
        at = word[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        row_from = row_to
        open_lanes = np.where(at == word[row], lanes[at] & ~((one << shift[row]) | ((one << shift[row]) - one)), lanes[at])
        value = fp[row]
        counters = [np.full(len(row), ~np.uint64(0) if spare >> k & 1 else np.uint64(0)) for k in range(counter_bits)]
        for step, bit in enumerate(order):
            differs = planes[bit][at] ^ (np.uint64(0) - ((value >> np.uint64(bit)) & one))
            for k, counter in enumerate(counters):
                carried = counter & differs
                counters[k] = counter ^ differs
                differs = carried
            open_lanes &= ~differs
            if step % 4 == 3:
                alive = open_lanes != 0
                if not alive.all():
                    row, at, value, open_lanes = row[alive], at[alive], value[alive], open_lanes[alive]
                    counters = [c[alive] for c in counters]
            if not len(row):
                break
        for j in range(64 if len(row) else 0):
            hit = np.flatnonzero(open_lanes >> np.uint64(j) & one)
            if len(hit):
                yield row[hit], word_start[at[hit]] + j


def spanning_links(rows: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """A few of the pairs, less than one per row, that connect the same rows as all of them."""
    root = np.arange(rows)
    kept: list[tuple[int, int]] = []
    for a, b in pairs:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            continue
        _, pick = np.unique(ra[apart] * rows + rb[apart], return_index=True)
        for i, j in zip(ra[apart][pick].tolist(), rb[apart][pick].tolist(), strict=True):
            while root[i] != i:
                i = int(root[i])
            while root[j] != j:
                j = int(root[j])
            if i != j:
                root[max(i, j)] = min(i, j)
                kept.append((i, j))
        while not np.array_equal(flat := root[root], root):
            root = flat
    return kept


def fingerprint_links(values: DataFrame, radius: int, rows: int) -> DataFrame:
    """``a, b``: links between distinct fingerprints ``fp`` that connect all that are within ``radius``."""
    keys = block_combinations(radius, rows)
    keyed = values.select(
        "fp", F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(k))).alias("part")) for i, k in enumerate(keys)))).alias("key")
    ).select("fp", "key.mask", "key.part")
    crowded = keyed.groupBy("mask", "part").count().where(F.col("count") > TILE_ROWS)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    tiled = (
        keyed.join(crowded, ["mask", "part"], "left")
        .withColumn("tiles", tiles)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("fp", "mask", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    group = ["mask", "part", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, group):
            fp = part["fp"].to_numpy().view(np.uint64)
            ids = np.zeros(len(fp), dtype=np.int64)
            ids[runs(*(part[k].to_numpy() for k in group))] = 1
            links = spanning_links(len(fp), linked_pairs(np.cumsum(ids), fp, radius))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(fp[a].view(np.int64)), pa.array(fp[b].view(np.int64))], ["a", "b"])

    return tiled.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included. A null or
    blank text has fingerprint zero and is linked like any other. Repeated rows stay repeated;
    rows without an id get the id of their group's smallest row that has one. Other columns of
    ``docs`` are not read. The fingerprints are checkpointed, since each is read several times.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    values = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(values.select("fp"), radius, values.count())
    members = connected_components(links, "a", "b").select(F.col("node").alias("fp"), F.col("component_id").alias("root"))
    rooted = values.join(members, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Of rows with equal id and text one stays; different texts of one id are judged by themselves, and rows without an id all
    stay. The columns are those of ``docs``.
    """
    keyed = docs.withColumn(KEY, id_and_text(id_col, text_col))
    groups = near_copies(keyed, KEY, text_col, shingle_words, radius).checkpoint()
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if not repeated.isEmpty():
        keyed = keyed.where(F.col(KEY).isNotNull()).dropDuplicates([KEY]).unionByName(keyed.where(F.col(KEY).isNull()))
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(KEY)).distinct()
    return keyed.join(gone, KEY, "left_anti").select(docs.columns)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy group of every document: three-word shingles, at most three differing bits."""
    return near_copies(table(spark, tables_dir, "documents"))
