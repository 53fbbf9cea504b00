"""Removal of byte strings that an earlier document already has, by induced suffix sorting.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a document with a smaller id
is removed; the strings are judged on the input, not on what is left of it.

Sorting every suffix of a corpus is far too much work, and only the first ``LENGTH`` bytes of each
matter. So suffixes are sampled and the others' order is induced from them, as in suffix
sorting by induction:

1. *Sampling.* Of the ``SEED`` -byte seeds in a string of ``LENGTH`` bytes, the one with the smallest
   hash is its anchor. Equal strings have equal anchors, wherever they stand. Neighbouring strings
   mostly share their anchor; a *stretch* is a run of strings with one anchor.
2. *Whole stretches.* Blocks of documents send a short hash of each distinct stretch to the
   task of its anchor, which answers whether an earlier block has the same stretch, and otherwise
   whether the anchor also occurs in other stretches. Only the latter must be looked at closely.
3. *Induced sorting.* Those anchors' suffixes are sorted by Spark's external sort (sorted runs on
   disk, merged through a priority queue). From their order and common prefix lengths, those of
   the suffixes one byte to the left follow by one stable pass over the preceding byte and range minima;
   this is repeated down to the start of the stretch. Neighbours with ``LENGTH`` bytes in common are
   equal strings, and all but those of the smallest document id are removed.

Copies of a stretch are settled in step 2 with one entry per block of documents, so a passage that
a large part of all documents share stays cheap. One task holds the distinct stretches around one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.llm.groups import whole_groups
from playback.llm.tables import table
from playback.llm.text_arrays import Chunk, SubstringHashes, chunks, marked_runs, mixed, run_bounds, runs

LENGTH = 50
SEED = 16
#: Text bytes of one block of documents (a longer document is a block of its own).
BLOCK_BYTES = 2 << 20
#: Distinct stretches that one task of step 2 should get.
BUCKET_ENTRIES = 500_000
_NO_ID = np.iinfo(np.int64).max
_SLICE = 1 << 16
_EARLIER, _ELSEWHERE = 1, 2
_FAR = -1000


def anchor_offsets(hashes: SubstringHashes, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, by start, how far in its anchor stands (the leftmost if tied)."""
    sums, down = hashes.sums, hashes.down
    strings, seeds = len(sums) - length, length - SEED + 1
    found = np.zeros(max(strings, 0), dtype=np.int16)
    low = np.uint64((1 << 17) - 1)
    for a in range(0, strings, _SLICE):
        b = min(a + _SLICE, strings)
        n = b - a + seeds - 1
        h = mixed((sums[a + SEED : a + SEED + n] - sums[a : a + n]) * down[a : a + n])
        h = (h & ~low) | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= seeds:
            h = np.minimum(h[:-width], h[width:])
            width *= 2
        if seeds > width:
            h = np.minimum(h[: width - seeds], h[seeds - width :])
        found[a:b] = (h & low).astype(np.int64) - np.arange(b - a)
    return found


class Block:
    """The stretches of one block of documents, sorted by anchor and stretch, then document id."""

    def __init__(self, texts: pa.Array, ids: np.ndarray, length: int):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        (self.text,) = chunks(texts.take(pa.array(order)), 1 << 62)
        data, bounds = self.text.data, self.text.bounds
        hashes = SubstringHashes(data)
        self.doc_keys = document_keys(self.text, hashes, self.ids)
        offset = anchor_offsets(hashes, length)
        ends = np.zeros(len(data) + 1, dtype=np.int32)  # above 0 where a string would leave its document
        np.add.at(ends, np.maximum(bounds[1:] - length + 1, bounds[:-1]), 1)
        np.add.at(ends, bounds[1:], -1)
        inside = np.cumsum(ends)[: len(offset)] == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (offset[1:] != offset[:-1] - 1)
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | begins[1:]
        low, high = np.flatnonzero(begins), np.flatnonzero(stops)
        anchor = low + offset[low]
        key = hashes.of(anchor, anchor + SEED) >> np.uint64(16)
        stretch = hashes.of(low, high + length) >> np.uint64(16)
        order = np.lexsort((stretch, key))  # stable: by document id within equal stretches
        self.low, self.end, self.anchor = low[order], high[order] + length, anchor[order]
        self.key, self.stretch = key[order], stretch[order]
        self.doc = self.text.row_of(self.low)
        self.entry_start = runs(self.key, self.stretch)
        self.entry_of = np.repeat(np.arange(len(self.entry_start)), np.diff(np.append(self.entry_start, len(self.low))))
        first_id = self.ids[self.doc[self.entry_start]]
        self.later = self.ids[self.doc] > first_id[self.entry_of]

    def entries(self, buckets: int) -> Iterator[tuple[int, bytes]]:
        """Per bucket of anchors, twelve bytes for each distinct stretch: anchor and stretch hash."""
        key, stretch = self.key[self.entry_start], self.stretch[self.entry_start]
        packed = np.stack([key, stretch], axis=1).astype("<u8").view(np.uint8).reshape(-1, 2, 8)[:, :, :6]
        bucket = (key * np.uint64(buckets)) >> np.uint64(48)
        for a, b in run_bounds(runs(bucket), len(key)):
            yield int(bucket[a]), packed[a:b].tobytes()


def document_keys(text: Chunk, hashes: SubstringHashes, ids: np.ndarray) -> np.ndarray:
    """Tells rows apart by id and text, so that repeated ids get their own cuts."""
    return mixed(hashes.of(text.bounds[:-1], text.bounds[1:]) + ids.astype(np.uint64) * np.uint64(3)).view(np.int64)


def answers(entries: list[bytes], ranges: np.ndarray) -> list[bytes]:
    """One byte for each entry of each block: what the other blocks know of its stretch.

    Blocks of the same range of ids all hold one and the same id, so none of them is earlier than another.
    """
    sizes = np.array([len(e) // 12 for e in entries])
    packed = np.frombuffer(b"".join(entries), dtype=np.uint8).reshape(-1, 2, 6)
    wide = np.zeros((len(packed), 2, 8), dtype=np.uint8)
    wide[:, :, :6] = packed
    key, stretch = wide.view("<u8").reshape(-1, 2).T
    ranges = ranges.astype(np.int32)
    order = np.lexsort((np.repeat(ranges, sizes), stretch, key))
    key, stretch = key[order], stretch[order]
    first, anchors = np.zeros(len(key), dtype=bool), runs(key)
    starts = runs(key, stretch)
    first[starts] = True
    later = ~first
    if len(np.unique(ranges)) < len(ranges):  # some range has several blocks
        of_entry = np.repeat(ranges, sizes)[order]
        later = of_entry > np.repeat(of_entry[starts], np.diff(np.append(starts, len(key))))
    several = np.repeat(np.add.reduceat(first, anchors, dtype=np.int64) > 1, np.diff(np.append(anchors, len(key))))
    code = np.zeros(len(key), dtype=np.uint8)
    code[order] = np.where(later, _EARLIER, np.where(several, _ELSEWHERE, 0))
    return [part.tobytes() for part in np.split(code, np.cumsum(sizes)[:-1])]


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray, back: bool = False) -> pa.Array:
    """The bytes of each ``start .. end``, read backwards on request, as a binary array."""
    size = end - start
    offsets = np.concatenate(([0], np.cumsum(size)))
    step = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size)
    at = np.repeat(end - 1, size) - step if back else np.repeat(start, size) + step
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _int_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """32-bit numbers ``bounds[i] .. bounds[i + 1]`` of ``values`` as one binary value each."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(values.astype("<i4"))])


def _read_ints(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of ``_int_lists`` and how many each value holds."""
    lists = pa.concat_arrays([c.cast(pa.large_binary()) for c in lists.chunks]) if isinstance(lists, pa.ChunkedArray) else lists.cast(pa.large_binary())
    if not len(lists):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    _, offsets, data = lists.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[lists.offset : lists.offset + len(lists) + 1]
    values = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.frombuffer(values.tobytes(), dtype="<i4").astype(np.int64), np.diff(bounds) // 4


_CLOSE = "part long, block int, doc long, rank long, suffix binary, before binary, at binary"
_CUTS = "block int, doc long, at binary"


def close_look(block: Block, codes: np.ndarray) -> Iterator[tuple]:
    """Cuts that are settled (no suffix), and the stretches whose suffixes must be sorted."""
    text, width = block.text, len(codes)
    gone = block.later | (codes[block.entry_of] == _EARLIER) if width else np.zeros(0, dtype=bool)
    start, end = covered(len(text.data), block.low[gone], block.end[gone], text.bounds)
    doc = text.row_of(start)
    pairs = np.stack([start, end], axis=1) - text.bounds[doc][:, None]
    docs = runs(doc)
    yield doc[docs], None, None, None, _int_lists(pairs.ravel(), 2 * np.append(docs, len(doc)))
    open_rows = np.flatnonzero(~gone & (codes[block.entry_of] == _ELSEWHERE)) if width else np.zeros(0, dtype=np.int64)
    first = runs(block.entry_of[open_rows])
    row = open_rows[first]
    spots = block.anchor[open_rows] - text.bounds[block.doc[open_rows]]
    yield (
        block.doc[row],
        block.key[row].astype(np.int64) + (1 << 50),
        _slices(text.data, block.anchor[row], block.end[row]),
        _slices(text.data, block.low[row], block.anchor[row], back=True),
        _int_lists(spots, np.append(first, len(open_rows))),
    )


def covered(size: int, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of byte ranges, cut at the documents' bounds."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return marked_runs(np.cumsum(change)[:size] > 0, bounds)


def _matrix(values: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as rows of bytes (zeros behind the end) and their lengths."""
    values = pa.concat_arrays([c.cast(pa.large_binary()) for c in values.chunks])
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    size = np.diff(bounds)
    out = np.zeros((len(size), width), dtype=np.uint8)
    if data is not None and data.size:
        inside = np.arange(width) < size[:, None]
        out[inside] = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return out, size


def induced_repeats(part: np.ndarray, rank: np.ndarray, suffix: np.ndarray, suffix_size: np.ndarray, before: np.ndarray, before_size: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``row, back``: strings that start ``back`` bytes before the row's anchor and also in a smaller document.

    Rows are sorted by anchor (``part``) and ``suffix``, the bytes from the anchor on; ``before`` has the bytes
    before the anchor, nearest first.
    """
    rows = len(part)
    common = np.full(rows + 1, _FAR, dtype=np.int32)  # with the row before; far below 0 between anchors
    differs = suffix[1:] != suffix[:-1]
    same = np.where(differs.any(axis=1), differs.argmax(axis=1), suffix.shape[1])
    same = np.minimum(same, np.minimum(suffix_size[1:], suffix_size[:-1]))
    common[1:rows] = np.where(part[1:] == part[:-1], same, _FAR)
    order = np.arange(rows)
    found_rows, found_back = [], []
    for back in range(before.shape[1] + 1):
        if back:
            # Induce the order one byte further left: stable by that byte, then range minima of common prefixes.
            keep = np.flatnonzero(before_size[order] >= back)
            byte = before[order[keep], back - 1]
            sort = np.argsort(byte, kind="stable")
            keep, byte = keep[sort], byte[sort]
            if len(keep) < 2:
                break
            pairs = np.stack([keep[:-1] + 1, keep[1:] + 1], axis=1).ravel()
            fresh = np.full(len(keep) + 1, _FAR, dtype=np.int32)
            fresh[1:-1] = np.where(byte[1:] == byte[:-1], np.minimum.reduceat(common, pairs)[::2] + 1, _FAR)
            order, common = order[keep], fresh
        begins = np.flatnonzero(common[:-1] < length)
        size = np.diff(np.append(begins, len(order)))
        if (size > 1).any():
            ranks = rank[order]
            later = ranks > np.repeat(np.minimum.reduceat(ranks, begins), size)
            found_rows.append(order[later])
            found_back.append(np.full(int(later.sum()), back))
    if not found_rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(found_rows), np.concatenate(found_back)


def sorted_suffix_cuts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cuts from batches sorted by anchor and suffix; rows without a suffix are cuts already."""
    for group in whole_groups(batches, ["part"]):
        settled = pc.is_null(group["suffix"])
        done = group.filter(settled).select(["block", "doc", "at"])
        yield from done.to_batches()
        group = group.filter(pc.invert(settled))
        if not group.num_rows:
            continue
        suffix, suffix_size = _matrix(group["suffix"], length)
        before, before_size = _matrix(group["before"], length - SEED)
        row, back = induced_repeats(group["part"].to_numpy(), group["rank"].to_numpy(), suffix, suffix_size, before, before_size, length)
        if not len(row):
            continue
        order = np.lexsort((-back, row))
        row, back = row[order], back[order]
        begins = np.ones(len(row), dtype=bool)
        begins[1:] = (row[1:] != row[:-1]) | (back[1:] != back[:-1] - 1)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(row)) - 1
        spots, count = _read_ints(group["at"])
        spot_from = np.cumsum(count) - count
        times = count[row[first]]
        each = np.repeat(np.arange(len(first)), times)
        spot = spots[spot_from[row[first]][each] + np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)]
        pairs = np.stack([spot - back[first][each], spot - back[last][each] + length], axis=1)
        yield pa.RecordBatch.from_arrays(
            [group["block"].take(row[first]).combine_chunks(), group["doc"].take(row[first]).combine_chunks(), _int_lists(pairs.ravel(), 2 * np.append(0, np.cumsum(times)))],
            ["block", "doc", "at"],
        )


def _id_ranges(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Ranges of about ``block_bytes`` from sorted ids; an id with more than that is a range of several blocks."""
    found, room = [], 0
    for batch in batches:
        for id_, size, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            split = rows > 1 and size > block_bytes
            if split or size > room:
                found.append([id_, min(rows, -(-size // block_bytes)) if split else 1, 0])
                room = 0 if split else block_bytes
            found[-1][2] += size
            room = max(0, room - size)
    yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["low", "blocks", "bytes"])


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, np.ndarray, int]:
    """``block`` and ``row`` (all columns) of each document, the first block of each range of ids, the bytes of all texts.

    Ranges rise with the ids that occur, however these are spread. Only rows with the same id, or without one, are dealt over
    several blocks, by their text.
    """
    block_bytes = BLOCK_BYTES
    id_ = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1  # an empty text takes room as well
    by_id = docs.groupBy(id_.alias("id")).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("id")
    ranges = by_id.mapInArrow(lambda batches: _id_ranges(batches, block_bytes), "low long, blocks long, bytes long").toArrow().sort_by("low")  # one row per block at most
    count = ranges["blocks"].to_numpy()
    first = np.cumsum(count) - count
    numbers = docs.sparkSession.createDataFrame(
        pa.table({"range": pa.array(range(len(first)), pa.int32()), "first": pa.array(first, pa.int32()), "blocks": pa.array(count, pa.int32())})
    )
    lows = F.split(F.lit(",".join(map(str, ranges["low"].to_pylist())) or "0"), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << n) for n in reversed(range(max(1, len(first).bit_length())))))
    range_of = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(F.get(lows, at + step) <= id_, at + step).otherwise(at))  # binary search
    rows = docs.select(range_of.alias("range"), F.xxhash64(text_col).alias("hash"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    block = (F.col("first") + F.pmod("hash", "blocks")).cast("int")
    return rows.join(F.broadcast(numbers), "range").select(block.alias("block"), "row"), first, sum(ranges["bytes"].to_pylist())


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``kept`` (binary), ``n_bytes``, ``n_removed``, ``n_spans``.

    ``kept`` holds the text's remaining UTF-8 bytes, ``n_spans`` counts the maximal removed runs. A null text counts
    as empty. Rows with the same id never remove anything from each other; rows without an id count as
    later than all others. Texts under ``length`` bytes stay whole. ``id_col`` is an integer column.
    """
    if not SEED < length < 256:
        raise ValueError(f"length must lie between {SEED + 1} and 255")
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    blocks, first_blocks, total = _blocks(docs, id_col, text_col)
    buckets = max(1, total // (16 * BUCKET_ENTRIES))

    def read(group: pa.Table) -> tuple[pa.Array, np.ndarray]:
        row = group["row"].combine_chunks()
        row = row.chunk(0) if isinstance(row, pa.ChunkedArray) else row
        ids = row.field(id_at).cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        return row.field(text_at), ids

    def describe(key: tuple, group: pa.Table) -> pa.Table:
        found = list(Block(*read(group), length).entries(buckets))
        return pa.table({"bucket": pa.array([b for b, _ in found], pa.int32()), "block": pa.array([key[0].as_py()] * len(found), pa.int32()), "entries": pa.array([e for _, e in found], pa.binary())})

    def answer(group: pa.Table) -> pa.Table:
        codes = answers(group["entries"].to_pylist(), np.searchsorted(first_blocks, group["block"].to_numpy(), side="right"))
        return pa.table({"bucket": group["bucket"], "block": group["block"], "codes": pa.array(codes, pa.binary())})

    def settle(key: tuple, group: pa.Table, told: pa.Table) -> pa.Table:
        names = _CLOSE.replace(",", "").split()[::2]
        schema = pa.schema([(n, t) for n, t in zip(names, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()], strict=True)])
        if not group.num_rows:
            return schema.empty_table()
        block = Block(*read(group), length)
        told = told.sort_by("bucket")
        codes = np.frombuffer(b"".join(told["codes"].to_pylist()), dtype=np.uint8)
        parts = []
        for doc, part, suffix, before, at in close_look(block, codes):
            n = len(doc)
            number = key[0].as_py()
            parts.append(
                pa.Table.from_arrays(
                    [
                        pa.array(np.full(n, number) if part is None else part, pa.int64()),
                        pa.array(np.full(n, number), pa.int32()),
                        pa.array(block.doc_keys[doc]),
                        pa.array(block.ids[doc]),
                        pa.nulls(n, pa.binary()) if suffix is None else suffix,
                        pa.nulls(n, pa.binary()) if before is None else before,
                        at,
                    ],
                    schema=schema,
                )
            )
        return pa.concat_tables(parts)

    def finish(group: pa.Table, cuts: pa.Table) -> pa.Table:
        if not group.num_rows:
            return pa.table({"row": group["row"], "kept": pa.array([], pa.binary()), **{n: pa.array([], pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")}})
        texts, ids = read(group)
        (text,) = chunks(texts, 1 << 62)
        keys = document_keys(text, SubstringHashes(text.data), ids)
        order = np.argsort(keys)
        pairs, count = _read_ints(cuts["at"])
        pairs, count = pairs.reshape(-1, 2), count // 2
        doc = np.repeat(cuts["doc"].to_numpy(), count)
        from_, to = (np.searchsorted(keys, doc, side=s, sorter=order) for s in ("left", "right"))
        times = to - from_
        each = np.repeat(np.arange(len(doc)), times)
        doc = order[from_[each] + np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times)]
        at = pairs[each] + text.bounds[doc][:, None]
        start, end = covered(len(text.data), at[:, 0], at[:, 1], text.bounds)
        gone = np.zeros(len(text.data) + 1, dtype=np.int8)
        gone[start] += 1
        gone[end] -= 1
        left = np.cumsum(gone, dtype=np.int8)[:-1] == 0
        kept = text.per_row(left)
        spans = np.bincount(text.row_of(start), minlength=text.rows)
        binary = pa.Array.from_buffers(pa.large_binary(), text.rows, [None, pa.py_buffer(np.concatenate(([0], np.cumsum(kept)))), pa.py_buffer(text.data[left])])
        size = np.diff(text.bounds)
        return pa.table({"row": group["row"], "kept": binary.cast(pa.binary()), "n_bytes": size, "n_removed": size - kept, "n_spans": spans})

    entries = blocks.groupBy("block").applyInArrow(describe, "bucket int, block int, entries binary")
    told = entries.groupBy("bucket").applyInArrow(answer, "bucket int, block int, codes binary")
    close = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(settle, _CLOSE)
    cuts = close.repartition("part").sortWithinPartitions("part", "suffix").mapInArrow(lambda batches: sorted_suffix_cuts(batches, length), _CUTS)
    row_type = blocks.schema["row"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(cuts.groupBy("block")).applyInArrow(finish, f"row {row_type}, kept binary, n_bytes long, n_removed long, n_spans long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated strings cut out of its texts; a character cut in part goes whole."""
    whole = F.try_validate_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") == 0, F.col("row")[text_col]).otherwise(F.coalesce(whole, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")))
    return cut_repeats(docs, id_col, text_col, length).select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    cut = cut_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
