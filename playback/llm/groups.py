"""Reading sorted Arrow batches group by group in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], min_rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of at least ``min_rows`` rows (but for the last) that never end inside a group.

    The rows must come sorted by ``keys``, as after ``sortWithinPartitions``. At most one
    group and a few batches are held at a time.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if rows >= min_rows:
            cut = _first_row_of_next_group(held[-1], batch, keys)
            if cut is not None:
                if cut:
                    held.append(batch.slice(0, cut))
                yield pa.Table.from_batches(held)
                held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _first_row_of_next_group(before: pa.RecordBatch, batch: pa.RecordBatch, keys: list[str]) -> int | None:
    """The first row of ``batch`` outside the group that ends ``before``; None if there is none."""
    last = [before.column(k)[before.num_rows - 1].as_py() for k in keys]
    same = lambda row: [batch.column(k)[row].as_py() for k in keys] == last
    if same(batch.num_rows - 1):
        return None
    low, high = 0, batch.num_rows - 1  # the rows are sorted: those of the group come first
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if same(middle) else (low, middle)
    return low
