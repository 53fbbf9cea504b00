"""Texts of an Arrow batch as flat numpy arrays: bytes, words and hashes of any substring.

All functions work on the concatenated UTF-8 bytes of many texts at once, so that no Python
object is made per word. A substring's hash is a difference of prefix sums: with a random 64-bit
value ``v[b]`` per byte and an odd ``r``, the hash of bytes ``s..e`` is
``(sum(v[b_i] * r**i) for i in s..e) / r**s`` modulo ``2**64``, which does not depend on where the
substring stands. ``mixed`` then spreads it over all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is one chunk of its own.
CHUNK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``r**i`` and its inverse ``r**-i`` for ``i < n``, kept for the worker's next call."""
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for key, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    up, down = _powers["up"][:n], _powers["down"][:n]
    if len(_powers["up"]) > 8 * CHUNK_BYTES:  # made for one very long text: not kept
        _powers.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))
    return up, down


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that lets every input bit reach every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Chunk:
    """Some consecutive texts of a batch: rows ``first .. first + rows``.

    ``data`` holds their bytes one after another, ``bounds[i] .. bounds[i + 1]`` those of text i.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds, self.rows = first, data, bounds, len(bounds) - 1

    def substring_hashes(self, data: np.ndarray | None = None) -> SubstringHashes:
        return SubstringHashes(self.data if data is None else data)

    def split(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of bytes that are not in ``separator``; runs end with their text."""
        return marked_runs(~separator[self.data], self.bounds)

    def row_of(self, at: np.ndarray) -> np.ndarray:
        """The text (counted from 0 in this chunk) that holds each byte position."""
        return np.searchsorted(self.bounds, at, side="right") - 1

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum of one number per byte over each text."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class SubstringHashes:
    """Hashes of any substrings of ``data`` from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def of_length(self, n: int) -> np.ndarray:
        """Hashes of all substrings of ``n`` bytes, by start."""
        if len(self.sums) <= n:
            return np.zeros(0, dtype=np.uint64)
        return mixed((self.sums[n:] - self.sums[:-n]) * self.down[: len(self.sums) - n])


def chunks(texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts (null: empty) in chunks of about ``chunk_bytes``, whole texts only."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if not len(texts):
        return
    texts = texts.cast(pa.binary() if not pa.types.is_large_string(texts.type) else pa.large_binary())
    texts = texts.fill_null(b"").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def marked_runs(marked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked bytes; a run ends with its text at the latest."""
    edge = np.zeros(len(marked) + 1, dtype=bool)
    edge[bounds] = True
    start = marked & edge[:-1]
    start[1:] |= marked[1:] & ~marked[:-1]
    end = marked & edge[1:]
    end[:-1] |= marked[:-1] & ~marked[1:]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys begins in sorted arrays."""
    new = np.zeros(len(keys[0]), dtype=bool)
    if len(new):
        new[0] = True
        for key in keys:
            new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def run_bounds(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """First row and row behind the last of each run that ``runs`` found in ``size`` rows."""
    return zip(starts.tolist(), [*starts[1:].tolist(), size][: len(starts)], strict=True)
