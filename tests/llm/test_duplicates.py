"""Near copies and repeated strings against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from playback.llm import repeats
from playback.llm.repeats import cut_repeats, without_repeats
from playback.llm.simhash import linked_pairs, near_copies, without_near_copies


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 3 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs, texts):
    fp = {i: slow_fingerprint(t) for i, t in texts}
    smallest = {i: i for i in fp}
    for _ in fp:  # spread the smallest id along links until nothing can change any more
        smallest = {i: min(smallest[j] for j in fp if (fp[i] ^ fp[j]).bit_count() <= 3) for i in fp}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_copies(docs).collect()}
    assert got == {i: (fp[i], smallest[i]) for i in fp}
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_sliced_comparison(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 6, dtype=np.uint64)[rng.integers(0, 6, 400)]
    for _ in range(5):
        values ^= np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64) * rng.integers(0, 2, 400, dtype=np.uint64)
    group = np.sort(rng.integers(0, 3, 400))
    got = [(int(a), int(b)) for x, y in linked_pairs(group, values, radius) for a, b in zip(x, y, strict=True)]
    near = {(i, j) for i in range(400) for j in range(i + 1, 400) if group[i] == group[j] and (int(values[i]) ^ int(values[j])).bit_count() <= radius}
    assert len(got) == len(near)
    assert set(got) == near


def slow_cut(texts, length: int) -> dict[int, tuple[bytes, int]]:
    data = {i: (t or "").encode() for i, t in texts}
    first: dict[bytes, int] = {}
    for i, t in data.items():
        for at in range(len(t) - length + 1):
            first[t[at : at + length]] = min(i, first.get(t[at : at + length], i))
    out = {}
    for i, t in data.items():
        gone = np.zeros(len(t), dtype=bool)
        for at in range(len(t) - length + 1):
            if first[t[at : at + length]] < i:
                gone[at : at + length] = True
        spans = int((gone & ~np.concatenate(([False], gone[:-1]))[: len(t)]).sum())
        out[i] = (bytes(b for b, g in zip(t, gone, strict=True) if not g), spans)
    return out


@pytest.mark.parametrize("block_bytes", [1, 3000, 1 << 21])
def test_repeated_strings_match_brute_force(docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in cut_repeats(docs).select("row.doc_id", "kept", "n_spans").collect()}
    assert got == slow_cut(texts, 50)


def test_cut_texts_stay_valid(docs, texts):
    cut = without_repeats(docs)
    assert cut.columns == docs.columns
    got = {r.doc_id: r.text for r in cut.collect()}
    assert got[8] is None and got[10] == "" and got[9] == "" and got[3] == dict(texts)[3]
    assert set(got[18]) <= {"🙂"}


def test_empty_table(no_docs):
    assert near_copies(no_docs).count() == without_near_copies(no_docs).count() == without_repeats(no_docs).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    long = "made up words that go on for more than fifty bytes in all"
    rows = spark.createDataFrame([(1, long), (1, long), (None, long), (None, "x"), (2, "y")], "doc_id long, text string")
    assert sorted(r.component_id or 0 for r in near_copies(rows).collect()) == [0, 1, 1, 1, 2]
    assert sorted((r.doc_id or 0, r.text) for r in without_repeats(rows).collect()) == [(0, ""), (0, "x"), (1, long), (1, long), (2, "y")]
    assert sorted(r.doc_id or 0 for r in without_near_copies(rows).collect()) == [0, 0, 1, 2]


def test_blocks_stay_small_however_ids_are_spread(spark, monkeypatch):
    """Dense ids beside a huge one, one id for many rows, and many rows without any."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    shared = "made up words that go on for more than fifty bytes in all"
    many = [(i, f"{i} " * 60) for i in range(100)] + [(2**62, "far away")]
    same = [(id_, f"{shared} {i} {id_}") for id_ in (500, None) for i in range(200)]
    docs = spark.createDataFrame(many + same, "doc_id long, text string")
    sizes = repeats._blocks(docs, "doc_id", "text")[0].groupBy("block").agg({"row.text": "count"}).collect()
    assert max(r[1] for r in sizes) < 120
    got = {(r.row.doc_id, r.row.text): bytes(r.kept).decode() for r in cut_repeats(docs).collect()}
    for id_, text in same:
        assert got[id_, text] == (text if id_ else "None")  # row i of id 500 has the rest
