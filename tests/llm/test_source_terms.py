"""Divergence of sources against a plain count with Python's integers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from playback.llm import source_terms

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
SCHEMA = "lang string, source string, text string, count long, term int"


def plain_divergence(rows: list[tuple], min_documents: int = 3, top: int = 200) -> list[tuple]:
    """The same figures from dictionaries, one language after another."""
    share = lambda count, total, terms: 1 + 10**9 * (count + 1) // (total + terms)
    rows = [tuple(v or "" for v in row[:3]) for row in rows]
    out = []
    for lang in {row[0] for row in rows}:
        words = {s: Counter() for l, s, _ in rows if l == lang}
        documents = Counter()
        for _, source, text in (row for row in rows if row[0] == lang):
            found = TERM.findall(text.translate(LOWER))
            words[source].update(found)
            documents.update(set(found))
        kept = [t for t, n in documents.items() if n >= min_documents]
        total = {s: sum(words[s][t] for t in kept) for s in words}
        p = {s: {t: share(words[s][t], total[s], len(kept)) for t in kept} for s in words}
        q = {t: share(sum(w[t] for w in words.values()), sum(total.values()), len(kept)) for t in kept}
        for s in words:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in words if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if words[s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:limit]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    """Invented documents with terms of every length, several scripts, nulls, repeats and a source without words."""
    rng = random.Random(2)
    words = ["a", "Zeitung", "straßen", "eightlet", "ninelette", "sixteenletterssx", "seventeenletters", "日本語の文章です", "x" * 40, "x" * 41, "é", "e", "\u0080", "ÿz"]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "ß", None]), rng.choice([" ", "1", "_", "\n"]).join(rng.choices(words, k=rng.randint(0, 30))), None, 1)
        for _ in range(150)
    ]
    return [*rows, rows[0], rows[0], ("en", "no words", "123 _ 4", None, 1), ("en", "no text", None, None, 1), ("fr", "s1", "un deux", None, 1), ("fr", "s2", None, None, 1)]


def test_matches_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, source_terms.source_divergence(docs).collect())) == plain_divergence(rows)
    # Many small parts, and fewer terms than there are: the same sums and the first of the same ranks.
    monkeypatch.setattr(source_terms, "COMPARED_ROWS", 5)
    monkeypatch.setattr(source_terms, "COMPARED_CELLS", 8)
    assert sorted(map(tuple, source_terms.source_divergence(docs, top_terms=2).collect())) == plain_divergence(rows, top=2)


def test_empty_table(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_very_large_counts():
    rng = random.Random(3)
    for _ in range(200):
        total, terms = rng.randrange(10**14), rng.randrange(1, 10**9)
        count = rng.randrange(total + 1)
        assert source_terms.shares(np.array([count]), np.array([total]), terms)[0] == 1 + 10**9 * (count + 1) // (total + terms)


def test_radix_order_is_stable():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 500), dtype=np.uint64) >> np.uint64(50)
    assert source_terms.radix_order(list(keys)).tolist() == np.lexsort(keys[::-1]).tolist()
