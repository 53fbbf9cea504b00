"""The trie of conversation beginnings against dictionaries of tuples."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from playback.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def plain_trie(rows: list[tuple], others: list[int] = ()) -> set[tuple]:
    """The same nodes, from every prefix of every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in (row[:4] for row in rows):
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns.pop(None, None)
    talks = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()} | {conv: () for conv in others}
    members, children = defaultdict(list), defaultdict(set)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
            if depth:
                children[talk[: depth - 1]].add(talk[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if talks[c] == node).encode()).hexdigest()
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], digest(n)) for n, m in members.items()
    }


def made_up_turns() -> list[tuple]:
    """Invented chat turns from few words, so that many conversations begin alike; with nulls, repeated rows and one long talk."""
    rng = random.Random(11)
    rows = [
        (conv, turn if turn % 5 else None, rng.choice(["user", "assistant", None]), rng.choice(["hi", "🙂 yes", "", None]), None, None)
        for conv in [*range(60), -3] for turn in range(rng.randint(1, 6))
    ]
    copies = [(conv, turn, "user", f"copy {turn}", None, None) for conv in range(100, 140) for turn in range(3)]
    return [*rows, *rows[:4], *copies, *[(200, turn, "user", "more", None, None) for turn in range(130)], (None, 1, "user", "nobody's", None, None)]


@pytest.mark.parametrize("at_once", [None, 4])
def test_matches_plain_prefixes(spark, monkeypatch, at_once):
    if at_once:  # blocks of a few rows, and a chain that is ranked by jumps over several levels
        for name in ("TURNS_AT_ONCE", "ROWS_AT_ONCE", "IDS_AT_ONCE", "SPACING"):
            monkeypatch.setattr(prefix_trie, name, at_once)
        monkeypatch.setattr(prefix_trie, "SHORT_CHAIN", 100)
    rows, others = made_up_turns(), [1000, 1001]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    conversations = spark.createDataFrame([(c,) for c in (*others, 5)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, conversations).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows, others)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(turns).collect() == []
    only = prefix_trie.prefix_trie(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]
