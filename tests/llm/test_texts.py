"""Chat formatting, licences and benchmark items on small made-up rows."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from playback.llm.chat import format_conversations, read_loss_text, read_turns
from playback.llm.contamination import find_items, tile, without_items
from playback.llm.licenses import NOTICES, TERM, file_licenses, idf


def test_conversations_read_back(spark):
    # Made-up turns, among them control strings in texts and roles.
    rows = [
        (1, 2, "assistant", "<|end|> <\\|next|>"), (1, 1, "user", "hi"), (1, 3, "assistant", "<"), (1, 4, "assistant", None), (1, 5, "user", "|end|>"),
        (2, 1, None, "🙂 <\\\\|x"), (None, None, "assistant", "a"), (3, 1, "us<|er", ""), (3, 1, "us<|er", ""), (4, 0, "assistant", "</s>[INST]"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in got.collect():
        own = sorted((t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [t[1:] for t in own]
        assert r.loss == "".join(text for _, role, text in own if role == "assistant")
    assert got.where("conv_id = 1").first().formatted.count("<|start|>") == 3  # neighbouring turns of one role are one block
    assert format_conversations(turns.limit(0)).count() == 0


def test_licences_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Some words.\nReleased under the MIT License."), ("a/b/x.txt", "nothing"), ("a/b/c/y.txt", None), ("a/b/c/z.txt", "# Licensed under CC BY-NC 4.0."),
        ("a/b/c/LICENSE.md", "This work is licensed under the GNU General Public License, version 3."), ("q.txt", "the license of the version"), (None, ""), ("a/b/x.txt", "nothing"),
    ]
    df = spark.createDataFrame([(*f, "extra") for f in files], "path string, text string, directory string")
    got = sorted((r.path or "", r.license, r.license_from) for r in file_licenses(df).collect())
    assert got == [
        ("", None, None), ("a/LICENSE", "MIT", "file"), ("a/b/c/LICENSE.md", "GPL-3.0", "file"), ("a/b/c/y.txt", "GPL-3.0", "/a/b/c"),
        ("a/b/c/z.txt", "CC-BY-NC-4.0", "file"), ("a/b/x.txt", "MIT", "/a"), ("a/b/x.txt", "MIT", "/a"), ("q.txt", None, None),
    ]
    notices = spark.createDataFrame([(str(i), text) for i, (_, text) in enumerate(NOTICES)], "path string, text string")
    assert {r.path: r.license for r in file_licenses(notices).collect()} == {str(i): name for i, (name, _) in enumerate(NOTICES)}
    assert file_licenses(df.limit(0)).count() == 0


def plain_cosine(text: str, notice: str, notices=NOTICES) -> float:
    """TF-IDF cosine of two texts with dictionaries."""
    weights, unknown = idf(notices)
    one, other = ({t: n * weights.get(t, unknown) for t, n in Counter(re.findall(TERM, x.lower())).items()} for x in (text, notice))
    length = lambda v: math.sqrt(sum(w * w for w in v.values()))
    return sum(w * other.get(t, 0) for t, w in one.items()) / (length(one) * length(other) or 1)


def test_headers_and_licence_files(spark):
    """Tags, titles and wrapped headers in comment signs; each licence and cosine is the best of all passages and notices."""
    wrap = lambda text, sign="": "\n".join(sign + line for line in textwrap.wrap(text, 72))
    gnu = next(text for name, text in NOTICES if name == "GPL-3.0" and text.startswith("This program"))
    bsd = next(text for name, text in NOTICES if name == "BSD-3-Clause" and text.startswith("Redistribution"))
    texts = {
        "MIT": "# SPDX-License-Identifier: MIT\nimport os", "GPL-3.0": f"/* made-up tool\n{wrap(gnu, ' * ')}\n */\nint main;", "BSD-3-Clause": f"Copyright\n\n{wrap(bsd)}\n\nTHE END",
        "AGPL-3.0": "   GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\nCopyright", "ISC": "ISC License\n\nCopyright", None: "A license to the version of this program is free.",
    }
    files = spark.createDataFrame([(str(name), text) for name, text in texts.items()], "path string, text string")
    for row in file_licenses(files).collect():
        lines = texts[None if row.path == "None" else row.path].split("\n")
        passages = [" ".join(lines[i:j]) for i in range(len(lines)) for j in range(i + 1, min(i + 6, len(lines)) + 1)]
        best = max(plain_cosine(p, notice) for p in passages for _, notice in NOTICES)
        assert str(row.license) == row.path, row
        assert best < 0.8 if row.license is None else abs(row.cosine - best) < 1e-9


def test_benchmark_items_are_found_in_any_order(spark):
    parts = ["one two three four five six", "seven eight nine ten eleven twelve", "red green blue white black grey"]
    rows = [
        (1, "before " + " ".join(parts) + " after"), (2, ". ".join(reversed(parts)).upper()), (3, parts[0] + " only " + parts[1]), (4, None), (5, ""), (5, " ".join(parts)), (None, " ".join(parts)), (6, "two words"),
    ]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, " ".join(parts)), (2, None), (3, "two words"), (4, "")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.n_tiles, r.item_words) for r in find_items(docs, items).collect())
    assert got == [(0, 1, 1, 18), (1, 1, 1, 18), (2, 1, 3, 18), (5, 1, 1, 18), (6, 3, 1, 2)]
    assert sorted(r.doc_id or 0 for r in without_items(docs, items).collect()) == [0, 3, 4, 5, 6]
    again = spark.createDataFrame([(5, " ".join(parts)), (5, "another text under this id")], "doc_id long, text string")
    assert [r.text for r in without_items(again, items).collect()] == ["another text under this id"]
    assert find_items(docs, items.limit(0)).count() == find_items(docs.limit(0), items).count() == 0


def test_short_items_are_found_as_a_whole(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["red", "Ü", "7"])
    texts = {i: " ".join(word() for _ in range(rng.randint(0, 12))) for i in range(60)}
    items = {i: ", ".join(word() for _ in range(1 + i % 4)) for i in range(40)}
    plain = lambda text: f" {text.lower().replace(',', '')} "
    want = {(d, i, len(item.split())) for d, text in texts.items() for i, item in items.items() if plain(item) in plain(text)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = find_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.item_words) for r in rows} == want and len(rows) == len(want) > 100
    assert {r.item_words for r in find_items(docs, benchmark, least_words=3).collect()} == {3, 4}
    assert without_items(docs, benchmark).count() == 60


def test_tiles_are_longest_first_and_never_overlap():
    assert tile([(9, 0, 0), (12, 5, 5), (6, 30, 0)]) == [(12, 5, 5), (5, 0, 0)]
    assert tile([(12, 5, 5), (14, 1, 40)]) == [(14, 1, 40)]


def test_items_in_scripts_without_spaces_are_found(spark):
    items = ["水の沸点は何度ですか", "กรุงเทพเป็นเมืองหลวงของประเทศไทย", "un deux trois quatre cinq six"]
    rows = [(1, f"前の文{items[0]}後の文"), (2, f"ก่อน{items[1]}หลัง"), (3, "«un—deux…trois»quatre“cinq”six"), (4, "水は何ですか")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items, 1)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in find_items(docs, benchmark).collect()) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]
