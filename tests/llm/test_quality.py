"""Statistics against a plain count, trees and classifier against labels they haven't seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from playback.llm import boosted_trees, quality_classifier, quality_rules


def slow_statistics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_a_plain_count(docs, texts):
    got = {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS[:5]) for r in quality_rules.document_statistics(docs).collect()}
    assert got == {i: slow_statistics(t or "") for i, t in texts}


def labelled(spark, n: int = 400):
    """Made-up documents: invented prose (label 1) and three kinds of junk (label 0)."""
    rng = random.Random(1)
    syllables = "an be co du el fa gi ho in ja ku lo me no".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 90))]
        junk = i % 4 == 0
        if junk:
            words = [[w + "%%%" for w in words], [w.upper() + "!!" for w in words], [words[k // 9] for k in range(len(words))]][i // 4 % 3]
        rows.append((i, " ".join(words), int(not junk)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")


def test_classifier_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    model = quality_classifier.train(docs, labels, usable=~quality_classifier.held_out())
    scored = quality_classifier.score(docs, model).join(labels, "doc_id").where(quality_classifier.held_out()).collect()
    assert len(scored) > 60
    assert np.mean([(r.score >= 0.7) == r.quality for r in scored]) > 0.95


def test_rules_keep_prose(spark):
    docs, labels = labelled(spark)
    model = quality_rules.train(docs, labels)
    kept = quality_rules.judge(quality_rules.document_statistics(docs), model).join(labels, "doc_id").collect()
    assert np.mean([r.kept == r.quality for r in kept]) > 0.97
    assert not any(r.kept and r.base_failed for r in kept)


def test_trees_obey_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (3000, 3))
    y = (np.sin(4 * x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, 3000) > 0).astype(float)
    model = boosted_trees.fit(x, y, np.array([1, -1, 0]))
    grid = np.repeat(rng.uniform(-1, 1, (50, 3)), 40, axis=0)
    for feature, sign in ((0, 1), (1, -1)):
        moved = grid.copy()
        moved[:, feature] = np.tile(np.linspace(-1, 1, 40), 50)
        steps = np.diff(model.log_odds(moved).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-9).all()
    free = boosted_trees.fit(x, y, np.zeros(3))
    assert np.mean((free.log_odds(x) > 0) == (y > 0)) > 0.85


def test_without_documents_or_labels(spark, docs, no_docs, texts):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.good_documents(docs, none).count() == len(texts)
    assert quality_classifier.good_documents(no_docs, none).count() == 0
    assert quality_rules.judge(quality_rules.document_statistics(docs), quality_rules.train(docs, none)).count() == len(texts)
