"""Base scores against a plain count; the model's probabilities add up and beat the frequencies."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playback.llm import language_model as lm
from playback.llm.text_arrays import chunks


def tokens(text: str | None) -> list:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("frequent", [3, 500_000])
def test_scores(spark, docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    learned = docs.where("doc_id <> 14")
    counts = lm.token_counts(learned).checkpoint()
    model = lm.train(learned, counts)
    plain = Counter(t for i, text in texts if i != 14 for t in tokens(text))
    total, types = sum(plain.values()), len(plain)
    assert (model.tokens, model.types) == (total, types)
    got = {r.doc_id: r for r in lm.score(docs, model, counts).collect()}
    for i, text in texts:
        read = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(read), sum(t in plain for t in read))
        assert got[i].base_score == pytest.approx(sum(math.log10((plain[t] + 0.1) / (total + 0.1 * (types + 1))) for t in read))
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


@pytest.mark.parametrize("frequent", [100, 500_000])
def test_chances_add_up_to_one(spark, monkeypatch, frequent):
    """Over all first words of a text, known ones and one unknown per class of rare words."""
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    words = [f"w{i}{'abcdefgh'[i % 8]}" for i in range(700)]  # more than fit into trees of one level
    docs = spark.createDataFrame([(i, " ".join(words[: i + 1])) for i in range(0, 700, 7)], "doc_id long, text string")
    counts = lm.token_counts(docs).checkpoint()
    model = lm.train(docs, counts)
    (chunk,) = chunks(pa.array([*words, ""]))
    read = lm.read_tokens(chunk)
    found = model.choices(read)
    count = {np.int64(r.token).astype(np.uint64): r["count"] for r in counts.collect()}
    own = np.array([1 if rank >= 0 else count.get(token, 0) + lm.SMOOTH for rank, token in zip(found.rank, read.token, strict=True)])
    first = read.place == 0
    known = (own * 10 ** model.log10_chances(found))[first].sum()
    every_tail = np.arange(lm.HEAD_CLASSES, lm.CLASSES)
    rows = np.repeat(found.features[:, :1], len(every_tail), axis=1)  # all first words have the same features
    unknown = (10 ** lm._log10_chance(model.class_weights, rows, model.class_bias, every_tail) * lm.SMOOTH / model.tail_mass).sum()
    assert known + unknown == pytest.approx(1, abs=1e-3)


def test_rare_words_are_learned_and_predict_the_next(spark):
    """Each of 1,500 words has its own successor, though all end in the same two letters."""
    pairs = [f"a{i}xx b{i}xx" for i in range(1500)]
    docs = spark.createDataFrame([(i, p) for i, p in enumerate(pairs * 8)], "doc_id long, text string").coalesce(1)
    counts = lm.token_counts(docs).checkpoint()
    model = lm.train(docs, counts)
    mixed_up = [f"a{i}xx b{(i + 700) % 1500}xx" for i in range(1500)]
    total = lambda texts: lm.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, counts).agg({"score": "sum"}).first()[0]
    assert total(pairs) > total(mixed_up) + 1500  # ten times as likely each


def test_empty_table(no_docs):
    counts = lm.token_counts(no_docs).checkpoint()
    assert lm.score(no_docs, lm.train(no_docs, counts), counts).count() == 0
