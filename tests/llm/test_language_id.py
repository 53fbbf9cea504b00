"""Languages of made-up texts: held-out accuracy, rejection, odd rows and the cosine itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playback.llm import language_id
from playback.llm.text_arrays import chunks

# Invented languages: words made of these syllables.
SYLLABLES = {"aa": "ka ro mi tu ne sa".split(), "bb": "strü fle gra ßen ock im".split(), "cc": "él ño qui ves ar da".split()}


def made_up(n: int = 300) -> list[tuple[int, str, str]]:
    rng = random.Random(7)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60)))
        rows.append((i, text.upper() if i % 7 == 0 else text, lang))
    return rows


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame(made_up(), "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(known):
    return language_id.train(known, ~language_id.held_out())


def test_held_out_documents(known, model):
    rows = language_id.predict(known, model).join(known, "doc_id").where(language_id.held_out()).collect()
    assert len(rows) > 30 and np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 < r.score <= 1 for r in rows)


def test_labels_of_held_out_documents_are_not_read(known):
    other = known.withColumn("lang", F.when(language_id.held_out(), "zz").otherwise(F.col("lang")))
    assert set(language_id.train(other, ~language_id.held_out()).languages) == set(SYLLABLES)


def test_every_document_gets_one_row(docs, texts, model):
    """Null, blank and letterless texts are unknown; any other text has a language, also in a script never seen."""
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        has_letter = any(c.isalpha() for c in text or "")
        assert (got[i].lang_pred in SYLLABLES) == has_letter, text
        assert 0 <= got[i].score <= 1
    strict = {r.doc_id: r.lang_pred for r in language_id.predict(docs, model, max_distance=0.05).collect()}
    assert set(strict.values()) == {"und"}


def test_score_is_the_cosine_of_the_nearest_centroid(known, model):
    [chunk] = chunks(known.where("doc_id = 3").select("text").toArrow()["text"])
    _, bucket, count = language_id.feature_counts(chunk)
    vector = np.zeros(language_id.BUCKETS)
    vector[bucket] = count * model.idf[bucket]
    cosines = model.vectors @ vector / np.linalg.norm(vector)
    row = language_id.predict(known.where("doc_id = 3"), model).first()
    assert row.lang_pred == model.languages[int(cosines.argmax())] and row.score == pytest.approx(cosines.max(), abs=1e-5)


def test_a_text_longer_than_a_piece_is_read_whole(spark, model, monkeypatch):
    text = " ".join([made_up(1)[0][1].lower()] * 3 + ["strüock imßen"] * 400)
    doc = spark.createDataFrame([(1, text)], "doc_id long, text string")
    whole = language_id.predict(doc, model).first()
    monkeypatch.setattr(language_id, "PIECE_BYTES", 1000)
    [chunk] = chunks(doc.select("text").toArrow()["text"])
    _, _, count = language_id.feature_counts(chunk)
    assert whole.lang_pred == "bb" and count.sum() > 5000


def test_nothing_to_learn_from(no_docs, docs, spark):
    empty = language_id.train(no_docs.withColumn("lang", F.lit("aa")))
    assert language_id.predict(no_docs, empty).count() == 0
    assert {r.lang_pred for r in language_id.predict(docs, empty).collect()} == {"und"}
