"""Small made-up documents with every kind of odd row, and the folder of tokenizer files."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, row string, block string, fp string, label int"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def made_up_texts(seed: int = 5) -> list[tuple[int, str | None]]:
    """Invented texts: copies, near copies, shared passages, blank and long ones, several scripts."""
    rng = random.Random(seed)
    words = ["the", "of", "Thing", "ÉTÉ", "straße", "don't", "12,5", "%%%", "a", "日本語", "end.", "re-do", "x²"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(30), text(200)
    edited = base.split(" ")
    edited[100] = "edited"
    return [
        (9, base), (3, base), (4, " ".join(edited)), (5, text(40) + "\n" + passage + " " + text(20)), (6, passage), (7, passage + "\t" + text(9)),
        (8, None), (10, ""), (11, " \n\t "), (12, "one"), (13, "two words"), (14, text(9) + "\n" + text(3) + "\n" + text(3)), (15, "ab " * 3000),
        (16, "same line here\n" * 7), (17, "🙂" * 60), (18, "🙂" * 61), (19, text(5000)),
    ]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "b", None, None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
