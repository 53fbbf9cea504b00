"""Token counts and packed ids against the tokenizers' own encoding of whole texts."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from playback.llm.caches import WorkerCache
from playback.llm.packing import document_pieces, first_fit_decreasing, packed_sequences, word_ids
from playback.llm.token_counts import count_tokens

ODD = ["  ", " a", "a ", "\n\n a", "a \n b", "▁x ▁ y", "<s> </s><unk>", "a\0b", "<|endoftext|>X, <|ENDOFTEXT|>.", "É, é́ ≠ a,̸", "ΑΣ, İ! ǅ? x²;", "a\x85b\x1cc\xa0d,", "I'LL don't;"]


def test_counts_match_the_encoder(spark, texts, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*texts, *enumerate(ODD, 100)]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    assert got == {i: (len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in rows}


def test_pieces_hold_every_id_once(spark, texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    rows = [*texts, *enumerate(ODD, 100)]
    ids = {i: array("I", [*encoder.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = document_pieces(docs, path).orderBy("doc_id", "start").collect()
    reached = dict.fromkeys(ids, 0)
    for p in pieces:
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        reached[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
    assert reached == {i: len(t) for i, t in ids.items()}
    room: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == room.get(p.sequence_id, 0)
        room[p.sequence_id] = p.offset + p.length
    assert max(room.values()) <= 2048
    for s in packed_sequences(docs, path).collect():
        joined = b"".join(ids[p.doc_id][p.start : p.start + p.length].tobytes() for p in s.pieces)
        assert bytes(s.ids) == joined and s.n_tokens == len(joined) // 4


def test_word_ids_of_every_letter_match_the_tokenizer(tokenizers):
    encoder = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    ids, rng = word_ids(encoder), random.Random(4)
    letters = [chr(code) for code in range(0x21, 0x250) if not chr(code).isspace()]
    words = [form for letter in letters for form in (letter, letter.lower(), letter.upper(), f"{letter}man", f"no{letter}")]
    # Made-up words from any part of Unicode.
    words += ["".join(chr(rng.choice((rng.randrange(0x21, 0x600), rng.randrange(0x1E00, 0xD7FF)))) for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    for word in (w for w in words if len(w.encode().split()) == 1 and not any(map(str.isspace, w))):
        assert array("I", ids[word.encode()]).tolist() == encoder.encode(word, add_special_tokens=False).ids, ascii(word)


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 300)
    free: list[int] = []
    expected = np.zeros(300, dtype=int)
    for item in np.argsort(-sizes, kind="stable"):
        fit = next((b for b, f in enumerate(free) if f >= sizes[item]), len(free))
        free += [100] * (fit == len(free))
        free[fit] -= sizes[item]
        expected[item] = fit
    assert first_fit_decreasing(sizes, 100)[0].tolist() == expected.tolist()


def test_worker_cache_is_bounded():
    cache = WorkerCache(lambda k: k * 2, {0: -1}, limit=10)
    assert [cache[k] for k in [0, *range(1, 100), 0, 5]] == [-1, *range(2, 200, 2), -1, 10]
    assert len(cache) <= 11 and len(cache.older) <= 11


def test_empty_table(no_docs, tokenizers):
    assert count_tokens(no_docs, os.path.join(tokenizers, "piece_bpe_32k.model")).count() == 0
    assert document_pieces(no_docs, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
