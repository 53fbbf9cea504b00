"""Documents packed into sequences of fixed length, first-fit decreasing in random groups.

A document longer than a sequence is cut into full sequences and a rest. The rests are packed
longest first, each into the first sequence with room; a tournament tree over the sequences' free
tokens finds it in logarithmic time. Groups of some ten thousand documents, drawn by hash, are
packed independently: large enough for little padding, small enough for one task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playback.llm.caches import WorkerCache
from playback.llm.tables import table

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 20_000
#: A word ending in a letter, then ASCII punctuation that starts no special token or contraction.
_WORD_AND_MARKS = re.compile(r"(.*[^\W\d_])([!-&(-/:;=?@\[-`~]+)", re.DOTALL)
_workers: dict[int, WorkerCache] = {}


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the Latin letters beyond ASCII: one sign for each byte."""
    signs = ByteLevel(add_prefix_space=False, use_regex=False)
    return {code: signs.pre_tokenize_str(chr(code))[0][0] for code in range(0x80, 0x250)}


def word_ids(tokenizer: Tokenizer) -> WorkerCache:
    """Token ids of a word (its UTF-8 bytes) as unsigned 32-bit numbers in bytes.

    For tokenizers that drop white space and lower-case, a text's ids are those of its words one after another,
    and a word's ids those of its letters and of the punctuation behind them. Plain Latin letters go straight to the
    tokenizer's merges, as nothing before them would change or split such a word.
    """
    model, letters = tokenizer.model, byte_letters()
    direct = lambda text: array("I", [t.id for t in model.tokenize(text if text.isascii() else text.translate(letters))]).tobytes()
    full = lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
    plain = all(direct(t) == full(t) for t in ("a", "words", "übergröße", "élève", "šačř"))

    def compute(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        # The lower-case form decides: that of some Latin letters lies outside the letters known here.
        if plain and max(lower := text.lower()) < "\u0250" and lower.isalpha():
            return direct(lower)
        # Accents that join only the small or only the large form of a letter depend on the order of the tokenizer's steps.
        if "<|" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower):
            parts = _WORD_AND_MARKS.fullmatch(text)
            if parts and parts[1][-1].lower().isalpha():
                return ids[parts[1].encode().lower()] + ids[parts[2].encode()]
            if word != (small := word.lower()):
                return ids[small]
        return full(text)

    ids = WorkerCache(compute, limit=500_000)
    return ids


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether words can be encoded one by one and in lower case, tried on a text with every kind of boundary."""
    text = "A b,\tC-d\n E.f!  (Gh) i's J"
    encode = lambda t: tokenizer.encode(t, add_special_tokens=False).ids
    return encode(text) == [i for w in text.split() for i in encode(w.lower())]


def document_ids(docs: DataFrame, tokenizer_path: str, end_id: int | None = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text (null: empty) and ``end_id``, 32 bits each, in a binary."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _workers:
            tokenizer = Tokenizer.from_str(shared.value)
            if not splits_at_spaces(tokenizer):
                raise ValueError("the tokenizer keeps white space or case, so words can't be encoded one by one")
            _workers.clear()
            _workers[key] = word_ids(tokenizer)
        ids = _workers[key].__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [b"".join(map(ids, (t.as_py() or b"").split())) + end for t in part.column(1).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary")


def cut_documents(tokens: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, doc_tokens, start, length, ids``: full sequences of each document, then its rest."""
    size = (F.octet_length("ids") / 4).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("doc_tokens") - 1, F.lit(0)), F.lit(sequence_tokens).cast("long"))
    return (
        tokens.withColumn("doc_tokens", size)
        .withColumn("start", F.explode(starts))
        .select(
            "doc_id",
            "doc_tokens",
            "start",
            F.least(F.lit(sequence_tokens), F.col("doc_tokens") - F.col("start")).cast("long").alias("length"),
            F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * sequence_tokens)).alias("ids"),
        )
    )


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size (at most ``room``), placed longest first into the first bin with room."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [room] * (2 * leaves)  # node i has the most room of nodes 2i and 2i + 1; bins are the leaves
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        node = 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        bins[item], offsets[item] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def assign_sequences(pieces: DataFrame, documents: int, sequence_tokens: int = SEQUENCE_TOKENS, seed: int = 7) -> DataFrame:
    """``pieces`` with ``sequence_id, offset``: where each piece (of ``length`` tokens, at most a sequence) lies.

    The pieces of ``documents`` documents are dealt by hash into groups of about ``GROUP_DOCUMENTS``, equal pieces too. All
    columns of ``pieces`` are kept. Sequence ids are unique, but not without gaps.
    """
    groups = documents // GROUP_DOCUMENTS + 1
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "doc_tokens", "start", F.monotonically_increasing_id()), F.lit(groups)))

    def run(group: pa.Table) -> pa.Table:
        number = group["sequence_id"][0].as_py()
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        at = group.column_names.index("sequence_id")
        return group.set_column(at, "sequence_id", pa.array(bins + (number << 32))).append_column("offset", pa.array(offsets))

    schema = dealt.withColumn("offset", F.lit(0).cast("long")).schema
    return dealt.groupBy("sequence_id").applyInArrow(run, schema)


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int | None = 1, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``sequence_id, n_tokens, ids, pieces``: the sequences to train on, and which document each part is from."""
    pieces = cut_documents(document_ids(docs, tokenizer_path, end_id, id_col, text_col), sequence_tokens)
    placed = assign_sequences(pieces, docs.count(), sequence_tokens)
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids")))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["doc_id"], p["start"], p["length"], p["offset"])).alias("pieces"),
    )


def document_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document, its place in a sequence, and a checksum of its token ids.

    The ids themselves stay on the map side; only their checksum is shuffled. The tokenizer defaults to the word
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(document_ids(docs, tokenizer_path)).withColumn("ids", F.crc32("ids"))
    return assign_sequences(pieces.withColumnRenamed("ids", "ids_crc32"), docs.count()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return document_pieces(table(spark, tables_dir, "documents"), tokenizer_path)
