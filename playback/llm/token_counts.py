"""Number of tokens of whole texts, from the lengths of their pre-tokens.

For a piece vocabulary without pieces that span white space, a text's token count is the sum over
its pre-tokens (a word with the spaces before it). Lengths come from two tiers on the map side: a
broadcast hash table of frequent pre-tokens - the words that the vocabulary itself has whole - and,
for the others, the encoder behind a bounded cache in each Python worker. Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from playback.llm.caches import WorkerCache
from playback.llm.tables import table

#: The encoder writes a space as this character and treats both alike.
SPACE_MARK = "▁"
_PRE_TOKENS = re.compile(f"[ {SPACE_MARK}]+[^ {SPACE_MARK}\n]*|\n[^ {SPACE_MARK}\n]*")
_workers: dict[int, WorkerCache] = {}


def is_separable(model: bytes) -> bool:
    """Whether pre-tokens can be encoded one by one: no piece joins them and texts are taken as they are."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = proto.normalizer_spec
    joined = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}|\n")
    return (
        spec.add_dummy_prefix
        and not spec.remove_extra_whitespaces
        and not spec.precompiled_charsmap
        and not proto.trainer_spec.treat_whitespace_as_suffix
        and proto.trainer_spec.byte_fallback
        and proto.trainer_spec.model_type == proto.trainer_spec.BPE
        and not any(joined.search(p.piece) for p in proto.pieces)
    )


def pre_token_length(encoder: sentencepiece.SentencePieceProcessor, unit: str) -> int:
    """Tokens of one pre-token inside a text; the encoder itself puts one space in front."""
    if unit[0] == "\n":
        return len(encoder.encode(unit)) - 1
    return len(encoder.encode(unit[1:])) if len(unit) > 1 else 1


def frequent_lengths(encoder: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Lengths of the words that the vocabulary holds whole, with the space before them."""
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    words = {" " + p[1:] for p in pieces if p[0] == SPACE_MARK and p.count(SPACE_MARK) == 1}
    return {w: pre_token_length(encoder, w) for w in sorted(words)}


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text, as the encoder counts them.

    No begin, end or other special tokens are added, and their strings inside texts are ordinary text. A null text
    counts as empty. Other columns are not read. A vocabulary whose pre-tokens depend on each other is handled by
    encoding whole texts.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    separable = is_separable(model)
    fixed = frequent_lengths(sentencepiece.SentencePieceProcessor(model_proto=model)) if separable else {}
    shared = docs.sparkSession.sparkContext.broadcast((model, fixed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, fixed = shared.value
        key = hash(model)
        if key not in _workers:
            encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
            _workers.clear()
            _workers[key] = WorkerCache(lambda unit: pre_token_length(encoder, unit), fixed) if separable else WorkerCache(lambda text: len(encoder.encode(text)), limit=1)
        lengths = _workers[key]
        for batch in batches:
            counts = []
            for value in batch.column(1):
                text = value.as_py() or ""
                if separable and text:
                    counts.append(sum(map(lengths.__getitem__, _PRE_TOKENS.findall(" " + text))))
                else:
                    counts.append(lengths.compute(text) if text else 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    picked = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    )
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    The model defaults to the piece vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(table(spark, tables_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
