r"""Conversations as training text, and back.

The turns of a conversation are collected and sorted, neighbouring turns of one role are merged into a
block, and the blocks are joined into one text::

    <|start|>user<|text|>Hello<|next|>Anyone there?<|end|><|start|>assistant<|text|>Yes.<|end|>

``<|next|>`` parts the merged turns, so nothing is lost. Control strings cannot occur inside roles and texts:
there ``<|`` is written ``<\|``, ``<\|`` is written ``<\\|``, and so on. The loss mask lists where the assistant's
own texts stand. Everything is built from Spark's expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
ANSWERING_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with one more backslash in every ``<|``, ``<\\|``, ``<\\\\|`` ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, role: str = ANSWERING_ROLE) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for each conversation of ``conv_id, turn, role, text`` rows.

    Turns are ordered by ``turn`` (nulls first), ties by role and text, repeated rows included. Null roles and texts
    count as empty; rows without a ``conv_id`` form one conversation. ``loss_spans`` has the start (from 0) and length,
    in characters of ``formatted``, of each text of ``role``. Other columns are not read.
    """
    turn = F.struct("turn", escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    all_turns, count = F.col("turns"), F.size("turns")
    starts_block = lambda i: (i == 0) | (F.get(all_turns, i)["role"] != F.get(all_turns, i - 1)["role"])
    starts = collected.withColumn("starts", F.filter(F.sequence(F.lit(0), count - 1), starts_block))
    next_start = lambda k: F.coalesce(F.get("starts", k + 1), count)
    blocks = starts.select(
        "conv_id",
        F.transform(
            "starts",
            lambda i, k: F.struct(F.get(all_turns, i)["role"].alias("role"), F.slice(all_turns, i + 1, next_start(k) - i)["text"].alias("texts")),
        ).alias("blocks"),
    )
    written = lambda b: F.concat(F.lit(START), b["role"], F.lit(TEXT), F.array_join(b["texts"], NEXT), F.lit(END))
    return blocks.select("conv_id", F.array_join(F.transform("blocks", written), "").alias("formatted"), _loss_spans(role).alias("loss_spans"))


def _loss_spans(role: str) -> Column:
    """Walk over the blocks, adding up characters."""
    none = F.array().cast("array<struct<start:int,length:int>>")
    state = lambda at, spans: F.struct(at.cast("int").alias("at"), spans.alias("spans"))

    def text(block: Column):
        def step(s: Column, t: Column) -> Column:
            span = F.struct(s["at"].alias("start"), F.length(t).alias("length"))
            return state(s["at"] + F.length(t) + len(NEXT), F.when(block["role"] == role, F.array_append(s["spans"], span)).otherwise(s["spans"]))

        return step

    def step(s: Column, block: Column) -> Column:
        inside = state(s["at"] + len(START) + F.length(block["role"]) + len(TEXT), s["spans"])
        return F.aggregate(block["texts"], inside, text(block), lambda e: state(e["at"] - len(NEXT) + len(END), e["spans"]))

    return F.aggregate("blocks", state(F.lit(0), none), step, lambda s: s["spans"])


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made of: an array of ``role`` and ``text``."""
    mark = lambda control: control.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, mark(END)), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), mark(TEXT))
        return F.transform(F.split(F.get(parts, F.lit(1)), mark(NEXT)), lambda t: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def formatted_digest(turns: DataFrame) -> DataFrame:
    """Sizes and checksums of every formatted conversation, read back from its text and loss mask."""
    formatted = format_conversations(turns)
    back = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
