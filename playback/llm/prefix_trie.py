"""The trie of conversation beginnings: how much work conversations share if common turns are processed once.

Every distinct sequence of first turns is a node below a root without turns. The tree is never walked: each node gets
an arc that enters it and one that leaves it, which chained together form a tour of the whole tree (an Euler
tour). The place of every arc in the tour is found by ranking this chain in parallel, and whatever is to be summed over a
subtree is the difference of two running totals, at the arcs that enter and leave its top.

To rank the chain, one arc in ``SPACING`` is a milestone. All arcs jump along the chain, twice as far in every
round, until they reach a milestone; the milestones form a shorter chain, which is ranked in the same way. A chain
of up to ``SHORT_CHAIN`` arcs is followed in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playback.operators.running import running_totals
from playback.plans.workspace import new_work_dir, remove_own_dir, staged

SPACING = 16
SHORT_CHAIN = 50_000
#: Turn numbers, places in the tour and node numbers that one task orders at once.
TURNS_AT_ONCE = 1000
ROWS_AT_ONCE = 1 << 16
#: Conversation ids whose text is joined at once.
IDS_AT_ONCE = 1000

_PREFIX = ["depth", "a", "b"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` of every turn of ``conv_id, turn, role, text`` rows.

    Turns are ordered by ``turn`` (null first), ties by role and text, repeated rows included; null roles and texts are empty.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    known = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    bucket = F.coalesce(F.floor(F.col("turn") / TURNS_AT_ONCE), F.lit(-(2**62)))
    numbered = running_totals(known, ["conv_id"], bucket, ["turn", "role", "text"], {"position": F.lit(1).cast("long")})
    return numbered.select("conv_id", "position", "role", "text")


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, above_a, above_b, chars``: every beginning of every conversation, from its first turn on.

    Two beginnings are equal if ``depth, a, b`` are: ``a`` and ``b`` add up two 64-bit hashes of each turn and its position. Those
    of the beginning that is one turn shorter are ``above_a`` and ``above_b``; ``chars`` is the length of the last text.
    """
    hashed = numbered_turns(turns).select(
        "conv_id",
        F.col("position").alias("depth"),
        F.length("text").cast("long").alias("chars"),
        *[F.xxhash64(F.lit(seed), "position", "role", "text").cast("decimal(20,0)").alias(name) for seed, name in ((1, "one"), (2, "two"))],
    )
    summed = running_totals(hashed, ["conv_id"], F.floor(F.col("depth") / TURNS_AT_ONCE), ["depth"], {"a": F.col("one"), "b": F.col("two")})
    exact = lambda c: c.cast("decimal(38,0)")
    return summed.select(
        "conv_id", "depth", exact(F.col("a")).alias("a"), exact(F.col("b")).alias("b"),
        exact(F.col("a") - F.col("one")).alias("above_a"), exact(F.col("b") - F.col("two")).alias("above_b"), "chars",
    )


def id_digests(ends: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256``: hash of the comma-joined ``conv_id`` of each group, in numeric order.

    The ids are joined in blocks first, so a very large group sends few rows to the task that hashes it, which reads them one
    after another.
    """
    blocks = ends.groupBy(*_PREFIX, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *of, ids in zip(*[batch.column(c).to_pylist() for c in (*_PREFIX, "ids")], strict=True):
                if of != key:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = of, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield rows(done)
        if key is not None:
            yield rows([(*key, digest.hexdigest())])

    number = pa.decimal128(38, 0)
    schema = pa.schema([("depth", pa.int64()), ("a", number), ("b", number), ("ends_sha256", pa.string())])
    rows = lambda found: pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)
    return blocks.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "block").mapInArrow(run, "depth long, a decimal(38,0), b decimal(38,0), ends_sha256 string")


def tour(nodes: DataFrame) -> DataFrame:
    """``arc, next, steps`` of the tour around a tree of ``node, parent`` rows; ``next`` is null at its end.

    Arc ``2 * node`` enters a node, arc ``2 * node + 1`` leaves it. Children follow each other by number. A node may have
    any number of them: they are chained in blocks, and the blocks to each other.
    """
    block = F.shiftright("node", ROWS_AT_ONCE.bit_length() - 1)
    children = nodes.where("parent IS NOT NULL").select("parent", "node", block.alias("block"))
    firsts = children.groupBy("parent", "block").agg(F.min("node").alias("first"))
    following = firsts.select("parent", "block", F.lead("first").over(Window.partitionBy("parent").orderBy("block")).alias("following")).where("following IS NOT NULL")
    chained = children.withColumn("sibling", F.lead("node").over(Window.partitionBy("parent", "block").orderBy("node")))
    leaving = chained.join(following, ["parent", "block"], "left").select(
        (2 * F.col("node") + 1).alias("arc"), F.coalesce(2 * F.coalesce("sibling", "following"), 2 * F.col("parent") + 1).alias("next")
    )
    root = nodes.where("parent IS NULL").select((2 * F.col("node") + 1).alias("arc"), F.lit(None).cast("long").alias("next"))
    eldest = firsts.groupBy(F.col("parent").alias("node")).agg(F.min("first").alias("eldest"))
    entering = nodes.select("node").join(eldest, "node", "left").select(
        (2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("eldest"), 2 * F.col("node") + 1).alias("next")
    )
    return entering.unionByName(leaving).unionByName(root).withColumn("steps", F.lit(1).cast("long"))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``arc, to_end`` of a whole chain."""
    chain = pa.Table.from_batches(batches, pa.schema([("arc", pa.int64()), ("next", pa.int64()), ("steps", pa.int64())]))
    arcs, steps = chain["arc"].to_pylist(), chain["steps"].to_pylist()
    before = {after: i for i, after in enumerate(chain["next"].to_pylist())}
    found, at, to_end = [], before.get(None), 0
    while at is not None:
        to_end += steps[at]
        found.append((arcs[at], to_end))
        at = before.get(arcs[at])
    arc, place = zip(*found, strict=True) if found else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(arc, pa.int64()), pa.array(place, pa.int64())], ["arc", "to_end"])


def ranked(chain: DataFrame, level: int = 0) -> DataFrame:
    """``arc, to_end``: the summed ``steps`` from each arc to the end of a chain of ``arc, next, steps`` rows.

    Each ``level`` draws its milestones anew from those of the level before.
    """
    spark = chain.sparkSession
    chain = staged(chain, "chain")
    if chain.count() <= SHORT_CHAIN:
        return chain.coalesce(1).mapInArrow(_follow, "arc long, to_end long")
    milestone = lambda arc: F.pmod(F.xxhash64(F.lit(level), arc), F.lit(SPACING)) == 0
    arrived = lambda df: df.select("arc", "next", "steps", (F.col("next").isNull() | milestone("next")).alias("arrived"))
    jumps, written = arrived(chain), None
    while True:
        ahead = jumps.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more"))
        jumped = jumps.where(~F.col("arrived")).join(ahead, "next").select("arc", F.col("then").alias("next"), (F.col("steps") + F.col("more")).alias("steps"))
        folder = new_work_dir(spark, "jumps")
        arrived(jumped).unionByName(jumps.where("arrived")).write.parquet(folder)
        jumps = spark.read.schema(jumps.schema).parquet(folder)
        if written:
            remove_own_dir(spark, written)
        written = folder
        if jumps.where(~F.col("arrived")).isEmpty():
            break
    places = ranked(jumps.where(milestone("arc")).select("arc", "next", "steps"), level + 1)
    reached = places.select(F.col("arc").alias("next"), F.col("to_end").alias("rest"))
    return jumps.join(reached, "next", "left").select("arc", (F.col("steps") + F.coalesce("rest", F.lit(0))).alias("to_end"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over its subtree, for a tree of ``node, parent`` and value columns."""
    places = staged(ranked(tour(nodes)), "tour")
    on_entry = nodes.select((2 * F.col("node")).alias("arc"), *values)
    arcs = places.join(on_entry, "arc", "left").select("arc", "to_end", *[F.coalesce(v, F.lit(0).cast("long")).alias(v) for v in values])
    totals = running_totals(arcs, [], F.floor(F.col("to_end") / ROWS_AT_ONCE), ["to_end"], {f"{v}_to_end": F.col(v) for v in values})
    enters = F.col("arc") % 2 == 0
    return totals.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        *[F.sum(F.when(enters, F.col(f"{v}_to_end")).otherwise(-F.col(f"{v}_to_end"))).alias(v) for v in values]
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``conv_id, turn, role, text`` rows.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns; ``parent_conv_id`` is the smallest member of the
    beginning one turn shorter. ``n_convs`` conversations begin like this, ``n_children`` different turns follow, and ``n_leaves``
    nodes of its subtree, itself included, have none. ``saved_tokens`` adds up, over the subtree, the characters of each
    node's last text that need not be processed again for its other conversations. ``ends_sha256`` is the hash of the ids of the
    conversations that end here.

    ``conversations`` may name ``conv_id`` values without turns, which belong to the root alone. Without any conversation there is no
    row. See ``numbered_turns`` for the order of turns, nulls and repeated rows.
    """
    begun = staged(prefixes(turns), "prefixes")
    ids = begun.select("conv_id")
    ids = staged((ids if conversations is None else ids.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))).distinct(), "conversation-ids")
    zero, nothing = F.lit(0).cast("decimal(38,0)"), F.lit(None).cast("decimal(38,0)")
    number = lambda n: F.lit(n).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        number(0).alias("depth"), zero.alias("a"), zero.alias("b"), "conv_id", "n_convs", number(0).alias("chars"), nothing.alias("above_a"), nothing.alias("above_b")
    )
    below = begun.groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.max(c).alias(c) for c in ("chars", "above_a", "above_b")]
    )
    nodes = staged(below.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    linked = nodes.join(above, ["depth", "above_a", "above_b"], "left")
    children = linked.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    tree = staged(
        linked.join(children, "node", "left").select(
            "node", "parent", *_PREFIX, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", number(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"), saved.alias("saved_tokens"),
        ),
        "trie",
    )
    last = ids.join(begun.groupBy("conv_id").agg(F.max_by(F.struct(*_PREFIX), "depth").alias("last")), "conv_id", "left")
    ends = last.select("conv_id", F.coalesce("last.depth", number(0)).alias("depth"), *[F.coalesce(f"last.{c}", zero).alias(c) for c in ("a", "b")])
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"])
    return (
        tree.drop("n_leaves", "saved_tokens")
        .join(sums, "node")
        .join(id_digests(ends), _PREFIX, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
