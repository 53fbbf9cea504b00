"""A hashed maximum-entropy language model, learned from a corpus and scoring its texts.

A token's probability is that of its class after the words before it, times its own within the class:

* The ``FREQUENT`` most frequent tokens are the leaves of trees, one for each class, in which every node has ``MEMBERS``
  branches. The more frequent a token, the flatter its tree. The class and each branch are a softmax over weights of
  hashed features: the word before, the word before that (a skip feature), and for the class also the two together.
* All others fall into classes by their last two bytes. Within such a class a token's probability is its smoothed
  share of the class's tokens in the corpus, with one unseen token per class, so all probabilities add up to one.

The number of weights grows with the square root of the corpus, about as its vocabulary does.

Token counts cover the whole corpus. Training is spread out: every task takes gradient steps on its own share of the
documents, starting from the tokens' plain frequencies, and each feature's weights are averaged over the tasks by how
often they have seen it. Texts are scored in numpy batches: frequent tokens' counts are broadcast, a table of bounded
size, and the remaining rare ones are joined, so no token that many texts share is ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playback.llm.tables import table
from playback.llm.text_arrays import LOWER, SPACE, Chunk, chunks, mixed

SMOOTH = 0.1
#: Most tokens whose counts are broadcast.
FREQUENT = 500_000
MEMBERS, TAIL_CLASSES = 32, 32
#: Levels of each class's tree; together the trees have room for a million tokens.
DEPTHS = np.repeat([1, 2, 3, 4], [10, 3, 2, 1])
HEAD_CLASSES = len(DEPTHS)
CLASSES = HEAD_CLASSES + TAIL_CLASSES
#: So many tokens are known by themselves where other words are by their ending.
FLAT = 320
LEAST_FEATURE_ROWS = 1 << 14
#: Tokens that one training task should learn from, at least and for each row of weights that it sends.
TASK_TOKENS, TASK_TOKENS_PER_ROW = 5_000_000, 50
BATCH_TOKENS = 4096
RATE = 0.3
END = np.uint64(0x5EED)
_START = np.uint64(0x57A127)
_BLOCK_ROWS = 1 << 10
_FIRST_RANK = np.concatenate(([0], np.cumsum(MEMBERS**DEPTHS)))
#: Number of the first node on each level of each class's tree.
_FIRST_NODE = np.zeros((HEAD_CLASSES, DEPTHS.max()), dtype=np.int64)
_FIRST_NODE.ravel()[1:] = np.cumsum(np.where(np.arange(DEPTHS.max()) < DEPTHS[:, None], MEMBERS ** np.arange(DEPTHS.max()), 0))[:-1]


@dataclass
class Tokens:
    """The tokens of a chunk's texts, one end token behind each: hash, last two bytes' hash, text, place in it."""

    token: np.ndarray
    suffix: np.ndarray
    row: np.ndarray
    place: np.ndarray


def read_tokens(chunk: Chunk) -> Tokens:
    """Words parted by ASCII white space with A-Z lower-cased, then the end of the text."""
    start, end = chunk.split(SPACE)
    hashes = chunk.substring_hashes(LOWER[chunk.data])
    row = chunk.row_of(start)
    size = np.bincount(row, minlength=chunk.rows) + 1
    token, suffix = np.full(len(start) + chunk.rows, END), np.zeros(len(start) + chunk.rows, dtype=np.int64)
    at = np.arange(len(start)) + row
    token[at] = hashes.of(start, end)
    suffix[at] = (hashes.of(np.maximum(start, end - 2), end) >> np.uint64(52)).astype(np.int64)
    rows = np.repeat(np.arange(chunk.rows), size)
    return Tokens(token, suffix, rows, np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size))


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, tail_class, count`` over all rows of ``docs`` (column ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for chunk in chunks(batch.column(0)):
                tokens = read_tokens(chunk)
                unique, first, count = np.unique(tokens.token, return_index=True, return_counts=True)
                found.append((unique, tokens.suffix[first] % TAIL_CLASSES, count))
            token, tail_class, count = map(np.concatenate, zip(*found, strict=True))
            unique, first, inverse = np.unique(token, return_index=True, return_inverse=True)
            total = np.bincount(inverse, weights=count, minlength=len(unique)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(tail_class[first], pa.int32()), pa.array(total)], ["token", "tail_class", "count"])

    partial = docs.select("text").mapInArrow(run, "token long, tail_class int, count long")
    return partial.groupBy("token").agg(F.min("tail_class").alias("tail_class"), F.sum("count").alias("count"))


class FrequentTokens:
    """Counts of the most frequent tokens, most frequent first, behind a hash table."""

    def __init__(self, token: np.ndarray, count: np.ndarray):
        order = np.lexsort((token, -count))
        self.token, self.count = np.append(token[order], np.uint64(0)), np.append(count[order], 0)
        self.mask = np.uint64((1 << max(4, 2 + len(token).bit_length())) - 1)
        self.slots = np.full(int(self.mask) + 1, len(token), dtype=np.int32)
        slot = token[order] & self.mask
        self.slots[slot[::-1]] = np.arange(len(token))[::-1]  # the most frequent token of a slot has it
        lost = np.flatnonzero(self.slots[slot] != np.arange(len(token)))
        self.lost = lost[np.argsort(self.token[lost])]

    def find(self, token: np.ndarray) -> np.ndarray:
        """Rank of each token, -1 if it isn't here."""
        rank = self.slots[token & self.mask].astype(np.int64)
        other = np.flatnonzero(self.token[rank] != token)
        rank[other] = -1
        if len(self.lost) and len(other):
            at = np.minimum(np.searchsorted(self.token[self.lost], token[other]), len(self.lost) - 1)
            hit = self.token[self.lost[at]] == token[other]
            rank[other[hit]] = self.lost[at[hit]]
        rank[rank == len(self.token) - 1] = -1
        return rank


@dataclass
class Choices:
    """What the model chooses for some tokens: a class each, and branches on the way to the frequent ones.

    ``features`` has three rows of weights per token, ``branch_features`` two per branch; ``token`` is the token that a
    branch leads to.
    """

    rank: np.ndarray
    kind: np.ndarray
    features: np.ndarray
    token: np.ndarray
    node: np.ndarray
    branch: np.ndarray
    branch_features: np.ndarray


@dataclass
class MaxentModel:
    """Weights of a model: rows of ``class_weights`` and ``branch_weights`` belong to hashed features."""

    frequent: FrequentTokens
    tokens: int
    types: int
    tail_mass: np.ndarray
    class_bias: np.ndarray
    branch_bias: np.ndarray
    leaf: np.ndarray
    feature_rows: int
    class_weights: np.ndarray | None = None
    branch_weights: np.ndarray | None = None

    def choices(self, tokens: Tokens) -> Choices:
        rank = self.frequent.find(tokens.token)
        kind = np.where(rank >= 0, np.searchsorted(_FIRST_RANK, rank, side="right") - 1, HEAD_CLASSES + tokens.suffix % TAIL_CLASSES)
        ending = np.where((rank >= 0) & (rank < FLAT), tokens.token, tokens.suffix.astype(np.uint64))
        before = lambda values, back: np.where(tokens.place >= back, np.roll(values, back), _START)
        one, two = before(tokens.token, 1), before(tokens.token, 2)
        one_ending, two_ending = before(ending, 1), before(ending, 2)
        row = lambda h: (mixed(h) & np.uint64(self.feature_rows - 1)).astype(np.int32)
        skip, spread = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
        features = np.stack([row(one_ending), row(two_ending + skip), row(one * spread + two)])
        head = np.flatnonzero(rank >= 0)
        depth, place = DEPTHS[kind[head]], self.leaf[rank[head]] - _FIRST_RANK[kind[head]]
        found = []
        for level in range(DEPTHS.max()):
            deep = np.flatnonzero(depth > level)
            above, branch = np.divmod(place[deep] // MEMBERS ** (depth[deep] - level - 1), MEMBERS)
            found.append((head[deep], _FIRST_NODE[kind[head[deep]], level] + above, branch))
        token, node, branch = map(np.concatenate, zip(*found, strict=True))
        at_node = (node.astype(np.uint64) + np.uint64(1)) * spread
        return Choices(rank, kind, features, token, node, branch, np.stack([row(one[token] + at_node), row(two_ending[token] + skip + at_node)]))

    def log10_chances(self, choices: Choices) -> np.ndarray:
        """Of every token after those before it; for those that aren't frequent, without their smoothed count."""
        value = np.where(choices.rank >= 0, 0.0, -np.log10(self.tail_mass)[np.maximum(choices.kind - HEAD_CLASSES, 0)])
        for part in _batches(len(value)):
            value[part] += _log10_chance(self.class_weights, choices.features[:, part], self.class_bias, choices.kind[part])
        branches = np.zeros(len(choices.token))
        for part in _batches(len(branches)):
            branches[part] = _log10_chance(self.branch_weights, choices.branch_features[:, part], self.branch_bias[choices.node[part]], choices.branch[part])
        return value + np.bincount(choices.token, weights=branches, minlength=len(value))


def _batches(size: int) -> Iterator[slice]:
    return (slice(at, at + BATCH_TOKENS) for at in range(0, size, BATCH_TOKENS))


def _odds(weights: np.ndarray, features: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log odds of every choice, the largest of each row 0."""
    odds = bias + weights.take(features[0], axis=0)
    for rows in features[1:]:
        odds += weights.take(rows, axis=0)
    odds -= odds.max(axis=1, keepdims=True)
    return odds


def _log10_chance(weights: np.ndarray, features: np.ndarray, bias: np.ndarray, answer: np.ndarray) -> np.ndarray:
    """Log10 of the softmax at each row's answer."""
    odds = _odds(weights, features, bias)
    chosen = odds[np.arange(len(odds)), answer]
    return (chosen - np.log(np.exp(odds, out=odds).sum(axis=1))) / np.log(10)


class _Steps:
    """Gradient steps on one weight table, smaller for features with much change behind them."""

    def __init__(self, rows: int, width: int):
        self.weights, self.change = np.zeros((rows, width), dtype=np.float32), np.full(rows, 1e-6, dtype=np.float32)
        self.seen = np.zeros(rows, dtype=np.int64)

    def take(self, features: np.ndarray, bias: np.ndarray, answer: np.ndarray) -> None:
        wrong = _odds(self.weights, features, bias)
        np.exp(wrong, out=wrong)
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[np.arange(len(answer)), answer] -= 1
        flat = features.ravel()
        order = np.argsort(flat.astype(np.uint16), kind="stable")  # 16 bits at a time are sorted by radix
        order = order[np.argsort((flat >> 16).astype(np.uint16)[order], kind="stable")]
        rows = flat[order]
        starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        rows = rows[starts]
        pairs = wrong.take(order % len(answer), axis=0).view(np.complex64)  # adds two columns at a time
        slope = np.add.reduceat(pairs, starts, axis=0).view(np.float32)
        self.change[rows] += np.einsum("ij,ij->i", slope, slope)
        self.weights[rows] -= RATE * slope / np.sqrt(self.change[rows])[:, None]
        self.seen[rows] += np.diff(np.append(starts, len(flat)))


def _initial_model(counts: DataFrame) -> MaxentModel:
    """A model that knows the tokens' frequencies only."""
    level = F.floor(4 * F.log2("count"))
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("types"), F.sum("count").alias("tokens")).orderBy(F.desc("level")).collect()  # a few hundred rows
    least, room = 1 << 10, FREQUENT
    for r in levels:
        room -= r.types
        if room < 0:
            break
        least = r.level
    kept = counts.where(level >= least).select("token", "count", "tail_class").toArrow()
    frequent = FrequentTokens(kept["token"].to_numpy().view(np.uint64), kept["count"].to_numpy())
    mass = np.full(TAIL_CLASSES, SMOOTH)
    for r in counts.where(level < least).groupBy("tail_class").agg(F.sum(F.col("count") + F.lit(SMOOTH)).alias("mass")).collect():
        mass[r.tail_class] += r.mass
    leaves = np.full(_FIRST_RANK[-1], 1e-30)  # places that no token has
    leaves[: len(frequent.token) - 1] = frequent.count[:-1] + SMOOTH
    leaf = np.arange(len(leaves))
    by_token = np.argsort(kept["token"].to_numpy().view(np.uint64))
    ending = kept["tail_class"].to_numpy()[by_token[np.searchsorted(kept["token"].to_numpy().view(np.uint64)[by_token], frequent.token[:-1])]]
    for a, b in zip(_FIRST_RANK[:-1], np.minimum(_FIRST_RANK[1:], len(ending)), strict=True):
        if b > a:  # tokens with the same ending are neighbours, so that branches are worth learning
            leaf[a + np.argsort(ending[a:b], kind="stable")] = np.arange(a, b)
    leaves[leaf] = leaves.copy()
    trees = np.split(leaves, _FIRST_RANK[1:-1])
    nodes = np.concatenate([tree.reshape(MEMBERS**n, MEMBERS, -1).sum(axis=2) for tree, depth in zip(trees, DEPTHS, strict=True) for n in range(depth)])
    classes = np.concatenate([[tree.sum() for tree in trees], mass])
    tokens = sum(r.tokens for r in levels)
    return MaxentModel(
        frequent,
        tokens,
        sum(r.types for r in levels),
        mass,
        np.log(classes / classes.sum()).astype(np.float32),
        np.log(nodes / nodes.sum(axis=1, keepdims=True)).astype(np.float32),
        leaf[: len(frequent.token)].astype(np.int32),
        max(LEAST_FEATURE_ROWS, 1 << (8 * math.isqrt(tokens)).bit_length()),
    )


def train(docs: DataFrame, counts: DataFrame) -> MaxentModel:
    """Learn from all rows of ``docs`` (column ``text``), whose ``token_counts`` are ``counts``."""
    model = _initial_model(counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    width, blocks = CLASSES + MEMBERS, model.feature_rows // _BLOCK_ROWS
    tasks = model.tokens // max(TASK_TOKENS, TASK_TOKENS_PER_ROW * model.feature_rows) + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kinds, branches = _Steps(model.feature_rows, CLASSES), _Steps(model.feature_rows, MEMBERS)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = model.choices(read_tokens(chunk))
                for part in _batches(len(found.kind)):
                    kinds.take(found.features[:, part], model.class_bias, found.kind[part])
                for part in _batches(len(found.token)):
                    branches.take(found.branch_features[:, part], model.branch_bias[found.node[part]], found.branch[part])
        seen = np.stack([kinds.seen, branches.seen], axis=1).astype(np.float32)
        if seen.any():
            sums = np.concatenate([kinds.weights * seen[:, :1], branches.weights * seen[:, 1:], seen], axis=1)
            parts = np.split(sums, blocks)
            spread = int(seen.sum()) % math.isqrt(tasks)
            yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array([spread] * blocks, pa.int32()), pa.array([p.astype("<f4").tobytes() for p in parts])], ["block", "spread", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), dtype="<f4").astype(np.float64) for s in group["sums"])
        return pa.table({"block": group["block"][:1], "spread": group["spread"][:1], "sums": [total.astype("<f4").tobytes()]})

    schema = "block int, spread int, sums binary"
    steps = docs.select("text").coalesce(tasks).mapInArrow(learn, schema)
    summed = steps.groupBy("block", "spread").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    sums = np.zeros((model.feature_rows, width + 2), dtype=np.float32)
    for r in summed.select("block", "sums").toLocalIterator():  # the size of the model
        sums[r.block * _BLOCK_ROWS : (r.block + 1) * _BLOCK_ROWS] = np.frombuffer(bytes(r.sums), dtype="<f4").reshape(-1, width + 2)
    model.class_weights = sums[:, :CLASSES] / np.maximum(sums[:, width : width + 1], 1)
    model.branch_weights = sums[:, CLASSES:width] / np.maximum(sums[:, width + 1 :], 1)
    return model


def score(docs: DataFrame, model: MaxentModel, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row's whole text (null: empty).

    Both scores are log10 probabilities of the text with its end; ``base_score`` has the smoothed frequencies alone.
    ``counts`` are those the model was trained with.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rare_type = "array<struct<token:long,n:long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        base_total = np.log10(model.tokens + SMOOTH * (model.types + 1))
        log_count = np.log10(model.frequent.count + SMOOTH)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                tokens = read_tokens(chunk)
                found = model.choices(tokens)
                known = found.rank >= 0
                base, value = np.where(known, log_count[found.rank], 0.0), model.log10_chances(found)
                size = np.bincount(tokens.row, minlength=chunk.rows)
                total = lambda v: np.bincount(tokens.row, weights=v, minlength=chunk.rows)
                rare = np.flatnonzero(~known)
                rare = rare[np.lexsort((tokens.token[rare], tokens.row[rare]))]
                row, token = tokens.row[rare], tokens.token[rare]
                starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(rare)), dtype=bool), (row[1:] != row[:-1]) | (token[1:] != token[:-1]))))
                pairs = pa.StructArray.from_arrays([pa.array(token[starts].view(np.int64)), pa.array(np.diff(np.append(starts, len(rare))))], ["token", "n"])
                bounds = np.searchsorted(row[starts], np.arange(chunk.rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.rows),
                        pa.array(size),
                        pa.array(total(known).astype(np.int64)),
                        pa.array(total(base) - size * base_total),
                        pa.array(total(value)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs),
                    ],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    partly = picked.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare {rare_type}")
    partly = partly.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # numbers the rows for good
    rare = partly.select("row", F.explode("rare").alias("r")).select("row", "r.token", "r.n")
    found = rare.join(counts.select("token", "count"), "token", "left")
    rest = found.groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + F.lit(SMOOTH))).alias("more"),
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("more_known"),
    )
    more = F.coalesce("more", F.lit(0.0))
    return partly.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def held_out() -> Column:
    """A tenth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of those that aren't held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    learned = docs.where(~held_out())
    counts = token_counts(learned).checkpoint()
    model = train(learned, counts)
    return score(docs, model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
