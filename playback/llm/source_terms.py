"""How the words of each source of a language differ from those of its other sources.

Terms are runs of ASCII letters and of all characters beyond ASCII, with A-Z in lower case. Each task counts
the terms of some megabytes of text at once: a term of up to 8 bytes is packed into one 64-bit word, one of up
to 16 into two, and these words are sorted by radix and counted as runs. Longer terms are sorted as bytes, in
buckets of similar length. Only the counts leave the task.

A language keeps the terms that occur in at least ``min_documents`` of its documents. Each source gives every
kept term a smoothed share ``p = 1 + floor(10**9 * (count + 1) / (total + terms))``; the language as a whole gives
a share ``q`` in the same way. The divergence ``floor((p - q)**2 / q)`` is summed over all terms to compare two sources, and
ranks the terms that a source uses more than its language does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playback.llm.tables import table
from playback.llm.text_arrays import LOWER, Chunk, chunks, runs
from playback.plans.workspace import staged

#: Text whose terms are sorted together: the more, the fewer partial counts leave a task.
COUNT_BYTES = 8 << 20
#: Term counts of one language that one task compares.
COMPARED_ROWS = 200_000
#: Cells of the table of terms by sources that is compared at once.
COMPARED_CELLS = 1 << 20

_SEPARATOR = np.ones(256, dtype=bool)
_SEPARATOR[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

_COUNTS = "lang string, source string, term string, count long, documents long"


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by unsigned 64-bit ``words``, the most significant first, 16 bits at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed_words(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each ``start`` as one number that sorts as they do; ``data`` has 8 more bytes at its end."""
    eight = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    unused = (8 * (8 - np.clip(size, 1, 8))).astype(np.uint64)
    return np.where(size > 0, (eight[start].astype(np.uint64) >> unused) << unused, np.uint64(0))


def _run_counts(keys: list[np.ndarray], row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, size and number of distinct ``row`` values of each run of equal sorted ``keys``."""
    first = runs(*keys)
    if not len(first):
        return first, first, first
    new_row = np.zeros(len(row), dtype=np.int64)
    new_row[runs(*keys, row)] = 1
    return first, np.diff(np.append(first, len(row))), np.add.reduceat(new_row, first)


def _terms_of(chunk: Chunk, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Group, term, count and documents of all terms in a chunk; ``group`` numbers its rows."""
    data = np.concatenate((LOWER[chunk.data], np.zeros(16, dtype=np.uint8)))
    start, end = chunk.split(_SEPARATOR)
    size, row = end - start, chunk.row_of(start)
    for words, least, most in ((1, 1, 8), (2, 9, 16)):
        some = np.flatnonzero((size >= least) & (size <= most))
        keys = [packed_words(data, start[some] + 8 * k, size[some] - 8 * k) for k in range(words)]
        of = group[row[some]]
        order = radix_order([of.astype(np.uint64), *keys])
        keys, of = [k[order] for k in keys], of[order]
        first, count, documents = _run_counts([of, *keys], row[some][order])
        packed = np.stack([k[first] for k in keys], axis=1).astype(">u8")
        terms = packed.view(f"S{8 * words}").reshape(-1) if len(first) else []
        yield of[first], pa.array(terms, pa.binary()), count, documents
    length = np.log2(np.maximum(size, 1)).astype(np.int64)
    text = data.tobytes()
    for bucket in np.unique(length[size > 16]).tolist():
        some = np.flatnonzero((size > 16) & (length == bucket))
        found = sorted(zip(group[row[some]].tolist(), map(text.__getitem__, map(slice, start[some], end[some])), row[some].tolist(), strict=True))
        of, terms, rows = zip(*found, strict=True)
        new = np.array([i == 0 or found[i][:2] != found[i - 1][:2] for i in range(len(found))])
        run = np.cumsum(new)
        first, count, documents = _run_counts([run], np.array(rows))
        yield np.array(of)[first], pa.array([terms[i] for i in first], pa.binary()), count, documents


def term_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``lang, source, term, count, documents`` for the terms of every source of every language.

    Null languages, sources and texts are empty. Every source also has a row with an empty term and no count, so that
    one without any term is known too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
            code = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            for chunk in chunks(batch.column(2), COUNT_BYTES):
                group = code[chunk.first : chunk.first + chunk.rows]
                present = np.unique(group)
                nothing = np.zeros(len(present), dtype=np.int64)
                for of, terms, count, documents in [(present, pa.array([b""] * len(present)), nothing, nothing), *_terms_of(chunk, group)]:
                    yield pa.RecordBatch.from_arrays(
                        [
                            lang.dictionary.take(pa.array(of // len(source.dictionary))),
                            source.dictionary.take(pa.array(of % len(source.dictionary))),
                            terms.cast(pa.string()),
                            pa.array(count, pa.int64()),
                            pa.array(documents, pa.int64()),
                        ],
                        ["lang", "source", "term", "count", "documents"],
                    )

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], F.col(text_col).alias("text"))
    return named.mapInArrow(run, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def kept_counts(counts: DataFrame, min_documents: int) -> DataFrame:
    """The rows of terms that occur in enough documents of their language; one row of each such term is ``leading``."""
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.min("source").alias("leader"))
        .where(F.col("documents") >= min_documents)
    )
    return counts.drop("documents").join(kept, ["lang", "term"]).select("lang", "source", "term", "count", (F.col("source") == F.col("leader")).alias("leading"))


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / (total + terms))``, exact up to counts of 10**15 by long division."""
    whole, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // (total + terms), rest % (total + terms)
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_sources(part: pa.Table, top_terms: int) -> pa.Table:
    """Divergences of some terms of one language: summed for each pair of sources, and of the terms that a source prefers.

    ``part`` has a row without a term for each source, with its total count, and the rows of counted terms. No more
    than ``top_terms`` of these can be among the best of a source, so only they are returned.
    """
    lang, terms = part["lang"][0].as_py(), part["terms"][0].as_py()
    is_source = part["term"].is_null().to_numpy()
    sources = part.filter(pa.array(is_source)).sort_by("source")
    names, total = sources["source"].combine_chunks(), sources["count"].to_numpy()
    counted = part.filter(pa.array(~is_source))
    term = counted["term"].combine_chunks().dictionary_encode()
    at_source = pa.compute.index_in(counted["source"], names).to_numpy()
    order = np.argsort(term.indices.to_numpy(), kind="stable")
    at_term, at_source, count = term.indices.to_numpy()[order], at_source[order], counted["count"].to_numpy()[order]
    pairs = np.zeros((len(names), len(names)), dtype=np.int64)
    preferred = [(np.zeros(0, np.int64),) * 3]
    step = max(COMPARED_CELLS // max(len(names), 1), 1)
    for low in range(0, len(term.dictionary), step):
        high = min(low + step, len(term.dictionary))
        here = slice(*np.searchsorted(at_term, (low, high)))
        cells = np.zeros((len(names), high - low), dtype=np.int64)
        cells[at_source[here], at_term[here] - low] = count[here]
        p = shares(cells, total[:, None], terms)
        q = shares(cells.sum(axis=0), total.sum(), terms)
        for source in range(len(names)):
            pairs[source] += divergence(p[source], p).sum(axis=1)
        source, at = np.nonzero((cells > 0) & (p > q))
        preferred.append((source, at + low, divergence(p[source, at], q[at])))
    source, at, value = (np.concatenate(c) for c in zip(*preferred, strict=True))
    best = pa.table({"source": source, "value": value, "item": term.dictionary.take(pa.array(at)).cast(pa.string())})
    best = best.sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
    source = best["source"].to_numpy()
    best = best.filter(pa.array(np.arange(len(source)) - np.searchsorted(source, source) < top_terms))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    rows = len(one) + best.num_rows
    return pa.table(
        {
            "lang": pa.array([lang] * rows, pa.string()),
            "source": names.take(pa.array(np.concatenate((one, best["source"].to_numpy())))),
            "part": pa.array(["pair"] * len(one) + ["term"] * best.num_rows, pa.string()),
            "item": pa.chunked_array([names.take(pa.array(other)), *best["item"].chunks], pa.string()),
            "value": np.concatenate((pairs[one, other], best["value"].to_numpy())),
        }
    )


def source_divergence(docs: DataFrame, text_col: str = "text", min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and what it prefers.

    Rows of part ``pair`` name every other source of the language; those of part ``term`` the ``top_terms`` terms with the
    greatest divergence among those that the source uses more than its language. Ranks start at 1, with the
    greatest value first and ties in the order of their UTF-8 bytes. A language without kept terms has pairs of value 0.
    Repeated rows count as often as they occur; an empty table gives no rows. The counts and the terms kept are staged, as
    several steps read them. Terms are compared in parts of about ``COMPARED_ROWS`` counts, whose sums are then added.
    """
    counts = staged(term_counts(docs, text_col), "term-counts")
    kept = staged(kept_counts(counts, min_documents), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count_if("leading").alias("terms"), F.floor(F.count(F.lit(1)) / COMPARED_ROWS).alias("more_parts"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("count"))
    known = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
    sources = (
        counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", F.lit(None).cast("string").alias("term"), known("count"), known("terms"), F.explode(F.sequence(F.lit(0).cast("long"), known("more_parts"))).alias("dealt"))
    )
    terms = kept.join(sizes, "lang").select(
        "lang", "source", "term", "count", "terms", F.pmod(F.xxhash64("term"), F.col("more_parts") + 1).alias("dealt")
    )
    compared = sources.unionByName(terms).groupBy("lang", "dealt").applyInArrow(
        lambda part: compare_sources(part, top_terms), "lang string, source string, part string, item string, value long"
    )
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    added = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return added.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the documents."""
    return source_divergence(table(spark, tables_dir, "documents"))
