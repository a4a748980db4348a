"""How the sources of a language differ in the words they use.

Each pair of sources is compared over the whole vocabulary, but not term by
term. Terms that all sources use equally often are one entry with a length,
and the entries are ordered so that each source's counts form long runs. A
pair is then compared once for each stretch in which both counts stay the
same, and the result is multiplied by the stretch's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.session import reuse
from fleetlake.sources.tables import read_table

#: Every share of the vocabulary is a whole number of this many parts, so that all arithmetic is exact.
PARTS = 1_000_000_000
#: Term counts held by a task before they are handed on.
HELD_TERMS = 500_000
#: Bytes of a long text that are cut into terms at once.
SLICE = 1 << 20
#: Counts held by one block of the vocabulary (entries times sources).
BLOCK_CELLS = 1 << 19
#: Sources of all languages that are sent to every executor; more are joined by shuffles.
SENT_GROUPS = 50_000

#: Terms are runs of ASCII letters, taken in lower case, and bytes of other characters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Text columns of a frame for Spark, which does not take pandas' own string arrays from grouped functions.
_TEXTS = dict.fromkeys(("lang", "source", "item"), object)


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded stretch at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE) if len(text) - start > SLICE else len(text)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, summed over as many documents as fit in memory."""
    sums: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in sums.items():
            size = len(counts)
            yield pa.RecordBatch.from_arrays([
                pa.repeat(lang, size), pa.repeat(source, size), pa.array(list(counts), pa.binary()).cast(pa.string()),
                pa.array(np.fromiter(counts.values(), np.int64, size)), pa.array(np.fromiter(map(documents.__getitem__, counts), np.int64, size)),
            ], ["lang", "source", "term", "n", "documents"])
        sums.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            counts, documents = sums.setdefault((lang, source), (Counter(), Counter()))
            before = len(counts)
            seen: set[bytes] = {b""}  # the empty term marks the source, which may have no other
            counts[b""] += 0
            for terms in _slices(text.translate(_TERM_BYTES)):
                counts.update(terms)
                seen.update(terms)
            documents.update(seen)
            held += len(counts) - before
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (n + 1) / (total + terms)), in whole numbers of any size."""
    wide = ((n + 1).cast("decimal(19,0)") * F.lit(PARTS).cast("decimal(10,0)")).cast("decimal(38,0)")
    exact = F.call_function("div", wide, (total + terms).cast("decimal(38,0)"))
    fits = n < (1 << 63) // PARTS - 1  # in 64 bits, which is several times faster
    return F.lit(1) + F.when(fits, F.call_function("div", (n + 1) * PARTS, total + terms)).otherwise(exact)


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """As ``_share``, for counts of a block; the few different ones are divided as Python integers."""
    different, at = np.unique(counts, return_inverse=True)
    return np.array([1 + PARTS * (int(c) + 1) // (total + terms) for c in different], dtype=np.int64)[at]


def _compare_block(entries: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every ordered pair of a language's sources over one block of its vocabulary."""
    names = groups["source"].to_numpy()
    size, lengths = len(names), entries["terms"].to_numpy()
    place = pd.Series(np.arange(size), index=names)
    counts = np.zeros((len(entries), size), dtype=np.int64)
    rows = np.repeat(np.arange(len(entries)), [len(u) for u in entries["uses"]])
    uses = [use for uses in entries["uses"] for use in uses]
    counts[rows, place[[u["source"] for u in uses]].to_numpy()] = [u["n"] for u in uses]

    # the source with the most use of the vocabulary sorts first, so that the others' zeros lie together
    order = np.lexsort(counts[:, np.argsort(np.count_nonzero(counts, axis=0), kind="stable")].T)
    counts, ends = counts[order], np.cumsum(lengths[order])
    starts_at, shares = [], []
    for k, (total, terms) in enumerate(zip(groups["total"], groups["vocabulary"])):
        column = counts[:, k]
        starts = np.r_[0, np.flatnonzero(column[1:] != column[:-1]) + 1]
        starts_at.append(starts)
        shares.append(_shares(column[starts], int(total), int(terms)))

    before = np.r_[0, ends]
    a, b, value = [], [], []
    for i in range(size):
        for j in range(i + 1, size):
            cuts = np.union1d(starts_at[i], starts_at[j])
            length = np.diff(np.r_[before[cuts], ends[-1]])
            p = shares[i][np.searchsorted(starts_at[i], cuts, "right") - 1]
            q = shares[j][np.searchsorted(starts_at[j], cuts, "right") - 1]
            square = (p - q) ** 2
            a += [names[i], names[j]]
            b += [names[j], names[i]]
            value += [int((square // q * length).sum()), int((square // p * length).sum())]
    return pd.DataFrame({"lang": groups["language"].iloc[0], "source": a, "item": b, "value": np.array(value, dtype=np.int64)}).astype(_TEXTS)


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Differences between the sources of each language, and the terms that set each source apart.

    Reads ``text``, ``lang`` and ``source`` of ``docs``, a null as ''. Terms
    are runs of letters, of which only A-Z are lower-cased, and characters
    beyond ASCII. A language's vocabulary of V terms are those in at least
    ``least_documents`` of its documents. A source's share of a term that it
    uses n times, of N uses of the vocabulary, is
    ``1 + floor(10^9 (n + 1) / (N + V))``, and two shares differ by
    ``floor((p - q)^2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, by value, then by item). Part ``pair``: the item is another source
    of the language, with share q, and the value is summed over the vocabulary
    (0 if it is empty). Part ``term``: the item is a term the source uses more
    than the language as a whole, with share q; up to ``top_terms`` of them.
    Repeated rows count as documents of their own; empty texts only make their
    source known; an empty table gives no rows; other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counted = docs.select(text("lang"), text("source"), F.encode(text("text"), "UTF-8").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long"
    )
    # dealt out by term once, for both sums; a term's uses are at most as many as the language has sources
    sums = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    vocabulary = reuse(
        sums.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses"))
        .where((F.col("documents") >= least_documents) | (F.col("term") == "")).drop("documents")
    )
    kept = vocabulary.where("term != ''")
    uses = vocabulary.select("lang", "term", "lang_n", F.inline("uses"))
    of_language = Window.partitionBy("lang")
    groups = reuse(
        uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary")), "lang", "left").fillna(0, ["vocabulary"])
        .withColumn("lang_total", F.sum("total").over(of_language)).withColumn("sources", F.count(F.lit(1)).over(of_language))
    )
    known = F.broadcast(groups) if groups.count() <= SENT_GROUPS else groups

    blocks = F.ceil(F.col("vocabulary") * F.col("sources") / BLOCK_CELLS)
    entries = (
        kept.groupBy("lang", "uses").agg(F.count(F.lit(1)).alias("terms"))
        .join(known.select("lang", blocks.alias("blocks")).distinct(), "lang")
        .select("lang", F.pmod(F.xxhash64("uses"), "blocks").alias("block"), "uses", "terms")
    )
    columns = groups.withColumnRenamed("lang", "language").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(blocks, F.lit(1)) - 1)))

    def compare(entries: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        if entries.empty or groups.empty:
            return pd.DataFrame({"lang": [], "source": [], "item": [], "value": np.zeros(0, np.int64)}).astype(_TEXTS)
        return _compare_block(entries, groups)

    divergence = entries.groupBy("lang", "block").cogroup(columns.groupBy("language", "block")).applyInPandas(
        compare, "lang string, source string, item string, value long"
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source").join(others, "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
        .union(divergence).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )

    p, q = F.col("p"), F.col("q")
    terms = (
        uses.where("n > 0").join(known, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"),
                _share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p"), _share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("q"))
        .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of each language in the ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
