"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each letter of a word from the letters before
it. Counts come from a bounded sample of labelled documents; every document is
then scored over its whole text, and the language with the lowest
cross-entropy per letter wins. A text that even the best model finds far less
likely than that language's own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import RunCache, TextBlock, blocks, mix
from fleetlake.sources.tables import read_table

ORDER = 4
#: Labelled documents per language that the models are fitted on, whole texts each.
SAMPLE_PER_LANGUAGE = 800
DISCOUNT = 0.75
#: A text is rejected when its cross-entropy exceeds its language's own mean by so many
#: standard deviations, and by so many nats per letter at least.
REJECT_DEVIATIONS, REJECT_NATS = 8.0, 1.0
UNKNOWN = "und"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, and its lower-case form."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in np.flatnonzero(letter[:0x20000]):
        if len(low := chr(i).lower()) == 1:
            lower[i] = ord(low)
    return letter, lower


def _grams(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each letter of each word and its end: hashes of the last 1, 2, ... ``ORDER`` signs; and the word's index."""
    sizes = ends - starts + 1
    word = np.repeat(np.arange(len(starts)), sizes)
    offset = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = starts[word] + offset
    padded = np.r_[codes.astype(np.uint64), np.uint64(0)]
    h = np.zeros(len(word), dtype=np.uint64)
    hashes = []
    for k in range(ORDER):  # sign k places back; 1 stands for the word's start, 2 for its end
        sign = np.where(offset - k < 0, np.uint64(1), np.where((at - k == ends[word]), np.uint64(2), padded[np.maximum(at - k, 0)] + np.uint64(3)))
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + sign + np.uint64(k))
        hashes.append(h)
    return hashes, word


def _contexts(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each sign of ``_grams``: hashes of the 0, 1, ... ``ORDER`` - 1 signs before it."""
    sizes = ends - starts + 1
    word = np.repeat(np.arange(len(starts)), sizes)
    offset = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = starts[word] + offset
    padded = np.r_[codes.astype(np.uint64), np.uint64(0)]
    h = np.full(len(word), 77, dtype=np.uint64)
    hashes = [h]
    for k in range(1, ORDER):
        sign = np.where(offset - k < 0, np.uint64(1), padded[np.maximum(at - k, 0)] + np.uint64(3))
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + sign + np.uint64(k))
        hashes.append(h)
    return hashes


def _sum_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new, inverse = np.unique(keys, return_inverse=True)
    total = np.zeros((len(new), rows.shape[1]))
    np.add.at(total, inverse, rows)
    return new, total


@dataclass
class CharacterModels:
    """Kneser-Ney models of all languages, side by side in arrays sorted by hash."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]  # by order: discounted share of each gram
    contexts: list[tuple[np.ndarray, np.ndarray]]  # by order: weight left to the shorter context
    signs: int
    limits: np.ndarray | None = None

    @staticmethod
    def fit(languages: list[str], counts: pd.DataFrame) -> CharacterModels:
        """From ``counts``: one row per language and longest gram, with ``n`` and the hashes ``g1``.. and ``c0``.. ."""
        column = {lang: i for i, lang in enumerate(languages)}
        rows = np.zeros((len(counts), len(languages)))
        rows[np.arange(len(counts)), counts["lang"].map(column).to_numpy()] = counts["n"]
        hashed = {name: counts[name].to_numpy(np.int64).view(np.uint64) for name in counts.columns if name[0] in "gc"}
        grams, contexts = [], []
        for k in range(ORDER, 0, -1):
            gram, first = np.unique(hashed[f"g{k}"], return_index=True)
            gram, seen = _sum_by(hashed[f"g{k}"], rows)
            context = hashed[f"c{k - 1}"][first]
            before, total = _sum_by(context, seen)
            _, kinds = _sum_by(context, (seen > 0).astype(float))
            at = np.searchsorted(before, context)
            with np.errstate(invalid="ignore", divide="ignore"):
                share = np.where(total[at] > 0, np.maximum(seen - DISCOUNT, 0) / total[at], 0)
                left = np.where(total > 0, DISCOUNT * kinds / total, 1)
            grams.append((gram, share))
            contexts.append((before, left))
            # a shorter gram counts once for each longer one that ends in it
            hashed = {name: values[first] for name, values in hashed.items()}
            rows = (seen > 0).astype(float)
        return CharacterModels(languages, grams[::-1], contexts[::-1], signs=len(grams[-1][0]) + 1)

    def costs(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Nats of each word under each language."""
        hashes, word = _grams(codes, starts, ends)
        befores = _contexts(codes, starts, ends)
        longest, first, inverse = np.unique(hashes[-1], return_index=True, return_inverse=True)
        p = np.full((len(longest), len(self.languages)), 1.0 / self.signs)
        for k in range(ORDER):
            for table, hashed, add in ((self.contexts[k], befores[k], False), (self.grams[k], hashes[k], True)):
                keys, values = table
                wanted = hashed[first]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                known = (keys[at] == wanted)[:, None]
                p = p + np.where(known, values[at], 0) if add else p * np.where(known, values[at], 1)
        nats = -np.log(p)[inverse]
        out = np.zeros((len(starts), len(self.languages)))
        for j in range(out.shape[1]):
            out[:, j] = np.bincount(word, nats[:, j], minlength=len(starts))
        return out


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    letter, lower = _letters()
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            for block in blocks(texts):
                starts, ends = block.runs(letter[block.codes])
                if not len(starts):
                    continue
                codes = lower[block.codes]
                hashes, _ = _grams(codes, starts, ends)
                befores = _contexts(codes, starts, ends)
                _, first, n = np.unique(hashes[-1], return_index=True, return_counts=True)
                out = {"lang": lang, "n": n} | {f"g{k + 1}": h[first].view(np.int64) for k, h in enumerate(hashes)}
                yield pd.DataFrame(out | {f"c{k}": h[first].view(np.int64) for k, h in enumerate(befores)})


_HASHES = [f"g{k + 1}" for k in range(ORDER)] + [f"c{k}" for k in range(ORDER)]


class _Scorer:
    """Costs of whole texts; costs of words seen lately are looked up."""

    def __init__(self, models: CharacterModels):
        self.models = models
        self.cache = RunCache(18, len(models.languages))

    def per_text(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter under each language, and the number of letters, of each text."""
        letter, lower = _letters()
        starts, ends = block.runs(letter[block.codes])
        codes = lower[block.codes]
        costs = self.cache.get(block.hashes(starts, ends, codes), lambda i: self.models.costs(codes, starts[i], ends[i]))
        sums = np.r_[np.zeros((1, costs.shape[1])), np.cumsum(costs, axis=0, dtype=np.float64)]
        at = block.per_text(starts)
        letters = np.r_[0, np.cumsum(ends - starts + 1)]
        n = letters[at[1:]] - letters[at[:-1]]
        return (sums[at[1:]] - sums[at[:-1]]) / np.maximum(n, 1)[:, None], n


def _by_language(models: CharacterModels, texts: DataFrame) -> pd.DataFrame:
    """Mean and deviation of each language's own cross-entropy over ``texts`` (lang, text)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(models)
        column = {lang: i for i, lang in enumerate(models.languages)}
        for frame in frames:
            at = 0
            for block in blocks(frame["text"]):
                costs, n = scorer.per_text(block)
                langs = frame["lang"].iloc[at : at + len(n)].tolist()
                at += len(n)
                own = costs[np.arange(len(n)), [column[x] for x in langs]]
                yield pd.DataFrame({"lang": langs, "cost": own})[n > 0]

    return (
        texts.mapInPandas(run, "lang string, cost double")
        .groupBy("lang").agg(F.avg("cost").alias("mean"), F.coalesce(F.stddev("cost"), F.lit(0.0)).alias("deviation"))
        .toPandas()
    )


def fit_models(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> CharacterModels | None:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``lang``); None if no row has letters and a language.

    About ``per_language`` documents of each language are taken, by the hash of
    their doc_id. Every fifth of them sets the rejection limits only.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per language
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["n"]))])
    spot = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    sample = rows.where(spot < share[F.col("lang")] * 1_000_000).select("lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(5)).alias("fold"))
    counts = (
        sample.where("fold != 0").select("lang", "text")
        .mapInPandas(_count, "lang string, n long, " + ", ".join(f"{h} long" for h in _HASHES))
        .groupBy("lang", *_HASHES).agg(F.sum("n").alias("n")).toPandas()
    )
    if counts.empty:
        return None
    models = CharacterModels.fit(sorted(counts["lang"].unique()), counts)
    own = _by_language(models, sample.where(F.col("lang").isin(models.languages) & (F.col("fold") == 0)).select("lang", "text")).set_index("lang")
    own = own.reindex(models.languages)
    fallback = own["mean"].mean() if own["mean"].notna().any() else np.log(models.signs)
    limits = own["mean"].fillna(fallback) + np.maximum(own["deviation"].fillna(0) * REJECT_DEVIATIONS, REJECT_NATS)
    models.limits = limits.to_numpy()
    return models


def _judge(models: CharacterModels | None, scorer: _Scorer | None, texts: pd.Series) -> pd.DataFrame:
    names = np.array([*(models.languages if models else []), UNKNOWN], dtype=object)
    best, score, rejected = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0, bool)]
    for block in blocks(texts):
        if not models:
            n = len(block.limits) - 1
            top, share, bad = np.full(n, -1), np.zeros(n), np.ones(n, dtype=bool)
        else:
            costs, n = scorer.per_text(block)
            low = costs.min(axis=1)
            top = np.where(n > 0, costs.argmin(axis=1), -1)
            share = np.where(n > 0, 1 / np.exp(10 * (low[:, None] - costs)).sum(axis=1), 0)
            bad = (n == 0) | (low > models.limits[costs.argmin(axis=1)])
        best.append(top), score.append(share), rejected.append(bad)
    return pd.DataFrame({"lang_pred": names[np.concatenate(best)], "score": np.concatenate(score), "rejected": np.concatenate(rejected)})


def predict_languages(docs: DataFrame, models: CharacterModels | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for each row of ``docs``.

    The score is the winning language's share when the likelihoods per letter
    are compared over ten letters. A null text, a text without letters, or any
    text when there are no models, gets ``und``, score 0 and is rejected. Of
    equally likely languages the first by name wins. Only ``text`` is read for
    the prediction; repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = shared.value and _Scorer(shared.value)
        for frame in frames:
            found = _judge(shared.value, scorer, frame["text"])
            found.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield found

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def in_known_language(docs: DataFrame, models: CharacterModels | None) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all their columns; texts are not moved."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("boolean")
    def accepted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value and _Scorer(shared.value)
        for text in texts:
            yield ~_judge(shared.value, scorer, text)["rejected"]

    return docs.where(accepted(F.col("text").cast("string")))


def held_out(doc_id: Column) -> Column:
    """Documents that the models never learn from: a quarter, by the checksum of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models fitted on the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    models = fit_models(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, models).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
