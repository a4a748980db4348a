"""Mixing documents so that each domain reaches its target share of the tokens.

A document's domain is not known for certain. A classifier fitted on a labelled
table gives each document a probability for every domain, and its tokens count
towards all of them in that proportion. Non-negative rates, how often each
document should be used, are then fitted by projected-gradient least squares:
every step sums the expected tokens of each domain over all documents, and
moves each document's rate by how far its own domains are off target.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import TextBlock, ascii_words, blocks
from fleetlake.session import reuse
from fleetlake.sources.tables import read_table

#: Labelled documents that the classifier is fitted on, whole texts each.
SAMPLE = 8000
LETTER_BUCKETS = 96
STEPS, TOLERANCE = 60, 1e-4
#: Target share of the tokens by domain: language, and whether the text is good prose.
TARGETS = {
    "en/good": 0.52, "fr/good": 0.14, "de/good": 0.14, "es/good": 0.10,
    "en/poor": 0.06, "fr/poor": 0.02, "de/poor": 0.01, "es/poor": 0.01,
}


def text_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Per text: shares of its characters by hashed code point, word length and size; and its number of words."""
    texts = len(block.limits) - 1
    owner = np.repeat(np.arange(texts), np.diff(block.limits))
    bucket = np.where(block.codes < 64, block.codes, 64 + block.codes % (LETTER_BUCKETS - 64)).astype(np.int64)
    counts = np.bincount(owner * LETTER_BUCKETS + bucket, minlength=texts * LETTER_BUCKETS).reshape(texts, LETTER_BUCKETS)
    starts, _, _ = ascii_words(block)
    words = np.diff(block.per_text(starts))
    chars = np.maximum(counts.sum(axis=1), 1)
    return np.c_[np.sqrt(counts / chars[:, None]), np.log1p(chars / np.maximum(words, 1)), np.log1p(words)], words


@dataclass
class DomainModel:
    """Multinomial logistic regression on standardised text features."""

    domains: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        z = np.c_[np.ones(len(features)), (features - self.mean) / self.scale] @ self.weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    @staticmethod
    def fit(features: np.ndarray, labels: np.ndarray, steps: int = 400) -> DomainModel:
        domains = sorted(set(labels))
        model = DomainModel(domains, features.mean(axis=0), features.std(axis=0) + 1e-3, np.zeros((features.shape[1] + 1, len(domains))))
        x = np.c_[np.ones(len(features)), (features - model.mean) / model.scale]
        y = (labels[:, None] == np.array(domains)[None, :]).astype(float)
        rate = 1 / (0.5 * np.linalg.norm(x, 2) ** 2 / len(x) + 1e-3)
        ahead, last = model.weights, model.weights
        for k in range(steps):  # accelerated gradient steps
            model.weights = ahead
            slope = x.T @ (model.posteriors(features) - y) / len(x) + 1e-4 * ahead
            new = ahead - rate * slope
            ahead, last = new + k / (k + 3) * (new - last), new
        model.weights = last
        return model


def fit_domains(docs: DataFrame, labelled: DataFrame) -> DomainModel | None:
    """Fit on ``labelled`` (``doc_id``, ``domain``) and the texts in ``docs``; None without a labelled text.

    About ``SAMPLE`` documents are taken, by the hash of their doc_id.
    """
    labelled = labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain")
    share = min(1.0, SAMPLE / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for block in blocks(frame["text"]):
                x, _ = text_features(block)
                yield pd.DataFrame({"domain": frame["domain"].iloc[at : at + len(x)].to_numpy(), "x": list(x)})
                at += len(x)

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("domain", "text").where("text is not null").mapInPandas(run, "domain string, x array<double>").toPandas()
    return DomainModel.fit(np.stack(sample["x"]), sample["domain"].to_numpy(dtype=str)) if len(sample) else None


def _rates(p: np.ndarray, misses: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the steps taken so far: from 1, down the slope of ``misses``, never below 0."""
    rate, last = np.ones(len(p)), np.ones(len(p))
    ahead = rate
    for k, miss in enumerate(misses):
        new = np.maximum(ahead - p @ miss, 0)
        ahead, last = np.maximum(new + k / (k + 3) * (new - last), 0), new
    return ahead


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], keep: str = "") -> DataFrame:
    """Rates at which to use documents so that domains reach their ``targets`` (shares of all tokens).

    ``docs`` has ``doc_id`` and ``text``, ``labelled`` has ``doc_id`` and
    ``domain``. Returns ``doc_id``, ``n_tokens`` (words), ``domain`` (the
    likeliest), ``rate`` and ``copies``, a whole number that equals the rate on
    average and is fixed by the doc_id. The mixture is made just large enough
    that domains ending in ``keep`` need not shrink, and their documents have one
    copy at least; with an empty ``keep`` it keeps its size. Targets of domains without labels are shared out among the
    others. Texts without words have rate 1 and no domain; without any labelled
    text so have all documents. Repeated rows each get a row.
    """
    model = fit_domains(docs, labelled)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def classify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for block in blocks(frame["text"]):
                x, words = text_features(block)
                p = shared.value.posteriors(x) if shared.value else np.zeros((len(x), 1))
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[at : at + len(x)].to_numpy(), "n_tokens": words, "p": list(p)})
                at += len(x)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    members = reuse(texts.mapInPandas(classify, "doc_id long, n_tokens long, p array<double>"))
    domains = model.domains if model else []
    misses: list[np.ndarray] = []

    def expected(steps: list[np.ndarray]) -> np.ndarray:
        """Expected tokens of each domain at the rates after ``steps``."""
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(domains))
            for frame in frames:
                if len(frame):
                    p = np.stack(frame["p"])
                    total += (_rates(p, steps) * frame["n_tokens"].to_numpy()) @ p
            yield pd.DataFrame({"domain": np.arange(len(domains)), "tokens": total})

        sums = members.where("n_tokens > 0").mapInPandas(run, "domain int, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens"))
        total = np.zeros(len(domains))
        for row in sums.collect():
            total[row["domain"]] = row["tokens"]
        return total

    now = expected([]) if domains else np.zeros(0)
    if now.sum() > 0:
        share = np.array([targets.get(d, 0.0) for d in domains])
        share = share / share.sum() if share.sum() > 0 else now / now.sum()
        whole = now.sum()
        if keep:
            whole = max([whole, *(n / s for n, s, d in zip(now, share, domains) if s > 0 and d.endswith(keep))])
        # documents of a domain hold its share of the tokens, so the slope is scaled by that share
        lift = 1 / np.maximum(now / now.sum(), 1e-3)
        for _ in range(STEPS):
            miss = (now - share * whole) / whole
            if np.abs(miss).max() < TOLERANCE:
                break
            misses.append(miss * min(1.0, 4 / len(domains)) * np.minimum(lift, 4))
            now = expected(misses)

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*domains, None], dtype=object)
        for frame in frames:
            if len(frame):
                p, some = np.stack(frame["p"]), (frame["n_tokens"] > 0).to_numpy() & bool(domains)
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"], "n_tokens": frame["n_tokens"],
                    "domain": names[np.where(some, p.argmax(axis=1), len(domains))],
                    "rate": np.where(some, _rates(p, misses), 1.0) if domains else 1.0,
                })

    rates = members.mapInPandas(finish, "doc_id long, n_tokens long, domain string, rate double")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    least = F.when(F.col("domain").endswith(keep), 1).otherwise(0) if keep else F.lit(0)
    return rates.withColumn("copies", F.greatest(F.floor(F.col("rate") + chance), F.coalesce(least, F.lit(0))).cast("int"))


def quality_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` (language and quality) of the labelled documents."""
    quality = F.when(F.col("quality") == 1, "good").otherwise("poor")
    return docs.where("lang is not null").select("doc_id", "lang").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").select(
        "doc_id", F.concat_ws("/", "lang", quality).alias("domain")
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for every document that bring languages and qualities to ``TARGETS``."""
    docs = read_table(spark, folder, "documents")
    return mix_to_targets(docs, quality_domains(docs, read_table(spark, folder, "labels")), TARGETS, keep="/good")
