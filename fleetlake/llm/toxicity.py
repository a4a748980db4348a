"""Toxic documents by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, one on the words that toxic text
uses far more often. Both end in the same ordinary text, so plain language
compresses alike with either, and a window costs fewer bytes with the toxic
dictionary only where it holds something toxic. A window is one word inside a
fixed frame of ordinary text: compressors store very short inputs as they are,
and a frame keeps them out of that case. Document scores come from the windows'
byte differences by a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import RunCache, TextBlock, ascii_words, blocks
from fleetlake.sources.tables import read_table

#: Labelled documents the dictionaries and the curve are fitted on, whole texts each.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 2000, 4000
#: A stem marks toxic text if so many times the share of documents have it there, in so many different places.
LIFT, CONTEXTS = 8.0, 6
SHORTEST_STEM, LONGEST_STEM = 4, 12
TOXIC_BYTES, ORDINARY_BYTES, WHOLE_WORDS = 4096, 32768, 100
PREDICT_FROM = 0.7


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _trained(samples: list[bytes], size: int, segment: int, match: int) -> bytes:
    """A trained dictionary's content; the samples themselves if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=match).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples
        return b" ".join(samples)[-size:].rjust(64)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=4, strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _starts(word: bytes) -> list[bytes]:
    """The word's beginnings, itself included: one stem can stand before many endings."""
    return [word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)]


def marking_stems(toxic: list[str], ordinary: list[str]) -> set[bytes]:
    """Word beginnings over-represented in toxic text, in many contexts (copies of one text repeat theirs)."""
    plain = Counter(s for text in ordinary for s in {s for w in set(_words(text)) for s in _starts(w)})
    marked = Counter(s for text in toxic for s in {s for w in set(_words(text)) for s in _starts(w)})
    high = {s for s, n in marked.items() if n * (len(ordinary) + 1) >= LIFT * (plain[s] + 0.5) * len(toxic)}
    followed = defaultdict(set)
    for text in toxic:
        words = _words(text)
        for word, then in zip(words, [*words[1:], b""]):
            for stem in _starts(word):
                if stem in high:
                    followed[stem].add((word, then))
    least = max(CONTEXTS, len(toxic) // 50)
    return {s for s, then in followed.items() if len(then) >= least}


@dataclass
class CompressionModel:
    """Contents of both dictionaries, and the curve from a document's features to its score."""

    toxic: bytes
    ordinary: bytes
    frame: tuple[bytes, bytes]
    weights: np.ndarray | None = None

    @staticmethod
    def train(toxic: list[str], ordinary: list[str]) -> CompressionModel:
        plain = [text.encode().lower()[i : i + 256] for text in ordinary for i in range(0, len(text), 256)]
        base = _trained(plain[:: len(plain) // 100_000 + 1], ORDINARY_BYTES, 48, 8)
        marks = marking_stems(toxic, ordinary)
        marked = [[w for w in _words(text) if not marks.isdisjoint(_starts(w))] for text in toxic]
        own = _trained([b" " + b" ".join(words) + b" " for words in marked if words], TOXIC_BYTES, 16, 6)
        # training picks segments that may cut a word: the most widespread ones follow whole
        spread = Counter(w for words in marked for w in set(words)).most_common(WHOLE_WORDS)
        own += b" " + b" ".join(w for w, _ in sorted(spread, key=lambda x: (-x[1], x[0]))) + b" "
        other = _trained(plain[:: len(plain) // 20_000 + 1], TOXIC_BYTES, 16, 6)
        size = min(len(own), len(other))
        frame = base[-300:-260] + b" ", b" " + base[-200:-160]
        return CompressionModel(own[-size:] + base, other[-size:] + base, frame)


FEATURES = 5


class _Scorer:
    def __init__(self, model: CompressionModel):
        self.model = model
        self.ordinary, self.toxic = _compressor(model.ordinary), _compressor(model.toxic)
        self.cache = RunCache(19, 1)

    def _saved(self, words: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each word's window."""
        before, after = self.model.frame
        windows = [before + word + after for word in words]
        return np.array([[len(self.ordinary.compress(w)) - len(self.toxic.compress(w))] for w in windows], dtype=np.float32)

    def features(self, block: TextBlock) -> np.ndarray:
        starts, ends, hashes = ascii_words(block)
        saved = self.cache.get(hashes, lambda at: self._saved(
            [block.joined[s:e].encode().lower() for s, e in zip(starts[at].tolist(), ends[at].tolist())]
        ))[:, 0]
        at = block.per_text(starts)
        out = np.zeros((len(at) - 1, FEATURES))
        for i in range(len(out)):
            own, seen = saved[at[i] : at[i + 1]], hashes[at[i] : at[i + 1]]
            high = own >= 2
            if high.any():
                _, first = np.unique(seen[high], return_index=True)
                top = np.sort(own[high][first])[::-1]
                share = len(top) / len(own)
                out[i] = min(top[0], 8), min(top[:3].sum(), 24) / 3, np.log1p(len(top)), np.log1p((top >= 3).sum()), np.log1p(100 * share)
        return out


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> CompressionModel | None:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers; None unless both labels occur.

    About ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` documents are taken, by the
    hash of their doc_id. Two thirds train the dictionaries, the rest the curve.
    """
    rows = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, min(1.0, TOXIC_SAMPLE / sizes[1])).otherwise(min(1.0, ORDINARY_SAMPLE / sizes[0]))
    spot = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    # the chosen labels are few by construction, so they go to the texts and no text is moved
    chosen = F.broadcast(rows.where(spot < share * 1_000_000))
    texts = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    sample = texts.select("text", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("fold")).toPandas()
    # a fixed order, so that a repeated run trains the same dictionaries
    sample = sample.sort_values(["fold", "toxic", "text"], ignore_index=True)
    train = sample[sample["fold"] != 0]
    if train["toxic"].nunique() < 2:
        train = sample
    if train["toxic"].nunique() < 2:
        return None
    model = CompressionModel.train(train["text"][train["toxic"] == 1].tolist(), train["text"][train["toxic"] == 0].tolist())
    fresh = sample[sample["fold"] == 0]
    if fresh["toxic"].nunique() < 2:
        fresh = sample
    scorer = _Scorer(model)
    x = np.concatenate([scorer.features(block) for block in blocks(fresh["text"])])
    model.weights = _fit_curve(x, fresh["toxic"].to_numpy(dtype=float))
    return model


def score_toxicity(docs: DataFrame, model: CompressionModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` for each row of ``docs``.

    Only the whole ``text`` is read. Null, empty and wordless texts score as a
    text without any toxic window. Without a model every score is 0. Repeated
    rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        scorer = model and _Scorer(model)
        for frame in frames:
            if not len(frame):
                continue
            if scorer is None:
                score = np.zeros(len(frame))
            else:
                x = np.concatenate([scorer.features(block) for block in blocks(frame["text"])])
                score = 1 / (1 + np.exp(-np.clip(np.c_[np.ones(len(x)), x] @ model.weights, -30, 30)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": score, "predicted": (score >= PREDICT_FROM).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id long, score double, predicted int"
    )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by the checksum of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, fitted on the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
