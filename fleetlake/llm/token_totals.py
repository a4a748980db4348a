"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are never recounted. Each batch of inserted, deleted and recounted
documents is summed to one signed row per group and written below the batch's
name, each attempt in a folder of its own. A finished attempt has Spark's
``_SUCCESS`` file. Readers take one finished attempt of each batch, so a batch
that is retried, or run twice at once, counts once, and what an unfinished
attempt wrote is never read. Totals are the sum of what readers take.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.byte_pair import VOCABULARY, ByteBpe
from fleetlake.llm.text_arrays import blocks
from fleetlake.session import job_folder, list_folder, path_exists, reuse
from fleetlake.sources.tables import read_table

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens")
_CHANGE = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``n_tokens``, its number of byte-pair tokens (0 for a null text)."""
    ranks = docs.sparkSession.sparkContext.broadcast(ByteBpe.read(vocabulary))
    rest = [f for f in docs.schema.fields if f.name not in ("text", "n_tokens")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(ranks.value)
        for frame in frames:
            counts = [len(ids) for block in blocks(frame["text"]) for ids in bpe.encode(block)]
            yield frame[[f.name for f in rest]].assign(n_tokens=pd.Series(counts, index=frame.index, dtype="int64"))

    columns = [F.col(f"`{f.name}`") for f in rest]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest) + ", n_tokens long"
    return docs.select(*columns, F.col("text").cast("string").alias("text")).mapInPandas(run, schema)


def changes(rows: DataFrame, tokenizer: str, before: Column | None = None, after: Column | None = None) -> DataFrame:
    """Signed changes of documents whose token count goes from ``before`` to ``after``.

    Without ``before`` the documents are inserted, without ``after`` deleted,
    with both recounted. A null count is taken as 0. A document that moves to
    another source or language is deleted there and inserted here.
    """
    count = lambda c: F.lit(0) if c is None else F.coalesce(c, F.lit(0))
    return rows.select(
        F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), F.lit(tokenizer).alias("tokenizer"),
        F.lit(int(after is not None) - int(before is not None)).cast("long").alias("documents"),
        (count(after) - count(before)).cast("long").alias("tokens"),
    )


def _attempt(spark: SparkSession, store: str, batch: str) -> str | None:
    """The folder of the batch's first finished attempt."""
    folder = posixpath.join(store, batch)
    for name in sorted(list_folder(spark, folder)):
        if path_exists(spark, posixpath.join(folder, name, "_SUCCESS")):
            return posixpath.join(folder, name)
    return None


def commit_batch(changed: DataFrame, store: str, batch: str) -> bool:
    """Add the changes of ``batch`` to the totals in ``store``; False if they are there already."""
    spark, batch = changed.sparkSession, quote(batch, safe="")
    if _attempt(spark, store, batch):
        return False
    sums = changed.groupBy(*KEYS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])
    sums.write.parquet(posixpath.join(store, batch, uuid.uuid4().hex))
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` of every group that has any.

    A null source or language is a group of its own. An empty store gives no rows.
    """
    paths = [a for batch in list_folder(spark, store) if (a := _attempt(spark, store, batch))]
    rows = spark.read.schema(_CHANGE).parquet(*paths) if paths else spark.createDataFrame([], _CHANGE)
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("documents != 0 or tokens != 0")


def document_token_totals(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Totals of the ``documents`` table, maintained over three batches.

    Documents count from the moment they arrive, at four characters a token.
    Once they are tokenized the estimates are recounted, and documents without
    any token are taken out again.
    """
    store = job_folder(spark, "token_totals")
    docs = read_table(spark, folder, "documents")
    estimate = F.ceil(F.col("n_chars") / 4)
    commit_batch(changes(docs, VOCABULARY, after=estimate), store, "arrived")
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = reuse(count_tokens(docs.select("source", "lang", "n_chars", "text"), path))
    commit_batch(changes(counted, VOCABULARY, before=estimate, after=F.col("n_tokens")), store, "tokenized")
    commit_batch(changes(counted.where("n_tokens = 0"), VOCABULARY, before=F.col("n_tokens")), store, "empty")
    return token_totals(spark, store)
