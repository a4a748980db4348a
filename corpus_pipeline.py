"""From raw documents to token ids for training a language model.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; it is
written as Parquet below the shared checkpoint folder and read again as the
next stage's ``docs``, so a lost executor never repeats an earlier stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.byte_pair import VOCABULARY, encode_documents
from fleetlake.llm.exact_duplicates import exact_duplicates
from fleetlake.llm.language_id import fit_models, in_known_language
from fleetlake.llm.near_duplicates import near_duplicates
from fleetlake.llm.source_mixing import TARGETS, mix_to_targets, quality_domains
from fleetlake.session import job_folder, reuse
from fleetlake.sources.tables import read_table

BROADCAST_IDS = 1_000_000  # eight bytes each


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts, texts without letters, and texts unlike any language of the labelled documents; repeated rows all stay."""
    return in_known_language(docs, fit_models(docs))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row in ``__row``, the same whenever it is computed.

    The key is the doc_id where a single row has it. Rows without a doc_id, and
    rows that share one, are known by a hash of doc_id and text; of those that
    are equal in both, one is left.
    """
    shared = reuse(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("doc_id is null or rows > 1").select(F.col("doc_id").alias("_id")))
    number = shared.count()
    if not number:
        return docs.withColumn("__row", F.col("doc_id").cast("long"))
    ids = F.broadcast(shared) if number <= BROADCAST_IDS else shared
    same = docs["doc_id"].eqNullSafe(ids["_id"])
    alone = docs.join(ids, same, "left_anti").withColumn("__row", F.col("doc_id").cast("long"))
    others = docs.join(ids, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(others.withColumn("__row", F.xxhash64("doc_id", "text")))


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps when every row is a document of its own."""
    rows = with_row_keys(docs)
    judged = judge(rows.select(F.col("__row").alias("doc_id"), "text"))
    return rows.join(judged.where("not kept").select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, null and empty ones included, keep one row: that with the largest row key, which is the doc_id where ids are unique."""
    return _kept(docs, exact_duplicates)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates (shingles of five words, similarity 0.8), keep the row with the smallest row key.

    Texts without words are near-duplicates of nothing and stay.
    """
    return _kept(docs, near_duplicates)


def target_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that languages and qualities reach their target shares of the tokens.

    Rows that share a doc_id are used equally often; rows without one, once.
    """
    mixture = mix_to_targets(docs, quality_domains(docs, read_table(spark, folder, "labels")), TARGETS, keep="/good")
    changed = mixture.where("copies != 1 and doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    times = F.coalesce(changed["_copies"], F.lit(1))
    return (
        docs.join(changed, docs["doc_id"] == changed["_id"], "left").where(times > 0)
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), times)).alias("__copy")).select(docs.columns)
    )


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every row, with the vocabulary in ``$TOKENIZER_DIR``; a null text has none."""
    return encode_documents(docs, posixpath.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language_id", known_languages),
    ("exact_duplicates", one_of_each_text),
    ("near_duplicates", one_of_each_group),
    ("source_mixing", target_mixture),
    ("byte_pair_encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    root = job_folder(spark, "corpus")
    for name, stage in STAGES:
        path = posixpath.join(root, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
