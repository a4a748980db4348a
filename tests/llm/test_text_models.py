"""Classifiers, mixing and token totals: held-out accuracy on sample tables, odd rows made up for the tests."""

import os

from pyspark.sql import functions as F

from fleetlake.llm import byte_pair, language_id, source_mixing, token_totals, toxicity
from fleetlake.session import job_folder
from tests.conftest import sample

ODD = [(1, None, None, "s"), (2, "", "en", None), (3, "123 --- !!!", "en", "s"), (4, "the the", None, "s"), (4, "the the", None, "s"), (None, "x" * 200_000, "en", "s")]
SCHEMA = "doc_id long, text string, lang string, source string"


def test_languages_of_held_out_documents(spark):
    found = language_id.document_languages(spark, sample("sf0.01")).where("held_out")
    docs = spark.read.parquet(os.path.join(sample("sf0.01"), "documents.parquet")).select("doc_id", "lang").where("lang is not null")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right[0] > 0.98 and right[1] < 0.01


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    for models in (None, language_id.fit_models(spark.createDataFrame([(i, t, x, "s") for i in range(40) for t, x in (("the thing", "en"), ("la chose été", "fr"))], SCHEMA))):
        found = language_id.predict_languages(docs, models).collect()
        assert len(found) == len(ODD)
        assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3)} == {"und"}
        assert all(0 <= r.score <= 1 for r in found)
        kept = language_id.in_known_language(docs, models)
        assert kept.columns == docs.columns and kept.where("doc_id in (1, 2, 3)").count() == 0
    assert {r.lang_pred for r in found if r.doc_id == 4} == {"en"}
    assert language_id.fit_models(docs.limit(0)) is None


def test_toxicity_of_held_out_documents(spark):
    # insults made up of plain words, among words of no meaning
    clean = [f"ra{i % 7}lo mi{i % 11}ta re{i % 13}no ka{i}la su{i % 5}ma " * 12 for i in range(600)]
    rows = [(i, t + ("you vile wretch " + t if i % 4 == 0 else t), int(i % 4 == 0)) for i, t in enumerate(clean)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled, labelled.where(~toxicity.held_out(F.col("doc_id"))))
    found = toxicity.score_toxicity(labelled, model).join(labelled.select("doc_id", "toxic"), "doc_id").where(toxicity.held_out(F.col("doc_id"))).collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.97 * len(found)
    odd = toxicity.score_toxicity(spark.createDataFrame(ODD, SCHEMA), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.predicted for r in odd if r.doc_id in (1, 2)} == {0}
    assert toxicity.fit_toxicity(labelled, labelled.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score_toxicity(labelled.limit(3), None).collect()} == {0.0}


def test_mixture_reaches_its_targets(spark):
    rows = [(i, ("plain words only " if i % 4 else "#### $$ 77 ") * (5 + i % 9)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = docs.select("doc_id", F.when(F.col("doc_id") % 4 != 0, "prose").otherwise("junk").alias("domain")).where("doc_id < 200")
    found = source_mixing.mix_to_targets(docs, labelled, {"prose": 0.5, "junk": 0.5}).toPandas()
    assert (found["rate"] >= 0).all()
    share = (found["rate"] * found["n_tokens"]).groupby(found["domain"]).sum()
    assert abs(share["prose"] / share.sum() - 0.5) < 0.03
    assert abs(share.sum() / found["n_tokens"].sum() - 1) < 0.03
    odd = source_mixing.mix_to_targets(spark.createDataFrame(ODD, SCHEMA), labelled, {"prose": 1.0}).collect()
    assert [(r.rate, r.domain) for r in odd if r.doc_id in (1, 2)] == [(1.0, None)] * 2
    assert source_mixing.mix_to_targets(docs.limit(0), labelled, {}).count() == 0


def test_totals_follow_changes_and_count_each_batch_once(spark):
    store = job_folder(spark, "test_totals")
    assert token_totals.token_totals(spark, store).count() == 0
    docs = spark.createDataFrame([("a", "en", 10, 12), ("a", "en", 5, 5), ("b", None, 7, 1), (None, "fr", None, 3)], "source string, lang string, old int, new int")
    before, after = F.col("old"), F.col("new")
    assert token_totals.commit_batch(token_totals.changes(docs, "v1", after=before), store, "day/1")
    assert not token_totals.commit_batch(token_totals.changes(docs, "v1", after=before), store, "day/1")
    assert token_totals.commit_batch(token_totals.changes(docs, "v1", before=before, after=after), store, "recount")
    assert token_totals.commit_batch(token_totals.changes(docs.where("source = 'b'"), "v1", before=after), store, "gone")
    # an attempt that never finished
    token_totals.changes(docs, "v1", after=before).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/broken/x")
    assert sorted(map(tuple, token_totals.token_totals(spark, store).collect()), key=str) == sorted([("a", "en", "v1", 2, 17), (None, "fr", "v1", 1, 3)], key=str)


def test_counts_equal_encoded_lengths(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.VOCABULARY)
    docs = spark.createDataFrame(ODD, SCHEMA)
    counts = sorted(r.n_tokens for r in token_totals.count_tokens(docs, path).collect())
    assert counts == sorted(r.n_tokens for r in byte_pair.encode_documents(docs, path).collect())
