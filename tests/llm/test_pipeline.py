"""Every stage of the corpus pipeline on repeated ids, repeated rows, null ids, and null and empty texts."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, _id int"  # the last clashes with an inner name


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(2, 7))) for _ in range(n))


A, B, C = _text(1), _text(2), _text(3)
ROWS = [(5, A), (5, B), (9, A), (7, C), (7, C), (None, C), (None, B + " end"), (None, _text(4)), (None, _text(4)), (1, None), (2, ""), (3, " ")]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], SCHEMA)


def _texts(df):
    return sorted((r.text or "" for r in df.collect()))


def test_exact_copies_leave_one_row_of_each_text(spark):
    found = pipeline.one_of_each_text(spark, _docs(spark, ROWS), "")
    assert found.columns == _docs(spark, ROWS).columns
    assert _texts(found) == sorted({t or "" for _, t in ROWS})


def test_unique_ids_keep_the_largest_and_the_smallest(spark):
    docs = _docs(spark, [(1, A), (2, A), (3, B), (4, B + " end")])
    assert sorted(r.doc_id for r in pipeline.one_of_each_text(spark, docs, "").collect()) == [2, 3, 4]
    assert sorted(r.doc_id for r in pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3]


@pytest.mark.parametrize("most", [0, 1000])  # shared ids joined by a shuffle, or broadcast
def test_near_duplicates_leave_one_row_of_each_group(spark, monkeypatch, most):
    monkeypatch.setattr(pipeline, "BROADCAST_IDS", most)
    found = _texts(pipeline.one_of_each_group(spark, _docs(spark, ROWS), ""))
    assert [t for t in found if not t.strip()] == ["", "", " "]
    left = [t for t in found if t.strip()]
    assert len(left) == 4 and {A, C, _text(4)} < set(left) and len({B, B + " end"} & set(left)) == 1


def test_other_stages_keep_clean_rows(spark, tmp_path):
    english = "The weather in the village was mild and the people walked along the river after dinner. "
    french = "Les enfants du village marchaient le long de la riviere avec leurs parents apres le diner. "
    rows = [(i, english * 3, "en", "web", 1) for i in range(20)] + [(i, french * 3, "fr", "web", 1) for i in range(20, 40)]
    odd = [(3, english, "en", "web", 1), (None, english, None, None, 1), (50, None, "en", "web", 1), (51, "", "en", "web", 1), (52, "123 456", "en", "web", 1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    known = pipeline.known_languages(spark, docs, "")
    assert known.columns == docs.columns and known.count() == 42
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    mixed = pipeline.target_mixture(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    # good prose is never dropped
    assert {r.doc_id for r in mixed.collect()} >= {None, *range(40)}
    assert pipeline.token_ids(spark, docs, "").count() == docs.count()


def test_empty_table(spark):
    docs = _docs(spark, ROWS).limit(0)
    assert pipeline.one_of_each_text(spark, docs, "").count() == pipeline.one_of_each_group(spark, docs, "").count() == 0
