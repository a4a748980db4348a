"""Vector search and address rules against brute force, on rows made up for the tests."""

import numpy as np

from fleetlake.llm.nearest_vectors import top_vectors, whole_steps
from fleetlake.llm.url_rules import RULES, judge_urls


def test_top_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("fleetlake.llm.nearest_vectors.SHARD_ROWS", 150)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, size=(700, 6))
    vectors[100:400] = vectors[100]  # many equal vectors, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (None, [1] * 6), (902, [1, 2]), (3, vectors[3].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = {}
    for r in top_vectors(frame, frame.where("vec_id % 50 = 0"), k=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert sorted(found[q]) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert top_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_whole_steps_drop_vectors_with_odd_components(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,)]
    frame = spark.createDataFrame(rows, "e array<float>")
    assert [r[0] for r in frame.select(whole_steps(frame.e)).collect()] == [[32, -1], None, None, None, None]


def _judge(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_rule_decides(spark):
    urls = [
        "http://Example.COM/en/1", "https://www.example.com/en/x?q=/fr/", "https://a.www.example.com/en/", "http://example.com", "http://example.com/EN/",
        "http://notexample.com/en/", "http://shop.net/es/#a", "http://net/fr/a", "http://x.net/de/", "http://x.org?u=http://a.com/", "mailto:x", "", None,
        "http:///en/", "a://b://c.com/", "http://example.com/en/1", "ftp://com/\nx",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x"), (None, urls[1], "x")], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block"), ("", "/", "block")], "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 2
    for r in found:
        assert tuple(r)[1:] == _judge(urls[1 if r.page_id is None else r.page_id], RULES)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
