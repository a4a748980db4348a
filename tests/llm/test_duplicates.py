"""Exact duplicates, near-duplicates and shared passages on small texts made up for the tests."""

import hashlib
import random

import pandas as pd

from fleetlake.llm.exact_duplicates import exact_duplicates
from fleetlake.llm.graph import components
from fleetlake.llm.near_duplicates import _node_sets, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, band int"  # the last two clash with inner names


def _words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijk", k=rng.randint(2, 7))) for _ in range(n)]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def _rows():
    base = _words(120, 1)
    near = [[*base[:k], "changed", *base[k + 1 :]] for k in (10, 60, 119)]
    far = base[:60] + _words(60, 2)
    long = " ".join(_words(20_000, 3))
    texts = [" ".join(base), *map(" ".join, near), " ".join(far), " ".join(base).upper(), long, long + " end", "", None, "one two", "One  two", "\n\t ", long]
    return list(enumerate(texts)) + [(0, " ".join(base)), (None, " ".join(base)), (None, "alone here")]


def test_exact_duplicates(spark):
    rows = _rows()
    found = exact_duplicates(_docs(spark, rows)).collect()
    assert len(found) == len(rows)
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = []
    for i, text in rows:
        group = groups[text or ""]
        keep = max((x for x in group if x is not None), default=None)
        expected.append((i, keep, len(group), keep is None or i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert exact_duplicates(_docs(spark, rows).limit(0)).count() == 0


def _brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    leader = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    leader[a] = leader[b] = min(leader[a], leader[b])
    return {i: (len(s), leader[i], leader[i] == i) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    rows = _rows()
    found = near_duplicates(_docs(spark, rows), words=4).collect()
    assert len(found) == len(rows)
    expected = _brute_force([r for r in rows if r[0] is not None], 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == expected
    assert sorted((r.component_id is None, r.kept) for r in found if r.doc_id is None) == [(False, False), (True, True)]
    assert near_duplicates(_docs(spark, rows).limit(0)).count() == 0


def test_repeated_rows_are_compared_once(spark):
    text = _words(100, 6)
    rows = [(1, " ".join(text)), (2, " ".join(text[:-1]))] * 200
    docs = _docs(spark, rows)
    assert _node_sets(docs.select("doc_id", "text"), spark.createDataFrame([(1,), (2,)], "node long"), 4).count() == 2
    found = near_duplicates(docs, words=4).collect()
    assert sorted(map(tuple, found)) == sorted([(1, 97, 1, True), (2, 96, 1, False)] * 200)


def test_a_chain_of_near_duplicates_is_one_group(spark):
    # each text differs a little from the one before, and the ends have little in common
    text, rows = _words(100, 5), []
    for i in range(40):
        rows.append((i, " ".join(text)))
        text = text[:]
        text[(i * 3) % 100] = f"new{i}"
    found = near_duplicates(_docs(spark, rows), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _brute_force(rows, 4, 80)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "p long, q long"), "p", "q").collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 160)}}
