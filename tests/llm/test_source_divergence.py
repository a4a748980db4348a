"""Source divergence against counting term by term, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlake.llm import source_divergence as module

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def _expected(rows, top=200):
    counts, documents, groups = {}, {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups.setdefault(lang, set()).add(source)
        counts.setdefault((lang, source), Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        differ = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(differ(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            terms = [(-differ(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out += [(lang, s, "pair", o, -v, r) for r, (v, _, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, r) for r, (v, _, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(out)


def _check(spark, rows):
    # the last two columns clash with inner names
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, total int, term string")
    assert sorted(map(tuple, module.source_divergence(docs).collect())) == _expected(rows)


def _rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé漢Ü", k=rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for k in range(300):
        source = rng.choice(["web", "web", "books", "Wiki", "", None, "é"])
        start = len(source or "") * 20
        text = rng.choice([" ", ", ", "\n", "9"]).join(rng.choices(words[start : start + 250], k=rng.randint(0, 60)))
        rows.append((text if k % 2 else text.upper(), rng.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "only empty"), ("", "xx", "a"), ("!", "xx", "b"), ("alone here", "yy", "a"), ("web é", "en", "web")]
    return rows + [("again and again", "zz", "copies")] * 50 + [("again", "zz", "other")]


def test_equals_counting_term_by_term(spark):
    _check(spark, _rows())


def test_small_slices_and_blocks_change_nothing(spark, monkeypatch):
    for name, value in (("SLICE", 7), ("HELD_TERMS", 20), ("BLOCK_CELLS", 100), ("SENT_GROUPS", 0)):
        monkeypatch.setattr(module, name, value)
    slices = list(module._slices(b"aa bbbbbbbbbbbb cc d " * 3))
    assert len(slices) > 3 and sum(slices, []) == [b"aa", b"bbbbbbbbbbbb", b"cc", b"d"] * 3
    texts = pa.table({"lang": [r[1] or "" for r in _rows()], "source": [r[2] or "" for r in _rows()], "text": [(r[0] or "").encode() for r in _rows()]})
    frames = list(module._count_terms(iter(texts.to_batches(50))))
    assert len(frames) > 100
    assert sum(sum(f["n"].to_pylist()) for f in frames) == sum(len(TERM.findall(r[0] or "")) for r in _rows())
    docs = spark.createDataFrame(_rows(), "text string, lang string, source string")
    assert sorted(map(tuple, module.source_divergence(docs).collect())) == _expected(_rows())


def test_a_very_long_text_and_top_terms(spark):
    long = " ".join(f"w{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10 % 10]}{'abc'[k // 100 % 3]}" for k in range(300_000))
    _check(spark, [(long, "en", "long"), (long[:90_000], "en", "short"), (long[:1_500], "en", "tiny"), ("x", "en", "short")])


def test_no_documents_give_no_rows(spark):
    _check(spark, [])


def test_shares_beyond_64_bits(spark):
    count, total, terms = 40_000_000_000, 9_000_000_000_000, 12_345
    row = spark.range(1).select(module._share(F.lit(count), F.lit(total), F.lit(terms))).first()
    assert row[0] == 1 + 10**9 * (count + 1) // (total + terms) == module._shares(np.array([count]), total, terms)[0]


