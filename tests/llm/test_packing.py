"""Packing: every id in one piece, no limit exceeded, little padding. All examples are made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import packing
from fleetlake.llm.byte_pair import VOCABULARY
from fleetlake.llm.packing import Limits, pack_documents, pack_examples

FOLDER = os.environ["TOKENIZER_DIR"]
LIBRARY = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
LIBRARY.encode_special_tokens = True


def _sequences(rows, limits, loss=None):
    """Check offsets and limits; the lengths of all sequences."""
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append(r)
    lengths = []
    for pieces in held.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert len(pieces) <= limits.segments
        bearing = sum(r.length - max(0, min(r.length, r.example_tokens - (loss or {}).get(r.example_id, r.example_tokens) - r.start)) for r in pieces)
        assert bearing <= limits.loss_tokens
        lengths.append(sum(r.length for r in pieces))
    assert max(lengths, default=0) <= limits.tokens
    return lengths


def _whole(rows):
    """Each example's ids, put together from its pieces."""
    out = {}
    for r in sorted(rows, key=lambda r: (str(r.example_id), r.start)):
        ids = out.setdefault(r.example_id, [])
        assert r.start == len(ids)
        ids += np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(r.ids) // 4
    return out


def _padding(lengths, size):
    return sum(size - n for n in lengths if n & (n - 1))


def test_documents_equal_the_library_and_need_no_padding(spark):
    rng = random.Random(1)
    long = " ".join("".join(rng.choices("abcdeé漢 \n<|>", k=rng.randint(1, 9))) for _ in range(60_000))
    texts = [None, "", "a", "<|endoftext|>", long, "x" * 5000, *(long[k : k + rng.randint(0, 9_000)] for k in range(0, 200_000, 1_000))]
    docs = spark.createDataFrame([(k, t, 3, "y") for k, t in enumerate(texts)], "doc_id long, text string, length int, ids string").repartition(3)
    rows = pack_documents(docs, os.path.join(FOLDER, VOCABULARY)).collect()
    lengths = _sequences(rows, Limits())
    assert _padding(lengths, 2048) == 0 and sum(n < 2048 for n in lengths) <= 3 * 11
    assert _whole(rows) == {k: LIBRARY.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(texts)}
    assert pack_documents(docs.limit(0), os.path.join(FOLDER, VOCABULARY)).count() == 0


def test_a_very_long_text_is_encoded_in_slices(monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_CHARS", 40)
    text = "it's  a   test \n\n of  the 12 slices, isn't it? " * 20
    parts = list(packing._slices(text))
    assert len(parts) > 10 and "".join(parts) == text
    assert sum((LIBRARY.encode(p, add_special_tokens=False).ids for p in parts), []) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert list(packing._slices("漢" * 100)) == ["漢" * 100] and list(packing._slices("")) == [""]


def _examples():
    rng = random.Random(2)
    sizes = [(rng.randint(1, 700), rng.random()) for _ in range(3000)]
    return {k: (list(range(k, k + n)), int(n * share)) for k, (n, share) in enumerate(sizes)}


@pytest.mark.parametrize("fill", [False, True])
def test_instruction_examples_keep_all_limits(spark, fill):
    examples, limits = _examples(), Limits(tokens=1000, segments=8, loss_tokens=500)
    table = spark.createDataFrame([(k, *v) for k, v in examples.items()], "example_id long, ids array<int>, loss_tokens int").repartition(2)
    rows = pack_examples(table, limits, fill).collect()
    lengths = _sequences(rows, limits, {k: v[1] for k, v in examples.items()})
    assert _whole(rows) == {k: v[0] for k, v in examples.items()}
    least = max(sum(len(v[0]) for v in examples.values()) / 1000, sum(v[1] for v in examples.values()) / 500)
    assert len(lengths) <= least * 1.08 + 22
    cut = {r.example_id for r in rows if r.length < r.example_tokens}
    assert fill or cut == {k for k, v in examples.items() if v[1] > 500}


def test_odd_examples(spark):
    rows = [(1, [5, 6, 7], None), (1, [5, 6, 7], None), (2, [], 0), (3, None, 1), (None, [9], 5), (4, [1] * 25, 0), (5, [2] * 25, 25)]
    table = spark.createDataFrame([(*r, "z") for r in rows], "example_id long, ids array<int>, loss_tokens int, offset string")
    found = pack_examples(table.coalesce(1), Limits(10, 2, 5)).collect()
    assert sorted((str(r.example_id), r.length) for r in found) == sorted(
        [("1", 3), ("1", 3), ("None", 1), *[("4", 10)] * 2, ("4", 5), *[("5", 5)] * 5]
    )
    with pytest.raises(ValueError):
        Limits(tokens=0)


def test_checksums_of_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = packing.packed_documents(spark, folder).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[::50]:
        ids = np.array(LIBRARY.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.doc_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids[r.start : r.start + r.length].tobytes()))
