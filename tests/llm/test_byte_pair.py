"""Byte-pair encoding against the tiktoken library."""

import hashlib
import os
import random

import numpy as np
import tiktoken

from fleetlake.llm import byte_pair
from fleetlake.llm.text_arrays import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.VOCABULARY)
RANKS = byte_pair.ByteBpe.read(PATH)
KNOWN = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})

TEXTS = [
    "", " ", "  ", "\n", " \n x", "a", "'", "''s", "'s's 'll", " 're", "\n'really they've don't I'd I'm we'll 'x", "a  b   c\t\td \n",
    "x'", "Été über ²³ Ⅷ 12½ — “quoted” 漢字 🙂🙂   x", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "ab" * 5000 + " " * 300 + "!",
    "<|endoftext|>", "\x1c\x1d x\x85y", "'S 'T l'été qu'il",
]


def _random_texts() -> list[str]:
    rng = random.Random(5)
    signs = "abcdest'rvml  \n\t.,!19é²漢🙂"
    return ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(3000)]


def test_ids_equal_the_library_and_decode_back():
    bpe = byte_pair.ByteBpe(RANKS)
    texts = TEXTS + _random_texts()
    ids = [x for block in blocks(texts) for x in bpe.encode(block)]
    assert len(ids) == len(texts)
    for text, found in zip(texts, ids):
        assert found.tolist() == KNOWN.encode_ordinary(text), text[:80]
        assert bpe.decode(found) == text.encode()


def test_one_piece_alone_equals_many_side_by_side():
    bpe = byte_pair.ByteBpe(RANKS)
    for word in ("thtiontion", "é", "aaaaaaa", " the"):
        raw = word.encode()
        width = 1 << (len(raw) - 1).bit_length()
        many = bpe._encode_many(np.frombuffer(raw.ljust(width, b"\0"), np.uint8)[None, :], np.array([len(raw)]))
        assert many[many >= 0].tolist() == bpe._encode_one(raw)


def test_documents(spark):
    rows = [(1, None, 5), (2, "", 6), (2, "the the", 7), (None, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(byte_pair.encode_documents(docs, PATH).collect(), key=str)
    assert len(found) == 4
    for row in found:
        text = {1: "", None: "x y"}.get(row.doc_id, "the the" if row.n_tokens else "")
        ids = np.array(KNOWN.encode_ordinary(text), dtype="<u4").tobytes()
        assert (row.ids, row.n_tokens) == (ids, len(ids) // 4)
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pair.encode_documents(docs.limit(0), PATH).count() == 0
