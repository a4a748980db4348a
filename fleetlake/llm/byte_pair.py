"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into pieces (words, numbers, signs, white space), and in each
piece the neighbouring pair with the lowest rank is merged until no pair has
one. A segment tree over the piece's byte positions keeps the leftmost lowest
rank at its root: a merge changes three positions, each in as many steps as
the tree is high. Many pieces of one length are encoded side by side, and
pieces seen lately are looked up.
"""

from __future__ import annotations

import base64
import hashlib
import os
import posixpath
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import RunCache, TextBlock, blocks
from fleetlake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode's White_Space characters.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Pieces of more bytes are encoded one at a time.
SIDE_BY_SIDE = 64
_NONE = np.iinfo(np.int64).max
_POOL = 1 << 23


@cache
def _kinds() -> np.ndarray:
    kinds = np.fromiter(
        ({"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), dtype=np.uint8, count=0x110000
    )
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split_pieces(block: TextBlock) -> np.ndarray:
    """Starts of the pieces of each text, as this pattern finds them:

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    """
    codes, n = block.codes, len(block.codes)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kind = _kinds()[codes]
    first = np.zeros(n + 1, dtype=bool)  # of a text
    first[block.limits] = True
    run = first.copy()
    run[1:n] |= kind[1:] != kind[:-1]
    cut = run[:n].copy()
    space = kind == SPACE
    # the last white space before another sign stands alone, or leads the next piece if it is a blank
    last = space & run[1:] & ~first[1:]
    cut |= last
    led = np.zeros(n, dtype=bool)
    led[1:] = last[:-1] & (codes[:-1] == 32)
    cut &= ~led
    # an apostrophe with one of these endings is a piece of its own
    code = np.r_[codes, np.zeros(3, np.uint32)]
    inside = np.r_[~first[:n], np.zeros(3, bool)]
    quote = np.flatnonzero((codes == 39) & run[:n] & ~led)
    quote = quote[inside[quote + 1]]
    one = quote[np.isin(code[quote + 1], [ord(c) for c in "stmd"])]
    two = quote[inside[quote + 2]]
    pair = code[two + 1].astype(np.int64) << 32 | code[two + 2]
    two = two[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    for found, size in ((one, 2), (two, 3)):
        cut[found + 1] = False
        after = found + size
        after = after[after < n]
        cut[after] = True
    return np.flatnonzero(cut)


def spans(pool: np.ndarray, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The named stretches of ``pool``, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(offsets - (ends - counts), counts) + np.arange(total)]


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings with ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.cache = RunCache(19, 2, np.int64)
        self.pool, self.used = np.zeros(_POOL, dtype=np.uint32), 0

    @staticmethod
    def read(path: str) -> dict[bytes, int]:
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NONE)

    def _encode_one(self, piece: bytes) -> list[int]:
        """A single piece of any length."""
        n = len(piece)
        size = 1 << max(1, (n - 1).bit_length())
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [(_NONE, 0)] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = (self.pairs.get(ids[i] << 32 | ids[i + 1], _NONE), i)
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

        def put(i: int, rank: int) -> None:
            node = size + i
            tree[node] = (rank, i)
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1][0] != _NONE:
            rank, i = tree[1]
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            put(gone, _NONE)
            if after[i] < n:
                before[after[i]] = i
                put(i, self.pairs.get(rank << 32 | ids[after[i]], _NONE))
            else:
                put(i, _NONE)
            if before[i] >= 0:
                put(before[i], self.pairs.get(ids[before[i]] << 32 | rank, _NONE))
        return [x for x in ids if x >= 0]

    def _encode_many(self, pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pieces of up to ``SIDE_BY_SIDE`` bytes, one a row: their ids, with -1 in the places merged away."""
        count, width = pieces.shape
        row = np.arange(count)
        place = np.arange(width)
        ids = np.where(place < sizes[:, None], self.byte_ids[pieces], -1)
        after = np.tile(place + 1, (count, 1))
        before = np.tile(place - 1, (count, 1))
        tree = np.full((2 * width, count), _NONE, dtype=np.int64)  # rank * width + place, so the leftmost lowest wins

        def packed(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == _NONE, _NONE, rank * width + at)

        if width > 1:
            rank = self._rank(np.maximum(ids[:, :-1], 0), np.maximum(ids[:, 1:], 0))
            rank[ids[:, 1:] < 0] = _NONE
            tree[width : 2 * width - 1] = np.where(rank == _NONE, _NONE, rank * width + place[:-1]).T
        for node in range(width - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])

        def put(rows: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
            node = at + width
            tree[node, rows] = values
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[node, rows] = np.minimum(tree[2 * node, rows], tree[2 * node + 1, rows])

        while len(row := row[tree[1, row] != _NONE]):
            rank, i = np.divmod(tree[1, row], width)
            gone = after[row, i]
            then = after[row, gone]
            ids[row, i], ids[row, gone], after[row, i] = rank, -1, then
            put(row, gone, np.full(len(row), _NONE))
            more = then < sizes[row]
            value = np.full(len(row), _NONE)
            r, p, t = row[more], i[more], then[more]
            before[r, t] = p
            value[more] = packed(self._rank(rank[more], ids[r, t]), p)
            put(row, i, value)
            led = before[row, i] >= 0
            r, p = row[led], before[row, i][led]
            put(r, p, packed(self._rank(ids[r, p], rank[led]), p))
        return ids

    def _store(self, ids: np.ndarray) -> int:
        at = self.used
        if at + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(ids), len(self.pool)), np.uint32)])
        self.pool[at : at + len(ids)] = ids
        self.used += len(ids)
        return at

    def _encode_new(self, pieces: list[bytes]) -> np.ndarray:
        """Offset and number of ids in the pool for each piece."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        out = np.zeros((len(pieces), 2), dtype=np.int64)
        low = 0
        for width in (1, 2, 4, 8, 16, 32, SIDE_BY_SIDE):
            of = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            for part in np.array_split(of, len(of) * width // (1 << 18) + 1):
                if len(part):
                    rows = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in part), np.uint8).reshape(len(part), width)
                    ids = self._encode_many(rows, sizes[part])
                    live = ids >= 0
                    counts = live.sum(axis=1)
                    out[part, 0] = self._store(ids[live]) + np.cumsum(counts) - counts
                    out[part, 1] = counts
        for i in np.flatnonzero(sizes > SIDE_BY_SIDE):
            ids = np.array(self._encode_one(pieces[i]))
            out[i] = self._store(ids), len(ids)
        return out

    def encode(self, block: TextBlock) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if self.used > _POOL // 2:
            self.cache.clear()
            self.pool, self.used = np.zeros(_POOL, dtype=np.uint32), 0
        starts = split_pieces(block)
        ends = np.r_[starts[1:], len(block.codes)] if len(starts) else starts

        def new(at: np.ndarray) -> np.ndarray:
            return self._encode_new([block.joined[s:e].encode() for s, e in zip(starts[at].tolist(), ends[at].tolist())])

        found = self.cache.get(block.hashes(starts, ends), new)
        ids = spans(self.pool, found[:, 0], found[:, 1])
        at = np.r_[0, np.cumsum(found[:, 1])][block.per_text(starts)]
        for i in range(len(at) - 1):
            yield ids[at[i] : at[i + 1]]

    def decode(self, ids: np.ndarray) -> bytes:
        return spans(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = True) -> DataFrame:
    """Encode each whole ``text`` of ``docs`` and decode it again.

    ``vocabulary`` is a file of byte strings (base64) with their ranks, read by
    the driver. Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` and, with
    ``keep_ids``, ``ids`` (those integers as binary). A null text counts as
    empty and has no ids; repeated rows each get a row; other columns are
    ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ByteBpe.read(vocabulary))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(ranks.value)
        for frame in frames:
            at = 0
            for block in blocks(frame["text"]):
                rows = []
                for ids in bpe.encode(block):
                    raw = ids.astype("<u4").tobytes()
                    rows.append((len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest(), raw if keep_ids else None))
                out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"])
                out.insert(0, "doc_id", frame["doc_id"].iloc[at : at + len(rows)].to_numpy())
                at += len(rows)
                yield out

    encoded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"
    )
    return encoded if keep_ids else encoded.drop("ids")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, with the vocabulary in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_documents(read_table(spark, folder, "documents"), path, keep_ids=False)
