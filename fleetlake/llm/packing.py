"""Packing token sequences of limited size from examples of any size.

Training sequences are limited in several ways at once: in tokens, in the
number of segments that attention keeps apart, and in tokens that bear loss,
which balances instruction data whose prompts bear none. Each sequence is
filled greedily. Of the examples that still fit, the one with the largest
dot product of its own needs and what the sequence has left goes next: long
answers go where room for loss is left, long prompts where only tokens are.
Every task packs the examples it reads, so nothing is shuffled.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.byte_pair import VOCABULARY, ByteBpe
from fleetlake.llm.text_arrays import CHUNK_CHARS, blocks
from fleetlake.sources.tables import read_table

#: Closes every document.
END_ID = 1
_END = np.array([END_ID], np.uint32)
#: Examples a task holds back to choose from.
POOL = 512
_PIECES = "example_id long, start long, length long, example_tokens long, sequence_id long, offset long, ids binary"
#: A place where no piece of the encoding can cross: between another character and a blank.
_SAFE_CUT = re.compile(r"[^\s](?= )")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; each at least 1."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass
class _Packer:
    """Examples waiting for a sequence, and the sequences closed so far.

    An example's loss-bearing tokens are its last ones. ``fill`` allows any
    example to be cut, so that a sequence is filled to its limits; without it
    only an example that no sequence can hold whole is cut.
    """

    limits: Limits
    fill: bool
    next_sequence: int = 0
    keys: list = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    ids: list[np.ndarray] = field(default_factory=list)  # at least those still to place
    tokens: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # still to place
    loss: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # those of them that bear loss
    rows: list[tuple] = field(default_factory=list)

    def _place(self, at: int, size: int, offset: int) -> None:
        """Put the next ``size`` tokens of a waiting example into the open sequence."""
        rest, ids = int(self.tokens[at]), self.ids[at]
        piece = ids[len(ids) - rest :][:size].astype("<u4").tobytes()
        self.rows.append((self.keys[at], self.sizes[at] - rest, size, self.sizes[at], self.next_sequence, offset, piece))
        self.tokens[at] = rest - size
        self.loss[at] = min(self.loss[at], rest - size)

    def _head(self, at: int, room: int, loss_room: int) -> int:
        """How many of an example's next tokens fit: those without loss come first."""
        return int(min(self.tokens[at], room, loss_room + self.tokens[at] - self.loss[at]))

    def add(self, examples: list[tuple]) -> None:
        """Take in ``(key, ids, loss-bearing tokens)``; what no sequence can hold whole is cut to full ones at once."""
        first, room, loss_room = len(self.ids), self.limits.tokens, self.limits.loss_tokens
        self.keys += [key for key, _, _ in examples]
        self.ids += [ids for _, ids, _ in examples]
        self.sizes += [len(ids) for _, ids, _ in examples]
        self.tokens = np.array(self.tokens.tolist() + self.sizes[first:], np.int64)
        self.loss = np.minimum(np.array(self.loss.tolist() + [loss for _, _, loss in examples], np.int64), self.tokens)
        for at in np.flatnonzero((self.tokens > room) | (self.loss > loss_room)):
            while self.tokens[at] > room or self.loss[at] > loss_room:
                self._place(at, self._head(at, room, loss_room), 0)
                self.next_sequence += 1
            self.ids[at] = self.ids[at][-self.tokens[at] :].copy()

    def pack(self, keep: int) -> None:
        """Close sequences until no more than ``keep`` examples wait."""
        waiting, total = len(self.ids), int(self.tokens.sum())
        needs, loss_needs = self.tokens.copy(), self.loss.copy()
        placed = self.limits.tokens + 1  # as the need of an example that waits no longer: it never fits
        while waiting > keep:
            room, loss_room, offset = self.limits.tokens, self.limits.loss_tokens, 0
            if self.fill and total < room:  # the last tokens: a power of two needs no padding
                room = 1 << (total.bit_length() - 1)
            for _ in range(self.limits.segments):
                # the segment that every example needs adds the same to all products
                product = needs * (room / self.limits.tokens**2) + loss_needs * (loss_room / self.limits.loss_tokens**2)
                fitting = np.where((needs <= room) & (loss_needs <= loss_room), product, -1.0)
                at = int(fitting.argmax())
                if fitting[at] < 0:
                    if not self.fill:
                        break
                    at = int(np.where(needs < placed, product, -1.0).argmax())
                length = self._head(at, room, loss_room)
                if not length:
                    break
                bearing = int(self.loss[at])
                self._place(at, length, offset)
                offset, room, loss_room, total = offset + length, room - length, loss_room - bearing + int(self.loss[at]), total - length
                needs[at], loss_needs[at] = self.tokens[at], self.loss[at]
                if not needs[at]:
                    needs[at] = placed
                    waiting -= 1
                if not room or not waiting:
                    break
            self.next_sequence += 1
        left = np.flatnonzero(self.tokens)
        self.keys, self.sizes, self.ids = ([of[i] for i in left] for of in (self.keys, self.sizes, self.ids))
        self.tokens, self.loss = self.tokens[left], self.loss[left]

    def take(self) -> pd.DataFrame:
        """The pieces placed since the last call."""
        rows, self.rows = self.rows, []
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])
        return out.astype({"example_id": "Int64"})


def _packed(examples: Iterator[list[tuple]], limits: Limits, fill: bool) -> Iterator[pd.DataFrame]:
    """Pieces of a task's examples, with sequence ids that no other task uses."""
    task = TaskContext.get()
    packer = _Packer(limits, fill, (task.partitionId() if task else 0) << 40)
    for some in examples:
        for k in range(0, len(some), POOL):
            packer.add(some[k : k + POOL])
            packer.pack(POOL)
            yield packer.take()
    packer.pack(0)
    yield packer.take()


def _optional(numbers: pd.Series) -> pd.Series:
    return numbers.astype(object).where(numbers.notna(), None)


def pack_examples(examples: DataFrame, limits: Limits = Limits(), fill: bool = False) -> DataFrame:
    """Pack instruction examples: ``example_id`` (long), ``ids`` (array of int), ``loss_tokens`` (int).

    An example's last ``loss_tokens`` tokens bear loss (null: all of them).
    Examples stay whole unless no sequence can hold them; with ``fill`` any may
    be cut, and sequences are full up to a limit.

    Returns one row per piece: ``example_id``, ``start`` (the example's tokens
    before it), ``length``, ``example_tokens``, ``sequence_id``, ``offset`` (in
    the sequence, from 0 without gaps) and ``ids`` (little-endian unsigned
    32-bit integers). Every token is in exactly one piece. Repeated rows are
    packed each; null or empty ``ids`` give no row; other columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = (
            [(key, np.asarray(ids), len(ids) if loss is None else max(int(loss), 0))
             for key, ids, loss in zip(_optional(f["example_id"]), f["ids"], _optional(f["loss_tokens"])) if ids is not None and len(ids)]
            for f in frames
        )
        return _packed(read, limits, fill)

    return examples.select(F.col("example_id").cast("long"), F.col("ids").cast("array<long>"), F.col("loss_tokens").cast("long")).mapInPandas(run, _PIECES)


def _slices(text: str) -> Iterator[str]:
    """A very long text in stretches that are encoded as they would be in the whole text."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        cut = _SAFE_CUT.search(text, start + CHUNK_CHARS // 2)
        if not cut:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def _documents(frames: Iterator[pd.DataFrame], bpe: ByteBpe) -> Iterator[list[tuple]]:
    """Each document's ids, closed by ``END_ID``; all of them bear loss."""
    for frame in frames:
        parts = [list(_slices(text or "")) for text in frame["text"]]
        encoded = (ids for block in blocks(p for of in parts for p in of) for ids in bpe.encode(block))
        out = []
        for key, of in zip(_optional(frame["example_id"]), parts):
            ids = np.concatenate([*(next(encoded) for _ in of), _END])
            out.append((key, ids, len(ids)))
            if len(out) == POOL:
                yield out
                out = []
        yield out


def pack_documents(docs: DataFrame, vocabulary: str, limits: Limits = Limits()) -> DataFrame:
    """Encode the whole ``text`` of each row of ``docs`` and pack the ids, as ``pack_examples`` with ``fill``.

    ``example_id`` is the ``doc_id``. A null text counts as empty; it has only
    the closing id. Documents are cut so that sequences are full; each task's
    last ones have lengths that are powers of two, which need no padding.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ByteBpe.read(vocabulary))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _packed(_documents(frames, ByteBpe(ranks.value)), limits, fill=True)

    return docs.select(F.col("doc_id").cast("long").alias("example_id"), F.col("text").cast("string").alias("text")).mapInPandas(run, _PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table in sequences of up to 2,048 tokens: where each piece went, with a checksum of its ids."""
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, folder, "documents"), path).select(
        F.col("example_id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )
