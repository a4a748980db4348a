"""Texts as numpy arrays: code points, runs of characters, and run hashes.

The text operators cut texts into words or token pieces and look each one up
in a table. Doing that with one Python object per word is many times slower
than the table itself, so a batch of texts is laid out as one array of code
points, runs are found with array comparisons, and each run gets a 64-bit hash
from prefix sums. Only runs not seen before are turned back into strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Characters handled at once, which bounds the arrays below (a longer text is handled alone).
CHUNK_CHARS = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_CHARS + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if len(table) <= 2 * CHUNK_CHARS:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class TextBlock:
    """Some texts joined into one string, with their code points and limits."""

    def __init__(self, texts: list[str]):
        self.joined = "".join(texts)
        self.codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        self.limits = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum([len(t) for t in texts], out=self.limits[1:])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs where ``inside`` holds; no run crosses two texts."""
        n = len(inside)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.limits] = True
        before = np.zeros(n, dtype=bool)
        before[1:] = inside[:-1]
        after = np.zeros(n, dtype=bool)
        after[:-1] = inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each span, the same wherever the span stands."""
        codes = self.codes if codes is None else codes
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        n = len(codes)
        sums = np.zeros(n + 1, dtype=np.uint64)
        values = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        values *= _power_table(_MULTIPLIER, n + 1)[:n]
        np.cumsum(values, out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, n + 1)[starts])

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """For each text, the index of its first span, with the number of spans at the end."""
        return np.searchsorted(starts, self.limits)


def blocks(texts: Iterable[str | None]) -> Iterator[TextBlock]:
    """Texts in order, a null as an empty one, joined to blocks of about ``CHUNK_CHARS``."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > CHUNK_CHARS:
            yield TextBlock(held)
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield TextBlock(held)


_LOWER = np.arange(128, dtype=np.uint32)
_LOWER[65:91] += 32
_SPACE = np.zeros(128, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def ascii_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space with A-Z lower-cased: starts, ends and hashes."""
    low = np.minimum(block.codes, 127)
    starts, ends = block.runs(~_SPACE[low])
    lowered = np.where(block.codes < 128, _LOWER[low], block.codes)
    return starts, ends, block.hashes(starts, ends, lowered)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each ``size`` consecutive words; of all words as one if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    h = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        h = (h + words[k : k + count]) * np.uint64(_MULTIPLIER)
    return mix(h + np.uint64(size))


class RunCache:
    """Rows of numbers by run hash, in a table of fixed size.

    Each hash has one slot; a newer entry replaces an older one there, so the
    memory is bounded and a replaced entry is simply worked out again.
    """

    def __init__(self, bits: int, width: int, dtype=np.float32):
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.rows = np.zeros((1 << bits, width), dtype=dtype)
        self.mask = np.uint64((1 << bits) - 1)

    def clear(self) -> None:
        self.keys[:] = 0

    def get(self, hashes: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """A row for each hash; ``work_out`` gets one position of each unknown hash and returns their rows."""
        slots = (hashes & self.mask).astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != hashes)
        found = self.rows[slots]
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            rows = work_out(missing[first])
            found[missing] = rows[inverse]
            at = (new & self.mask).astype(np.int64)
            self.keys[at] = new
            self.rows[at] = rows
        return found
