"""Numpy helpers for text inside a task: bytes of a batch, hashes of its words, key lookup.

They look at one Arrow batch at a time and keep memory in proportion to a chunk of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string array without nulls, whole texts, about ``limit`` bytes at a time.

    Yields first row, row after the last, their bytes, and the offset of each text (one more at the end).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x5851F42D4C957F2D
    up = np.full(n, base, np.uint64)
    down = np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all maximal runs of word bytes that lie within one text.

    ``letters`` says for each of the 256 byte values whether it belongs to words.  Returns the
    hash, the start in ``data`` and the text number of each word, in order.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = letters[data]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends_of_text = offsets[1:] - 1
    after[ends_of_text[ends_of_text >= 0]] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    up, down = _powers(1 << int(n - 1).bit_length() if n > 1 else 1)
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    sums = np.cumsum(codes[data] * up[:n])
    low = np.where(start > 0, sums[start - 1], np.uint64(0))
    return mix((sums[end] - low) * down[start]), start, np.searchsorted(offsets, start, "right") - 1


def hash_of(word: str) -> int:
    """The hash that ``word_hashes`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]), np.ones(256, bool))[0][0])


class KeyIndex:
    """Finds the positions of 64-bit keys in a fixed list of distinct keys, a whole array at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        self.mask = np.int64((1 << max(4, int(2 * len(keys)).bit_length())) - 1)
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        left, at = np.arange(len(keys)), self._home(self.keys)
        while len(left):
            free = np.flatnonzero(self.slots[at] < 0)
            _, one = np.unique(at[free], return_index=True)
            put = free[one]
            self.slots[at[put]] = left[put]
            rest = np.ones(len(left), bool)
            rest[put] = False
            left, at = left[rest], (at[rest] + 1) & self.mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _STEP) >> np.uint64(32)).astype(np.int64) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key in the list, or -1."""
        out = np.full(len(keys), -1, np.int32)
        if not len(self.keys):
            return out
        keys = keys.astype(np.uint64, copy=False)
        at = self._home(keys)
        got = self.slots[at]
        hit = (got >= 0) & (self.keys[got] == keys)
        out[hit] = got[hit]
        left = np.flatnonzero((got >= 0) & ~hit)
        while len(left):
            at_left = (at[left] + 1) & self.mask
            at[left] = at_left
            got = self.slots[at_left]
            hit = (got >= 0) & (self.keys[got] == keys[left])
            out[left[hit]] = got[hit]
            left = left[(got >= 0) & ~hit]
        return out


def byte_grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it in its text, as one number; a text starts after spaces."""
    padded = np.concatenate([np.full(order, 32, np.uint8), data]).astype(np.uint64)
    grams = padded[order:].copy()
    for k in range(1, order + 1):
        grams |= padded[order - k : len(padded) - k] << np.uint64(8 * k)
    for k in range(order):  # bytes of the text before are no context
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        kept = (1 << 8 * (k + 1)) - 1
        blank = int.from_bytes(b" " * (order + 1), "big") & ~kept
        grams[at] = (grams[at] & np.uint64(kept)) | np.uint64(blank)
    return grams


def low_bytes(grams: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` bytes of each gram."""
    return grams & np.uint64((1 << 8 * n) - 1)


class ContextCosts:
    """Costs of bytes after their longest known context, a column for each model.

    Each level holds grams with their costs, and contexts with the cost of falling back from them to
    the level below; levels go from the empty context to the longest one.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], flat: float):
        self.levels = [(KeyIndex(grams), cost.astype(np.float32), KeyIndex(contexts), fall.astype(np.float32))
                       for grams, cost, contexts, fall in levels]
        self.flat = flat
        self.models = levels[0][1].shape[1]

    def of(self, grams: np.ndarray) -> np.ndarray:
        """The cost of the last byte of each gram."""
        out = np.zeros((len(grams), self.models), np.float32)
        left = np.arange(len(grams))
        for order in range(len(self.levels) - 1, -1, -1):
            keys, cost, contexts, fall = self.levels[order]
            own = low_bytes(grams[left], order + 1)
            at = keys.find(own)
            hit = at >= 0
            out[left[hit]] += cost[at[hit]]
            left, own = left[~hit], own[~hit]
            if not len(left):
                return out
            at = contexts.find(own >> np.uint64(8))
            hit = at >= 0
            out[left[hit]] += fall[at[hit]]
        out[left] += self.flat
        return out


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums the rows of ``values`` that belong to each text; an empty text has 0."""
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    sums = np.add.reduceat(padded, offsets[:-1], axis=0, dtype=np.float64)
    sums[np.diff(offsets) == 0] = 0
    return sums
