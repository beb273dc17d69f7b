"""Whole texts as numpy arrays: words, word hashes and shingles of an Arrow batch.

Texts arrive in Arrow batches. They are cut into blocks of whole rows, so that
the working memory of a task depends on the block size and the longest text,
not on the batch. Words are maximal runs of bytes other than space and the
control characters tab to carriage return; A-Z are read as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_SPAN = 64
# One random number per position in a word and byte value.
_TABLE = np.random.default_rng(20240607).integers(1, 2**63, size=(_SPAN, 256), dtype=np.uint64)
_TABLE = np.ascontiguousarray(_TABLE[:, _LOWER])
_TABLE[:, _SPACE] = 0
_TABLE = _TABLE.ravel()
_MULTIPLIERS = np.random.default_rng(77).integers(1, 2**63, size=64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Block:
    """Consecutive whole texts: ``data`` holds their UTF-8 bytes, ``offsets`` where each begins."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and where each text's words begin among them."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(_SPACE[self.data], out=inside[:-1])
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[edges] |= inside[edges]
        stops = np.zeros(len(inside), bool)
        stops[1:] = inside[:-1] & ~inside[1:]
        stops[edges] |= inside[edges - 1]
        begin, end = np.flatnonzero(starts), np.flatnonzero(stops)
        return begin, end, np.searchsorted(begin, self.offsets)

    def word_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(begin):
            return np.zeros(0, np.uint64)
        place = np.arange(begin[0], len(self.data)) - np.repeat(begin, np.diff(np.append(begin, len(self.data))))
        data = self.data[begin[0]:]
        coded = _TABLE[(place % _SPAN) * 256 + data]
        if (end - begin).max() > _SPAN:
            coded = coded * (2 * (place // _SPAN) + 1).astype(np.uint64)
        return mix(np.add.reduceat(coded, begin - begin[0]) + (end - begin).astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words; none if there are fewer."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total += words[k:k + count] * _MULTIPLIERS[k]
    return mix(total)


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    begin, end, first_word = block.words()
    words = block.word_hashes(begin, end)
    shingles = window_hashes(words, width)
    for a, b in zip(first_word[:-1], first_word[1:]):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        elif b > a:
            yield mix((words[a:b] * _MULTIPLIERS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
