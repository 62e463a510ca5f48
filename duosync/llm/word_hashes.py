"""Words of many texts at once, as 64-bit hashes, straight from Arrow buffers.

The near-duplicate and decontamination operators need the words of every text,
lower-cased in A-Z only and split at ASCII characters.  Both rules act on single
bytes of UTF-8, so numpy can apply them to the bytes of a whole block of texts
without making a Python string per word.  A word's hash is a polynomial over its
bytes, read off running sums; equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTER = np.random.RandomState(20240229).randint(1, 1 << 62, 256).astype(np.uint64)
for _upper in range(ord("A"), ord("Z") + 1):
    _LETTER[_upper] = _LETTER[_upper + 32]


def bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags: the bytes that belong to words, being in none of the ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that their order says nothing about the text."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the hash base and of its inverse, as long as the longest block so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, _BASE_INVERSE))
        return self.up, self.down


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(bounds) - 1`` of a column: text i has ``words[bounds[i]:bounds[i + 1]]``.

    Word k is made of the bytes ``begin[k]`` to ``end[k]`` after the start of text ``first``.
    """

    first: int
    bounds: np.ndarray
    words: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return at.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def blocks_of(at: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` bytes together; a longer text is a run of its own."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, last
        first = last


def word_blocks(texts: pa.Array, in_word: np.ndarray, powers: Powers) -> Iterator[Block]:
    """The word hashes of every text of a column, in blocks that bound the memory in use."""
    at, data = text_buffers(texts)
    for first, last in blocks_of(at):
        raw, edges = data[at[first]:at[last]], at[first:last + 1] - at[first]
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = in_word[raw]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # A text's last word ends with the text, even if the next text begins with a word.
        joints = edges[1:-1][inside[edges[1:-1]] & inside[edges[1:-1] + 1]]
        starts[joints] = ends[joints] = True
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
        up, down = powers.upto(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_LETTER[raw] * up[:len(raw)], out=sums[1:])
        yield Block(first, np.searchsorted(begin, edges), mixed((sums[end] - sums[begin]) * down[begin]), begin, end)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by the run's first word."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        total = total * _BASE + words[k:len(words) - length + 1 + k]
    return mixed(total)
