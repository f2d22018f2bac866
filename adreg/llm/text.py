"""Words of many texts at once, as NumPy arrays over one block of UTF-8 bytes.

Operators read Arrow batches in blocks of a few megabytes. A block never splits a
text, so memory is bounded by the block size or by the longest single text.
A word is a run of bytes other than space and \\x09-\\x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_VALUES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 2**64)
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` reads the hash of any span of `values`."""
    powers, _ = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal spans have equal hashes."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


class Block:
    """Some texts side by side. Null texts count as empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.n = len(texts)
        self.data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    @cached_property
    def _word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = _IN_WORD[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    @property
    def starts(self) -> np.ndarray:
        return self._word_edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._word_edges[1]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word; text i holds words first_word[i] to first_word[i + 1]."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(self.n), self.n_words)

    @cached_property
    def byte_sums(self) -> np.ndarray:
        return prefix_sums(_BYTE_VALUES[self.data])

    @cached_property
    def words(self) -> np.ndarray:
        """64-bit hash of each word."""
        return self.hashes(self.starts, self.ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans [start, end)."""
        return span_hashes(self.byte_sums, starts, ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of all windows of `width` consecutive words within one text."""
        return self.windows_of(self.words, width)

    def windows_of(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        last = np.repeat(self.first_word[1:], self.n_words)
        at = np.arange(len(words))
        at = at[at + width <= last]
        return at, span_hashes(prefix_sums(words), at, at + width)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum for each text of one value for each of the block's bytes."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    def part(self, start: int, end: int) -> Block:
        """The bytes from `start` to `end`, at most, as one text."""
        other = object.__new__(Block)
        other.n, other.data = 1, self.data[start:end]
        other.offsets = np.array([0, len(other.data)])
        return other

    def lowered(self) -> Block:
        """The same texts with A-Z as a-z."""
        other = object.__new__(Block)
        other.n, other.offsets = self.n, self.offsets
        upper = (self.data >= 0x41) & (self.data <= 0x5A)
        other.data = self.data + upper.astype(np.uint8) * np.uint8(0x20)
        return other


def slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of `texts` with at most `limit` bytes each, or one text."""
    if len(texts) == 0:
        return
    sizes = np.asarray(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        room = (ends[at - 1] if at else 0) + limit
        end = max(at + 1, int(np.searchsorted(ends, room, side="right")))
        yield at, min(end, len(texts))
        at = end


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """`texts` in blocks, in order."""
    for start, end in slices(texts, limit):
        yield Block(texts.slice(start, end - start))


def runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the spans [start, start + length) of sorted `starts` into maximal spans."""
    if len(starts) == 0:
        return starts, starts
    gap = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return starts[np.concatenate([[0], gap + 1])], starts[np.concatenate([gap, [len(starts) - 1]])] + length


def text_order(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Order by text number and then by hash."""
    order = np.argsort(hashes)
    text = text[order]
    if text.max(initial=0) < 1 << 16:
        text = text.astype(np.uint16)  # sorted in linear time
    return order[np.argsort(text, kind="stable")]
