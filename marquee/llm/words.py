"""Vectorized word splitting over the UTF-8 buffers of Arrow text columns.

Everything here works on whole batches with numpy, so the cost per word is a
few array operations rather than a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to a word when words end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to a word when words are runs of letters (ASCII or not).
LETTERS = np.zeros(256, bool)
LETTERS[97:123] = True
LETTERS[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some documents that lie one after another in ``data``."""

    rows: slice  # which rows of the batch these documents are
    data: np.ndarray  # lower-case bytes, 0 where no word is
    inside: np.ndarray  # whether a byte belongs to a word
    breaks: np.ndarray  # byte offset of each document, and the end
    start: np.ndarray  # byte offset of each word
    first: np.ndarray  # index of each document's first word, and the end

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per word of per-byte values that are zero outside words."""
        return np.add.reduceat(values, self.start, axis=0) if len(self.start) else values[:0]

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        lengths = np.diff(np.append(self.start, len(self.data)))
        place = np.arange(self.start[0], len(self.data)) - np.repeat(self.start, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE))
        spread = np.zeros(len(self.data), np.uint64)
        spread[self.start[0]:] = powers[place]
        if prefix:
            spread[self.start[0]:][place >= prefix] = 0
        mixed = self.sums(spread * (self.data + self.inside.astype(np.uint64)))
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets in ``first``; empty ranges give zero."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a text column; a null reads as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def split_words(column: pa.Array, member: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Split a text column into words of ``member`` bytes, in blocks of whole documents."""
    data, offsets = text_buffers(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1)
        text = _LOWER[data[offsets[low] : offsets[high]]]
        breaks = offsets[low : high + 1] - offsets[low]
        inside = member[text]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        begun = breaks[:-1][breaks[:-1] < len(text)]
        opens[begun] = inside[begun]
        start = np.flatnonzero(opens)
        yield Words(slice(low, high), text * inside, inside, breaks, start, np.searchsorted(start, breaks))
        low = high
