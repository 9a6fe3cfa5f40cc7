"""Vectorised work on the UTF-8 bytes of many texts at once.

Texts arrive in Arrow batches whose bytes already lie side by side, so
words and n-grams of a few megabytes of text are found and hashed with a
handful of numpy calls and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text handled at once; a longer single text is a chunk of its own
SMALL_CHUNK_BYTES = 1 << 18  # for work that takes many times the memory of its text
CHUNK_ROWS = 1 << 16  # texts handled at once

RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256).astype(np.uint64)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes outside runs of white space (tab to carriage return, and space).
NON_SPACE = np.ones(256, bool)
NON_SPACE[[32, *range(9, 14)]] = False

#: ASCII digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Chunk:
    """Consecutive rows of a batch: their bytes and where each text starts and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string or binary column into chunks of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, row + CHUNK_ROWS, len(column))
        yield Chunk(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(radix: int, n: int) -> np.ndarray:
    """radix**0 ... radix**(n-1) modulo 2**64; the longest table asked for is kept."""
    table = _powers.get(radix)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), radix % 2**64, np.uint64)
        table[0] = 1
        table = _powers[radix] = np.cumprod(table)
    return table[:n]


class SpanHasher:
    """64-bit hashes of any byte ranges of a text, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(RADIX, len(data)), out=self.sums[1:])
        self.inverse = powers(pow(RADIX, -1, 2**64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hashes of every range of `width` bytes."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Words:
    """The words of a chunk: byte range, hash, and the text (row of the chunk) each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    hasher: SpanHasher

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(chunk: Chunk, word_bytes: np.ndarray) -> Words:
    """Runs of `word_bytes`, ASCII letters lower-cased; a word never spans two texts."""
    inside = word_bytes[chunk.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hasher = SpanHasher(LOWER[chunk.data])
    return Words(starts, ends, hasher(starts, ends), np.searchsorted(starts, chunk.offsets), hasher)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of `n` consecutive items (order matters)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(RADIX) + hashes[i:len(hashes) - n + 1 + i]
    return mix(out)


def whole_runs(first: np.ndarray, n: int) -> np.ndarray:
    """Which runs of `n` consecutive words stay inside one text."""
    total = int(first[-1])
    if total < n:
        return np.zeros(0, bool)
    end_of_text = np.repeat(first[1:], np.diff(first))
    return np.arange(total - n + 1) + n <= end_of_text[:total - n + 1]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    done = 1
    while done < width and len(values):
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values
