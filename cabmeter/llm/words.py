"""Hashed words of Arrow text columns, computed on whole arrays of bytes.

A text is read as UTF-8 bytes with A-Z lowered. Every byte is either a separator or part
of a word, so a word is a run of word bytes; all bytes of non-ASCII characters are word
bytes. Words and runs of words become 64-bit hashes. Texts are taken in blocks of a few
megabytes, so memory follows the block or the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Words are runs of anything but white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, letters a-z and non-ASCII characters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(log2_size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: np.uint64) -> np.ndarray:
        steps = np.full(1 << log2_size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(_BASE_INVERSE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    up, down = _powers(max(21, int(n).bit_length()))
    return up[:n], down[:n]


@lru_cache(maxsize=4)
def _byte_values(separators: bytes) -> np.ndarray:
    """A random value per byte after lowering A-Z; zero for separators."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    values[list(separators)] = 0
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


@dataclass
class Words:
    """Word hashes of consecutive texts: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each word on, and whether they fit in the text."""
        n = len(self.hashes)
        out, fits = np.zeros(n, np.uint64), np.zeros(n, bool)
        if n >= length:
            up, down = powers(n + 1)
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self.hashes * up[:n], out=sums[1:])
            out[: n - length + 1] = mix((sums[length:] - sums[: n - length + 1]) * down[: n - length + 1])
            ends = np.repeat(self.bounds[1:], self.counts)
            fits = np.arange(n) + length <= ends
        return out, fits

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``length`` words, a shorter text being one run, with its text's number."""
        values, fits = self.runs(length)
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        short = np.flatnonzero((self.counts > 0) & (self.counts < length))
        if len(short) == 0:
            return values[fits], owner[fits]
        up, _ = powers(length)
        whole = np.array([np.sum(self.hashes[self.bounds[i]:self.bounds[i + 1]] * up[: self.counts[i]])
                          for i in short], np.uint64)
        whole = mix(whole + self.counts[short].astype(np.uint64))
        order = np.argsort(np.concatenate([owner[fits], short]), kind="stable")
        return np.concatenate([values[fits], whole])[order], np.concatenate([owner[fits], short])[order]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null text counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Words of the texts that lie one after another in ``data``."""
    n = len(data)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    values = _byte_values(separators)[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), bounds)
    up, down = powers(n)
    values *= up
    return Words(mix(np.add.reduceat(values, starts) * down[starts]), bounds)


def word_blocks(column: pa.Array, separators: bytes) -> Iterator[tuple[int, int, Words]]:
    """(first text, end, words) for each block of a text column."""
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        part = offsets[first:last + 1]
        yield first, last, hash_words(data[part[0]:part[-1]], part - part[0], separators)


def _slide(x: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """choose over x[i:i + width] for every i that has so many values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = choose(x[: len(x) - step], x[step:])
        done += step
    return x


def minimisers(words: Words, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose run of ``length`` words has the least hash of some ``window`` neighbours.

    The choice depends on the words in the window alone, so two texts that share
    ``length + window - 1`` consecutive words choose the same run there. Equal least
    hashes are all chosen. Returns positions in ``words.hashes`` and the hashes.
    """
    values, _ = words.runs(length)
    n = len(values)
    if n < length + window - 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _slide(values, window, np.minimum)
    ends = np.repeat(words.bounds[1:], words.counts)[: len(least)]
    least[np.arange(len(least)) + (length + window - 1) > ends] = 0
    edge = np.zeros(window - 1, np.uint64)
    highest = _slide(np.concatenate([edge, least, edge]), window, np.maximum)
    chosen = np.flatnonzero((highest == values) & (values != 0))
    return chosen, values[chosen]


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from its values in order and the length of each list."""
    bounds = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values).cast(kind))


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed values that Spark's bigint holds."""
    return np.ascontiguousarray(values).view(np.int64)
