"""Vectorised helpers on batches of UTF-8 texts, shared by the text operators.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are 64-bit sums of random byte values times
powers of an odd base, so any substring's hash comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Texts are processed in chunks of about this many bytes; a longer text is a chunk of its own."""

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + (1 << 16))
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            _powers[i] = np.multiply.accumulate(step)
    found = _powers[0][:n], _powers[1][:n]
    if n > 4 * CHUNK_BYTES:  # do not keep tables made for one very long text
        _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    return found


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums that ``span_hashes`` turns into substring hashes; one longer than data."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][:-1], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], equal wherever the bytes are equal."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values; empty when there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    if width == 1:
        return values
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


class TextBlock:
    """Texts joined by line feeds, with the words of all of them."""

    def __init__(self, texts: list[bytes]):
        self.n = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, self.n)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        edge = np.diff(IS_SPACE[self.data].view(np.int8), prepend=np.int8(1))
        self.word_start = np.flatnonzero(edge == -1)
        self.word_end = np.flatnonzero(edge == 1)
        self.word_end = self.word_end[len(self.word_end) - len(self.word_start) :]
        first = np.searchsorted(self.word_start, np.append(self.starts, len(self.data)))
        self.word_first = first
        self.word_counts = np.diff(first)

    def word_docs(self) -> np.ndarray:
        """The position of each word's text in the block."""
        return np.repeat(np.arange(self.n), self.word_counts)

    def word_hashes(self) -> np.ndarray:
        return span_hashes(prefix_hashes(self.data), self.word_start, self.word_end)


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes each, covering all of them."""
    low = size = 0
    for i, text in enumerate(texts):
        if i > low and size + len(text) > limit:
            yield low, i
            low, size = i, 0
        size += len(text) + 1
    if texts:
        yield low, len(texts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` word hashes, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(BASE) + words[i : i + n]
    return mix(out)


def smaller(batches: Iterator[pa.RecordBatch], rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task holds at once."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)
