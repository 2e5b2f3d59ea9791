"""Words and word windows of whole Arrow text columns, as 64-bit hashes computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer text is a block of its own and is hashed piece by piece.
BLOCK_BYTES = 4 << 20

_RANDOM = np.random.default_rng(20_240_607)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_WINDOW_FACTORS = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

SPACES = b"\t\n\x0b\x0c\r "
NOT_SPACE = np.isin(np.arange(256), list(SPACES), invert=True)


class Words(NamedTuple):
    """The words of several texts in order: `hashes` of all, and where each text's words begin in it."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most so many bytes of text each, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for row, more in enumerate(sizes):
        if row > start and size + more > most:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += more
    if start < len(sizes):
        yield batch.slice(start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's bounds in them; NULL is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word: what stands between ASCII white space or the bounds of a text."""
    inside = NOT_SPACE[data]
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    edge[first] = inside[first]
    starts = np.flatnonzero(edge)
    edge[:] = inside
    edge[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    edge[last] = inside[last]
    return starts, np.flatnonzero(edge) + 1


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space. lower: A-Z count as a-z."""
    data, bounds = utf8(texts)
    starts, ends = word_spans(data, bounds)
    return Words(hash_spans(data, starts, ends, lower), np.searchsorted(starts, bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each span of bytes, a few megabytes at a time."""
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        lengths = ends[at:to] - starts[at:to]
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE))
        terms = values[data[np.repeat(starts[at:to], lengths) + place]] * powers[place]
        hashes[at:to] = mix(np.add.reduceat(terms, first))
        at = to
    return hashes


def windows(words: Words, size: int) -> Words:
    """Hashes of every run of `size` words inside one text; texts with fewer words have none."""
    n = len(words.hashes) - size + 1
    counts = np.maximum(words.counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0 or first[-1] == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(words.first), np.int64))
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words.hashes[i : i + n] * _WINDOW_FACTORS[i]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    return Words(mix(total[at]), first)
