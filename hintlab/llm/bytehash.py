"""Vectorised hashing of words and byte windows inside Arrow batches.

A prefix sum of ``value[byte] * base**position`` (mod 2**64) gives the hash of
any byte range in constant time, so words, word sequences and sliding windows
are all hashed by a few NumPy passes over a whole batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
U64 = np.uint64

# Byte classes: ASCII white space, and the characters of a plain word.
SPACE = [0x20, *range(0x09, 0x0E)]
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[SPACE] = False
ALNUM_BYTES = np.zeros(256, bool)
ALNUM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
EXACT_VALUES = _values.copy()
#: As EXACT_VALUES, with A-Z read as a-z.
LOWER_VALUES = _values.copy()
LOWER_VALUES[0x41:0x5B] = _values[0x61:0x7B]

_powers: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse (mod 2**64) for i below ``n`` at least."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Texts(NamedTuple):
    """Consecutive documents of a batch: ``rows`` of it, their bytes and offsets."""

    rows: range
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Cuts a text column into runs of whole documents of about ``max_bytes``.

    A longer document makes a run of its own. NULL counts as empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + 60_000, len(column))
        part = ends[first : last + 1]
        yield Texts(range(first, last), data[part[0] : part[-1]], part - part[0])
        first = last


def prefix_hash(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` takes the hash of any range."""
    out = np.zeros(len(data) + 1, U64)
    # In place, as each of these arrays is eight times as large as the text.
    np.take(values, data, out=out[1:], mode="clip")
    out[1:] *= powers(len(data))[0][: len(data)]
    return np.cumsum(out, out=out)


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``, equal for equal bytes anywhere."""
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


class Words(NamedTuple):
    """All words of a slice: byte ranges, hashes, and each document's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def find_words(texts: Texts, letters: np.ndarray = WORD_BYTES) -> Words:
    """The maximal runs of ``letters`` in each document, hashed with A-Z lower-cased.

    ``first[d]`` is the index of document d's first word; ``first[-1]`` is the
    number of words.
    """
    inside = letters[texts.data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    before[texts.offsets[texts.offsets < len(inside)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    edges = texts.offsets[1:] - 1
    after[edges[edges >= 0]] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = mix(range_hash(prefix_hash(texts.data, LOWER_VALUES), start, end))
    return Words(start, end, hashes, np.searchsorted(start, texts.offsets))
