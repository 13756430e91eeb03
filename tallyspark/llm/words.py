"""Words of many texts at once: numpy helpers for functions that Spark runs
over Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
Everything works on the bytes of a batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of row i; ``start`` and ``end``
    are byte positions in ``data``; ``hash`` holds 64 bits for each word."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if len(known) <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known


_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of positions, equal for
    equal runs wherever they stand (a polynomial over prefix sums)."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values))[: len(values)], out=total[1:])
    back = _power(pow(_BASE, -1, 1 << 64), len(values) + 1)
    return mixed((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole texts of at most ``limit`` bytes (or one longer text),
    with the position of their first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one
    more position than texts). A null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]: at[-1]], at - at[0]


def find_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of all texts: data, first, start and end as in ``Words``."""
    data, at = bytes_of(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return data, np.searchsorted(start, at), start, end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of all texts; ``lower`` folds A-Z first."""
    data, first, start, end = find_words(texts, lower)
    return Words(data, first, start, end, span_hashes(_LETTER[data], start, end))


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, the number of the distinct word at
    each position, and where each text's positions begin."""
    data, first, start, end = find_words(texts)
    packed = data[_IS_WORD[data]]
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(packed)).dictionary_encode()
    return words.dictionary, np.asarray(words.indices), first


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's begin. A row
    with fewer words has its whole sequence as one; a row without words none."""
    counts = np.diff(words.first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    return span_hashes(words.hash, start, start + np.repeat(np.minimum(counts, size), n)), first
