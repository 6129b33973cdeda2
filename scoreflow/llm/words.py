"""Vectorised word splitting and hashing of whole texts, for tasks that work on Arrow batches.

A word is a run of characters outside ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased. Words are hashed from
the UTF-8 bytes with a polynomial over the ring of 64-bit integers, so a batch of texts takes a handful of
numpy passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes; one longer text makes a run of its own.
RUN_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # int64, one more than there are texts
    prefixes: np.ndarray | None  # uint64 hash of each word's first bytes, if asked for


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value for every byte (A-Z as a-z), and which bytes are white space."""
    values = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return values, space


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text begins (one more entry than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[begins[0] : begins[-1]], begins - begins[0]


def runs_of_texts(begins: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``run_bytes`` bytes each; every text is in exactly one."""
    start, texts = 0, len(begins) - 1
    while start < texts:
        stop = int(np.searchsorted(begins, begins[start] + run_bytes, "right")) - 1
        stop = min(texts, max(stop, start + 1))
        yield start, stop
        start = stop


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of each stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def hashed_words(texts: pa.Array, prefix: int = 0) -> Words:
    """Hashes of the words of every text. ``prefix``: also hash the first so many bytes of each word."""
    data, begins = text_buffers(texts)
    values, space = _byte_values()
    size = len(data)
    if not size:
        none = np.empty(0, np.uint64)
        return Words(none, np.zeros(len(begins), np.int64), none if prefix else None)
    solid = ~space[data]
    edge = np.empty(size, bool)  # where a word begins: after a space, or where a text begins
    edge[0] = True
    np.logical_not(solid[:-1], out=edge[1:])
    inner = begins[(begins < size)]
    edge[inner] = True
    edge &= solid
    start = np.flatnonzero(edge)
    last = np.empty(size, bool)
    last[-1] = True
    np.logical_not(solid[1:], out=last[:-1])
    last[inner[inner > 0] - 1] = True
    last &= solid
    stop = np.flatnonzero(last) + 1
    power, inverse = _powers(max(RUN_BYTES * 2, 1 << (size - 1).bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values[data] * power[:size], out=sums[1:])
    first = np.searchsorted(start, begins)
    back = inverse[start]
    hashes = mix((sums[stop] - sums[start]) * back)
    heads = mix((sums[np.minimum(stop, start + prefix)] - sums[start]) * back) if prefix else None
    return Words(hashes, first.astype(np.int64), heads)


def batch_words(texts: pa.Array, prefix: int = 0) -> Iterator[tuple[int, int, Words]]:
    """``(start, stop, words)`` for runs of texts of bounded size that together cover all texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, begins = text_buffers(texts)
    for start, stop in runs_of_texts(begins):
        yield start, stop, hashed_words(texts.slice(start, stop - start), prefix)
