"""64-bit hashes of words and of runs of words, for many texts at once in numpy."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; ``count`` is rounded up so that few lengths are kept."""
    return all_powers(base, 1 << max(10, (count - 1).bit_length()))[:count]


@functools.lru_cache(maxsize=8)
def all_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)), dtype=np.uint64)


@functools.cache
def byte_values() -> np.ndarray:
    """A random value per byte, and 0 for the white space between words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space) in one array, and how many each text has."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    values = byte_values()[data]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.cumsum([1, *(len(t) + 1 for t in texts)])
    counts = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    sums = np.add.reduceat(values * powers(MULTIPLIER, len(data)), starts)
    return mix(sums * powers(pow(MULTIPLIER, -1, 1 << 64), len(data))[starts]), counts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    total = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for k in range(length if len(total) else 0):
        total += words[k:k + len(total)] * np.uint64(pow(MULTIPLIER, k + 1, 1 << 64))
    return mix(total)


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in UTF-8, null ones empty, in runs of about CHUNK_BYTES."""
    run, size = [], 0
    for t in texts:
        run.append((t.as_py() or "").encode())
        size += len(run[-1])
        if size >= CHUNK_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run
