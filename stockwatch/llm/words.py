"""Words of UTF-8 texts as numpy arrays: splitting, hashing and shingling many rows at once.

Words are maximal runs of bytes other than ASCII white space (space, tab to carriage return), with
A-Z lower-cased. Their 64-bit hashes come from running sums over the bytes, so the cost per word
doesn't depend on Python. Work goes in pieces of a quarter megabyte, so memory stays flat for long
texts and for large Arrow batches alike.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The functions below run inside tasks; shipping them by value spares installing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 18
_WORD_SEED, _BASE = 20240229, 0x9E3779B97F4A7C15
SHINGLE_WORDS = 5


class Words(NamedTuple):
    """The words of consecutive rows: row i owns words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    prefixes: list[np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row starts and ends in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about PIECE_BYTES together, or one longer row: first row, end, bytes, bounds."""
    data, bounds = utf8(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(bounds, bounds[row] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


class Splitter:
    """Splits rows into hashed words; prefix_bytes asks for hashes of word beginnings as well."""

    def __init__(self, prefix_bytes: tuple[int, ...] = ()):
        self.prefix_bytes = prefix_bytes
        self.byte_value = random_odd(256, _WORD_SEED)
        self.byte_value[65:91] = self.byte_value[97:123]
        self.in_word = np.ones(256, bool)
        self.in_word[[9, 10, 11, 12, 13, 32]] = False
        self.powers = self.inverses = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        """Have at least n powers of the base, and of its inverse."""
        if len(self.powers) < n:
            factors = np.full((2, n), _BASE, np.uint64)
            factors[1] = pow(_BASE, -1, 1 << 64)
            factors[:, 0] = 1
            self.powers, self.inverses = np.multiply.accumulate(factors, axis=1)

    def _piece(self, data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, ...]:
        self.grow(len(data) + 1)
        word = self.in_word[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = row_starts[(row_starts > 0) & (row_starts < len(data))]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte_value[data] * self.powers[:len(data)], out=total[1:])
        begun, scale = total[starts], self.inverses[starts]
        prefixes = [mix((total[np.minimum(ends, starts + p)] - begun) * scale) for p in self.prefix_bytes]
        return mix((total[ends] - begun) * scale), starts, ends, *prefixes

    def split(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """All words of the rows that `bounds` marks in `data`."""
        found, at = [], 0
        while at < len(data):
            end = min(len(data), at + PIECE_BYTES) if len(bounds) == 2 else len(data)
            while end < len(data) and self.in_word[data[end]]:  # a piece ends before white space
                step = np.flatnonzero(~self.in_word[data[end:end + PIECE_BYTES]])
                end = end + int(step[0]) if len(step) else min(len(data), end + PIECE_BYTES)
            part = self._piece(data[at:end], bounds[:-1] - at)
            found.append((part[0], part[1] + at, part[2] + at, *part[3:]))
            at = end
        if not found:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64),
                      *(np.zeros(0, np.uint64) for _ in self.prefix_bytes))]
        hashes, starts, ends, *prefixes = (np.concatenate(x) if len(found) > 1 else x[0] for x in zip(*found))
        return Words(hashes, starts, ends, np.searchsorted(starts, bounds), prefixes)


def windows(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """A hash for each run of len(multipliers) words; zero multipliers leave a position out."""
    n = len(hashes) - len(multipliers) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, m in enumerate(multipliers):
        if m:
            total += hashes[k:k + n] * m
    return mix(total)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Each row's distinct five-word shingles, sorted; shorter rows are one shingle, empty ones none."""
    multipliers = random_odd(SHINGLE_WORDS, 5)
    runs = windows(words.hashes, multipliers)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(runs[a:b - SHINGLE_WORDS + 1])
        else:
            short = words.hashes[a:b]
            yield mix(np.array([(short * multipliers[:b - a]).sum() + np.uint64(b - a)], np.uint64)) if b > a else short
