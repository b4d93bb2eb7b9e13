"""Words of texts as arrays of 64-bit hashes.

A run of words is hashed from the hashes of its words, so differences in white space or punctuation
between them don't matter. All hashes are the same in every process.
"""

from __future__ import annotations

import re

import numpy as np

#: Lower-cased ASCII letters and digits, and everything outside ASCII.
PLAIN_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PLAIN = np.array([bool(PLAIN_WORD.match(bytes([i]))) for i in range(256)])
#: Everything but white space.
UNSPACED = np.array([i not in (32, 9, 10, 11, 12, 13) for i in range(256)])

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each bit of a 64-bit value over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, in time linear in the values and pairs."""
    n = len(values) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(values * powers(BASE, n)[:-1], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, n)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every word of UTF-8 bytes; ``in_word`` tells which bytes form words."""
    points = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(in_word[points].astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    return run_hashes(BYTES[points], starts, ends), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, by the place of the first."""
    starts = np.arange(max(0, len(words) - size + 1))
    return run_hashes(words, starts, starts + size)
