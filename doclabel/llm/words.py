"""Words, word shingles and their 64-bit hashes, computed over blocks of whole texts.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z are lower-cased first.  Texts are UTF-8
bytes.  All words of a block are hashed together with a running polynomial, so
the cost is a few array passes over the bytes and memory stays bounded by the
block (or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; those for very long texts are not kept."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps))
    if n <= 2 * BLOCK_BYTES:
        _powers[:] = tables
    return tables[0], tables[1]


@dataclass
class Words:
    """Words of consecutive texts: hash, text index and byte range in ``data``."""

    first: int  # index of the first text of the block
    n_texts: int
    data: bytes
    hashes: np.ndarray
    text: np.ndarray  # index within the block of each word's text
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # word range of text i: offsets[i]:offsets[i + 1]
    text_starts: np.ndarray  # first byte of text i in data


def scan(texts: list[bytes], lower: bool = True, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Hash the words of ``texts`` block by block; every text lies whole in one block."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < block_bytes):
            size += len(texts[last]) + 1
            last += 1
        yield _scan_block(first, texts[first:last], lower)
        first = last


def _scan_block(first: int, texts: list[bytes], lower: bool) -> Words:
    data = b"\n" + b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data.lower() if lower else data, dtype=np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _power_tables(len(raw) + 1)
    running = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * inverse[starts])
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    text_starts = 1 + np.concatenate(([0], np.cumsum(lengths + 1)))
    offsets = np.searchsorted(starts, text_starts)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return Words(first, len(texts), data, hashes, text, starts, ends, offsets, text_starts)


def windows(hashes: np.ndarray, text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of the up to ``k`` values from each position on, whether all ``k`` lie in its text)."""
    out = hashes.copy()
    factor = _STEP
    for j in range(1, k):
        same = text[j:] == text[:-j]
        out[:-j] += np.where(same, hashes[j:] * factor, np.uint64(0))
        factor = np.uint64(int(factor) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)
    whole = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= k:
        whole[: len(hashes) - k + 1] = text[k - 1 :] == text[: len(hashes) - k + 1]
    return mix(out), whole


def shingle_sets(words: Words, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and their ranges per text.

    A text with fewer than ``k`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes, keep = windows(words.hashes, words.text, k)
    counts = np.diff(words.offsets)
    short = (counts > 0) & (counts < k)
    keep[words.offsets[:-1][short]] = True
    hashes, text = hashes[keep], words.text[keep]
    bounds = np.searchsorted(text, np.arange(words.n_texts + 1))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        hashes[lo:hi].sort()
    distinct = np.ones(len(hashes), dtype=bool)
    distinct[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[distinct], np.searchsorted(text[distinct], np.arange(words.n_texts + 1))


class SpanHashes:
    """Hashes of any consecutive values, each found in constant time."""

    def __init__(self, hashes: np.ndarray):
        power, self._inverse = _power_tables(len(hashes) + 1)
        self._running = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * power[: len(hashes)], out=self._running[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values start:end, for each pair."""
        return mix((self._running[end] - self._running[start]) * self._inverse[start])


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the leftmost smallest of the ``width`` values from each place on."""
    least, reach = np.arange(len(values)), 1
    while reach < width and len(least):
        step = min(reach, width - reach)
        left, right = least[:-step], least[step:]
        least, reach = np.where(values[right] < values[left], right, left), reach + step
    return least
