"""Hashed word shingles of texts, computed with whole-array numpy operations.

Words are the runs between ASCII white space after lower-casing A-Z. A run of texts is
joined into one byte array; every word gets a 64-bit polynomial hash from a cumulative
sum over those bytes, and every shingle a hash of its words' hashes in order, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(b"\t\n\v\f\r ", np.uint8))
_BYTE = np.random.Generator(np.random.PCG64(2024)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
# Bytes of text hashed at once; a longer text is still taken whole.
_BLOCK = 1 << 18
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal only for equal input)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1) modulo 2 ** 64; the longest row so far is kept."""
    row = _powers.get(base)
    if row is None or len(row) < n:
        row = np.full(max(n, 2 * _BLOCK), base, np.uint64)
        row[0] = 1
        row = _powers[base] = np.multiply.accumulate(row)
    return row[:n]


def _blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > _BLOCK:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield block


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``width`` words. A text
    with fewer words is one shingle as a whole; a text without words has none."""
    for block in _blocks(texts):
        data = np.frombuffer(b" ".join([b"", *block, b""]).translate(_LOWER), np.uint8)
        space = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=total[1:])
        words = mix((total[ends] - total[starts]) * _power(_BASE_INVERSE, len(data))[starts])
        joined = np.full(max(0, len(words) - width + 1), width, np.uint64)
        for i in range(width):
            joined = mix(joined * np.uint64(_BASE) + words[i:i + len(joined)])
        last = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in block]))
        first = 0
        for stop in last.tolist():
            if stop - first >= width:
                yield np.unique(joined[first:stop - width + 1])
            elif stop > first:
                whole = np.full(1, stop - first, np.uint64)
                for i in range(first, stop):
                    whole = mix(whole * np.uint64(_BASE) + words[i:i + 1])
                yield whole
            else:
                yield words[:0]
            first = stop
