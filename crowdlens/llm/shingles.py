"""Words and five-word shingles of a text as 64-bit hashes, in numpy.

A word is a run of bytes other than ASCII white space, with A-Z in lower
case. Each word's hash is a difference of prefix sums, so all words of a text
come out of a few array operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20  # long texts are hashed piece by piece, cut at white space

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RNG = np.random.default_rng(20240301)  # fixed: hashes must agree between tasks and runs
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) <= n:
        size = max(2 * n, 1 << 14)
        for slot, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[slot] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


def _pieces(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > PIECE_BYTES:
        cut = _SPACE.search(data, start + PIECE_BYTES)
        if not cut:
            break
        yield data[start:cut.start()]
        start = cut.start()
    yield data[start:] if start else data


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; empty for a null or blank text."""
    parts = []
    for piece in _pieces((text or "").encode().lower()):
        raw = np.frombuffer(piece, np.uint8)
        inside = np.concatenate(([False], ~_IS_SPACE[raw], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        up, down = _powers(len(raw))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[:len(raw)])))
        first, last = edges[::2], edges[1::2]
        parts.append(mix((sums[last] - sums[first]) * down[first]))
    return np.concatenate(parts)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width), np.uint64)
    for i in range(width):
        total += words[i:i + n] * _PLACE[i]
    return np.unique(mix(total))
