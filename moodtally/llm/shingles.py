"""Word shingles of a text as 64-bit hashes, computed with numpy on its bytes.

Words are runs of anything but space and the characters 9 to 13; A-Z count as
a-z.  A shingle is ``words`` consecutive words; a text with fewer words is one
shingle.  Null, empty and blank texts have none.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BYTE[_BLANK] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEXT_WORD = np.uint64(0xD1B54A32D192ED03)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    blank = _BLANK[raw]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Each word is a polynomial in _STEP over its own bytes; blanks after it add nothing.
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    powers = np.full(int(place.max()) + 1, _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mixed(np.add.reduceat(_BYTE[raw[starts[0] :]] * powers[place], starts - starts[0]))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``text``, sorted."""
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _NEXT_WORD + h[k : len(h) - size + 1 + k]
    return np.unique(mixed(out))


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    total = shingles.sum(dtype=np.uint64, keepdims=True) * _STEP + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])
