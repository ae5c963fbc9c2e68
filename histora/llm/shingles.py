"""Hashes of the five-word shingles of a text, by whole-array arithmetic.

Letters A-Z count as lower case; words are what lies between blanks, tabs and
line ends. A word's hash is a polynomial of its bytes, taken from running sums
over the text, and a shingle's hash mixes those of its words in order.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
CHUNK = 1 << 19  # bytes of text hashed at a time
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_KEPT = 1 << 21  # powers kept between texts; longer texts have their own made
_powers: dict[int, np.ndarray] = {}


def _power(base: int, count: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below ``count``."""
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, min(2 * count, _KEPT)), base, dtype=np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if len(powers) > _KEPT:
            return powers[:count]
        _powers[base] = powers
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * _CODES[i]
    return mix(total)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def _sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts).translate(_LOWER), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    borders = np.cumsum([0, *[len(t) + 1 for t in texts]])
    first = np.searchsorted(starts, borders).tolist()
    runs = _shingles(hashes, words) if len(hashes) >= words else hashes[:0]
    out = []
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= words:
            out.append(_distinct(runs[start : end - words + 1]))
        else:
            out.append(_shingles(hashes[start:end], end - start) if end > start else hashes[:0])
    return out


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    out: list[np.ndarray] = []
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= CHUNK:
            out += _sets(held, words)
            held, size = [], 0
    return out + (_sets(held, words) if held else [])
