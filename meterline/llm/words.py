"""Words of UTF-8 text as arrays: bounds and 64-bit hashes, one vectorised pass per text.

All separators are ASCII, and no byte of a multi-byte UTF-8 character is, so
words can be cut on bytes.
"""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
#: Words between white space: anything but the space and U+0009 to U+000D.
BETWEEN_SPACES = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes with A-Z turned to a-z.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes of a text that are hashed at once; each takes up some 30 bytes meanwhile.
PIECE = 1 << 22

_rng = np.random.default_rng(20240131)
_LETTER = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * len(_powers["up"]), 1 << 16)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which hashes_between takes the hash of any stretch of values."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][: len(values)], out=total[1:])
    return total


def hashes_between(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((total[ends] - total[starts]) * _power_tables(len(total))[1][starts])


def sums_over(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair of bounds."""
    return hashes_between(prefix_sums(values), starts, ends)


def as_bytes(column, i: int) -> np.ndarray:
    """UTF-8 bytes of row i of an Arrow string column; none for null."""
    value = column[i]
    if not value.is_valid or not (raw := value.as_buffer()).size:
        return np.zeros(0, np.uint8)
    return np.frombuffer(raw, np.uint8)


def bounds(data: np.ndarray, letters: np.ndarray = BETWEEN_SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of bytes that `letters` admits."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, letters: np.ndarray = BETWEEN_SPACES) -> np.ndarray:
    """A 64-bit hash for every word of a text, in order. Long texts are hashed piece by piece."""
    starts, ends = bounds(data, letters)
    cuts = [0, *np.searchsorted(starts, np.arange(PIECE, len(data), PIECE)), len(starts)]
    hashes = [np.zeros(0, np.uint64)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            offset = starts[a]
            hashes.append(sums_over(_LETTER[data[offset : ends[b - 1]]], starts[a:b] - offset, ends[a:b] - offset))
    return np.concatenate(hashes)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of `size` consecutive words; empty if there are fewer."""
    starts = np.arange(max(0, len(words) - size + 1))
    return sums_over(words, starts, starts + size)
