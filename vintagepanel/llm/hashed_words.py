"""64-bit hashes of the words of a text, computed on its bytes in arrays."""

from __future__ import annotations

import numpy as np

#: The separators of a word pattern ``[^\x20\x09-\x0D]+``.
WHITE_SPACE = bytes([*range(9, 14), 32])
#: Every ASCII byte but letters and digits; bytes of other scripts are letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_PLACE = np.empty(0, dtype=np.uint64)


def _place_factors(n: int) -> np.ndarray:
    """Odd factors for the first ``n`` bytes of a word."""
    global _PLACE
    if len(_PLACE) < n:
        _PLACE = mixed(np.arange(7, 7 + max(64, 2 * n), dtype=np.uint64) * _ODD) | np.uint64(1)
    return _PLACE


def word_hashes(text: str, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """Hash of each word in order, with ASCII capitals read as small letters."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), dtype=np.uint8)
    gap = np.zeros(256, dtype=bool)
    gap[list(separators)] = True
    inside = np.concatenate(([False], ~gap[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    letters = data[inside[1:-1]]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    sums = np.add.reduceat(_BYTE[letters] * _place_factors(int(sizes.max()))[place], first)
    return mixed(sums + sizes.astype(np.uint64) * _ODD)


def joined(*parts: np.ndarray) -> np.ndarray:
    """Hash of hashes at the same index; their order counts."""
    total = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        total = mixed(total * _ODD + part + np.uint64(1))
    return total
