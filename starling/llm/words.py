"""Hashes of runs of characters and of words, for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_KEEP = np.array([0, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFFFFFF, 0xFFFFFFFFFFFFFFFF], np.uint64)
_MIX, _SEED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _SEED
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def run_hashes(units: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash, never 0, of each run of 16-bit units; `units` needs four spare units at its end."""
    four = np.ndarray(len(units) - 3, np.uint64, units.tobytes(), strides=(2,))
    keys = (sizes.astype(np.uint64) + np.uint64(1)) * _SEED
    live = np.arange(len(sizes))
    for k in range(0, int(sizes.max(initial=0)), 4):
        live = live[sizes[live] > k]
        h = (keys[live] ^ (four[begins[live] + k] & _KEEP[np.minimum(sizes[live] - k, 4)])) * _MIX
        keys[live] = h ^ (h >> np.uint64(29))
    keys[keys == 0] = 1
    return keys


@lru_cache(maxsize=1)
def _in_words() -> np.ndarray:
    return np.array([chr(c).isalnum() or 0xD800 <= c < 0xE000 or 0x300 <= c < 0x370 for c in range(1 << 16)])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, in lower case, and the number of the text it stands in."""
    texts = [t.lower() for t in texts]
    units = np.frombuffer("\n".join(texts).encode("utf-16-le", "surrogatepass") + b"\n\0" * 5, np.uint16)
    inside = _in_words()[units]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    begins, sizes = edges[::2], np.diff(edges)[::2]
    ends = np.cumsum([(len(t) if t.isascii() else len(t.encode("utf-16-le", "surrogatepass")) // 2) + 1 for t in texts])
    return run_hashes(units, begins, sizes), np.searchsorted(ends, begins, side="right")
