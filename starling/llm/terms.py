"""Terms of many texts at once, found by array operations: runs of letters, with or without digits.

Every character from U+0080 on counts as a letter, and only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from starling.llm.words import run_hashes


class Terms(NamedTuple):
    """Terms in order: a 64-bit hash of each, the text it stands in, and where it lies among the units."""

    keys: np.ndarray
    text: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    units: np.ndarray

    def strings(self, at: np.ndarray) -> list[str]:
        """The terms with the given numbers."""
        data = self.units.tobytes()
        begins = self.begins[at]
        return [data[2 * a : 2 * b].decode("utf-16-le") for a, b in zip(begins.tolist(), (begins + self.sizes[at]).tolist())]


def blocks(texts: list[str | None], chars: int) -> Iterator[tuple[int, int]]:
    """Ranges that cover the texts in order, each with up to so many characters or a single longer text."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > chars and i > at:
            yield at, i
            at, size = i, len(text or "")
    if at < len(texts):
        yield at, len(texts)


@lru_cache(maxsize=2)
def _tables(digits: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = np.array([c >= 0x80 or chr(c).isalpha() or (digits and chr(c).isdigit()) for c in range(1 << 16)])
    lower = np.arange(1 << 16, dtype=np.uint16)
    lower[ord("A") : ord("Z") + 1] += 32
    return inside, lower


def terms_of(texts: list[str | None], digits: bool) -> Terms:
    """All terms of the texts; a null text has none."""
    raw = [(t or "").encode("utf-16-le") for t in texts]
    inside, lower = _tables(digits)
    units = lower[np.frombuffer(b"\n\0".join([b"", *raw, bytes(8)]), np.uint16)]
    edges = np.flatnonzero(np.diff(inside[units])) + 1  # the first and the last unit are outside
    begins, sizes = edges[::2], np.diff(edges)[::2]
    ends = np.cumsum([len(r) // 2 + 1 for r in raw], dtype=np.int64)
    return Terms(run_hashes(units, begins, sizes), np.searchsorted(ends, begins - 1, side="right"), begins, sizes, units)
