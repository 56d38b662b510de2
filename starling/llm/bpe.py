"""Byte-pair encoding of long unsplit text by tree concatenation.

A run of text without a split point is halved until the parts are short. The parts are encoded
together, in parallel where the library has threads. Neighbours are then joined pairwise: the
tokens around each join are encoded again in a growing window, until the window begins and ends
with tokens that both sides already had. The result equals encoding the whole run at once.
"""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

#: Byte-level characters in a leaf of the tree, and tokens taken from each side of a join at first.
LEAF, WINDOW = 256, 8


class RunEncoder:
    """Encodes one unsplit run with the vocabulary and merges of a byte-level BPE model."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str | None):
        self.inner = Tokenizer(models.BPE(vocab, merges))
        self.last = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix=suffix)) if suffix else self.inner
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        cut = len(suffix or "")
        self.width = {i: len(t) - cut if suffix and t.endswith(suffix) else len(t) for t, i in vocab.items()}

    def encode(self, run: str) -> np.ndarray:
        """The ids of a run of any length; an empty run has none."""
        return self.merge("".join(piece for piece, _ in self.bytes.pre_tokenize_str(run)))

    def merge(self, text: str) -> np.ndarray:
        """The ids of a run that is written in byte-level characters already."""
        if not text:
            return np.zeros(0, np.uint32)
        cuts = [*range(0, len(text), LEAF), len(text)]
        leaves = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        parts = [e.ids for e in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)]
        parts.append(self.last.encode(leaves[-1], add_special_tokens=False).ids)
        begins = cuts[:-1]
        while len(parts) > 1:
            pairs = range(0, len(parts) - 1, 2)
            joined = [self._join(text, begins[i + 1], parts[i], parts[i + 1], i + 2 == len(parts)) for i in pairs]
            if len(parts) % 2:
                joined.append(parts[-1])
            parts, begins = joined, begins[::2]
        return np.array(parts[0], np.uint32)

    def _join(self, text: str, seam: int, left: list[int], right: list[int], at_end: bool) -> list[int]:
        """Tokens of two neighbouring parts as one; `seam` is where the right part begins."""
        size = WINDOW
        while True:
            a, b = left[-size:], right[:size]
            all_left, all_right = len(a) == len(left), len(b) == len(right)
            begin, end = seam - sum(map(self.width.__getitem__, a)), seam + sum(map(self.width.__getitem__, b))
            encoder = self.last if at_end and all_right else self.inner
            window = encoder.encode(text[begin:end], add_special_tokens=False).ids
            half = size // 2
            kept_left = all_left or window[:half] == a[:half]
            kept_right = all_right or window[-half:] == b[-half:]
            if kept_left and kept_right:
                return left[: len(left) - len(a)] + window + right[len(b) :]
            size *= 2
