"""Token ids of many texts at once, equal to what the tokenizers library returns.

A tokenizer whose text is split into words before merging gives every word the same ids wherever it
stands. Each process therefore asks the library for a word's ids once, keeps them in a table of
bounded size, and assembles texts from that table with array operations. Texts with characters
outside the table of character classes, or with a special token's own string, go to the library
whole. Very long words of any script are merged by `starling.llm.bpe.RunEncoder`, unless their text
holds a special token's string.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer, models, pre_tokenizers

from starling.llm.bpe import RunEncoder
from starling.llm.words import run_hashes

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0]
SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
#: Words longer than this are merged by halves and kept out of the table.
LONG_WORD = 64
#: Text without white space that may hold a word of more than LONG_WORD bytes.
LONG_RUN = regex.compile(rf"(?<!\S)\S{{{LONG_WORD // 4}}}")
#: Slots of the word table; it starts afresh when half of them are taken.
SLOTS = 1 << 21
#: Characters handled at once.
CHUNK_CHARS = 2_000_000


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case form of each 16-bit unit; only Latin letters and common punctuation are classed."""
    kinds = np.full(1 << 16, UNKNOWN, np.uint8)
    lower = np.arange(1 << 16, dtype=np.uint16)
    for code in [*range(0x250), *range(0x2010, 0x2028)]:
        c = chr(code)
        if len(c.lower()) == 1:
            kinds[code] = SPACE if code in SPACES else LETTER if regex.match(r"\p{L}", c) else NUMBER if regex.match(r"\p{N}", c) else OTHER
            lower[code] = ord(c.lower())
    return kinds, lower


class TokenEncoder:
    """Encodes lists of texts with one tokenizer file, without adding special tokens."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.by_word = SPLIT in json.dumps(spec["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\") and spec["model"].get("end_of_word_suffix") == "</w>"
        if not self.by_word:
            return
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.runs = RunEncoder(vocab, merges, "</w>")
        self.model = self.library.model
        self.words = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix="</w>"))
        self.words.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith("</w>")]] = True
        self.kinds, self.lower = _character_tables()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.entry = np.zeros(SLOTS, np.int32)
        self.begin = np.zeros(SLOTS // 2 + 1, np.int64)
        self.known = 0
        self.flat = np.zeros(1 << 20, np.uint32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text begins among them (one more entry than texts).

        A null text counts as empty.
        """
        texts = ["" if t is None else t for t in texts]
        if not self.by_word:
            return self._whole(texts)
        parts, counts, at = [], [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= CHUNK_CHARS):
                size += len(texts[end]) + 1
                end += 1
            ids, n = self._chunk(texts[at:end])
            parts.append(ids)
            counts.append(n)
            at = end
        starts = np.zeros(len(texts) + 1, np.int64)
        if parts:
            np.cumsum(np.concatenate(counts), out=starts[1:])
        return (np.concatenate(parts) if parts else np.zeros(0, np.uint32)), starts

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(x) for x in found], out=starts[1:])
        return np.fromiter((i for x in found for i in x), np.uint32, int(starts[-1])), starts

    def _any_script(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_whole`, but long words are merged by halves; the library's own steps find the words."""
        own = {}
        for i, text in enumerate(texts):
            if LONG_RUN.search(text) and not any(s in text for s in self.specials):
                words = [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
                if max(map(len, words), default=0) > LONG_WORD:
                    parts = (self.runs.merge(w).tolist() if len(w) > LONG_WORD else [t.id for t in self.model.tokenize(w)] for w in words)
                    own[i] = np.fromiter(chain.from_iterable(parts), np.uint32)
        ids, starts = self._whole(["" if i in own else t for i, t in enumerate(texts)])
        if not own:
            return ids, starts
        found = [own.get(i, ids[starts[i] : starts[i + 1]]) for i in range(len(texts))]
        return np.concatenate(found), np.cumsum([0, *map(len, found)])

    def _chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        units = np.frombuffer("\n".join(texts).encode("utf-16-le", "surrogatepass"), np.uint16)
        kinds = self.kinds[units]
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.specials)}
        if strange := np.flatnonzero(kinds == UNKNOWN).tolist():
            sizes = [len(t) if t.isascii() else len(t.encode("utf-16-le", "surrogatepass")) // 2 for t in texts]
            whole |= set(np.searchsorted(np.cumsum(np.array(sizes) + 1), strange, side="right").tolist())
        if whole:
            rest, order = self._chunk([("" if i in whole else t) for i, t in enumerate(texts)]), sorted(whole)
            ids, starts = self._any_script([texts[i] for i in order])
            pieces, counts, at = [], rest[1].copy(), np.concatenate([[0], np.cumsum(rest[1])])
            done = 0
            for k, i in enumerate(order):
                pieces += [rest[0][done : at[i]], ids[starts[k] : starts[k + 1]]]
                counts[i], done = starts[k + 1] - starts[k], at[i]
            return np.concatenate([*pieces, rest[0][done:]]), counts
        lower = np.concatenate([self.lower[units], np.zeros(8, np.uint16)])
        begins, sizes = self._words(kinds, lower)
        entries, extra = self._entries(lower, begins, sizes)
        first = self.begin[entries]
        many = self.begin[entries + 1] - first
        for word, ids in extra.items():
            many[word] = len(ids)
        ends = np.cumsum(many)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(first - (ends - many), many) + np.arange(total)] if not extra else self._with_long(first, many, ends, total, extra)
        sizes_of = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        upto = np.searchsorted(begins, np.cumsum(sizes_of))
        reached = np.concatenate([[0], ends])[upto]
        return ids, np.diff(reached, prepend=0)

    def _with_long(self, first, many, ends, total, extra) -> np.ndarray:
        source = np.repeat(first - (ends - many), many) + np.arange(total)
        for word in extra:
            source[ends[word] - many[word] : ends[word]] = 0
        ids = self.flat[source]
        for word, own in extra.items():
            ids[ends[word] - many[word] : ends[word]] = own
        return ids

    @staticmethod
    def _words(kinds: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and length of each word, as the split pattern cuts them."""
        start = kinds != SPACE
        start[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        quote = np.flatnonzero(start & (lower[: len(kinds)] == ord("'")))
        if len(quote):
            one, two = lower[quote + 1], lower[quote + 2]
            pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            short = np.isin(one, [ord(c) for c in "stmd"])
            taken = quote[short | pair]
            after = taken + 2 + pair[short | pair]
            start[taken + 1] = False
            after = after[after < len(kinds)]
            start[after[kinds[after] == LETTER]] = True
        bounds = np.flatnonzero(start | (kinds == SPACE))
        own = start[bounds]
        return bounds[own], np.diff(bounds, append=len(kinds))[own]

    def _entries(self, lower: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The table entry of each word; the ids of words too long for the table."""
        long = np.flatnonzero(sizes > LONG_WORD)
        sized = np.where(sizes > LONG_WORD, 0, sizes) if len(long) else sizes
        keys = run_hashes(lower, begins, sized)
        entries = self._find(keys)
        new = np.flatnonzero(entries < 0)
        if len(new):
            fresh, where = np.unique(keys[new], return_index=True)
            if self.known + len(fresh) > SLOTS // 2:
                self._forget()
                fresh, where = np.unique(keys, return_index=True)
                new = np.arange(len(keys))
            self._learn(lower, begins, sized, fresh, new[where])
            entries[new] = self._find(keys[new])
        return entries, {int(i): self.runs.encode(lower[begins[i] : begins[i] + sizes[i]].tobytes().decode("utf-16-le")) for i in long}

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(64 - 21)).astype(np.int64)
        seen = self.keys[slot]
        out = np.where(seen == keys, self.entry[slot], -1)
        left = np.flatnonzero((seen != keys) & (seen != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & (SLOTS - 1)
            seen = self.keys[slot[left]]
            hit = seen == keys[left]
            out[left[hit]] = self.entry[slot[left[hit]]]
            left = left[~hit & (seen != 0)]
        return out

    def _learn(self, lower, begins, sizes, keys: np.ndarray, at: np.ndarray) -> None:
        """Asks the library for the ids of new words and stores them."""
        text = lower.tobytes()
        ids, ends = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        full = np.flatnonzero(sizes[at] > 0)
        done = int(self.begin[self.known])
        for part in np.array_split(full, len(full) // 50_000 + 1):
            words = " ".join(text[2 * b : 2 * (b + n)].decode("utf-16-le") for b, n in zip(begins[at[part]].tolist(), sizes[at[part]].tolist()))
            got = np.array(self.words.encode(words, add_special_tokens=False).ids, np.uint32)
            ends.append(np.flatnonzero(self.ends_word[got]) + 1 + sum(map(len, ids)))
            ids.append(got)
        ids, ends = np.concatenate(ids), np.concatenate(ends)
        upto = np.zeros(len(keys), np.int64)
        upto[full] = ends
        np.maximum.accumulate(upto, out=upto)
        while done + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[done : done + len(ids)] = ids
        self.begin[self.known + 1 : self.known + 1 + len(keys)] = done + upto
        slot, entry = (keys >> np.uint64(64 - 21)).astype(np.int64), np.arange(self.known, self.known + len(keys), dtype=np.int32)
        self.known += len(keys)
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.entry[slot[placed]] = entry[placed]
            keys, slot, entry = keys[~placed], (slot[~placed] + 1) & (SLOTS - 1), entry[~placed]


def tokenizer_file(path: str | None = None) -> str:
    """The given tokenizer file, or the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """This process's encoder of a file; it keeps its word table between batches."""
    return TokenEncoder(path)
