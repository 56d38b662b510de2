"""Token ids of a piece vocabulary with scores, exactly as the sentencepiece library encodes.

Such a vocabulary merges the neighbours whose union has the best score, again and again. The same
ids are found from left to right: take the longest piece that matches (one Aho-Corasick pass finds
those of all positions), keep it if merging it anew with the piece before leaves both as they are,
otherwise try the next shorter one, and step back where none fits. Positions from which the rest
can't be encoded are marked in a bitfield, so none is tried twice.

No piece holds a space after another character, so text falls into runs that begin with spaces.
The different runs of many texts are searched side by side, each array operation taking one step
in all of them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starling.llm.store import documents
from starling.llm.terms import blocks
from starling.llm.words import run_hashes

SPACE = "▁"
#: Longer runs are not compared with each other, so each is searched where it stands.
LONG_RUN = 64
#: Slots for pairs of pieces whose compatibility is known, as a power of two.
PAIR_BITS = 22
#: Characters handled at once.
CHUNK_CHARS = 8_000_000


class PieceEncoder:
    """Encodes and decodes texts with one model file of merged pieces with byte fallback.

    The model has to leave characters as they are, put a space before the text, and hold no piece
    with a space after another character.
    """

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        ids = [i for i in range(self.library.get_piece_size()) if not any(kind(i) for kind in special)]
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError(f"{path}: a piece holds a space after another character")
        self.score = {piece: self.library.get_score(i) for piece, i in zip(self.pieces, ids)}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = np.array([self.library.bos_id()], np.uint32), np.array([self.library.eos_id()], np.uint32)
        self.written = [b""] * self.library.get_piece_size()
        for i, piece in [*zip(ids, self.pieces), *((i, None) for i in self.bytes)]:
            self.written[i] = piece.replace(SPACE, " ").encode() if piece else bytes([self.bytes.index(i)])
        # Arrays by piece number; the last two numbers stand for a character without a piece, of one or two units.
        number = {piece: k for k, piece in enumerate(self.pieces)}
        self.unknown = len(ids)
        self.id_of = np.array([*ids, 0, 0], np.uint32)
        self.width = np.array([*(len(p.encode("utf-16-le")) // 2 for p in self.pieces), 1, 2], np.int32)
        self.shorter = np.array([*(next((number[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in number), -1) for p in self.pieces), -1, -1], np.int32)
        self._build_automaton({p.encode("utf-16-le"): k for p, k in number.items()})
        self.pair = np.full(1 << PAIR_BITS, -1)
        self.fits = np.zeros(1 << PAIR_BITS, bool)

    def _build_automaton(self, number: dict[bytes, int]) -> None:
        """Aho-Corasick states for text read backwards, so that each state knows the longest piece that begins there.

        A state is an end of some piece; it falls back on the longest state that it begins with.
        """
        self.alone = np.full(1 << 16, self.unknown, np.int32)
        self.alone[0xD800:0xDC00] = self.unknown + 1
        self.alone[[int.from_bytes(p, "little") for p in number if len(p) == 2]] = [k for p, k in number.items() if len(p) == 2]
        joined = [p for p in number if len(p) > 2]
        ends = sorted({p[i:] for p in joined for i in range(0, len(p), 2)} | {b""}, key=len)
        state = {p: i for i, p in enumerate(ends)}
        letters = sorted({p[i : i + 2] for p in joined for i in range(0, len(p), 2)})
        letter = {c: i + 1 for i, c in enumerate(letters)}
        self.letter = np.zeros(1 << 16, np.int16)
        self.letter[[int.from_bytes(c, "little") for c in letters]] = range(1, len(letters) + 1)
        self.next = np.zeros((len(ends), len(letters) + 1), np.int32)
        self.longest = np.full(len(ends), -1, np.int32)
        back = [0, *(next(state[p[:n]] for n in range(len(p) - 2, -1, -2) if p[:n] in state) for p in ends[1:])]
        grown: dict[int, list[int]] = {}
        for i, p in enumerate(ends[1:], 1):
            grown.setdefault(state[p[2:]], []).append(i)
        for i, p in enumerate(ends):
            if i:
                self.next[i] = self.next[back[i]]
                self.longest[i] = number.get(p, self.longest[back[i]])
            for child in grown.get(i, ()):
                self.next[i, letter[ends[child][:2]]] = child

    def _merged(self, text: str) -> list[str]:
        """The pieces that remain when the best-scored neighbours are merged until none can be, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _compatible(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging the text of two neighbours anew gives the same two; without one before (-1), whether `piece` stays whole."""
        keys = (before + 1).astype(np.int64) * self.unknown + piece
        slots = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        fits = self.fits[slots]
        alone = (before >= self.unknown) | (piece >= self.unknown)  # nothing merges with a character that no piece holds
        new = np.flatnonzero((self.pair[slots] != keys) & ~alone)
        if len(new):
            fresh, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            pairs = [[self.pieces[k] for k in pair if k >= 0] for pair in zip(before[new[first]].tolist(), piece[new[first]].tolist())]
            answers = np.array([self._merged("".join(pair)) == pair for pair in pairs])
            fits[new] = answers[which]
            self.fits[slots[new[first]]], self.pair[slots[new[first]]] = answers, fresh
        return fits | alone

    def _longest_matches(self, text: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The longest piece that begins at each unit and ends in its run; all runs are read at once, from their ends."""
        found = self.alone[text]
        letters = self.letter[text]
        at = stops[np.argsort(begins - stops, kind="stable")]  # longest runs first
        sizes = np.sort(stops - begins)
        state = np.zeros(len(at), np.int32)
        for step in range(int(sizes.max(initial=0))):
            live = len(sizes) - int(np.searchsorted(sizes, step, side="right"))
            place = at[:live] - 1 - step
            state = self.next[state[:live], letters[place]]
            match = self.longest[state]
            found[place] = np.where(match >= 0, match, found[place])
        return found

    def _search(self, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all runs, which lie in `text` one after the other, and how many each has."""
        stops = np.cumsum(sizes)
        begins = stops - sizes
        longest = np.append(self._longest_matches(text, begins, stops), np.int32(0))
        failed = np.zeros(len(text) + 1, bool)
        found = np.zeros(len(text), np.int32)  # the pieces of a run lie from its first place on
        at, top = begins.copy(), begins.copy()
        live = np.flatnonzero(sizes)
        piece = longest[at]
        while len(live):
            now, depth = piece[live], top[live]
            before = np.where(depth > begins[live], found[depth - 1], np.int32(-1))
            end = at[live] + self.width[now]
            good = ~failed[end]
            good[good] = self._compatible(before[good], now[good])
            on, reached = live[good], end[good]
            found[depth[good]] = now[good]
            top[on] += 1
            at[on] = reached
            piece[on] = longest[reached]
            if len(on) < len(live):
                bad = live[~good]
                piece[bad] = self.shorter[now[~good]]
                back = bad[piece[bad] < 0]
                failed[at[back]] = True
                top[back] -= 1
                piece[back] = found[top[back]]
                at[back] -= self.width[piece[back]]
            live = live[at[live] < stops[live]]
        counts = top - begins
        numbers = found[_spread(begins, counts)]
        ids = self.id_of[numbers]
        if len(strange := np.flatnonzero(numbers >= self.unknown)):  # a character without a piece becomes its bytes
            ends = np.cumsum(self.width[numbers])[strange]
            own = [text[a:b].tobytes().decode("utf-16-le").encode() for a, b in zip((ends - self.width[numbers[strange]]).tolist(), ends.tolist())]
            more = np.fromiter(map(len, own), np.int64, len(own))
            ids = np.insert(np.delete(ids, strange), np.repeat(strange - np.arange(len(strange)), more), [self.bytes[b] for b in b"".join(own)])
            np.add.at(counts, np.repeat(np.arange(len(sizes)), top - begins)[strange], more - 1)
        return ids, counts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text between the begin and the end id; a null or empty text has these two alone."""
        raw = [(SPACE + t).encode("utf-16-le") if t else b"" for t in texts]
        units = np.frombuffer(b"".join(raw) + bytes(8), np.uint16).copy()
        units[units == ord(" ")] = ord(SPACE)
        ends = np.cumsum([len(r) // 2 for r in raw], dtype=np.int64)
        total = len(units) - 4
        start = units[:total] == ord(SPACE)
        start[1:] &= ~start[:-1]
        start[ends[ends < total]] = True
        begins = np.flatnonzero(start)
        sizes = np.diff(begins, append=total)
        keys = run_hashes(units, begins, np.where(sizes <= LONG_RUN, sizes, 0))
        long = np.flatnonzero(sizes > LONG_RUN)
        keys[long] = long
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        flat, counts = self._search(units[_spread(begins[first], sizes[first])], sizes[first])
        many = counts[which]
        ids = flat[_spread((np.cumsum(counts) - counts)[which], many)]
        cuts = np.concatenate([[0], np.cumsum(many)])[np.searchsorted(begins, ends)].tolist()
        return [np.concatenate([self.begin, ids[a:b], self.end]) for a, b in zip([0, *cuts[:-1]], cuts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, as the library decodes them; it is asked itself where bytes don't form characters."""
        try:
            text = b"".join(map(self.written.__getitem__, ids.tolist())).decode()
        except UnicodeDecodeError:
            return self.library.decode(ids.tolist())
        return text.removeprefix(" ")


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its count, one after the other."""
    return np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def model_file(path: str | None = None) -> str:
    """The given model file, or the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """This process's encoder of a file; it remembers which pieces go together."""
    return PieceEncoder(path)


def round_trip_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Number of ids, and digests of the ids and of the text decoded from them, per document.

    Begin and end ids count. Ids are digested as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8. A null text counts as empty; every input row gives one row, also repeated rows.
    """
    path = model_file(model)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts, CHUNK_CHARS):
                ids = pieces.encode(texts[a:b])
                decoded = [pieces.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[a:b],
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """`round_trip_digests` of the whole documents table."""
    return round_trip_digests(documents(spark, root))
