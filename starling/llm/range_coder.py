"""Adaptive context-mixing range coder for token ids.

A sequence is cut into blocks that are coded side by side, one array lane per block. Each block
starts from a reset model and carries a checksum, so it can be decoded alone. For each id, the
model mixes three predictions: the id that last followed the previous two ids (order 2), the id that
last followed the previous one (order 1), and the id frequencies of the whole sequence (order 0,
stored once in front of the blocks). How much of the code range each prediction gets adapts to how
often it was right in the same state of confidence.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Most ids in a block.
BLOCK = 1024
#: log2 of the slots for contexts, of the range shares of the predictions, and of the frequencies' sum.
CONTEXT_BITS, SHARE_BITS, COUNT_BITS = 8, 12, 18
#: Coding narrows a 64-bit range; once it is below this, 32 bits are settled and written.
NARROW = np.uint64(1 << 32)
#: What a share moves towards after a right prediction; the rest stays for unpredicted ids.
SURE_SHARE, LEAST_SHARE = 3900, 16

_U = np.uint64
_WORD, _COUNT = np.uint64(32), np.uint64(COUNT_BITS)
_HEAD = struct.Struct("<QII")


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**COUNT_BITS, at least 1 for each id that occurs."""
    present = np.flatnonzero(counts)
    spare = (1 << COUNT_BITS) - len(present)
    if spare < 0:
        raise ValueError("more different ids than the coder's frequencies can hold")
    share = counts[present] * spare // max(1, int(counts.sum()))
    if len(share):
        share[np.argmax(share)] += spare - int(share.sum())
    out = np.zeros(len(counts), np.int64)
    out[present] = share + 1
    return out


class _Mixer:
    """The adaptive state of all lanes; encoder and decoder call it with the same ids.

    Arrays over both orders hold order 2 for all lanes, then order 1 for all lanes.
    """

    def __init__(self, lanes: int):
        self.lanes = lanes
        self.followers = np.zeros(2 * lanes << CONTEXT_BITS, np.uint32)  # id << 2 | confidence
        self.base = np.arange(2 * lanes, dtype=np.int64) << CONTEXT_BITS
        # Shares of order 2 (high half) and order 1 by state: both confidences, and whether they agree.
        first = [((LEAST_SHARE + 600 * two * (1 + same)) << 16) + LEAST_SHARE + 500 * one * (1 - same) for two in range(4) for one in range(4) for same in range(2)]
        self.shares = np.tile(np.array(first, np.int32), lanes)
        self.state_base = np.arange(lanes, dtype=np.int64) << 5
        self.contexts = np.zeros(2 * lanes, np.uint32)

    def predict(self) -> tuple[np.ndarray, ...]:
        """Predicted ids of order 2 and 1, and their shares of the range."""
        n = self.lanes
        self.at = self.base + ((self.contexts * np.uint32(0x85EBCA77)) >> np.uint32(32 - CONTEXT_BITS))
        self.seen = self.followers.take(self.at)
        self.said = self.seen >> np.uint32(2)
        self.sure = self.seen & np.uint32(3)
        two, one = self.said[:n], self.said[n:]
        self.state = self.state_base + ((self.sure[:n] << np.uint32(3)) + (self.sure[n:] << np.uint32(1)) + (two == one))
        share = self.shares.take(self.state)
        self.share2, self.share1 = share >> 16, share & 0xFFFF
        return two, one, self.share2, self.share1

    def learn(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        share2 = self.share2 + ((hit2 * np.int32(SURE_SHARE) - self.share2) >> 4)
        share1 = self.share1 + ((hit1 * np.int32(SURE_SHARE) - self.share1) >> 4)
        self.shares[self.state] = (np.maximum(share2, LEAST_SHARE) << 16) + np.maximum(share1, LEAST_SHARE)
        both = np.concatenate([ids, ids])
        right = self.said == both
        # A right prediction gains confidence, a wrong one loses some, and an unsure one is replaced.
        kept = self.seen + (right & (self.sure < 3)) - ~right
        fresh = (both << np.uint32(2)) + np.uint32(1)
        self.followers[self.at] = fresh + (kept - fresh) * ((self.sure > 1) | (right & (self.sure > 0)))
        n = self.lanes
        self.contexts[:n] = self.contexts[n:] * np.uint32(0x9E3779B1) + ids + np.uint32(1)
        self.contexts[n:] = ids


def _spans(freq: np.ndarray) -> np.ndarray:
    """Begin (high half) and width of each id's part of the order-0 range."""
    return (((np.cumsum(freq) - freq) << 32) + freq).astype(_U)


def _part(share2, share1, hit2, hit1, missed, rest, spans) -> tuple[np.ndarray, np.ndarray]:
    """Begin and width of each lane's id in the whole range: a prediction's share, or an order-0 part of the rest."""
    begin = (share2 * ~hit2 + share1 * missed).astype(_U) << _COUNT
    wide = (share2 * hit2 + share1 * hit1).astype(_U) << _COUNT
    rest = (rest * missed).astype(_U)
    return begin + rest * (spans >> _WORD), wide + rest * (spans & _U(0xFFFFFFFF))


def _layout(n: int) -> tuple[int, int]:
    """Number of blocks, and ids in each but the last."""
    lanes = -(-n // BLOCK)
    return lanes, -(-n // lanes) if lanes else 0


def encode(ids: np.ndarray) -> bytes:
    """Compressed form of a sequence of ids below 2**30."""
    ids = np.ascontiguousarray(ids, np.uint32)
    lanes, size = _layout(len(ids))
    counts = np.bincount(ids, minlength=1)
    present = np.flatnonzero(counts)
    freq = _frequencies(counts)
    table = zlib.compress(np.diff(present, prepend=0).astype("<u4").tobytes() + freq[present].astype("<u4").tobytes(), 6)
    head = _HEAD.pack(len(ids), len(present), len(table)) + table
    if not lanes:
        return head
    spans = _spans(freq)
    padded = np.full(lanes * size, ids[-1], np.uint32)
    padded[: len(ids)] = ids
    sums = np.array([zlib.crc32(padded[i * size : (i + 1) * size].astype("<u4")) for i in range(lanes)], "<u4")
    steps = np.ascontiguousarray(padded.reshape(lanes, size).T)
    del padded
    mixer = _Mixer(lanes)
    width = size + 8
    out = np.zeros(lanes * width, np.uint32)
    row = np.arange(lanes, dtype=np.int64) * width
    at = row.copy()
    low, span = np.zeros(lanes, _U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    for now in steps:
        two, one, share2, share1 = mixer.predict()
        hit2 = two == now
        hit1 = (one == now) & ~hit2
        both = share2 + share1
        missed = ~(hit2 | hit1)
        begin, wide = _part(share2, share1, hit2, hit1, missed, ((1 << SHARE_BITS) - both), spans.take(now))
        r = span >> _U(SHARE_BITS + COUNT_BITS)
        add = r * begin
        span = r * wide
        low += add
        over = np.flatnonzero(low < add)
        if len(over):
            back = at[over] - 1
            while len(back):
                out[back] += np.uint32(1)
                back = back[out[back] == 0] - 1
        small = np.flatnonzero(span < NARROW)
        if len(small):
            settled = low[small]
            out[at[small]] = settled >> _WORD
            at[small] += 1
            low[small] = settled << _WORD
            span[small] <<= _WORD
        mixer.learn(now, hit2, hit1)
    for shift in (32, 0):
        out[at] = (low >> _U(shift)) & _U(0xFFFFFFFF)
        at += 1
    words = at - row
    kept = out.reshape(lanes, width)[np.arange(width) < words[:, None]].astype("<u4").tobytes()
    return head + words.astype("<u4").tobytes() + sums.tobytes() + kept


def decode(data: bytes) -> np.ndarray:
    """The ids that `encode` was given; a block with a wrong checksum raises ValueError."""
    n, kinds, length = _HEAD.unpack_from(data)
    at = _HEAD.size + length
    table = np.frombuffer(zlib.decompress(data[_HEAD.size : at]), "<u4").astype(np.int64)
    lanes, size = _layout(n)
    if not lanes:
        return np.zeros(0, np.uint32)
    present = np.cumsum(table[:kinds])
    by_slot = np.repeat(np.arange(kinds, dtype=np.uint32), table[kinds:])
    spans = _spans(table[kinds:])
    names = present.astype(np.uint32)
    words = np.frombuffer(data, "<u4", lanes, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", lanes, at + 4 * lanes)
    stream = np.concatenate([np.frombuffer(data, "<u4", -1, at + 8 * lanes), np.zeros(4, "<u4")]).astype(_U)
    at = np.cumsum(words) - words
    code = (stream[at] << _WORD) | stream[at + 1]
    at += 2
    span = np.full(lanes, 0xFFFFFFFFFFFFFFFF, _U)
    mixer = _Mixer(lanes)
    steps = np.zeros((size, lanes), np.uint32)
    most = _U((1 << (SHARE_BITS + COUNT_BITS)) - 1)
    for t in range(size):
        two, one, share2, share1 = mixer.predict()
        both = share2 + share1
        rest = (1 << SHARE_BITS) - both
        r = span >> _U(SHARE_BITS + COUNT_BITS)
        value = np.minimum(code // r, most).astype(np.int64)
        part = value >> COUNT_BITS
        hit2 = part < share2
        missed = part >= both
        hit1 = ~(hit2 | missed)
        inside = (value - (both.astype(np.int64) << COUNT_BITS)) * missed
        kind = by_slot.take((inside / rest).astype(np.int64))
        begin, wide = _part(share2, share1, hit2, hit1, missed, rest, spans.take(kind))
        code -= r * begin
        span = r * wide
        small = np.flatnonzero(span < NARROW)
        if len(small):
            code[small] = (code[small] << _WORD) | stream.take(at[small], mode="clip")
            at[small] += 1
            span[small] <<= _WORD
        now = two * hit2 + one * hit1 + names.take(kind) * missed
        steps[t] = now
        mixer.learn(now, hit2, hit1)
    ids = np.ascontiguousarray(steps.T)
    for i in range(lanes):
        if zlib.crc32(ids[i].astype("<u4")) != sums[i]:
            raise ValueError(f"block {i} does not match its checksum")
    return ids.reshape(-1)[:n]
