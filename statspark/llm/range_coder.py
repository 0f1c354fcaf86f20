"""Compress token ids with a context-mixing range coder.

A block is coded as many lanes side by side, each a stretch of its ids, so
that NumPy advances all of them at once.  Three predictors share what they
have seen in the block: the id that last followed the two ids before (order
2), the one that last followed the id before (order 1), and how often each id
occurred (order 0).  How much of the range each predictor gets is learnt for
every combination of how often the first two were right lately.  Blocks
start afresh and carry a checksum, so each can be read alone.

Layout of a block, little-endian: ids, lanes, checksum of the ids (32 bits
each), the number of 32-bit words of each lane, then the words.
"""

from __future__ import annotations

import zlib

import numpy as np

U = np.uint64
SYMBOLS = 65_536
MAX_LANES = 8192
IDS_PER_LANE = 64
TOTAL = 1 << 28
# Order 0 shares its part of the range in so many units, one for each id at least.
UNITS = U(20)
# Range that order 0 keeps at least, so that every id can be coded.
RESERVE = 1 << 21
CONTEXTS = 1 << 18
REFRESH = 32
HALF = U(32)


class Model:
    """The predictors' state and the interval that they give to each id."""

    def __init__(self, lanes: int):
        self.seen = np.ones(SYMBOLS, np.int64)
        self.pending: list[np.ndarray] = []
        self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # by context: the id that followed last, times four, plus how often it did in a row (three at most)
        self.followed = np.zeros(SYMBOLS, np.int64), np.zeros(CONTEXTS, np.int64)
        # by state: how often neither, order 1 and order 2 were right
        self.right = np.tile(np.array([8, 1, 1], np.int64), (32, 1))
        self.steps = 0
        self._count()

    def _count(self) -> None:
        if self.pending:
            self.seen += np.bincount(np.concatenate(self.pending), minlength=SYMBOLS)
        self.pending = []
        total = np.concatenate(([0], np.cumsum(self.seen)))
        self.below = (total * ((1 << 20) - SYMBOLS) // total[-1] + np.arange(SYMBOLS + 1)).astype(U)
        self.owner: np.ndarray | None = None

    def predict(self) -> None:
        """Guesses of both orders and the shares of the range for the next id of every lane."""
        one, two = self.last
        self.at = one, (one * 0x9E3B + two * 0x85EB1) & CONTEXTS - 1
        self.held = self.followed[0][self.at[0]], self.followed[1][self.at[1]]
        self.first, self.second = self.held[0] >> 2, self.held[1] >> 2
        self.state = (self.held[1] & 3) * 8 + (self.held[0] & 3) * 2 + (self.first == self.second)
        shares = self.right * (TOTAL - RESERVE) // self.right.sum(axis=1, keepdims=True)
        shares[1::2, 1] = 0  # both orders guess the same id
        shares = shares.astype(U)
        self.share2 = shares[:, 2][self.state]
        self.share1 = shares[:, 1][self.state]
        self.base = self.share1 + self.share2
        self.rest = U(TOTAL) - self.base

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's interval below ``TOTAL``."""
        start = self.below[ids] * self.rest >> UNITS
        size = (self.below[ids + 1] * self.rest >> UNITS) - start
        start += self.base
        self.is1, self.is2 = ids == self.first, ids == self.second
        for own, at, share in ((self.is1, self.share2, self.share1), (self.is2, U(0), self.share2)):
            np.copyto(start, at, where=own)
            np.copyto(size, share, where=own)
        return start, size

    def find(self, values: np.ndarray) -> np.ndarray:
        """The id whose interval holds each value."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(SYMBOLS), np.diff(self.below.astype(np.int64)))
        inside = np.maximum(values, self.base) - self.base
        # exact in floating point: the quotient has 20 bits and the divisor 28
        rank = ((inside + U(1) << UNITS) - U(1)) / self.rest
        ids = self.owner[rank.astype(np.int64)]
        np.copyto(ids, self.first, where=values < self.base)
        np.copyto(ids, self.second, where=values < self.share2)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that ``interval`` was last asked for."""
        was = np.maximum(self.is2 * 2, self.is1)
        self.right += np.bincount(self.state * 3 + was, minlength=96).reshape(32, 3)
        fresh = ids << 2
        for followed, at, held, same in zip(self.followed, self.at, self.held, (self.is1, self.is2)):
            followed[at] = np.where(same, np.minimum(held + 1, fresh + 3), fresh)
        self.last = ids, self.last[0]
        self.pending.append(ids)
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps & (self.steps - 1) == 0 and self.steps < REFRESH:
            self._count()


def _narrow(low: np.ndarray, size: np.ndarray, start: np.ndarray, share: np.ndarray) -> tuple:
    """The range after an id, and the lanes whose upper half is settled and leaves."""
    unit = size >> U(28)
    low, size = low + unit * start, unit * share
    full = size < U(1 << 32)
    # a range across a boundary gives up what lies beyond, so no carry can reach written words
    across = full & ((low ^ (low + size)) >> HALF != 0)
    size = np.where(across, (~low + U(1)) & U(0xFFFFFFFF), size)
    return low, size, full


def encode(ids: np.ndarray) -> bytes:
    """One block of ids below 65,536."""
    lanes = int(np.clip(len(ids) // IDS_PER_LANE, 1, MAX_LANES))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:len(ids)] = ids
    model, words = Model(lanes), np.zeros((lanes, steps + 2), np.uint32)
    low, size, used = np.zeros(lanes, U), np.full(lanes, 2 ** 64 - 1, U), np.zeros(lanes, np.int64)
    for column in np.ascontiguousarray(table.reshape(lanes, steps).T):
        model.predict()
        low, size, full = _narrow(low, size, *model.interval(column))
        out = np.flatnonzero(full)
        words[out, used[out]] = low[out] >> HALF
        used[out] += 1
        shift = full * HALF
        low, size = low << shift, size << shift
        model.learn(column)
    for half in (low >> HALF, low & U(0xFFFFFFFF)):
        words[np.arange(lanes), used] = half
        used += 1
    head = np.array([len(ids), lanes, checksum(ids)], "<u4")
    return head.tobytes() + used.astype("<u4").tobytes() + words[np.arange(steps + 2) < used[:, None]].astype("<u4").tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` when they do not fit the checksum."""
    count, lanes, check = (int(x) for x in np.frombuffer(block, "<u4", 3))
    used = np.frombuffer(block, "<u4", lanes, 12).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", offset=12 + 4 * lanes), 0).astype(U)
    at = np.cumsum(used) - used
    low, size = np.zeros(lanes, U), np.full(lanes, 2 ** 64 - 1, U)
    code = words[at] << HALF | words[np.minimum(at + 1, len(words) - 1)]
    at = at + 2
    steps = -(-count // lanes)
    model, table = Model(lanes), np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        ids = model.find(np.minimum((code - low) // (size >> U(28)), U(TOTAL - 1)))
        low, size, full = _narrow(low, size, *model.interval(ids))
        out = np.flatnonzero(full)
        code[out] = code[out] << HALF | words[np.minimum(at[out], len(words) - 1)]
        at[out] += 1
        shift = full * HALF
        low, size = low << shift, size << shift
        model.learn(ids)
        table[step] = ids
    ids = table.T.ravel()[:count]
    if checksum(ids) != check:
        raise ValueError("a block of token ids is damaged")
    return ids


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian 32-bit integers."""
    return zlib.crc32(np.asarray(ids).astype("<u4").tobytes())
