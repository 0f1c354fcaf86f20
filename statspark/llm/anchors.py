"""Content-defined anchors: positions that equal strings of a fixed length agree on."""

from __future__ import annotations

import numpy as np

LENGTH = 200
GRAM = 80
# Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)
BYTE_CODES = np.random.default_rng(7).integers(1, 2 ** 63, 256).astype(np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of byte codes times powers; differences of two give the hash of what lies between."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))))


def run_hashes(sums: np.ndarray, back: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the strings between ``starts`` and ``ends``; ``back`` has the inverse powers."""
    x = (sums[ends] - sums[starts]) * back[starts]
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def find_anchors(sums: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: position, hash, and the first and last string start that each is responsible for.

    Every string of ``LENGTH`` bytes chooses the smallest hash among the
    grams that it contains, the leftmost on a tie, so equal strings choose the same place.
    """
    n = len(sums) - 1
    if n < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    grams = n - GRAM + 1
    starts = np.arange(grams)
    hashes = (sums[GRAM:] - sums[:grams]) * back[:grams]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    width = LENGTH - GRAM + 1
    # the minimum of a window is that of a block's tail and the next one's head
    padded = np.concatenate((ranked, np.full(-grams % width, 2 ** 64 - 1, np.uint64))).reshape(-1, width)
    head = np.minimum.accumulate(padded, axis=1).ravel()
    tail = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(tail[:n - LENGTH + 1], head[width - 1:width - 1 + n - LENGTH + 1])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.append(first[1:] - 1, len(chosen) - 1)
    return chosen[first], hashes[chosen[first]], first, last
