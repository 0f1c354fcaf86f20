"""Deep-shallow sorting of suffixes, as far as strings of a fixed length need it.

Suffixes are first split by their leading bytes, eight at a time, as multikey
quicksort does with single characters.  At a shallow depth most are alone.
The others share long prefixes, and blind tries order them: in each group all
suffixes are compared with one of them; where they leave it, and with which
bytes, names the branch of the trie that they continue on.  All groups advance
together.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW = 3


def _regroup(*keys: np.ndarray) -> np.ndarray:
    """Numbers for equal combinations of the keys."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for k in keys:
        ordered = k[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    return group


def repeated(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes (a multiple of 8) with another one of its group."""
    found = np.zeros(len(starts), bool)
    words = np.lib.stride_tricks.sliding_window_view(data, WORD) if len(data) >= WORD else np.zeros((0, WORD), np.uint8)

    def word(at: np.ndarray, depth: int) -> np.ndarray:
        return np.ascontiguousarray(words[starts[at] + depth * WORD]).view(">u8").ravel().astype(np.uint64)

    active = np.arange(len(starts))
    for depth in range(SHALLOW + 1):
        active, group = _drop_single(active, group)
        if depth < SHALLOW:
            group = _regroup(word(active, depth), group)
    while len(active):
        _, first = np.unique(group, return_index=True)
        lead = active[first][_dense(group)]
        left_at, branch = np.full(len(active), length // WORD), np.zeros(len(active), np.uint64)
        same = np.flatnonzero(lead != active)
        for depth in range(SHALLOW, length // WORD):
            own = word(active[same], depth)
            apart = own != word(lead[same], depth)
            left_at[same[apart]], branch[same[apart]] = depth, own[apart]
            same = same[~apart]
        found[active[same]] = found[lead[same]] = True
        going = left_at < length // WORD
        active, group = active[going], _regroup(branch[going], left_at[going], group[going])
        active, group = _drop_single(active, group)
    return found


def _dense(group: np.ndarray) -> np.ndarray:
    return np.unique(group, return_inverse=True)[1]


def _drop_single(active: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the suffixes that are alone in their group."""
    dense = _dense(group)
    shared = np.bincount(dense, minlength=1)[dense] > 1 if len(dense) else np.zeros(0, bool)
    return active[shared], dense[shared]
