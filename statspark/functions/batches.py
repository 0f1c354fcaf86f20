"""Batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Numbers in one piece: 16 MB of doubles.
PIECE_VALUES = 1 << 21


def pieces(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, few enough at once that vectors of ``width`` numbers take little memory.

    Spark fills a batch up to a fixed size, and every copy that a task makes of
    a whole batch counts once for each core.
    """
    step = max(1, PIECE_VALUES // max(width, 1))
    for pdf in batches:
        for i in range(0, len(pdf), step):
            yield pdf.iloc[i:i + step]


def parts_of(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive ranges of items whose sizes add up to about ``most``, so that a task's memory is bounded.

    An item is never cut, however large.
    """
    group = np.cumsum(sizes) // most
    bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return list(zip(bounds[:-1], bounds[1:]))
