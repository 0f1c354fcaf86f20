"""Decode PNG files with 8 bits a channel, many files at once.

Images of one size are stacked, so that NumPy takes the same step in all of
them; the cost of a small image is then little more than that of its bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import numpy as np

from statspark.functions import batches

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels by colour type: grey, colour, and colour with alpha.
CHANNELS = {0: 1, 2: 3, 6: 4}
# Chunks that leave the pixel values as they are.
PLAIN = {b"IHDR", b"IDAT", b"IEND", b"gAMA", b"cHRM", b"sRGB", b"pHYs", b"tEXt", b"zTXt", b"iTXt", b"tIME"}


def filtered_lines(file: bytes) -> tuple[tuple[int, int, int], bytes] | None:
    """Height, width and channels of an image and its lines as stored; None if the file is of another kind or damaged."""
    if not file.startswith(SIGNATURE):
        return None
    at, header, packed, kind = len(SIGNATURE), None, [], b""
    try:
        while kind != b"IEND":
            size, kind = struct.unpack_from(">I4s", file, at)
            if kind not in PLAIN or at + 12 + size > len(file):
                return None
            if kind == b"IHDR":
                header = struct.unpack_from(">IIBBBBB", file, at + 8)
            elif kind == b"IDAT":
                packed.append(file[at + 8:at + 8 + size])
            at += 12 + size
        width, height, depth, colour, *methods = header or (0,) * 7
        lines = zlib.decompress(b"".join(packed))
    except (struct.error, zlib.error):
        return None
    shape = height, width, CHANNELS.get(colour, 0)
    fits = len(lines) == height * (1 + width * shape[2]) and max(lines[::1 + width * shape[2]], default=5) <= 4
    return (shape, lines) if depth == 8 and not any(methods) and min(shape) > 0 and fits else None


def unfilter(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Pixels of stacked images from their stored differences.

    ``lines`` is images by height by width by channels, and ``kinds`` names the
    filter of each line.  A pixel depends on those to the left, above and in
    the corner between, so all pixels of a diagonal are found in one step.
    """
    n, h, w, channels = lines.shape
    if not kinds.any():
        return lines
    out = np.zeros((n, h + 1, w + 1, channels), np.int16)
    for d in range(h + w - 1):
        y = np.arange(max(0, d - w + 1), min(h, d + 1))
        x = d - y
        left, up, corner = out[:, y + 1, x], out[:, y, x + 1], out[:, y, x]
        off_left, off_up, off_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((off_left <= off_up) & (off_left <= off_corner), left, np.where(off_up <= off_corner, up, corner))
        guess = np.choose(kinds[:, y, None], [np.int16(0), left, up, left + up >> 1, nearest])
        out[:, y + 1, x + 1] = lines[:, y, x] + guess & 255
    return out[:, 1:, 1:].astype(np.uint8)


def decode(files: list[bytes]) -> list[tuple[int, int, int, bytes] | None]:
    """Height, width, channels and row-major bytes (grey, BGR or BGRA) of each file; None where another decoder is needed."""
    found: list[tuple[int, int, int, bytes] | None] = [None] * len(files)
    stacks, held = defaultdict(list), 0

    def settle() -> None:
        for (h, w, channels), items in stacks.items():
            stored = np.frombuffer(b"".join(lines for _, lines in items), np.uint8).reshape(len(items), h, 1 + w * channels)
            pixels = unfilter(stored[:, :, 0], stored[:, :, 1:].reshape(-1, h, w, channels))
            if channels > 1:
                pixels = pixels[..., [2, 1, 0, 3][:channels]]
            for (i, _), image in zip(items, pixels):
                found[i] = h, w, channels, image.tobytes()
        stacks.clear()

    for i, file in enumerate(files):
        image = filtered_lines(file)
        if image:
            stacks[image[0]].append((i, image[1]))
            held += len(image[1])
            if held >= batches.PIECE_VALUES:
                settle()
                held = 0
    settle()
    return found
