"""CSV files with good and bad headers, and decoded images."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from statspark.functions import batches
from statspark.sources import images, png
from statspark.sources.csv import scan_csv_header
from statspark.sources.images import _decode_batches

READ_FAILS = (PySparkException, Py4JJavaError)
SCHEMA = "row_no long, date string, warmth double, damp double"
GOOD = '"",date,warmth,damp\n1,monday,20.5,30\n2,tuesday,21.5,31\n'


def _folder(tmp_path, *files: str) -> str:
    for i, text in enumerate(files):
        (tmp_path / f"part{i}.csv").write_text(text)
    return str(tmp_path)


def test_blank_first_header_field_is_named(spark, tmp_path):
    path = _folder(tmp_path, GOOD, GOOD.replace("1,m", "3,m").replace("2,t", "4,t"))
    df = scan_csv_header(spark, path)
    assert df.columns == ["Column1", "date", "warmth", "damp"]
    assert dict(df.dtypes)["warmth"] == "double"
    rows = sorted(tuple(r) for r in scan_csv_header(spark, path, SCHEMA).collect())
    assert rows[0] == (1, "monday", 20.5, 30.0) and [r[0] for r in rows] == [1, 2, 3, 4]


@pytest.mark.parametrize("bad", [
    "date,warmth,damp\n3,monday,20.5,30\n",
    '"",date,damp,warmth\n3,monday,30,20.5\n',
], ids=["short", "reordered"])
@pytest.mark.parametrize("schema", [None, SCHEMA])
def test_a_bad_header_in_any_file_is_an_error(spark, tmp_path, bad, schema):
    path = _folder(tmp_path, GOOD, bad)
    for columns in (["date"], ["*"]):
        with pytest.raises(READ_FAILS):
            scan_csv_header(spark, path, schema).select(*columns).collect()


def test_a_short_header_in_the_only_file_is_an_error(spark, tmp_path):
    path = _folder(tmp_path, "date,warmth,damp\n1,monday,20.5,30\n")
    with pytest.raises(READ_FAILS):
        scan_csv_header(spark, path).select("date").collect()


def test_a_large_batch_of_images_is_decoded_in_pieces(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_VALUES", 60)
    decoded = pd.DataFrame({"path": [str(i) for i in range(25)], "height": 2, "width": 3, "n_channels": 1,
                            "data": [bytes(range(i, i + 6)) for i in range(25)]})
    out = list(_decode_batches(iter([decoded, decoded.iloc[:0]])))
    assert [len(pdf) for pdf in out] == [10, 10, 5]
    assert np.array_equal(out[2]["pixels"].iloc[4], [24, 27, 25, 28, 26, 29])


def _png(pixels: np.ndarray, kinds: list[int]) -> bytes:
    """A PNG file whose line ``y`` is stored by filter ``kinds[y]``, computed pixel by pixel."""
    h, w, channels = pixels.shape
    old = np.zeros((h + 1, w + 1, channels), int)
    old[1:, 1:] = pixels
    lines = b""
    for y, kind in enumerate(kinds):
        lines += bytes([kind])
        for x in range(w):
            for left, up, corner, own in zip(old[y + 1, x], old[y, x + 1], old[y, x], old[y + 1, x + 1]):
                nearest = min((left, up, corner), key=lambda v: abs(left + up - corner - v))
                lines += bytes([int(own - [0, left, up, (left + up) // 2, nearest][kind]) % 256])
    parts = [(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0)),
             (b"gAMA", struct.pack(">I", 45455)), (b"IDAT", zlib.compress(lines)), (b"IEND", b"")]
    return png.SIGNATURE + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in parts)


@pytest.mark.parametrize("few_files", [1000, 1])
def test_png_files_are_decoded_as_by_spark(spark, tmp_path, monkeypatch, few_files):
    monkeypatch.setattr(images, "FEW_FILES", few_files)
    r = np.random.default_rng(4)
    for i, channels in enumerate([1, 1, 3, 4, 3, 1]):
        pixels = r.integers(0, 256, (7, 5 + i // 4, channels))
        (tmp_path / f"a photo [{i}].png").write_bytes(_png(pixels, r.permutation([0, 1, 2, 3, 4, 4, 3]).tolist()))
    # a bitmap of one blue pixel under a wrong name, and files damaged for this test
    bitmap = struct.pack("<2sIIIIiiHHIIiiII", b"BM", 58, 0, 54, 40, 1, 1, 1, 24, 0, 4, 0, 0, 0, 0) + b"\xff\0\0\0"
    (tmp_path / "bitmap.png").write_bytes(bitmap)
    (tmp_path / "text.png").write_bytes(b"this is not image data")
    (tmp_path / "short.png").write_bytes(_png(pixels, [0] * 7)[:20])
    rows = sorted(map(tuple, images.scan_images(spark, str(tmp_path)).collect()))
    assert rows == sorted(map(tuple, images._image_source(spark, str(tmp_path)).collect())) and len(rows) == 7
    assert png.decode([(tmp_path / "a photo [5].png").read_bytes()]) == [(7, 6, 1, pixels.astype(np.uint8).tobytes())]
