"""Folders of image files as pixel vectors.

Each file (PNG, JPEG, ...) is decoded on the executors into a row-major
byte buffer with channels in BGR order.  The jobs want one grey value per
pixel in column-major order (element ``i`` is row ``i % height``, column
``i div height``), so each Arrow batch of decoded images is converted with
NumPy in the task that read it; nothing passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.functions.batches import parts_of, pieces
from statspark.session import materialize, ship_package
from statspark.sources import png

# Luma weights applied to red, green and blue when a colour image is turned
# grey (ITU-R BT.601), the weights of the common grey conversion.
GRAY_WEIGHTS_RGB = (0.299, 0.587, 0.114)

# So many partitions of small files are read by one task.
MERGED_PARTITIONS = 16
# Bytes of files that a task decodes at a time.
FILE_BYTES = 4 << 20
# Up to so many files are named one by one to Spark's image source.
FEW_FILES = 1000

_DECODED_SCHEMA = "path string, height int, width int, pixels array<double>"


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wr, wg, wb = GRAY_WEIGHTS_RGB
    for pdf in chain.from_iterable(pieces([b], (b["height"] * b["width"]).max()) for b in batches if len(b)):
        out = []
        for path, h, w, c, data in zip(pdf["path"], pdf["height"], pdf["width"],
                                       pdf["n_channels"], pdf["data"]):
            arr = np.frombuffer(data, dtype=np.uint8).astype(np.float64)
            if c == 1:
                grid = arr.reshape(h, w)
            else:
                pix = arr.reshape(h, w, c)
                # channels arrive as B, G, R (and A); grey is kept at 8 bits
                grid = np.rint(wb * pix[:, :, 0] + wg * pix[:, :, 1] + wr * pix[:, :, 2])
            out.append((path, int(h), int(w), grid.flatten(order="F")))
        yield pd.DataFrame(out, columns=["path", "height", "width", "pixels"])


def decoded_to_gray(images: DataFrame) -> DataFrame:
    """Turn decoded image rows into grey, column-major pixel vectors (0-255).

    ``images`` has columns ``path, height, width, n_channels, data`` with
    ``data`` the row-major BGR(A) bytes, as produced by the image source.
    Colour pixels are weighted 0.299 R + 0.587 G + 0.114 B and rounded to
    whole grey levels; single-channel images pass through unchanged.
    """
    ship_package(images.sparkSession)
    return images.mapInPandas(_decode_batches, schema=_DECODED_SCHEMA)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole, (a, b) in ((w, part) for w in batches for part in parts_of(np.asarray(pc.binary_length(w["content"])), FILE_BYTES)):
        batch = whole.slice(a, b - a)
        images = [image or (None,) * 4 for image in png.decode(batch["content"].to_pylist())]
        columns = [pa.array([image[k] for image in images], kind)
                   for k, kind in enumerate((pa.int32(), pa.int32(), pa.int32(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch["file"], batch["path"], *columns],
                                         ["file", "path", "height", "width", "n_channels", "data"])


def _image_source(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Images as Spark's own source decodes them, which takes long for each file but reads many formats."""
    raw = spark.read.format("image").option("dropInvalid", True).load(paths)
    return raw.select(
        F.col("image.origin").alias("path"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.data").alias("data"),
    ).where(F.col("height") > 0)


def scan_images(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of images as ``(path, height, width, n_channels, data)`` rows.

    ``data`` holds the row-major pixel bytes in BGR(A) order.  Common PNG files
    are decoded together and written once; all other files go to Spark's image
    source, and those that it cannot decode are dropped.
    """
    ship_package(spark)
    # two addresses of one file may differ in the slashes after the scheme
    address = F.regexp_replace(F.col("_metadata.file_path"), "^([a-z]+):/(?!/)", "$1:///")
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), address.alias("path"), "content")
    # Spark puts few small files into a partition, and starting a task takes longer than decoding them
    partitions = files.rdd.getNumPartitions()
    files = files.coalesce(max(partitions // MERGED_PARTITIONS, min(partitions, 4 * spark.sparkContext.defaultParallelism)))
    found = materialize(files.mapInArrow(
        _decode_files, "file string, path string, height int, width int, n_channels int, data binary"))
    decoded, others = found.where("data is not null").drop("file"), found.where("data is null")
    names = [re.sub(r"([\\*?\[\]{}])", r"\\\1", row["file"]) for row in others.select("file").take(FEW_FILES + 1)]
    if not names:
        return decoded
    if len(names) <= FEW_FILES:
        return decoded.unionByName(_image_source(spark, names))
    return decoded.unionByName(_image_source(spark, path).join(others.select("path"), "path", "left_semi"))


def to_grayscale(images: DataFrame) -> DataFrame:
    """Grey, column-major pixel vectors (0-255) from decoded image rows; see ``decoded_to_gray``."""
    return decoded_to_gray(images)


def scan_gray_images(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of images as ``(path, height, width, pixels)`` rows.

    Files that cannot be decoded are dropped.  ``pixels`` holds grey levels 0-255
    as doubles in column-major order.
    """
    return to_grayscale(scan_images(spark, path))
