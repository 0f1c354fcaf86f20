"""The nearest of many centres for every row, in blocks of centres."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.functions.batches import PIECE_VALUES
from statspark.session import materialize, ship_package

# Numbers in one block of centres: 64 MB of doubles in every task.
BLOCK_VALUES = 1 << 23


def nearest_centres(rows: DataFrame, key: str, vector: str, centres: DataFrame, centre: str, point: str,
                    block_values: int = BLOCK_VALUES) -> DataFrame:
    """``(key, centre, distance)``: the centre whose ``point`` lies nearest to each row's ``vector`` (ties: the lowest centre).

    Every row is measured against every centre.  Centres are shipped in blocks
    of bounded size, and each block gives one candidate per row, so neither a
    task nor the driver ever holds more than one block, however many centres
    there are.  Without centres there are no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    # every block reads the centres again, so they are worked out once
    centres = materialize(centres.select(centre, point))
    n, width = centres.agg(F.count(F.lit(1)), F.max(F.size(point))).first()
    blocks = max(1, -(-n * (width or 1) // block_values))
    kinds = f"{key} {rows.schema[key].dataType.simpleString()}, {centre} {centres.schema[centre].dataType.simpleString()}, squared double"
    found = []
    for block in range(blocks):
        own = centres.where(F.pmod(F.xxhash64(centre), F.lit(blocks)) == block).select(centre, point).orderBy(centre).toArrow()
        if own.num_rows:
            names = own[centre].combine_chunks()
            points = np.asarray(own[point].combine_chunks().flatten()).reshape(len(names), -1)
            found.append(rows.select(key, vector).mapInArrow(
                _nearest(key, vector, centre, spark.sparkContext.broadcast((names, points))), kinds))
    if not found:
        return spark.createDataFrame([], kinds.replace("squared", "distance"))
    best = reduce(DataFrame.unionAll, found)
    if len(found) > 1:
        best = best.groupBy(key).agg(F.min(F.struct("squared", centre)).alias("b")).select(key, f"b.{centre}", "b.squared")
    return best.select(key, centre, F.sqrt("squared").alias("distance"))


def _nearest(key: str, vector: str, centre: str, block_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, points = block_of.value
        squares, step = (points ** 2).sum(axis=1), max(1, PIECE_VALUES // len(points))
        rounding = 4 * points.shape[1] * np.finfo(float).eps
        for batch in batches:
            own = np.asarray(batch[vector].flatten()).reshape(batch.num_rows, -1)
            at, squared = np.zeros(len(own), np.int64), np.zeros(len(own))
            for i in range(0, len(own), step):
                part = own[i:i + step]
                # products tell the distances of all centres up to rounding
                about = squares - 2 * part @ points.T
                unsure = rounding * (np.sqrt(squares.max()) + np.linalg.norm(part, axis=1)) ** 2
                close = ~(about > (about.min(axis=1) + unsure)[:, None])
                for j, v in enumerate(part):
                    # differences, not products, so that equal distances compare as equal
                    few = np.flatnonzero(close[j])
                    exact = ((points[few] - v) ** 2).sum(axis=1)
                    at[i + j], squared[i + j] = few[exact.argmin()], exact.min()
            yield pa.record_batch([batch[key], names.take(pa.array(at)), pa.array(squared)], [key, centre, "squared"])
    return run
