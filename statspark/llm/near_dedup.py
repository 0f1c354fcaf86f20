"""Near-duplicate documents by ProbMinHash signatures.

A document is the bag of its 5-word shingles, each weighted by how often it
occurs.  Every shingle is a Poisson process whose rate is its weight; its
arrivals fall on random registers of the signature, and each register keeps
the shingle that arrived first.  A shingle stops as soon as its next arrival
is later than all registers, so long documents cost little more than one
arrival per shingle.  Two signatures agree in a register with the probability
Jaccard similarity of the two bags.

Signatures are cut into bands; documents that agree in a band are candidates.
Equal texts are merged first.  In each bucket all documents are compared with
the first one, exactly and from their texts, and linked documents form classes.
Only where a bucket still spans several classes do further documents meet the
rest, so work follows the documents, not their pairs.

Texts of one template fill buckets with many classes that never merge.  They are
filed anew under their rarest shingles, where any two similar texts must meet,
and compared until nothing is left to compare.  Bit maps of their shingles tell
most unlike texts apart before the texts themselves are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statspark.llm.common import batches_of, parts_of, tokenize, write_table
from statspark.llm.components import connected
from statspark.operators.joins import broadcast_if_small
from statspark.session import ship_package

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 20, 5
# Documents of a bucket that meet all others, round by round, before the rest is filed under rare shingles.
HEADS = (1, 8)
# Bytes of text that a task cuts into shingles at a time.
TEXT_BYTES = 2 << 20
# Rows of texts, or pairs of texts, that Spark hands to Python at a time.
BATCH_ROWS = 1000
# 64-bit words in the bit map of a text's shingles.
MAP_WORDS = 32
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits of each value (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of texts given one after the other: shingle, weight and text, by text.

    A shingle is a 44-bit hash of five words; a text with fewer is one shingle.
    """
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - place
    runs = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        # beyond the end of a short text there is nothing
        runs = mixed(runs + GOLDEN) + np.where(left > k, np.concatenate((words[k:], words[:k])), np.uint64(0))
    whole = (left >= SHINGLE) | (place == 0)
    keys = np.sort(owner[whole] << np.uint64(44) | mixed(runs[whole]) >> np.uint64(20))
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    weights = np.diff(np.append(starts, len(keys))).astype(float)
    return keys[starts] & np.uint64(2 ** 44 - 1), weights, (keys[starts] >> np.uint64(44)).astype(np.int64)


def signatures(shingles: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int,
               registers: int = BANDS * ROWS) -> np.ndarray:
    """For each of ``texts`` bags the first shingle to arrive at each register.

    All bags advance together, one arrival of every shingle at a time.
    """
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, offset = np.zeros(len(shingles)), np.zeros(1, np.uint64)
    while len(shingles):
        offset = offset + GOLDEN
        draws = mixed(shingles + offset)
        time = time - np.log(((draws >> np.uint64(12)) + 0.5) * 2.0 ** -52) / weights
        at = owner * registers + (mixed(draws) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = time == first[at]
        winner[at[won]] = shingles[won]
        busy, place = np.unique(owner, return_inverse=True)
        last = first.reshape(texts, registers)[busy].max(axis=1)
        going = time < last[place]
        shingles, weights, owner, time = shingles[going], weights[going], owner[going], time[going]
    return winner.reshape(texts, registers)


def _n_bytes(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64)


def bands_of(texts: pa.Array) -> pa.Array:
    """Band hashes of every text; texts without words have none."""
    return pa.concat_arrays([_bands_of(texts[a:b]) for a, b in parts_of(_n_bytes(texts), TEXT_BYTES)])


def _bands_of(texts: pa.Array) -> pa.Array:
    words, sizes = tokenize(texts)
    found = signatures(*shingle_bags(words, sizes), len(sizes)).reshape(len(sizes), BANDS, ROWS)
    hashes = np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN
    for k in range(ROWS):
        hashes = mixed(hashes + found[:, :, k])
    hashes = hashes.view(np.int64) if len(sizes) else np.zeros((0, BANDS), np.int64)
    filled = sizes > 0
    offsets = np.concatenate(([0], np.cumsum(filled * BANDS))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[filled].ravel()))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted bags.

    Without repeated shingles this is the Jaccard similarity.  A shared
    shingle of weights x and y adds 1 / sum(max(x'/x, y'/y)) over all
    shingles; sorted by y'/x', the first term is larger up to y/x and the
    second one beyond, so running sums give every total.
    """
    if a[1].max() == b[1].max() == 1:
        both = len(np.intersect1d(a[0], b[0], assume_unique=True))
        return both / (len(a[0]) + len(b[0]) - both)
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])] = a[1]
    y[np.searchsorted(every, b[0])] = b[1]
    with np.errstate(divide="ignore"):
        ratio = y / x
    order = np.argsort(ratio, kind="stable")
    x, y = x[order], y[order]
    below, above = np.cumsum(x), y.sum() - np.cumsum(y)
    shared = (x > 0) & (y > 0)
    return float((1 / (below[shared] / x[shared] + above[shared] / y[shared])).sum())


def similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    """The similarity of each pair of texts."""
    parts = parts_of(_n_bytes(first) + _n_bytes(second), 2 * TEXT_BYTES)
    return pa.concat_arrays([_similarities(first[a:b], second[a:b]) for a, b in parts])


def _similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    """Every distinct text is cut into shingles once."""
    texts = pa.chunked_array([first, second]).combine_chunks().dictionary_encode()
    shingles, weights, owner = shingle_bags(*tokenize(texts.dictionary))
    ends = np.searchsorted(owner, np.arange(1, len(texts.dictionary)))
    bags = list(zip(np.split(shingles, ends), np.split(weights, ends)))
    pairs = np.asarray(texts.indices).reshape(2, -1).T
    return pa.array([similarity(bags[a], bags[b]) for a, b in pairs], pa.float64())


def bit_maps(texts: pa.Array) -> pa.Array:
    """A bit map of each text's shingles, as ``MAP_WORDS`` numbers ``m0``, ``m1`` and so on.

    ``least`` is the smallest share that a shingle can have in its text, and
    ``filled`` the share that the text has at least, counting one shingle a bit.
    """
    return pa.concat_arrays([_bit_maps(texts[a:b]) for a, b in parts_of(_n_bytes(texts), TEXT_BYTES)])


def _bit_maps(texts: pa.Array) -> pa.Array:
    shingles, weights, owner = shingle_bags(*tokenize(texts))
    maps = np.zeros((MAP_WORDS, len(texts)), np.uint64)
    bit = shingles % np.uint64(MAP_WORDS * 64)
    np.bitwise_or.at(maps, ((bit >> np.uint64(6)).astype(np.int64), owner), np.uint64(1) << (bit & np.uint64(63)))
    least = 1 / np.maximum(np.bincount(owner, weights, len(texts)), 1)
    filled = np.bitwise_count(maps).sum(axis=0, dtype=np.int64) * least
    return pa.StructArray.from_arrays([pa.array(x) for x in (least, filled, *maps.view(np.int64))],
                                      ["least", "filled", *(f"m{i}" for i in range(MAP_WORDS))])


def _with_bit_maps(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the fields of their texts' bit maps as columns."""
    fields = ", ".join(["least double", "filled double", *(f"m{i} long" for i in range(MAP_WORDS))])
    maps = rows.join(texts, "row").withColumn("map", F.arrow_udf(bit_maps, fields)("text"))
    return maps.select(*rows.columns, "map.*")


def _may_be_alike(min_similarity: float) -> Column:
    """Whether two texts that meet under a rare shingle can be similar; true for all that are.

    The common shares p and q of similar texts have 1/p + 1/q <= 1 + 1/t and
    so p + q >= 4t/(1+t): what they do not share is at most 2(1-t)/(1+t)
    together.  All that comes ``before`` their first common shingle is not
    shared, nor is at least one shingle for each bit set in one map only.
    """
    most = 2 * (1 - min_similarity) / (1 + min_similarity) + 1e-9
    both = sum((F.bit_count(F.col(f"m{i}").bitwiseAND(F.col(f"m{i}_a"))) for i in range(1, MAP_WORDS)),
               F.bit_count(F.col("m0").bitwiseAND(F.col("m0_a"))))
    apart = F.col("filled") + F.col("filled_a") - both * (F.col("least") + F.col("least_a"))
    return (F.col("before") + F.col("before_a") <= most) & (apart <= most)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, bucket, share)``: each distinct shingle of a text as a bucket, with its share of the text's weight."""
    for batch in batches:
        for a, b in parts_of(_n_bytes(batch["text"]), TEXT_BYTES):
            shingles, weights, owner = shingle_bags(*tokenize(batch["text"][a:b]))
            rows = np.asarray(batch["row"][a:b])[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(shingles.astype(np.int64)), pa.array(weights / np.bincount(owner, weights)[owner])],
                ["row", "bucket", "share"])


def _rare_shingles(texts: DataFrame, rows: DataFrame, min_similarity: float) -> DataFrame:
    """Buckets of ``rows`` (``row``, ``size``, ``class``) in which every pair of similar texts meets.

    Let p and q be the shares of two texts' weights that lie in common
    shingles.  By Jensen's inequality a similarity of t needs
    1/p + 1/q <= 1 + 1/t, so one share is at least 2t/(1+t) and the other at
    least t.  Sorted from rare to frequent, the first common shingle thus
    begins within the first (1-t)/(1+t) of one text (``early``) and within
    the first 1-t of the other.  ``before`` is the share that precedes it.
    """
    t, slack = min_similarity, 1e-9
    shares = texts.join(rows.select("row"), "row").select("row", "text").mapInArrow(
        _shares, "row long, bucket long, share double")
    counted = shares.withColumn("n", F.count("row").over(Window.partitionBy("bucket")))
    rarest_first = Window.partitionBy("row").orderBy("n", "bucket").rowsBetween(Window.unboundedPreceding, 0)
    return (counted.withColumn("before", F.sum("share").over(rarest_first) - F.col("share"))
            .where((F.col("before") <= 1 - t + slack) & (F.col("n") > 1))
            .select("bucket", "row", "before", (F.col("before") <= (1 - t) / (1 + t) + slack).alias("early"))
            .join(rows, "row"))


def _still_open(buckets: DataFrame, name: str) -> DataFrame:
    """The buckets in which texts of different classes have yet to meet."""
    several = (buckets.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.max("early").alias("early"))
               .where("x <> y and early"))
    return write_table(buckets.join(several.select("bucket"), "bucket", "left_semi"), name)


def _meet_heads(texts: DataFrame, buckets: DataFrame, chosen: int, min_similarity: float,
                name: str, worth: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Compare the first ``chosen`` rows of every bucket with all later ones of other classes.

    ``worth`` tells from the columns of two rows, those of the first one ending
    in ``_a``, whether their texts need comparing.

    Returns the merged classes as ``(node, component)`` and the buckets still
    open.  The first rows have then met everything and leave.
    """
    ranked = buckets.withColumn("n", F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("size"), "row")))
    others = [c for c in buckets.columns if c != "bucket"]
    heads = write_table(ranked.where(F.col("n") <= chosen).select(
        "bucket", *[F.col(c).alias(f"{c}_a") for c in others]), name)
    met = (buckets.join(heads, "bucket")
           .where("class_a <> class and (early or early_a) and (size < size_a or size = size_a and row_a < row)")
           .where(F.lit(True) if worth is None else worth)
           .select(F.col("row_a").alias("a"), F.col("row").alias("b"), "class_a", F.col("class").alias("class_b")).distinct())
    pairs = met.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    alike = F.arrow_udf(similarities, "double")("text_a", "text_b") >= min_similarity
    merged = connected(pairs.withColumn("alike", alike).where("alike").select(
        F.col("class_a").alias("a"), F.col("class_b").alias("b")), name)
    rest = (buckets.join(heads.select("bucket", F.col("row_a").alias("row")), ["bucket", "row"], "left_anti")
            .join(merged.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("class", F.coalesce("component", "class")).select(buckets.columns))
    return merged, _still_open(rest, name)


def _merge_classes(texts: DataFrame, buckets: DataFrame, min_similarity: float, name: str) -> list[DataFrame]:
    """Tables ``(node, component)`` that, applied one after the other, lead from a row to its class.

    ``buckets`` has ``(bucket, row, size, class)``, where ``size`` adds up the
    sizes of all buckets of a row: the text that others were copied from
    agrees with more of them than they do with each other.  Rows are ranked
    by it, and the first ones of every bucket meet the later ones.  What is
    then open is filed under rare shingles, and ever more rows meet the rest
    until no bucket is open.
    """
    merges = []
    buckets = buckets.withColumn("early", F.lit(True))
    for chosen in HEADS:
        if buckets.isEmpty():
            return merges
        merged, buckets = _meet_heads(texts, buckets, chosen, min_similarity, name)
        merges.append(merged)
    if not buckets.isEmpty():
        rows = write_table(_with_bit_maps(texts, buckets.select("row", "size", "class").distinct()), name)
        buckets = _still_open(write_table(_rare_shingles(texts, rows, min_similarity), name), name)
    while not buckets.isEmpty():
        merged, buckets = _meet_heads(texts, buckets, chosen, min_similarity, name, _may_be_alike(min_similarity))
        merges.append(merged)
        chosen *= 64
    return merges


def classify(docs: DataFrame, text: str = "text", out: str = "copies", min_similarity: float = MIN_SIMILARITY,
             name: str = "near-duplicates") -> DataFrame:
    """``docs`` with a struct ``out``: ``row``, a number of the row, and ``class``, the smallest such number in its class.

    Equal texts are in one class, and so are texts linked by a similarity of
    at least ``min_similarity``, directly or through others.  A document
    without words (null, empty) is alone in its class.  Exactly the rows
    whose ``row`` equals ``class`` are the first of their class.  The frame
    is written once.  A column named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    with batches_of(docs.sparkSession, BATCH_ROWS):
        return _classify(docs, text, out, min_similarity, name)


def _classify(docs: DataFrame, text: str, out: str, min_similarity: float, name: str) -> DataFrame:
    numbered = docs.drop(out).withColumns({
        "__row": F.monotonically_increasing_id(),
        "__key": F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")),
        "__bands": F.arrow_udf(bands_of, "array<long>")(F.col(text))})
    kept = write_table(numbered, name)
    filled = kept.where(F.size("__bands") > 0)
    firsts = filled.groupBy("__key").agg(F.min("__row").alias("__first"))
    exact = write_table(filled.select("__key", "__row").join(firsts, "__key").select("__row", "__first"), name)
    distinct = filled.select("__row", "__bands").join(exact.where("__row = __first").select("__row"), "__row", "left_semi")
    bands = distinct.select(F.explode("__bands").alias("bucket"), F.col("__row").alias("row"))
    shared = bands.join(bands.groupBy("bucket").agg(F.count("row").alias("n")).where("n > 1"), "bucket")
    sizes = shared.groupBy("row").agg(F.sum("n").alias("size"))
    buckets = write_table(shared.select("bucket", "row").join(sizes, "row").withColumn("class", F.col("row")), name)
    texts = write_table(kept.select(F.col("__row").alias("row"), F.col(text).alias("text"))
                        .join(broadcast_if_small(buckets.select("row").distinct()), "row", "left_semi"), name)
    classes = exact.withColumnRenamed("__first", "__class")
    for merged in _merge_classes(texts, buckets, min_similarity, name):
        classes = classes.join(merged.toDF("__class", "__near"), "__class", "left").select(
            "__row", F.coalesce("__near", "__class").alias("__class"))
    # a class is named by its smallest row
    least = classes.groupBy("__class").agg(F.min("__row").alias("__least"))
    classes = classes.join(least, "__class").select("__row", F.col("__least").alias("__class"))
    return (kept.join(classes, "__row", "left")
            .withColumn(out, F.struct(F.col("__row").alias("row"), F.coalesce("__class", "__row").alias("class")))
            .drop("__row", "__key", "__bands", "__class"))


def first_of_class(copies: str = "copies") -> Column:
    """Whether a row is the one that stands for its class."""
    return F.col(f"{copies}.row") == F.col(f"{copies}.class")
