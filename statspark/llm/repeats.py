"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if some string of 200 bytes that covers it also starts at another
place, in the same document or another one.  Sorting all suffixes of a corpus
would find these strings; here most suffixes are ruled out first.  Every
string chooses an anchor within itself by its content, so equal strings choose
equal anchors.  Anchors that occur once are unique text.  Where an anchor's
whole surroundings recur as well, all its strings are repeated.  Only the
rest, near the ends of repeated passages, is gathered by anchor and decided
by deep-shallow suffix sorting, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statspark.llm.anchors import INVERSE, LENGTH, find_anchors, powers, prefix_sums, run_hashes
from statspark.llm.common import write_table
from statspark.llm.suffix_sort import repeated
from statspark.session import ship_package

ANCHOR = "array<struct<anchor:bigint,around:bigint,first:int,last:int>>"
ANCHOR_ARROW = pa.struct([("anchor", pa.int64()), ("around", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
RUNS_ARROW = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
# Surroundings sorted together.
BATCH = 20_000


def text_array(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def anchors_of(texts: pa.Array) -> pa.Array:
    """Anchors of every text with the hash of their surroundings and the string starts they stand for."""
    found, sizes = [], [0]
    for text in texts.cast(pa.binary()).to_pylist():
        data = text_array(text or b"")
        if len(data) < LENGTH:
            sizes.append(0)
            continue
        sums, back = prefix_sums(data), powers(INVERSE, len(data) + 1)
        _, hashes, first, last = find_anchors(sums, back)
        found.append((hashes.view(np.int64), run_hashes(sums, back, first, last + LENGTH).view(np.int64),
                      first.astype(np.int32), last.astype(np.int32)))
        sizes.append(len(first))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ANCHOR_ARROW)],
                                        [f.name for f in ANCHOR_ARROW])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)


def cut_surroundings(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The bytes around each given anchor of a text."""
    rows = [[text[p["first"]:p["last"] + LENGTH] for p in own]
            for text, own in zip(texts.cast(pa.binary()).to_pylist(), places.to_pylist())]
    return pa.array(rows, pa.list_(pa.binary()))


def runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """Extents ``(start, end)`` of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, each with its surroundings: the covered extents of those that occur once."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        anchors = np.asarray(waiting["anchor"])
        # the last anchor may go on in the next batch
        ready = int(np.flatnonzero(anchors == anchors[-1])[0]) if len(anchors) else 0
        if ready >= BATCH:
            yield decided(waiting.slice(0, ready))
            waiting = waiting.slice(ready)
    if waiting is not None and waiting.num_rows:
        yield decided(waiting)


def decided(table: pa.Table) -> pa.RecordBatch:
    pieces = table["bytes"].to_pylist()
    sizes = np.array([len(p) for p in pieces])
    strings = sizes - LENGTH + 1
    starts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(strings) - strings), strings) + np.arange(strings.sum())
    hit = repeated(text_array(b"".join(pieces)), starts, np.repeat(np.asarray(table["anchor"]), strings), LENGTH)
    covered = [[{"first": first + a, "end": first + b - 1 + LENGTH} for a, b in runs(own)]
               for own, first in zip(np.split(hit, np.cumsum(strings)[:-1]), table["first"].to_pylist())]
    kept = table.select(["k1", "k2"]).append_column("runs", pa.array(covered, RUNS_ARROW))
    return kept.combine_chunks().to_batches()[0]


def keep_rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the given extents, which may overlap."""
    rows = []
    for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        text, edges = text or b"", np.zeros(len(text or b"") + 1, np.int64)
        for s in own or []:
            edges[s["first"]] += 1
            edges[s["end"]] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        rows.append({"n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": len(runs(gone)),
                     "kept": text_array(text)[~gone].tobytes()})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                     ("kept", pa.binary())]))


def _key(text: str) -> list[Column]:
    """Two hashes that name a text; copies of a text share their result."""
    return [F.xxhash64(F.col(text)).alias("k1"), F.xxhash64(F.col(text), F.lit(1)).alias("k2")]


def find_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(k1, k2, runs)``: byte extents of repeated strings by text, possibly several rows a text."""
    found = docs.where(F.octet_length(text) >= LENGTH).select(
        *_key(text), F.explode(F.arrow_udf(anchors_of, ANCHOR)(F.col(text))).alias("a")).select("k1", "k2", "a.*")
    often = found.groupBy("anchor").count().where("count > 1").select("anchor")
    places = write_table(found.join(often, "anchor"), "anchors")
    around = places.groupBy("anchor", "around").agg(
        F.count("first").alias("n"), *[F.first(c).alias(c) for c in ("k1", "k2", "first", "last")])
    around = write_table(around, "surroundings")
    whole = places.join(around.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").select(
        "k1", "k2", F.array(F.struct("first", (F.col("last") + LENGTH).alias("end"))).alias("runs"))
    mixed = around.groupBy("anchor").agg(F.count("around").alias("kinds")).where("kinds > 1").select("anchor")
    open_places = around.join(mixed, "anchor", "left_semi")
    wanted = open_places.groupBy("k1", "k2").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("places"))
    texts = docs.where(F.octet_length(text) >= LENGTH).select(*_key(text), F.col(text).alias("text"))
    cut = (texts.join(wanted, ["k1", "k2"]).withColumn("bytes", F.arrow_udf(cut_surroundings, "array<binary>")("text", "places"))
           .select("k1", "k2", F.explode(F.arrays_zip("places", "bytes")).alias("p"))
           .select("k1", "k2", "p.places.anchor", "p.places.first", "p.bytes").distinct())
    edges = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        decide, "k1 long, k2 long, runs array<struct<first:int,end:int>>")
    return whole.unionByName(edges.where(F.size("runs") > 0))


def remove_repeats(docs: DataFrame, text: str = "text", out: str = "unique") -> DataFrame:
    """``docs`` with a struct ``out``: ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes.

    Null is an empty text.  Texts under 200 bytes stay whole.  Removed runs
    may begin or end within a character, hence bytes.  Of repeated passages
    no occurrence stays.  A column named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    spans = (find_repeats(docs, text).select("k1", "k2", F.explode("runs").alias("run"))
             .groupBy("k1", "k2").agg(F.collect_set("run").alias("__runs")).toDF("__k1", "__k2", "__runs"))
    kind = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"
    k1, k2 = _key(text)
    return (docs.withColumns({"__k1": k1, "__k2": k2}).join(spans, ["__k1", "__k2"], "left")
            .withColumn(out, F.arrow_udf(keep_rest, kind)(F.col(text), F.col("__runs"))).drop("__k1", "__k2", "__runs"))
