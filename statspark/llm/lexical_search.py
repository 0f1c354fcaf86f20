"""The best documents for each query by weighted common terms, without scoring every pair.

Each document is folded into a sketch: every term falls on one of ``WIDTH``
coordinates, and a coordinate keeps the largest impact among its terms.  One
product of the sketches of many documents with the weights of many queries
bounds every score from above.  Documents are then scored exactly in descending
order of their bounds until the bound falls below the score of the worst
document that a query would still return.

Scores are whole numbers.  A term's weight is ``floor(1000 ln((2N + 2) / (2 df
+ 1)))`` with ``N`` documents that have terms, ``df`` of them holding this one.
Its impact in a document is ``10^9 tf div (1000 tf + 12 m)``, where ``m`` is 75
plus 25 times the document's length over the mean length, rounded down.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statspark.llm.common import parts_of, write_table
from statspark.session import ship_package

WIDTH = 4096
# Text and documents whose sketches are held at once.
BATCH_BYTES = 8 << 20
BATCH_DOCS = 1024
# Queries, and distinct terms in them, that are searched in one pass over the documents.
BLOCK_QUERIES = 1024
BLOCK_TERMS = 32_768

# Bytes to lower case, and whether they belong to a term: ASCII letters and digits, and all of any other character.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def cut_terms(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """All terms of all texts, one after the other, and the number of the text that each belongs to."""
    joined = b" ".join(t or b"" for t in texts.cast(pa.large_binary()).to_pylist()) + b" "
    data = np.frombuffer(joined, np.uint8)
    inside = IN_TERM[data]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.flatnonzero(~inside & np.append(False, inside[:-1]))
    own = LOWER[data[inside]]
    offsets = np.append(0, np.cumsum(ends - starts))
    bounds = np.cumsum(np.asarray(pc.binary_length(texts.cast(pa.large_binary())).fill_null(0)) + 1)
    return (pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(own)]),
            np.searchsorted(bounds, starts, side="right"))


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, then for each text and term its text, term and occurrences, and the number of terms of each text."""
    terms, owner = cut_terms(texts)
    coded = terms.dictionary_encode()
    n = max(len(coded.dictionary), 1)
    pairs, tf = np.unique(owner * n + np.asarray(coded.indices), return_counts=True)
    return coded.dictionary, pairs // n, pairs % n, tf, np.bincount(owner, minlength=len(texts))


def _batches(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[pa.Array, ...]]:
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        for at, to in parts_of(sizes + BATCH_BYTES // BATCH_DOCS, BATCH_BYTES):
            if to > at:
                yield tuple(batch[c][at:to] for c in columns)


def document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(term, df, length)``: the documents that hold each term and its occurrences in all.

    The row without a term counts the documents that have terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, in _batches(batches, "text"):
            terms, _, which, tf, lengths = count_terms(texts)
            df = np.bincount(which, minlength=len(terms))
            total = np.bincount(which, weights=tf, minlength=len(terms)).astype(np.int64)
            yield pa.record_batch([pa.concat_arrays([terms.cast(pa.binary()), pa.nulls(1, pa.binary())]),
                                   pa.array(np.append(df, (lengths > 0).sum())), pa.array(np.append(total, lengths.sum()))],
                                  ["term", "df", "length"])

    ship_package(docs.sparkSession)
    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "term binary, df long, length long")
    return found.groupBy("term").agg(F.sum("df").alias("df"), F.sum("length").alias("length"))


class Queries:
    """A block of queries: the weight of each term in each, and the same folded to sketch coordinates."""

    def __init__(self, table: pa.Table, n_docs: int):
        rows = list(zip(*(column.to_pylist() for column in table.columns)))
        terms = sorted({term for _, term, _, _ in rows})
        number = {term: i for i, term in enumerate(terms)}
        self.ids = sorted({q for q, _, _, _ in rows})
        place = {q: i for i, q in enumerate(self.ids)}
        self.terms = pa.array(terms, pa.large_binary())
        self.weights: list[tuple[np.ndarray, np.ndarray]] = []
        own = defaultdict(list)
        self.folded = np.zeros((WIDTH, len(self.ids)))
        coordinates = fold(self.terms)
        for q, term, times, df in rows:
            weight = times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            own[place[q]].append((number[term], weight))
            self.folded[coordinates[number[term]], place[q]] += weight
        for q in range(len(self.ids)):
            self.weights.append(tuple(np.array(column, np.int64) for column in zip(*own[q])))


def fold(terms: pa.Array) -> np.ndarray:
    """The sketch coordinate of each term."""
    return (pd.util.hash_array(np.asarray(terms.to_pylist(), object)) % WIDTH).astype(np.int64) if len(terms) else np.zeros(0, np.int64)


def best_of_batch(queries: Queries, texts: pa.Array, keys: np.ndarray, n_docs: int, length: int, k: int,
                  best: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Bring ``best``, the scores and keys of each query's ``k`` best documents so far, up to date with a batch."""
    terms, docs, which, tf, lengths = count_terms(texts)
    impacts = impact(tf, lengths[docs], n_docs, length)
    sketches = np.zeros((len(texts), WIDTH))
    np.maximum.at(sketches.ravel(), docs * WIDTH + fold(terms)[which], impacts)
    bounds = sketches @ queries.folded
    # exact impacts of the terms that queries hold, one row for each document
    known = np.asarray(pc.index_in(terms, value_set=queries.terms).fill_null(-1))[which]
    asked = known >= 0
    names, columns = np.unique(known[asked], return_inverse=True)
    exact = np.zeros((len(texts), len(names) + 1), np.int64)
    exact[docs[asked], columns] = impacts[asked]
    column_of = np.full(len(queries.terms), len(names))
    column_of[names] = np.arange(len(names))
    for q, (own, weights) in enumerate(queries.weights):
        scores, found = best[q]
        least = scores[-1] if len(scores) == k else 1
        rows = np.flatnonzero(bounds[:, q] >= least)
        rows = rows[np.argsort(-bounds[rows, q], kind="stable")]
        columns = column_of[own]
        while len(rows) and bounds[rows[0], q] >= least:
            now, rows = rows[:k], rows[k:]
            score = exact[np.ix_(now, columns)] @ weights
            scores, found = np.append(scores, score), np.append(found, keys[now])
            order = np.lexsort((found, -scores))
            order = order[scores[order] > 0][:k]
            scores, found = scores[order], found[order]
            least = scores[-1] if len(scores) == k else 1
        best[q] = scores, found


def impact(tf: np.ndarray, n_terms: np.ndarray, n_docs: int, length: int) -> np.ndarray:
    m = 75 + 25 * n_terms * n_docs // max(length, 1)
    return 1_000_000_000 * tf // (1000 * tf + 12 * m)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
           query: str = "item_id", block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``(query, rank, key, score)``: the ``k`` documents with the highest scores above 0 for each query.

    Equal scores are ranked by ascending ``key``, which must be a whole number.
    Null and empty texts have no terms: such queries return nothing, and such
    documents do not count.  Documents without a key count but are not
    returned.  Rows that repeat a document are documents of their own; queries
    that share an id are one query.  All queries are compared with all
    documents, in blocks of queries small enough for every task.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _batches(batches, "query", "text"):
            terms, owner, which, tf, _ = count_terms(texts)
            yield pa.record_batch([ids.take(pa.array(owner)), terms.take(pa.array(which)).cast(pa.binary()), pa.array(tf)],
                                  ["query", "term", "times"])

    kind = queries.schema[query].dataType.simpleString()
    asked = (queries.select(F.col(query).alias("query"), F.col(text).alias("text")).where("query is not null")
             .mapInArrow(query_terms, f"query {kind}, term binary, times long")
             .groupBy("query", "term").agg(F.sum("times").alias("times")))
    counts = write_table(document_counts(docs, text), "terms")
    weighted = write_table(asked.join(counts, "term").select("query", "term", "times", "df"), "query-terms")
    n_docs = (counts.where("term is null").agg(F.sum("df"), F.sum("length")).first())
    n_docs, length = n_docs[0] or 0, n_docs[1] or 0
    n_terms, n_queries = weighted.agg(F.count("term"), F.count_distinct("query")).first()
    blocks = max(1, -(-n_terms // BLOCK_TERMS), -(-n_queries // block_queries))
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = None
    for block in range(blocks):
        own = weighted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        part = rows.mapInArrow(_best(spark.sparkContext.broadcast(own), n_docs, length, k),
                               f"query {kind}, key long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("query").alias(query), "rank", F.col("key").cast(docs.schema[key].dataType).alias(key), "score"))


def _best(table_of, n_docs: int, length: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(table_of.value, n_docs)
        kind = table_of.value["query"].type
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        if queries.ids:
            for keys, texts in _batches(batches, "key", "text"):
                best_of_batch(queries, texts, np.asarray(keys), n_docs, length, k, best)
        for q, (scores, found) in zip(queries.ids, best):
            if len(scores):
                yield pa.record_batch([pa.array([q] * len(scores), kind), pa.array(found), pa.array(scores)], ["query", "key", "score"])
    return run
