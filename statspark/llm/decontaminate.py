"""Find and remove benchmark passages in training documents.

Benchmark items are normalised into words and cut into windows of ten
consecutive words (a shorter item is one window).  The distinct windows are a
small broadcast hash table in which each window is filed under its longest
word.  Every word of every document probes the table; where it meets a filed
window, the document's words around it are compared with the window, so each
hit is verified.  Everything is DataFrame expressions that compile into one
stage, and only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statspark.llm.common import text_key
from statspark.operators.joins import broadcast_if_small

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD_PIECE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def normal_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case."""
    return words_of(F.translate(text, UPPER, LOWER))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``(anchor, offset, window, items)``: the distinct windows of all items.

    ``anchor`` is the window's longest word, which rarely occurs elsewhere, at
    ``offset``.  Items without words have no window; an item with a null id
    still counts for hits but is not listed.
    """
    words = (benchmark.select(F.col(item).alias("item"), normal_words(F.col(text)).alias("words"))
             .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window))))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
                       lambda i: F.slice("words", i, F.col("length")))
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w).alias("size"), w.alias("word"),
                                                                     i.alias("offset"))))
    return (words.select("item", F.explode(runs).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("longest", longest)
            .select(F.col("longest.word").alias("anchor"), F.col("longest.offset").alias("offset"), "window", "items"))


def _merged(hits: Column) -> Column:
    """Overlapping or touching ``(start, end)`` runs, sorted by start, joined into maximal ones."""
    def add(runs: Column, hit: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        return F.when(last["end"] >= hit["start"],
                      F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))
                      ).otherwise(F.concat(runs, F.array(hit)))
    return F.aggregate(hits, F.array().cast("array<struct<start:int,end:int>>"), add)


def find_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(key, spans, items)`` for each distinct text that contains a benchmark window.

    ``spans`` lists the maximal runs of covered words as ``(start, end)``, end
    exclusive; ``items`` are the items they come from.  Texts are named by their digest, so
    thousands of copies meet as one row that is merged inside each task first.
    """
    windows = broadcast_if_small(benchmark_windows(benchmark, window=window))
    start = F.col("pos") - F.col("offset")
    size = F.size("window")
    # the outer explode keeps the optimizer from splitting every text twice, once to test for no words
    found = (docs.select(text_key(F.col(text)).alias("key"), normal_words(F.col(text)).alias("words"))
             .select("key", "words", F.posexplode_outer("words").alias("pos", "anchor"))
             .join(windows, "anchor")
             .where(F.when(start >= 0, F.slice("words", start + 1, size) == F.col("window")))
             .select("key", F.struct(start.alias("start"), (start + size).alias("end")).alias("hit"), "items"))
    return (found.groupBy("key").agg(F.array_sort(F.collect_set("hit")).alias("hits"),
                                     F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("key", _merged(F.col("hits")).alias("spans"), "items"))


def find_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "overlap",
                 window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``out``: ``n_words``, ``n_hit`` (words covered by benchmark windows),
    ``spans`` (maximal covered runs) and ``items``.  A column of that name is replaced; every row is returned."""
    hits = find_hits(docs, benchmark, text, window).toDF("__key", "__spans", "__items")
    spans, items = F.coalesce("__spans", F.array()), F.coalesce("__items", F.array())
    covered = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (docs.withColumns({"__key": text_key(F.col(text)), "__n": F.size(words_of(F.col(text))).cast("long")})
            .join(hits, "__key", "left")
            .withColumn(out, F.struct(F.col("__n").alias("n_words"), covered.alias("n_hit"),
                                      spans.alias("spans"), items.alias("items")))
            .drop("__key", "__n", "__spans", "__items"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                    max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    The covered words of a document are cut out together with the separators
    that follow them.  Documents with more than ``max_share`` of their words
    covered go altogether.  Other documents stay as they are.
    """
    found = find_overlap(docs, benchmark, text, "__overlap", window)
    # a piece is one word with the separators after it; what stands before the first word stays
    lead = F.regexp_extract(text, "^" + SEPARATORS, 0)
    pieces = F.regexp_extract_all(text, F.lit(WORD_PIECE), 0)
    left = F.filter(pieces, lambda _, i: ~F.exists("__overlap.spans", lambda s: (i >= s["start"]) & (i < s["end"])))
    cut = F.concat(lead, F.array_join(left, ""))
    return (found.where(F.col("__overlap.n_hit") <= max_share * F.col("__overlap.n_words"))
            .withColumn(text, F.when(F.col("__overlap.n_hit") > 0, cut).otherwise(F.col(text))).drop("__overlap"))
