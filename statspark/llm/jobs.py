"""The text operators applied to the tables of a data folder.

Every job takes a session and a folder with ``documents.parquet`` (doc_id,
text, lang, source) and, where stated, ``labels``, ``benchmark``; it covers
all rows and whole texts and returns one row per document unless its
docstring says otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.llm import (byte_pairs, decontaminate, lexical_search, licences, lm_score, near_dedup, packing, patterns, pii,
                           quality, repeats, sharding, token_files, vector_codes)
from statspark.llm.common import new_path, text_bytes, text_key, write_table
from statspark.operators.joins import broadcast_if_small
from statspark.sources.tables import read_table


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether the base rules and the certified cutoffs keep it.

    The measures are written once, without the texts; calibration and
    decisions both read them.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = write_table(quality.measure(docs).drop("text"), "quality")
    cutoffs = quality.calibrate(measured, read_table(spark, data_dir, "labels"))
    return quality.decide(measured, cutoffs).select("doc_id", "quality.*", "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document covered by passages of ``benchmark`` items, and which items occur."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlap(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("overlap.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.encode(items, "UTF-8"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, lies in sequences of 8,192 bytes.

    A document takes its UTF-8 bytes and one end mark.  No sequence holds two
    copies of one text or more than two documents of one source.
    """
    docs = read_table(spark, data_dir, "documents")
    packed = packing.pack(docs.select("doc_id", "source", text_key(F.col("text")).alias("copies"),
                                      text_bytes(F.col("text")).alias("bytes")),
                          F.col("bytes") + 1, F.col("source"), F.col("copies"))
    return packed.select("doc_id", "source", "copies", "place.*")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Each document's shard and its gapless slot there; the shards' row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (text_bytes(F.col("text")) + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.shard", "place.slot",
        F.lit(None).cast("int").alias("grown_shard"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer each document is to those labelled good and not toxic than to all documents."""
    good = (read_table(spark, data_dir, "labels").groupBy("doc_id")
            .agg(((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good")).where("good"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").join(
        broadcast_if_small(good), "doc_id", "left")
    return lm_score.score(docs, F.col("good")).select("doc_id", "lm.*")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licence sentences, in order, and the licences that they make up."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licences.recognise(docs).select("doc_id", "licence.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the pattern matches, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).drop("text")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in patterns.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("personal.base").cast("binary"), 256).alias("base_sha256"),
                        joined("personal.spans").alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to, named by the doc_id of its first row."""
    docs = near_dedup.classify(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    names = docs.where(near_dedup.first_of_class()).select(F.col("copies.class").alias("class"),
                                                           F.col("doc_id").alias("class_id"))
    return (docs.select("doc_id", "copies.class").join(names, "class")
            .select("doc_id", "class_id", "class"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that occur more than once, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "unique.n_bytes", "unique.n_removed", "unique.n_spans", F.sha2("unique.kept", 256).alias("kept_sha256"))


def token_archive(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the corpus as files of token ids and report, from these files, each document's place, length and checksum.

    ``tokenizer`` is a tokenizer's JSON file, by default ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names.
    """
    definition = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
    path = new_path(spark, "tokens")
    token_files.write(read_table(spark, data_dir, "documents").select("doc_id", "text"), path, definition, end_id)
    return token_files.read_checksums(spark, path).withColumnRenamed("key", "doc_id")


def byte_pair_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Each document's number of tokens and the digests of its token ids and of the text decoded from them.

    ``ranks`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = Path(ranks or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = byte_pairs.encode(docs, vocabulary, decoded="decoded")
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each usable vector, its error, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit(vectors)
    coded = write_table(vector_codes.encode(vectors, books).select("vec_id", "label", "code.*"), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    return (coded.alias("c").join(labels.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
            .select("vec_id", digits.alias("code"), "error", "label_error",
                    F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))).cast("binary"), 256).alias("codebooks_sha256")))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that score highest for each ``benchmark`` item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lexical_search.search(docs, read_table(spark, data_dir, "benchmark"))
