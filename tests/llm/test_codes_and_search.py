"""Byte pairs, vector codes and lexical search against brute force, with odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from statspark.llm import byte_pairs, jobs, lexical_search, vector_codes

RANKS = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
PIECES = [*"ab srtmvedl'' \n\t    1²½९éñ!?.-_  漢😀́\0", "'s", "'re", "'ll", "'ve", "don't ", "the ", "\r\n"]


def noise(seed: int, most: int = 40) -> str:
    r = random.Random(seed)
    return "".join(r.choice(PIECES) for _ in range(r.randint(0, most)))


def test_words_are_cut_as_the_pattern_cuts_them():
    texts = [noise(i, 14) for i in range(30000)]
    words, counts = byte_pairs.cut_words(pa.array(texts, pa.large_string()))
    want = [regex.findall(byte_pairs.PATTERN, t) for t in texts]
    assert words.to_pylist() == [w for ws in want for w in ws] and counts.tolist() == [len(ws) for ws in want]


def test_byte_pairs_equal_the_tokenizer_and_decode_to_the_text(spark):
    rows = [(i, noise(i), "x") for i in range(300)] + [(7, noise(7), "x"), (None, "no key", "x"), (901, None, "x"), (902, "", None), (903, "a" * 50000, "x"),
                                                       (904, " ".join(noise(i) for i in range(4000)), "x")]
    model = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={})
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3).sortWithinPartitions("doc_id", "text")
    coded = byte_pairs.encode(docs, RANKS, decoded="again")
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"]), bytes(r["again"]))
           for r in byte_pairs.decode(coded, RANKS).collect()]
    want = [(i, model.encode_ordinary(t or ""), (t or "").encode(), (t or "").encode()) for i, t, _ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert byte_pairs.encode(docs.limit(0), RANKS).count() == 0
    nothing = spark.createDataFrame([(None,)], "ids binary")
    assert byte_pairs.decode(nothing, RANKS).first()["decoded"] is None


def test_the_nearest_entry_is_found_among_the_slices():
    rng = np.random.default_rng(1)
    for n, width, spread in ((16, 8, 900), (64, 3, 4), (1, 2, 5), (5, 1, 2)):
        entries, values = rng.integers(-spread, spread, (n, width)), rng.integers(-2 * spread, 2 * spread, (3000, width))
        found, distance = vector_codes.Slices(entries).nearest(values)
        every = ((values[:, None] - entries) ** 2).sum(axis=2)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_codebooks_and_codes_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), v.tolist(), int(i) % 3 or None) for i, v in enumerate(rng.normal(scale=0.2, size=(400, 8)).astype(np.float32))]
    bad = [(-1, None, 1), (-2, [0.1] * 7 + [float("nan")], 1), (-3, [0.1] * 7 + [None], 2), (-4, [float("inf")] * 8, None)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").repartition(5)
    books = vector_codes.fit(vectors, parts=2, entries=5, rounds=3)
    parts = np.floor(4096 * np.array([np.float32(r[1]).astype(float) for r in rows])).astype(int).reshape(-1, 2, 4)
    want = parts[:5].swapaxes(0, 1).copy()

    def nearest(p):
        return ((parts[:, p, None] - want[p]) ** 2).sum(axis=2)

    for _ in range(3):
        for p in range(2):
            own = nearest(p).argmin(axis=1)
            for e in set(own):
                want[p, e] = parts[own == e, p].sum(axis=0) // (own == e).sum()
    assert (books == want).all()
    got = {r["vec_id"]: r["code"] for r in vector_codes.encode(vectors, books).collect()}
    assert set(got) == set(range(400))
    for i in range(400):
        assert got[i]["entries"] == [nearest(p)[i].argmin() for p in range(2)] and got[i]["error"] == sum(nearest(p)[i].min() for p in range(2))
    back = vector_codes.encode(vectors, books).select("vec_id", vector_codes.decode("code.entries", books).alias("v")).where("vec_id = 3").first()["v"]
    assert back == pytest.approx(np.concatenate([want[p, got[3]["entries"][p]] for p in range(2)]) / 4096)
    for few in (vectors.limit(0), vectors.where("vec_id < 0")):
        assert vector_codes.encode(few, vector_codes.fit(few)).count() == 0


def brute_search(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    n_docs, length, df = len(bags), sum(n for *_, n in bags), Counter(t for _, b, _ in bags for t in b)
    found = []
    for item, text in items:
        scores = []
        for i, bag, n in bags:
            m = 75 + 25 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * m))
                        for t in terms(text) if bag[t])
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def test_search_matches_scoring_every_pair(spark):
    r = random.Random(3)
    words = ["".join(r.choice("abcdeéÉ漢Z9") for _ in range(r.randint(1, 4))) for _ in range(300)]

    def text(n):
        return " ".join(r.choice(words[:r.randint(1, 300)]) for _ in range(n)) + r.choice(["", ".", "\n\n"])

    docs = [(i, text(r.randint(0, 60))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(90)] + [(None, docs[5][1]), (2000, None), (2001, ""), (2002, "... --"), (2003, text(9000))]
    items = [(i, text(r.randint(0, 30))) for i in range(12)] + [(50, docs[5][1]), (51, None), (52, ""), (53, "unheard-of !")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame(items, "item_id int, text string")
    want = brute_search(docs, items, 20)
    for block in (1024, 5):
        assert sorted(map(tuple, lexical_search.search(frame, asked, block_queries=block).collect())) == want
    assert lexical_search.search(frame.limit(0), asked).count() == lexical_search.search(frame, asked.limit(0)).count() == 0


def test_jobs_return_digests_of_whole_tables(spark, odd):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in jobs.byte_pair_round_trip(spark, odd).collect():
        assert r["decoded_sha256"] == hashlib.sha256(docs[r["doc_id"]].encode()).hexdigest()
    coded = jobs.vector_code_report(spark, odd).collect()
    labels = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    totals = Counter()
    for r in coded:
        totals[labels[r["vec_id"]]] += r["error"]
    assert coded and all(r["label_error"] == totals[labels[r["vec_id"]]] and len(r["code"]) == 16 for r in coded)
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    texts = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.benchmark_search(spark, odd).collect())) == brute_search(texts, items, 20)
