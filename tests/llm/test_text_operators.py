"""Text operators against brute force, round trips and odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from statspark.llm import (common, components, decontaminate, licences, lm_score, near_dedup, packing, patterns, pii, quality,
                           range_coder, repeats, sharding, suffix_sort, token_files)

SCHEMA = "doc_id long, text string, lang string, source string, key string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a repeated row, null ids, a long text, and a column named like a helper."""
    base = words(1, 120)
    rows = [(1, base), (1, base), (2, base.replace("a", "a", 1) + " tail"), (None, None), (3, ""), (4, "   "), (5, "one"),
            (6, words(2, 20000)), (None, words(3, 60)), (7, "é ñ ü " * 30)]
    return spark.createDataFrame([(i, t, None if i == 5 else "en", "s", "k") for i, t in rows], SCHEMA)


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, words(1, 120)), (2, None), (3, "one"), (None, "")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        measured = quality.measure(docs)
        assert quality.decide(measured, quality.calibrate(measured, labels)).count() == n
        assert len(lm_score.score(docs, F.col("doc_id") == 1).collect()) == n
        assert len(decontaminate.find_overlap(docs, items).collect()) == n
        assert len(licences.recognise(docs).collect()) == n
        assert len(pii.mask(pii.find_personal_data(docs)).collect()) == n
        assert len(near_dedup.classify(docs).collect()) == n
        assert len(repeats.remove_repeats(docs).collect()) == n
        assert len(sharding.assign_shards(docs, "doc_id", 3).collect()) == n
        assert len(packing.pack(docs, F.length("text"), F.col("source"), F.col("text"), 10 ** 6).collect()) == n


def test_binomial_bound_and_cutoffs():
    assert quality.binomial_tail(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    # 1,000 good documents below every cutoff, 50 bad ones above the first two
    assert quality.choose_cutoff((3.0, 2.0, 1.0), [1000, 0, 0, 0], [0, 0, 50, 0], 0.01, 0.01) == (2.0, 0, 50)
    # too few labels certify nothing
    assert quality.choose_cutoff((3.0, 2.0), [50, 0, 0], [0, 0, 9], 0.01, 0.01) is None


def test_a_hundred_good_labels_certify_cutoffs_in_each_of_four_languages(spark):
    noisy = words(3, 60).replace(" ", " # ")
    rows = [(i, noisy if i % 5 == 0 else words(i, 60), "abcd"[i // 125], int(i % 5 > 0)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")
    measured = quality.measure(docs)
    cutoffs = quality.calibrate(measured, docs.select("doc_id", F.col("good").alias("quality")))
    assert {(c.stratum, c.rule) for c in cutoffs} == {(lang, "symbol_share") for lang in "abcd"}
    assert quality.decide(measured, cutoffs).where("kept <> (good = 1)").count() == 0


def test_quality_measures():
    found = quality.measure_text("a b c a b c\nx #\nx #\n")
    assert found[:5] == (10, 10, 2, 1, 6 + 4 - 4)


def test_language_score_prefers_the_target(spark):
    rows = [(i, words(i % 40, 80), True) for i in range(200)] + [
        (i, " ".join(random.Random(i).choices(["zzz", "yyy", "xxx", "www"], k=80)), False) for i in range(200, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    means = dict(lm_score.score(docs, F.col("good")).groupBy("good").agg(F.avg("lm.difference")).collect())
    assert means[True] < means[False]


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 700])
def test_language_scores_match_counting_by_hand(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(lm_score, "CHUNK_BYTES", chunk_bytes)
    r = random.Random(8)
    texts = [" ".join(r.choices("The the of and a cat dog sat mat on".split(), k=r.randint(1, 40))) for _ in range(60)] + ["", None, "  ", "rare"]
    rows = [(i, t, i % 3 == 0) for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(3)
    fold_of = {r["doc_id"]: r["f"] for r in docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2)).alias("f")).collect()}
    found = {r["doc_id"]: r["lm"] for r in lm_score.score(docs, F.col("good")).collect()}

    def split(text):
        return (text or "").lower().split()
    every = collections.Counter(w for _, t, _ in rows for w in split(t))
    for i, text, _ in rows:
        own = split(text)
        assert found[i]["n_words"] == len(own)
        if not own:
            assert found[i]["difference"] is None
            continue
        others = [(split(t), g) for j, t, g in rows if fold_of[j] != fold_of[i]]
        size, n = sum(len(t) for t, g in others if g), sum(len(t) for t, _ in others)
        for name, chosen, scale in (("target_loss", [t for t, g in others if g], 1), ("background_loss", [t for t, _ in others], size / n)):
            word = collections.Counter(w for t in chosen for w in ["<s>"] * bool(t) + t)
            pair = collections.Counter(p for t in chosen for p in zip(["<s>", *t], t))
            loss = 0.0
            for before, w in zip(["<s>", *own], own):
                alone = (word[w] * scale + 1000 * every[w] / every.total()) / (size + 1000)
                loss -= np.log((pair[before, w] * scale + 50 * alone) / (word[before] * scale + 50))
            assert found[i][name] == pytest.approx(loss / len(own))


def brute_overlap(text: str | None, items: list[tuple[int, str]]) -> tuple[int, int, set[int]]:
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = split(text), set(), set()
    for item, t in items:
        w = split(t)
        size = min(10, len(w))
        for j in range(len(w) - size + 1 if size else 0):
            for i in range(len(own) - size + 1):
                if own[i:i + size] == w[j:j + size]:
                    hit |= set(range(i, i + size))
                    found.add(item)
    return len(own), len(hit), found


def test_benchmark_overlap_and_removal(spark):
    passage = words(9, 14)
    items = [(1, passage), (2, "Tiny Item"), (3, words(8, 12))]
    texts = [f"{words(1, 30)}. {passage.upper()}! {words(2, 30)}", "a tiny item here", "nothing", None, passage + " " + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in decontaminate.find_overlap(docs, bench).collect():
        o = row["overlap"]
        assert (o["n_words"], o["n_hit"], set(o["items"])) == brute_overlap(row["text"], items)
    left = {r["doc_id"]: r["text"] for r in decontaminate.remove_passages(docs, bench).collect()}
    assert left == {0: f"{words(1, 30)}. {words(2, 30)}", 1: "a here", 2: "nothing", 3: None}


@pytest.mark.parametrize("n", [0, 1, 63, 130, 9000])
def test_range_coder_round_trip(n):
    for top in (1, 300, 65_536):
        ids = np.random.default_rng(n).integers(0, top, n)
        assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_damaged_block_is_refused():
    block = bytearray(range_coder.encode(np.arange(500)))
    block[-9] ^= 255
    with pytest.raises(ValueError):
        range_coder.decode(bytes(block))


def test_words_tokenized_apart_give_the_ids_of_the_whole_text(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    own = Tokenizer.from_str(definition)
    r = random.Random(5)
    parts = ["a", "b", " ", " ", "  ", "\n", "\t", "\v", "\x1c", "\x85", "\xa0", "é", "!", "1", "<|endoftext|>", "'s", "中", "\0"]
    odd = ["".join(r.choices(parts, k=r.randint(0, 30))) for _ in range(3000)]
    plain = [words(seed, 50) for seed in range(50)]
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 20_000)  # known words are forgotten on the way
    for texts in (odd, plain, plain[:20], plain[10:] + [None, ""], []):
        ids, lengths = token_files.token_ids(pa.array(texts, pa.string()), definition)
        expected = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert lengths.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_words_are_tokenized_in_small_groups_and_keep_their_place():
    import pyarrow as pa
    words = token_files.Words(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    model, calls = words.model, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return model.encode_batch_fast(texts, **options)

    words.model = Counting()
    for first in (0, 15_000):
        names = [f"word{i}" + "\n" * (i % 5_000 == 7) for i in range(first, first + 30_000)]
        places = words.places(pa.array(names, pa.large_string()))
        assert words.known.take(pa.array(places)).to_pylist() == names
    assert len(words.known) == 45_000 and max(calls) <= token_files.CALLS_AT_ONCE


def test_kept_words_and_their_ids_stay_within_the_bound(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 200_000)
    words = token_files.Words(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
    for first in range(0, 20_000, 1000):
        words.places(pa.array([f"word{i}" for i in range(first, first + 1000)], pa.large_string()))
        assert words.known.nbytes + words.ids.nbytes < 250_000


def test_words_that_differ_in_punctuation_are_tokenized_once():
    import pyarrow as pa
    token_files.words_of.cache_clear()
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    token_files.token_ids(pa.array(["été, été. été! été"]), definition)
    assert sorted(token_files.words_of(definition).known.to_pylist()) == ["", " été", "!", ",", ".", "été"]


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    own = Tokenizer.from_str(definition)
    token_files.write(odd_docs, str(tmp_path / "tokens"), definition, 2, block_ids=500)
    found = sorted(token_files.read(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])
    expected = [own.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in odd_docs.collect()]
    assert sorted(r["ids"] for r in found) == sorted(expected)
    assert [r["start"] for r in found] == [sum(len(r["ids"]) for r in found[:i]) for i in range(len(found))]


def test_patterns_match_plain_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    r = random.Random(5)
    for _ in range(5000):
        text = "".join(r.choice("a@.-1+ (") for _ in range(r.randint(0, 40)))
        expected = [("email", *m.span()) for m in re.finditer(plain["email"], text)]
        expected += [("phone", *m.span()) for m in re.finditer(plain["phone"], text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in patterns.find(text) if s[0] in plain] == expected


def test_repeated_secret_is_found_without_its_context(spark):
    # invented credentials
    values = [hashlib.md5(str(i).encode()).hexdigest()[:18] for i in range(300)]
    texts = [f"{words(i, 9)} password={v} {words(i + 1, 9)}" + f" {v}" * (i % 3 == 0) for i, v in enumerate(values)]
    secret = "e3b3ed3cc8548923d6"
    texts.append(f"password={secret} {words(500, 40)} {secret} end of 2024")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = pii.find_personal_data(docs).where("doc_id = 300").first()["personal"]["spans"]
    assert [texts[300][s["start"]:s["end"]] for s in spans] == [secret, secret]


def secrets_in(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["personal"]["spans"] for r in pii.find_personal_data(docs, **options).collect()}
    return [[t[s["start"]:s["end"]] for s in found[i]] for i, t in enumerate(texts)]


def test_copies_of_a_text_do_not_hide_a_secret(spark):
    # invented credentials
    texts = ['set password="zx81spectrum" now', *["see page 7"] * 3000]
    assert secrets_in(spark, texts, sample_documents=300)[:2] == [["zx81spectrum"], []]


def test_secrets_of_letters_only(spark):
    # invented credentials
    texts = ["password: correcthorsebattery. Again: correcthorsebattery", "the secret: everything changes", "no token here"]
    found = secrets_in(spark, texts)
    assert found[0][0] == "correcthorsebattery" and found[1:] == [[], []]


def test_long_text_of_addresses_takes_linear_time():
    text = " ".join(f"10.{i >> 16 & 255}.{i >> 8 & 255}.{i & 255}" for i in range(100_000))
    started = time.monotonic()
    base = patterns.find(text)
    nodes = pii.nodes_of(text, base)
    assert len(base) == len(nodes) == 100_000 and {n.label for n in nodes} == {pii.LABELS.index("ip")}
    assert pii.sure_spans(nodes, np.eye(len(pii.LABELS))[[2] * len(nodes)], base) == []
    # comparing every address with every other would take many minutes
    assert time.monotonic() - started < 60


def test_overlaps_match_comparing_all():
    r = random.Random(3)
    for _ in range(300):
        spans = [(a, a + r.randint(1, 9)) for a in (r.randint(0, 40) for _ in range(r.randint(0, 8)))]
        asked, at = pii.Overlaps(spans), 0
        for _ in range(8):
            at += r.randint(0, 8)
            end = at + r.randint(1, 5)
            assert asked.first(at, end) == next((s for s in sorted(spans) if s[0] < end and at < s[1]), None)


def test_every_licence_is_recognised_by_its_sentences_and_its_tag(spark):
    text_of = dict(reversed(licences.SENTENCES))
    cases = [("\n\n".join(text_of[i] for i in ids), [name]) for name, ids in licences.RULES]
    notice = "\n".join(text_of[i] for i in ("BsdGrant", "BsdSource", "BsdBinary", "BsdNames"))
    cases += [(f"{notice}\n{notice}", ["BSD-3-Clause"]), ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
              (f"{text_of['GplRef2']} {text_of['MitRef']}", ["GPL-2.0-only", "MIT"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["licence"]["licences"] for r in licences.recognise(docs).collect()}
    assert [found[i] for i in range(len(cases))] == [names for _, names in cases]


def test_licence_rules(spark):
    full = [next(t for name, t in licences.SENTENCES if name == wanted) for wanted in licences.RULES[4][1]]
    texts = ["\n".join(full), "row | row\nReleased under the MIT License.\nmore", "a licence to nothing", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licence"]["licences"] for r in licences.recognise(docs).collect()}
    assert found == {0: ["BSD-3-Clause"], 1: ["MIT"], 2: [], 3: []}


def test_signatures_estimate_the_exact_similarity():
    r = np.random.default_rng(1)
    a, b = (np.unique(np.concatenate((np.arange(1, 200), r.integers(1000, 10 ** 9, 60)))).astype(np.uint64) for _ in range(2))
    bags = [(x, r.integers(1, 4, len(x)).astype(float)) for x in (a, b)]
    one, two = (near_dedup.signatures(*bag, np.zeros(len(bag[0]), int), 1, 4000) for bag in bags)
    direct = sum(1 / sum(max(u.get(d, 0) / u[s], v.get(d, 0) / v[s]) for d in u | v) for s in u.keys() & v.keys()) \
        if (u := dict(zip(*bags[0]))) and (v := dict(zip(*bags[1]))) else 0
    assert near_dedup.similarity(*bags) == pytest.approx(direct)
    assert (one == two).mean() == pytest.approx(direct, abs=0.04)


def test_texts_taken_in_parts_give_the_same_bands_and_similarities(monkeypatch):
    import pyarrow as pa
    texts = pa.array([words(i % 7, 30 + i % 2) for i in range(40)] + [None, "", words(9, 3000)])
    bands, alike = near_dedup.bands_of(texts), near_dedup.similarities(texts[:40], texts[1:41].fill_null("x"))
    monkeypatch.setattr(near_dedup, "TEXT_BYTES", 500)
    assert near_dedup.bands_of(texts) == bands
    assert near_dedup.similarities(texts[:40], texts[1:41].fill_null("x")) == alike
    assert len(near_dedup.bands_of(texts[:0])) == 0


def test_near_duplicates_share_a_class(spark):
    base = words(1, 300).split()
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (5, 100, 250)]
    texts = [" ".join(base), *edited, " ".join(base), words(2, 300), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["copies"]["class"] for r in near_dedup.classify(docs).collect()}
    assert len({classes[i] for i in range(5)}) == 1
    assert len({classes[i] for i in (0, 5, 6, 7)}) == 4


def test_near_copies_ranked_last_among_unlike_texts_share_a_class(spark):
    shared = words(1, 200)
    texts = [f"{shared} {words(i, 100)}" for i in range(2, 32)]
    texts.append(texts[-1] + " tail")
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    buckets = rows.selectExpr("7L as bucket", "row", "100L - row as size", "row as class")
    merged = [r for m in near_dedup._merge_classes(rows, buckets, 0.8, "test") for r in m.collect()]
    assert {r["node"] for r in merged} == {29, 30}
    assert len({r["component"] for r in merged}) == 1


def test_similar_texts_meet_under_a_rare_shingle(spark):
    r = random.Random(3)
    pool = [words(i, 12) for i in range(40)]
    texts = [" ".join(r.choices(pool, k=r.randint(3, 25))) for _ in range(60)]
    for t in texts[:60]:
        w = t.split()
        for cut in (0.05, 0.1, 0.18):
            texts += [" ".join(w[int(cut * len(w)):]), t + " " + " ".join(w[:int(cut * len(w))])]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    found = near_dedup._rare_shingles(rows, rows.selectExpr("row", "1L as size", "row as class"), 0.8).collect()
    met, buckets = set(), {}
    for row in found:
        buckets.setdefault(row["bucket"], []).append((row["row"], row["early"]))
    for members in buckets.values():
        met |= {(a, b) for a, x in members for b, y in members if a < b and (x or y)}
    import pyarrow as pa
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1, len(texts))]
    alike = near_dedup.similarities(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1))).to_pylist()
    similar = {p for p, s in zip(pairs, alike) if s >= 0.8}
    assert len(similar) > 300 and similar <= met


def test_texts_of_one_template_are_told_apart_before_they_are_compared(spark):
    import pyarrow as pa
    r = random.Random(5)
    template = words(1, 300).split()
    texts = []
    for i in range(60):
        own = list(template)
        for k in r.sample(range(300), r.choice((1, 3, 6, 9, 12, 15))):
            own[k] = f"own{i}x{k}"
        texts.append(" ".join(own + own[:r.choice((0, 0, 40))]))
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    mapped = near_dedup._with_bit_maps(rows, rows.selectExpr("row", "1L as size", "row as class"))
    filed = near_dedup._rare_shingles(rows, mapped, 0.8)
    meet = filed.join(filed.select("bucket", *[F.col(c).alias(f"{c}_a") for c in filed.columns if c != "bucket"]), "bucket")
    meet = meet.where("row_a < row and (early or early_a)")
    met = {tuple(p) for p in meet.select("row_a", "row").distinct().collect()}
    left = {tuple(p) for p in meet.where(near_dedup._may_be_alike(0.8)).select("row_a", "row").distinct().collect()}
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1, len(texts))]
    alike = near_dedup.similarities(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1))).to_pylist()
    similar = {p for p, s in zip(pairs, alike) if s >= 0.8}
    assert len(similar) > 100 and similar <= left
    assert len(left - similar) < len(met - similar) / 2


def test_python_gets_batches_of_limited_length(spark):
    import pyarrow as pa

    def lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": [batch.num_rows]})
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    with common.batches_of(spark, 10):
        found = [r["id"] for r in spark.range(0, 95, 1, 2).mapInArrow(lengths, "id long").collect()]
        with common.batches_of(spark, 20):
            assert spark.conf.get(setting) == "10"
    assert sum(found) == 95 and max(found) == 10
    assert spark.conf.get(setting) == before


def test_near_duplicates_take_little_memory_for_a_large_batch():
    import tracemalloc
    import pyarrow as pa
    r = random.Random(6)
    pool = words(4, 500).split()
    texts = pa.array([" ".join(r.choices(pool, k=20000)) for _ in range(60)])
    tracemalloc.start()
    try:
        near_dedup.similarities(texts[:30], texts[30:])
        assert tracemalloc.get_traced_memory()[1] < 75 << 20
    finally:
        tracemalloc.stop()


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 99")
    found = components.connected(links).groupBy("component").count().collect()
    assert sorted(r["count"] for r in found) == [100, 101]


def test_packing_keeps_copies_apart_and_loses_nothing():
    r = random.Random(3)
    rows = [(i, r.randint(1, 250), r.randint(0, 3), r.randint(0, 60)) for i in range(500)]
    placed = list(packing.pack_group(rows, 100))
    by_row, bins = {}, {}
    for row, start, length, number, offset in placed:
        by_row[row] = by_row.get(row, 0) + length
        bins.setdefault(number, []).append((offset, length, rows[row][2], rows[row][3]))
    assert by_row == {i: n for i, n, _, _ in rows}
    for own in bins.values():
        own.sort()
        assert all(a[0] + a[1] == b[0] for a, b in zip(own, own[1:])) and own[-1][0] + own[-1][1] <= 100
        assert len({c for *_, c in own}) == len(own)
        assert max(sum(s == t for *_, t, _ in own) for *_, s, _ in own) <= 2


def test_repeated_strings_match_brute_force(spark):
    passage = words(7, 50)
    texts = [words(1, 80) + passage + words(2, 30), words(3, 10) + passage[:260] + words(4, 60), "ab" * 300, words(5, 90),
             words(5, 90), None, "é" * 90, passage[3:150]]
    data = [(t or "").encode() for t in texts]
    count: dict[bytes, int] = {}
    for b in data:
        for j in range(len(b) - 199):
            count[b[j:j + 200]] = count.get(b[j:j + 200], 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeats.remove_repeats(docs).collect():
        b = data[row["doc_id"]]
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - 199):
            if count[b[j:j + 200]] > 1:
                gone[j:j + 200] = True
        assert bytes(row["unique"]["kept"]) == np.frombuffer(b, np.uint8)[~gone].tobytes()


def test_suffix_sorting_finds_equal_strings():
    data = np.random.default_rng(2).integers(0, 2, 3000).astype(np.uint8)
    data[1000:1100] = data[2000:2100] = data[:100]
    starts = np.arange(len(data) - 40)
    strings = [data[i:i + 40].tobytes() for i in starts]
    expected = np.array([strings.count(s) > 1 for s in strings])
    assert (suffix_sort.repeated(data, starts, np.zeros(len(starts), int), 40) == expected).all()


def test_shards_are_balanced_and_few_rows_move(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    old, new = ({r["doc_id"]: (r["place"]["shard"], r["place"]["slot"]) for r in
                 sharding.assign_shards(docs, "doc_id", n).collect()} for n in (10, 11))
    sizes = np.bincount([s for s, _ in old.values()])
    assert sizes.max() - sizes.min() <= 1 and len(set(old.values())) == 5000
    assert all(slot < sizes[s] for s, slot in old.values())
    assert sum(old[i][0] != new[i][0] for i in old) < 5000 * 0.35


def test_one_key_with_most_rows_is_spread():
    runs = sharding.plan_runs([900, 50, 50], [0, 1, 2], sharding.capacities(1000, 3))
    assert sum(n for _, n, _ in runs) == 1000
    assert sorted(sum(n for _, n, s in runs if s == shard) for shard in range(3)) == [333, 333, 334]
