"""Score documents by the difference of two language models' losses.

A target model is trained on documents known to be good and a background model
on all documents.  Both are bigram models over one shared vocabulary, all
words of the corpus, so the difference of their losses per token tells how
much a text resembles the target rather than how rare its words are.
Negative scores lie closer to the target.

Every word and every pair of words is counted, however large the corpus.
Documents are written as chunks of word numbers.  Each chunk asks for the
counts of its distinct words and pairs; equal ones of all chunks meet in one
part of the key range, are added up there and answered.  A frequent pair is
asked for once a chunk, so no key is hot, and the number of parts grows with
the corpus.

Documents are dealt into two folds, and each is scored by models trained on
the other fold, so no document is scored by its own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statspark.llm.common import parts_of, tokenize, write_table
from statspark.session import ship_package

# Weight of a word's own frequency when it is scored after another word, in pairs seen.
PRIOR = 50.0
# Weight of a word's frequency in the whole corpus when its frequency in one model is estimated, in words seen.
WORD_PRIOR = 1000.0
FOLDS = 2
CHUNK_BYTES = 8 << 20
# Words of text whose counts are added up in one part.
PART_WORDS = 5_000_000
SCORE = "n_words long, target_loss double, background_loss double, difference double"
CHUNK = "chunk string, rows binary, sizes binary, planes binary, slots binary, hashes binary, n0 long, n1 long, good0 long, good1 long"
CHUNK_ARROW = pa.schema([("chunk", pa.string()), *((c, pa.binary()) for c in ("rows", "sizes", "planes", "slots", "hashes")),
                         *((c, pa.int64()) for c in ("n0", "n1", "good0", "good1"))])


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, lowest bytes first: the high bytes are mostly zero and compress well."""
    return zstandard.compress(np.ascontiguousarray(values).astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before * np.uint64(0x9E3779B97F4A7C15) ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ mixed >> np.uint64(29)


class Chunk:
    """Words and pairs of some documents: which there are, and where they occur.

    ``keys`` names the distinct words, the start mark and the distinct pairs, in
    this order; ``order`` sorts them.
    """

    def __init__(self, row: dict):
        self.sizes, self.planes, words = (unsqueeze(row[c]) for c in ("sizes", "planes", "slots"))
        hashes = np.append(np.frombuffer(row["hashes"], np.uint64), np.uint64(0))
        self.start = len(hashes) - 1
        before = np.append(self.start, words[:-1])[:len(words)]
        firsts = np.cumsum(self.sizes) - self.sizes
        before[firsts[self.sizes > 0]] = self.start
        pairs, self.pair = np.unique(before * len(hashes) + words, return_inverse=True)
        self.words, self.before, self.word = words, pairs // len(hashes), pairs % len(hashes)
        self.keys = np.concatenate((hashes, pair_keys(hashes[self.before], hashes[self.word])))
        self.order = np.argsort(self.keys, kind="stable")

    def counts(self) -> np.ndarray:
        """Occurrences of every key: in all documents of fold 0 and 1, and in the good ones of fold 0 and 1."""
        own, found = np.repeat(self.planes, self.sizes), []
        for plane in range(2 * FOLDS):
            mine = (own % FOLDS == plane % FOLDS) & (own >= plane // FOLDS * FOLDS)
            texts = (self.planes % FOLDS == plane % FOLDS) & (self.planes >= plane // FOLDS * FOLDS) & (self.sizes > 0)
            words = np.bincount(self.words[mine], minlength=self.start + 1)
            words[self.start] = texts.sum()
            found.append(np.concatenate((words, np.bincount(self.pair[mine], minlength=len(self.word)))))
        return np.array(found)

    def losses(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Each document's target and background loss, summed over its words, by the models of the other fold.

        The background counts are scaled down to as many words as the target
        has, so that both models are smoothed alike.
        """
        words, pairs = counts[:, :self.start + 1], counts[:, self.start + 1:]
        common = words[:FOLDS].sum(axis=0) / max(totals[:FOLDS].sum(), 1)
        owner, fold = np.repeat(np.arange(len(self.sizes)), self.sizes), np.repeat(self.planes % FOLDS, self.sizes)
        sums = np.zeros((2, len(self.sizes)))
        for other in range(FOLDS):
            mine = fold != other
            size = totals[FOLDS + other]
            for k, (plane, scale) in enumerate(((FOLDS + other, 1.0), (other, size / max(totals[other], 1)))):
                alone = (words[plane] * scale + WORD_PRIOR * common) / (size + WORD_PRIOR)
                chance = (pairs[plane] * scale + PRIOR * alone[self.word]) / (words[plane][self.before] * scale + PRIOR)
                sums[k] += np.bincount(owner[mine], -np.log(chance)[self.pair[mine]], len(self.sizes))
        return sums


def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as rows of ``CHUNK``; the columns but the text and its plane are kept as they are in ``rows``."""
    n = 0
    for batch in batches:
        for at, to in parts_of(np.asarray(pc.binary_length(batch["__text"]).fill_null(0)), CHUNK_BYTES):
            if at == to:
                continue
            own = batch.slice(at, to - at)
            words, sizes = tokenize(own["__text"])
            hashes, slots, counts = np.unique(words, return_inverse=True, return_counts=True)
            # frequent words get low numbers, which take less room
            frequent = np.argsort(-counts, kind="stable")
            hashes, slots = hashes[frequent], np.argsort(frequent)[slots]
            planes = np.asarray(own["__plane"]).astype(np.int64)
            rows, sink = own.drop_columns(["__text", "__plane"]), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_batch(rows)
            per_plane = np.bincount(planes, sizes, 2 * FOLDS).astype(np.int64)
            per_plane[:FOLDS] += per_plane[FOLDS:]
            yield pa.RecordBatch.from_pylist([{
                "chunk": f"{TaskContext.get().partitionId()}-{n}", "rows": zstandard.compress(sink.getvalue()), "sizes": squeeze(sizes),
                "planes": squeeze(planes), "slots": squeeze(slots), "hashes": hashes.tobytes(),
                **dict(zip(("n0", "n1", "good0", "good1"), per_plane.tolist()))}],
                CHUNK_ARROW)
            n += 1


def add_up(requests: pa.Table) -> pa.Table:
    """The counts that all chunks together have for the keys of each request of one part."""
    keys = [np.cumsum(unsqueeze(k).view(np.uint64), dtype=np.uint64) for k in requests["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    different, slots = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unsqueeze(c).reshape(2 * FOLDS, -1) for c in requests["counts"].to_pylist()], axis=1)
    totals = np.array([np.bincount(slots, plane, len(different)) for plane in counts]).astype(np.int64)
    return pa.table({"chunk": requests["chunk"], "part": requests["part"],
                     "counts": pa.array([squeeze(totals[:, s].ravel()) for s in np.split(slots, ends)], pa.binary())})


def score(docs: DataFrame, good: Column, text: str = "text", out: str = "lm") -> DataFrame:
    """``docs`` without the text, with a struct ``out``: ``n_words``, the two losses per word and their ``difference``.

    ``good`` marks the target documents (null: no).  Texts without words, null
    ones among them, have null losses; without any target document every
    difference is 0.  Copies of a text fall into one fold; repeated rows count
    and are scored each.  A column named ``out`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    plane = F.pmod(F.xxhash64(F.col(text)), F.lit(FOLDS)) + F.when(good, FOLDS).otherwise(0)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, out)]
    rows = docs.select(*kept, F.col(text).alias("__text"), plane.cast("int").alias("__plane"))
    chunks = write_table(rows.mapInArrow(to_chunks, CHUNK), "word-numbers")
    totals = np.array([n or 0 for n in chunks.agg(*[F.sum(c) for c in ("n0", "n1", "good0", "good1")]).first()])
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(totals[:FOLDS].sum()) // PART_WORDS + 1)
    bounds = np.array([i * 2 ** 64 // parts for i in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                keys, counts = chunk.keys[chunk.order], chunk.counts()[:, chunk.order]
                cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                asked = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pa.record_batch([pa.array([row["chunk"]] * len(asked)), pa.array([p for p, _, _ in asked], pa.int32()),
                                       # keys ascend, so their distances need fewer bytes
                                       pa.array([squeeze(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in asked], pa.binary()),
                                       pa.array([squeeze(counts[:, a:b].ravel()) for _, a, b in asked], pa.binary())],
                                      ["chunk", "part", "keys", "counts"])

    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(out, T._parse_datatype_string(SCORE))])

    def compare(own: pa.Table, answers: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        chunk = Chunk(row)
        found = sorted(zip(answers["part"].to_pylist(), answers["counts"].to_pylist()))
        counts = np.empty((2 * FOLDS, len(chunk.keys)), np.int64)
        counts[:, chunk.order] = np.concatenate([unsqueeze(c).reshape(2 * FOLDS, -1) for _, c in found], axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            target, background = chunk.losses(counts, totals) / chunk.sizes
        scores = pa.StructArray.from_arrays(
            [pa.array(chunk.sizes), *(pa.array(x, mask=chunk.sizes == 0) for x in (target, background, target - background))],
            [c.split()[0] for c in SCORE.split(", ")])
        return pa.ipc.open_stream(zstandard.decompress(row["rows"])).read_all().append_column(out, scores)

    answers = (chunks.select("chunk", "sizes", "planes", "slots", "hashes").mapInArrow(ask, "chunk string, part int, keys binary, counts binary")
               .groupBy("part").applyInArrow(add_up, "chunk string, part int, counts binary"))
    return (chunks.select("chunk", "rows", "sizes", "planes", "slots", "hashes").groupBy("chunk")
            .cogroup(answers.groupBy("chunk")).applyInArrow(compare, schema))
