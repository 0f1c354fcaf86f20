"""Byte-pair encoding of a corpus in which every distinct word is encoded once, and decoding.

Texts are cut into words as byte-level tokenizers cut them.  Each chunk of
documents keeps its distinct words and, for every position, the word's slot.
The distinct words of all chunks are shuffled by hash, so that equal words
meet in one task and are encoded there once.  Their ids go back to the chunks,
which put them in the places of the words.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value per document.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.llm.common import parts_of
from statspark.session import ship_package

# How the tokenizer cuts a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, SPACE, OTHER = range(4)
# Endings that are cut off at an apostrophe, by length.
ENDINGS = {1: ("s", "t", "m", "d"), 2: ("re", "ve", "ll")}
CHUNK_BYTES = 8 << 20
# Text that is cut at once; each byte takes some 20 bytes of memory meanwhile.
CUT_BYTES = 1 << 20
KNOWN_WORDS = 2_000_000
CHANGED = "the documents changed between two reads; store them as a table first"


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Tokens and their ids from the lines of a rank file: a token in base 64, a space, its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines()) if token}


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer with these ranks; a worker keeps it for its next task."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


@lru_cache(maxsize=1)
def token_table(ranks: bytes) -> pa.LargeBinaryArray:
    """The bytes of every id, null for an id without a token."""
    names = read_ranks(ranks)
    by_id: list[bytes | None] = [None] * (max(names.values(), default=-1) + 1)
    for token, rank in names.items():
        by_id[rank] = token
    return pa.array(by_id, pa.large_binary())


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            points = np.frombuffer(run.group().encode("utf-32-le"), np.uint32)
            kinds[points] = kind
    return kinds


def cut_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All matches of ``PATTERN`` in all texts, one after the other, and their number in each text.

    Works on whole arrays of code points: a word starts where the kind of
    character changes, a single space belongs to the word after it, and of
    other white space only the last character stands apart.
    """
    whole = pa.array(["".join(texts.to_pylist())], pa.large_string())
    points = np.frombuffer(whole[0].as_py().encode("utf-32-le"), np.uint32)
    sizes = np.asarray(pc.utf8_length(texts)).astype(np.int64)
    bounds = np.append(0, np.cumsum(sizes))
    if not len(points):
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    kind = character_kinds()[points]
    first = np.zeros(len(points) + 4, bool)
    first[bounds] = True
    starts = first.copy()
    starts[1:len(points)] |= kind[1:] != kind[:-1]
    words = np.flatnonzero(starts[:len(points)] & ~first[:len(points)] & (kind != SPACE))
    after_space = words[kind[words - 1] == SPACE]
    starts[after_space - 1] = True
    starts[after_space[points[after_space - 1] == ord(" ")]] = False
    marks = np.flatnonzero((points == ord("'")) & starts[:len(points)])
    padded = np.append(points, np.zeros(3, np.uint32))
    for length, endings in ENDINGS.items():
        inside = marks[~first[marks[:, None] + np.arange(1, length + 1)].any(axis=1)]
        found = np.zeros(len(inside), bool)
        for ending in endings:
            found |= np.all([padded[inside + 1 + i] == ord(c) for i, c in enumerate(ending)], axis=0)
        cut = inside[found]
        starts[cut + 1] = False
        starts[cut + 1 + length] = True
    at = np.flatnonzero(starts[:len(points)])
    counts = np.diff(np.searchsorted(at, bounds))
    widths = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
    offsets = np.append(0, np.cumsum(np.add.reduceat(widths, at, dtype=np.int64)))
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), whole.buffers()[2]), counts


def pack(values: pa.Array) -> bytes:
    """An Arrow array as compressed bytes."""
    batch = pa.record_batch([values], ["v"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_next_batch()["v"]


def pack_slots(slots: np.ndarray) -> bytes:
    """Slots byte by byte, lowest bytes first: most high bytes are then equal and compress well."""
    return zstandard.compress(slots.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_slots(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Name, keys, words of each document, slot of each word, and the distinct words with their counts, chunk by chunk.

    The name is a digest of the chunk's keys and words, so a chunk read twice has one name.
    """
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        for at, to in parts_of(sizes, CHUNK_BYTES):
            if to == at:
                continue
            texts = batch["text"][at:to].fill_null("")
            cut = [cut_words(texts[a:b]) for a, b in parts_of(sizes[at:to], CUT_BYTES)]
            lengths = np.concatenate([c[1] for c in cut])
            coded = pa.concat_arrays([c[0] for c in cut]).dictionary_encode()
            keys = batch["key"][at:to]
            name = hashlib.md5(pack(keys) + pack(coded.dictionary)).hexdigest()
            yield name, keys, lengths, np.asarray(coded.indices), coded.dictionary
            del cut, coded, texts
            # idle workers keep what they hold, and later stages need the room
            pa.default_memory_pool().release_unused()


def parts_of_words(words: pa.Array, parts: int) -> np.ndarray:
    return (pd.util.hash_array(np.asarray(words.to_pylist(), object)) % parts).astype(np.int64)


def texts_of(ids: pa.BinaryArray, ranks: bytes) -> pa.BinaryArray:
    """The bytes that each value's token ids stand for, looked up in the table of token bytes."""
    found, table = [], token_table(ranks)
    for at, to in parts_of(np.asarray(pc.binary_length(ids).fill_null(0)), CUT_BYTES):
        own = ids[at:to]
        tokens = table.take(pa.array(np.frombuffer(b"".join(v for v in own.to_pylist() if v), "<u4")))
        if tokens.null_count:
            raise ValueError("an id has no token")
        # the tokens lie one after the other, so a text is the bytes from its first token to its last
        _, offsets, data = tokens.buffers()
        ends = np.append(0, np.cumsum(np.asarray(pc.binary_length(own).fill_null(0)) // 4))
        bounds = np.frombuffer(offsets, np.int64)[ends] if len(tokens) else np.zeros(len(ends), np.int64)
        found.append(pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(own), [own.is_valid().buffers()[1], pa.py_buffer(bounds), data]).cast(pa.binary()))
    return pa.concat_arrays([pa.array([], pa.binary()), *found])


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
           decoded: str | None = None) -> DataFrame:
    """``(key, ids)`` for every row of ``docs``: the token ids of its whole text, as a tokenizer with ``ranks`` gives them.

    ``ranks`` is the content of a rank file.  A null or empty text has no ids;
    repeated rows and null keys keep a row each; other columns of ``docs`` are
    left out.  ``docs`` is read twice and must give the same rows in the same
    order both times, as a stored table does.  ``decoded`` names a further
    column for the bytes that ``decode`` would give, found in the same tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    ranks_of = spark.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, _, words in chunks(batches):
            part = parts_of_words(words, parts)
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            packed = [pack(words.take(pa.array(own))) for own in np.split(order, starts[1:])] if len(found) else []
            yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32()),
                                   pa.array(packed, pa.binary())], ["chunk", "part", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(ranks_of.value)
        known: dict[str, list[int]] = {}
        for batch in batches:
            for name, part, packed in zip(*(batch[c].to_pylist() for c in ("chunk", "part", "words"))):
                words = unpack(packed).to_pylist()
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = model.encode_ordinary(word)
                ids = pa.array([known[word] for word in words], pa.large_list(pa.uint32()))
                yield pa.record_batch([pa.array([name]), pa.array([part], pa.int32()), pa.array([pack(ids)])],
                                      ["chunk", "part", "ids"])

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, keys, lengths, slots, words in chunks(batches):
            # frequent words get low slots; places says where each slot's word comes in the order of parts
            counts = np.bincount(slots, minlength=len(words))
            frequent = np.argsort(-counts, kind="stable")
            rank = np.empty(len(words), np.int64)
            rank[frequent] = np.arange(len(words))
            place = np.empty(len(words), np.int64)
            place[np.argsort(parts_of_words(words, parts), kind="stable")] = np.arange(len(words))
            yield pa.record_batch([pa.array([name]), pa.array([pack(keys)]), pa.array([pack(pa.array(lengths))]),
                                   pa.array([pack_slots(rank[slots])]), pa.array([pack_slots(place[frequent])])],
                                  ["chunk", "keys", "lengths", "slots", "places"])

    def reassemble(chunk: pa.Table, coded: pa.Table) -> pa.Table:
        by_part = dict(zip(coded["part"].to_pylist(), coded["ids"].to_pylist()))
        ids = pa.concat_arrays([pa.array([], pa.large_list(pa.uint32())), *[unpack(by_part[p]) for p in sorted(by_part)]])
        if not chunk.num_rows:
            raise RuntimeError(CHANGED)
        found = []
        for row in chunk.to_pylist():
            places = unpack_slots(row["places"])
            if len(places) != len(ids):
                raise RuntimeError(CHANGED)
            own = ids.take(pa.array(places[unpack_slots(row["slots"])]))
            ends = np.append(0, np.cumsum(unpack(row["lengths"])))
            offsets, data = np.asarray(own.offsets)[ends] * 4, np.asarray(own.values).astype("<u4", copy=False)
            del own
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            table = {"key": unpack(row["keys"]), "ids": values.cast(pa.binary())}
            found.append(pa.table(table | ({"decoded": texts_of(table["ids"], ranks_of.value)} if decoded else {})))
        return pa.concat_tables(found)

    coded = (rows.mapInArrow(distinct_words, "chunk string, part int, words binary").repartition(parts, "part")
             .mapInArrow(encode_words, "chunk string, part int, ids binary"))
    placed = rows.mapInArrow(positions, "chunk string, keys binary, lengths binary, slots binary, places binary")
    schema = f"key {kind}, ids binary" + (", decoded binary" if decoded else "")
    names = {"key": key} | ({"decoded": decoded} if decoded else {})
    return placed.groupBy("chunk").cogroup(coded.groupBy("chunk")).applyInArrow(reassemble, schema).withColumnsRenamed(names)


def decode(coded: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that the token ids in ``ids`` stand for (null for null).

    Every id is looked up in the table of token bytes, whose size is that of
    the vocabulary; an id without a token is an error.
    """
    ship_package(coded.sparkSession)
    ranks_of = coded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def text_of(values: pa.Array) -> pa.Array:
        return texts_of(values, ranks_of.value)

    return coded.withColumn(out, text_of(F.col(ids)))
