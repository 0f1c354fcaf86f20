"""Write a corpus as compressed token ids, and read it back.

Documents are sorted by id, tokenized and written as blocks of about two
million ids; a document never spans two blocks.  A file is a Parquet table
with one row per block: its place in the corpus, the documents in it with
their lengths, and the ids as coded by ``range_coder``.  Every block can be
decoded alone.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from statspark.llm import range_coder
from statspark.llm.common import parts_of
from statspark.session import ship_package

BLOCK_IDS = 2_000_000
# Text that a task tokenizes at once.
TEXT_BYTES = 4 << 20
BLOCKS = "part int, block int, n_ids long, sizes array<int>, ids binary"
# Everything that some tokenizer may take for white space.
BLANK = r"[\t-\r\x1c- \x{85}\p{Z}]"
# A space inside a run of white space.
RUN = rf"{BLANK} ({BLANK}|\z)"
APART = re.compile(r"(?<=\S) (?=\S)")
# Latin letters, which every tokenizer takes for letters, and what may follow them in a word: no letter.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PARTS = rf"(?s)^(?P<letters>(?: ?[{LATIN}]+)?)(?P<rest>(?:[\x00-@\[-`{{-\x7f].*)?)\z"
LETTERS = rf"^ ?[{LATIN}]*\z"
WORDS_A_CALL = 200
CALLS_AT_ONCE = 100
# Parts of words, and their ids, that a task keeps.
KNOWN_BYTES = 16 << 20


def byte_names() -> np.ndarray:
    """The character that stands for each byte in a byte-level vocabulary; a line end stays one."""
    shown = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
    names = np.where(shown, np.arange(256), 255 + np.cumsum(~shown))
    names[ord("\n")] = ord("\n")
    return names.astype("<u2")


class Words:
    """Tokenizes words, or parts that a tokenizer never joins, and keeps their ids, up to ``KNOWN_BYTES``."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(definition)
        # letters need no cutting, which takes longer than the rest of the work
        self.uncut = Tokenizer(self.model.model)
        self.uncut.pre_tokenizer = WhitespaceSplit()
        self.names = byte_names()
        top = max(self.model.get_vocab().values(), default=-1)
        self.width = np.array([len(self.model.id_to_token(i) or "") for i in range(top + 1)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, letters: pa.LargeStringArray, others: pa.LargeStringArray) -> pa.LargeListArray:
        """Ids of all ``letters`` and then all ``others``; the bytes that the ids stand for tell where each word ends."""
        bounds = pa.array([*range(0, len(letters), WORDS_A_CALL), len(letters)], pa.int64())
        lines = pc.binary_join(pa.LargeListArray.from_arrays(bounds, letters), pa.scalar("\n", pa.large_string())).to_pylist()
        named = [self.names[np.frombuffer(line.encode(), np.uint8)].tobytes().decode("utf-16-le") for line in lines]
        # what the tokenizer returns takes far more memory than the ids
        groups = (model.encode_batch_fast(calls[at:at + CALLS_AT_ONCE], add_special_tokens=False)
                  for model, calls in ((self.uncut, named), (self.model, others.to_pylist()))
                  for at in range(0, len(calls), CALLS_AT_ONCE))
        ids = np.fromiter(chain.from_iterable(e.ids for coded in groups for e in coded), np.int32)
        n_bytes = np.concatenate([pc.binary_length(letters), pc.binary_length(others)])
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(n_bytes), side="right")
        return pa.LargeListArray.from_arrays(pa.array(np.append(0, ends), pa.int64()), pa.array(ids))

    def places(self, words: pa.LargeStringArray) -> np.ndarray:
        """Where the ids of each of these distinct words are kept; new words are tokenized."""
        if self.known.nbytes + self.ids.nbytes > KNOWN_BYTES:
            self._forget()
        found = pc.index_in(words, value_set=self.known)
        new = words.filter(found.is_null())
        plain = pc.match_substring_regex(new, LETTERS)
        letters, others = new.filter(plain), new.filter(pc.invert(plain))
        order = np.argsort(~np.asarray(plain), kind="stable")
        at = np.array(found.fill_null(-1), np.int64)
        at[np.flatnonzero(at < 0)[order]] = len(self.known) + np.arange(len(new))
        self.ids = pa.concat_arrays([self.ids, self.encode(letters, others)])
        self.known = pa.concat_arrays([self.known, letters, others])
        return at


words_of = lru_cache(maxsize=2)(Words)


def word_ids(words: pa.LargeStringArray, definition: str) -> pa.LargeListArray:
    """Ids of each word; a space before it is part of the word.

    A byte-level tokenizer never joins letters with what follows them, and
    many words differ in nothing else, so the two parts are tokenized apart.
    """
    parts = pc.extract_regex(words, PARTS)
    letters, rest = (pc.struct_field(parts, name) for name in ("letters", "rest"))
    coded = pa.concat_arrays([letters.fill_null(""), pc.coalesce(rest, words)]).dictionary_encode()
    known = words_of(definition)
    at = known.places(coded.dictionary)[np.asarray(coded.indices)]
    found = known.ids.take(pa.array(at.reshape(2, -1).T.ravel()))
    return pa.LargeListArray.from_arrays(pa.array(np.asarray(found.offsets)[::2]), found.values)


def token_ids(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and their number for each text.

    A byte-level tokenizer joins a space with nothing but the word after it,
    so texts are cut before spaces and every distinct word is tokenized once.
    Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if pc.any(pc.match_substring_regex(texts, RUN)).as_py():
        pieces = pa.array([APART.split(t) for t in texts.to_pylist()], pa.list_(pa.large_string()))
    else:
        pieces = pc.split_pattern(texts, " ")
    bounds = np.asarray(pieces.offsets)
    coded = pieces.values.dictionary_encode()
    which = np.array(coded.indices)
    # no space comes before the first word of a text
    which[bounds[:-1]] = len(coded.dictionary) + np.arange(len(texts))
    space, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
    spaced = pc.binary_join_element_wise(nothing, coded.dictionary, space)
    found = word_ids(pa.concat_arrays([spaced, pieces.values.take(pa.array(bounds[:-1]))]), definition).take(pa.array(which))
    return np.asarray(found.flatten()), np.diff(np.asarray(found.offsets)[bounds])


def write(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text",
          block_ids: int = BLOCK_IDS) -> None:
    """Write the texts of ``docs`` in ascending order of ``key``, each followed by ``end_id``.

    ``definition`` is the JSON text of a byte-level tokenizer with fewer than
    65,536 ids.  Null texts are empty and null keys come first; rows of one
    key keep no order.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    definition_of = docs.sparkSession.sparkContext.broadcast(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, sizes, keys, part, held = 0, [], [], [], 0, 0
        end = np.array([end_id], np.int32)

        def block() -> pa.RecordBatch:
            every = np.concatenate(ids)
            row = [[part], [number], [len(every)], [sizes], [range_coder.encode(every)], [pa.array(keys, key_type)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.binary(), pa.list_(key_type)]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                              ["part", "block", "n_ids", "sizes", "ids", "keys"])

        for batch in batches:
            key_type = batch.schema.field("key").type
            if batch.num_rows:
                part = batch["part"][0].as_py()
            n_bytes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
            for at, to in parts_of(n_bytes, TEXT_BYTES):
                if to == at:
                    continue
                found, lengths = token_ids(batch["text"][at:to], definition_of.value)
                for own, name in zip(np.split(found, np.cumsum(lengths)[:-1]), batch["key"][at:to].to_pylist()):
                    ids += [own, end]
                    sizes.append(len(own) + 1)
                    keys.append(name)
                    held += len(own) + 1
                    if held >= block_ids:
                        yield block()
                        number, ids, sizes, keys, held = number + 1, [], [], [], 0
        if sizes:
            yield block()

    # the row's number lets the rows of one key be sorted into several partitions
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    (rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
     .select("key", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(blocks, f"{BLOCKS}, keys array<{kind}>").write.parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, ids)`` of every document: its key, the ids of all documents before it, and its own."""
    return _read(spark, path, "ids array<int>", lambda own: own.astype(np.int32))


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` of every document; the ids themselves stay in the tasks."""
    return _read(spark, path, "n_tokens long, ids_crc32 long", len, range_coder.checksum)


def _read(spark: SparkSession, path: str, columns: str, *makers: Callable[[np.ndarray], object]) -> DataFrame:
    ship_package(spark)
    table = spark.read.parquet(path)
    kind = table.schema["keys"].dataType.elementType.simpleString()
    names = [c.split()[0] for c in columns.split(", ")]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = np.asarray(batch["sizes"][row].values)
                ends = np.cumsum(sizes)
                own = np.split(range_coder.decode(batch["ids"][row].as_py()), ends[:-1])
                same = [pa.array(np.full(len(sizes), batch[c][row].as_py(), np.int32)) for c in ("part", "block")]
                yield pa.RecordBatch.from_arrays(
                    [*same, batch["keys"][row].values, pa.array(ends - sizes), *[pa.array([m(d) for d in own]) for m in makers]],
                    ["part", "block", "key", "at", *names])

    # parts are few; blocks are counted within theirs
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    blocks = table.select("part", "block", F.coalesce(
        F.sum("n_ids").over(before.partitionBy("part").orderBy("block")), F.lit(0)).alias("block_start"))
    found = table.mapInArrow(documents, f"part int, block int, key {kind}, at long, {columns}")
    return (found.join(blocks.join(parts, "part"), ["part", "block"])
            .select("key", (F.col("part_start") + F.col("block_start") + F.col("at")).alias("start"), *names))
