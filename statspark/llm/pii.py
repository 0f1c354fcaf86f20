"""Find personal data with patterns and a skip-chain conditional random field.

The nodes of the field are the tokens of a document that hold a digit or an @,
and those of letters only that are assigned to a word like "password".
Neighbouring nodes are linked, and so are distant ones: each token to the
next with the same core, and to the next of the same shape.  Linked tokens
share potentials, so a password or a card number that is plain in one place
is recognised where it is repeated without its context.

Training needs no hand-made labels: the fixed patterns label their tokens, and
values assigned to words like "password" are labelled as secrets.  Weights
are fitted by pseudo-likelihood on a bounded sample of different texts; labels of
all documents come from loopy message passing.  Spans of the patterns and
assigned secrets are always kept; the field adds tokens that it is sure of.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.llm import patterns
from statspark.llm.common import write_table
from statspark.session import ship_package

LABELS = ("none", *patterns.KINDS, "secret")
SAMPLE_DOCUMENTS = 5000
# Nodes of one text that the field is fitted on; all nodes are labelled.
SAMPLE_NODES = 200
MIN_PROBABILITY = 0.95
FEATURES = 4096
# Kinds of links: side by side, same core, same shape.
LINKS = 3
# Log odds of "none" before any evidence: unknown shapes are not personal data.
NONE_BIAS = 4.0
# Links whose messages are computed together; bounds the memory that a long text takes.
LINKS_AT_ONCE = 1 << 16

HINT = re.compile("[0-9@]")
TOKEN = re.compile(r"\S+")
SECRET = re.compile(r"(?i)\b(?:password|passwd|pwd|(secret|token)|api[_-]?key)\s*[=:]\s*[\"']?([^\s\"']{8,})")
RUNS = re.compile(r"[0-9]+|[a-f0-9]{12,}|[^\W\d_]+")
EDGES = "\"'()[]{}<>,;:!?."


@dataclass(frozen=True)
class Node:
    """A token: its trimmed extent, its place among all tokens, features, core, shape, training label, and
    whether it is assigned to a word like "password"."""
    start: int
    end: int
    place: int
    features: tuple[int, ...]
    core: int
    shape: int
    label: int
    assigned: bool


def secrets(text: str) -> list[tuple[int, int]]:
    """Values assigned to words like "password".

    A plain word after "secret" or "token" is no secret: both occur in ordinary sentences.
    """
    return [m.span(2) for m in SECRET.finditer(text) if not m[1] or HINT.search(m[2])]


class Overlaps:
    """Spans ordered by start, asked one interval after the other from left to right; linear in both together."""

    def __init__(self, spans: Iterable[tuple]):
        self.spans = sorted(spans)
        self.at = 0

    def first(self, start: int, end: int) -> tuple | None:
        """The first span that overlaps the interval."""
        while self.at < len(self.spans) and self.spans[self.at][1] <= start:
            self.at += 1
        for i in range(self.at, len(self.spans)):
            if self.spans[i][0] >= end:
                return None
            if self.spans[i][1] > start:
                return self.spans[i]
        return None


def code(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def shape_of(core: str) -> str:
    """The core with runs of digits written as their length, long hexadecimal runs as ``x``, letters as ``a``."""
    if re.fullmatch("[a-fA-F0-9]{12,}", core) and not core.isdigit():
        return "x"
    return RUNS.sub(lambda m: f"<{len(m[0])}>" if m[0].isdigit() else "a", core)


def nodes_of(text: str, spans: Iterable[tuple[str, int, int]]) -> list[Node]:
    """The tokens that hold a digit, an @ or a secret, labelled by the pattern spans or secrets that they lie in."""
    known, own = Overlaps((a, b, LABELS.index(kind)) for kind, a, b in spans), secrets(text)
    assigned, values = Overlaps(own), {text[a:b].strip(EDGES) for a, b in own}
    nodes, before = [], ""
    for place, m in enumerate(TOKEN.finditer(text)):
        token = m[0]
        if HINT.search(token) or values and (token.strip(EDGES) in values or token.partition("=")[2].strip(EDGES) in values
                                             or assigned.first(*m.span())):
            core = token.strip(EDGES)
            start = m.start() + token.index(core) if core else m.start()
            # an assignment's value is the core
            name, sign, value = core.partition("=")
            if sign and value.strip(EDGES):
                value = value.lstrip(EDGES)
                start, core = start + len(core) - len(value), value
            end = start + len(core)
            shape = shape_of(core)
            context = before if before[-1:] in ("=", ":") else name + "=" if sign else ""
            sound = patterns.luhn(patterns.only_digits(core)) if core.isdigit() else bool(patterns.find(core))
            found, told = known.first(start, end), assigned.first(start, end) is not None
            label = found[2] if found else LABELS.index("secret") if told else 0
            features = tuple(code(f) % FEATURES for f in (f"shape {shape} {sound}", f"context {context}", f"first {token[0]}"))
            nodes.append(Node(start, end, place, features, code(core), code(shape), label, told))
        before = token
    # for training, a value has its label wherever it is repeated
    labels = {n.core: n.label for n in nodes if n.label}
    return [replace(n, label=labels.get(n.core, 0)) for n in nodes]


def links_of(nodes: list[Node]) -> list[tuple[int, int, int]]:
    """Links ``(earlier, later, kind)``; each node has one of a kind to a later node at most."""
    links, last = [], {}
    for i, node in enumerate(nodes):
        if i and nodes[i - 1].place + 1 == node.place:
            links.append((i - 1, i, 0))
        for kind, key in ((1, node.core), (2, node.shape)):
            j = last.get((kind, key))
            if j is not None and (kind == 1 or nodes[j].core != node.core):
                links.append((j, i, kind))
            last[kind, key] = i
    return links


@dataclass(frozen=True)
class Field:
    """Weights of the features and of the links between labels."""
    unary: np.ndarray
    pair: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        scores = self.unary[features].sum(axis=1)
        scores[:, 0] += NONE_BIAS
        return scores

    def marginals(self, features: np.ndarray, links: np.ndarray, steps: int = 10) -> np.ndarray:
        """Label probabilities of every node after ``steps`` rounds of loopy sum-product messages."""
        belief = evidence = self.evidence(features)
        if len(links):
            source = np.concatenate((links[:, 0], links[:, 1]))
            target = np.concatenate((links[:, 1], links[:, 0]))
            kinds = np.concatenate((links[:, 2], links[:, 2]))
            back = np.roll(np.arange(len(source)), len(links))
            sent = np.zeros((len(source), len(LABELS)))
            for _ in range(steps):
                new = np.empty_like(sent)
                for at in range(0, len(source), LINKS_AT_ONCE):
                    part = slice(at, at + LINKS_AT_ONCE)
                    inner = (belief[source[part]] - sent[back[part]])[:, :, None] + self.pair[kinds[part]]
                    top = inner.max(axis=1, keepdims=True)
                    new[part] = top[:, 0] + np.log(np.exp(inner - top).sum(axis=1))
                sent = (sent + new - new.max(axis=1, keepdims=True)) / 2
                belief = evidence.copy()
                np.add.at(belief, target, sent)
        return softmax(belief)


def softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit(features: np.ndarray, links: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.3,
        decay: float = 1e-3) -> Field:
    """Weights that maximise the probability of each label given its features and its neighbours' labels."""
    k, n = len(LABELS), max(len(labels), 1)
    unary, pair = np.zeros((FEATURES, k)), np.zeros((LINKS, k, k))
    squares = [np.full_like(unary, 1e-8), np.full_like(pair, 1e-8)]
    truth = np.eye(k)[labels]
    a, b, kind = links.T
    for _ in range(steps if len(labels) else 0):
        scores = Field(unary, pair).evidence(features)
        np.add.at(scores, b, pair[kind, labels[a]])
        np.add.at(scores, a, pair[kind, labels[b]])
        error = (truth - softmax(scores)) / n
        up, across = -decay * unary / n, -decay * pair / n
        for column in features.T:
            np.add.at(up, column, error)
        np.add.at(across, (kind, labels[a]), error[b])
        np.add.at(across, (kind, labels[b]), error[a])
        across = (across + across.transpose(0, 2, 1)) / 2
        for weights, slope, square in ((unary, up, squares[0]), (pair, across, squares[1])):
            square += slope ** 2
            weights += rate * slope / np.sqrt(square)
    return Field(unary, pair)


NODES = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("place", pa.int32()), ("features", pa.list_(pa.int32())),
                   ("core", pa.int64()), ("shape", pa.int64()), ("label", pa.int32()), ("assigned", pa.bool_())])
SPANS = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS_SQL = "array<struct<kind:string,start:int,end:int>>"
FOUND_SQL = (f"struct<base:{SPANS_SQL},nodes:array<struct<start:int,end:int,place:int,features:array<int>,"
             "core:bigint,shape:bigint,label:int,assigned:boolean>>>")


def scan(texts: pa.Array) -> pa.Array:
    """Pattern spans and nodes of each text; null is empty."""
    rows = []
    for text in texts.to_pylist():
        if text and (HINT.search(text) or secrets(text)):
            base = patterns.find(text)
            rows.append({"base": [dict(zip(("kind", "start", "end"), s)) for s in base],
                         "nodes": [vars(n) for n in nodes_of(text, base)]})
        else:
            rows.append({"base": [], "nodes": []})
    return pa.array(rows, pa.struct([("base", pa.list_(SPANS)), ("nodes", pa.list_(NODES))]))


def graph(documents: Iterable[list[Node]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, links and labels of all documents' nodes, numbered one after the other."""
    features, links, labels = [], [], []
    for nodes in documents:
        first = len(labels)
        links += [(first + i, first + j, kind) for i, j, kind in links_of(nodes)]
        features += [n.features for n in nodes]
        labels += [n.label for n in nodes]
    return (np.array(features, np.int64).reshape(-1, 3), np.array(links, np.int64).reshape(-1, 3),
            np.array(labels, np.int64))


def sure_spans(nodes: list[Node], chances: np.ndarray, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Assigned secrets and tokens whose likeliest label is personal data, beyond the spans of the patterns."""
    found, taken = [], Overlaps((a, b) for _, a, b in base)
    for node, p in zip(nodes, chances):
        label = LABELS.index("secret") if node.assigned else int(p.argmax())
        if label and (node.assigned or p[label] >= MIN_PROBABILITY) and not taken.first(node.start, node.end):
            found.append((LABELS[label], node.start, node.end))
    return found


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal",
                       sample_documents: int = SAMPLE_DOCUMENTS, name: str = "personal") -> DataFrame:
    """``docs`` with a struct ``out``: ``base`` (spans of the patterns) and ``spans`` (all), both ``(kind, start, end)``.

    Spans count code points, end exclusive, and are ordered by kind (e-mail,
    IP, card, phone, secret), then start.  Null and empty texts have none.
    The field is fitted on the first ``SAMPLE_NODES`` nodes of the ``sample_documents`` different texts
    with the smallest hashes among those with nodes, so copies change nothing.  The scanned frame is
    written once, so pass only the columns that are needed.  A column named
    ``out`` is replaced.
    """
    ship_package(docs.sparkSession)
    found = write_table(docs.withColumn(out, F.arrow_udf(scan, FOUND_SQL)(F.col(text)))
                        .withColumn("__order", F.xxhash64(F.col(text))), name)
    usable = found.where(F.size(f"{out}.nodes") > 0)
    last = usable.select("__order").distinct().orderBy("__order").limit(sample_documents).agg(F.max("__order")).first()[0]
    sample = (usable.where(F.col("__order") <= F.lit(last)).select("__order", F.slice(f"{out}.nodes", 1, SAMPLE_NODES).alias("nodes"))
              .dropDuplicates(["__order"]).orderBy("__order").toArrow())
    field = fit(*graph([[Node(**n) for n in nodes] for nodes in sample["nodes"].to_pylist()]))

    def label(rows: pa.Array) -> pa.Array:
        values = rows.to_pylist()
        documents = [[Node(**n) for n in r["nodes"]] for r in values]
        features, links, _ = graph(documents)
        chances, at, result = field.marginals(features, links), 0, []
        for row, nodes in zip(values, documents):
            base = [(s["kind"], s["start"], s["end"]) for s in row["base"]]
            own = base + sure_spans(nodes, chances[at:at + len(nodes)], base)
            at += len(nodes)
            own.sort(key=lambda s: (LABELS.index(s[0]), s[1]))
            result.append([dict(zip(("kind", "start", "end"), s)) for s in own])
        return pa.array(result, pa.list_(SPANS))

    every = F.when(F.size(f"{out}.nodes") > 0, F.arrow_udf(label, SPANS_SQL)(F.col(out))).otherwise(F.col(f"{out}.base"))
    return found.withColumn(out, F.struct(F.col(f"{out}.base").alias("base"), every.alias("spans"))).drop("__order")


def mask(docs: DataFrame, text: str = "text", personal: str = "personal") -> DataFrame:
    """``docs`` with every span of ``personal`` in the text replaced by its kind in angle brackets."""
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for value, own in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for s in sorted(own or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    parts += [value[at:s["start"]], f"<{s['kind'].upper()}>"]
                    at = s["end"]
            result.append(None if value is None else "".join(parts) + value[at:])
        return pa.array(result, pa.string())

    ship_package(docs.sparkSession)
    return docs.withColumn(text, F.arrow_udf(masked, "string")(F.col(text), F.col(f"{personal}.spans")))
