"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its measures exceeds a cutoff.  The
cutoffs come from labelled documents: all rules walk together from the most
lenient cutoffs of their fixed grids to stricter ones, and a step is certified
while the exact binomial test rejects "more than ``max_false_rejection`` of
the good documents are lost to any rule".  The walk stops at the first step
that fails, so its steps need no further correction; the error level is
divided by the number of strata (Bonferroni).  With probability ``1 - error``
all certified steps keep their promise at once.  Rules with more lenient
cutoffs, or none, lose no more, so each rule may use any certified step: the
one that gains most on the labelled documents.  A stratum with too few labels
certifies nothing and keeps its documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.session import ship_package

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "symbol_share double, dup_line_share double, repeat_share double, "
            "upper_share double, shout_share double")

# Each rule's measure with its cutoffs, from lenient to strict.
RULES = {
    "symbol_share": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "dup_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeat_share": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15),
    "upper_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "shout_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05),
}

# Stands for all rules together where documents are counted by rule.
ANY_RULE = ""


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs at least twice, first occurrence included."""
    first: dict[tuple[bytes, bytes, bytes], int] = {}
    marked = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first.setdefault(window, i)
        if j != i:
            marked[i:i + 3] = marked[j:j + 3] = b"\1\1\1"
    return sum(marked)


def measure_text(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text; null and empty texts have no words.

    Words are separated by ASCII white space, which is how ``bytes`` splits.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    seen: set[bytes] = set()
    lines = dup_lines = 0
    for line in data.split(b"\n"):
        if line.strip():
            lines += 1
            dup_lines += line in seen
            seen.add(line)
    symbols = sum(map(text.count, SYMBOLS))
    repeats = repeated_words(words)
    letters = np.frombuffer(data, np.uint8)
    upper = int(np.count_nonzero((letters >= 65) & (letters <= 90)))
    lower = int(np.count_nonzero((letters >= 97) & (letters <= 122)))
    return (n, len(text) - sum(map(text.count, WHITE_SPACE)), symbols, dup_lines, repeats,
            symbols / max(n, 1), dup_lines / max(lines, 1), repeats / max(n, 1),
            upper / max(upper + lower, 1), text.count("!") / max(n, 1))


def _measures(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return pd.DataFrame([measure_text(t) for t in texts], columns=names)


def measure(docs: DataFrame, text: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with a struct ``out`` of the measures; a column of that name is replaced."""
    ship_package(docs.sparkSession)
    return docs.withColumn(out, F.pandas_udf(_measures, MEASURES)(F.col(text)))


@dataclass(frozen=True)
class Cutoff:
    """A certified cutoff of one rule in one stratum, with the counts behind it."""
    stratum: str
    rule: str
    cutoff: float
    good: int
    good_rejected: int
    bad_rejected: int


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space."""
    if k >= n:
        return 1.0
    log_choose = math.lgamma(n + 1)
    terms = [log_choose - math.lgamma(i + 1) - math.lgamma(n - i + 1)
             + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(t - top) for t in terms))


def choose_cutoff(grid: tuple[float, ...], good: list[int], bad: list[int], max_loss: float,
                  error: float, good_weight: int = 5, joint: list[int] | None = None) -> tuple[float, int, int] | None:
    """The most useful certified cutoff as (cutoff, good rejected, bad rejected), or none.

    ``good[i]`` and ``bad[i]`` count the labelled documents above ``i`` cutoffs
    of the grid.  ``joint`` counts the good ones by the rule that goes furthest, if
    several rules are certified together.  Among certified cutoffs the one with the largest gain wins (bad
    documents rejected less ``good_weight`` times the good ones), the more lenient
    one on a tie; without a gain the rule stays unused.
    """
    tested = good if joint is None else joint
    n, best, most = sum(tested), None, 0
    for i, cutoff in enumerate(grid):
        # a document above the i-th lenient cutoff counted from the top is rejected
        lost, caught = sum(good[len(grid) - i:]), sum(bad[len(grid) - i:])
        if n == 0 or binomial_tail(sum(tested[len(grid) - i:]), n, max_loss) > error:
            break
        if caught - good_weight * lost > most:
            best, most = (cutoff, lost, caught), caught - good_weight * lost
    return best


def _failed_base(quality: str):
    words, repeats = F.col(f"{quality}.n_words"), F.col(f"{quality}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def calibrate(measured: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang",
              label: str = "quality", quality: str = "quality", rules: dict = RULES,
              max_false_rejection: float = 0.05, error: float = 0.05) -> list[Cutoff]:
    """Certified cutoffs for each stratum and rule from documents labelled 1 (good) or 0 (bad).

    All labelled documents that pass the base rules count.  A key labelled
    both ways, or with null, is left out; repeated documents count once per key.
    Only counts per stratum, rule and grid step reach the driver.
    """
    clean = (labels.groupBy(F.col(key).alias("__key"))
             .agg(F.min(label).alias("__low"), F.max(label).alias("__high"))
             .where("__key is not null and __low = __high"))
    # a shorter grid stays at its strictest cutoff
    longest = max(map(len, rules.values()), default=0)
    rules = {name: (*grid, *grid[-1:] * (longest - len(grid))) for name, grid in rules.items()}
    above = {name: sum(((F.col(f"{quality}.{name}") > c).cast("int") for c in grid), F.lit(0)) for name, grid in rules.items()}
    above[ANY_RULE] = F.array_max(F.array(F.lit(0), *above.values()))
    steps = F.array(*[F.struct(F.lit(name).alias("rule"), n.alias("above")) for name, n in above.items()])
    sample = (measured.where(~_failed_base(quality))
              .select(F.col(key).alias("__key"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
                      steps.alias("steps"))
              .join(clean, "__key").dropDuplicates(["__key"]))
    counts = (sample.select("stratum", "__low", F.explode("steps").alias("s"))
              .groupBy("stratum", "s.rule", "s.above", "__low").count().collect())
    table: dict[tuple[str, str], tuple[list[int], list[int]]] = {}
    for row in counts:
        good, bad = table.setdefault((row["stratum"], row["rule"]), ([0] * (longest + 1), [0] * (longest + 1)))
        (good if row["__low"] else bad)[row["above"]] += row["count"]
    joint = {name: good for (name, rule), (good, _) in table.items() if rule == ANY_RULE}
    found = []
    for (name, rule), (good, bad) in sorted(table.items()):
        if rule == ANY_RULE:
            continue
        best = choose_cutoff(rules[rule], good, bad, max_false_rejection, error / len(joint), joint=joint[name])
        if best:
            found.append(Cutoff(name, rule, best[0], sum(good), best[1], best[2]))
    return found


def decide(measured: DataFrame, cutoffs: list[Cutoff], stratum: str = "lang", quality: str = "quality") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; columns of these names are replaced.

    A document is kept if it passes the base rules and exceeds no certified
    cutoff of its stratum.
    """
    rejected = F.lit(False)
    for c in cutoffs:
        rejected = rejected | ((F.coalesce(F.col(stratum), F.lit("")) == c.stratum)
                               & (F.col(f"{quality}.{c.rule}") > c.cutoff))
    failed = _failed_base(quality)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & ~rejected})
