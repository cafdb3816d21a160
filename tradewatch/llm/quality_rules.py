"""Quality rules whose cutoffs keep false rejections under a proven limit.

Each document gets a few exact counts. Ratios of them are the rules' measures, and a rule rejects a
document whose measure lies above its cutoff. Cutoffs are multiples of a fixed step per measure,
chosen with labelled documents: a cutoff is safe in a stratum if an exact binomial test shows that
it rejects at most the allowed share of good documents there. The strata and rules share the error
probability (Bonferroni). The cutoffs of one rule are tested from the loosest to the strictest up to
the first that fails; in such a fixed order each test may use the rule's whole error probability. So
all chosen cutoffs hold together. Of the safe ones, the cutoff that rejects the most bad documents net
of good ones is taken.

Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Per measure: the count it takes, the count it is divided by, and the step between its cutoffs.
MEASURES = {
    "symbols": ("n_symbols", "n_words", 0.025),
    "dup_lines": ("n_dup_lines", "n_lines", 0.025),
    "repeats": ("n_repeat_words", "n_words", 0.025),
    "word_length": ("word_chars", "n_words", 1.0),
    "capitals": ("n_capitals", "word_chars", 0.025),
}


@dataclass(frozen=True)
class RiskSettings:
    """In each stratum, at most ``risk`` of the good documents are rejected, with confidence
    ``1 - error`` for all strata together. Strata are bands of word counts, given by their lower
    ends; ``cutoffs`` are tried per measure."""

    risk: float = 0.02
    error: float = 0.05
    cutoffs: int = 40
    bands: tuple[int, ...] = (0, 200, 1000)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even if lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a three-word window that occurs twice or more.

    Hashes of the windows are sorted together with their places, so equal windows are neighbours.
    Each repeated window covers three words, or as many as there are to the next repeated one.
    """
    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def repeats(s: Column) -> Column:
        same = F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"]))
        return _let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(placed), repeats))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    return _let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(_let(windows(w), count)))


def text_counts(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts of each whole text; a null text counts as empty.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` are lines with a word that
    equal an earlier line.
    """
    def length_without(characters: str) -> Column:
        return F.length(F.translate("_text", characters, ""))

    words = F.array_remove(F.split("_text", r"[ \t\n\x0B\f\r]+"), "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counted = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).select(
        *keep, F.length("_text").alias("_chars"), length_without(SPACES).alias("word_chars"),
        length_without(SYMBOLS).alias("_plain"), length_without(string.ascii_uppercase).alias("_small"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("_lines"),
        _let(words, lambda x: F.struct(F.size(x).alias("n"), repeated_words(x).alias("repeated"))).alias("_words"))
    columns = {
        "n_words": F.col("_words.n"), "word_chars": F.col("word_chars"), "n_symbols": F.col("_chars") - F.col("_plain"),
        "n_lines": F.col("_lines.n"), "n_dup_lines": F.col("_lines.n") - F.col("_lines.distinct"),
        "n_repeat_words": F.col("_words.repeated"), "n_capitals": F.col("_chars") - F.col("_small")}
    return counted.select(*keep, *[c.cast("long").alias(name) for name, c in columns.items()])


def _step(measure: str, settings: RiskSettings) -> Column:
    """The number of cutoffs that lie below a document's measure."""
    value, per, step = MEASURES[measure]
    share = F.col(value) / F.greatest(F.col(per), F.lit(1))
    return F.least(F.greatest(F.ceil(share / step), F.lit(0)), F.lit(settings.cutoffs + 1)).cast("int")


def _band(settings: RiskSettings) -> Column:
    return sum(((F.col("n_words") >= low).cast("int") for low in settings.bands[1:]), F.lit(0))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The logarithm of the chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    odds = math.log(p) - math.log1p(-p)
    first = n * math.log1p(-p)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high = F.greatest(state["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(F.least(state["sum"], term) - high))).alias("sum"))

    start = F.struct(first.alias("term"), first.alias("sum"))
    return F.when(k == 0, first).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, add)["sum"])


def choose_cutoffs(counts: DataFrame, labels: DataFrame, id_col: str, label_col: str,
                   settings: RiskSettings = RiskSettings()) -> DataFrame:
    """``(band, measure, cutoff, n_good, good_rejected, bad_rejected)``, one row per rule in force.

    ``label_col`` is 1 for good documents and 0 for bad ones; rows without a label are ignored. A
    document is rejected if its measure exceeds ``cutoff`` steps. A band with too few labelled
    documents to prove any cutoff safe gets no rule, and so do empty tables.
    """
    rules = len(MEASURES) * len(settings.bands)
    steps = F.array(*[F.struct(F.lit(m).alias("measure"), _step(m, settings).alias("step")) for m in MEASURES])
    known = labels.where(f"{label_col} in (0, 1)").select(id_col, F.col(label_col).alias("_good")).distinct()
    cells = (counts.join(known, id_col).select(_band(settings).alias("band"), "_good", F.inline(steps))
             .groupBy("band", "measure", "step").agg(F.sum("_good").alias("good"), F.count("*").alias("n")))
    rule = Window.partitionBy("band", "measure")
    above = rule.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    # Rejected at cutoff c are the documents at steps above c; a cutoff between two filled steps
    # equals the one just below the upper of them.
    tried = cells.select(
        "band", "measure", (F.col("step") - 1).alias("cutoff"), F.sum("good").over(rule).alias("n_good"),
        F.sum("good").over(above).alias("good_rejected"),
        (F.sum("n").over(above) - F.sum("good").over(above)).alias("bad_rejected")).where("cutoff > 0")
    allowed = settings.risk / len(MEASURES)
    tail = F.when(F.col("good_rejected") <= F.col("n_good") * allowed,
                  binomial_tail(F.col("n_good"), F.col("good_rejected"), allowed))
    # A stricter cutoff rejects no fewer good documents, so all that pass come before the first failure.
    gain = F.col("bad_rejected") - F.col("good_rejected")
    best = Window.partitionBy("band", "measure").orderBy(F.desc(gain), F.desc("cutoff"))
    return (tried.where((tail <= F.log(F.lit(settings.error / rules))) & (gain > 0))
            .withColumn("_nth", F.row_number().over(best)).where("_nth = 1").drop("_nth"))


def rejected(cutoffs: DataFrame, settings: RiskSettings = RiskSettings()) -> Column:
    """Whether a document with the columns of ``text_counts`` breaks any of the chosen rules."""
    verdict = F.lit(False)
    for row in cutoffs.collect():  # at most one row per band and measure
        verdict = verdict | ((_band(settings) == row["band"]) & (_step(row["measure"], settings) > row["cutoff"]))
    return verdict
