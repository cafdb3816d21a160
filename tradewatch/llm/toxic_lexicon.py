"""Toxicity from a weighted lexicon, matched through disguises.

Texts are folded first: case, letters of other scripts that look Latin, rare accents, and digits and
signs used as letters all become plain letters. Accents of western European languages stay, since
they tell words apart. An Aho-Corasick automaton then finds all lexicon stems at once.
A stem counts where a word begins, unless an exception phrase covers it. The summed weights, relative
to the text's length, give the score.

The lexicon is learned from labelled documents: stems that toxic documents use, in many different
contexts, and others hardly ever do. So are exceptions: words and pairs of words that hold a stem, but
that clean documents use as often as toxic ones.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.samples import labelled_sample
from tradewatch.llm.tables import beside_rows, stored

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("авеёзікмнорстухѕјԁԛԝαβεικνορτυχ", "abee3ikmhopctyxsjdqwabeiknoptux"))
#: Digits and signs used as letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
#: Harmless phrases known before learning; each is matched where a word begins.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "pond scum")


class _Folding(dict):
    """Code point to folded text, worked out when a character is first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = HOMOGLYPHS.get(char, char)
        char = SUBSTITUTES.get(char, char)
        plain = char if "ß" <= char <= "ÿ" else "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
        self[code] = out = plain if plain.isalpha() else "" if not plain or code == 0xAD else " "
        return out


_folding = _Folding()
#: The same with ``1`` read as ``l``, for texts in which it stands beside a letter.
_folding_ell = _Folding({ord("1"): "l"})
_DISGUISED_ONE = re.compile(r"[^\W\d_]1|1[^\W\d_]")


def fold(text: str) -> str:
    """``text`` as plain words between single or more spaces, with a space in front."""
    return " " + text.translate(_folding)


def readings(text: str) -> list[str]:
    """The folded text with a space behind, and once more if a ``1`` in it may stand for ``l`` as well as
    for ``i``. Both have the same length. A word that uses it for both letters isn't recognised."""
    found = [fold(text) + " "]
    if "1" in text and _DISGUISED_ONE.search(text):
        found.append(" " + text.translate(_folding_ell) + " ")
    return found


@dataclass(frozen=True)
class LexiconSettings:
    """``per_label`` documents of each class at most are learned from. A stem has ``shortest`` to
    ``longest`` letters; each must occur in ``least`` contexts in toxic documents, and ``ratio`` times
    as often there as in others. An exception must occur in ``harmless`` clean documents. ``base`` words
    are added to every text's length, so that one match in a very short text proves little."""

    per_label: int = 3000
    shortest: int = 4
    longest: int = 12
    least: int = 8
    ratio: float = 10.0
    harmless: int = 5
    base: int = 25


@dataclass(frozen=True)
class ToxicLexicon:
    """Weights of stems, and the logistic curve from a text's measure to its score."""

    weights: dict[str, float]
    slope: float
    middle: float
    base: int
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(" " + stem, (len(stem) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(" " + phrase, (len(phrase) + 1, 0.0))
        found.make_automaton()
        return found


def measure(text: str | None, automaton: ahocorasick.Automaton, base: int) -> float:
    """The weights of all matches per 100 words, with ``base`` words added; 0 without a match.

    Where several entries match at one place the longest counts.
    """
    if not text or not len(automaton):
        return 0.0
    at: dict[int, tuple[int, float]] = {}
    for folded in readings(text):
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if length > at.get(start, (0, 0.0))[0]:
                at[start] = (length, weight)
    total = sum(weight for _, weight in at.values())
    return 100 * total / (len(folded.split()) + base) if total else 0.0


def _stem_counts(sample: DataFrame, settings: LexiconSettings) -> DataFrame:
    """``(stem, toxic, clean)``: how many words begin with the stem in documents of each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, times in Counter(fold(text or "").split()).items():
                    for n in range(settings.shortest, min(len(word), settings.longest) + 1):
                        found[label, word[:n]] += times
            yield _counted(found)

    return _by_class(sample.select(F.col("label").cast("int"), "text").mapInArrow(count, _COUNTS))


_COUNTS = "label int, stem string, n long"


def _counted(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in found], pa.int32()), pa.array([k[1] for k in found], pa.string()),
         pa.array(list(found.values()), pa.int64())], ["label", "stem", "n"])


def _by_class(counts: DataFrame) -> DataFrame:
    return counts.groupBy("stem").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"))


def _harmless_phrases(sample: DataFrame, stems: dict[str, float], size: dict[int, int], settings: LexiconSettings) -> list[str]:
    """Words that begin with one of ``stems``, alone or with the next word, which toxic documents hold no
    more often than clean ones. Each ends with a space, so that it covers whole words only."""
    shared = sample.sparkSession.sparkContext.broadcast(frozenset(stems))  # learned from the bounded sample

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found: Counter = Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, own = fold(text or "").split(), set()
                for word, after in zip(words, [*words[1:], ""]):
                    if any(word[:n] in known for n in range(settings.shortest, min(len(word), settings.longest) + 1)):
                        own |= {f"{word} ", f"{word} {after}".rstrip() + " "}
                found.update((label, phrase) for phrase in own)
            yield _counted(found)

    counts = _by_class(sample.select(F.col("label").cast("int"), "text").mapInArrow(find, _COUNTS))
    found = counts.where((F.col("clean") >= settings.harmless) & (F.col("toxic") / size[1] <= F.col("clean") / size[0]))
    return [row["stem"] for row in found.select("stem").orderBy("stem").collect()]


def _contexts(sample: DataFrame, stems: DataFrame, settings: LexiconSettings) -> DataFrame:
    """In how many different pairs of neighbouring words each of ``stems`` occurs in toxic documents.
    Copies of one text use their words in the same contexts, so they count once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                words = ["", *fold(text or "").split(), ""]
                found.update(x for x in zip(words[1:], words, words[2:]) if len(x[0]) >= settings.shortest)
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([f"{x[1]} {x[2]}" for x in found], pa.string())], ["word", "context"])

    lengths = F.sequence(F.lit(settings.shortest), F.least(F.length("word"), F.lit(settings.longest)))
    return (sample.where("label = 1").select("text").mapInArrow(find, "word string, context string").distinct()
            .select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "context")
            .join(stems.select("stem"), "stem", "left_semi")
            .groupBy("stem").agg(F.countDistinct("context").alias("contexts")))


def fit_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", settings: LexiconSettings = LexiconSettings()) -> ToxicLexicon:
    """Learn stems, weights and score curve from documents that ``labels`` marks 1 (toxic) or 0.

    Without labels of both kinds the lexicon is empty and every text scores 0.
    """
    sample = labelled_sample(docs, labels.where(f"{label_col} in (0, 1)"), id_col, text_col, label_col,
                             settings.per_label)
    size = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(size) < 2:
        return ToxicLexicon({}, 1.0, math.inf, settings.base)
    counts = stored(
        _stem_counts(sample, settings)
        .withColumn("ratio", (F.col("toxic") / size[1]) / ((F.col("clean") + 0.5) / size[0]))
        .where((F.col("toxic") >= settings.least) & (F.col("ratio") >= settings.ratio)), "stems")
    found = (counts.join(_contexts(sample, counts, settings), "stem").where(F.col("contexts") >= settings.least)
             .select("stem", "ratio").orderBy(F.desc(F.col("contexts") * F.log("ratio")), "stem"))
    kept: dict[str, float] = {}
    alike: defaultdict[str, list[str]] = defaultdict(list)
    for row in found.collect():  # of stems that begin alike, the one that explains most is kept
        stem, ratio = row
        same = alike[stem[:settings.shortest]]
        if not any(a.startswith(stem) or stem.startswith(a) for a in same):
            same.append(stem)
            kept[stem] = math.log(ratio)
    exceptions = (*EXCEPTIONS, *_harmless_phrases(sample, kept, size, settings))
    return _with_curve(ToxicLexicon(kept, 1.0, 0.0, settings.base, exceptions), sample)


def _with_curve(lexicon: ToxicLexicon, sample: DataFrame) -> ToxicLexicon:
    """Fit the logistic curve on the sample's measures, each class weighing the same."""
    rows = beside_rows(sample, "text", _measures(sample, lexicon), "measure double").select("row.label", "measure").toArrow()
    toxic, x = rows.column(0).to_numpy() == 1, np.log1p(rows.column(1).to_numpy())
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton steps with a small penalty, which keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -50, 50)))
        w = weight * np.maximum(p * (1 - p), 1e-9)
        slope_up, shift_up = (weight * (toxic - p) * x).sum() - 1e-4 * slope, (weight * (toxic - p)).sum() - 1e-5 * shift
        a, b, c = (w * x * x).sum() + 1e-4, (w * x).sum(), w.sum() + 1e-5
        step = np.array([c * slope_up - b * shift_up, a * shift_up - b * slope_up]) / (a * c - b * b)
        slope, shift = slope + float(np.clip(step[0], -5, 5)), shift + float(np.clip(step[1], -5, 5))
    return replace(lexicon, slope=slope, middle=-shift / slope if slope > 0 else math.inf)


def _measures(df: DataFrame, lexicon: ToxicLexicon):
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def run(texts: pa.Array) -> list[pa.Array]:
        automaton = shared.value.automaton()
        return [pa.array([measure(t.as_py(), automaton, shared.value.base) for t in texts], pa.float64())]

    return run


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row``, with its text's toxicity ``score`` from 0 to 1.

    Null and empty texts have no matches and score like any other text without one.
    """
    curve = 1 / (1 + F.exp(-F.lit(lexicon.slope) * (F.log1p("measure") - F.lit(lexicon.middle))))
    if not lexicon.weights or math.isinf(lexicon.middle):
        curve = F.lit(0.0)
    return beside_rows(docs, text_col, _measures(docs, lexicon), "measure double").select("row", curve.alias("score"))
