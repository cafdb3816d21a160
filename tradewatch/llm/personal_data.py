"""Find personal data in texts: by patterns, and by a semi-Markov random field that reads whole texts.

Patterns take e-mail addresses, IP addresses, payment cards and phone numbers that stand apart. They fail
where such data stands side by side: a pattern runs on into the next number and the whole match is
dropped. A semi-Markov conditional random field (Sarawagi and Cohen, 2004) looks at every span of
bounded length as a whole, scores it for each kind by learned weights, and dynamic programming picks
the best cut of the text into spans and plain tokens. Only a span with an @ or several digits can be
data, so between passages that hold these there is one cut alone, and each passage is cut by itself.

The weights are learned from the corpus itself. Passages that the patterns explain fully are examples,
alone and joined end to end, so that the model sees known data side by side.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.llm.tables import beside_rows

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
#: A word that holds a digit or an @, or no letter at all.
_WORD = r"(?:(?=[^\s0-9@]*+[0-9@])\S++|(?:[^\w\s]|[\d_])++(?!\S))"
#: Neighbouring words of this sort on one line. No span that could be data reaches beyond them.
_PASSAGE = re.compile(rf"(?<!\S){_WORD}(?:[^\S\n]++{_WORD})*+")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")


@dataclass(frozen=True)
class CrfSettings:
    """Spans have at most ``longest`` tokens. ``per_kind`` distinct passages of up to ``characters`` are learned
    from for each combination of kinds that occurs together, and as many joined ones."""

    longest: int = 24
    fewest_digits: int = 7
    per_kind: int = 60
    characters: int = 200
    passes: int = 6
    rate: float = 0.5
    seed: int = 11


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _card(text: str) -> bool:
    """12 to 19 digits that pass the Luhn check."""
    digits = [int(d) for d in _digits(text)[::-1]] if len(text) < 40 else []
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in text.split("."))


def _phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the characters before it that a mailbox can have, and a domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every match that passes its check, in order; kinds may overlap."""
    if not _HINT.search(text):
        return []
    out = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, _IP, _ip), (2, _CARD, _card), (3, _PHONE, _phone)):
        out += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(out)


def _unexplained(passage: str, spans: list[tuple[int, int, int]], settings: CrfSettings) -> bool:
    """Whether enough is left between the spans to hold further data, so that the passage is no example to
    learn from. One word alone with a digit or an @ is taken for what the patterns say."""
    if sum(1 for word in passage.split() if _HINT.search(word)) < 2:
        return False
    left, at = "", 0
    for start, _, end in spans:
        left, at = left + passage[at:max(at, start)], max(at, end)
    left += passage[at:]
    return "@" in left or len(_digits(left)) >= settings.fewest_digits


class Passage:
    """A passage's tokens and its candidate segments: single tokens, and spans that could be data.
    Those hold an @, or several digits and no letter."""

    def __init__(self, text: str, features: dict[str, int], settings: CrfSettings, grow: bool = False):
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        self.n, self.edges = len(tokens), [0, *[end for _, end in tokens]]
        segments, found = [], []
        mail = "@" in text
        for i, (start, _) in enumerate(tokens):
            digits, ats, letters = 0, 0, False
            for j in range(i, min(i + settings.longest, self.n)):
                first, end = text[tokens[j][0]], tokens[j][1]
                digits += end - tokens[j][0] if first in "0123456789" else 0
                ats += first == "@"
                letters = letters or first.isalpha()
                if ats and first.isspace() or ats > 1 or not mail and first.isalpha():
                    if j > i:
                        break
                typed = (ats == 1 or digits >= settings.fewest_digits and not letters) and first.isalnum() and not text[start].isspace()
                if typed or j == i:
                    segments.append((i, j + 1, typed, j == i))
                    found.append([features.setdefault(f, len(features)) if grow else features.get(f, 0)
                                  for f in span_features(text, start, end)])
        self.start, self.end, typed, single = (np.array(column) for column in zip(*segments))
        self.features = np.array(found)
        self.barred = np.where(np.column_stack([single, *[typed] * len(KINDS)]), 0.0, -1e9)
        self.by_end = np.split(np.argsort(self.end, kind="stable"), np.cumsum(np.bincount(self.end, minlength=self.n + 1)))[1:]
        self.by_start = np.split(np.arange(len(segments)), np.cumsum(np.bincount(self.start, minlength=self.n)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[self.features].sum(axis=1) + self.barred


def _class(char: str) -> str:
    return "9" if char in "0123456789" else "a" if char.isalpha() else char


def span_features(text: str, start: int, end: int) -> list[str]:
    """What is seen of a whole span: its shape, size, checks, separators and neighbours."""
    span = text[start:end][:64]
    digits = len(_digits(span))
    form = [name for name, pattern, valid in (("ip", _IP, _ip), ("card", _CARD, _card), ("phone", _PHONE, _phone))
            if pattern.fullmatch(span) and valid(span)]
    if "@" in span and next(_emails(span), None) == (0, len(span)):
        form.append("email")
    return [f"form {form}", f"form {form} {min(digits, 20)}", f"digits {min(digits, 20)}",
            f"shape {''.join(map(_class, span))}", f"gaps {sorted({c for c in span if not c.isalnum()})[:4]}",
            f"first {_class(span[0])}", f"before {_class(text[start - 1]) if start else ''}",
            f"after {_class(text[end]) if end < len(text) else ''}"]


def _sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class SpanModel:
    """Weights of features and of neighbouring labels; label 0 is a plain token, the others are kinds."""

    features: dict[str, int]
    weights: np.ndarray
    follows: np.ndarray

    def learn(self, passage: Passage, gold: dict[tuple[int, int], int], steps: list[np.ndarray], rate: float) -> None:
        """One step up the gradient of the likelihood of the segments ``gold``."""
        score, n, labels = passage.scores(self.weights), passage.n, len(self.follows)
        ahead, entry = np.full((n + 1, labels), -1e9), np.zeros((n + 1, labels))
        ahead[0, 0] = 0
        for at in range(n + 1):
            if at:
                own = passage.by_end[at - 1]
                ahead[at] = _sum_exp(entry[passage.start[own]] + score[own], 0)
            entry[at] = _sum_exp(ahead[at][:, None] + self.follows, 0)
        back, leave = np.zeros((n + 1, labels)), np.zeros((n, labels))
        for at in range(n - 1, -1, -1):
            own = passage.by_start[at]
            leave[at] = _sum_exp(score[own] + back[passage.end[own]], 0)
            back[at] = _sum_exp(self.follows + leave[at], 1)
        total = _sum_exp(ahead[n], 0)
        wrong = -np.exp(entry[passage.start] + score + back[passage.end] - total)
        moves = -np.exp(ahead[:n, :, None] + self.follows + leave[:, None] - total).sum(axis=0)
        before = 0
        for i, (start, end) in enumerate(zip(passage.start.tolist(), passage.end.tolist())):
            if (start, end) in gold:
                label = gold[start, end]
                wrong[i, label] += 1
                moves[before, label] += 1
                before = label
        gradient = np.zeros_like(self.weights)
        np.add.at(gradient, passage.features, wrong[:, None])
        for value, change, step in ((self.weights, gradient, steps[0]), (self.follows, moves, steps[1])):
            step += change**2
            value += rate * change / np.sqrt(step + 1e-6)

    def spans(self, text: str, settings: CrfSettings) -> list[tuple[int, int, int]]:
        """``(start, kind, end)`` of the best cut of ``text``."""
        passage = Passage(text, self.features, settings)
        score, best, entry, chosen = passage.scores(self.weights), np.full(len(self.follows), -1e9), [], []
        best[0], came = 0, []
        for at in range(passage.n + 1):
            if at:
                own = passage.by_end[at - 1]
                reached = np.array([entry[s] for s in passage.start[own]]) + score[own]
                pick = reached.argmax(axis=0)
                best = reached[pick, np.arange(len(best))]
                chosen.append(own[pick])
            both = best[:, None] + self.follows
            entry.append(both.max(axis=0))
            came.append(both.argmax(axis=0))
        out, at, label = [], passage.n, int(best.argmax())
        while at:
            segment = chosen[at - 1][label]
            start = int(passage.start[segment])
            if label:
                out.append((passage.edges[start], label - 1, passage.edges[at]))
            at, label = start, int(came[start][label])
        return out[::-1]


def _gold(passage: Passage, spans: list[tuple[int, int, int]]) -> dict[tuple[int, int], int]:
    """Segments with labels: the spans, of which the longer of two that overlap, and single tokens."""
    at, out, taken = {edge: i for i, edge in enumerate(passage.edges)}, {}, np.zeros(passage.n, dtype=bool)
    for start, kind, end in sorted(spans, key=lambda s: s[0] - s[2]):
        first, last = at.get(start), at.get(end)
        if first is not None and last is not None and not taken[first:last].any():
            out[first, last] = kind + 1
            taken[first:last] = True
    return out | {(i, i + 1): 0 for i in np.flatnonzero(~taken).tolist()}


def fit_spans(docs: DataFrame, text_col: str = "text", settings: CrfSettings = CrfSettings()) -> SpanModel:
    """Learn from passages that the patterns explain. Without any, the model finds nothing."""

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column(0).to_pylist():
                for m in _PASSAGE.finditer(text) if text and _HINT.search(text) else ():
                    if len(m[0]) <= settings.characters and m[0] not in found:
                        spans = pattern_spans(m[0])
                        if not _unexplained(m[0], spans, settings):
                            found[m[0]] = " ".join(sorted({KINDS[kind] for _, kind, _ in spans}))
            yield pa.RecordBatch.from_arrays([pa.array(found.values(), pa.string()), pa.array(found, pa.string())], ["kinds", "passage"])

    order = Window.partitionBy("kinds").orderBy(F.xxhash64("passage"), "passage")
    rows = (docs.select(text_col).mapInArrow(known, "kinds string, passage string").distinct()
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= settings.per_kind)
            .select("passage").orderBy("passage").toPandas())  # up to per_kind passages for each combination
    draw, alone = random.Random(settings.seed), rows["passage"].tolist()
    features: dict[str, int] = {"": 0}
    examples = []
    for parts in [[p] for p in alone] + [draw.choices(alone, k=draw.choice([2, 2, 3])) for _ in alone]:
        spans, at = [], 0
        for part in parts:
            spans += [(at + start, kind, at + end) for start, kind, end in pattern_spans(part)]
            at += len(part) + 1
        passage = Passage(" ".join(parts), features, settings, grow=True)
        examples.append((passage, _gold(passage, spans)))
    labels = 1 + len(KINDS)
    model = SpanModel(features, np.zeros((len(features), labels)), np.zeros((labels, labels)))
    steps = [np.zeros_like(model.weights), np.zeros_like(model.follows)]
    for _ in range(settings.passes):
        draw.shuffle(examples)
        for passage, gold in examples:
            model.learn(passage, gold, steps, settings.rate)
    return model


def text_spans(text: str, model: SpanModel, settings: CrfSettings = CrfSettings()) -> list[tuple[int, int, int, bool]]:
    """``(start, kind, end, clear)`` of all personal data in order; ``clear`` marks the patterns' own."""
    clear = pattern_spans(text)
    out = [(*span, True) for span in clear]
    starts, reach = [start for start, _, _ in clear], [0, *accumulate((end for _, _, end in clear), max)]
    for m in _PASSAGE.finditer(text) if _HINT.search(text) else ():
        if "@" in m[0] or len(_digits(m[0])) >= settings.fewest_digits:
            for start, kind, end in model.spans(m[0], settings):
                start, end = m.start() + start, m.start() + end
                if reach[bisect_left(starts, end)] <= start:  # all that begin before its end are over
                    out.append((start, kind, end, False))
    return sorted(out)


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text",
                       settings: CrfSettings = CrfSettings()) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``spans``: kind, start, end (in code points, exclusive) and
    ``clear``, which tells whether a pattern found the span by itself.

    What the patterns find always stays; the model only adds spans that overlap none of it. Null and
    empty texts have no spans, repeated rows are searched alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as many weights as the bounded sample has features
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("clear", pa.bool_())])

    def find(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"kind": KINDS[k], "start": start, "end": end, "clear": clear}
                           for start, k, end, clear in text_spans(text or "", shared.value, settings)]
                          for text in texts.to_pylist()], pa.list_(kind))]

    return beside_rows(docs, text_col, find, "spans array<struct<kind:string,start:int,end:int,clear:boolean>>")
