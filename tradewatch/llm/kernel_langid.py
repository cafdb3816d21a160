"""Language identification with string kernels.

Two texts are similar if they share many of their character n-grams, for all lengths of a spectrum
and without regard to how often each occurs. Similarities to a set of landmark texts stand for all
of a text (the Nyström method), and one ridge regression per language is fitted on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.samples import labelled_sample
from tradewatch.llm.tables import beside_rows
from tradewatch.llm.textbytes import ALNUM_WORDS, LOWER, chunks, grams


@dataclass(frozen=True)
class KernelSettings:
    """``per_language`` documents of each language are learned from at most, and ``documents`` in all:
    with very many languages, fewer of each. ``landmarks`` of them serve for comparison, or four
    for each language if that is more."""

    per_language: int = 400
    landmarks: int = 256
    documents: int = 25_600
    grams: tuple[int, ...] = (2, 3, 4)
    buckets: int = 1 << 14
    ridge: float = 1e-2


LETTERS = np.where(ALNUM_WORDS, LOWER, 0x20).astype(np.uint8)
LETTERS[0x30:0x3A] = 0x20


def presence(texts: pa.Array, settings: KernelSettings) -> Iterator[np.ndarray]:
    """For each chunk of texts a matrix: 1 where a text has an n-gram of the bucket."""
    for first, last, data, offsets in chunks(texts):
        data = LETTERS[data]
        for low in range(first, last, 512):  # bounds the matrix when texts are short
            high = min(low + 512, last)
            bounds = offsets[low - first:high - first + 1]
            part = data[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
            out = np.zeros((high - low, settings.buckets), dtype=np.float32)
            row = np.repeat(np.arange(high - low) * settings.buckets, np.diff(bounds))
            for n in settings.grams:
                codes, counts = grams(part, bounds, n)
                out.reshape(-1)[row[counts] + (codes[counts] % np.uint32(settings.buckets))] = 1
            yield out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a column per language. It is the product of the landmarks' n-gram presence and
    the regression on similarities to them, so one matrix product scores a batch."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def fit_languages(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", settings: KernelSettings = KernelSettings()) -> LanguageModel:
    """Learn from the documents for which ``labels`` has a language that isn't null."""
    sample = labelled_sample(docs, labels, id_col, text_col, lang_col, settings.per_language, settings.documents)

    def pack(texts: pa.Array) -> list[pa.Array]:
        rows = [np.packbits(x.astype(bool), axis=1) for x in presence(texts, settings)]
        return [pa.array([r.tobytes() for x in rows for r in x], pa.binary())]

    rows = beside_rows(sample, "text", pack, "bits binary").select("row.label", "bits").toArrow()
    known = sorted(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
    languages = sorted({label for label, _ in known})
    if not known:
        return LanguageModel([], np.zeros((settings.buckets, 0), np.float32), np.zeros(0))
    bits = np.frombuffer(b"".join(b for _, b in known), dtype=np.uint8).reshape(len(known), -1)
    texts = _unit(np.unpackbits(bits, axis=1).astype(np.float32))
    place = np.random.default_rng(6).permutation(len(known))[:max(settings.landmarks, 4 * len(languages))]
    marks = texts[np.sort(place)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (texts @ marks.T) @ root
    wanted = np.array([[1.0 if label == x else -1.0 for x in languages] for label, _ in known])
    # Every language weighs the same, however many texts it has.
    weight = 1 / (wanted > 0).sum(axis=0)[np.argmax(wanted, axis=1)]
    weight = weight[:, None] / weight.sum()
    centre, mean = (features * weight).sum(axis=0), (wanted * weight).sum(axis=0)
    shifted = features - centre
    solved = np.linalg.solve(shifted.T @ (shifted * weight) + settings.ridge / len(known) * np.eye(shifted.shape[1]),
                             shifted.T @ ((wanted - mean) * weight))
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32), mean - centre @ solved)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             settings: KernelSettings = KernelSettings()) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no
    language was learned. On a tie the language that sorts first wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        if not model.languages:
            return [pa.array(["und"] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        found = np.concatenate([np.zeros((0, len(model.languages))),
                                *(_unit(x) @ model.weights + model.bias for x in presence(texts, settings))])
        best = found.argmax(axis=1)
        margin = np.clip((found[np.arange(len(best)), best] + 1) / 2, 0, 1)
        return [pa.array([model.languages[i] for i in best], pa.string()), pa.array(margin.astype(np.float64))]

    lettered = F.coalesce(F.col(f"row.{text_col}").rlike(r"\p{L}"), F.lit(False))
    return beside_rows(docs, text_col, score, "lang_pred string, score double").select(
        "row", F.when(lettered, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(lettered & (F.col("lang_pred") != "und"), F.col("score")).otherwise(0.0).alias("score"))
