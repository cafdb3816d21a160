"""Document quality from supervised subword embeddings.

Words and character n-grams are hashed into a table of learned vectors. A document is the average of
its vectors, and a softmax layer turns that into class probabilities (Joulin and others, "Bag of
Tricks for Efficient Text Classification", 2017). Vectors and layer are trained together by
stochastic gradient descent.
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
from tradewatch.llm.textbytes import (SPACED_WORDS, chunks, grams, per_text_sums, word_hashes, words)


@dataclass(frozen=True)
class EmbeddingSettings:
    """``per_label`` documents of each class at most are learned from, and these are read whole.
    ``buckets`` vectors of ``size`` numbers are shared by all words and n-grams."""

    per_label: int = 2000
    buckets: int = 1 << 16
    size: int = 12
    grams: tuple[int, ...] = (3, 4)
    epochs: int = 8
    rate: float = 0.5
    seed: int = 2


SPACED = np.where(SPACED_WORDS, np.arange(256), 0x20).astype(np.uint8)


def _features(data: np.ndarray, offsets: np.ndarray, settings: EmbeddingSettings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers and the bounds of each text among them, for words and for each n-gram size."""
    mask = settings.buckets - 1
    starts, ends, per_text = words(data, offsets, SPACED_WORDS)
    yield (word_hashes(data, starts, ends) & np.uint64(mask)).astype(np.int64), per_text
    spaced = SPACED[data]
    for n in settings.grams:
        codes, counts = grams(spaced, offsets, n)
        yield codes[counts] & np.uint32(mask), np.concatenate([[0], np.cumsum(counts)])[offsets]


def bags(sample: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """``(label, bucket, n)``: how often each bucket occurs in each whole text of the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, times = [], []
            for first, last, data, offsets in chunks(batch.column(1)):
                found = list(_features(data, offsets, settings))
                for i in range(last - first):
                    own = np.concatenate([ids[at[i]:at[i + 1]] for ids, at in found]).astype(np.int64)
                    bucket, n = np.unique(own, return_counts=True)
                    buckets.append(bucket.astype(np.int32))
                    times.append(n.astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.float32()))],
                ["label", "bucket", "n"])

    return sample.select(F.col("label").cast("int"), "text").mapInArrow(
        count, "label int, bucket array<int>, n array<float>")


@dataclass(frozen=True)
class QualityModel:
    """``weight`` is each bucket's share in the log-odds of class 1; ``bias`` is that of an end mark
    which every text has once. The softmax layer is linear, so the two say all the vectors do."""

    weight: np.ndarray
    bias: float


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], settings: EmbeddingSettings,
          totals: dict[int, int] | None = None) -> QualityModel:
    """Learn vectors and softmax layer from ``(label, buckets, counts)``.

    ``totals`` says how many documents of each class there are. Each example then weighs as its class's
    share of them, divided by the class's share of the examples.
    """
    sizes = np.bincount([e[0] for e in examples], minlength=2)
    real = np.array([totals[label] if totals and n else n for label, n in enumerate(sizes)])
    weights = real / real.sum() * sizes.sum() / np.maximum(sizes, 1)
    rng = np.random.default_rng(settings.seed)
    end = settings.buckets
    vectors = rng.uniform(-1, 1, (end + 1, settings.size)).astype(np.float32) / settings.size
    layer = np.zeros((2, settings.size), dtype=np.float32)
    # Texts in a canonical order, so that the result doesn't depend on the partitioning.
    examples = sorted(examples, key=lambda e: (e[0], len(e[1]), e[1].tobytes(), e[2].tobytes()))
    steps, done = settings.epochs * len(examples), 0
    for _ in range(settings.epochs):
        for i in rng.permutation(len(examples)):
            label, bucket, n = examples[i]
            bucket, n = np.append(bucket, end), np.append(n, np.float32(1))
            share = n / n.sum()
            mean = share @ vectors[bucket]
            score = layer @ mean
            error = np.exp(score - score.max())
            error /= error.sum()
            error[label] -= 1
            error *= settings.rate * (1 - done / steps) * weights[label]
            back = error @ layer
            layer -= np.outer(error, mean)
            vectors[bucket] -= np.outer(share, back)
            done += 1
    weight = vectors @ (layer[1] - layer[0])
    return QualityModel(weight[:end].copy(), float(weight[end]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", settings: EmbeddingSettings = EmbeddingSettings()) -> QualityModel:
    """Learn from the documents that ``labels`` marks 1 (good) or 0 (bad).

    Other labels and null ones are ignored. Without labels every text scores 0.5. The bounded sample
    holds the classes in other shares than ``labels`` does; weights make up for that, so that scores
    don't depend on the number of documents.
    """
    labels = labels.where(f"{label_col} in (0, 1)")
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, settings.per_label)
    totals = {row["label"]: row["count"] for row in
              labels.where(F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
              .distinct().groupBy("label").count().collect()}
    rows = bags(sample, settings).toArrow()
    if not rows.num_rows:
        return QualityModel(np.zeros(settings.buckets, np.float32), 0.0)
    return train([(label, np.asarray(bucket, np.int64), np.asarray(n, np.float32)) for label, bucket, n in
                  zip(rows.column(0).to_pylist(), (x.values for x in rows.column(1)), (x.values for x in rows.column(2)))],
                 settings, totals)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  settings: EmbeddingSettings = EmbeddingSettings()) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``score``, the probability that its text is good.

    A null text scores as an empty one, which has only the end mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        model, out = shared.value, [np.zeros(0)]
        for first, last, data, offsets in chunks(texts):
            total, n = np.full(last - first, model.bias), np.ones(last - first)
            for bucket, bounds in _features(data, offsets, settings):
                total += per_text_sums(model.weight[bucket], bounds)
                n += np.diff(bounds)
            out.append(1 / (1 + np.exp(-total / n)))
        return [pa.array(np.concatenate(out))]

    return beside_rows(docs, text_col, score, "score double")
