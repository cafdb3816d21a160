"""Draw from a corpus the documents that look most like a target text collection.

1. Every run of one to three words falls into one of ``buckets`` by a checksum. Both collections are
   counted by bucket, and the log ratio of their shares is the bucket's gain. A document's weight is
   the sum of gains over its runs, taken from an array (Xie and others, "Data Selection for Language
   Models via Importance Resampling", 2023).
2. Weights get seeded Gumbel noise; the highest scores are then a sample without replacement whose
   odds follow the weights.
3. Exact ranks come from parallel sorting by regular sampling (Shi and Schaeffer, 1992). Each
   partition sorts its rows and gives a regular sample; splitters of all samples cut the order into
   segments of bounded size. Segments are exchanged and sorted apart, and running counts of the
   segments before turn places into ranks. Segments beyond the draw are never exchanged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewatch.llm.tables import beside_rows, stored
from tradewatch.llm.textbytes import ALNUM_WORDS, LOWER, chunks, per_text_sums, words

_LONGEST = 64


@dataclass(frozen=True)
class ResamplingSettings:
    """``percent`` % of the documents with at least ``least_words`` words are drawn."""

    buckets: int = 10_000
    longest_run: int = 3
    percent: int = 5
    least_words: int = 20
    seed: int = 42


def _byte_table() -> np.ndarray:
    """The CRC-32 register after one more byte, by its low eight bits."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1)).astype(np.uint32)
    return table


_BYTE = _byte_table()


def _shift_tables() -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a checksum becomes after ``n`` zero bytes."""
    out = np.zeros((_LONGEST + 1, 4, 256), dtype=np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(_LONGEST):
        out[n + 1] = _BYTE[out[n] & 255] ^ (out[n] >> np.uint32(8))
    return out


_SHIFT = _shift_tables().reshape(-1)


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word, all words one byte at a time; very long words one by one."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, _LONGEST + 1), kind="stable")
    longer = np.searchsorted(-sizes[order], -np.arange(_LONGEST), side="left")  # words of more than n bytes
    begin, register = starts[order], np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    for n in range(_LONGEST):
        live = longer[n]
        if not live:
            break
        part = register[:live]
        register[:live] = _BYTE[(part ^ data[begin[:live] + n]) & 255] ^ (part >> np.uint32(8))
    out = np.empty_like(register)
    out[order] = ~register
    for i in np.flatnonzero(sizes > _LONGEST):
        out[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes())
    return out


def joined_checksums(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRC-32 of two texts end to end, from those of each and the second's ``size`` in bytes."""
    first, left = first.copy(), size.copy()
    while len(over := np.flatnonzero(left > _LONGEST)):
        first[over] = _shifted(first[over], np.full(len(over), _LONGEST))
        left[over] -= _LONGEST
    return _shifted(first, left) ^ second


def _shifted(checksum: np.ndarray, size: np.ndarray) -> np.ndarray:
    at = size * 1024
    return (_SHIFT[at + (checksum & 255)] ^ _SHIFT[at + 256 + (checksum >> np.uint32(8) & 255)]
            ^ _SHIFT[at + 512 + (checksum >> np.uint32(16) & 255)] ^ _SHIFT[at + 768 + (checksum >> np.uint32(24))])


_SPACE = np.uint32(zlib.crc32(b" "))


def run_buckets(texts: pa.Array, settings: ResamplingSettings) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each chunk of texts, ``per_text`` (see :func:`words`) and, for each length of run, the
    buckets of all runs with their bounds by text."""
    for _, _, data, offsets in chunks(texts):
        data = LOWER[data]
        starts, ends, per_text = words(data, offsets, ALNUM_WORDS)
        own, sizes = word_checksums(data, starts, ends), ends - starts + 1
        spaced = joined_checksums(np.full(len(own), _SPACE), own, sizes - 1)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(per_text))
        found, run = [(own % settings.buckets, per_text)], own
        for more in range(1, settings.longest_run):
            run = joined_checksums(run[:-1], spaced[more:], sizes[more:]) if len(run) else run
            whole = text[more:] == text[:len(run)]
            before = np.concatenate([[0], np.cumsum(whole)])
            found.append(((run % settings.buckets)[whole], before[np.minimum(per_text, len(run))]))
        yield per_text, found


def bucket_counts(texts: DataFrame, text_col: str, settings: ResamplingSettings) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, dtype=np.int64)
        for batch in batches:
            for _, found in run_buckets(batch.column(0), settings):
                for buckets, _ in found:
                    total += np.bincount(buckets, minlength=settings.buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(settings.buckets)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(settings.buckets, dtype=np.int64)
    counted = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toArrow()
    out[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(float((t + 1) * (all_corpus + n)) / float((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance(docs: DataFrame, target: DataFrame, text_col: str = "text", target_text_col: str = "text",
               settings: ResamplingSettings = ResamplingSettings()) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``n_words``, ``n_features`` (its runs) and ``weight``.

    A word is a run of ASCII letters and digits (A-Z taken as a-z) and characters beyond ASCII. Null
    and empty texts have no runs and weight 0. An empty target gives all runs nearly equal gains.
    """
    gains = docs.sparkSession.sparkContext.broadcast(  # one number for each bucket
        bucket_gains(bucket_counts(docs, text_col, settings), bucket_counts(target, target_text_col, settings)))

    def weigh(texts: pa.Array) -> list[pa.Array]:
        sizes, features, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for per_text, found in run_buckets(texts, settings):
            sizes.append(np.diff(per_text))
            features.append(sum(np.diff(bounds) for _, bounds in found))
            weights.append(sum(per_text_sums(gains.value[buckets], bounds).astype(np.int64) for buckets, bounds in found))
        return [pa.array(np.concatenate(part).astype(np.int64)) for part in (sizes, features, weights)]

    return beside_rows(docs, text_col, weigh, "n_words long, n_features long, weight long")


def top_ranks(rows: DataFrame, score: str, tie: str, draw: int, ranges: int | None = None,
              samples: int = 64) -> DataFrame:
    """``rows`` with the column ``rank``: 1 to ``draw`` for the highest scores, ties to the smaller
    value of ``tie``, and null beyond. Both columns are longs; a null tie comes first.

    Each partition gives up to twice ``samples`` regularly spaced rows of its sorted run, so what the
    driver gets follows the number of partitions, not that of rows. ``rows`` must be the same when
    read again, as stored tables are. Rows equal in both columns are ranked in any order.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select((-F.col(score)).alias("_key"), F.coalesce(tie, F.lit(-(1 << 63))).alias("_tie"),
                        F.struct("*").alias("_row"))

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, seen = 1, 0
        kept = np.zeros((0, 2), dtype=np.int64)
        for batch in batches:
            run = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            kept, seen = np.concatenate([kept, run[-seen % step::step]]), seen + len(run)
            while len(kept) > 2 * samples:
                kept, step = kept[::2], step * 2
        yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0]), pa.array(kept[:, 1]), pa.array(np.full(len(kept), step))],
                                         ["_key", "_tie", "n"])

    sample = (keyed.select("_key", "_tie").sortWithinPartitions("_key", "_tie")
              .mapInArrow(regular, "_key long, _tie long, n long").toPandas().sort_values(["_key", "_tie"]))
    upto = sample["n"].cumsum().to_numpy()  # a sampled row stands for those up to the next one
    total = int(upto[-1]) if len(upto) else 0
    # The drawn part is cut finely, so that all tasks share it, and what follows into equal parts.
    wanted = np.concatenate([np.arange(1, ranges + 1) * (draw / ranges), np.arange(1, ranges) * (total / ranges)])
    cuts = sample.iloc[np.unique(np.searchsorted(upto, wanted[wanted < total]))]
    edges, edge_ties = cuts["_key"].to_numpy(dtype=np.int64), cuts["_tie"].to_numpy(dtype=np.int64)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, ties = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            at, after = np.searchsorted(edges, key), np.searchsorted(edges, key, side="right")
            for low in np.unique(at[at < after]):  # rows whose score equals that of a splitter
                tied = np.flatnonzero((at == low) & (after > low))
                at[tied] = low + np.searchsorted(edge_ties[low:after[tied[0]]], ties[tied])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int32))], dealt_schema.names)

    dealt_schema = T.StructType([*keyed.schema, T.StructField("_segment", T.IntegerType())])
    dealt = keyed.mapInArrow(segment, dealt_schema)
    sizes = dict(dealt.groupBy("_segment").count().collect())  # at most two segments for each range
    before, offsets = 0, []
    for at in sorted(sizes):
        offsets.append((at, before if before < draw else None))
        before += sizes[at]
    dealt = dealt.join(F.broadcast(spark.createDataFrame(offsets, "_segment int, _before long")), "_segment")
    place = F.row_number().over(Window.partitionBy("_segment").orderBy("_key", "_tie")) + F.col("_before")
    drawn = dealt.where("_before is not null").select("_row.*", F.when(place <= draw, place).alias("rank"))
    return drawn.union(dealt.where("_before is null").select("_row.*", F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", settings: ResamplingSettings = ResamplingSettings()) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every row of ``docs``; ``rank`` is null for
    those not drawn.

    Noise depends on seed and id alone, so a document keeps its score in any partitioning. Rows that
    share an id share its noise; equal rows are ranked one after the other. A row without an id gets
    noise as if the id were empty. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    name = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(importance(texts, target, "text", target_text_col, settings)
                    .select("row.doc_id", "n_words", "n_features", "weight")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weights")
    able = scored.where(F.col("n_words") >= settings.least_words)
    ranked = top_ranks(able, "score", "doc_id", able.count() * settings.percent // 100)
    others = scored.where(F.col("n_words") < settings.least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(others).drop("n_words")
