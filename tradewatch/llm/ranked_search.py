"""Ranked lexical search of a corpus for many queries at once, by groups of equal matches.

The queries' distinct words are looked up in every document once, which leaves a small table of counts.
Each task then holds a batch of documents and takes the queries in turn:

1. Bitmaps mark which of the query's words each document holds. Documents with equal bits are a group.
2. The highest part that each word adds to any score in the batch bounds the scores of a group.
3. Groups are scored by descending bound until no group left can reach the lowest score that is kept.

So a document is scored only where its words alone could take it among the best, and the result is
exact. Tasks return their best documents for each query, and the best of these are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewatch.llm.tables import stored
from tradewatch.llm.textbytes import ALNUM_WORDS, LOWER, chunks, word_hashes, words


@dataclass(frozen=True)
class SearchSettings:
    """``top`` documents are returned for each query. ``length_share`` % of a term's damping follows the
    document's length relative to the average. ``block`` queries are searched at a time."""

    top: int = 10
    length_share: int = 90
    block: int = 2_000


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first text of each chunk, the hashes of the chunk's words and their bounds by text."""
    for first, _, data, offsets in chunks(texts):
        starts, ends, per_text = words(data, offsets, ALNUM_WORDS)
        yield first, word_hashes(LOWER[data], starts, ends).view(np.int64), per_text


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct ``(item_id, term)``; queries that share an id are one query with the words of all."""
    ids = queries.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, per_text in _terms(batch.column(1)):
                owner = first + np.repeat(np.arange(len(per_text) - 1), np.diff(per_text))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(hashes)], ["item_id", "term"])

    schema = T.StructType([T.StructField("item_id", ids), T.StructField("term", T.LongType())])
    return queries.where(F.col(id_col).isNotNull()).select(id_col, text_col).mapInArrow(cut, schema).distinct()


def term_counts(docs: DataFrame, id_col: str, text_col: str, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)`` per row: its number of words, and which of ``vocabulary``
    (sorted hashes) it holds how often. The vocabulary is shared at 8 bytes a word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, hashes, per_text in _terms(batch.column(1)):
                texts = len(per_text) - 1
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[at] == hashes)
                owner = np.searchsorted(per_text, hit, side="right") - 1
                keys, counts = np.unique(owner * len(known) + at[hit], return_counts=True)
                bounds = pa.array(np.searchsorted(keys, np.arange(texts + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts), pa.array(np.diff(per_text)),
                     pa.ListArray.from_arrays(bounds, pa.array((keys % len(known)).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many rows each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    out = np.zeros(terms, dtype=np.int64)
    found = counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toArrow()
    out[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return out


class Batch:
    """Documents with the parts that their terms add to a score, listed by document and by term."""

    def __init__(self, ids: np.ndarray, damping: np.ndarray, bounds: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray, vocabulary: int):
        self.ids, self.vocabulary = ids, vocabulary
        owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
        counts = counts.astype(np.int64)
        self.parts = 1_000_000_000 * counts // (1000 * counts + 8 * damping[owner])
        self.keys = owner * vocabulary + terms
        by_term = np.argsort(terms, kind="stable")
        self.holders, self.bounds = owner[by_term], np.searchsorted(terms[by_term], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, dtype=np.int64)
        np.maximum.at(self.highest, terms, self.parts)

    def groups(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold any of ``terms``, those with equal terms together and by descending
        bound, and these bounds."""
        marks = np.zeros((len(self.ids), len(terms) + 63 >> 6), dtype=np.uint64)
        for i, term in enumerate(terms):
            marks[self.holders[self.bounds[term]:self.bounds[term + 1]], i >> 6] |= np.uint64(1 << (i & 63))
        flat = marks[:, 0] if marks.shape[1] == 1 else marks.view(np.dtype((np.void, 8 * marks.shape[1])))[:, 0]
        _, first, group = np.unique(flat, return_index=True, return_inverse=True)
        bits = np.unpackbits(marks[first].view(np.uint8), axis=1, bitorder="little")[:, :len(terms)]
        bound = (bits @ (weights * self.highest[terms]).astype(np.float64))[group]  # whole numbers below 2**53
        order = np.argsort(-bound, kind="stable")[:np.count_nonzero(bound)]
        return order, bound[order]

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.vocabulary + terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (np.where(self.keys[at] == wanted, self.parts[at], 0) * weights).sum(axis=1)


def best_in_batch(batch: Batch, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, top: int) -> np.ndarray:
    """``best``, rows of score and document id, after the batch's documents have competed."""
    order, bound = batch.groups(terms, weights)
    at, size = 0, 4 * top
    while at < len(order) and (len(best) < top or bound[at] >= best[-1, 0]):
        docs = order[at:at + size]
        found = np.column_stack([batch.scores(docs, terms, weights), batch.ids[docs]])
        both = np.concatenate([best, found[found[:, 0] > 0]])
        best = both[np.lexsort((both[:, 1], -both[:, 0]))[:top]]
        at, size = at + size, 2 * size
    return best


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text",
           settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The best documents for each query: ``(item_id, rank, doc_id, score)``.

    A word is a run of ASCII letters and digits (A-Z taken as a-z) and characters beyond ASCII. Rare words
    weigh more, repeats of a word add less and less, and long documents need more of them. Only scores
    above 0 count; equal scores go by ascending id. Null and empty texts match nothing. Documents without
    an id count in the statistics but can't be found, and queries without an id are left out.
    Repeated document rows are found each for itself. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    asked = stored(query_terms(queries, item_id_col, item_text_col), "queries")
    vocabulary = np.sort(asked.select("term").distinct().toArrow().column(0).to_numpy())
    schema = T.StructType([asked.schema["item_id"], *T.StructType.fromDDL("doc_id long, score long")])
    if not len(vocabulary):
        return _ranked(spark.createDataFrame([], schema), settings.top)
    counted = stored(term_counts(docs, id_col, text_col, vocabulary), "term-counts")
    filled, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1)))
                        for n in document_frequencies(counted, len(vocabulary)).tolist()], dtype=np.int64)
    named = counted.where("doc_id is not null and n > 0")
    found = None
    turns = -(-asked.select("item_id").distinct().count() // settings.block)
    for turn in range(turns):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toArrow()
        own = {item: np.searchsorted(vocabulary, np.sort(rows.to_numpy()))
               for item, rows in block.to_pandas().groupby("item_id")["term"]}
        part = _search_block(named, (pa.array(own, block.schema.field("item_id").type), list(own.values()), weights),
                             filled, total, schema, settings)
        found = part if found is None else found.union(part)
    return _ranked(found, settings.top)


def _search_block(counted: DataFrame, queries: tuple[pa.Array, list[np.ndarray], np.ndarray], filled: int, total: int,
                  schema: T.StructType, settings: SearchSettings) -> DataFrame:
    """Each task's best documents for each query. ``queries`` are their ids, their terms and the
    weights of all terms."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)
    top, share = settings.top, settings.length_share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, queries, weights = shared.value
        best = [np.zeros((0, 2), dtype=np.int64)] * len(items)
        for rows in batches:
            if not rows.num_rows:
                continue
            n, bounds = rows.column(1).to_numpy(), rows.column(2).offsets.to_numpy().astype(np.int64)
            batch = Batch(rows.column(0).to_numpy(), 100 - share + share * n * filled // total, bounds - bounds[0],
                          rows.column(2).flatten().to_numpy(), rows.column(3).flatten().to_numpy(), len(weights))
            best = [best_in_batch(batch, own, weights[own], before, top) for own, before in zip(queries, best)]
        found = np.concatenate(best)
        owner = np.repeat(np.arange(len(items)), [len(rows) for rows in best])
        yield pa.RecordBatch.from_arrays([items.take(pa.array(owner)), pa.array(found[:, 1]), pa.array(found[:, 0])], schema.names)

    return counted.select("doc_id", "n", "terms", "counts").mapInArrow(run, schema)


def _ranked(found: DataFrame, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
