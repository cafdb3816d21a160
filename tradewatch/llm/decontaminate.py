"""Find benchmark passages in a corpus with a prefix-filtered join of item-sized windows.

Every benchmark text is cut into windows of ``width`` consecutive words; a shorter text is one
window. A window can only occur where its rarest word occurs, so that word alone is joined with the
corpus (a full-containment join needs a prefix of one token). Word rarity is counted over all
documents. A match gives the position the window would have; windows that would begin before the
text or end after it are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.tables import stored
from tradewatch.llm.textbytes import ALNUM_WORDS, LOWER, chunks, word_hashes, words


@dataclass(frozen=True)
class WindowSettings:
    """``width`` words make a window; a text is contaminated if at least ``percent`` % of its words
    are hit. ``block`` windows are broadcast at a time (about 16 MB); more are taken in turns."""

    width: int = 13
    percent: int = 5
    block: int = 100_000


def _hashed_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in chunks(texts):
        starts, ends, per_text = words(data, offsets, ALNUM_WORDS)
        yield first, last, word_hashes(LOWER[data], starts, ends), per_text


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Distinct ``(item_id, window)``; a window is the hashes of its words, 8 bytes each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, per_text in _hashed_words(batch.column(1)):
                for i in range(first, last):
                    own = hashes[per_text[i - first]:per_text[i - first + 1]]
                    found = {own[at:at + width].tobytes() for at in range(max(1, len(own) - width + 1)) if len(own)}
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[i].as_py()] * len(found), pa.string()),
                         pa.array(list(found), pa.binary())], ["item_id", "window"])

    return benchmark.select(F.col(id_col).cast("string"), text_col).mapInArrow(
        cut, "item_id string, window binary").distinct()


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in ``sorted_values``, and where there."""
    at = np.searchsorted(sorted_values, wanted)
    at[at == len(sorted_values)] = 0
    hit = np.flatnonzero(sorted_values[at] == wanted)
    return hit, at[hit]


def corpus_counts(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for _, _, hashes, _ in _hashed_words(batch.column(0)):
                total += np.bincount(_find(shared.value, hashes)[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    out = np.zeros(len(vocabulary), dtype=np.int64)
    counted = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).toArrow()
    out[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    return out


class WindowIndex:
    """Windows listed under their rarest word."""

    def __init__(self, windows: list[bytes], items: list[str | None], vocabulary: np.ndarray, counts: np.ndarray):
        self.length = np.array([len(w) // 8 for w in windows])
        self.words = np.zeros((len(windows), int(self.length.max())), dtype=np.uint64)
        for i, w in enumerate(windows):
            self.words[i, :self.length[i]] = np.frombuffer(w, dtype=np.uint64)
        rank = np.argsort(np.argsort(counts, kind="stable"))[np.searchsorted(vocabulary, self.words) % len(vocabulary)]
        rank[np.arange(self.words.shape[1]) >= self.length[:, None]] = len(vocabulary)
        self.place = rank.argmin(axis=1)
        key = self.words[np.arange(len(windows)), self.place]
        order = np.argsort(key, kind="stable")
        self.length, self.words, self.place = self.length[order], self.words[order], self.place[order]
        self.items = np.array(items, dtype=object)[order]
        self.keys, self.first, self.n = np.unique(key[order], return_index=True, return_counts=True)

    def occurrences(self, hashes: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where windows begin, and which windows they are."""
        at, key = _find(self.keys, hashes)
        times = self.n[key]
        window = np.repeat(self.first[key], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at = np.repeat(at, times)
        text = np.searchsorted(per_text, at, side="right") - 1
        start = at - self.place[window]
        fits = (start >= per_text[text]) & (start + self.length[window] <= per_text[text + 1])
        start, window = start[fits], window[fits]
        for i in range(self.words.shape[1]):
            over = i >= self.length[window]
            same = over | (hashes[np.minimum(start + i, len(hashes) - 1)] == self.words[window, i])
            start, window = start[same], window[same]
        return start, window


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", settings: WindowSettings = WindowSettings()) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``n_words``, ``n_hit``, ``n_items``, ``items`` and
    ``contaminated``.

    A word is a run of ASCII letters and digits (A-Z taken as a-z) and characters beyond ASCII; it
    is hit if it lies in any occurrence of any window. ``items`` are the ids of the benchmark
    texts whose windows occur, as sorted strings; a benchmark text without an id marks words but
    isn't listed. Null and empty texts have no words and aren't contaminated; an empty benchmark
    contaminates nothing. Repeated rows are judged alike, each for itself.
    """
    windows = stored(item_windows(benchmark, item_id_col, item_text_col, settings.width), "windows")
    turns = max(1, -(-windows.count() // settings.block))
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"))
    for turn in range(turns):
        block = windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(turns)) == turn).toArrow()
        found = _search(found, docs, text_col, block)
    n_hit = F.size(F.array_distinct("hit")).cast("long")
    items = F.array_sort(F.array_distinct("items"))
    return found.select("row", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        items.alias("items"),
                        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * settings.percent)).alias("contaminated"))


def _search(found: DataFrame, docs: DataFrame, text_col: str, block: pa.Table) -> DataFrame:
    """Add one block's hit words and items to those found so far, and set ``n_words``."""
    index = None
    if block.num_rows:
        windows = block.column("window").to_pylist()
        vocabulary = np.unique(np.frombuffer(b"".join(windows), dtype=np.uint64))
        index = WindowIndex(windows, block.column("item_id").to_pylist(), vocabulary,
                            corpus_counts(docs, text_col, vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    at = docs.columns.index(text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows, _, hits, items = batch.columns
            hits, items, sizes = hits.to_pylist(), items.to_pylist(), []
            for first, _, hashes, per_text in _hashed_words(rows.field(at)):
                sizes.append(np.diff(per_text))
                if index is None:
                    continue
                start, window = index.occurrences(hashes, per_text)
                text = np.searchsorted(per_text, start, side="right") - 1
                for i in np.unique(text):
                    own = text == i
                    begin, of = start[own] - per_text[i], window[own]
                    edge = np.zeros(per_text[i + 1] - per_text[i] + 1, dtype=np.int64)
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + index.length[of], -1)
                    hits[first + i] = hits[first + i] + np.flatnonzero(np.cumsum(edge)).tolist()
                    items[first + i] = items[first + i] + [x for x in set(index.items[of]) if x is not None]
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], ["row", "n_words", "hit", "items"])

    return found.mapInArrow(search, found.schema)
