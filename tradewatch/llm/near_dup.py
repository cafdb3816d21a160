"""Near-duplicate documents by MinHash, sequential Bayesian verification and an exact check.

1. Each text becomes the set of its distinct word shingles and a MinHash signature. Texts with
   equal sets form one class, so copies cost nothing further.
2. Signatures are cut into bands; classes that agree on a whole band are candidates.
3. Candidates are compared a batch of signature values at a time. After each batch a pair is given
   up once the posterior probability that its similarity reaches the threshold falls below
   ``miss`` (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012). The pairs
   left join classes into clusters of plausible partners.
4. Within each cluster the full shingle sets are compared, and only true links remain.

Large buckets and clusters are split into blocks, and each pair of blocks is a group of its own, so
no task holds more than two blocks. Groups return links that span their parts, not all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.components import connected_components
from tradewatch.llm.tables import stored
from tradewatch.llm.textbytes import LOWER, SPACED_WORDS, chunks, mix, word_hashes, words


@dataclass(frozen=True)
class NearDupSettings:
    """``width`` words make a shingle; texts are linked at ``percent`` % similarity or more.

    A pair exactly at 80 % misses all 25 bands of 5 values with probability 5e-5; any closer pair
    does so less often. ``miss`` is the posterior probability at which a pair is given up.
    """

    width: int = 5
    percent: int = 80
    bands: int = 25
    rows: int = 5
    batch: int = 25
    miss: float = 1e-5
    block: int = 1024
    block_shingles: int = 2_000_000
    seed: int = 20

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; fewer words are one run."""
    if not len(hashes):
        return hashes
    k = min(width, len(hashes))
    n = len(hashes) - k + 1
    run = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        run = mix(run + hashes[i:i + n])
    return np.unique(run)


def text_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, A-Z taken as a-z, words split at ASCII white space."""
    for first, last, data, offsets in chunks(texts):
        starts, ends, per_text = words(data, offsets, SPACED_WORDS)
        hashes = word_hashes(LOWER[data], starts, ends)
        for i in range(last - first):
            yield shingle_set(hashes[per_text[i]:per_text[i + 1]], width)


def _minhash(shingles: np.ndarray, flip: np.ndarray, factor: np.ndarray) -> bytes:
    """The low 16 bits of the smallest hash under each of the hash functions."""
    low = shingles.astype(np.uint32)
    least = np.full(len(flip), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        least = np.minimum(least, ((low[None, at:at + 1024] ^ flip) * factor).min(axis=1))
    return least.astype("<u2").tobytes()


def signatures(docs: DataFrame, id_col: str, text_col: str, settings: NearDupSettings) -> DataFrame:
    """``(doc_id, n_shingles, digest, signature)`` per row; digest and signature are null for a
    text without words. Equal digests mean equal shingle sets."""
    rng = np.random.default_rng(settings.seed)
    flip = rng.integers(0, 1 << 32, (settings.hashes, 1), dtype=np.uint32)
    factor = rng.integers(0, 1 << 32, (settings.hashes, 1), dtype=np.uint32) | np.uint32(1)
    width = settings.width

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signs = [], [], []
            for found in text_sets(batch.column(1), width):
                sizes.append(len(found))
                digests.append(hashlib.md5(found.tobytes()).digest() if len(found) else None)
                signs.append(_minhash(found, flip, factor) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signs, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, signature binary")


def least_matches(settings: NearDupSettings) -> list[int]:
    """After each batch, the fewest equal signature values with which a pair is kept.

    With a uniform prior, the posterior probability of a similarity of at least ``t`` after ``m``
    equal values of ``n`` is the chance of at most ``m`` hits in ``n + 1`` trials at ``t``.
    """
    t, out = settings.percent / 100, []
    for n in range(settings.batch, settings.hashes + 1, settings.batch):
        tail, m = 0.0, -1
        while tail < settings.miss:
            m += 1
            tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def in_blocks(df: DataFrame, group: Column, blocks: Column, member: Column) -> DataFrame:
    """Add ``task``: each group's rows together, or in pairs of blocks where ``blocks`` is over 1.

    Every two rows of a group share at least one task.
    """
    own = F.pmod(F.xxhash64(member, F.lit(7)), blocks)
    tasks = F.when(blocks <= 1, F.array(F.xxhash64(group))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda j: j != own),
                    lambda j: F.xxhash64(group, F.least(own, j), F.greatest(own, j))))
    return df.withColumn("task", F.explode(tasks))


def by_task(df: DataFrame, run: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``run`` over tables that hold whole tasks; ``task`` is the first column, in order."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last task may go on in the next batch
            if held and (cut or held[-1].column(0)[-1].as_py() != keys[0]):
                yield run(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks())
                held = []
            elif cut:
                yield run(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield run(pa.Table.from_batches(held).combine_chunks())

    return df.repartition("task").sortWithinPartitions("task").mapInArrow(whole, schema)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining ``a[i]`` with ``b[i]``; a label is the first row of its part."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (label[label] != label).any():
            label = label[label]


def _spanning(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    other = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[label[other]])], ["a", "b"])


def _pairs(keys: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows with equal keys (which are sorted), about ``most`` at a time."""
    after = np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    row = 0
    while row < len(keys):
        last = max(row + 1, int(np.searchsorted(total, total[row] + most, side="right")) - 1)
        a = np.repeat(np.arange(row, last), after[row:last])
        yield a, a + 1 + np.arange(len(a)) - (total[a] - total[row])
        row = last


def plausible_links(candidates: DataFrame, settings: NearDupSettings) -> DataFrame:
    """Links ``(a, b)`` that span the classes which signatures can't tell apart in each task."""
    least, step, width = least_matches(settings), settings.batch, settings.hashes

    def compare(table: pa.Table) -> pa.RecordBatch:
        keys, ids = table.column("task").to_numpy(), table.column("doc_id").to_numpy()
        signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype="<u2").reshape(-1, width)
        label = np.arange(len(keys))
        for a, b in _pairs(keys, 50_000):
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            equal = np.zeros(len(a), dtype=np.int64)
            for i, needed in enumerate(least):
                part = slice(i * step, (i + 1) * step)
                equal += (signs[a, part] == signs[b, part]).sum(axis=1)
                keep = equal >= needed
                a, b, equal = a[keep], b[keep], equal[keep]
            label = _merge(label, a, b)
        return _spanning(ids, label)

    return by_task(candidates.select("task", "doc_id", "signature"), compare, "a long, b long")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share, by products of slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        lo, hi = np.searchsorted(column, [at, at + 2048])
        part = np.zeros((len(sets), min(2048, int(column[hi - 1]) - at + 1)), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - at] = 1
        out += part @ part.T
    return out


def true_links(members: DataFrame, settings: NearDupSettings) -> DataFrame:
    """Links ``(a, b)`` that span the texts of each task whose full shingle sets are similar."""
    width, percent = settings.width, settings.percent

    def verify(table: pa.Table) -> pa.RecordBatch:
        keys, ids = table.column("task").to_numpy(), table.column("doc_id").to_numpy()
        texts = table.column("text")
        label = np.arange(len(keys))
        edges = [*np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])), len(keys)]
        for lo, hi in zip(edges, edges[1:]):
            sets = list(text_sets(texts.slice(lo, hi - lo).combine_chunks(), width))
            sizes = np.array([len(s) for s in sets])
            both = _overlaps(sets)
            linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
            a, b = np.nonzero(np.triu(linked, 1))
            label = _merge(label, a + lo, b + lo)
        return _spanning(ids, label)

    return by_task(members.select("task", "doc_id", "text"), verify, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    settings: NearDupSettings = NearDupSettings()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that can be reached over links, the row's own included;
    ``kept`` marks the row that carries it. A text that is null or has no words has an empty set
    and no links. Rows that share an id are one document whose texts are linked: all carry one
    component. To compare rows instead, number them first. A row without an id takes part in
    nothing: its component is null and it is kept. Other columns are ignored, and an empty table
    gives an empty result.
    """
    signed = stored(signatures(docs, id_col, text_col, settings), "signatures")
    classes = stored(signed.where("digest is not null and doc_id is not null")
                     .groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    nodes = (signed.join(classes, "digest").where("doc_id = class_id")
             .dropDuplicates(["digest"]).select("doc_id", "n_shingles", "digest", "signature"))
    nodes = stored(nodes, "nodes")

    size = settings.rows * 2
    keys = F.transform(F.sequence(F.lit(0), F.lit(settings.bands - 1)),
                       lambda b: F.xxhash64(b, F.substring(F.col("signature"), b * size + 1, F.lit(size))))
    banded = nodes.select("doc_id", "digest", F.explode(keys).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    found = (banded.join(buckets, "bucket")
             .join(nodes.select("digest", "signature"), "digest"))
    blocks = F.ceil(F.col("n") / settings.block)
    plausible = connected_components(
        plausible_links(in_blocks(found, F.col("bucket"), blocks, F.col("digest")), settings), "a", "b")

    member = plausible.toDF("doc_id", "cluster").join(nodes.select("doc_id", "n_shingles", "digest"), "doc_id")
    sizes = member.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / settings.block,
                          F.sum("n_shingles") / settings.block_shingles)).alias("blocks"))
    member = stored(member.join(sizes, "cluster").select("doc_id", "cluster", "blocks").distinct(), "clusters")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tasks = in_blocks(texts.join(member.hint("shuffle_hash"), "doc_id"), F.col("cluster"), F.col("blocks"), F.col("doc_id"))
    own = signed.where("digest is not null").select("doc_id", "digest")
    several = own.groupBy("doc_id").agg(F.min("digest").alias("one"), F.max("digest").alias("other")).where("one != other")
    shared = own.join(several, "doc_id", "left_semi").join(classes, "digest").select("doc_id", "class_id")
    reached = connected_components(true_links(tasks, settings).union(shared), "a", "b")

    classes = (classes.join(reached.toDF("class_id", "component"), "class_id", "left")
               .select("digest", F.coalesce("component", "class_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component.eqNullSafe(F.col("doc_id"))).alias("kept")))
