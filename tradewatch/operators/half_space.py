"""Anomaly scores for new wallets without fitting the model again.

Half-space trees (Tan, Ting and Liu, "Fast Anomaly Detection for Streaming Data", 2011) cut the space of
features into halves again and again, in random directions but without looking at the data. All that is
learned is how many known wallets lie in each cell. Such counts add up over partitions and batches, and
a wallet's score depends on its own features and the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.stats import FEATURE_COLUMNS

RANGES = "feature int, low double, high double"
MASSES = "tree int, cell int, mass long"


@dataclass(frozen=True)
class HalfSpaceConfig:
    """``trees`` trees of ``depth`` cuts each; their directions follow from ``seed``."""

    trees: int = 100
    depth: int = 8
    seed: int = 42


def feature_ranges(features: DataFrame) -> DataFrame:
    """The range of each feature on a logarithmic scale."""
    ends = features.agg(*[f(F.log1p(c)).alias(f"{f.__name__}_{i}") for i, c in enumerate(FEATURE_COLUMNS) for f in (F.min, F.max)])
    return ends.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("feature"), F.col(f"min_{i}").alias("low"), F.col(f"max_{i}").alias("high"))
        for i in range(len(FEATURE_COLUMNS))])))


class Cells:
    """Finds the cell of each point in every tree. A cell's number holds the sides of its cuts as bits."""

    def __init__(self, low: np.ndarray, high: np.ndarray, config: HalfSpaceConfig):
        rng = np.random.default_rng(config.seed)
        self.low, self.width, self.config = low, np.maximum(high - low, 1e-9), config
        # Each tree sees a work range of its own around the known one, so that cuts fall at different places.
        middle = rng.random((config.trees, len(low)))
        reach = 2 * np.maximum(middle, 1 - middle)
        self.begin, self.end = middle - reach, middle + reach
        self.way = rng.integers(0, len(low), (config.trees, config.depth))

    def find(self, points: np.ndarray) -> Iterator[np.ndarray]:
        scaled = (np.log1p(points) - self.low) / self.width
        for begin, end, ways in zip(self.begin, self.end, self.way):
            low, high = np.tile(begin, (len(points), 1)), np.tile(end, (len(points), 1))
            cell = np.zeros(len(points), dtype=np.int64)
            for way in ways:
                cut = (low[:, way] + high[:, way]) / 2
                above = scaled[:, way] >= cut
                low[:, way], high[:, way] = np.where(above, cut, low[:, way]), np.where(above, high[:, way], cut)
                cell = 2 * cell + above
            yield cell


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in FEATURE_COLUMNS]).astype(float)


def _cells(ranges: DataFrame, config: HalfSpaceConfig) -> Cells:
    ends = ranges.orderBy("feature").toPandas()  # one row for each feature
    return Cells(ends["low"].to_numpy(float), ends["high"].to_numpy(float), config)


def cell_masses(features: DataFrame, ranges: DataFrame, config: HalfSpaceConfig = HalfSpaceConfig()) -> DataFrame:
    """How many rows of ``features`` lie in each cell of each tree. The counts of two parts add up."""
    cells = _cells(ranges, config)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((config.trees, 1 << config.depth), dtype=np.int64)
        for batch in batches:
            for tree, cell in enumerate(cells.find(_points(batch))):
                total[tree] += np.bincount(cell, minlength=total.shape[1])
        tree, cell = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(cell.astype(np.int32)), pa.array(total[tree, cell])],
                                         ["tree", "cell", "mass"])

    return features.select(*FEATURE_COLUMNS).mapInArrow(count, MASSES).groupBy("tree", "cell").agg(F.sum("mass").alias("mass"))


def half_space_scores(features: DataFrame, ranges: DataFrame, masses: DataFrame,
                      config: HalfSpaceConfig = HalfSpaceConfig()) -> DataFrame:
    """``(maker, anomaly_score)``: 0 where known wallets crowd, up to 1 where there are none.

    At every depth a cell's share of the known wallets is compared with the share it would have if they
    were spread evenly. With fewer than two known wallets every score is 0.
    """
    found = masses.toPandas()  # at most trees * 2 ** depth rows
    known = int(found["mass"].sum()) // config.trees
    if known < 2:
        return features.select("maker", F.lit(0.0).alias("anomaly_score"))
    mass = np.zeros((config.trees, 1 << config.depth))
    mass[found["tree"], found["cell"]] = found["mass"]
    total = np.zeros_like(mass)
    for level in range(1, config.depth + 1):
        share = mass.reshape(config.trees, 1 << level, -1).sum(axis=2) / known * (1 << level)
        total += np.repeat(1 / (1 + share), 1 << (config.depth - level), axis=1) / config.depth
    shared = features.sparkSession.sparkContext.broadcast((_cells(ranges, config), total))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, total = shared.value
        for batch in batches:
            own = np.zeros(batch.num_rows)
            for tree, cell in enumerate(cells.find(_points(batch))):
                own += total[tree, cell]
            yield pa.RecordBatch.from_arrays([batch.column("maker"), pa.array(own / config.trees)], ["maker", "anomaly_score"])

    return features.select("maker", *FEATURE_COLUMNS).mapInArrow(score, "maker string, anomaly_score double")
