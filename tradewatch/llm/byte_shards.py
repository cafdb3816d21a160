"""Cut a corpus into contiguous shards of nearly equal bytes.

The rows are put in one global order by a range partitioning. Each partition keeps a running sum of
its sizes; offsets from a small table of partition totals turn these into sums over everything, and
the shards are cut where the global sum passes equal shares of the total.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewatch.llm.tables import stored


def byte_shards(rows: DataFrame, size_col: str, order: Sequence[str], shards: int) -> DataFrame:
    """Each row of ``rows`` as ``row``, with its ``shard`` and its ``slot`` within it, both from 0.

    Rows follow ``order`` (nulls first); rows that tie in it are interchangeable. Shard ``k`` takes
    the rows whose bytes begin in the ``k``-th equal share of all bytes, so a shard's size is off by
    less than one row. A null size counts as 0. With fewer rows than shards some shards stay empty,
    and an empty table gives an empty result.
    """
    spark = rows.sparkSession
    ordered = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
               .sortWithinPartitions(*order)
               .select(F.struct("*").alias("row"), F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("_size")))
    schema = T.StructType([*ordered.schema.fields, *T.StructType.fromDDL("_part int, _nth long, _before long").fields])

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            n, sizes = batch.num_rows, batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(np.arange(nth, nth + n)),
                 pa.array(before + np.cumsum(sizes) - sizes)], schema.names)
            nth, before = nth + n, before + int(sizes.sum())

    # Written once: a range partitioning that ran again could cut elsewhere and renumber rows.
    summed = stored(ordered.mapInArrow(running, schema), "shards")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = summed.groupBy("_part").agg(F.count("*").alias("n"), F.sum("_size").alias("bytes")).select(
        "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.greatest(F.sum("bytes").over(everything), F.lit(1)).alias("total"))
    before = (F.col("_before") + F.col("bytes_before")).cast("decimal(38,0)")
    cut = summed.join(F.broadcast(totals), "_part").select(  # one row for each partition
        "row", (F.col("_nth") + F.col("rows_before")).alias("_nth"),
        F.least(F.floor(before * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"))
    first = cut.groupBy("shard").agg(F.min("_nth").alias("first"))
    return cut.join(F.broadcast(first), "shard").select(  # one row for each shard
        "row", "shard", (F.col("_nth") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows under ``path``, one folder for each shard, in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("shard", "slot", "row.*").write.partitionBy("shard").parquet(path))
