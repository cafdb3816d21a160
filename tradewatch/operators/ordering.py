"""Order-dependent helpers that stay distributed: running totals and global positions.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one task. These helpers
instead work per bucket or per range partition and add offsets computed over a small table with
one row per bucket or partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.session import shared_dir


def running_total_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                         bucket_width: int = 100_000) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows with a smaller ``order_col``.

    ``order_col`` is a unique integer. Rows are bucketed by ``order_col div bucket_width``;
    bucket totals (one row per bucket) give each bucket's offset, and a window within each
    bucket gives the rest.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    totals = bucketed.groupBy("_bucket").agg(F.sum(value_col).alias("_bucket_total"))
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_bucket_total").over(before_bucket), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = bucketed.withColumn("_inside", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    return (inside.join(offsets, "_bucket", "left")
            .withColumn(out_col, (F.col("_offset") + F.col("_inside")).cast("long"))
            .drop("_bucket", "_offset", "_inside"))


def global_positions(df: DataFrame, order: Sequence[Column], out_col: str,
                     partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in ``order`` (which must be total).

    The rows are range-partitioned and sorted on ``order``; each partition numbers its rows, and
    partition offsets come from a table of per-partition counts. The numbered rows are
    checkpointed to the shared folder so a recomputed task cannot renumber them.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_local", F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33))
              .drop("_row")
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, "_part")
            .withColumn(out_col, (F.col("_offset") + F.col("_local") + 1).cast("int"))
            .drop("_part", "_local", "_offset"))


def top_positions(df: DataFrame, order: Sequence[Column], k: int, out_col: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order`` (per ``partition_by`` group), numbered 1..k in ``out_col``.

    Without groups this is a top-k (``TakeOrderedAndProject``), so the numbering window only
    sees ``k`` rows; with groups the filtered ``row_number`` becomes a per-group limit that Spark
    applies before the shuffle.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(out_col, F.row_number().over(w)).filter(F.col(out_col) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(out_col, F.row_number().over(Window.orderBy(*order)))
