"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.llm.tables import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_label: int, most: int = 20_000) -> DataFrame:
    """``(label, text)`` of up to ``per_label`` documents for each label; with so many labels that this
    would pass ``most`` documents, fewer of each, but at least one.

    Documents are taken by the order of a hash of their id, so the choice doesn't depend on how the
    tables are partitioned. Rows without a label are left out.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).alias("label")).distinct()
    each = max(1, min(per_label, most // max(1, known.select("label").distinct().count())))
    order = Window.partitionBy("label").orderBy(F.xxhash64("_id"), "_id")
    picked = known.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= each).drop("_nth")
    # A bounded number of ids, so that side is small by construction.
    return stored(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                  .join(F.broadcast(picked), "_id").select("label", "text"), "sample")
