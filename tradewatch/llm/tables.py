"""Keep results as tables in the session's shared folder, and apply text functions to rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewatch.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: what follows reads files that every executor sees, so a lost executor
    costs only its running tasks, and a result that is used twice is computed once.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside_rows(docs: DataFrame, text_col: str, run: Callable[[pa.Array], Sequence[pa.Array]],
                results: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, beside the columns ``run`` makes from its text.

    ``results`` is the DDL of those columns. Keeping the row in a struct leaves its columns whole,
    whatever their names; ``select("row.*")`` brings them back.
    """
    at = docs.columns.index(text_col)
    names = ["row", *T.StructType.fromDDL(results).names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            yield pa.RecordBatch.from_arrays([rows, *run(rows.field(at))], names)

    schema = T.StructType([T.StructField("row", docs.schema), *T.StructType.fromDDL(results)])
    return docs.select(F.struct("*").alias("row")).mapInArrow(apply, schema)
