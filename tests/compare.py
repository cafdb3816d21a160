"""Compare a Spark result with a DuckDB result as multisets of rows, floats to ten digits.

Two floats that lie at either side of a rounding edge are equal if they differ by a share of 1e-12 at most:
exact sums and sums of doubles differ in their last bits.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from tradewatch.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if not isinstance(v, list | tuple | dict | np.ndarray) and not hasattr(v, "asDict") and pd.isna(v):
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.10g}") + 0.0
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.date):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        if set(v) == {"key", "value"}:
            return tuple(sorted(zip(v["key"], (canon(x) for x in v["value"]))))
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, list | tuple | np.ndarray):
        items = list(v)
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items) and all(isinstance(x[0], str) for x in items):
            return tuple(sorted((k, canon(x)) for k, x in items))
        return tuple(canon(x) for x in items)
    return v


def alike(one: tuple, other: tuple) -> bool:
    """Whether two rows are equal but for the last bits of their floats."""
    return all(math.isclose(x, y, rel_tol=1e-12) if isinstance(x, float | np.floating) and isinstance(y, float | np.floating)
               else canon(x) == canon(y) for x, y in zip(one, other))


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in df[columns].itertuples(index=False, name=None))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=False) for r in sdf.collect()], columns=sdf.columns)


def assert_same(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(duck_df.columns)
    got = spark_rows(spark_df)
    missing = [c for c in columns if c not in got.columns]
    assert not missing, f"columns missing from the result: {missing}"
    a, b = rows_of(got, columns), rows_of(duck_df, columns)
    only_spark = a - b
    only_duck = b - a
    if only_spark and len(only_spark) == len(only_duck) < 20:
        raw = [[r for r in df[columns].itertuples(index=False, name=None) if tuple(canon(x) for x in r) in only]
               for df, only in ((got, only_spark), (duck_df, only_duck))]
        if len(raw[0]) == len(raw[1]) and all(any(alike(x, y) for y in raw[1]) for x in raw[0]) and all(
                any(alike(x, y) for x in raw[0]) for y in raw[1]):
            return
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in result, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in SQL, e.g. {list(only_duck)[:3]}")
