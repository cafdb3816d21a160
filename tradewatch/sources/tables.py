"""Read the stored Parquet tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewatch import schemas


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table under ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_paths(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Read a table stored as several folders or files (a base plus appended batches)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(*paths)
