"""Landed API answers flattened into rows: history fill records and inbound token transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO times as the transfer index writes them: date, 'T' or a space, time with up to six
# fraction digits, then optionally 'Z' or a +hh:mm offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def read_history_records(pages: DataFrame) -> DataFrame:
    """One row per element of every page's record list, all fields as the text that arrived.

    Pages with a null or empty list give no rows; a null element gives a row of nulls.
    ``position`` is the 0-based index within the page, so ``(page_id, position)`` is the key.
    """
    exploded = pages.select(
        "page_id", F.posexplode("data.enrichedOrderFilleds").alias("position", "r"))
    return exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("id"),
        F.col("r.maker.id").alias("maker_id"),
        F.col("r.taker.id").alias("taker_id"),
        F.col("r.market.id").alias("market_id"),
        F.col("r.side").alias("side"),
        F.col("r.size").alias("size"),
        F.col("r.price").alias("price"),
        F.col("r.timestamp").alias("ts_text"),
    )


def parse_iso_time(text: Column) -> Column:
    """UTC timestamp of an ISO time in the forms above; null when it does not parse.

    A time without a zone is read as UTC whatever the session zone.
    """
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    normal = F.regexp_replace(zoned, " ", "T")
    return F.when(text.rlike(ISO_TIME), normal.try_cast("timestamp"))


def read_transfers(transfer_pages: DataFrame) -> DataFrame:
    """One row per inbound transfer of every answer, with its time parsed to UTC.

    Failed calls (null result) and empty lists give no rows; transfers whose time is missing or
    does not parse are dropped. The request's address, token and category are kept as given.
    """
    exploded = transfer_pages.select(
        "request_id", "to_address", "token", "category",
        F.posexplode("result.transfers").alias("position", "t"))
    parsed = exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        F.col("t.hash").alias("tx_hash"),
        "to_address", "token", "category",
        parse_iso_time(F.col("t.metadata.blockTimestamp")).alias("block_time"),
    )
    return parsed.filter(F.col("block_time").isNotNull())
