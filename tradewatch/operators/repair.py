"""Mending stored trades: unknown markets, and an analytic copy that lost or kept the wrong rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.ingest import record_key
from tradewatch.operators.tables import latest_trade_versions
from tradewatch.schemas import TRADE_COLUMNS

COPY_KEY = ["traded_at", "tx_hash", "maker"]


def market_unknown() -> Column:
    """True for a trade without a market: ``condition_id`` null or '0'."""
    return F.coalesce(F.col("condition_id"), F.lit("0")) == "0"


def repair_market_ids(trades: DataFrame, outcome_tokens: DataFrame, history_records: DataFrame) -> DataFrame:
    """All trades, with unknown markets filled in where they can be told.

    A live trade takes the market of its outcome token. A history trade takes the market that its
    landed records name; when they name several it stays unknown. Trades that know their market are
    passed through without a shuffle.
    """
    unknown = market_unknown()
    live, history = F.col("block_number") > 0, F.col("block_number") == 0
    repairable = unknown & F.coalesce(live | history, F.lit(False))
    tokens = outcome_tokens.select("asset_id", F.col("condition_id").alias("_found"))
    named = (history_records.filter(F.col("market_id") != "0")
             .select(*record_key(F.col("id")), "market_id")
             .groupBy("tx_hash", "log_index")
             .agg(F.min("market_id").alias("_found"), F.max("market_id").alias("_other"))
             .filter("_found = _other").drop("_other"))
    columns = [F.coalesce("_found", "condition_id").alias(c) if c == "condition_id" else F.col(c)
               for c in TRADE_COLUMNS]
    return (trades.filter(~repairable).select(*TRADE_COLUMNS)
            .unionByName(trades.filter(unknown & live).join(tokens, "asset_id", "left").select(*columns))
            .unionByName(trades.filter(unknown & history).join(named, ["tx_hash", "log_index"], "left")
                         .select(*columns)))


def reconcile_analytic_copy(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Keys (time, hash, maker) on which the stored trades and the merged analytic copy disagree.

    ``missing``: the copy has no row. ``orphan``: only the copy has one. ``collapsed``: several
    trades share the key, of which the copy can keep one. ``changed``: amount or market differ.
    Nulls equal each other. Both sides meet in one grouping, so null keys need no special join.
    """
    compared = ["usdc_amount", "condition_id"]
    stored = trades.select(*COPY_KEY, F.struct(*compared).alias("stored"))
    copy = latest_trade_versions(versions).select(*COPY_KEY, F.struct(*compared).alias("copy"))
    keys = (stored.unionByName(copy, allowMissingColumns=True).groupBy(*COPY_KEY)
            .agg(F.count("stored").alias("stored_fills"), F.sum("stored.usdc_amount").alias("stored_usdc"),
                 F.max("stored").alias("stored"), F.max("copy").alias("copy")))
    status = (F.when(F.col("copy").isNull(), "missing")
              .when(F.col("stored_fills") == 0, "orphan")
              .when(F.col("stored_fills") > 1, "collapsed")
              .when(~F.col("stored").eqNullSafe(F.col("copy")), "changed"))
    return (keys.withColumn("status", status).filter("status IS NOT NULL")
            .select(*COPY_KEY, "status", "stored_fills", "stored_usdc", F.col("copy.usdc_amount").alias("copy_usdc")))


def missing_fills(trades: DataFrame, differences: DataFrame) -> DataFrame:
    """The stored trades whose key :func:`reconcile_analytic_copy` reports as missing."""
    lost = differences.filter("status = 'missing'").select(*[F.col(c).alias(f"_{c}") for c in COPY_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COPY_KEY]
    return trades.join(lost, same, "left_semi")
