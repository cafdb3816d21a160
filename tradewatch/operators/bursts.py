"""Bursts of trading: runs of a wallet's trades without a long pause between them.

A part of a burst is an interval with its counts, and parts from anywhere can be joined as long as the
pauses between them are short. So bursts can be built from single trades, from the bursts of each day,
and from those known before together with those of a new batch, all with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.operators.stats import exact_sum

PAUSE_MINUTES = 30
BURSTS = "maker string, started_at timestamp, ended_at timestamp, trades long, market_ids array<string>, usdc decimal(38,18)"


def joined_parts(parts: DataFrame, *within: str | Column, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Join the parts of each maker whose pauses are shorter than ``pause_minutes``; ``within`` keeps
    those apart that differ in these columns."""
    group = ["maker", *within]
    order = Window.partitionBy(*group).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("started_at") - F.unix_micros(reached)
    new = F.when(pause < pause_minutes * 60_000_000, 0).otherwise(1)
    numbered = parts.withColumn("_new", new).withColumn("_burst", F.sum("_new").over(order))
    return numbered.groupBy(*group, "_burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("trades").alias("trades"),
        F.array_distinct(F.flatten(F.collect_set("market_ids"))).alias("market_ids"),
        exact_sum("usdc").alias("usdc")).select("maker", "started_at", "ended_at", "trades", "market_ids", "usdc")


def burst_parts(trades: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Bursts of ``trades`` within each hour, so that a very active maker is spread over many tasks.

    Trades of one maker and instant are summed up before. Rows without maker or time are left out.
    """
    moments = (trades.filter(F.col("maker").isNotNull() & F.col("traded_at").isNotNull())
               .groupBy("maker", "traded_at").agg(F.count(F.lit(1)).alias("trades"), F.collect_set("condition_id").alias("market_ids"),
                                                  exact_sum("usdc_amount").alias("usdc"))
               .select("maker", F.col("traded_at").alias("started_at"), F.col("traded_at").alias("ended_at"), "trades", "market_ids", "usdc",
                       F.date_trunc("hour", "traded_at").alias("_hour")))
    return joined_parts(moments, "_hour", pause_minutes=pause_minutes)


def finished_bursts(bursts: DataFrame) -> DataFrame:
    """Joined bursts as report rows."""
    return bursts.select("maker", "started_at", "ended_at", F.col("trades").alias("trade_count"),
                         F.size("market_ids").cast("long").alias("markets"),
                         F.coalesce(F.col("usdc").cast("double"), F.lit(0.0)).alias("total_usdc"))


def trading_bursts(trades: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Per maker and burst: first and last trade time, trades, distinct markets and dollars.

    A pause of exactly ``pause_minutes`` starts a new burst.
    """
    return finished_bursts(joined_parts(burst_parts(trades, pause_minutes), pause_minutes=pause_minutes))
