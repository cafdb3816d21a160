"""Replays of history: what the rules would have said on each day, had they run then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import SCORING, ScoringConfig
from tradewatch.functions.columns import MICROS_PER_DAY, round4, safe_ratio
from tradewatch.operators.rules import factor_columns, rule_score
from tradewatch.operators.stats import timing_tier, with_market_ends

BEFORE = (Window.unboundedPreceding, Window.currentRow)


def first_alerts(trades: DataFrame, wallets: DataFrame, markets: DataFrame,
                 config: ScoringConfig = SCORING) -> DataFrame:
    """Per wallet, the first UTC day on which the documented rules reach ``config.rules_fire``.

    A day's score sees only trades up to the end of that day. Trades without a time count nowhere,
    and wallets whose score never reaches the line give no row. ``usdc_before`` includes the day
    itself. Trades are reduced to one row per maker, market and day, and every figure of a day is a
    running total over those, so no day rereads the days before it. This relies on amounts never
    being negative, which the loads ensure: a market's volume then only grows.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("traded_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    timed = (trades.filter(F.col("maker").isNotNull() & F.col("traded_at").isNotNull())
             .select("maker", "condition_id", "usdc_amount", "traded_at", day.alias("day")))
    per_market = (
        with_market_ends(timed, markets)
        .groupBy("maker", "condition_id", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("usdc_amount").alias("usdc"),
             F.max("usdc_amount").alias("largest"), F.min("traded_at").alias("first_at"),
             F.max(timing_tier(F.col("end_time"), F.col("traded_at"))).alias("timing")))
    of_market = Window.partitionBy("maker", "condition_id").orderBy("day")
    is_market = F.col("condition_id").isNotNull()
    per_day = (
        per_market
        .withColumn("volume", F.when(is_market, F.sum("usdc").over(of_market.rowsBetween(*BEFORE))))
        .withColumn("new", is_market & (F.row_number().over(of_market) == 1))
        .groupBy("maker", "day")
        .agg(F.sum("rows").alias("rows"), F.sum("usdc").alias("usdc"), F.max("largest").alias("largest"),
             F.min("first_at").alias("first_at"), F.max("timing").alias("timing"),
             F.max("volume").alias("volume"), F.count_if("new").alias("new")))
    so_far = Window.partitionBy("maker").orderBy("day").rowsBetween(*BEFORE)
    later = Window.partitionBy("maker").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    zero = F.lit(0.0)
    days = per_day.select(
        F.col("maker").alias("address"), "day",
        F.sum("rows").over(so_far).alias("trade_count"),
        F.sum("new").over(so_far).alias("unique_markets"),
        F.min("first_at").over(so_far).alias("first_trade_at"),
        F.max("timing").over(so_far).alias("timing"),
        F.coalesce(F.max("largest").over(so_far), zero).alias("max_trade_usdc"),
        F.coalesce(F.max("volume").over(so_far), zero).alias("top_volume"),
        F.coalesce(F.sum("usdc").over(so_far), zero).alias("usdc_before"),
        F.coalesce(F.sum("usdc").over(later), zero).alias("usdc_after"))
    kept = ["address", "day", "trade_count", "usdc_before", "usdc_after"]
    scored = (
        days.join(wallets.select("address", "first_deposit_at"), "address")
        .select(*kept, *factor_columns(F.col("timing"), safe_ratio(F.col("top_volume"), F.col("usdc_before"))))
        .select(*kept, round4(rule_score(config)).alias("insider_score"))
        .filter(F.col("insider_score") >= config.rules_fire))
    first = scored.groupBy("address").agg(
        F.min(F.struct("day", "insider_score", "trade_count", "usdc_before", "usdc_after")).alias("f"))
    return first.select("address", F.col("f.day").alias("alert_day"), "f.insider_score", "f.trade_count",
                        "f.usdc_before", "f.usdc_after")
