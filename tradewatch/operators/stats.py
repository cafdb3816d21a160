"""Per-wallet trading statistics, market shares, entry timing and the model features.

All wallet-level figures come from one per-(maker, market) aggregate. Its map-side partial step
collapses a very active maker to one row per market per task before the shuffle, and its second
level turns exact distinct-market counts into a plain count, with no per-wallet set in memory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.config import ENTRY_TIMING_FLOOR, ENTRY_TIMING_TIERS
from tradewatch.functions.columns import MICROS_PER_HOUR, days_between_trunc, safe_ratio


def exact_sum(amount: str) -> Column:
    """A sum of dollars as a decimal, so that it doesn't depend on the order of rows."""
    return F.sum(F.col(amount).try_cast("decimal(38,18)"))


MAKER_MARKETS = ("maker string, condition_id string, rows long, amounts long, max_usdc double, "
                 "sum_usdc decimal(38,18), first_at timestamp, last_at timestamp")


def maker_markets(trades: DataFrame) -> DataFrame:
    """One row per (maker, market): rows, amount count, largest, sum, first and last trade time.

    Rows with a null market form their own group (``condition_id`` null), which counts toward
    the maker's totals but is not a market.
    """
    return (trades.filter(F.col("maker").isNotNull())
            .groupBy("maker", "condition_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("usdc_amount").alias("amounts"),
                 F.max("usdc_amount").alias("max_usdc"),
                 exact_sum("usdc_amount").alias("sum_usdc"),
                 F.min("traded_at").alias("first_at"),
                 F.max("traded_at").alias("last_at")))


def merged_maker_markets(parts: DataFrame) -> DataFrame:
    """The :func:`maker_markets` rows of all trades, from those of parts of them."""
    return (parts.groupBy("maker", "condition_id")
            .agg(F.sum("rows").alias("rows"), F.sum("amounts").alias("amounts"), F.max("max_usdc").alias("max_usdc"),
                 F.sum("sum_usdc").cast("decimal(38,18)").alias("sum_usdc"), F.min("first_at").alias("first_at"),
                 F.max("last_at").alias("last_at")))


def wallet_markets(per_market: DataFrame) -> DataFrame:
    """:func:`maker_markets` rows under the names of a report."""
    return per_market.select("maker", "condition_id", F.col("rows").alias("trade_count"),
                             F.col("sum_usdc").cast("double").alias("total_usdc"), F.col("max_usdc").alias("max_trade_usdc"),
                             F.col("first_at").alias("first_trade_at"), F.col("last_at").alias("last_trade_at"))


def maker_totals(per_market: DataFrame) -> DataFrame:
    """Per maker, the totals that its statistics and market shares are made of, from
    :func:`maker_markets` rows."""
    in_market = F.col("condition_id").isNotNull()
    return per_market.groupBy("maker").agg(
        F.sum("rows").alias("trade_count"),
        F.count("condition_id").alias("unique_markets"),
        F.max("max_usdc").alias("_max"),
        F.sum("sum_usdc").cast("double").alias("_sum"),
        F.sum("amounts").alias("_amounts"),
        F.min("first_at").alias("first_trade_at"),
        F.max(F.when(in_market, F.coalesce(F.col("sum_usdc").cast("double"), F.lit(0.0)))).alias("_top_volume"),
        F.max(F.when(in_market, F.col("rows"))).alias("_top_rows"))


def volume_share() -> Column:
    """The top market's share of a maker's dollar volume, from :func:`maker_totals` columns."""
    return safe_ratio(F.coalesce("_top_volume", F.lit(0.0)), F.coalesce("_sum", F.lit(0.0))).alias("volume_share")


def count_share() -> Column:
    """The most-traded market's share of a maker's rows, from :func:`maker_totals` columns."""
    return (F.when(F.col("_top_rows").isNull(), F.lit(0.0))
            .otherwise(F.col("_top_rows") / F.col("trade_count")).alias("count_share"))


def finish_stats(totals: DataFrame, *more: Column) -> DataFrame:
    """Statistic columns from per-maker totals ``trade_count``, ``unique_markets``, ``_max``,
    ``_sum``, ``_amounts`` and ``first_trade_at``, and the columns ``more`` of these totals."""
    max_usdc = F.coalesce(F.col("_max"), F.lit(0.0))
    total = F.coalesce(F.col("_sum"), F.lit(0.0))
    return totals.select(
        "maker",
        F.col("trade_count").cast("long").alias("trade_count"),
        F.col("unique_markets").cast("long").alias("unique_markets"),
        max_usdc.alias("max_trade_usdc"),
        total.alias("total_usdc"),
        "first_trade_at",
        safe_ratio(max_usdc, total).alias("concentration"),
        F.col("_amounts").cast("long").alias("amount_count"),
        *more,
    )


STAT_COLUMNS = ["maker", "trade_count", "unique_markets", "max_trade_usdc", "total_usdc",
                "first_trade_at", "concentration"]


def wallet_stats(trades: DataFrame) -> DataFrame:
    """Per non-null maker: rows, distinct non-null markets ('0' included), largest trade, volume,
    first trade time and ``concentration = largest / volume`` (0 when volume is not positive).

    Every stored row counts, so a fill stored by both feeds counts twice.
    """
    return finish_stats(maker_totals(maker_markets(trades))).select(*STAT_COLUMNS)


def wallet_stats_approx(trades: DataFrame, log2_slots: int = 12) -> DataFrame:
    """:func:`wallet_stats` in one aggregation, with a HyperLogLog distinct-market count.

    The sketch of a wallet grows with its markets up to ``2 ** log2_slots`` slots, so a single shuffle
    serves any number of markets and the many wallets with few markets stay small.
    """
    agg = (trades.filter(F.col("maker").isNotNull()).groupBy("maker").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("condition_id", log2_slots)).alias("unique_markets"),
        F.max("usdc_amount").alias("_max"),
        exact_sum("usdc_amount").cast("double").alias("_sum"),
        F.count("usdc_amount").alias("_amounts"),
        F.min("traded_at").alias("first_trade_at")))
    return finish_stats(agg).select(*STAT_COLUMNS)


def market_concentration(trades: DataFrame) -> DataFrame:
    """Per maker: its top market's share of dollar volume and its most-traded market's share of
    its rows. Rows without a market count in the totals only."""
    return maker_totals(maker_markets(trades)).select("maker", volume_share(), count_share())


UNKNOWN_MARKET = "0"


def with_market_ends(trades: DataFrame, markets: DataFrame, parts: int = 16) -> DataFrame:
    """``trades`` with their market's ``end_time``, null where the market is unknown.

    Each market is entered ``parts`` times and its trades are dealt among these, so that no task gets all
    trades of a busy market, in the join or in a grouping after it.
    """
    ends = markets.select("condition_id", "end_time", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("_part"))
    dealt = trades.withColumn("_part", F.pmod(F.xxhash64("maker", "traded_at"), F.lit(parts).cast("long")))
    return dealt.join(ends, ["condition_id", "_part"], "left").drop("_part")


def timing_tier(end_time: Column, traded_at: Column) -> Column:
    """Timing tier of one trade by its lead, the time from the trade to its market's end."""
    lead = F.unix_micros(end_time) - F.unix_micros(traded_at)
    tier = F.lit(ENTRY_TIMING_FLOOR)
    for hours, factor in reversed(ENTRY_TIMING_TIERS):
        tier = F.when((lead >= 0) & (lead < F.lit(hours * MICROS_PER_HOUR)), F.lit(factor)).otherwise(tier)
    return tier


def entry_timing(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Per maker, the strongest timing tier over its trades.

    A trade's lead is its market's end time minus the trade time: under 2 hours scores 1.0,
    under 12 hours 0.8, under 48 hours 0.5; anything else (after the end, unknown market or end
    time) 0.05. Many trades have the unknown market '0'. It matches nothing, so its rows get join keys
    of their own, which spread over all tasks; busy markets are left to adaptive skew handling.
    """
    ends = markets.filter(F.col("condition_id") != UNKNOWN_MARKET).select(
        F.col("condition_id").alias("_market"), "end_time")
    spread = F.concat(F.lit(f"{UNKNOWN_MARKET} "), F.xxhash64("maker", "traded_at").cast("string"))
    market = F.when(F.col("condition_id") != UNKNOWN_MARKET, F.col("condition_id")).otherwise(spread)
    joined = (trades.filter(F.col("maker").isNotNull())
              .select("maker", market.alias("_market"), "traded_at")
              .join(ends, "_market", "left"))
    return joined.groupBy("maker").agg(
        F.max(timing_tier(F.col("end_time"), F.col("traded_at"))).alias("timing_factor"))


FEATURE_COLUMNS = ["trade_count", "unique_markets", "max_trade", "total_volume", "avg_trade",
                   "concentration", "wallet_age_days"]


def wallet_features_from(per_market: DataFrame, wallets: DataFrame, as_of: datetime,
                         documented: bool = False) -> DataFrame:
    """The seven model features from :func:`maker_markets` rows (see :func:`wallet_features`)."""
    stats = finish_stats(maker_totals(per_market), count_share())
    deposits = wallets.select(F.col("address").alias("maker"), "first_deposit_at")
    age = days_between_trunc(F.lit(as_of).cast("timestamp"), F.col("first_deposit_at"))
    features = stats.join(deposits, "maker", "left").select(
        "maker", "trade_count", "unique_markets",
        F.col("max_trade_usdc").alias("max_trade"),
        F.col("total_usdc").alias("total_volume"),
        F.when(F.col("amount_count") > 0, F.col("total_usdc") / F.col("amount_count"))
        .otherwise(F.lit(0.0)).alias("avg_trade"),
        F.col("count_share" if documented else "concentration").alias("concentration"),
        F.coalesce(F.greatest(age, F.lit(0).cast("long")), F.lit(0).cast("long")).alias("wallet_age_days"))
    return features.select("maker", *FEATURE_COLUMNS)


def wallet_features(trades: DataFrame, wallets: DataFrame, as_of: datetime,
                    documented: bool = False) -> DataFrame:
    """Seven model features for every maker of ``trades``, registered or not.

    Trade count, distinct markets, largest trade, volume, mean trade, concentration (the
    largest trade's share, or with ``documented`` the top market's share of rows) and wallet age:
    whole days from first deposit to ``as_of``, at least 0, and 0 when unknown.
    """
    return wallet_features_from(maker_markets(trades), wallets, as_of, documented)
