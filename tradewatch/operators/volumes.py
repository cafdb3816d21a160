"""Trading volumes with all subtotals, and percentiles from sketches that merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.stats import exact_sum

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SUMMARIES = "metric string, feed string, day date, value_count long, sketch binary"


def feed_name() -> Column:
    """The feed that a trade came by; null if its block says neither."""
    return F.when(F.col("block_number") == 0, "historical").when(F.col("block_number") > 0, "live")


def volume_report(trades: DataFrame) -> DataFrame:
    """Trades, distinct makers and dollars by day, feed and market, with every subtotal.

    ``by_day``, ``by_feed`` and ``by_market`` tell which columns a row is grouped by; the others are null, as
    are values that are missing. Trades are first summed per day, feed, market and maker, so the eight
    groupings multiply these sums and not the trades.
    """
    names = ["day", "feed", "condition_id"]
    fine = (trades.select(F.to_date("traded_at").alias("day"), feed_name().alias("feed"), "condition_id", "maker", "usdc_amount")
            .groupBy(*names, "maker").agg(F.count(F.lit(1)).alias("trades"), exact_sum("usdc_amount").alias("usdc")))
    return fine.cube(*names).agg(
        *[(F.grouping(name) == 0).alias(f"by_{short}") for name, short in zip(names, ("day", "feed", "market"))],
        F.sum("trades").alias("trade_count"), F.count_distinct("maker").alias("wallets"),
        F.coalesce(F.sum("usdc").cast("double"), F.lit(0.0)).alias("total_usdc")).select(
        "by_day", "by_feed", "by_market", *names, "trade_count", "wallets", "total_usdc")


def daily_summaries(trades: DataFrame, wallets: DataFrame, size: int = 800) -> DataFrame:
    """A KLL sketch of trade sizes and one of the makers' stored scores for each feed and day.

    ``size`` bounds a sketch; with 800 the rank of a quantile is off by about 0.4 %. Trades without
    feed or day, and null values, don't count.
    """
    scores = wallets.select(F.col("address").alias("maker"), F.col("global_score").alias("score"))
    values = (trades.select("maker", "usdc_amount", feed_name().alias("feed"), F.to_date("traded_at").alias("day"))
              .filter("feed IS NOT NULL AND day IS NOT NULL").join(scores, "maker", "left"))
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).alias("value")) for name, c in (("usdc", "usdc_amount"), ("score", "score"))])
    return (values.select("feed", "day", F.inline(pairs)).filter("value IS NOT NULL").groupBy("metric", "feed", "day")
            .agg(F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("value", F.lit(size)).alias("sketch")))


def percentiles(summaries: DataFrame, size: int = 800) -> DataFrame:
    """Median, 90th and 99th percentile of each metric and feed per day, and over all days (``day`` null)."""
    whole = summaries.groupBy("metric", "feed").agg(
        F.lit(None).cast("date").alias("day"), F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch"))
    return summaries.unionByName(whole).select(
        "metric", "feed", "day", "value_count",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
