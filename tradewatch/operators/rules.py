"""Rule scoring: five tiered factors, the weighted rule score, the blend with the model score,
and the reasons behind it. Every step is a column expression over a per-wallet row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.config import (
    CONCENTRATION_FLOOR, CONCENTRATION_TIERS, MARKET_COUNT_FLOOR, MARKET_COUNT_SINGLE, MARKET_COUNT_TIERS,
    SCORING, TRADE_SIZE_FLOOR, TRADE_SIZE_TIERS, WALLET_AGE_FLOOR, WALLET_AGE_TIERS, WALLET_AGE_UNKNOWN,
    ScoringConfig,
)
from tradewatch.functions.columns import at_least_tiers, at_most_tiers, days_between_floor, round4

FACTOR_COLUMNS = ["timing_factor", "concentration_factor", "size_factor", "age_factor", "market_factor"]


def concentration_factor(share: Column) -> Column:
    """Tier of a concentration share: >= 0.95, 0.8, 0.5 score 1.0, 0.8, 0.4; else 0.05."""
    return at_least_tiers(share, CONCENTRATION_TIERS, CONCENTRATION_FLOOR)


def size_factor(max_trade: Column) -> Column:
    """Tier of the largest trade: >= $20,000, $5,000, $1,000 score 1.0, 0.7, 0.3; else 0.05."""
    return at_least_tiers(max_trade, TRADE_SIZE_TIERS, TRADE_SIZE_FLOOR)


def age_factor(age_days: Column) -> Column:
    """Tier of the funding-to-first-trade age: unknown 0.4; <= 1, 7, 30 days 1.0, 0.75, 0.35."""
    return F.when(age_days.isNull(), F.lit(WALLET_AGE_UNKNOWN)).otherwise(
        at_most_tiers(age_days, WALLET_AGE_TIERS, WALLET_AGE_FLOOR))


def market_factor(unique_markets: Column) -> Column:
    """Tier of the distinct market count: one 1.0; <= 3 0.7; <= 10 0.3; else 0.05."""
    return F.when(unique_markets == 1, F.lit(MARKET_COUNT_SINGLE)).otherwise(
        at_most_tiers(unique_markets, MARKET_COUNT_TIERS, MARKET_COUNT_FLOOR))


def factor_columns(timing: Column, share: Column) -> list[Column]:
    """The five factors of a row that carries wallet statistics and ``first_deposit_at``."""
    age_days = days_between_floor(F.col("first_trade_at"), F.col("first_deposit_at"))
    return [
        timing.cast("double").alias("timing_factor"),
        concentration_factor(share).alias("concentration_factor"),
        size_factor(F.col("max_trade_usdc")).alias("size_factor"),
        age_days.alias("age_days"),
        age_factor(age_days).alias("age_factor"),
        market_factor(F.col("unique_markets")).alias("market_factor"),
    ]


def rule_factors(stats: DataFrame, wallets: DataFrame, timing: Column | None = None,
                 share: Column | None = None, config: ScoringConfig = SCORING) -> DataFrame:
    """Five factors per registered wallet that has statistics (an inner join on address), with
    the wallet's stored model score beside them.

    ``timing`` defaults to the constant the scoring code uses; ``share`` to the largest
    trade's share of volume. ``stats`` may carry extra columns (such as documented timing)
    for those expressions.
    """
    timing = F.lit(config.coded_timing) if timing is None else timing
    share = F.col("concentration") if share is None else share
    joined = wallets.select("address", "first_deposit_at", F.col("anomaly_score").alias("stored_anomaly_score")).join(
        stats.withColumnRenamed("maker", "address"), "address")
    return joined.select("address", "trade_count", "unique_markets", "max_trade_usdc", "total_usdc",
                         "first_trade_at", "first_deposit_at", "stored_anomaly_score",
                         *factor_columns(timing, share))


def rule_score(config: ScoringConfig = SCORING) -> Column:
    """Unrounded weighted sum of the five factors."""
    w = config.weights
    return (F.lit(w.timing) * F.col("timing_factor") + F.lit(w.concentration) * F.col("concentration_factor")
            + F.lit(w.size) * F.col("size_factor") + F.lit(w.age) * F.col("age_factor")
            + F.lit(w.markets) * F.col("market_factor"))


def blend_scores(factors: DataFrame, model_score: Column, config: ScoringConfig = SCORING) -> DataFrame:
    """Rule score, blend with the model score and flag.

    ``insider_score = round4(rule)``; ``global_score = round4(0.6 * rule + 0.4 * model)`` from
    the unrounded rule; ``flagged = global_score >= threshold``.
    """
    rule = rule_score(config)
    blended = (factors.withColumn("_rule", rule)
               .withColumn("anomaly_score", model_score.cast("double"))
               .withColumn("insider_score", round4(F.col("_rule")))
               .withColumn("global_score", round4(F.lit(config.rule_share) * F.col("_rule")
                                                  + F.lit(config.model_share) * F.col("anomaly_score")))
               .withColumn("flagged", F.col("global_score") >= F.lit(config.threshold)))
    return blended.drop("_rule")


def reason_codes() -> Column:
    """Reasons in their fixed order, from factors, market count, largest trade and model score."""
    return F.array_compact(F.array(
        F.when(F.col("timing_factor") >= 0.8, F.lit("timing")),
        F.when(F.col("concentration_factor") >= 0.8, F.lit("concentration")),
        F.when(F.col("age_factor") >= 0.8, F.lit("new_wallet")),
        F.when(F.col("unique_markets") == 1, F.lit("single_market")),
        F.when(F.col("max_trade_usdc") > 5000, F.lit("large_trade")),
        F.when(F.col("anomaly_score") >= 0.85, F.lit("ml_extreme")),
    ))


def explain(scored: DataFrame) -> DataFrame:
    """Add ``verdict_class``, ``reasons`` and a ``verdict`` sentence; the flag plays no part.

    Low scores (global < 0.3 and model < 0.6) are ``low`` with no reasons; otherwise the reasons
    that hold, ``generic`` when none do, ``high`` when global >= 0.8 or model >= 0.9, else
    ``explained``.
    """
    low = (F.col("global_score") < 0.3) & (F.col("anomaly_score") < 0.6)
    reasons = F.when(low, F.array().cast("array<string>")).otherwise(reason_codes())
    staged = scored.withColumn("reasons", reasons)
    verdict_class = (F.when(low, F.lit("low"))
                     .when(F.size("reasons") == 0, F.lit("generic"))
                     .when((F.col("global_score") >= 0.8) | (F.col("anomaly_score") >= 0.9), F.lit("high"))
                     .otherwise(F.lit("explained")))
    staged = staged.withColumn("verdict_class", verdict_class)
    return staged.withColumn("verdict", verdict_text())


def _whole(x: Column) -> Column:
    return F.round(x).cast("long").cast("string")


def verdict_text() -> Column:
    """A sentence for the verdict class and reasons, quoting trade size and model score; a
    generic verdict quotes the stored four-decimal score."""
    phrases = F.array_compact(F.array(
        F.when(F.array_contains("reasons", "timing"), F.lit("traded shortly before the market resolved")),
        F.when(F.array_contains("reasons", "concentration"), F.lit("put nearly all volume into one trade")),
        F.when(F.array_contains("reasons", "new_wallet"), F.lit("was funded just before trading")),
        F.when(F.array_contains("reasons", "single_market"), F.lit("traded a single market")),
        F.when(F.array_contains("reasons", "large_trade"),
               F.concat(F.lit("made a $"), _whole(F.col("max_trade_usdc")), F.lit(" trade"))),
        F.when(F.array_contains("reasons", "ml_extreme"),
               F.concat(F.lit("is a model outlier at "), _whole(F.col("anomaly_score") * 100),
                        F.lit("%"))),
    ))
    return (F.when(F.col("verdict_class") == "low", F.lit("Normal trading pattern."))
            .when(F.col("verdict_class") == "generic",
                  F.concat(F.lit("Elevated score of "), F.format_number(F.col("global_score"), 4),
                           F.lit(" without a single dominant signal.")))
            .otherwise(F.concat(
                F.when(F.col("verdict_class") == "high", F.lit("Highly suspicious: wallet "))
                .otherwise(F.lit("Suspicious: wallet ")),
                F.array_join(phrases, "; "), F.lit("."))))


SCORE_COLUMNS = ["address", *FACTOR_COLUMNS, "insider_score", "anomaly_score", "global_score", "flagged",
                 "verdict_class", "reasons", "verdict", "scored_at"]


def score_wallets(stats: DataFrame, wallets: DataFrame, as_of: datetime, timing: Column | None = None,
                  share: Column | None = None, config: ScoringConfig = SCORING) -> DataFrame:
    """Score every registered wallet with statistics: factors, blend with the stored model score
    (null as 0), flag and explanation, stamped ``scored_at = as_of``.

    Keeps ``unique_markets`` and ``max_trade_usdc`` next to the score columns for reports.
    """
    factors = rule_factors(stats, wallets, timing, share, config)
    scored = blend_scores(factors, F.coalesce(F.col("stored_anomaly_score"), F.lit(0.0)), config)
    explained = explain(scored).withColumn("scored_at", F.lit(as_of).cast("timestamp"))
    return explained.select(*SCORE_COLUMNS, "unique_markets", "max_trade_usdc", "trade_count")
