"""What alerts and scores are worth to an investigator."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.stats import exact_sum


def alert_cases(alerts: DataFrame, wallets: DataFrame, trades: DataFrame) -> DataFrame:
    """One case per wallet with critical alerts: its alerts, its scores, and its trades since the first.

    Copies of an alert count once. A score that isn't a number is ignored.
    """
    critical = (alerts.filter("type = 'critical'")
                .select(F.lower(F.trim(F.col("data")["wallet"])).alias("wallet"), "message", "timestamp",
                        F.array_sort(F.map_entries("data")).alias("data"), F.col("data")["score"].alias("score"))
                .filter("wallet IS NOT NULL").distinct())
    cases = critical.groupBy("wallet").agg(
        F.min("timestamp").alias("first_alert_at"), F.max("timestamp").alias("last_alert_at"), F.count(F.lit(1)).alias("alert_count"),
        F.max(F.col("score").try_cast("decimal(38,18)")).cast("double").alias("peak_score"))
    since = (trades.select(F.col("maker").alias("wallet"), "traded_at", "usdc_amount")
             .join(cases.select("wallet", "first_alert_at"), "wallet").filter("traded_at > first_alert_at")
             .groupBy("wallet").agg(F.count(F.lit(1)).alias("trades_since"), exact_sum("usdc_amount").cast("double").alias("usdc_since")))
    scores = wallets.select(F.col("address").alias("wallet"), F.col("global_score").alias("current_score"))
    return cases.join(scores, "wallet", "left").join(since, "wallet", "left").select(
        "wallet", "first_alert_at", "last_alert_at", "alert_count", "peak_score", "current_score",
        F.coalesce("trades_since", F.lit(0)).cast("long").alias("trades_since"), F.coalesce("usdc_since", F.lit(0.0)).alias("usdc_since"))


def calibrate_scores(wallets: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per distinct global score: ``wallets``, ``known_bad`` among them, and ``calibrated``, the share of
    known-bad wallets smoothed so that it never falls as the score rises (isotonic regression).

    Only one weighted point for each distinct score is fitted. Wallets without a score don't take part.
    """
    clean = F.lower(F.trim("address"))
    bad = watchlist.select(clean.alias("name"), F.lit(1).alias("bad")).distinct()
    points = (wallets.filter(F.col("global_score").isNotNull()).select("global_score", clean.alias("name")).join(bad, "name", "left")
              .groupBy("global_score").agg(F.count(F.lit(1)).alias("wallets"), F.count("bad").alias("known_bad"))
              .withColumn("share", F.col("known_bad") / F.col("wallets")).withColumn("weight", F.col("wallets").cast("double"))
              .withColumn("score", array_to_vector(F.array("global_score"))))
    if points.isEmpty():
        return points.select("global_score", "wallets", "known_bad", F.col("share").alias("calibrated"))
    model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="calibrated").fit(points)
    return model.transform(points).select("global_score", "wallets", "known_bad", "calibrated")
