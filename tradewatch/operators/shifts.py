"""Days on which a wallet's trading volume shifts lastingly, by cumulative sums (Page, 1954)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.stats import exact_sum

FOUND = "array<struct<day:date,direction:string,day_usdc:double>>"


def volume_shifts(trades: DataFrame, slack: float = 0.5, limit: float = 5.0, clip: float = 3.0) -> DataFrame:
    """``(maker, day, direction, day_usdc, mean_usdc)`` for every shift found.

    A maker's dollars are taken for each day from its first trade to the last day of all trades, 0 where it
    didn't trade, as distances from its mean in standard deviations, limited to ``clip`` so that one large
    day doesn't count as a shift. Two sums add up what exceeds ``slack`` upwards and downwards; one that
    passes ``limit`` marks the day, and both start again. Trades are summed per maker and day before
    they meet, so what one maker gathers is bounded by the number of days.
    """
    daily = (trades.filter(F.col("maker").isNotNull() & F.col("traded_at").isNotNull())
             .groupBy("maker", F.to_date("traded_at").alias("day"))
             .agg(F.coalesce(exact_sum("usdc_amount").cast("double"), F.lit(0.0)).alias("usdc")))
    last = daily.agg(F.max("day")).first()[0]
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "usdc"))).alias("by_day")
    days = F.sequence(F.col("first"), F.lit(last).cast("date"), F.expr("interval 1 day"))
    own = (daily.groupBy("maker").agg(F.min("day").alias("first"), by_day)
           .select("maker", F.transform(days, lambda d: F.struct(d.alias("day"), F.coalesce(F.col("by_day")[d], F.lit(0.0)).alias("usdc"))).alias("days"))
           .withColumn("mean", F.aggregate("days", F.lit(0.0), lambda s, d: s + d["usdc"]) / F.size("days"))
           .withColumn("deviation", F.sqrt(F.aggregate("days", F.lit(0.0), lambda s, d: s + F.pow(d["usdc"] - F.col("mean"), 2)) / F.size("days")))
           .filter(F.array_min("days.usdc") < F.array_max("days.usdc")))  # rounding can leave equal days a deviation above 0

    def follow(state, d):
        z = F.greatest(F.lit(-clip), F.least(F.lit(clip), (d["usdc"] - F.col("mean")) / F.col("deviation")))
        rise, fall = F.greatest(F.lit(0.0), state["rise"] + z - slack), F.greatest(F.lit(0.0), state["fall"] - z - slack)
        over = (rise > limit) | (fall > limit)
        found = F.struct(d["day"].alias("day"), F.when(rise > limit, "up").otherwise("down").alias("direction"), d["usdc"].alias("day_usdc"))
        return F.struct(F.when(over, 0.0).otherwise(rise).alias("rise"), F.when(over, 0.0).otherwise(fall).alias("fall"),
                        F.when(over, F.concat(state["found"], F.array(found))).otherwise(state["found"]).cast(FOUND).alias("found"))

    start = F.struct(F.lit(0.0).alias("rise"), F.lit(0.0).alias("fall"), F.array().cast(FOUND).alias("found"))
    return own.select("maker", F.col("mean").alias("mean_usdc"), F.inline(F.aggregate("days", start, follow)["found"])).select(
        "maker", "day", "direction", "day_usdc", "mean_usdc")
