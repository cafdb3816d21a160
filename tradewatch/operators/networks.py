"""Wallets linked by money or by timing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.config import CHAIN, ChainConfig
from tradewatch.operators.reports import flagged_set
from tradewatch.operators.stats import UNKNOWN_MARKET
from tradewatch.session import new_run_dir


def transfer_links(transfer_pages: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """``(address, other)`` in both directions for every two addresses between which cash moved."""
    moved = (transfer_pages
             .filter((F.lower("token") == F.lit(chain.cash_token.lower())) & (F.col("category") == F.lit("erc20")))
             .select(F.explode("result.transfers").alias("t"))
             .select(F.lower("t.from").alias("one"), F.lower("t.to").alias("two"))
             .filter("one != two").select(F.least("one", "two").alias("address"), F.greatest("one", "two").alias("other"))
             .distinct())
    return moved.union(moved.select("other", "address"))


def suspicion_spread(links: DataFrame, wallets: DataFrame, follow: float = 0.85, change: float = 1e-4) -> DataFrame:
    """Personalised PageRank from the flagged wallets: ``(address, seed, links, suspicion)``.

    A walk starts at a random flagged wallet, follows a random link with probability ``follow``, and
    otherwise, or where there is no link, starts again. ``suspicion`` is the share of steps it spends at an
    address; addresses that no link connects to a seed have none and are left out.

    The shares are ``y / sum(y)`` with ``y = start + follow * (y spread over links)``. Links go both ways,
    so Chebyshev steps solve this in far fewer rounds than repeating the walk. Every round is one
    join and one grouped sum over the links, written to the shared folder, and only the largest relative
    change comes back. Rounds end when no value changes by more than the share ``change``.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "suspicion")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    counts = links.groupBy("address").agg(F.count(F.lit(1)).alias("links"))
    edges = kept(links.join(counts, "address"), "links")
    seeds = flagged_set(wallets).select(F.lower("address").alias("address")).filter("address is not null").distinct()
    now = kept(seeds.select("address", F.lit(1.0).alias("start"), F.lit(1.0).alias("value"), F.lit(0.0).alias("before")), "round-0")
    step, turn, moved = 1.0, 0, math.inf
    while moved > change:
        turn += 1
        step = 2 / (2 - follow**2) if turn == 2 else 1 / (1 - follow**2 * step / 4) if turn > 2 else 1.0
        spread = edges.join(now.select("address", "value"), "address").select(
            F.col("other").alias("address"), (F.col("value") * follow / F.col("links")).alias("inflow"))
        own = now.select("address", F.lit(0.0).alias("inflow"), "start", "value", "before")
        summed = own.unionByName(spread, allowMissingColumns=True).groupBy("address").agg(
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("inflow", "start", "value", "before")])
        target = F.col("start") + F.col("inflow")
        now = kept(summed.select("address", "start", (step * (target - F.col("before")) + F.col("before")).alias("value"),
                                 F.col("value").alias("before")), f"round-{turn}")
        largest = now.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.abs("value"))).first()[0]
        moved = 0.0 if largest is None else largest
    total = now.agg(F.sum("value")).first()[0]
    return now.join(counts, "address", "left").select(
        "address", (F.col("start") > 0).alias("seed"), F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        (F.col("value") / F.lit(total)).alias("suspicion"))


def coordinated_wallets(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """Pairs of makers that traded one known market within ``seconds`` of each other:
    ``(wallet_a, wallet_b, markets, meetings, first_met_at)``.

    Trades of one maker at one instant are counted first. Time is cut into buckets of ``seconds``; the earlier
    trade of a pair is entered in its own bucket and the next, the later one in its own only, so each
    pair meets in exactly one bucket and a busy market is spread over its buckets.
    """
    moments = (trades.filter((F.col("condition_id") != UNKNOWN_MARKET) & F.col("maker").isNotNull() & F.col("traded_at").isNotNull())
               .groupBy("condition_id", "maker", F.unix_micros("traded_at").alias("at")).agg(F.count(F.lit(1)).alias("n")))
    width = seconds * 1_000_000
    bucket = F.floor(F.col("at") / width)
    later = moments.select("condition_id", bucket.alias("bucket"), F.col("maker").alias("maker_2"), F.col("at").alias("at_2"),
                           F.col("n").alias("n_2"))
    earlier = moments.withColumn("bucket", F.explode(F.array(bucket, bucket + 1)))
    met = earlier.join(later, ["condition_id", "bucket"]).filter(
        (F.col("maker") != F.col("maker_2")) & (F.col("at_2") - F.col("at") <= width)
        & ((F.col("at") < F.col("at_2")) | ((F.col("at") == F.col("at_2")) & (F.col("maker") < F.col("maker_2")))))
    pair = [F.least("maker", "maker_2").alias("wallet_a"), F.greatest("maker", "maker_2").alias("wallet_b")]
    per_market = met.groupBy(*pair, "condition_id").agg(F.sum(F.col("n") * F.col("n_2")).alias("meetings"), F.min("at").alias("at"))
    return per_market.groupBy("wallet_a", "wallet_b").agg(
        F.count(F.lit(1)).alias("markets"), F.sum("meetings").alias("meetings"),
        F.timestamp_micros(F.min("at")).alias("first_met_at"))
