"""What wallets would have gained on their entries by the end of the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.ingest import fills_to_trades
from tradewatch.operators.stats import exact_sum


def entry_gains(fills: DataFrame, outcome_tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Per maker: ``fills``, ``bought_usdc``, ``sold_usdc`` and ``gain_usdc``.

    ``fills`` are loadable fill logs with decoded fields and block time. Each counts once, if its price is above 0
    and its token's market had not ended. A token's closing price is that of its last such fill. The gain is the
    move from entry to closing price times the shares, against the maker when it sold. The last fill of
    a token is a grouped maximum, combined before the shuffle, so busy tokens gather nowhere; its price is
    joined back by token, which adaptive execution splits where a token is busy.
    """
    rows = fills_to_trades(fills.dropDuplicates(["tx_hash", "log_index"]), keep=("maker_asset_id",))
    ends = (outcome_tokens.select("asset_id", "condition_id").join(markets.select("condition_id", "end_time"), "condition_id")
            .select("asset_id", "end_time"))
    counted = rows.filter("price > 0").join(ends, "asset_id").filter(F.col("traded_at") <= F.col("end_time"))
    last = F.struct("traded_at", "block_number", F.col("log_index").try_cast("decimal(38,0)"), "tx_hash")
    closing = counted.groupBy("asset_id").agg(F.max_by("price", last).alias("closing"))
    side = F.when(F.col("maker_asset_id") == "0", 1).otherwise(-1)  # a maker that gave cash bought
    gained = counted.join(closing, "asset_id").select(
        "maker", F.when(side == 1, F.col("usdc_amount")).alias("bought"), F.when(side == -1, F.col("usdc_amount")).alias("sold"),
        (side * F.col("usdc_amount") / F.col("price") * (F.col("closing") - F.col("price"))).alias("gain"))
    return gained.groupBy("maker").agg(
        F.count(F.lit(1)).alias("fills"),
        *[F.coalesce(exact_sum(c).cast("double"), F.lit(0.0)).alias(f"{c}_usdc") for c in ("bought", "sold", "gain")])
