"""Turning landed history records and raw chain logs into trade rows, with every bad row reported.

History records arrive as text from the history index; chain logs arrive hex-encoded. Both become
rows of the trade layout. Nothing is skipped silently: each input row is accepted, dropped by a
stated rule, or rejected with one reason.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.config import CHAIN, LOADS, ChainConfig
from tradewatch.functions.columns import hex_word_fits_long, hex_word_to_long, with_hex_word_decimal
from tradewatch.operators.ordering import running_total_before
from tradewatch.schemas import TRADE_COLUMNS

# A finite decimal number (sign, digits, fraction, exponent) with optional surrounding spaces.
DECIMAL_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"
# An integer with an optional sign and surrounding spaces.
INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"
# Epoch seconds Spark can hold as a timestamp (years 0001 to 9999).
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799
HEX_TOPIC = r"^0x[0-9a-fA-F]{64}$"
HEX_FILL_DATA = r"^0x[0-9a-fA-F]{320}$"

HISTORY_REJECT_REASONS = ("bad_price", "bad_size", "missing_maker", "missing_taker",
                          "bad_timestamp", "missing_id")
LOG_REJECT_REASONS = ("bad_topics", "bad_data", "amount_overflow", "missing_block")


def _finite(x: Column) -> Column:
    # NaN sorts above infinity in Spark, so this excludes both.
    return F.abs(x) < F.lit(float("inf"))


def parse_epoch_seconds(text: Column) -> Column:
    """Timestamp of integer epoch-seconds text; null when not an integer or out of range."""
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    seconds = F.when(digits != "", digits.try_cast("long"))
    in_range = (seconds >= F.lit(MIN_EPOCH)) & (seconds <= F.lit(MAX_EPOCH))
    return F.when(in_range, F.timestamp_seconds(seconds))


def record_key(record_id: Column) -> list[Column]:
    """``tx_hash`` and ``log_index`` of a history record id: hash, '_', position ('0' if absent)."""
    position = F.split_part(record_id, F.lit("_"), F.lit(2))
    return [F.substring_index(record_id, "_", 1).alias("tx_hash"),
            F.when(F.instr(record_id, "_") > 0, position).otherwise(F.lit("0")).alias("log_index")]


def classify_history(records: DataFrame, min_usdc: float = LOADS.min_history_usdc,
                     documented: bool = False) -> DataFrame:
    """History records with their trade fields parsed and a ``status`` column.

    ``status`` is ``accepted``, ``small`` (worth under ``min_usdc``; dropped, not rejected) or a
    reject reason. Tests run in order: bad price, bad size, then the small-amount rule, then
    missing maker, missing taker, bad timestamp, missing id. ``valid`` marks records that pass
    every validity test whatever their amount.
    """
    price_text = F.regexp_extract(F.coalesce(F.col("price"), F.lit("")), DECIMAL_TEXT, 1)
    price_num = F.when(price_text != "", price_text.try_cast("double"))
    size_text = F.regexp_extract(F.coalesce(F.col("size"), F.lit("")), INTEGER_TEXT, 1)
    size_num = F.when(size_text != "", size_text.try_cast("double"))
    parsed = (records
              .withColumn("_price", price_num)
              .withColumn("_size", size_num)
              .withColumn("_ts", parse_epoch_seconds(F.col("ts_text"))))
    price_ok = F.col("_price").isNotNull() & _finite(F.col("_price"))
    size_ok = F.col("_size").isNotNull() & _finite(F.col("_size"))
    usdc = (F.col("_size") / F.lit(1_000_000.0)) * F.col("_price")
    status = (F.when(~price_ok, "bad_price")
              .when(~size_ok, "bad_size")
              .when(usdc < F.lit(min_usdc), "small")
              .when(F.col("maker_id").isNull(), "missing_maker")
              .when(F.col("taker_id").isNull(), "missing_taker")
              .when(F.col("_ts").isNull(), "bad_timestamp")
              .when(F.col("id").isNull(), "missing_id")
              .otherwise("accepted"))
    valid = (price_ok & size_ok & F.col("maker_id").isNotNull() & F.col("taker_id").isNotNull()
             & F.col("_ts").isNotNull() & F.col("id").isNotNull())
    tx_hash, log_index = record_key(F.col("id"))
    return (parsed
            .withColumn("usdc_amount", usdc)
            .withColumn("status", status)
            .withColumn("valid", valid)
            .withColumn("tx_hash", tx_hash)
            .withColumn("log_index", log_index)
            .withColumn("maker", F.lower("maker_id"))
            .withColumn("taker", F.lower("taker_id"))
            .withColumn("condition_id", F.col("market_id") if documented else F.lit("0"))
            .withColumn("asset_id", F.lit("0"))
            .withColumn("block_number", F.lit(0).cast("long"))
            .withColumn("traded_at", F.col("_ts"))
            .withColumn("price_value", F.col("_price"))
            .drop("_price", "_size", "_ts"))


HISTORY_TRADE_COLUMNS = ["page_id", "position"] + TRADE_COLUMNS


def _as_history_trades(classified: DataFrame) -> DataFrame:
    return classified.withColumn("price", F.col("price_value")).select(*HISTORY_TRADE_COLUMNS)


def normalize_history(records: DataFrame, documented: bool = False) -> DataFrame:
    """Valid history records as trade rows, small ones included.

    The id splits into hash and position ('0' without a separator); addresses are lower-cased;
    ``usdc_amount = (size / 1e6) * price``; block 0. Market and asset are '0' unless
    ``documented``, which keeps the record's own market id.
    """
    classified = classify_history(records, documented=documented)
    return _as_history_trades(classified.filter(F.col("valid")))


def drop_small_trades(history_trades: DataFrame, min_usdc: float = LOADS.min_history_usdc) -> DataFrame:
    """History trades worth at least ``min_usdc`` (exactly the minimum stays)."""
    return history_trades.filter(F.col("usdc_amount") >= F.lit(min_usdc))


def accepted_history(records: DataFrame, min_usdc: float = LOADS.min_history_usdc,
                     documented: bool = False) -> DataFrame:
    """The history trades a load keeps: valid and at least ``min_usdc``."""
    classified = classify_history(records, min_usdc, documented)
    return _as_history_trades(classified.filter(F.col("status") == "accepted"))


def history_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become trades, one reason each; small records are not rejects."""
    classified = classify_history(records)
    return (classified.filter(~F.col("status").isin("accepted", "small"))
            .select("page_id", "position", "id", F.col("status").alias("reason")))


def history_load_counts(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Per page: records, accepted, dropped as small, rejected, and whether it was an error."""
    classified = classify_history(records)
    per_page = classified.groupBy("page_id").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "small").alias("dropped_small"),
        F.count_if(~F.col("status").isin("accepted", "small")).alias("rejected"))
    page_facts = pages.select(
        "page_id",
        F.coalesce(F.size("data.enrichedOrderFilleds").cast("long"), F.lit(0)).alias("records"),
        F.col("data").isNull().alias("has_error"))
    # size() of a null list is -1 when legacy null handling is on; clamp to 0.
    page_facts = page_facts.withColumn("records", F.greatest(F.col("records"), F.lit(0).cast("long")))
    joined = page_facts.join(per_page, "page_id", "left")
    return joined.select(
        "page_id", "records",
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("dropped_small", F.lit(0)).cast("long").alias("dropped_small"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        "has_error")


def history_cursor_filter(records: DataFrame, after: datetime | Column, undated: bool = False) -> DataFrame:
    """Records whose integer timestamp is strictly after ``after``; others are left out. With
    ``undated``, records without a readable timestamp stay, so that they can be reported."""
    ts = parse_epoch_seconds(F.col("ts_text"))
    bound = after if isinstance(after, Column) else F.lit(after).cast("timestamp")
    return records.filter((ts > bound) | ts.isNull() if undated else ts > bound)


def cap_pages(pages: DataFrame, kept: DataFrame, cap: int) -> DataFrame:
    """Page ids a capped backfill takes, visiting pages in ``page_id`` order.

    Pages with null data are skipped (a retry follows them); the visit ends at the first page
    whose record list is empty. A visited page is taken while the pages taken before it hold
    fewer than ``cap`` kept trades, so the last page may overshoot. ``kept`` has one row per
    kept trade with its ``page_id``. A cap of 0 means no cap.
    """
    listed = pages.select(
        "page_id", F.col("data").isNull().alias("_error"),
        F.coalesce(F.size("data.enrichedOrderFilleds"), F.lit(0)).alias("_n"))
    # The page that ends the visit is one scalar, used as a literal bound.
    end = listed.filter(~F.col("_error") & (F.col("_n") <= 0)).agg(F.min("page_id")).first()[0]
    visited = listed.filter(~F.col("_error"))
    if end is not None:
        visited = visited.filter(F.col("page_id") < F.lit(end))
    visited = visited.select("page_id")
    counts = kept.groupBy("page_id").agg(F.count(F.lit(1)).alias("_kept"))
    visited = visited.join(counts, "page_id", "left").fillna(0, ["_kept"])
    if cap <= 0:
        return visited.select("page_id")
    totals = running_total_before(visited, "page_id", "_kept", "_before")
    return totals.filter(F.col("_before") < F.lit(cap)).select("page_id")


# ---------------------------------------------------------------- chain logs


def select_fill_logs(logs: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """Logs of the exchange contract (any letter case) carrying the fill topic."""
    return logs.filter((F.lower("address") == F.lit(chain.exchange.lower()))
                       & (F.lower(F.get(F.col("topics"), 0)) == F.lit(chain.fill_topic.lower())))


def classify_fill_logs(fills: DataFrame) -> DataFrame:
    """Fill logs with a ``reason`` (null when decodable) and, when decodable, the decoded fields.

    Tests run in order: topics (four, each '0x' and 64 hex digits), data ('0x' and five 64-digit
    words), then amounts that must fit a signed long.
    """
    topics_ok = F.size("topics") >= 4
    for i in (1, 2, 3):
        topics_ok = topics_ok & F.coalesce(F.get(F.col("topics"), i).rlike(HEX_TOPIC), F.lit(False))
    data_ok = F.coalesce(F.col("data").rlike(HEX_FILL_DATA), F.lit(False))
    words = {f"_w{k}": F.substring(F.col("data"), 3 + 64 * k, 64) for k in range(5)}
    staged = fills.withColumns(words)
    amounts_ok = hex_word_fits_long(F.col("_w2")) & hex_word_fits_long(F.col("_w3")) & hex_word_fits_long(F.col("_w4"))
    reason = (F.when(~topics_ok, "bad_topics")
              .when(~data_ok, "bad_data")
              .when(~amounts_ok, "amount_overflow"))
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()

    def decoded(c: Column) -> Column:
        return F.when(good, c)

    return (staged
            .withColumn("order_hash", decoded(F.lower(F.get(F.col("topics"), 1))))
            .withColumn("maker", decoded(F.concat(F.lit("0x"), F.lower(F.substring(F.get(F.col("topics"), 2), -40, 40)))))
            .withColumn("taker", decoded(F.concat(F.lit("0x"), F.lower(F.substring(F.get(F.col("topics"), 3), -40, 40)))))
            .transform(lambda d: with_hex_word_decimal(d, "_w0", "_maker_asset"))
            .transform(lambda d: with_hex_word_decimal(d, "_w1", "_taker_asset"))
            .withColumn("maker_asset_id", decoded(F.col("_maker_asset")))
            .withColumn("taker_asset_id", decoded(F.col("_taker_asset")))
            .withColumn("maker_amount", decoded(hex_word_to_long(F.col("_w2"))))
            .withColumn("taker_amount", decoded(hex_word_to_long(F.col("_w3"))))
            .withColumn("fee", decoded(hex_word_to_long(F.col("_w4"))))
            .drop("_maker_asset", "_taker_asset", *words.keys()))


DECODED_COLUMNS = ["block_number", "tx_hash", "log_index", "order_hash", "maker", "taker",
                   "maker_asset_id", "taker_asset_id", "maker_amount", "taker_amount", "fee"]


def decode_fill_logs(logs: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """The exchange's decodable fill logs with typed fields: one row per log row."""
    classified = classify_fill_logs(select_fill_logs(logs, chain))
    return classified.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def attach_block_time(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Decoded fills with their block's time; a fill whose block is unknown gets a null time."""
    return decoded.join(blocks.select("block_number", "block_time"), "block_number", "left")


def fills_to_trades(timed: DataFrame, asset_markets: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded, timed fills as trade rows, with the columns ``keep`` beside them.

    When the maker gives asset 0 (cash), cash is the maker amount, shares the taker amount and
    the token the taker's; otherwise the legs swap. ``usdc_amount = cash / 1e6``; ``price =
    cash / shares``, 0 without shares. Market is '0', unless ``asset_markets`` (asset_id to
    condition_id) is given: then the token's market, or the token id when it has none.
    """
    maker_pays_cash = F.col("maker_asset_id") == F.lit("0")
    cash = F.when(maker_pays_cash, F.col("maker_amount")).otherwise(F.col("taker_amount"))
    shares = F.when(maker_pays_cash, F.col("taker_amount")).otherwise(F.col("maker_amount"))
    trades = timed.select(
        "tx_hash",
        F.col("log_index").cast("string").alias("log_index"),
        "maker", "taker",
        F.lit("0").alias("condition_id"),
        F.when(maker_pays_cash, F.col("taker_asset_id")).otherwise(F.col("maker_asset_id")).alias("asset_id"),
        (cash / F.lit(1_000_000.0)).alias("usdc_amount"),
        F.when(shares == 0, F.lit(0.0)).otherwise(cash / shares).alias("price"),
        "block_number",
        F.col("block_time").alias("traded_at"),
        *keep,
    )
    if asset_markets is not None:
        lookup = asset_markets.select("asset_id", F.col("condition_id").alias("_market"))
        trades = (trades.join(lookup, "asset_id", "left")
                  .withColumn("condition_id", F.coalesce(F.col("_market"), F.col("asset_id")))
                  .select(*TRADE_COLUMNS, *keep))
    return trades


def live_fills(logs: DataFrame, blocks: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """Every fill log of the exchange with decoded fields, block time and final ``reason``.

    ``reason`` is null for a loadable fill, else the first failed test: bad topics, bad data,
    amount overflow, missing block.
    """
    classified = classify_fill_logs(select_fill_logs(logs, chain))
    timed = attach_block_time(classified, blocks)
    return timed.withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("block_time").isNull(), F.lit("missing_block"))
        .otherwise(F.col("reason")))


def normalize_live(logs: DataFrame, blocks: DataFrame, asset_markets: DataFrame | None = None,
                   chain: ChainConfig = CHAIN) -> DataFrame:
    """Loadable fill logs as trade rows (see :func:`fills_to_trades`); repeated logs repeat."""
    fills = live_fills(logs, blocks, chain)
    return fills_to_trades(fills.filter(F.col("reason").isNull()), asset_markets)


def log_rejects(logs: DataFrame, blocks: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """Fill logs of the exchange that cannot become trades, with one reason each."""
    fills = live_fills(logs, blocks, chain)
    return (fills.filter(F.col("reason").isNotNull())
            .select("tx_hash", "log_index", "block_number", "reason"))


def live_load_counts(logs: DataFrame, blocks: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """Per block of raw logs: all logs, other events, loaded fills and rejected fills."""
    is_fill = ((F.lower("address") == F.lit(chain.exchange.lower()))
               & F.coalesce(F.lower(F.get(F.col("topics"), 0)) == F.lit(chain.fill_topic.lower()), F.lit(False)))
    tagged = logs.withColumn("_fill", is_fill)
    fills = live_fills(tagged.filter("_fill").drop("_fill"), blocks, chain)
    fill_counts = fills.groupBy("block_number").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    log_counts = tagged.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if(~F.col("_fill")).alias("other"))
    return (log_counts.join(fill_counts, "block_number", "left")
            .select("block_number", "logs", "other",
                    F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")))


def poll_start(head: int, cursor: int | None, skip_gaps: bool = False,
               lookback: int = LOADS.live_lookback_blocks, gap: int = LOADS.gap_blocks,
               resume: int = LOADS.gap_resume_blocks) -> int:
    """The last block already read before a poll: the cursor, or ``head - lookback`` without one.

    With ``skip_gaps``, a cursor more than ``gap`` blocks behind the head moves to
    ``head - resume``.
    """
    last = head - lookback if cursor is None else cursor
    if skip_gaps and head - last > gap:
        last = head - resume
    return last


def new_block_logs(logs: DataFrame, head: int, cursor: int | None, skip_gaps: bool = False) -> DataFrame:
    """Raw logs a poll reads: ``poll_start < block_number <= head``, all columns, repeats kept."""
    last = poll_start(head, cursor, skip_gaps)
    return logs.filter((F.col("block_number") > F.lit(last)) & (F.col("block_number") <= F.lit(head)))
