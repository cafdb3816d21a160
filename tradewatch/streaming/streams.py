"""Structured Streaming jobs over landed files: live fills, history pages, transfer answers,
stored trades and alerts.

Every job reads its input folder as a file stream with an explicit schema, keeps its progress in
a checkpoint folder, and applies each micro-batch in ``foreachBatch``. A batch's writes go to new
folders of the store and the batch id is saved together with them, so a batch replayed after a restart
is recognised and skipped: nothing is lost or written twice. Running totals live in Spark's
state store; bounded lists (the newest alerts and feed lines) live in small tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewatch import schemas
from tradewatch.config import CHAIN, ChainConfig
from tradewatch.operators import bursts, enrich, ingest, reports, stats, tables
from tradewatch.plans import runs, sums
from tradewatch.plans.store import TableStore, alert_rows
from tradewatch.sources.landed import read_history_records, read_transfers

log = logging.getLogger("tradewatch")

LIVE_TRIGGER = {"processingTime": "15 seconds"}
DRAIN = {"availableNow": True}


def read_stream(spark: SparkSession, folder: str, pattern: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """``table`` as a stream: files, or folders of part files, that land in ``folder`` under names
    matching ``pattern``."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _once(store: TableStore, stream: str, apply: Callable[[DataFrame, int], None]):
    """Wrap a batch function so each batch id takes effect once, even when replayed."""
    key = f"{stream}_last_batch"

    def run(batch: DataFrame, batch_id: int) -> None:
        with store.step():  # the batch's writes and its id are saved together
            if batch_id <= store.state.get(key, -1):
                log.info("%s batch %d already applied", stream, batch_id)
                return
            apply(batch, batch_id)
            store.set_state(key, batch_id)

    return run


def start(frame: DataFrame, store: TableStore, stream: str, apply: Callable[[DataFrame, int], None],
          checkpoint: str, trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``frame`` with ``apply`` per micro-batch; the trigger defaults to every 15 seconds."""
    writer = (frame.writeStream.queryName(stream).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_once(store, stream, apply)))
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def appended_rows(store: TableStore, table: str, stream: str) -> DataFrame:
    """Rows a stream appended to ``table`` over all its batches."""
    folders = [p for p in store.tables.get(table, [])
               if p.rsplit("/", 1)[-1].split("-", 1)[-1].startswith(stream + "-b")]
    if not folders:
        return store.spark.createDataFrame([], schemas.TABLES[table])
    return store.read_folders(table, folders)


# ---------------------------------------------------------------- loads


def live_fills_batch(store: TableStore, as_of: datetime, chain: ChainConfig = CHAIN, stream: str = "live"):
    """Apply one micro-batch of raw logs: decode, quarantine rejects, append new fills once,
    register makers and publish a live-trade alert."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_fills(store, as_of, ingest.live_fills(batch, store.read("chain_blocks"), chain), f"{stream}-b{batch_id}")

    return apply


def load_fills(store: TableStore, as_of: datetime, fills: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Quarantine the ``fills`` that have a reason and append the others once each.

    Returns the trades written and how many fills could be loaded, whether stored before or not.
    """
    fills = fills.persist()
    store.append("log_rejects", fills.filter(F.col("reason").isNotNull())
                 .select("tx_hash", "log_index", "block_number", "reason"), f"{label}-rejects")
    incoming = ingest.fills_to_trades(fills.filter(F.col("reason").isNull()))
    loadable = incoming.count()
    appended = tables.append_trades(store.read("trades"), None, incoming)
    written = runs.write_new_trades(store, appended, as_of, label)
    count = written.count()
    if count:
        head = written.agg(F.max("block_number")).first()[0]
        store.set_state("last_trade_block", int(head))
        store.publish(alert_rows(store.spark, as_of, [
            ("live_trade", f"Loaded {count} live trades", {"count": str(count)})]), f"{label}-alert")
    fills.unpersist()
    return written, loadable


def fills_with_late_blocks(logs: DataFrame, blocks: DataFrame, wait: str, chain: ChainConfig = CHAIN) -> DataFrame:
    """Decodable fills of a log stream, each once its block has come in a stream of blocks.

    Either stream may be ahead by up to ``wait``, counted from when a row was read. A fill still without
    its block by then comes out with the reason ``missing_block``. What waits is kept in Spark's
    state store, so it survives a restart.
    """
    fills = (ingest.classify_fill_logs(ingest.select_fill_logs(logs, chain)).filter(F.col("reason").isNull())
             .withColumn("log_read_at", F.current_timestamp()).withWatermark("log_read_at", "0 seconds"))
    times = (blocks.select(F.col("block_number").alias("_block"), "block_time", F.current_timestamp().alias("block_read_at"))
             .withWatermark("block_read_at", "0 seconds"))
    limit = F.expr(f"interval {wait}")
    joined = fills.join(times, (F.col("block_number") == F.col("_block"))
                        & (F.col("block_read_at") >= F.col("log_read_at") - limit)
                        & (F.col("block_read_at") <= F.col("log_read_at") + limit), "leftOuter")
    return joined.withColumn("reason", F.when(F.col("block_time").isNull(), F.lit("missing_block"))).drop(
        "_block", "log_read_at", "block_read_at")


def undecodable_fills(logs: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """The exchange's fill logs that no block could make loadable."""
    return (ingest.classify_fill_logs(ingest.select_fill_logs(logs, chain)).filter(F.col("reason").isNotNull())
            .select("tx_hash", "log_index", "block_number", "reason"))


def waiting_fills_batch(store: TableStore, as_of: datetime, stream: str = "late-blocks"):
    """Load the fills whose block has come, and quarantine those that waited too long."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_fills(store, as_of, batch, f"{stream}-b{batch_id}")

    return apply


def rejects_batch(store: TableStore, stream: str = "undecodable"):
    """Quarantine logs at once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.append("log_rejects", batch, f"{stream}-b{batch_id}")

    return apply


def history_pages_batch(store: TableStore, as_of: datetime, stream: str = "history"):
    """Apply one micro-batch of landed history pages: validate, drop small, append once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        label = f"{stream}-b{batch_id}"
        classified = ingest.classify_history(read_history_records(batch)).persist()
        store.append("history_rejects", classified.filter(~F.col("status").isin("accepted", "small"))
                     .select("page_id", "position", "id", F.col("status").alias("reason")), f"{label}-rejects")
        kept = (classified.filter(F.col("status") == "accepted")
                .withColumn("price", F.col("price_value")).select(*ingest.HISTORY_TRADE_COLUMNS))
        appended = tables.append_trades(store.read("trades"), kept, None)
        written = runs.write_new_trades(store, appended, as_of, label)
        count = written.count()
        if count:
            store.publish(alert_rows(store.spark, as_of, [
                ("historical_batch", f"Indexed {count} historical trades", {"count": str(count)})]), f"{label}-alert")
        classified.unpersist()

    return apply


# ---------------------------------------------------------------- funding


def deposit_updates(transfer_pages: DataFrame, chain: ChainConfig = CHAIN) -> DataFrame:
    """A streaming aggregate: each wallet's earliest qualifying transfer so far (state store)."""
    return enrich.first_deposits(read_transfers(transfer_pages), chain)


def deposits_batch(store: TableStore, start_wallets: DataFrame, stream: str = "deposits"):
    """Merge updated earliest deposits into the deposit table and write a new wallets snapshot.

    Wallets are enriched from the wallets as they were when the stream started, so a later,
    earlier transfer replaces one seen before, while deposits known at the start never change.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        label = f"{stream}-b{batch_id}"
        previous = store.read_named("deposit_state", _DEPOSIT_SCHEMA)
        merged = (previous.join(batch.select("address"), "address", "left_anti")
                  .unionByName(batch.select("address", "first_deposit_tx", "first_deposit_at")))
        state = store.replace_named("deposit_state", merged, _DEPOSIT_SCHEMA, label)
        store.replace("wallets", enrich.enrich_wallets(start_wallets, state), label)

    return apply


_DEPOSIT_SCHEMA = "address string, first_deposit_tx string, first_deposit_at timestamp"


# ---------------------------------------------------------------- statistics


def maker_total_updates(trades: DataFrame) -> DataFrame:
    """Streaming per-maker running totals: rows, amounts, largest, sum, first time (state store)."""
    return (trades.filter(F.col("maker").isNotNull()).groupBy("maker")
            .agg(F.count(F.lit(1)).alias("trade_count"), F.count("usdc_amount").alias("amounts"),
                 F.max("usdc_amount").alias("_max"), stats.exact_sum("usdc_amount").cast("double").alias("_sum"),
                 F.min("traded_at").alias("first_trade_at")))


def maker_market_updates(trades: DataFrame) -> DataFrame:
    """Streaming exact distinct-market counts: (maker, market) pairs deduplicated in the state
    store, then counted per maker. State grows with pairs, never with one maker's rows."""
    pairs = (trades.filter(F.col("maker").isNotNull() & F.col("condition_id").isNotNull())
             .select("maker", "condition_id").dropDuplicates())
    return pairs.groupBy("maker").agg(F.count(F.lit(1)).alias("unique_markets"))


TOTALS_SCHEMA = ("maker string, trade_count long, amounts long, _max double, _sum double, "
                  "first_trade_at timestamp, batch_id long")
MARKETS_SCHEMA = "maker string, unique_markets long, batch_id long"


def updates_batch(store: TableStore, table: str, ddl: str, stream: str):
    """Append the makers a micro-batch updated, with their running values and the batch id.

    Values are cumulative, so a maker's newest row is its current state; a batch costs only its
    own updates."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.append_named(table, batch.withColumn("batch_id", F.lit(batch_id).cast("long")), ddl,
                           f"{stream}-b{batch_id}")

    return apply


def _latest(store: TableStore, table: str, ddl: str) -> DataFrame:
    rows = store.read_named(table, ddl)
    newest = Window.partitionBy("maker").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1").drop("_rn", "batch_id")


def current_wallet_stats(store: TableStore) -> DataFrame:
    """Wallet statistics from the newest totals and distinct-market counts of every maker."""
    totals = _latest(store, "maker_totals", TOTALS_SCHEMA)
    markets = _latest(store, "maker_markets", MARKETS_SCHEMA)
    joined = (totals.join(markets, "maker", "left")
              .withColumn("unique_markets", F.coalesce("unique_markets", F.lit(0).cast("long")))
              .withColumnRenamed("amounts", "_amounts"))
    return stats.finish_stats(joined).select(*stats.STAT_COLUMNS)


def trade_count_updates(trades: DataFrame) -> DataFrame:
    """Streaming running counts of all, history and live rows (state store)."""
    return reports.trade_counts(trades)


def counts_batch(store: TableStore, stream: str = "counts"):
    """Write the current counts row."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.replace_named("trade_counts", batch, "total_trades long, historical_trades long, live_trades long",
                            f"{stream}-b{batch_id}")

    return apply


# ---------------------------------------------------------------- bounded lists


_ALERT_STATE = "type string, message string, timestamp timestamp, data map<string,string>"


def alerts_batch(store: TableStore, retained: int = 500, stream: str = "alerts"):
    """Keep the newest ``retained`` alerts: the state table never holds more."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = store.read_named("alert_state", _ALERT_STATE)
        newest = state.unionByName(batch.select("type", "message", "timestamp", "data")) \
            .orderBy(*reports.alert_order()).limit(retained)
        store.replace_named("alert_state", newest, _ALERT_STATE, f"{stream}-b{batch_id}")

    return apply


def retained_alerts(store: TableStore, retained: int = 500) -> DataFrame:
    """The retained alerts numbered from the newest."""
    state = store.read_named("alert_state", _ALERT_STATE)
    return reports.alert_history(state, limit=retained, retained=retained)


_TRADE_LINE_STATE = ("feed string, tx_hash string, log_index string, maker string, usdc_amount double, "
                     "traded_at timestamp")
_LINE_STATE = "type string, text string, at timestamp"


def trade_lines_batch(store: TableStore, per_source: int = 50, stream: str = "feed-trades"):
    """Keep the newest ``per_source`` history and live trades."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = store.read_named("feed_trades", _TRADE_LINE_STATE)
        incoming = batch.select(
            F.when(F.col("block_number") == 0, F.lit("historical")).when(F.col("block_number") > 0, F.lit("live"))
            .alias("feed"), "tx_hash", "log_index", "maker", "usdc_amount", "traded_at").filter("feed IS NOT NULL")
        both = state.unionByName(incoming)
        kept = reports.top_positions(both, reports.trade_order(), per_source, "_p", partition_by=["feed"]).drop("_p")
        store.replace_named("feed_trades", kept, _TRADE_LINE_STATE, f"{stream}-b{batch_id}")

    return apply


def alert_lines_batch(store: TableStore, limit: int = 100, stream: str = "feed-alerts"):
    """Keep each feed's newest ``limit`` alert lines."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        state = store.read_named("feed_alerts", _LINE_STATE)
        incoming = batch.select("type", F.col("message").alias("text"), F.col("timestamp").alias("at"))
        both = state.unionByName(incoming).withColumn("_feed", reports.route_feed(F.col("type")))
        kept = reports.top_positions(both, reports.line_order(), limit, "_p",
                                     partition_by=["_feed"]).drop("_p", "_feed")
        store.replace_named("feed_alerts", kept, _LINE_STATE, f"{stream}-b{batch_id}")

    return apply


def feeds_from_state(store: TableStore, limit: int = 100) -> DataFrame:
    """The three feeds from the kept trade lines and alert lines."""
    trades = store.read_named("feed_trades", _TRADE_LINE_STATE)
    trade_lines = trades.select(
        F.when(F.col("feed") == "historical", F.lit("historical_trade")).otherwise(F.lit("live_trade")).alias("type"),
        F.when(F.col("feed") == "historical",
               F.concat(F.lit("Indexed: "), reports.short_address(F.col("maker")), F.lit(" bought "),
                        reports.usd_text(F.col("usdc_amount"))))
        .otherwise(F.concat(F.lit("Live: "), reports.short_address(F.col("maker")), F.lit(" traded "),
                            reports.usd_text(F.col("usdc_amount")))).alias("text"),
        F.col("traded_at").alias("at"))
    lines = trade_lines.unionByName(store.read_named("feed_alerts", _LINE_STATE))
    return reports.activity_feed_from(lines, limit)


# ---------------------------------------------------------------- rescoring


def sums_batch(store: TableStore, stream: str = "wallet-markets"):
    """Add a batch of trades to the stored sums per maker and market."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums.add_to_sums(store, batch, f"{stream}-b{batch_id}")

    return apply


def bursts_batch(store: TableStore, stream: str = "bursts"):
    """Add the bursts within a batch of trades to those stored; they are joined when read."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums.add_part(store, "bursts", bursts.burst_parts(batch), bursts.BURSTS, bursts.joined_parts, f"{stream}-b{batch_id}")

    return apply


def logs_to_scores_batch(store: TableStore, as_of: datetime, chain: ChainConfig = CHAIN, stream: str = "service"):
    """Load a batch of raw logs; if it held loadable fills, enrich, refit the model and rescore everyone.

    All of it takes effect together. A batch that a stop cut off is applied again as a whole, so no
    rescore is lost.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        label = f"{stream}-b{batch_id}"
        sums.start_sums(store, f"{label}-start")
        fills = ingest.live_fills(batch, store.read("chain_blocks"), chain)
        written, loadable = load_fills(store, as_of, fills, label)
        if loadable:
            sums.add_to_sums(store, written, label)
            runs.announced_rescore(store, as_of, loadable, lambda: runs.rescore_all(
                store, as_of, prefix=f"{label}-", per_market=sums.current_sums(store)), label)

    return apply


def rescore_batch(store: TableStore, as_of: datetime, stream: str = "rescore"):
    """After a batch with rows: store them, then enrich, refit the model and rescore everyone, from sums
    that only the batch's own rows are added to."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        label = f"{stream}-b{batch_id}"
        if batch.isEmpty():
            return
        sums.start_sums(store, f"{label}-start")
        sums.add_to_sums(store, store.append("trades", batch.select(*schemas.TRADE_COLUMNS), label), label)
        runs.enrich_deposits(store, as_of, label=f"{label}-enrich")
        runs.rescore_all(store, as_of, prefix=f"{label}-", per_market=sums.current_sums(store))

    return apply
