"""Keyed changes to the stored tables, expressed as joins so they run on any table size.

The trade store is append-only and keyed by ``(tx_hash, log_index)``; the wallets table is
keyed by ``address`` and replaced by a new snapshot on every change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.schemas import OLD_WALLETS, TRADE_COLUMNS, TRADE_VERSION_COLUMNS, WALLET_COLUMNS, WALLETS

TRADE_KEY = ["tx_hash", "log_index"]


def first_per_key(incoming: DataFrame, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that comes first in ``order`` (all ascending).

    A grouped ``min`` over a struct whose leading fields are the order has a map-side partial
    step, so repeated keys collapse before the shuffle.
    """
    payload = [c for c in columns if c not in key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    firsts = incoming.groupBy(*key).agg(F.min(packed).alias("_first"))
    return firsts.select(*[F.col(k) for k in key], *[F.col(f"_first.{c}").alias(c) for c in payload]) \
        .select(*columns)


def new_trades(stored: DataFrame, incoming: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows to append to the trade store: per incoming key not yet stored, its first row.

    ``incoming`` has the trade columns plus the ``order`` columns that say which row of a
    repeated key was written first. Keys compare as exact strings. The store is first reduced to
    the keys that the batch has: Spark broadcasts the keys of a small batch, so the store is
    scanned for its two key columns and never shuffled.
    """
    firsts = first_per_key(incoming, TRADE_KEY, order, TRADE_COLUMNS)
    hits = stored.select(*TRADE_KEY).join(incoming.select(*TRADE_KEY), TRADE_KEY, "left_semi")
    return firsts.join(hits, TRADE_KEY, "left_anti").select(*TRADE_COLUMNS)


def ordered_incoming(history: DataFrame | None, live: DataFrame | None) -> DataFrame:
    """History then live fills in write order: ``(feed, k1, k2)``.

    History rows are ordered by ``(page_id, position)``, live rows by ``(block_number,
    log_index)``; the history feed is written first.
    """
    parts = []
    if history is not None:
        parts.append(history.select(*TRADE_COLUMNS, F.lit(0).alias("_feed"),
                                    F.col("page_id").cast("long").alias("_k1"),
                                    F.col("position").cast("long").alias("_k2")))
    if live is not None:
        parts.append(live.select(*TRADE_COLUMNS, F.lit(1).alias("_feed"),
                                 F.col("block_number").cast("long").alias("_k1"),
                                 F.col("log_index").cast("long").alias("_k2")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WRITE_ORDER = ["_feed", "_k1", "_k2"]


def append_trades(stored: DataFrame, history: DataFrame | None, live: DataFrame | None) -> DataFrame:
    """The rows an idempotent append adds: first write wins, within the batch too."""
    return new_trades(stored, ordered_incoming(history, live), WRITE_ORDER)


def register_wallets(wallets: DataFrame, trades: DataFrame) -> DataFrame:
    """New wallet rows for makers of ``trades`` that ``wallets`` lacks: unscored, not flagged.

    As in :func:`new_trades`, a small batch is broadcast and the wallets are only scanned for their
    addresses.
    """
    traded = trades.select(F.col("maker").alias("address")).filter(F.col("address").isNotNull())
    known = wallets.select("address").join(traded, "address", "left_semi")
    missing = traded.distinct().join(known, "address", "left_anti")
    return missing.select(
        "address",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in WALLETS.fields
          if f.name not in ("address", "flagged")],
        F.lit(False).alias("flagged"),
    ).select(*WALLET_COLUMNS)


def merge_wallet_columns(wallets: DataFrame, updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Wallets with ``columns`` replaced from ``updates`` (keyed by ``address``) where matched.

    Wallets without an update keep their values; update rows for unknown addresses are ignored.
    """
    renamed = updates.select(F.col("address"), F.lit(True).alias("_hit"),
                             *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = wallets.join(renamed, "address", "left")
    out = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in columns else F.col(c) for c in WALLET_COLUMNS]
    return joined.select(*out)


def upgrade_wallets(wallets: DataFrame, old_wallets: DataFrame) -> DataFrame:
    """Current wallet rows plus first-layout rows whose address is not current yet.

    First-layout rows gain null ``anomaly_score`` and ``global_score``; a current row wins.
    """
    old = old_wallets.select(*[f.name for f in OLD_WALLETS.fields])
    missing = old.join(wallets.select("address"), "address", "left_anti")
    return wallets.select(*WALLET_COLUMNS).unionByName(missing, allowMissingColumns=True).select(*WALLET_COLUMNS)


def upgrade_trades(trades: DataFrame, old_trades: DataFrame) -> DataFrame:
    """Current trades plus first-layout rows, whose ``log_index`` was an integer, under new keys.

    A current trade wins over an old row with the same key.
    """
    old = old_trades.withColumn("log_index", F.col("log_index").cast("string")).select(*TRADE_COLUMNS)
    missing = old.join(trades.select(*TRADE_KEY), TRADE_KEY, "left_anti")
    return trades.select(*TRADE_COLUMNS).unionByName(missing)


def latest_trade_versions(versions: DataFrame) -> DataFrame:
    """The analytic copy merged: per ``(traded_at, tx_hash, maker)`` the latest inserted row.

    Ties on ``inserted_at`` go to the larger amount, then the larger price, then the smaller
    taker, market and block; exact repeats collapse to one row.
    """
    key = ["traded_at", "tx_hash", "maker"]
    order: list[Column] = [F.col("inserted_at").desc(), F.col("usdc_amount").desc(), F.col("price").desc(),
                           F.col("taker").asc(), F.col("condition_id").asc(), F.col("block_number").asc()]
    w = Window.partitionBy(*key).orderBy(*order)
    return (versions.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).select(*TRADE_VERSION_COLUMNS))


def analytic_rows(trades: DataFrame, inserted_at: Column) -> DataFrame:
    """Trade rows in the layout of the analytic copy, stamped with their insert time."""
    return trades.select(*[c for c in TRADE_VERSION_COLUMNS if c != "inserted_at"],
                         inserted_at.alias("inserted_at"))


def cross_feed_fills(trades: DataFrame) -> DataFrame:
    """Fills stored by both feeds: a live and a history row with the same hash (ignoring case
    and one leading ``0x``), maker and trade time. One row per matching pair."""
    norm = F.regexp_replace(F.lower(F.col("tx_hash")), "^0x", "")
    live = trades.filter(F.col("block_number") > 0).select(
        norm.alias("hash"), "maker", "traded_at",
        F.col("log_index").alias("live_log_index"), F.col("usdc_amount").alias("live_usdc"))
    hist = trades.filter(F.col("block_number") == 0).select(
        norm.alias("hash"), "maker", "traded_at",
        F.col("log_index").alias("history_log_index"), F.col("usdc_amount").alias("history_usdc"))
    return live.join(hist, ["hash", "maker", "traded_at"]).select(
        "hash", "maker", "traded_at", "live_log_index", "history_log_index", "live_usdc", "history_usdc")
