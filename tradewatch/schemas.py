"""Explicit schemas of every stored table and landed input. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRADES = _struct(
    ("tx_hash", _S), ("log_index", _S), ("maker", _S), ("taker", _S), ("condition_id", _S),
    ("asset_id", _S), ("usdc_amount", _D), ("price", _D), ("block_number", _L), ("traded_at", _TS),
)
TRADE_COLUMNS = [f.name for f in TRADES.fields]

OLD_TRADES = T.StructType([T.StructField(f.name, _L if f.name == "log_index" else f.dataType, True)
                           for f in TRADES.fields])

WALLETS = _struct(
    ("address", _S), ("first_deposit_tx", _S), ("first_deposit_at", _TS), ("insider_score", _D),
    ("anomaly_score", _D), ("global_score", _D), ("flagged", T.BooleanType()), ("scored_at", _TS),
)
WALLET_COLUMNS = [f.name for f in WALLETS.fields]

OLD_WALLETS = _struct(
    ("address", _S), ("first_deposit_tx", _S), ("first_deposit_at", _TS), ("insider_score", _D),
    ("flagged", T.BooleanType()), ("scored_at", _TS),
)

MARKETS = _struct(("condition_id", _S), ("question", _S), ("end_time", _TS))

OUTCOME_TOKENS = _struct(("asset_id", _S), ("condition_id", _S), ("outcome", _S))

TRADE_VERSIONS = _struct(
    ("tx_hash", _S), ("maker", _S), ("taker", _S), ("condition_id", _S), ("usdc_amount", _D),
    ("price", _D), ("block_number", _L), ("traded_at", _TS), ("inserted_at", _TS),
)
TRADE_VERSION_COLUMNS = [f.name for f in TRADE_VERSIONS.fields]

CHAIN_LOGS = _struct(
    ("address", _S), ("topics", T.ArrayType(_S)), ("data", _S), ("block_number", _L),
    ("tx_hash", _S), ("log_index", _L),
)

CHAIN_BLOCKS = _struct(("block_number", _L), ("block_time", _TS))

_ID = _struct(("id", _S))
HISTORY_RECORD = _struct(
    ("id", _S), ("maker", _ID), ("taker", _ID), ("market", _ID), ("side", _S), ("size", _S),
    ("price", _S), ("timestamp", _S),
)
HISTORY_PAGES = _struct(
    ("page_id", _L), ("fetched_at", _TS),
    ("data", _struct(("enrichedOrderFilleds", T.ArrayType(HISTORY_RECORD)))),
    ("errors", T.ArrayType(_struct(("message", _S)))),
)

TRANSFER = _struct(
    ("hash", _S), ("from", _S), ("to", _S), ("value", _D), ("asset", _S), ("blockNum", _S),
    ("metadata", _struct(("blockTimestamp", _S))),
)
TRANSFER_PAGES = _struct(
    ("request_id", _L), ("to_address", _S), ("token", _S), ("category", _S), ("fetched_at", _TS),
    ("result", _struct(("transfers", T.ArrayType(TRANSFER)))),
)

ALERTS = _struct(("type", _S), ("message", _S), ("timestamp", _TS), ("data", T.MapType(_S, _S)))
ALERT_COLUMNS = [f.name for f in ALERTS.fields]

WATCHLIST = _struct(("address", _S), ("label", _S))

# Rows that could not be loaded, kept with their reason.
HISTORY_REJECTS = _struct(
    ("page_id", _L), ("position", T.IntegerType()), ("id", _S), ("reason", _S),
)
LOG_REJECTS = _struct(("tx_hash", _S), ("log_index", _L), ("block_number", _L), ("reason", _S))

TABLES: dict[str, T.StructType] = {
    "trades": TRADES,
    "wallets": WALLETS,
    "old_wallets": OLD_WALLETS,
    "old_trades": OLD_TRADES,
    "markets": MARKETS,
    "outcome_tokens": OUTCOME_TOKENS,
    "trade_versions": TRADE_VERSIONS,
    "chain_logs": CHAIN_LOGS,
    "chain_blocks": CHAIN_BLOCKS,
    "history_pages": HISTORY_PAGES,
    "transfer_pages": TRANSFER_PAGES,
    "alerts": ALERTS,
    "watchlist": WATCHLIST,
    "history_rejects": HISTORY_REJECTS,
    "log_rejects": LOG_REJECTS,
}
