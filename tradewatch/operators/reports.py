"""Dashboard and review reports over the stored tables and scoring results.

Top-k lists use ``orderBy().limit()`` (a bounded top-k per task) and number only the kept rows;
per-wallet lists use a filtered ``row_number``, which Spark limits per group before the shuffle.
Counts are single-pass conditional aggregates.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import SCORING, ScoringConfig
from tradewatch.functions.columns import (
    MICROS_PER_HOUR, fixed_half_even, round_half_up, safe_ratio, short_address, shown_price, usd_text,
)
from tradewatch.operators.ordering import global_positions, top_positions
from tradewatch.operators.rules import FACTOR_COLUMNS, blend_scores, explain, factor_columns
from tradewatch.operators.stats import wallet_stats, with_market_ends

LIST_COLUMNS = ["rank", "address", "insider_score", "anomaly_score", "global_score", "flagged",
                "first_deposit_at", "scored_at", "total", "pages"]
SORTABLE = ("global_score", "insider_score", "anomaly_score")
MAX_PER_PAGE = 100


def flagged_set(wallets: DataFrame, threshold: float = SCORING.threshold) -> DataFrame:
    """Wallets whose stored global score (null as 0) reaches the threshold; the stored flag is
    not consulted."""
    return wallets.filter(F.coalesce(F.col("global_score"), F.lit(0.0)) >= F.lit(threshold))


def flagged_wallets(wallets: DataFrame, threshold: float = SCORING.threshold, search: str | None = None,
                    sort_by: str = "global_score", sort_dir: str = "desc", page: int = 1,
                    per_page: int = 25) -> DataFrame:
    """One page of the flagged list, with the list's ``total`` and ``pages`` on every row.

    ``search`` matches anywhere in the address, case ignored, with ``%`` and ``_`` as
    wildcards. Rows sort on one score (null as 0), ties by address; ``rank`` is the position in
    the whole list.
    """
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    if not 1 <= per_page <= MAX_PER_PAGE:
        raise ValueError(f"per_page must be from 1 to {MAX_PER_PAGE}")
    page = max(1, page)
    candidates = flagged_set(wallets, threshold)
    if search:
        candidates = candidates.filter(F.col("address").ilike(f"%{search}%"))
    key = F.coalesce(F.col(sort_by), F.lit(0.0))
    order = [key.desc() if sort_dir == "desc" else key.asc(), F.col("address").asc()]
    total = candidates.count()
    pages = math.ceil(total / per_page) if total else 0
    first = (page - 1) * per_page
    ranked = top_positions(candidates, order, first + per_page, "rank")
    return (ranked.filter(F.col("rank") > first)
            .withColumn("total", F.lit(total).cast("long"))
            .withColumn("pages", F.lit(pages).cast("long"))
            .select(*LIST_COLUMNS))


def _band(score: Column, high: float, medium: float) -> Column:
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= high, F.lit("high")).when(score >= medium, F.lit("medium")).otherwise(F.lit("low")))


def flagged_market_activity(trades: DataFrame, wallets: DataFrame, markets: DataFrame,
                            late_hours: int = 48, threshold: float = SCORING.threshold) -> DataFrame:
    """Per known market, its volume, the part traded by flagged wallets, and how much of that fell
    within ``late_hours`` before the market's end.

    Trades are first summed per market and maker, so a busy market or maker reaches the later
    steps as few rows, and distinct wallets are a plain count.
    """
    lead = F.unix_micros("end_time") - F.unix_micros("traded_at")
    late = (lead >= 0) & (lead < F.lit(late_hours * MICROS_PER_HOUR))
    known = trades.filter(F.col("condition_id") != "0").select("condition_id", "maker", "usdc_amount", "traded_at")
    per_maker = (with_market_ends(known, markets)
                 .groupBy("condition_id", "maker")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("usdc_amount").alias("usdc"),
                      F.sum(F.when(late, F.col("usdc_amount"))).alias("late_usdc")))
    flagged = flagged_set(wallets, threshold).select(F.col("address").alias("maker"), F.lit(True).alias("hit"))
    zero = F.lit(0.0)
    per_market = (per_maker.join(flagged, "maker", "left").groupBy("condition_id")
                  .agg(F.sum("rows").alias("trade_count"),
                       F.coalesce(F.sum("usdc"), zero).alias("total_usdc"),
                       F.count("hit").alias("flagged_wallets"),
                       F.coalesce(F.sum(F.when(F.col("hit"), F.col("usdc"))), zero).alias("flagged_usdc"),
                       F.coalesce(F.sum(F.when(F.col("hit"), F.col("late_usdc"))), zero).alias("late_flagged_usdc")))
    return per_market.join(markets, "condition_id", "left").select(
        "condition_id", "question", "end_time", "trade_count", "total_usdc", "flagged_wallets", "flagged_usdc",
        safe_ratio(F.col("flagged_usdc"), F.col("total_usdc")).alias("flagged_share"), "late_flagged_usdc")


def classify_signals(wallets: DataFrame, config: ScoringConfig = SCORING) -> DataFrame:
    """Which detectors fired (rules at insider >= 0.65, model at anomaly >= 0.85) and the
    severity bands of lists (0.85 / 0.65), profiles (0.8 / 0.5) and the model view (0.85 / 0.5)."""
    rules = F.coalesce(F.col("insider_score") >= config.rules_fire, F.lit(False))
    model = F.coalesce(F.col("anomaly_score") >= config.model_fires, F.lit(False))
    return wallets.select(
        "address",
        rules.alias("rules_fired"),
        model.alias("ml_fired"),
        F.when(rules & model, F.lit("BOTH")).when(rules, F.lit("RULES")).when(model, F.lit("ML")).alias("source"),
        _band(F.col("insider_score"), 0.85, 0.65).alias("insider_band"),
        _band(F.col("anomaly_score"), 0.85, 0.65).alias("anomaly_band"),
        _band(F.col("global_score"), 0.85, 0.65).alias("global_band"),
        _band(F.col("global_score"), 0.8, 0.5).alias("profile_band"),
        _band(F.col("anomaly_score"), 0.85, 0.5).alias("ml_band"),
    )


def score_histogram(wallets: DataFrame, threshold: float = SCORING.threshold) -> DataFrame:
    """Ten score bins for the flagged wallets and for all wallets, empty bins kept.

    A wallet's score is its global score, else its rule score, else 0; the bin is
    ``floor(score * 10)`` clamped to 0..9.
    """
    score = F.coalesce(F.col("global_score"), F.col("insider_score"), F.lit(0.0))
    binned = wallets.select(
        F.least(F.greatest(F.floor(score * 10), F.lit(0)), F.lit(9)).cast("int").alias("bin"),
        (F.coalesce(F.col("global_score"), F.lit(0.0)) >= F.lit(threshold)).alias("_flagged"))
    counts = binned.groupBy("bin").agg(F.count_if("_flagged").alias("flagged"), F.count(F.lit(1)).alias("all"))
    bins = wallets.sparkSession.range(10).select(F.col("id").cast("int").alias("bin"))
    full = bins.join(counts, "bin", "left")
    return full.select("bin", F.stack(F.lit(2), F.lit("flagged"), F.col("flagged"), F.lit("all"), F.col("all"))
                       .alias("scope", "count")) \
        .select("scope", "bin", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def system_stats(wallets: DataFrame, trades: DataFrame, threshold: float = SCORING.threshold) -> DataFrame:
    """Seven headline counts: wallets total, flagged, enriched, scored; trades total, history, live."""
    w = wallets.agg(
        F.count(F.lit(1)).alias("total_wallets"),
        F.count_if(F.coalesce(F.col("global_score"), F.lit(0.0)) >= F.lit(threshold)).alias("flagged_wallets"),
        F.count_if(F.col("first_deposit_at").isNotNull()).alias("enriched_wallets"),
        F.count_if(F.col("insider_score").isNotNull()).alias("scored_wallets")).first()
    return trade_counts(trades).select(
        F.lit(w["total_wallets"]).cast("long").alias("total_wallets"),
        F.lit(w["flagged_wallets"]).cast("long").alias("flagged_wallets"),
        F.lit(w["enriched_wallets"]).cast("long").alias("enriched_wallets"),
        F.lit(w["scored_wallets"]).cast("long").alias("scored_wallets"),
        "total_trades", "historical_trades", "live_trades")


def trade_counts(trades: DataFrame) -> DataFrame:
    """One row: all trade rows, history rows (block 0) and live rows (block above 0)."""
    return trades.agg(
        F.count(F.lit(1)).cast("long").alias("total_trades"),
        F.count_if(F.col("block_number") == 0).cast("long").alias("historical_trades"),
        F.count_if(F.col("block_number") > 0).cast("long").alias("live_trades"))


def score_audit(wallets: DataFrame, threshold: float = SCORING.threshold, config: ScoringConfig = SCORING) -> DataFrame:
    """Coverage counts of stored scores and up to three sample wallets whose rule score reaches
    the threshold, highest first."""
    any_signal = (F.coalesce(F.coalesce("global_score", "insider_score", F.lit(0.0)) >= threshold, F.lit(False))
                  | F.coalesce(F.col("anomaly_score") >= config.model_fires, F.lit(False))
                  | F.coalesce(F.col("insider_score") >= threshold, F.lit(False)))
    counts = wallets.agg(
        F.count_if(F.col("insider_score") >= config.rules_fire).cast("long").alias("high_rule"),
        F.count_if(F.col("insider_score").isNotNull()).cast("long").alias("rule_scored"),
        F.count_if(F.col("global_score").isNotNull()).cast("long").alias("global_scored"),
        F.count_if(any_signal).cast("long").alias("any_signal"))
    samples = [r["address"] for r in (wallets.filter(F.col("insider_score") >= threshold)
                                      .orderBy(F.col("insider_score").desc(), F.col("address").asc())
                                      .limit(3).select("address").collect())]
    return counts.withColumn("samples", F.array(*[F.lit(a) for a in samples]).cast("array<string>"))


def trade_order() -> list[Column]:
    """Newest first with unknown times first, ties by hash then position."""
    return [F.col("traded_at").desc_nulls_first(), F.col("tx_hash").asc(), F.col("log_index").asc()]


def recent_trades(trades: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` rows of three feeds: all, history (block 0) and live (block > 0)."""
    feeds = {"all": F.lit(True), "historical": F.col("block_number") == 0, "live": F.col("block_number") > 0}
    parts = []
    for name, cond in feeds.items():
        top = top_positions(trades.filter(cond), trade_order(), limit, "position")
        parts.append(top.withColumn("feed", F.lit(name)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("feed", F.col("position").cast("int").alias("position"), "tx_hash", "log_index", "maker",
                      "taker", "usdc_amount", shown_price(F.col("price")).alias("price"), "traded_at")


def watch_addresses(watchlist: DataFrame) -> DataFrame:
    """Watched addresses trimmed and lower-cased, once each, with their smallest label."""
    return (watchlist.select(F.lower(F.trim("address")).alias("address"), "label")
            .groupBy("address").agg(F.min("label").alias("label")))


def newest_trades(trades: DataFrame, addresses: DataFrame, n: int = 200) -> DataFrame:
    """Per address, its ``n`` newest trades (maker equal as exact text), numbered from 1."""
    mine = trades.join(addresses.select(F.col("address").alias("maker")), "maker", "left_semi")
    return top_positions(mine, trade_order(), n, "position", partition_by=["maker"])


def wallet_ledger(trades: DataFrame, addresses: DataFrame, n: int = 200) -> DataFrame:
    """Newest ``n`` trades of each address, prices at four decimals and 0 shown as null."""
    rows = newest_trades(trades, addresses, n)
    return rows.select(F.col("maker").alias("address"), F.col("position").cast("int").alias("position"),
                       "tx_hash", "log_index", "condition_id", "usdc_amount",
                       shown_price(F.col("price")).alias("price"), "traded_at")


def trade_detail(trades: DataFrame, markets: DataFrame, hashes: DataFrame) -> DataFrame:
    """One fill per requested hash (exact match): the one with the smallest ``log_index`` text,
    with its market's end time as ``market_resolution``."""
    found = trades.join(hashes.select("tx_hash").distinct(), "tx_hash", "left_semi")
    cols = ["log_index", "maker", "taker", "usdc_amount", "price", "condition_id", "block_number", "traded_at"]
    firsts = found.groupBy("tx_hash").agg(F.min(F.struct(*cols)).alias("_f"))
    flat = firsts.select("tx_hash", *[F.col(f"_f.{c}").alias(c) for c in cols])
    ends = markets.select("condition_id", F.col("end_time").alias("market_resolution"))
    return flat.join(ends, "condition_id", "left").select("tx_hash", *cols, "market_resolution")


def alert_order() -> list[Column]:
    """Newest first, ties by type then message."""
    return [F.col("timestamp").desc(), F.col("type").asc(), F.col("message").asc()]


def alert_history(alerts: DataFrame, limit: int = 100, retained: int = 500) -> DataFrame:
    """The newest ``limit`` alerts of the retained ``retained``, newest first at position 1."""
    top = top_positions(alerts, alert_order(), min(limit, retained), "position")
    return top.select(F.col("position").cast("int").alias("position"), "type", "message", "timestamp", "data")


FEED_OF_TYPE = {"historical_trade": "historical", "live_trade": "live", "new_trades": "live"}


def feed_lines(trades: DataFrame, alerts: DataFrame, per_source: int = 50) -> DataFrame:
    """Feed lines ``(type, text, at)``: newest history and live trades, and every alert."""
    recent = recent_trades(trades, per_source).filter(F.col("feed") != "all")
    trade_lines = recent.select(
        F.when(F.col("feed") == "historical", F.lit("historical_trade")).otherwise(F.lit("live_trade")).alias("type"),
        F.when(F.col("feed") == "historical",
               F.concat(F.lit("Indexed: "), short_address(F.col("maker")), F.lit(" bought "), usd_text(F.col("usdc_amount"))))
        .otherwise(F.concat(F.lit("Live: "), short_address(F.col("maker")), F.lit(" traded "), usd_text(F.col("usdc_amount"))))
        .alias("text"),
        F.col("traded_at").alias("at"))
    alert_lines = alerts.select("type", F.col("message").alias("text"), F.col("timestamp").alias("at"))
    return trade_lines.unionByName(alert_lines)


def route_feed(type_col: Column) -> Column:
    """Feed of a line type: history trades to 'historical', live trades and batches to 'live',
    everything else to 'system'."""
    out = F.lit("system")
    for t, feed in FEED_OF_TYPE.items():
        out = F.when(type_col == t, F.lit(feed)).otherwise(out)
    return out


def line_order() -> list[Column]:
    """Newest line first, ties by text, then by type."""
    return [F.col("at").desc(), F.col("text").asc(), F.col("type").asc()]


def activity_feed_from(lines: DataFrame, limit: int = 100) -> DataFrame:
    """Route lines to their feed and keep each feed's newest ``limit``, ties by text then type."""
    routed = lines.withColumn("feed", route_feed(F.col("type")))
    top = top_positions(routed, line_order(), limit, "position", partition_by=["feed"])
    return top.select("feed", F.col("position").cast("int").alias("position"), "type", "text", "at")


def activity_feed(trades: DataFrame, alerts: DataFrame, limit: int = 100) -> DataFrame:
    """Three dashboard feeds of at most ``limit`` lines, newest first."""
    return activity_feed_from(feed_lines(trades, alerts), limit)


def ml_outliers(wallets: DataFrame, features: DataFrame, cutoff: float = SCORING.model_fires) -> DataFrame:
    """Every wallet with stored anomaly score >= ``cutoff`` that has trades, ranked highest
    first (ties by address), with its trading figures; the report shows the first 15."""
    hits = wallets.filter(F.col("anomaly_score") >= cutoff).select("address", "anomaly_score")
    joined = hits.join(features.withColumnRenamed("maker", "address"), "address")
    ranked = global_positions(joined, [F.col("anomaly_score").desc(), F.col("address").asc()], "rank")
    return ranked.select("address", "rank", "anomaly_score", "trade_count", "unique_markets",
                         round_half_up(F.col("max_trade"), 2).alias("max_trade_usdc"),
                         round_half_up(F.col("total_volume"), 2).alias("total_volume"),
                         "wallet_age_days")


def breakdown() -> Column:
    """The five factors as a named struct."""
    return F.struct(F.col("timing_factor").alias("timing"), F.col("concentration_factor").alias("concentration"),
                    F.col("size_factor").alias("size"), F.col("age_factor").alias("age"),
                    F.col("market_factor").alias("markets"))


def top_flagged(scores: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` flagged results with the highest global score, ties by address."""
    ranked = top_positions(scores.filter("flagged"), [F.col("global_score").desc(), F.col("address").asc()],
                           top, "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "address", "insider_score", "anomaly_score",
                         "global_score", breakdown().alias("breakdown"), "verdict_class", "verdict")


def critical_alerts(scores: DataFrame, as_of: datetime, config: ScoringConfig = SCORING) -> DataFrame:
    """One ``critical`` alert per flagged result with global score >= 0.85."""
    hot = scores.filter(F.col("flagged") & (F.col("global_score") >= config.critical_score))
    pct = fixed_half_even(F.col("global_score") * 100, 1)
    short = F.substring("address", 1, 10)
    return hot.select(
        F.col("address").alias("wallet"),
        F.lit("critical").alias("type"),
        short.alias("short_address"),
        pct.alias("score_pct"),
        F.concat(F.lit("Critical: wallet "), short, F.lit(" scored "), pct, F.lit("%")).alias("message"),
        F.lit(as_of).cast("timestamp").alias("timestamp"),
        F.create_map(F.lit("wallet"), F.col("address"),
                     F.lit("score"), fixed_half_even(F.col("global_score"), 4)).alias("data"))


def score_selected(trades: DataFrame, wallets: DataFrame, addresses: DataFrame,
                   config: ScoringConfig = SCORING) -> DataFrame:
    """Rules-only scores of listed wallets over all their trades: timing fixed at the lookup
    constant, model score 0. Unknown addresses give no row; wallets without trades score 0."""
    listed = (addresses.select(F.lower(F.trim("address")).alias("address")).distinct()
              .join(wallets.select("address", "first_deposit_at"), "address"))
    mine = trades.join(listed.select(F.col("address").alias("maker")), "maker", "left_semi")
    stats = wallet_stats(mine).withColumnRenamed("maker", "address")
    return _score_lookup(listed.join(stats, "address", "left"), config)


def _score_lookup(rows: DataFrame, config: ScoringConfig) -> DataFrame:
    """Score rows carrying wallet statistics (null when the wallet has no trades)."""
    has = F.col("trade_count").isNotNull()
    factors = rows.select("address", "first_deposit_at", "trade_count", "unique_markets", "max_trade_usdc",
                          "total_usdc", "first_trade_at",
                          *factor_columns(F.lit(config.lookup_timing), F.col("concentration")))
    scored = explain(blend_scores(factors, F.lit(0.0), config))
    zero = F.lit(0.0)
    return scored.select(
        "address",
        F.coalesce("trade_count", F.lit(0).cast("long")).alias("trade_count"),
        *[F.when(has, F.col(c)).otherwise(zero).alias(c) for c in FACTOR_COLUMNS],
        F.when(has, F.col("insider_score")).otherwise(zero).alias("insider_score"),
        zero.alias("anomaly_score"),
        F.when(has, F.col("global_score")).otherwise(zero).alias("global_score"),
        F.when(has, F.col("flagged")).otherwise(F.lit(False)).alias("flagged"),
        F.when(has, F.col("verdict_class")).alias("verdict_class"),
        F.when(has, F.col("reasons")).otherwise(F.array().cast("array<string>")).alias("reasons"),
        F.coalesce("unique_markets", F.lit(0).cast("long")).alias("unique_markets"),
        F.coalesce("max_trade_usdc", zero).alias("max_trade_usdc"),
    )


SELECTED_COLUMNS = ["address", "trade_count", *FACTOR_COLUMNS, "insider_score", "anomaly_score",
                    "global_score", "flagged", "verdict_class", "reasons"]


def validate_watchlist(watchlist: DataFrame, wallets: DataFrame, trades: DataFrame,
                       config: ScoringConfig = SCORING) -> DataFrame:
    """Each known-bad wallet: flagged, not flagged or absent under the single-wallet scoring,
    with the flagged count and total on every row; ``passed`` only when all are flagged."""
    watched = watch_addresses(watchlist)
    scored = score_selected(trades, wallets, watched, config).select("address", "flagged", "global_score")
    joined = watched.join(scored, "address", "left")
    status = (F.when(F.col("flagged").isNull(), F.lit("absent"))
              .when(F.col("flagged"), F.lit("flagged")).otherwise(F.lit("not_flagged")))
    rows = joined.select("address", "label", status.alias("status"), "global_score")
    totals = rows.agg(F.count_if(F.col("status") == "flagged").alias("f"), F.count(F.lit(1)).alias("t")).first()
    return rows.select("address", "label", "status", "global_score",
                       F.lit(totals["f"]).cast("long").alias("flagged_count"),
                       F.lit(totals["t"]).cast("long").alias("total"),
                       F.lit(totals["t"] > 0 and totals["f"] == totals["t"]).alias("passed"))


LEDGER_FIELDS = ["tx_hash", "condition_id", "usdc_amount", "price", "traded_at"]


def wallet_profiles(trades: DataFrame, wallets: DataFrame, watchlist: DataFrame, n: int = 200,
                    config: ScoringConfig = SCORING) -> DataFrame:
    """Stored scores of each watched wallet, beside statistics, factors and a verdict recomputed
    from its newest ``n`` trades (timing at the lookup constant, model score 0), and the ledger."""
    watched = watch_addresses(watchlist).select("address")
    stored = wallets.join(watched, "address", "left_semi")
    return _profiles(stored, newest_trades(trades, stored.select("address"), n), config)


def wallet_lookup(trades: DataFrame, wallets: DataFrame, typed: str, n: int = 200,
                  config: ScoringConfig = SCORING) -> DataFrame:
    """The profile (see :func:`wallet_profiles`) of the one wallet whose address is ``typed`` in any
    case, or no row. The address is a literal filter on both tables, so the scans skip the rest."""
    address = F.lit(typed.lower())
    mine = trades.filter(F.col("maker") == address)
    return _profiles(wallets.filter(F.col("address") == address),
                     top_positions(mine, trade_order(), n, "position", partition_by=["maker"]), config)


def _profiles(stored: DataFrame, recent: DataFrame, config: ScoringConfig) -> DataFrame:
    """Profiles of the wallets ``stored`` from their newest trades, numbered by ``position``."""
    stats = wallet_stats(recent).withColumnRenamed("maker", "address")
    ledger_rows = recent.select(F.col("maker").alias("address"), "position", "tx_hash", "condition_id",
                                "usdc_amount", shown_price(F.col("price")).alias("price"), "traded_at")
    ledgers = ledger_rows.groupBy("address").agg(
        F.sort_array(F.collect_list(F.struct("position", *LEDGER_FIELDS))).alias("_ledger"))
    base = stored.select("address", "first_deposit_at").join(stats, "address", "left")
    scored = _score_lookup(base, config)
    has = F.col("trade_count") > 0
    prof = (stored.join(scored.select("address", "trade_count", "unique_markets", "max_trade_usdc",
                                      *FACTOR_COLUMNS, F.col("global_score").alias("_recomputed"),
                                      F.col("verdict_class").alias("_class"), F.col("reasons").alias("_reasons")),
                        "address", "left")
            .join(ledgers, "address", "left"))
    return prof.select(
        "address", "insider_score", "anomaly_score", "global_score", "flagged", "first_deposit_at", "scored_at",
        "trade_count", "unique_markets", "max_trade_usdc",
        F.when(has, breakdown()).alias("breakdown"),
        F.when(has, F.col("_recomputed")).alias("recomputed_global_score"),
        F.when(has, F.col("_class")).alias("verdict_class"),
        F.when(has, F.col("_reasons")).otherwise(F.array().cast("array<string>")).alias("reasons"),
        F.coalesce(F.transform("_ledger", lambda e: F.struct(*[e[c].alias(c) for c in LEDGER_FIELDS])),
                   F.array().cast("array<struct<tx_hash:string,condition_id:string,usdc_amount:double,"
                                  "price:double,traded_at:timestamp>>")).alias("ledger"))
