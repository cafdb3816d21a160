"""Read-only jobs over a folder of stored tables. Each takes ``(spark, data_dir)`` and returns a
lazy DataFrame (a few resolve one scalar first, such as the newest block or a page bound)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_AS_OF, LOADS, SCORING
from tradewatch.operators import (backtest, bursts, cases, enrich, forest, gains, ingest, networks, reports, rules,
                                  shifts, stats, tables, volumes)
from tradewatch.plans.runs import score_frame
from tradewatch.sources.landed import read_history_records as flatten_history
from tradewatch.sources.landed import read_transfers as flatten_transfers
from tradewatch.sources.tables import read_table

AS_OF = DEFAULT_AS_OF


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_history(_t(spark, data_dir, "history_pages"))


# ---------------------------------------------------------------- history feed


def read_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed history pages flattened to one text row per fill record."""
    return _records(spark, data_dir)


def normalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid history records as trade rows (market and asset '0', block 0)."""
    return ingest.normalize_history(_records(spark, data_dir))


def normalize_history_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid history records as trade rows that keep the record's own market id."""
    return ingest.normalize_history(_records(spark, data_dir), documented=True)


def drop_small_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """History trades worth at least $50."""
    return ingest.drop_small_trades(ingest.normalize_history(_records(spark, data_dir)))


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """History records that cannot become trades, with one reason each."""
    return ingest.history_rejects(_records(spark, data_dir))


def history_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed page: records accepted, dropped as small and rejected."""
    pages = _t(spark, data_dir, "history_pages")
    return ingest.history_load_counts(pages, flatten_history(pages))


def resume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records strictly after the newest stored history trade, or the last seven days."""
    newest = (_t(spark, data_dir, "trades").filter(F.col("block_number") == 0)
              .agg(F.max("traded_at")).first()[0])
    after = newest if newest is not None else AS_OF - timedelta(days=LOADS.backfill_days)
    return ingest.history_cursor_filter(_records(spark, data_dir), after)


def cap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept history trades of the whole pages a 50,000-trade backfill takes."""
    pages = _t(spark, data_dir, "history_pages")
    kept = ingest.drop_small_trades(ingest.normalize_history(flatten_history(pages)))
    taken = ingest.cap_pages(pages, kept, LOADS.backfill_cap)
    return kept.join(taken, "page_id", "left_semi")


# ---------------------------------------------------------------- live feed


def decode_fill_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange's fill logs decoded into typed fields."""
    return ingest.decode_fill_logs(_t(spark, data_dir, "chain_logs"))


def normalize_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded fills as trade rows stamped with their block time."""
    return ingest.normalize_live(_t(spark, data_dir, "chain_logs"), _t(spark, data_dir, "chain_blocks"))


def normalize_live_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live trade rows carrying the market of their outcome token."""
    return ingest.normalize_live(_t(spark, data_dir, "chain_logs"), _t(spark, data_dir, "chain_blocks"),
                                 asset_markets=_t(spark, data_dir, "outcome_tokens"))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill logs that cannot become trades, with one reason each."""
    return ingest.log_rejects(_t(spark, data_dir, "chain_logs"), _t(spark, data_dir, "chain_blocks"))


def live_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block: logs, other events, loaded fills and rejected fills."""
    return ingest.live_load_counts(_t(spark, data_dir, "chain_logs"), _t(spark, data_dir, "chain_blocks"))


def new_block_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs a poll reads after a cursor 3,000 blocks stale, with gap skipping on."""
    head = _t(spark, data_dir, "chain_blocks").agg(F.max("block_number")).first()[0]
    logs = _t(spark, data_dir, "chain_logs")
    if head is None:
        return logs.limit(0)
    return ingest.new_block_logs(logs, head, head - 3000, skip_gaps=True)


# ---------------------------------------------------------------- store changes


def register_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers of stored trades missing from wallets, as new unscored wallets."""
    return tables.register_wallets(_t(spark, data_dir, "wallets"), _t(spark, data_dir, "trades"))


def latest_trade_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytic copy merged to the newest version of each row."""
    return tables.latest_trade_versions(_t(spark, data_dir, "trade_versions"))


def cross_feed_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills stored once per feed under keys that differ in prefix and position."""
    return tables.cross_feed_fills(_t(spark, data_dir, "trades"))


# ---------------------------------------------------------------- funding


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transfer answers flattened to inbound transfers with parsed times."""
    return flatten_transfers(_t(spark, data_dir, "transfer_pages"))


def first_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet's first inbound transfer of the cash token."""
    return enrich.first_deposits(flatten_transfers(_t(spark, data_dir, "transfer_pages")))


def pending_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets still waiting for their funding time."""
    return enrich.pending_wallets(_t(spark, data_dir, "wallets"))


# ---------------------------------------------------------------- statistics and features


def wallet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-maker trading statistics with exact distinct-market counts."""
    return stats.wallet_stats(_t(spark, data_dir, "trades"))


def wallet_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-maker trading statistics with a sketched distinct-market count."""
    return stats.wallet_stats_approx(_t(spark, data_dir, "trades"))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per maker, its top market's share of volume and of rows."""
    return stats.market_concentration(_t(spark, data_dir, "trades"))


def entry_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per maker, its strongest entry-timing tier against market resolution."""
    return stats.entry_timing(_t(spark, data_dir, "trades"), _t(spark, data_dir, "markets"))


def wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features of every maker."""
    return stats.wallet_features(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"), AS_OF)


def wallet_features_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features with the top market's share of rows as concentration."""
    return stats.wallet_features(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"), AS_OF,
                                 documented=True)


# ---------------------------------------------------------------- model


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200-tree forest fitted on every maker's features, as a node table."""
    features = stats.wallet_features(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"), AS_OF)
    return forest.fit_isolation_forest(features)


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw isolation score of every maker."""
    features = stats.wallet_features(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"), AS_OF)
    features = features.persist()
    n = features.count()
    return forest.isolation_scores(features, forest.fit_isolation_forest(features, n=n), n)


def ml_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallets with a stored anomaly score of at least 0.85, ranked, with their figures."""
    wallets = _t(spark, data_dir, "wallets")
    features = stats.wallet_features(_t(spark, data_dir, "trades"), wallets, AS_OF)
    return reports.ml_outliers(wallets, features)


# ---------------------------------------------------------------- scoring


def rule_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rule factors of every registered wallet with trades."""
    factors = rules.rule_factors(stats.wallet_stats(_t(spark, data_dir, "trades")), _t(spark, data_dir, "wallets"))
    return factors.select("address", "timing_factor", "concentration_factor", "size_factor", "age_days",
                          "age_factor", "market_factor")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_frame(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"), AS_OF)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason codes and verdict of every scored wallet."""
    return _scores(spark, data_dir).select("address", "verdict_class", "reasons", "verdict")


def score_wallets_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores under the documented rules: real entry timing and top-market share of volume."""
    return score_frame(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"), AS_OF, documented=True,
                       markets=_t(spark, data_dir, "markets"))


def top_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty flagged wallets with the highest global score, with breakdown and verdict."""
    return reports.top_flagged(_scores(spark, data_dir))


def score_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules-only scores of the watched wallets, as the single-wallet lookup computes them."""
    out = reports.score_selected(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"),
                                 _t(spark, data_dir, "watchlist"))
    return out.select(*reports.SELECTED_COLUMNS)


def validate_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-bad wallets checked against the single-wallet scoring."""
    return reports.validate_watchlist(_t(spark, data_dir, "watchlist"), _t(spark, data_dir, "wallets"),
                                      _t(spark, data_dir, "trades"))


# ---------------------------------------------------------------- lists and dashboards


def flagged_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the flagged list, 25 rows, highest global score first."""
    return reports.flagged_wallets(_t(spark, data_dir, "wallets"))


def flagged_wallet_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second page of ten of the flagged list searched for 'A', lowest model score first."""
    return reports.flagged_wallets(_t(spark, data_dir, "wallets"), search="A", sort_by="anomaly_score",
                                   sort_dir="asc", page=2, per_page=10)


def classify_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detectors fired and severity bands of every wallet."""
    return reports.classify_signals(_t(spark, data_dir, "wallets"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten score bins for flagged and for all wallets."""
    return reports.score_histogram(_t(spark, data_dir, "wallets"))


def system_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven headline counts of wallets and trades."""
    return reports.system_stats(_t(spark, data_dir, "wallets"), _t(spark, data_dir, "trades"))


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score coverage counts and three sample wallets."""
    return reports.score_audit(_t(spark, data_dir, "wallets"), SCORING.threshold)


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest fifty fills overall, of the history feed and of the live feed."""
    return reports.recent_trades(_t(spark, data_dir, "trades"))


def wallet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 200 trades of each watched wallet."""
    return reports.wallet_ledger(_t(spark, data_dir, "trades"), reports.watch_addresses(_t(spark, data_dir, "watchlist")))


def wallet_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the watched wallets: stored and recomputed scores, and the ledger."""
    return reports.wallet_profiles(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"),
                                   _t(spark, data_dir, "watchlist"))


def trade_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills looked up by the hashes of the analytic copy, with market resolution times."""
    hashes = _t(spark, data_dir, "trade_versions").select("tx_hash")
    return reports.trade_detail(_t(spark, data_dir, "trades"), _t(spark, data_dir, "markets"), hashes)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest hundred alerts."""
    return reports.alert_history(_t(spark, data_dir, "alerts"))


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical, live and system dashboard feeds."""
    return reports.activity_feed(_t(spark, data_dir, "trades"), _t(spark, data_dir, "alerts"))


def wallet_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the watched market maker, looked up by its address typed in capitals."""
    watched = _t(spark, data_dir, "watchlist").filter(F.col("label") == "market-maker bot, long history")
    typed = watched.agg(F.min("address")).first()[0] or ""
    return reports.wallet_lookup(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"), typed.upper())


def flagged_market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the volume of flagged wallets, and its part in the last 48 hours."""
    return reports.flagged_market_activity(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"),
                                           _t(spark, data_dir, "markets"))


def backtest_first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet, the day on which the documented rules would first have fired."""
    return backtest.first_alerts(_t(spark, data_dir, "trades"), _t(spark, data_dir, "wallets"),
                                 _t(spark, data_dir, "markets"))


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses ranked by how closely cash transfers link them to flagged wallets."""
    return networks.suspicion_spread(networks.transfer_links(_t(spark, data_dir, "transfer_pages")), _t(spark, data_dir, "wallets"))


def coordinated_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of wallets that trade the same market within a minute of each other."""
    return networks.coordinated_wallets(_t(spark, data_dir, "trades"))


def trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet's trading split at pauses of half an hour or more."""
    return bursts.trading_bursts(_t(spark, data_dir, "trades"))


def entry_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet, live entry prices against each token's last price before its market ended."""
    fills = ingest.live_fills(_t(spark, data_dir, "chain_logs"), _t(spark, data_dir, "chain_blocks"))
    return gains.entry_gains(fills.filter(F.col("reason").isNull()), _t(spark, data_dir, "outcome_tokens"), _t(spark, data_dir, "markets"))


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading volume by day, feed and market with every subtotal."""
    return volumes.volume_report(_t(spark, data_dir, "trades"))


def volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a wallet's trading volume shifted lastingly."""
    return shifts.volume_shifts(_t(spark, data_dir, "trades"))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One case per wallet with critical alerts, with what it has traded since."""
    return cases.alert_cases(_t(spark, data_dir, "alerts"), _t(spark, data_dir, "wallets"), _t(spark, data_dir, "trades"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothed share of known-bad wallets at each global score."""
    return cases.calibrate_scores(_t(spark, data_dir, "wallets"), _t(spark, data_dir, "watchlist"))
