"""Jobs that write: each opens a store over the tables of ``data_dir`` with a new folder under the
session's shared folder for everything it writes, runs, and returns its result as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_AS_OF
from tradewatch.operators import ingest, reports, tables
from tradewatch.plans import runs
from tradewatch.plans.store import TableStore
from tradewatch.schemas import WALLET_COLUMNS
from tradewatch.session import new_run_dir
from tradewatch.sources.landed import read_history_records

AS_OF = DEFAULT_AS_OF


def open_store(spark: SparkSession, data_dir: str, label: str, empty: tuple[str, ...] = ()) -> TableStore:
    """A store over ``data_dir`` writing to a new folder named after the job."""
    return TableStore.open(spark, data_dir, new_run_dir(spark, label), empty)


def score_all_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: score every registered wallet with trades, write the scores and alerts."""
    return runs.score_all_wallets(open_store(spark, data_dir, "score"), AS_OF)


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical alerts of one scoring run, as appended to the alert table."""
    store = open_store(spark, data_dir, "critical")
    scores = runs.score_all_wallets(store, AS_OF)
    return reports.critical_alerts(scores, AS_OF)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model run: scaled anomaly score of every maker, written to registered wallets."""
    return runs.detect_anomalies(open_store(spark, data_dir, "model"), AS_OF)


def rescore_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model, then score every wallet with the fresh model scores."""
    return runs.rescore_all(open_store(spark, data_dir, "rescore"), AS_OF)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, live poll, enrichment, model and rules in order; the final wallets table."""
    return runs.run_pipeline(open_store(spark, data_dir, "refresh"), AS_OF, "full")


def fresh_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trade store from empty tables, then enrich, model and score."""
    store = open_store(spark, data_dir, "rebuild",
                       empty=("trades", "wallets", "trade_versions", "alerts", "history_rejects", "log_rejects"))
    return runs.fresh_rebuild(store, AS_OF)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed history pages into the store; the appended trades."""
    return runs.load_history(open_store(spark, data_dir, "backfill"), AS_OF)


def poll_live_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """One live poll after the stored cursor; the appended trades."""
    return runs.poll_live(open_store(spark, data_dir, "poll"), AS_OF)


def enrich_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill pending first deposits from landed transfer answers; the new wallets table."""
    return runs.enrich_deposits(open_store(spark, data_dir, "enrich"), AS_OF).select(*WALLET_COLUMNS)


def upgrade_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine first-layout wallet rows with the current ones; written to a new folder."""
    store = open_store(spark, data_dir, "upgrade")
    upgraded = tables.upgrade_wallets(store.read("wallets"), store.read("old_wallets"))
    return store.replace("wallets", upgraded, "upgrade")


def upgrade_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine first-layout trade rows with the current ones; written to a new folder."""
    store = open_store(spark, data_dir, "upgrade-trades")
    return store.replace("trades", tables.upgrade_trades(store.read("trades"), store.read("old_trades")), "upgrade")


def append_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed history and live fills to the trade store once; the rows added."""
    store = open_store(spark, data_dir, "append")
    history = ingest.accepted_history(read_history_records(store.read("history_pages")))
    live = ingest.normalize_live(store.read("chain_logs"), store.read("chain_blocks"))
    return store.append("trades", tables.append_trades(store.read("trades"), history, live), "append")


def poll_live_gap_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One live poll that jumps over a long gap to the latest blocks; the appended trades."""
    return runs.poll_live(open_store(spark, data_dir, "poll-gap"), AS_OF, skip_gaps=True)


def poll_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live loop's whole cycle: poll, then enrich, refit and rescore; the final wallets table."""
    return runs.poll_and_rescore(open_store(spark, data_dir, "cycle"), AS_OF)


def run_pipeline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, then rules, over the stored tables; the final wallets table."""
    return runs.run_pipeline(open_store(spark, data_dir, "pipeline-score"), AS_OF, "score")


def run_pipeline_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill pending first deposits only; the new wallets table, with the number of wallets filled."""
    store = open_store(spark, data_dir, "pipeline-enrich")
    pending = store.read("wallets").filter("first_deposit_at IS NULL").count()
    wallets = runs.run_pipeline(store, AS_OF, "enrich")
    left = wallets.filter("first_deposit_at IS NULL").count()
    return wallets.withColumn("enriched_count", F.lit(pending - left).cast("long"))


def repair_market_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give stored trades with an unknown market their real one; all trades."""
    return runs.repair_market_ids(open_store(spark, data_dir, "repair"), AS_OF)


def reconcile_analytic_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between stored trades and their analytic copy, whose missing fills are added."""
    return runs.reconcile_analytic_copy(open_store(spark, data_dir, "reconcile"), AS_OF)


def full_history_run(spark: SparkSession, data_dir: str, days: int = 365, cap: int = 0) -> DataFrame:
    """Everything anew from the landed history of ``days`` days: load, enrich, fit, score; the wallets table."""
    store = open_store(spark, data_dir, "history-run",
                       empty=("trades", "wallets", "trade_versions", "alerts", "history_rejects", "log_rejects"))
    return runs.history_run(store, AS_OF, days, cap)


def score_new_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scores of makers that came after the last model run, without a refit."""
    return runs.score_new_wallets(open_store(spark, data_dir, "new-wallets"), AS_OF)


def trade_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of trade sizes and wallet scores per feed and day, and over all days."""
    return runs.trade_percentiles(open_store(spark, data_dir, "percentiles"))


def compact_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trade store as few files for each date; all trades."""
    return runs.compact_trades(open_store(spark, data_dir, "compact"), AS_OF)
