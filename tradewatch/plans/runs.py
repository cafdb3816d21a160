"""The runs that change the stored tables: loads, enrichment, the model, scoring, and the full
refresh that chains them. Each step reads the store, writes new folders, then moves the store's
pointers, so the next step always sees the previous one's written tables.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tradewatch.config import CHAIN, FOREST, LOADS, SCORING, ChainConfig, ForestConfig, ScoringConfig
from tradewatch.operators import enrich, forest, half_space, ingest, repair, reports, rules, stats, tables, volumes
from tradewatch.plans import sums
from tradewatch.plans.store import TableStore, alert_rows
from tradewatch.schemas import TRADE_COLUMNS, WALLET_COLUMNS
from tradewatch.sources.landed import read_history_records, read_transfers

log = logging.getLogger("tradewatch")

STORED = "stored"


def _ts(at: datetime):
    return F.lit(at).cast("timestamp")


def one_step(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make everything that ``run`` writes to its store take effect together, or nothing of it."""

    @wraps(run)
    def whole(store: TableStore, *args, **kwargs) -> DataFrame:
        with store.step():
            return run(store, *args, **kwargs)

    return whole


def write_new_trades(store: TableStore, appended: DataFrame, as_of: datetime, label: str) -> DataFrame:
    """Append new fills to the trade store and its analytic copy, and register new makers."""
    written = store.append("trades", appended, label)
    store.append("trade_versions", tables.analytic_rows(written, _ts(as_of)), label, clustered=True)
    new_wallets = tables.register_wallets(store.read("wallets"), written)
    store.append("wallets", new_wallets, f"{label}-register")
    return written


HISTORY_CURSOR = "newest_history_trade"


def _newest_history(trades: DataFrame) -> datetime | None:
    """The latest time of a history trade, read as a number so that no time zone plays a part."""
    micros = trades.filter(F.col("block_number") == 0).agg(F.unix_micros(F.max("traded_at"))).first()[0]
    return None if micros is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def newest_history_time(store: TableStore) -> datetime | None:
    """The newest stored history trade time: kept in the store's state once known, so only the
    first load scans the trade store for it."""
    if HISTORY_CURSOR in store.state:
        saved = store.state[HISTORY_CURSOR]
        return None if saved is None else datetime.fromisoformat(saved)
    newest = _newest_history(store.read("trades"))
    store.set_state(HISTORY_CURSOR, None if newest is None else newest.isoformat())
    return newest


def remember_history_time(store: TableStore, appended: DataFrame) -> None:
    """Advance the saved newest history trade time past the rows just appended."""
    newest = _newest_history(appended)
    if newest is None:
        return
    known = newest_history_time(store)
    store.set_state(HISTORY_CURSOR, (max(newest, known) if known else newest).isoformat())


@one_step
def load_history(store: TableStore, as_of: datetime, after: datetime | None = None, cap: int = LOADS.backfill_cap,
                 days: int = LOADS.backfill_days, label: str = "backfill") -> DataFrame:
    """Load landed history pages: resume, cap by whole pages, validate, drop small, append once.

    Records count only when their time is strictly after ``after``; by default that is the newest
    stored history trade, or ``as_of - days`` when none is stored. Rejected records go to the
    quarantine table with their reason, once each however often they are read; each page with kept trades publishes a batch alert.
    Returns the appended trades.
    """
    pages = store.read("history_pages")
    if after is None:
        newest = newest_history_time(store)
        after = newest if newest is not None else as_of - timedelta(days=days)
    records = ingest.history_cursor_filter(read_history_records(pages), after, undated=True)
    classified = ingest.classify_history(records).persist(StorageLevel.MEMORY_AND_DISK)
    kept = (classified.filter(F.col("status") == "accepted")
            .withColumn("price", F.col("price_value")).select(*ingest.HISTORY_TRADE_COLUMNS))
    taken = ingest.cap_pages(pages, kept, cap)
    kept_taken = kept.join(taken, "page_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    rejected = (classified.filter(~F.col("status").isin("accepted", "small"))
                .select("page_id", "position", "id", F.col("status").alias("reason")))
    store.append("history_rejects", rejected.join(store.read("history_rejects"), ["page_id", "position"], "left_anti"),
                 f"{label}-rejects")
    appended = tables.append_trades(store.read("trades"), kept_taken, None)
    written = write_new_trades(store, appended, as_of, label)
    remember_history_time(store, written)
    per_page = kept_taken.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    store.publish(per_page.select(
        F.lit("historical_batch").alias("type"),
        F.concat(F.lit("Indexed "), F.col("n").cast("string"), F.lit(" trades from history page "),
                 F.col("page_id").cast("string")).alias("message"),
        _ts(as_of).alias("timestamp"),
        F.create_map(F.lit("page_id"), F.col("page_id").cast("string"),
                     F.lit("count"), F.col("n").cast("string")).alias("data")), f"{label}-alerts")
    kept_taken.unpersist()
    classified.unpersist()
    return written


POLLED_FILLS = "last_poll_fills"  # fills the last poll could load, whether stored before or not
RESCORE_DUE = "rescore_due"  # fills loaded since the last whole rescore; a crash in between keeps them due


@one_step
def poll_live(store: TableStore, as_of: datetime, cursor: int | None | str = STORED, skip_gaps: bool = False,
              chain: ChainConfig = CHAIN, label: str = "live") -> DataFrame:
    """One live poll: fill logs after the cursor up to the newest block, appended once each.

    The stored cursor is the saved one, else the largest stored block number; ``None`` means no
    cursor (read the last 100 blocks). The cursor is saved only after the rows are written.
    Returns the appended trades.
    """
    blocks = store.read("chain_blocks")
    head = blocks.agg(F.max("block_number")).first()[0]
    if head is None:
        store.set_state(POLLED_FILLS, 0)
        return store.read("trades").limit(0)
    if cursor == STORED:
        cursor = store.state.get("last_trade_block")
        if cursor is None:
            stored = store.read("trades")
            if skip_gaps:  # history trades have block 0, which says nothing about a gap
                stored = stored.filter("block_number > 0")
            cursor = stored.agg(F.max("block_number")).first()[0]
    logs = ingest.new_block_logs(store.read("chain_logs"), head, cursor, skip_gaps)
    fills = ingest.live_fills(logs, blocks, chain).persist(StorageLevel.MEMORY_AND_DISK)
    store.append("log_rejects", fills.filter(F.col("reason").isNotNull())
                 .select("tx_hash", "log_index", "block_number", "reason"), f"{label}-rejects")
    incoming = ingest.fills_to_trades(fills.filter(F.col("reason").isNull()))
    appended = tables.append_trades(store.read("trades"), None, incoming)
    written = write_new_trades(store, appended, as_of, label)
    count = written.count()
    store.set_state("last_trade_block", int(head))
    polled = incoming.count()
    store.set_state(POLLED_FILLS, polled)
    store.set_state(RESCORE_DUE, store.state.get(RESCORE_DUE, 0) + polled)
    if count:
        store.publish(alert_rows(store.spark, as_of, [
            ("live_trade", f"Loaded {count} live trades up to block {head}", {"count": str(count)})]), f"{label}-alert")
    fills.unpersist()
    return written


def enrich_deposits(store: TableStore, as_of: datetime, chain: ChainConfig = CHAIN, label: str = "enrich") -> DataFrame:
    """Fill pending wallets' first deposits from landed transfer answers; a new wallets snapshot."""
    wallets = store.read("wallets")
    pending = wallets.filter(F.col("first_deposit_at").isNull()).count()
    deposits = enrich.first_deposits(read_transfers(store.read("transfer_pages")), chain)
    store.publish(alert_rows(store.spark, as_of, [
        ("info", f"Enriching {pending} wallets without a funding time", None)]), f"{label}-start")
    started = time.time()
    with store.step():
        written = store.replace("wallets", enrich.enrich_wallets(wallets, deposits), label)
        left = written.filter(F.col("first_deposit_at").isNull()).count()
        done = pending - left
        log.info("enriched %d wallets in %.1fs", done, time.time() - started)
        store.publish(alert_rows(store.spark, as_of, [
            ("info", f"Enrichment complete: {done} wallets enriched", {"enriched": str(done)})]), f"{label}-end")
    return written


def detect_anomalies(store: TableStore, as_of: datetime, config: ForestConfig = FOREST,
                     scoring: ScoringConfig = SCORING, documented: bool = False, label: str = "model",
                     per_market: DataFrame | None = None) -> DataFrame:
    """Model run: features for every maker, forest fit, raw scores, min-max scaling; the scores
    are written into a new wallets snapshot for registered makers. Returns
    ``(maker, anomaly_score, registered)`` as written. ``per_market`` is the trades' aggregate per maker
    and market, if the caller has it."""
    wallets = store.read("wallets")
    if per_market is None:
        per_market = stats.maker_markets(store.read("trades"))
    started = time.time()
    features = stats.wallet_features_from(per_market, wallets, as_of, documented).persist(StorageLevel.MEMORY_AND_DISK)
    n = features.count()
    log.info("built features of %d makers in %.1fs", n, time.time() - started)
    store.publish(alert_rows(store.spark, as_of, [("info", f"Features built for {n} wallets", None)]), f"{label}-built")
    started = time.time()
    fitted = forest.fit_isolation_forest(features, config, n)
    raw = forest.isolation_scores(features, fitted, n, config).persist(StorageLevel.MEMORY_AND_DISK)
    store.publish(alert_rows(store.spark, as_of, [("info", f"Isolation forest fitted on {n} wallets", None)]), f"{label}-fitted")
    scaled = forest.normalize_anomaly(raw)
    log.info("fitted and applied the forest in %.1fs", time.time() - started)
    registered = wallets.select(F.col("address").alias("maker"), F.lit(True).alias("registered"))
    result = (scaled.join(registered, "maker", "left")
              .select("maker", "anomaly_score", F.coalesce("registered", F.lit(False)).alias("registered")))
    folder = store.write_result("anomalies", result)
    written = store.spark.read.parquet(folder)
    updates = written.filter("registered").select(F.col("maker").alias("address"), "anomaly_score")
    high = written.filter(F.col("anomaly_score") >= scoring.model_fires).count()
    with store.step():
        store.replace("wallets", tables.merge_wallet_columns(wallets, updates, ["anomaly_score"]), label)
        store.publish(alert_rows(store.spark, as_of, [
            ("info", f"Model run complete: {high} wallets at or above {scoring.model_fires}",
             {"count": str(high)})]), f"{label}-alerts")
    features.unpersist()
    raw.unpersist()
    return written


@one_step
def score_all_wallets(store: TableStore, as_of: datetime, config: ScoringConfig = SCORING,
                      documented: bool = False, label: str = "scores",
                      per_market: DataFrame | None = None) -> DataFrame:
    """Score every registered wallet with trades, write the scores into a new wallets snapshot,
    and publish critical alerts and a completion alert. Returns the score rows as written."""
    trades, wallets = store.read("trades"), store.read("wallets")
    started = time.time()
    scores = score_frame(trades, wallets, as_of, config, documented, per_market=per_market)
    folder = store.write_result("scores", scores)
    written = store.spark.read.parquet(folder)
    merged = tables.merge_wallet_columns(
        wallets, written, ["insider_score", "anomaly_score", "global_score", "flagged", "scored_at"])
    store.replace("wallets", merged, label)
    counts = written.agg(F.count(F.lit(1)).alias("total"), F.count_if("flagged").alias("flagged")).first()
    total, flagged = counts["total"], counts["flagged"]
    elapsed = max(time.time() - started, 1e-9)
    log.info("scored %d wallets in %.1fs (%.0f wallets/s)", total, elapsed, total / elapsed)
    done = alert_rows(store.spark, as_of, [
        ("scoring_complete", f"Scoring complete: {flagged} of {total} wallets flagged",
         {"flagged": str(flagged), "scored": str(total)})])
    critical = reports.critical_alerts(written, as_of, config).select("type", "message", "timestamp", "data")
    store.publish(critical.unionByName(done), f"{label}-alerts")
    return written


def score_frame(trades: DataFrame, wallets: DataFrame, as_of: datetime, config: ScoringConfig = SCORING,
                documented: bool = False, markets: DataFrame | None = None,
                per_market: DataFrame | None = None) -> DataFrame:
    """Score rows of every registered wallet with trades (no writes).

    With ``documented``, timing comes from entry timing against ``markets`` and concentration
    from the top market's share of volume.
    """
    totals = stats.maker_totals(stats.maker_markets(trades) if per_market is None else per_market)
    wallet_rows = stats.finish_stats(totals, stats.volume_share())
    if not documented:
        return rules.score_wallets(wallet_rows.drop("volume_share"), wallets, as_of, config=config).select(*rules.SCORE_COLUMNS)
    timing = stats.entry_timing(trades, markets)
    extended = wallet_rows.join(timing, "maker", "left")
    return rules.score_wallets(extended, wallets, as_of, timing=F.col("timing_factor"),
                               share=F.col("volume_share"), config=config).select(*rules.SCORE_COLUMNS)


def rescore_all(store: TableStore, as_of: datetime, prefix: str = "", per_market: DataFrame | None = None) -> DataFrame:
    """Refit the model and write fresh anomaly scores, then score every wallet with them. Both steps
    share one aggregate of the trades per maker and market: ``per_market``, if the caller keeps it."""
    if per_market is None:
        per_market = stats.maker_markets(store.read("trades"))
    per_market = per_market.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        detect_anomalies(store, as_of, label=f"{prefix}model", per_market=per_market)
        with store.step():
            scores = score_all_wallets(store, as_of, label=f"{prefix}scores", per_market=per_market)
            store.set_state(RESCORE_DUE, 0)
        return scores
    finally:
        per_market.unpersist()


def announced_rescore(store: TableStore, as_of: datetime, fills: int, rescore: Callable[[], object], label: str) -> None:
    """Enrich, then rescore, with a system alert before and after."""

    def tell(text: str, when: str) -> None:
        store.publish(alert_rows(store.spark, as_of, [("system", f"{text} after {fills} new fills", {"count": str(fills)})]),
                      f"{label}-{when}")

    tell("Rescoring", "start")
    enrich_deposits(store, as_of, label=f"{label}-enrich")
    rescore()
    tell("Rescored", "end")


def poll_and_rescore(store: TableStore, as_of: datetime) -> DataFrame:
    """One cycle of the live loop: poll, and if fills were read since the last rescore, enrich, refit the
    model and rescore everyone. A rescore that a crash cut off is made up for by the next cycle.
    Returns the final wallets table."""
    poll_live(store, as_of)
    count = store.state.get(RESCORE_DUE, 0)
    if count:
        announced_rescore(store, as_of, count, lambda: rescore_all(store, as_of), "cycle")
    return store.read("wallets").select(*WALLET_COLUMNS)


@one_step
def score_new_wallets(store: TableStore, as_of: datetime, config: half_space.HalfSpaceConfig = half_space.HalfSpaceConfig(),
                      label: str = "new-wallets") -> DataFrame:
    """Give makers without a stored model score one at once: ``(maker, anomaly_score, registered)``.

    The first call counts the known wallets in half-space trees and stores the counts; later ones
    only look them up, so a maker's score doesn't change with who else is new. Scores of registered
    makers are written into a new wallets snapshot.
    """
    wallets = store.read("wallets")
    listed = wallets.select(F.col("address").alias("maker"), F.lit(True).alias("registered"), F.col("anomaly_score").isNotNull().alias("known"))
    features = stats.wallet_features(store.read("trades"), wallets, as_of).join(listed, "maker", "left").persist(StorageLevel.MEMORY_AND_DISK)
    if "half_space_masses" not in store.tables:
        known = features.filter("known")
        ranges = store.replace_named("half_space_ranges", half_space.feature_ranges(known), half_space.RANGES, label)
        store.replace_named("half_space_masses", half_space.cell_masses(known, ranges, config), half_space.MASSES, label)
    new = features.filter(~F.coalesce("known", F.lit(False)))
    scores = half_space.half_space_scores(new, store.read_named("half_space_ranges", half_space.RANGES),
                                          store.read_named("half_space_masses", half_space.MASSES), config)
    folder = store.write_result("new-scores", scores.join(listed.select("maker", "registered"), "maker", "left").select(
        "maker", "anomaly_score", F.coalesce("registered", F.lit(False)).alias("registered")))
    features.unpersist()
    written = store.spark.read.parquet(folder)
    updates = written.filter("registered").select(F.col("maker").alias("address"), "anomaly_score")
    store.replace("wallets", tables.merge_wallet_columns(wallets, updates, ["anomaly_score"]), label)
    return written


def trade_percentiles(store: TableStore, label: str = "percentiles", since: date | None = None) -> DataFrame:
    """Percentiles of trade sizes and scores per feed and day and over all days, from daily summaries that
    are stored and can be merged into any longer period.

    With ``since``, only trades from that day on are read. Earlier days keep their stored summaries, with the
    wallet scores of their time.
    """
    trades = store.read_days("trades", since) if since else store.read("trades")
    summaries = volumes.daily_summaries(trades, store.read("wallets"))
    if since:
        earlier = store.read_named("daily_summaries", volumes.SUMMARIES).filter(F.col("day") < F.lit(since))
        summaries = summaries.unionByName(earlier)
    return volumes.percentiles(store.replace_named("daily_summaries", summaries, volumes.SUMMARIES, label))


@one_step
def repair_market_ids(store: TableStore, as_of: datetime, label: str = "repair") -> DataFrame:
    """Fill in unknown markets of stored trades, write a new snapshot and report the numbers."""

    def unknown() -> Row:
        return store.read("trades").filter(repair.market_unknown()).agg(
            F.count_if(F.col("block_number") > 0).alias("live"),
            F.count_if(F.col("block_number") == 0).alias("history"), F.count(F.lit(1)).alias("total")).first()

    before = unknown()
    sums.drop_sums(store)
    written = store.replace("trades", repair.repair_market_ids(
        store.read("trades"), store.read("outcome_tokens"), read_history_records(store.read("history_pages"))), label)
    left = unknown()
    found = {"tokens": before["live"] - left["live"], "history": before["history"] - left["history"],
             "unknown": left["total"]}
    store.publish(alert_rows(store.spark, as_of, [
        ("info", "Markets repaired: {tokens} from tokens, {history} from history, {unknown} left unknown".format(**found),
         {name: str(n) for name, n in found.items()})]), f"{label}-alert")
    return written


def files_per_date(store: TableStore) -> DataFrame:
    """In how many files the stored trades of each date lie."""
    placed = store.read("trades").select(F.to_date("traded_at").alias("day"), F.input_file_name().alias("file"))
    return placed.groupBy("day").agg(F.count_distinct("file").alias("files"))


@one_step
def compact_trades(store: TableStore, as_of: datetime, label: str = "compact") -> DataFrame:
    """Rewrite the trades, which many loads have split into small files, as few files for each date.

    No row changes. The old files stay, and are read until the new ones are complete. The numbers of files
    per date before and after are kept as results, and their totals are published.
    """
    before = store.write_result("files-before", files_per_date(store))
    written = store.replace("trades", store.read("trades"), label)
    after = store.write_result("files-after", files_per_date(store))
    counts = [store.spark.read.parquet(folder).agg(F.sum("files")).first()[0] or 0 for folder in (before, after)]
    store.publish(alert_rows(store.spark, as_of, [
        ("info", f"Trades compacted: {counts[0]} files by date before, {counts[1]} after",
         {"before": str(counts[0]), "after": str(counts[1])})]), f"{label}-alert")
    return written


@one_step
def reconcile_analytic_copy(store: TableStore, as_of: datetime, label: str = "reconcile") -> DataFrame:
    """Report where the analytic copy departs from the stored trades, and append the fills it lacks."""
    trades = store.read("trades")
    folder = store.write_result("differences", repair.reconcile_analytic_copy(trades, store.read("trade_versions")))
    written = store.spark.read.parquet(folder)
    store.append("trade_versions", tables.analytic_rows(repair.missing_fills(trades, written), _ts(as_of)), label)
    found = {r["status"]: str(r["count"]) for r in written.groupBy("status").count().collect()}
    text = ", ".join(f"{n} {status}" for status, n in sorted(found.items())) or "no differences"
    store.publish(alert_rows(store.spark, as_of, [("info", f"Analytic copy checked: {text}", found)]), f"{label}-alert")
    return written


MODES = ("full", "backfill", "score", "enrich", "anomaly")


def run_pipeline(store: TableStore, as_of: datetime, mode: str = "full") -> DataFrame:
    """Run the steps of ``mode`` in order and return the final wallets table.

    ``full``: history backfill, live poll, enrichment, model, rules. ``backfill``: the two loads.
    ``score``: model then rules. ``enrich`` and ``anomaly``: that step alone.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode in ("full", "backfill"):
        load_history(store, as_of)
        poll_live(store, as_of)
    if mode in ("full", "enrich"):
        enrich_deposits(store, as_of)
    if mode in ("full", "score"):
        rescore_all(store, as_of)
    if mode == "anomaly":
        detect_anomalies(store, as_of)
    wallets = store.read("wallets")
    flagged = wallets.filter(F.coalesce("flagged", F.lit(False))).count()
    log.info("run %s finished: %d wallets flagged", mode, flagged)
    return wallets.select(*WALLET_COLUMNS)


def history_run(store: TableStore, as_of: datetime, days: int = LOADS.rebuild_days, cap: int = LOADS.rebuild_cap) -> DataFrame:
    """Load the last ``days`` of landed history, capped at ``cap`` kept trades (0: no cap), then enrich, fit
    the model and score. Returns the final wallets table."""
    store.publish(alert_rows(store.spark, as_of, [
        ("system", f"Full run started: {days} days of history, trade cap {cap}", {"days": str(days), "cap": str(cap)})]), "run-start")
    load_history(store, as_of, after=as_of - timedelta(days=days), cap=cap, label="history-run")
    enrich_deposits(store, as_of)
    rescore_all(store, as_of)
    return store.read("wallets").select(*WALLET_COLUMNS)


def fresh_rebuild(store: TableStore, as_of: datetime, days: int = LOADS.rebuild_days,
                  cap: int = LOADS.rebuild_cap) -> DataFrame:
    """Rebuild the trade store from empty tables: ``days`` of history capped at ``cap`` kept
    trades, then the newest 100 blocks of live fills; then enrich, model and score.

    Returns the rebuilt trades table.
    """
    load_history(store, as_of, after=as_of - timedelta(days=days), cap=cap, label="rebuild-history")
    poll_live(store, as_of, cursor=None, label="rebuild-live")
    enrich_deposits(store, as_of)
    rescore_all(store, as_of)
    return store.read("trades").select(*TRADE_COLUMNS)
