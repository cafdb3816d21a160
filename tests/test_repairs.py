"""Repairs, replays of history, single pipeline modes and the live cycle, on rows built here and on
the bundled tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tradewatch.config import DEFAULT_AS_OF
from tradewatch.jobs import batch
from tradewatch.jobs import runs as jobs
from tradewatch.jobs.runs import open_store
from tradewatch.operators import backtest, repair, reports, tables
from tradewatch.plans import runs
from tradewatch.schemas import MARKETS, TRADE_COLUMNS, TRADES, WALLETS

UTC = dt.timezone.utc


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 4, day, hour, tzinfo=UTC)


def test_first_alert_sees_only_trades_up_to_its_day(spark):
    trades = spark.createDataFrame([
        ("h1", "0", "w", "t", "m1", "0", 100.0, 0.5, 0, at(1)),
        ("h2", "0", "w", "t", "m1", "0", 30000.0, 0.5, 0, at(3)),   # an hour before the market ends
        ("h3", "0", "w", "t", "m2", "0", 50.0, 0.5, 0, at(9)),
        ("h4", "0", "w", "t", "m1", "0", 9.0, 0.5, 0, None),
        ("h5", "0", "calm", "t", None, "0", None, 0.5, 0, at(2)),
    ], TRADES)
    wallets = spark.createDataFrame([("w", None, at(1, 0), *[None] * 5), ("calm", *[None] * 7)], WALLETS)
    markets = spark.createDataFrame([("m1", None, at(3, 13)), ("m2", None, None)], MARKETS)
    rows = backtest.first_alerts(trades, wallets, markets).collect()
    assert [tuple(r) for r in rows] == [("w", dt.date(2026, 4, 3), 1.0, 2, 30100.0, 50.0)]


def test_repair_leaves_ambiguous_markets_and_repeats_to_no_effect(spark):
    trades = spark.createDataFrame([
        ("live", "1", "w", "t", "0", "token", 1.0, 0.5, 7, at(1)),
        ("hist", "2", "w", "t", None, "0", 1.0, 0.5, 0, at(1)),
        ("two", "0", "w", "t", "0", "0", 1.0, 0.5, 0, at(1)),
        ("known", "0", "w", "t", "m9", "token", 1.0, 0.5, 7, at(1)),
        ("noblock", "0", "w", "t", "0", "token", 1.0, 0.5, None, at(1)),
    ], TRADES)
    tokens = spark.createDataFrame([("token", "m1")], "asset_id string, condition_id string")
    records = spark.createDataFrame([("hist_2_x", "m2"), ("hist_2", "0"), ("two", "m3"), ("two", "m4"), (None, "m5")],
                                    "id string, market_id string")
    once = repair.repair_market_ids(trades, tokens, records)
    found = {r["tx_hash"]: r["condition_id"] for r in once.collect()}
    assert found == {"live": "m1", "hist": "m2", "two": "0", "known": "m9", "noblock": "0"}
    assert_same(repair.repair_market_ids(once, tokens, records), spark_rows(once))


def test_reconciling_adds_the_missing_fills(spark, odd):
    store = open_store(spark, odd, "test-reconcile")
    found = {r["status"] for r in runs.reconcile_analytic_copy(store, DEFAULT_AS_OF).collect()}
    assert "missing" in found
    again = {r["status"] for r in runs.reconcile_analytic_copy(store, DEFAULT_AS_OF).collect()}
    assert again == found - {"missing"}


def test_trade_upgrade_twice_changes_nothing(spark, sf001):
    store = open_store(spark, sf001, "test-upgrade")
    once = tables.upgrade_trades(store.read("trades"), store.read("old_trades"))
    assert_same(tables.upgrade_trades(once, store.read("old_trades")), spark_rows(once))


def test_lookup_gives_the_profile_in_any_case(spark, sf001):
    profiles = batch.wallet_profiles(spark, sf001)
    found = batch.wallet_lookup(spark, sf001)
    row = found.first()
    assert found.count() == 1
    assert_same(found, spark_rows(profiles.filter(F.col("address") == row["address"])))
    store = open_store(spark, sf001, "test-lookup")
    assert reports.wallet_lookup(store.read("trades"), store.read("wallets"), "0xNobody").count() == 0


def test_enrich_mode_counts_what_it_filled(spark, sf001):
    before = open_store(spark, sf001, "test-enriched").read("wallets").filter("first_deposit_at IS NULL")
    out = jobs.run_pipeline_enrich(spark, sf001)
    filled = out.filter("first_deposit_at IS NOT NULL").join(before.select("address"), "address").count()
    assert filled > 0
    assert {r["enriched_count"] for r in out.select("enriched_count").distinct().collect()} == {filled}


def test_score_mode_leaves_wallets_without_trades_alone(spark, sf0001):
    store = open_store(spark, sf0001, "test-score-mode")
    before = store.read("wallets")
    makers = store.read("trades").select(F.col("maker").alias("address")).distinct()
    once = runs.run_pipeline(store, DEFAULT_AS_OF, "score")
    assert_same(once.join(makers, "address", "left_anti"), spark_rows(before.join(makers, "address", "left_anti")))
    assert once.join(makers, "address").filter("anomaly_score IS NULL OR insider_score IS NULL").count() == 0
    assert_same(runs.run_pipeline(store, DEFAULT_AS_OF, "score"), spark_rows(once))


def test_gap_skipping_poll_loads_only_the_latest_blocks(spark, sf001):
    store = open_store(spark, sf001, "test-gap")
    head = store.read("chain_blocks").agg(F.max("block_number")).first()[0]
    first = store.read("chain_logs").agg(F.min("block_number")).first()[0]
    added = runs.poll_live(store, DEFAULT_AS_OF, cursor=first, skip_gaps=True)
    assert added.columns == TRADE_COLUMNS
    assert added.filter(F.col("block_number") <= head - 1000).count() == 0
    assert store.state["last_trade_block"] == head
    assert runs.poll_live(store, DEFAULT_AS_OF, skip_gaps=True).count() == 0


def test_the_live_cycle_rescores_only_after_new_fills(spark, sf0001):
    store = open_store(spark, sf0001, "test-cycle")
    runs.poll_and_rescore(store, DEFAULT_AS_OF)
    assert store.state[runs.POLLED_FILLS] > 0
    scored = store.tables["wallets"]
    runs.poll_and_rescore(store, DEFAULT_AS_OF)
    assert store.state[runs.POLLED_FILLS] == 0
    assert store.tables["wallets"][:len(scored)] == scored
    messages = [r["message"] for r in store.read("alerts").filter("message LIKE 'Rescor%'").collect()]
    assert len(messages) == 2


def test_busy_markets_are_dealt_anew_between_join_and_grouping(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (batch.backtest_first_alert, batch.flagged_market_activity):
            plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
            joins = [line for line in plan.splitlines() if "Exchange hashpartitioning(condition_id" in line and "_part" in line]
            groups = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "maker" in line and "condition_id" in line]
            assert len(joins) == 2 and groups
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
