"""Runs that write: replays add nothing, enrichment never overwrites, steps see each other's
writes, and the full refresh keeps every wallet."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tradewatch.config import DEFAULT_AS_OF
from tradewatch.jobs.runs import open_store
from tradewatch.operators import tables
from tradewatch.plans import runs
from tradewatch.plans.store import TableStore
from tradewatch.sources.tables import read_table


def test_loads_are_idempotent_and_register_makers(spark, sf001):
    store = open_store(spark, sf001, "test-loads")
    first_history = runs.load_history(store, DEFAULT_AS_OF).count()
    first_live = runs.poll_live(store, DEFAULT_AS_OF).count()
    assert first_history > 0 and first_live > 0
    # The cursor moved past the loaded records, so a second resumed load adds nothing; a full
    # reload adds the older records once, and repeating it adds nothing.
    assert runs.load_history(store, DEFAULT_AS_OF).count() == 0
    everything = DEFAULT_AS_OF.replace(year=2000)
    older = runs.load_history(store, DEFAULT_AS_OF, after=everything, cap=0).count()
    assert runs.load_history(store, DEFAULT_AS_OF, after=everything, cap=0).count() == 0
    assert runs.poll_live(store, DEFAULT_AS_OF).count() == 0
    trades = store.read("trades")
    assert trades.groupBy("tx_hash", "log_index").count().filter("count > 1").count() == 0
    appended = trades.join(read_table(spark, sf001, "trades"), ["tx_hash", "log_index"], "left_anti")
    makers = appended.select(F.col("maker").alias("address")).filter("address IS NOT NULL").distinct()
    assert makers.join(store.read("wallets"), "address", "left_anti").count() == 0
    versions = store.read("trade_versions").count()
    assert versions == read_table(spark, sf001, "trade_versions").count() + first_history + first_live + older
    reasons = {r["reason"] for r in store.read("log_rejects").select("reason").distinct().collect()}
    assert reasons <= {"bad_topics", "bad_data", "amount_overflow", "missing_block"}


def test_a_resumed_store_sees_committed_tables(spark, sf001):
    store = open_store(spark, sf001, "test-resume")
    runs.poll_live(store, DEFAULT_AS_OF)
    reopened = TableStore.open(spark, sf001, store.work_dir)
    assert reopened.tables == store.tables and reopened.state == store.state
    assert runs.poll_live(reopened, DEFAULT_AS_OF).count() == 0


def test_enrichment_twice_changes_nothing(spark, sf001):
    store = open_store(spark, sf001, "test-enrich")
    once = runs.enrich_deposits(store, DEFAULT_AS_OF)
    twice = runs.enrich_deposits(store, DEFAULT_AS_OF)
    assert_same(twice, spark_rows(once))
    before = read_table(spark, sf001, "wallets").filter("first_deposit_at IS NOT NULL")
    kept = before.join(once, ["address", "first_deposit_tx", "first_deposit_at"], "left_anti")
    assert kept.count() == 0


def test_upgrade_twice_changes_nothing(spark, sf001):
    wallets, old = read_table(spark, sf001, "wallets"), read_table(spark, sf001, "old_wallets")
    once = tables.upgrade_wallets(wallets, old)
    assert_same(tables.upgrade_wallets(once, old), spark_rows(once))


def test_full_refresh_keeps_every_wallet_and_scores_consistently(spark, sf0001):
    store = open_store(spark, sf0001, "test-refresh")
    final = runs.run_pipeline(store, DEFAULT_AS_OF, "full")
    rows = final.collect()
    original = {r["address"] for r in read_table(spark, sf0001, "wallets").collect()}
    assert original <= {r["address"] for r in rows}
    assert len(rows) == len({r["address"] for r in rows})
    for r in rows:
        if r["scored_at"] == DEFAULT_AS_OF.replace(tzinfo=None) and r["global_score"] is not None:
            assert 0.0 <= r["anomaly_score"] <= 1.0
            assert r["flagged"] == (r["global_score"] >= 0.5)
    types = {r["type"] for r in store.read("alerts").select("type").distinct().collect()}
    assert {"info", "scoring_complete"} <= types


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_history_cursor_ignores_the_local_time_zone(spark, sf001, monkeypatch, zone):
    store = open_store(spark, sf001, "test-zone")
    newest = store.read("trades").where("block_number = 0").selectExpr("unix_micros(max(traded_at))").first()[0]
    with monkeypatch.context() as patch:
        patch.setenv("TZ", zone)
        time.tzset()
        found = runs.newest_history_time(store)
    time.tzset()
    assert round(found.timestamp() * 1_000_000) == newest
