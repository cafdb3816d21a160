"""Streams that keep sums, wait for late blocks and rescore after each load."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import spark_rows
from tradewatch.config import DEFAULT_AS_OF
from tradewatch.jobs import runs as run_jobs
from tradewatch.jobs.runs import open_store
from tradewatch.operators import ingest, stats, tables
from tradewatch.plans import runs
from tradewatch.plans.store import TableStore
from tradewatch.sources.tables import read_table


def test_sums_do_not_depend_on_partitions(spark, sf001):
    trades = read_table(spark, sf001, "trades")
    one, many = (sorted(map(tuple, stats.wallet_stats(trades.repartition(n)).collect())) for n in (1, 16))
    assert one == many


def expected_fills(spark, folder):
    t = lambda n: read_table(spark, folder, n)
    return spark_rows(tables.append_trades(t("trades"), None, ingest.normalize_live(t("chain_logs"), t("chain_blocks"))))


def test_a_crash_after_the_poll_keeps_the_rescore_due(spark, sf0001, monkeypatch):
    store = open_store(spark, sf0001, "test-cycle")
    with monkeypatch.context() as patch:
        patch.setattr(runs, "enrich_deposits", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            runs.poll_and_rescore(store, DEFAULT_AS_OF)
    resumed = TableStore.open(spark, sf0001, store.work_dir)
    before = resumed.read("wallets").where("scored_at = timestamp'2026-06-01'").count()
    wallets = runs.poll_and_rescore(resumed, DEFAULT_AS_OF)
    assert wallets.where("scored_at = timestamp'2026-06-01'").count() > before
    assert resumed.state[runs.RESCORE_DUE] == 0


def test_a_repeated_backfill_adds_no_rejects(spark, sf001):
    store = open_store(spark, sf001, "test-backfill")
    runs.load_history(store, DEFAULT_AS_OF)
    once = store.read("history_rejects").count()
    runs.load_history(store, DEFAULT_AS_OF)
    assert once and store.read("history_rejects").count() == once


def test_a_data_folder_may_be_a_uri_and_lack_tables(spark, sf0001):
    store = TableStore.open(spark, f"file://{sf0001}", tempfile.mkdtemp(prefix="tradewatch-store-"))
    assert store.read("log_rejects").count() == 0 and store.read("trades").count() > 0


def test_a_history_run_takes_days_and_cap(spark, sf0001):
    wallets = run_jobs.full_history_run(spark, sf0001)
    few = run_jobs.full_history_run(spark, sf0001, days=30, cap=1)
    assert 0 < few.count() < wallets.count()
    assert wallets.where("scored_at is null").count() == 0
