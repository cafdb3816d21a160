"""Stored trades are read by their dates."""

from __future__ import annotations

import datetime as dt

import pytest

from tradewatch.jobs.runs import open_store
from tradewatch.plans import runs
from tradewatch.plans.store import TableStore
from tradewatch.schemas import TRADES


def test_only_folders_of_the_wanted_days_are_opened(spark, tmp_path):
    store = TableStore.open(spark, None, str(tmp_path))
    for load, days in enumerate([(1, 2), (2, 3, None)]):
        rows = [(f"h{load}-{day}", "0", "w", "t", "m", "0", 1.0, 0.5, 0, day and dt.datetime(2026, 4, day, 23, tzinfo=dt.timezone.utc))
                for day in days]
        store.append("trades", spark.createDataFrame(rows, TRADES), "load")
    day = lambda n: dt.date(2026, 4, n)
    found = lambda *days: sorted(r["tx_hash"] for r in store.read_days("trades", *days).collect())
    assert found(day(2)) == ["h0-2", "h1-2", "h1-3"] and store.read("trades").count() == 5
    damaged = list(tmp_path.glob("trades/*/trade_date=2026-04-03/*.parquet"))
    for file in damaged:
        file.write_bytes(b"damaged")
    assert damaged and found(day(1), day(2)) == ["h0-1", "h0-2", "h1-2"]
    with pytest.raises(Exception):
        found(day(3))


def test_percentiles_of_new_days_join_the_stored_ones(spark, sf001):
    store = open_store(spark, sf001, "test-percentiles")
    counts = lambda rows: {(r["metric"], r["feed"], r["day"]): r["value_count"] for r in rows.collect()}
    whole = counts(runs.trade_percentiles(store))
    assert counts(runs.trade_percentiles(store, since=dt.date(2026, 5, 20))) == whole
    late = store.read("trades").filter("traded_at >= '2026-05-24'").cache()
    store.append("trades", late, "again")
    more = counts(runs.trade_percentiles(store, since=dt.date(2026, 5, 24)))
    usdc = lambda found: sum(n for (metric, _, day), n in found.items() if metric == "usdc" and day)
    assert usdc(more) == usdc(whole) + late.count() and late.count() > 0
