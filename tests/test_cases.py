"""Volume shifts, score calibration and compaction against plain versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, pstdev

import pytest

from tests.compare import assert_same, spark_rows
from tradewatch.config import DEFAULT_AS_OF
from tradewatch.jobs import batch
from tradewatch.jobs.runs import open_store
from tradewatch.operators import cases, shifts
from tradewatch.plans import runs
from tradewatch.sources.tables import read_table


def plain_shifts(rows: list[tuple[str, date, float]]) -> dict[tuple[str, date], str]:
    last, own, out = max(d for _, d, _ in rows), defaultdict(lambda: defaultdict(float)), {}
    for maker, day, usdc in rows:
        own[maker][day] += usdc
    for maker, by_day in own.items():
        first = min(by_day)
        days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
        x = [by_day.get(d, 0.0) for d in days]
        rise = fall = 0.0
        for day, value in zip(days, x) if pstdev(x) else ():
            z = max(-3, min(3, (value - fmean(x)) / pstdev(x)))
            rise, fall = max(0, rise + z - 0.5), max(0, fall - z - 0.5)
            if rise > 5 or fall > 5:
                out[maker, day] = "up" if rise > 5 else "down"
                rise = fall = 0.0
    return out


def test_shifts_equal_a_plain_version(spark, sf001):
    trades = read_table(spark, sf001, "trades").where("maker is not null and traded_at is not null")
    rows = [(r["maker"], r["traded_at"].date(), r["usdc_amount"] or 0.0) for r in trades.collect()]
    got = {(r["maker"], r["day"]): r["direction"] for r in batch.volume_shifts(spark, sf001).collect()}
    assert got == plain_shifts(rows) and got


def test_planted_shifts_are_found_and_steady_wallets_left_alone(spark):
    at = lambda day: datetime(2026, 1, 1, 12) + timedelta(days=day)
    rows = [("up", 10.0 if d < 40 else 100.0, at(d)) for d in range(60)] + [("steady", 10.0 + d % 2, at(d)) for d in range(60)]
    rows += [("spike", 5000.0 if d == 30 else 10.0, at(d)) for d in range(60)]
    rows += [("even", 0.1, at(d)) for d in range(60)]
    found = shifts.volume_shifts(spark.createDataFrame(rows, "maker string, usdc_amount double, traded_at timestamp")).collect()
    assert {r["maker"] for r in found} == {"up"}
    assert any(r["direction"] == "up" and date(2026, 2, 10) <= r["day"] <= date(2026, 2, 16) for r in found)


def plain_isotonic(points: list[tuple[float, int, int]]) -> dict[float, float]:
    blocks = []
    for score, n, bad in sorted(points):
        blocks.append([bad, n, [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {s: bad / n for bad, n, scores in blocks for s in scores}


def test_calibration_equals_a_plain_version(spark, sf001):
    rows = [(f"W{i}", (i * 37 % 100) / 100) for i in range(400)] + [("none", None)]
    wallets = spark.createDataFrame(rows, "address string, global_score double")
    listed = spark.createDataFrame([(f" w{i} ", "x") for i in range(0, 400, 7) if i * 37 % 100 > i % 90] * 2, "address string, label string")
    for wallet_rows, watchlist in ((wallets, listed), (read_table(spark, sf001, "wallets"), read_table(spark, sf001, "watchlist"))):
        found = cases.calibrate_scores(wallet_rows, watchlist).collect()
        want = plain_isotonic([(r["global_score"], r["wallets"], r["known_bad"]) for r in found])
        assert {r["global_score"]: r["calibrated"] for r in found} == pytest.approx(want)
        assert sum(r["known_bad"] for r in found) > 0
        assert sum(r["wallets"] for r in found) == wallet_rows.where("global_score is not null").count()
    assert cases.calibrate_scores(wallets.limit(0), listed).count() == 0


def test_compaction_leaves_few_files_and_every_row(spark, sf001):
    store = open_store(spark, sf001, "test-compact", empty=("trades",))
    trades = read_table(spark, sf001, "trades")
    for part in trades.randomSplit([1.0] * 4, seed=1):
        store.append("trades", part, "load")
    count = lambda: runs.files_per_date(store).agg({"files": "sum"}).first()[0]
    before = count()
    got = runs.compact_trades(store, DEFAULT_AS_OF)
    assert_same(got, spark_rows(trades))
    assert count() < before / 2 and len(store.tables["trades"]) == 1
