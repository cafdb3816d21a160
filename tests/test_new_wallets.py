"""Scores of new wallets, and percentiles from merged sketches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_AS_OF
from tradewatch.jobs.runs import open_store, trade_percentiles
from tradewatch.operators import half_space
from tradewatch.operators.stats import FEATURE_COLUMNS
from tradewatch.plans import runs
from tradewatch.sources.tables import read_table


def features(spark, rows):
    return spark.createDataFrame([(str(m), *map(float, v)) for m, v in rows], "maker string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))


def test_far_wallets_outscore_usual_ones_in_any_cut(spark):
    known = features(spark, [(i, (3 + i % 9, 1 + i % 3, 100 + i, 300 + 2 * i, 50 + i % 40, 0.2 + i % 5 / 10, i % 60)) for i in range(500)])
    usual = [(f"u{i}", (7, 2, 340 + i, 790 + i, 70, 0.4, 30)) for i in range(5)]
    far = [(f"f{i}", (90_000, 4_000, 10**7, 10**9, 10**6, 0.4, 30 * i)) for i in range(3)]
    ranges = half_space.feature_ranges(known)
    masses = half_space.cell_masses(known, ranges)
    parts = half_space.cell_masses(known.where("maker < '3'"), ranges).union(half_space.cell_masses(known.where("maker >= '3'"), ranges))
    merged = parts.groupBy("tree", "cell").agg(F.sum("mass").alias("mass"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, masses.collect()))
    score = lambda rows: {r[0]: r[1] for r in half_space.half_space_scores(features(spark, rows), ranges, masses).collect()}
    both = score(usual + far)
    assert min(both[m] for m, _ in far) > max(both[m] for m, _ in usual) and all(0 <= s <= 1 for s in both.values())
    assert both == score(far[:1]) | score(far[1:]) | score(usual)
    one = known.limit(1)
    lone = half_space.half_space_scores(one, half_space.feature_ranges(one), half_space.cell_masses(one, half_space.feature_ranges(one)))
    assert lone.first()["anomaly_score"] == 0


def test_new_wallets_get_stored_scores_without_a_refit(spark, sf001):
    store = open_store(spark, sf001, "test-new")
    before = {r["address"]: r for r in store.read("wallets").collect()}
    first = runs.score_new_wallets(store, DEFAULT_AS_OF).collect()
    known = {a for a, r in before.items() if r["anomaly_score"] is not None}
    makers = {r["maker"] for r in read_table(spark, sf001, "trades").where("maker is not null").select("maker").distinct().collect()}
    assert {r["maker"] for r in first} == makers - known
    new = {r["maker"]: r["anomaly_score"] for r in first if r["registered"]}
    assert new.keys() == (makers - known) & before.keys()
    for r in store.read("wallets").collect():
        assert r["anomaly_score"] == new.get(r["address"], before[r["address"]]["anomaly_score"])
        assert r["global_score"] == before[r["address"]]["global_score"]
    masses = store.tables["half_space_masses"]
    assert {r["maker"] for r in runs.score_new_wallets(store, DEFAULT_AS_OF).collect()} == makers - known - new.keys()
    assert store.tables["half_space_masses"] == masses


def test_percentiles_stay_within_one_percent_of_rank(spark, sf001):
    trades = read_table(spark, sf001, "trades").toPandas()
    trades["feed"] = trades.block_number.map(lambda b: "live" if b > 0 else "historical")
    scores = {r["address"]: r["global_score"] for r in read_table(spark, sf001, "wallets").collect()}
    trades["score"] = trades.maker.map(scores)
    trades["day"] = trades.traded_at.dt.date
    rows = trade_percentiles(spark, sf001).collect()
    assert len(rows) == len({(r["metric"], r["feed"], r["day"]) for r in rows}) > 100
    for r in rows:
        own = trades[(trades.feed == r["feed"]) & ((trades.day == r["day"]) if r["day"] else True)]
        values = own["usdc_amount" if r["metric"] == "usdc" else "score"].dropna().astype(float)
        assert r["value_count"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (values == r[name]).any()
            assert (values < r[name]).mean() <= q + 0.01 and (values <= r[name]).mean() >= q - 0.01
