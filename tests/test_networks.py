"""Linked wallets, bursts and entry gains against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tradewatch.jobs import batch
from tradewatch.operators import bursts, gains, ingest, networks
from tradewatch.sources.tables import read_table


def plain_suspicion(links: list[tuple[str, str]], seeds: set[str]) -> dict[str, float]:
    """Solve for the walk's long-run shares among addresses that links connect to a seed."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
    reached, new = set(seeds), set(seeds)
    while new:
        new = {b for a in new for b in near[a]} - reached
        reached |= new
    names = sorted(reached)
    at, walk = {a: i for i, a in enumerate(names)}, np.zeros((len(names), len(names)))
    for a in names:
        for b in near[a]:
            walk[at[b], at[a]] = 0.85 / len(near[a])
    found = np.linalg.solve(np.eye(len(names)) - walk, [a in seeds for a in names]) if names else np.zeros(0)
    return dict(zip(names, found / found.sum()))


def check_suspicion(links, wallets):
    seeds = {r["address"].lower() for r in wallets.collect() if (r["global_score"] or 0) >= 0.5}
    pairs = [tuple(r) for r in links.collect()]
    want, rows = plain_suspicion(pairs, seeds), networks.suspicion_spread(links, wallets).collect()
    assert {r["address"]: r["suspicion"] for r in rows} == pytest.approx(want, rel=0.01)
    assert all(r["seed"] == (r["address"] in seeds) and r["links"] == sum(a == r["address"] for a, _ in pairs) for r in rows)
    assert len(rows) == len(want)


def test_suspicion_equals_a_plain_solution(spark):
    one_way = [("a", "b"), ("b", "c"), ("c", "a"), *[("hub", f"x{i}") for i in range(30)], ("x0", "a"), ("far", "away"),
               *[(f"p{i}", f"p{i + 1}") for i in range(12)], ("p0", "c")]
    links = spark.createDataFrame(one_way + [(b, a) for a, b in one_way], "address string, other string")
    wallets = spark.createDataFrame([("A", 0.9), ("x3", 0.5), ("alone", 0.7), ("b", 0.49), ("c", None)], "address string, global_score double")
    check_suspicion(links, wallets)
    assert networks.suspicion_spread(links, wallets.limit(0)).count() == 0
    assert networks.suspicion_spread(links.limit(0), wallets).count() == 3


def test_suspicion_on_stored_tables(spark, sf001):
    check_suspicion(networks.transfer_links(read_table(spark, sf001, "transfer_pages")), read_table(spark, sf001, "wallets"))


def test_a_pause_of_half_an_hour_starts_a_new_burst(spark):
    times = ["10:00:00", "10:29:59.999999", "10:59:59.999999", "11:20:00", "11:20:00", "23:50:00", "24:05:00"]
    rows = [("m", 5.0 if i else None, "k", t) for i, t in enumerate(times[:-1])] + [("m", 1.0, None, "next")]
    trades = spark.createDataFrame(rows, "maker string, usdc_amount double, condition_id string, t string").selectExpr(
        "maker", "usdc_amount", "condition_id",
        "if(t = 'next', timestamp'2026-01-02 00:05:00', to_timestamp('2026-01-01 ' || t)) as traded_at")
    got = sorted((r["trade_count"], r["markets"], r["total_usdc"]) for r in bursts.trading_bursts(trades).collect())
    assert got == [(2, 1, 5.0), (2, 1, 6.0), (3, 1, 15.0)]


def test_entry_gains_equal_a_plain_search(spark, sf001):
    t = lambda n: read_table(spark, sf001, n)
    fills = ingest.live_fills(t("chain_logs"), t("chain_blocks")).filter("reason is null")
    ends = {r["condition_id"]: r["end_time"] for r in t("markets").collect()}
    token = {r["asset_id"]: r["condition_id"] for r in t("outcome_tokens").collect()}
    rows = {}
    for r in ingest.fills_to_trades(fills, keep=("maker_asset_id",)).collect():
        end = ends.get(token.get(r["asset_id"]))
        if r["price"] > 0 and end and r["traded_at"] <= end:
            rows[r["tx_hash"], r["log_index"]] = r
    last = {}
    for r in sorted(rows.values(), key=lambda r: (r["traded_at"], r["block_number"], int(r["log_index"]), r["tx_hash"])):
        last[r["asset_id"]] = r["price"]
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for r in rows.values():
        side = 1 if r["maker_asset_id"] == "0" else -1
        own = want[r["maker"]]
        own[0] += 1
        own[1 if side == 1 else 2] += r["usdc_amount"]
        own[3] += side * r["usdc_amount"] / r["price"] * (last[r["asset_id"]] - r["price"])
    got = {r["maker"]: list(r)[1:] for r in gains.entry_gains(fills, t("outcome_tokens"), t("markets")).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    assert all(got[m] == pytest.approx(want[m], abs=1e-6) for m in got)
