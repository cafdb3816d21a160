"""Distributed ordering helpers against plain sorting on rows built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tradewatch.operators.ordering import global_positions, running_total_before, top_positions


def test_global_positions_match_a_sort(spark):
    random.seed(3)
    rows = [(f"a{i:05d}", float(random.randint(0, 50))) for i in range(5000)]
    df = spark.createDataFrame(rows, "address string, score double").repartition(13)
    ranked = global_positions(df, [F.col("score").desc(), F.col("address").asc()], "rank", partitions=7)
    got = {r["address"]: r["rank"] for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {a: i + 1 for i, (a, _) in enumerate(expected)}


def test_running_totals_across_buckets(spark):
    random.seed(5)
    ids = random.sample(range(100_000), 3000)
    rows = [(i, random.randint(0, 9)) for i in ids]
    df = spark.createDataFrame(rows, "page_id long, kept long").repartition(9)
    got = {r["page_id"]: r["before"] for r in running_total_before(df, "page_id", "kept", "before", 1000).collect()}
    total, expected = 0, {}
    for page, kept in sorted(rows):
        expected[page] = total
        total += kept
    assert got == expected


def test_top_positions_with_and_without_groups(spark):
    rows = [(g, i, float(i % 17)) for g in ("x", "y", "z") for i in range(400)]
    df = spark.createDataFrame(rows, "g string, i long, v double").repartition(6)
    order = [F.col("v").desc(), F.col("i").asc()]
    top = [(r["i"], r["p"]) for r in top_positions(df.filter("g = 'x'"), order, 25, "p").collect()]
    assert top == [(i, n + 1) for n, (_, i, _) in enumerate(sorted((r for r in rows if r[0] == "x"),
                                                                   key=lambda r: (-r[2], r[1]))[:25])]
    grouped = top_positions(df, order, 10, "p", partition_by=["g"]).collect()
    assert len(grouped) == 30 and {r["p"] for r in grouped} == set(range(1, 11))
