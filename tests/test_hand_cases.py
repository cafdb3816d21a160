"""Tier edges, blends, verdicts and loading rules on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradewatch.functions.columns import fixed_half_even, fixed_half_up, usd_text, with_hex_word_decimal
from tradewatch.operators import ingest, reports, rules, tables
from tradewatch.schemas import TRADES, WALLETS

UTC = dt.timezone.utc


def one(spark, expr, value, ddl="x double"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize("share, expected", [(0.4999, 0.05), (0.5, 0.4), (0.8, 0.8), (0.95, 1.0), (0.0, 0.05)])
def test_concentration_tiers(spark, share, expected):
    assert one(spark, rules.concentration_factor(F.col("x")), share) == expected


@pytest.mark.parametrize("size, expected", [(999.99, 0.05), (1000.0, 0.3), (5000.0, 0.7), (20000.0, 1.0)])
def test_trade_size_tiers(spark, size, expected):
    assert one(spark, rules.size_factor(F.col("x")), size) == expected


@pytest.mark.parametrize("hours, expected", [(None, 0.4), (-1, 1.0), (47 + 59 / 60, 1.0), (48, 0.75),
                                             (8 * 24, 0.35), (31 * 24, 0.05)])
def test_wallet_age_tiers(spark, hours, expected):
    first_trade = dt.datetime(2026, 5, 1, tzinfo=UTC)
    deposit = None if hours is None else first_trade - dt.timedelta(hours=hours)
    df = spark.createDataFrame([(first_trade, deposit)], "first_trade_at timestamp, first_deposit_at timestamp")
    age = rules.factor_columns(F.lit(0.5), F.lit(0.0))
    row = df.withColumn("max_trade_usdc", F.lit(0.0)).withColumn("unique_markets", F.lit(1)).select(*age).first()
    assert row["age_factor"] == expected


@pytest.mark.parametrize("markets, expected", [(1, 1.0), (2, 0.7), (3, 0.7), (4, 0.3), (10, 0.3), (11, 0.05)])
def test_market_count_tiers(spark, markets, expected):
    assert one(spark, rules.market_factor(F.col("x")), markets, "x long") == expected


BLENDS = [
    # timing, concentration, size, age, markets, model, rule, global, flagged, class, reasons
    ((0.5, 1, 1, 1, 1), 0.0, 0.85, 0.51, True, "explained", ["concentration", "new_wallet", "single_market", "large_trade"]),
    ((0.5, 1, 1, 1, 1), 0.85, 0.85, 0.85, True, "high",
     ["concentration", "new_wallet", "single_market", "large_trade", "ml_extreme"]),
    ((0.05, 1, 1, 1, 1), 0.0, 0.715, 0.429, False, "explained", ["concentration", "new_wallet", "single_market", "large_trade"]),
    ((0.5, 0.05, 0.05, 0.05, 0.05), 0.0, 0.185, 0.111, False, "low", []),
    ((0.5, 0.05, 0.05, 0.05, 0.05), 0.9, 0.185, 0.471, False, "high", ["ml_extreme"]),
    ((0.5, 0.4, 0.7, 0.4, 0.7), 0.0, 0.52, 0.312, False, "generic", []),
]


@pytest.mark.parametrize("factors, model, rule, glob, flagged, verdict_class, reasons", BLENDS)
def test_blend_and_verdict(spark, factors, model, rule, glob, flagged, verdict_class, reasons):
    markets = 1 if factors[4] == 1 else (2 if factors[4] == 0.7 else 20)
    largest = 25000.0 if factors[2] == 1 else (5000.0 if factors[2] == 0.7 else 100.0)
    df = spark.createDataFrame([(*map(float, factors), markets, largest)],
                               "timing_factor double, concentration_factor double, size_factor double, "
                               "age_factor double, market_factor double, unique_markets long, max_trade_usdc double")
    row = rules.explain(rules.blend_scores(df, F.lit(model))).first()
    assert row["insider_score"] == pytest.approx(rule)
    assert row["global_score"] == pytest.approx(glob)
    assert row["flagged"] is flagged
    assert row["verdict_class"] == verdict_class
    assert row["reasons"] == reasons
    if "large_trade" in reasons:
        assert "$25000" in row["verdict"]


def test_history_ids_amounts_and_rejects(spark):
    # Made-up history records for the loading rules.
    rows = [
        (0, 0, "0xaa_7", "0xMAKER", "0xTaker", "m1", "100000000", "0.5", "1770000000"),
        (0, 1, "0xaa", "0xm", "0xt", "m1", "99999999", "0.5", "1770000000"),
        (0, 2, "0xaa", "0xm", "0xt", "m1", "200000000", "0.5", "1770000000"),
        (0, 3, "0xaa_", "0xm", "0xt", "m1", "200000000", "0.5", "1770000000"),
        (0, 4, "0xaa_1_2", "0xm", "0xt", "m1", "200000000", "0.5", "1770000000"),
        (0, 5, "0xbb", "0xm", "0xt", "m1", "12.5", "0.5", "1770000000"),
        (0, 6, "0xcc", None, "0xt", "m1", "200000000", "0.5", "1770000000"),
        (0, 7, "0xdd", "0xm", "0xt", "m1", "200000000", "NaN", "1770000000"),
        (0, 8, "0xee", "0xm", "0xt", "m1", "200000000", "0.5", "1.7e9"),
        (0, 9, "0xff", None, "0xt", "m1", "1000", "0.5", "soon"),
    ]
    records = spark.createDataFrame(rows, "page_id long, position int, id string, maker_id string, taker_id string, "
                                          "market_id string, size string, price string, ts_text string")
    status = {r["position"]: (r["status"], r["tx_hash"], r["log_index"], r["usdc_amount"], r["maker"])
              for r in ingest.classify_history(records).collect()}
    assert status[0] == ("accepted", "0xaa", "7", 50.0, "0xmaker")
    assert status[1][0] == "small"
    assert [status[i][2] for i in (2, 3, 4)] == ["0", "", "1"]
    assert status[5][0] == "bad_size"
    assert status[6][0] == "missing_maker"
    assert status[7][0] == "bad_price"
    assert status[8][0] == "bad_timestamp"
    assert status[9][0] == "small"


def test_live_legs_and_big_token_ids(spark):
    word = "8" + "0" * 63
    df = spark.createDataFrame([(word,), ("0" * 63 + "1",), ("f" * 64,)], "w string")
    got = [r["d"] for r in with_hex_word_decimal(df, "w", "d").collect()]
    assert got == [str(int(word, 16)), "1", str(2**256 - 1)]
    assert got[0] == "57896044618658097711785492504343953926634992332820282019728792003956564819968"
    fills = spark.createDataFrame(
        [("0xt1", 0, "0xm", "0xt", "0", "77", 60_000_000, 100_000_000, 1, dt.datetime(2026, 5, 3, tzinfo=UTC)),
         ("0xt2", 1, "0xm", "0xt", "77", "0", 100_000_000, 40_000_000, 2, dt.datetime(2026, 5, 3, tzinfo=UTC)),
         ("0xt3", 2, "0xm", "0xt", "0", "77", 5_000_000, 0, 3, dt.datetime(2026, 5, 3, tzinfo=UTC))],
        "tx_hash string, log_index long, maker string, taker string, maker_asset_id string, taker_asset_id string, "
        "maker_amount long, taker_amount long, block_number long, block_time timestamp")
    out = {r["tx_hash"]: r for r in ingest.fills_to_trades(fills).collect()}
    assert (out["0xt1"]["usdc_amount"], out["0xt1"]["price"], out["0xt1"]["asset_id"]) == (60.0, 0.6, "77")
    assert (out["0xt2"]["usdc_amount"], out["0xt2"]["price"], out["0xt2"]["asset_id"]) == (40.0, 0.4, "77")
    assert out["0xt3"]["price"] == 0.0


@pytest.mark.parametrize("cursor, first", [(None, 9901), (8000, 8001), (7999, 9001)])
def test_poll_start_with_gap_skipping(cursor, first):
    assert ingest.poll_start(10_000, cursor, skip_gaps=True) + 1 == first


def test_first_write_wins_and_takers_are_not_registered(spark):
    t0 = dt.datetime(2026, 5, 1, tzinfo=UTC)
    stored = spark.createDataFrame([("0xs", "0", "0xa", "0xb", "m", "0", 60.0, 0.5, 0, t0)], TRADES)
    history = spark.createDataFrame(
        [(0, 1, "0xk", "0", "0xa", "0xonlytaker", "m", "0", 70.0, 0.5, 0, t0),
         (0, 0, "0xk", "0", "0xa", "0xonlytaker", "m", "0", 80.0, 0.5, 0, t0),
         (0, 2, "0xs", "0", "0xa", "0xb", "m", "0", 90.0, 0.5, 0, t0)],
        "page_id long, position int, tx_hash string, log_index string, maker string, taker string, "
        "condition_id string, asset_id string, usdc_amount double, price double, block_number long, traded_at timestamp")
    added = tables.append_trades(stored, history, None).collect()
    assert [(r["tx_hash"], r["usdc_amount"]) for r in added] == [("0xk", 80.0)]
    wallets = spark.createDataFrame([], WALLETS)
    new = tables.register_wallets(wallets, spark.createDataFrame(added, TRADES)).collect()
    assert [r["address"] for r in new] == ["0xa"] and new[0]["flagged"] is False


def test_number_texts(spark):
    df = spark.createDataFrame([(52.5,), (1250.0,), (1150.0,), (2_500_000.0,), (999.5,)], "x double")
    got = [r["t"] for r in df.select(usd_text(F.col("x")).alias("t")).collect()]
    assert got == ["$53", "$1.3K", "$1.1K", "$2.5M", "$1000"]
    df = spark.createDataFrame([(87.25,), (87.35,), (0.8725,)], "x double")
    assert [r["t"] for r in df.select(fixed_half_even(F.col("x"), 1).alias("t")).collect()] == \
        [f"{87.25:.1f}", f"{87.35:.1f}", f"{0.8725:.1f}"]
    assert [r["t"] for r in df.select(fixed_half_up(F.col("x"), 1).alias("t")).collect()][0] == "87.3"


def test_flagged_pages_tile_the_flagged_set(spark, sf001):
    from tradewatch.sources.tables import read_table
    wallets = read_table(spark, sf001, "wallets")
    first = reports.flagged_wallets(wallets, page=1, per_page=7).collect()
    total, pages = first[0]["total"], first[0]["pages"]
    seen = []
    for page in range(1, pages + 1):
        seen += [r["address"] for r in reports.flagged_wallets(wallets, page=page, per_page=7).collect()]
    assert len(seen) == len(set(seen)) == total
    assert reports.flagged_wallets(wallets, page=pages + 1, per_page=7).count() == 0


def test_exact_rounding_matches_python_and_javascript_rules(spark):
    import random
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
    random.seed(7)
    values = [0.5, 1.5, 2.5, 52.5, 1.15, 1.25, 87.25, 87.35, 0.8725, 0.12345, 999.95, 1e-5, 123456.785]
    values += [round(random.uniform(0, 5000), random.choice([1, 2, 3, 4, 6])) for _ in range(3000)]
    values += [random.uniform(0, 1) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (0, 1, 2, 4):
        out = df.select("x", fixed_half_even(F.col("x"), digits).alias("e"), fixed_half_up(F.col("x"), digits).alias("u"))
        q = Decimal(1).scaleb(-digits)
        for r in out.collect():
            exact = Decimal(r["x"])
            assert r["e"] == str(exact.quantize(q, rounding=ROUND_HALF_EVEN)), (r["x"], digits)
            assert r["u"] == str(exact.quantize(q, rounding=ROUND_HALF_UP)), (r["x"], digits)


def without_broadcasts(spark, run):
    """The result of ``run`` with every join shuffled."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    try:
        return run()
    finally:
        for name in names:
            spark.conf.unset(name)


def test_broadcast_and_shuffled_appends_agree(spark, sf001):
    from tests.compare import assert_same, spark_rows
    from tradewatch.sources.landed import read_history_records
    from tradewatch.sources.tables import read_table
    t = lambda n: read_table(spark, sf001, n)
    history = ingest.drop_small_trades(ingest.normalize_history(read_history_records(t("history_pages"))))
    live = ingest.normalize_live(t("chain_logs"), t("chain_blocks"))
    incoming = tables.ordered_incoming(history, live)
    added = tables.new_trades(t("trades"), incoming, tables.WRITE_ORDER)
    assert added.count() > 0
    assert_same(added, without_broadcasts(spark, lambda: spark_rows(tables.new_trades(
        t("trades"), incoming, tables.WRITE_ORDER))))


def test_broadcast_and_shuffled_registrations_agree(spark, sf001):
    from tests.compare import assert_same, spark_rows
    from tradewatch.sources.tables import read_table
    wallets, trades = read_table(spark, sf001, "wallets"), read_table(spark, sf001, "trades")
    added = tables.register_wallets(wallets, trades)
    assert added.count() > 0
    assert_same(added, without_broadcasts(spark, lambda: spark_rows(tables.register_wallets(wallets, trades))))


@pytest.mark.parametrize("text, expected", [
    ("2026-03-04T05:06:07.000Z", dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=UTC)),
    ("2026-03-04 05:06:07", dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=UTC)),
    ("2026-03-04T05:06:07+00:00", dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=UTC)),
    ("2026-03-04T05:06:07.123456-05:00", dt.datetime(2026, 3, 4, 10, 6, 7, 123456, tzinfo=UTC)),
    ("2026-03-04T05:06:07.5+02:30", dt.datetime(2026, 3, 4, 2, 36, 7, 500000, tzinfo=UTC)),
    ("not-a-time", None),
    ("2026-13-04T05:06:07Z", None),
    ("2026-03-04", None),
    ("2026-03-04T05:06:07.1234567Z", None),
    (None, None),
])
def test_transfer_times(spark, text, expected):
    from tradewatch.sources.landed import parse_iso_time
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_time(F.col("t")).alias("x")).first()["x"]
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=UTC) == expected
