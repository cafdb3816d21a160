"""Laws that hold on the bundled tables: every record is accounted for once, and results do not
depend on how the input is partitioned."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same, spark_rows
from tradewatch.config import DEFAULT_AS_OF
from tradewatch.jobs import batch
from tradewatch.plans.runs import score_frame
from tradewatch.sources.tables import read_table


def test_history_records_add_up_on_every_page(spark, sf001, odd):
    for data_dir in (sf001, odd):
        counts = batch.history_load_counts(spark, data_dir).collect()
        assert all(r["accepted"] + r["dropped_small"] + r["rejected"] == r["records"] for r in counts)
        assert sum(r["records"] for r in counts) == batch.read_history_records(spark, data_dir).count()
        assert sum(r["accepted"] for r in counts) == batch.drop_small_trades(spark, data_dir).count()
        assert sum(r["rejected"] for r in counts) == batch.history_rejects(spark, data_dir).count()


def test_every_page_is_listed_once(spark, odd):
    counts = batch.history_load_counts(spark, odd)
    import os
    assert counts.count() == pq.read_metadata(os.path.join(odd, "history_pages.parquet")).num_rows


@pytest.mark.parametrize("parts", [1, 16])
def test_scores_do_not_depend_on_partitioning(spark, sf001, parts):
    trades = read_table(spark, sf001, "trades")
    wallets = read_table(spark, sf001, "wallets")
    base = score_frame(trades, wallets, DEFAULT_AS_OF)
    moved = score_frame(trades.repartition(parts), wallets.repartition(parts), DEFAULT_AS_OF)
    columns = ["address", "timing_factor", "concentration_factor", "size_factor", "age_factor", "market_factor",
               "insider_score", "anomaly_score", "global_score", "flagged", "verdict_class", "reasons"]
    assert_same(moved.select(*columns), spark_rows(base.select(*columns)))
