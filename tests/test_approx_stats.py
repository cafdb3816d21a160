"""The sketched distinct-market count stays within its stated error; every other column is exact."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, spark_rows
from tradewatch.jobs import batch


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_stay_within_bounds(spark, scale):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), scale)
    exact = {r["maker"]: r for r in batch.wallet_stats(spark, data_dir).collect()}
    approx = {r["maker"]: r for r in batch.wallet_stats_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    close = sum(abs(approx[m]["unique_markets"] - e["unique_markets"]) <= round(0.1 * e["unique_markets"])
                for m, e in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(approx[m]["unique_markets"] > 0 for m, e in exact.items() if e["unique_markets"] > 0)
    total = sum(e["unique_markets"] for e in exact.values())
    assert abs(sum(a["unique_markets"] for a in approx.values()) - total) <= 0.05 * total
    others = [c for c in batch.wallet_stats(spark, data_dir).columns if c != "unique_markets"]
    assert_same(batch.wallet_stats_approx(spark, data_dir).select(*others),
                spark_rows(batch.wallet_stats(spark, data_dir).select(*others)))
