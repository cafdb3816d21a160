"""Log decoding and live trade rows against a plain-Python decoder of the same logs."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import canon
from tradewatch.config import CHAIN
from tradewatch.jobs import batch

TOPIC = re.compile(r"^0x[0-9a-fA-F]{64}$")
DATA = re.compile(r"^0x[0-9a-fA-F]{320}$")
LONG_MAX = 2**63 - 1


def python_decode(data_dir: str):
    logs = pq.read_table(os.path.join(data_dir, "chain_logs.parquet")).to_pylist()
    blocks = {r["block_number"]: r["block_time"] for r in pq.read_table(os.path.join(data_dir, "chain_blocks.parquet")).to_pylist()}
    decoded, trades, rejects = [], [], []
    for log in logs:
        topics = log["topics"] or []
        if log["address"].lower() != CHAIN.exchange or not topics or (topics[0] or "").lower() != CHAIN.fill_topic:
            continue
        reason = None
        if len(topics) < 4 or not all(t is not None and TOPIC.match(t) for t in topics[1:4]):
            reason = "bad_topics"
        elif not DATA.match(log["data"]):
            reason = "bad_data"
        else:
            words = [int(log["data"][2 + 64 * k: 66 + 64 * k], 16) for k in range(5)]
            if max(words[2:]) > LONG_MAX:
                reason = "amount_overflow"
            elif log["block_number"] not in blocks:
                reason = "missing_block"
        if reason in ("bad_topics", "bad_data", "amount_overflow"):
            rejects.append((log["tx_hash"], log["log_index"], log["block_number"], reason))
            continue
        maker = "0x" + topics[2][-40:].lower()
        taker = "0x" + topics[3][-40:].lower()
        decoded.append((log["block_number"], log["tx_hash"], log["log_index"], topics[1].lower(), maker, taker,
                        str(words[0]), str(words[1]), words[2], words[3], words[4]))
        if reason:
            rejects.append((log["tx_hash"], log["log_index"], log["block_number"], reason))
            continue
        if words[0] == 0:
            cash, shares, asset = words[2], words[3], words[1]
        else:
            cash, shares, asset = words[3], words[2], words[0]
        trades.append((log["tx_hash"], str(log["log_index"]), maker, taker, "0", str(asset), cash / 1e6,
                       cash / shares if shares else 0.0, log["block_number"], blocks[log["block_number"]]))
    return decoded, trades, rejects


def _rows(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def _expected(rows):
    return Counter(tuple(canon(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_normalize_and_reject_match_python(spark, scale):
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), scale)
    decoded, trades, rejects = python_decode(data_dir)
    assert _rows(batch.decode_fill_logs(spark, data_dir)) == _expected(decoded)
    assert _rows(batch.normalize_live(spark, data_dir)) == _expected(trades)
    assert _rows(batch.log_rejects(spark, data_dir)) == _expected(rejects)


def test_every_log_is_counted_once(spark, sf001):
    counts = batch.live_load_counts(spark, sf001).collect()
    assert all(r["other"] + r["loaded"] + r["rejected"] == r["logs"] for r in counts)
    total = sum(r["logs"] for r in counts)
    assert total == pq.read_metadata(os.path.join(sf001, "chain_logs.parquet")).num_rows
