"""Near duplicates among rows that repeat, share an id or lack one."""

from __future__ import annotations

from tests.llm.conftest import prose
from tradewatch.llm import near_dup


def test_rows_that_share_an_id_are_one_document(spark, odd_docs):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(5, a), (5, b), (5, b), (3, b), (7, a), (8, c), (8, c), (9, None), (9, c), (None, a)]
    docs = spark.createDataFrame([(i, t, "own", n) for n, (i, t) in enumerate(rows)], odd_docs.schema)
    found = near_dup.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    parts = {(r["doc_id"], r["component_id"]) for r in found if r["n_shingles"]}
    assert parts == {(5, 3), (3, 3), (7, 3), (8, 8), (9, 8), (None, None)}
    assert all(r["kept"] for r in found if r["doc_id"] in (None, 3, 8))
