"""Personal data, importance resampling, ranked search and the secrets ledger against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import tempfile
import zlib
from collections import Counter

import pytest

from tests.llm.conftest import prose
from tradewatch.llm import importance_resampling, personal_data, ranked_search, secret_ledger

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


# All personal data here is made up for the tests.
CARDS = ["4539578763621486", "6011000990139424", "4539 5787 6362 1486"]


def people(i: int) -> str:
    return [f"write to user{i}@mail.example.com now", f"call +1 ({200 + i}) 555-{1000 + i} today", f"host 10.{i}.7.201 is up",
            f"card {CARDS[i % 3]} was used", f"id {i}4f9a0b7c2d81e6f3a5 and 1234567890123{i % 10}56 here", "version 2.0 of 4"][i % 6]


def plain_personal(text: str) -> list[tuple[int, int, int]]:
    def digits(x):
        return re.sub(r"\D", "", x)

    def luhn(x):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits(x)[::-1])]
        return 12 <= len(doubled) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", luhn), (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, valid) in enumerate(kinds) for m in re.finditer(p, text) if valid(m[0]))


def test_patterns_for_personal_data_equal_plain_ones():
    texts = [people(i) for i in range(60)] + [
        "a@b.c@d.e x@y.. @z.com é@é.fr me@x.y.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4 1.2.3", "+1 +12 34 56 78 9+44 20 7946 0958 (0)",
        f"{CARDS[0]} {CARDS[1]}", f"{CARDS[2]}-1", "+ 1 23", "9" * 4000 + ".1.1.1", "中文 10.0.0.1中文", ""]
    for text in texts:
        assert personal_data.pattern_spans(text) == plain_personal(text), text[:80]


def test_crowded_personal_data_is_told_apart(spark, odd_docs, no_docs):
    rows = [(i, f"{prose(i, 8)} {people(i)} {prose(i + 1, 5)}", "own", i) for i in range(600)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    model = personal_data.fit_spans(docs)
    crowded = {1: ("+1 (826) 555-4081 190.137.223.204", ["phone", "ip"]), 2: (f"{CARDS[0]} {CARDS[1]}", ["card", "card"]),
               3: (f"+1 (311) 555-2222 {CARDS[0]}", ["phone", "card"]), 4: ("12345678 87654321 1111", []), 5: (None, [])}
    found = personal_data.find_personal_data(
        spark.createDataFrame([(i, t and f"see {t} there", "own", i) for i, (t, _) in crowded.items()], odd_docs.schema), model).collect()
    assert {r["row"]["doc_id"]: [s["kind"] for s in r["spans"]] for r in found} == {i: kinds for i, (_, kinds) in crowded.items()}
    alone = personal_data.find_personal_data(docs, model)
    assert alone.selectExpr("inline(spans)").where("not clear").count() == 0
    assert personal_data.find_personal_data(odd_docs, model).selectExpr("inline(spans)").count() == 0
    assert personal_data.find_personal_data(no_docs, personal_data.fit_spans(no_docs)).count() == 0


def test_the_model_reads_every_passage(spark, odd_docs, monkeypatch):
    docs = spark.createDataFrame([(i, people(i), "own", i) for i in range(600)], odd_docs.schema)
    model = personal_data.fit_spans(docs)
    joined = f"see {CARDS[0]}-{CARDS[1]} there"  # one word, which the card pattern takes as a whole and drops
    assert personal_data.text_spans(joined, model) == [(4, 2, 20, False), (21, 2, 37, False)]
    read = []
    monkeypatch.setattr(model, "spans", lambda text, settings: read.append(text) or [])
    personal_data.text_spans(f"a {CARDS[0]} b\n+1 (826) - 555\t4081\nme@mail.example.com, in 2020", model)
    assert read == [CARDS[0], "+1 (826) - 555\t4081", "me@mail.example.com,"]


def test_resampling_equals_a_plain_version(spark, odd_docs, odd_texts, no_docs):
    texts = odd_texts | {100 + i: prose(i, 15 + i % 40) for i in range(300)} | {900: "Ä" * 200 + " b " + "long" * 40 + " c"}
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in texts.items()], odd_docs.schema).repartition(7)
    target = {1: prose(1000, 60), 2: None, 3: "Ta ro, mi"}
    settings = importance_resampling.ResamplingSettings(percent=20)

    def features(text):
        words = plain_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = {i: features(t) for i, t in texts.items()}
    s, t = Counter(b for f in found.values() for b in f), Counter(b for x in target.values() for b in features(x))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    want = {}
    for i, own in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, x in texts.items() if len(plain_words(x)) >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[:20 * len(able) // 100]):
        want[i][3] = rank + 1
    items = spark.createDataFrame(list(target.items()), "item_id long, text string")
    got = importance_resampling.resample(docs, items, settings=settings).collect()
    assert {r["doc_id"]: list(r)[1:] for r in got} == want and len(got) == len(texts)
    assert importance_resampling.resample(no_docs, items).count() == 0
    assert importance_resampling.resample(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_ranks_are_exact_with_many_ties(spark):
    rows = [(i % 5 if i % 3 else 7, i // 2) for i in range(4000)]
    frame = spark.createDataFrame(rows, "score long, id long").repartition(9)
    got = importance_resampling.top_ranks(frame, "score", "id", 1500, ranges=13, samples=8).collect()
    ranked = sorted((r["rank"], r["score"], r["id"]) for r in got if r["rank"])
    assert [r[0] for r in ranked] == list(range(1, 1501)) and len(got) == 4000
    assert [r[1:] for r in ranked] == sorted(rows, key=lambda r: (-r[0], r[1]))[:1500]


@pytest.mark.parametrize("block", [2000, 2])
def test_search_equals_a_plain_version(spark, odd_docs, odd_texts, no_docs, block):
    texts = odd_texts | {100 + i: prose(i, 5 + i % 60) for i in range(300)} | {500 + i: prose(7, 30) for i in range(15)}
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in texts.items()], odd_docs.schema).repartition(5)
    items = {"a": prose(7, 30), "b": "TA ta, nowhere", "c": None, "d": "absent", "e": prose(2000, 400)}
    counts = {i: Counter(plain_words(t)) for i, t in texts.items()}
    filled, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    want = set()
    for item, text in items.items():
        scores = Counter()
        for term in set(plain_words(text)):
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
            for i, c in counts.items():
                scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * (10 + 90 * c.total() * filled // total)))
        best = sorted(((s, i) for i, s in scores.items() if s > 0), key=lambda x: (-x[0], x[1]))[:10]
        want |= {(item, rank + 1, i, s) for rank, (s, i) in enumerate(best)}
    queries = spark.createDataFrame([*items.items(), ("a", "ta"), (None, "ta")], "item_id string, text string")
    settings = ranked_search.SearchSettings(block=block)
    assert {tuple(r) for r in ranked_search.search(docs, queries, settings=settings).collect()} == want
    assert ranked_search.search(no_docs, queries).count() == ranked_search.search(docs, queries.limit(0)).count() == 0


def test_a_ledger_folder_spares_known_texts(spark, odd_docs):
    folder = tempfile.mkdtemp(prefix="tradewatch-ledger-") + "/ledger"
    made_up = spark.createDataFrame([(50, "token=yyyyyyyyyyyyyyyy", "own", 1)], odd_docs.schema)  # not a real credential
    first = secret_ledger.scan_with_ledger(odd_docs, folder)
    size = spark.read.parquet(folder).count()
    again = secret_ledger.scan_with_ledger(odd_docs.union(made_up), folder)
    assert spark.read.parquet(folder).count() == size + 1
    assert again.count() == first.count() + 1 and again.selectExpr("inline(findings)").count() == 1
