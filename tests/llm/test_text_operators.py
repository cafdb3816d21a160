"""Exact operators on texts against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tradewatch.llm import decontaminate, quality_rules, secret_ledger, trie_bpe


@pytest.fixture(scope="module")
def vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(spark, odd_docs, no_docs, odd_texts, vocabulary_path):
    vocabulary = trie_bpe.load_vocabulary(vocabulary_path)
    library = Tokenizer.from_file(vocabulary_path)
    special = spark.createDataFrame([(20, "<|startoftext|>It's <|endoftext|>50\x1c% don'T", "", 0), (21, "aaaaaaa" * 99, "", 0)],
                                    odd_docs.schema)
    texts = odd_texts | {r["doc_id"]: r["text"] for r in special.collect()}
    results = "n_tokens long, ids array<int>, decoded string, ids_sha256 string"
    rows = trie_bpe.encode_texts(odd_docs.union(special), vocabulary, results=results).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = library.encode(texts[row["row"]["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["row"]["n_words"] in ("own", "")
    assert trie_bpe.encode_texts(no_docs, vocabulary).count() == 0


def test_encoder_keeps_nothing_of_texts_it_has_read(vocabulary_path):
    """Words are random letters, made up for the test; many are longer than the prefixes sought in common."""
    draw = random.Random(5)
    library = Tokenizer.from_file(vocabulary_path)
    encoder = trie_bpe.TextEncoder(trie_bpe.load_vocabulary(vocabulary_path))
    sizes = []
    for longest in (150, 90, 20):
        texts = [" ".join("".join(draw.choices("abcdeinrstüß", k=draw.randint(1, longest))) for _ in range(20))
                 for _ in range(100)]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        sizes.append(len(pickle.dumps(encoder)))
    assert max(sizes) - min(sizes) < 1000


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 2000 else repeated(windows)
    hit = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def repeated(windows: list[tuple]) -> set[tuple]:
    seen, out = set(), set()
    for w in windows:
        (out if w in seen else seen).add(w)
    return out


def test_text_counts_equal_plain_python(odd_docs, no_docs, odd_texts):
    rows = quality_rules.text_counts(odd_docs.drop("n_words"), "text", ["doc_id"]).collect()
    assert len(rows) == len(odd_texts) + 1
    for row in rows:
        got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == plain_counts(odd_texts[row["doc_id"]]), row["doc_id"]
    assert quality_rules.text_counts(no_docs.drop("n_words"), "text", ["doc_id"]).count() == 0


def test_binomial_tail(spark):
    from math import comb, log

    n, k, p = 400, 3, 0.02
    row = spark.range(1).select(quality_rules.binomial_tail(F.lit(n), F.lit(k).cast("long"), p)).first()
    assert row[0] == pytest.approx(log(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))))


def test_cutoffs_reject_few_good_documents(spark):
    bad = [(i, "## ** $$ word " * 30) for i in range(1000)]
    good = [(1000 + i, prose(i, 100) + (" $ % &" * 20 if i == 0 else "")) for i in range(4000)]
    docs = spark.createDataFrame(bad + good, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 1000).cast("int").alias("quality"))
    counts = quality_rules.text_counts(docs, "text", ["doc_id"])
    cutoffs = quality_rules.choose_cutoffs(counts, labels, "doc_id", "quality").cache()
    assert cutoffs.where("measure = 'symbols'").count() >= 1
    verdict = counts.select("doc_id", quality_rules.rejected(cutoffs).alias("out")).where("out")
    assert verdict.where("doc_id < 1000").count() == 1000
    assert verdict.where("doc_id >= 1000").count() <= 0.02 * 4000
    few = quality_rules.choose_cutoffs(counts, labels.where("doc_id % 100 = 0"), "doc_id", "quality")
    assert few.count() == 0


def test_cutoffs_need_no_more_documents_than_one_test_for_each_rule(spark):
    # 1,423 good documents without a rejection prove a risk of 0.4 % at an error of 0.05 / 15.
    docs = spark.createDataFrame([(i, "## ** $$ word " * 30 if i < 200 else prose(i, 100)) for i in range(1700)],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= 200).cast("int").alias("quality"))
    counts = quality_rules.text_counts(docs, "text", ["doc_id"])
    assert quality_rules.choose_cutoffs(counts, labels, "doc_id", "quality").where("measure = 'symbols'").count() == 1
    fewer = labels.where("doc_id < 1600")
    assert quality_rules.choose_cutoffs(counts, fewer, "doc_id", "quality").count() == 0


# Made-up credentials for the test.
SECRETS = ["My Passwd = 'abcdefABCDEF1234' end", "api_key:short token=zzzzzzzzzzzzzzzz", "AKIA" + "Z9" * 8 + " é " + "0f" * 9,
           "paſſword=abcdefabcdefabcdef", "-----BEGIN RSA PRIVATE KEY-----"]


def test_secrets_are_found_once_per_blob_and_joined_to_all_rows(spark, odd_docs, no_docs):
    rows = [(100 + i, SECRETS[i % len(SECRETS)], "own", 1) for i in range(10)]
    docs = odd_docs.union(spark.createDataFrame(rows, odd_docs.schema))
    found, ledger = secret_ledger.scan_history(docs)
    got = {r["row"]["doc_id"]: [tuple(f) for f in r["findings"]] for r in found.collect()}
    for i, text, *_ in rows:
        assert got[i] == secret_ledger.find_secrets(text) and got[i]
    assert all(not got[i] for i in got if i < 100)
    assert found.count() == docs.count()
    assert ledger.count() == ledger.select("blob").distinct().count()

    later = docs.union(spark.createDataFrame([(200, "token=yyyyyyyyyyyyyyyy", "own", 1)], odd_docs.schema))
    again, added = secret_ledger.scan_history(later, ledger)
    assert added.count() == 1
    assert {r["row"]["doc_id"]: len(r["findings"]) for r in again.collect()} == {i: len(x) for i, x in got.items()} | {200: 1}
    assert secret_ledger.scan_history(no_docs)[0].count() == 0

    clean = {r["doc_id"]: r["text"] for r in secret_ledger.redact(found).collect()}
    assert clean[100] == "My [SECRET]' end" and clean[102] == "[SECRET] é [SECRET]" and clean[1] is None
    assert clean[7] == next(r["text"] for r in docs.where("doc_id = 7").collect())


def test_redaction_leaves_no_text_of_private_keys(spark, odd_docs):
    # The keys are random letters made up for the test.
    rng = random.Random(5)
    lines = ["".join(rng.choices("ABCDwxyz0189+/", k=64)) for _ in range(5)] + ["Qx7/kA=="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n"
    body = "\n".join(lines)
    texts = {
        f"Mine:\n{head}\n{body}\n{end}\nKeep it.": "Mine:\n[SECRET]\nKeep it.",
        f"{head}\n{fields}{body}\n{end} - and {head}\r\n{body}\r\n{end}": "[SECRET] - and [SECRET]",
        f"a {head}\n// {lines[0]}\n// {lines[5]}\n// {end} b": "a [SECRET] b",
        f"k = '{head}\\n" + "\\n".join(lines) + f"\\n{end}\\n'": "k = '[SECRET]\\n'",
        f"{head}\n{body}\n\nThe end is missing.": "[SECRET]\n\nThe end is missing.",
        f"{head}\n{fields}{body}": "[SECRET]",
        f"k = '{head}\\n" + "\\n".join(lines) + "'": "k = '[SECRET]'",
        f"{head}\n{body}\n{head}\n{body}\n{end}\n": "[SECRET]\n[SECRET]\n",
        f"Keys start with {head} and then go on.": "Keys start with [SECRET] and then go on.",
        f"{head} 中文 {'/path' * 9}": f"[SECRET] 中文 {'/path' * 9}",
    }
    docs = spark.createDataFrame([(i, text, "own", i) for i, text in enumerate(texts)], odd_docs.schema)
    clean = {r["doc_id"]: r["text"] for r in secret_ledger.redact(secret_ledger.scan_history(docs)[0]).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def plain_contamination(text: str | None, items: dict[str, str]) -> tuple[int, int, list[str]]:
    def cut(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x or ""))

    words, hit, found = cut(text), set(), set()
    for item, body in items.items():
        own = cut(body)
        for at in range(max(1, len(own) - 12) if own else 0):
            window = own[at:at + 13]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [100_000, 7])
def test_contamination_equals_plain_search(spark, no_docs, odd_docs, block):
    items = {"1": prose(50, 40), "10": prose(51, 13), "2": "Short, item", "3": "", "4": prose(50, 20), "5": "mi"}
    texts = {1: None, 2: "", 3: prose(60, 50) + " " + items["1"].upper() + "! " + prose(61, 30),
             4: "a-b " + items["10"].replace(" ", ", ") + " short  item", 5: "short", 6: " ".join(items["1"].split()[5:17]),
             7: "mi mi. mi", 8: prose(62, 300) + " short item"}
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in texts.items()] * 2, odd_docs.schema)
    benchmark = spark.createDataFrame([*items.items(), ("1", items["1"]), ("6", None)], "item_id string, text string")
    settings = decontaminate.WindowSettings(block=block)
    rows = decontaminate.contamination(docs, benchmark, settings=settings).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        n, hit, found = plain_contamination(texts[row["row"]["doc_id"]], items)
        assert (row["n_words"], row["n_hit"], row["items"], row["n_items"]) == (n, hit, found, len(found))
        assert row["contaminated"] == (hit > 0 and 20 * hit >= n)
    assert decontaminate.contamination(no_docs, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0
