"""Operators over whole corpora: near duplicates, shards, archives, classifiers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tradewatch.llm import byte_shards, fixity, kernel_langid, near_dup, subword_quality, toxic_lexicon
from tradewatch.llm.components import connected_components


def plain_components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    part = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return part


@pytest.mark.parametrize("block", [1024, 8])
def test_near_duplicates_equal_plain_comparison(spark, odd_docs, odd_texts, no_docs, block):
    rng, texts = random.Random(3), {i: t for i, t in odd_texts.items() if i not in (8, 9)}
    base = prose(70, 150).split()
    for i in range(60):  # a group whose members differ from a template by few or many words
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        texts[100 + i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in texts.items()], odd_docs.schema)
    settings = near_dup.NearDupSettings(width=3, percent=85, block=block)
    rows = near_dup.near_duplicates(docs, settings=settings).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_components(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows) and len(rows) == len(texts)
    assert near_dup.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(16, 400)) for i in range(3000)] + [(None, None), (5, 20), (5, 20)]
    out = byte_shards.byte_shards(spark.createDataFrame(rows, "doc_id long, size long").repartition(5), "size", ["doc_id", "size"], 7)
    got = out.select("row.*", "shard", "slot").toPandas().sort_values(["shard", "slot"])
    assert len(got) == len(rows) and got.doc_id.fillna(-1).is_monotonic_increasing
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 800
    assert all(list(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert byte_shards.byte_shards(spark.createDataFrame([], "doc_id long, size long"), "size", ["doc_id"], 7).count() == 0


def test_fixity_audit_finds_damage(spark):
    # Deliberately damaged records, made up for the test.
    rows = [(a, i * 1000, f"record {a} {i}") for a in ("x", "y", "z") for i in range(300)]
    other = [r for r in rows if r[:2] != ("y", 7000) and r[0] != "z"]
    other = [(a, p, "damaged" if (a, p) == ("x", 299000) else c) for a, p, c in other] + [("x", 500, "new"), other[0]]
    sides = [spark.createDataFrame(r, "archive string, position long, content string") for r in (rows, other)]
    settings = fixity.TreeSettings(leaf_bytes=4096, fanout=4)
    levels = fixity.tree_levels(sides[0], "position", settings)
    replicas = [fixity.hash_replica(s, "archive", "position", "content", levels, settings) for s in sides]
    got = {(r["archive"], r["position"]): r["status"] for r in fixity.audit(*replicas, levels, settings).collect()}
    assert got == {("x", 299000): "changed", ("y", 7000): "missing_second", ("x", 500): "missing_first"} | {
        ("z", i * 1000): "missing_second" for i in range(300)}
    assert fixity.audit(replicas[0], replicas[0], levels, settings).count() == 0


def test_quality_model_tells_symbols_from_prose(spark, odd_docs, no_docs, odd_texts):
    texts = [(i, " ".join(w + "###" * (i % 2) for w in prose(i, 60).split()), "own", i) for i in range(400)]
    docs = spark.createDataFrame(texts, odd_docs.schema)
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    model = subword_quality.fit_quality(docs, labels.where("doc_id < 300"))
    rows = subword_quality.score_quality(docs.where("doc_id >= 300"), model).collect()
    assert all((r["score"] > 0.5) == (r["row"]["doc_id"] % 2 == 0) for r in rows)
    odd = subword_quality.score_quality(odd_docs, model).collect()
    assert len(odd) == len(odd_texts) + 1 and all(0 <= r["score"] <= 1 for r in odd)
    assert subword_quality.score_quality(no_docs, model).count() == 0
    unlearned = subword_quality.fit_quality(docs, labels.limit(0))
    assert subword_quality.score_quality(odd_docs, unlearned).where("score = 0.5").count() == len(odd)


def test_quality_scores_keep_the_real_class_shares(spark, odd_docs):
    # Texts say nothing about their class here, so each should score as the share of good documents.
    docs = spark.createDataFrame([(i, prose(i, 60), "own", i) for i in range(2000)], odd_docs.schema)
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    settings = subword_quality.EmbeddingSettings(per_label=150)
    model = subword_quality.fit_quality(docs, labels, settings=settings)
    mean = subword_quality.score_quality(docs, model, settings=settings).agg(F.avg("score")).first()[0]
    assert mean == pytest.approx(0.9, abs=0.05)


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    texts = [(i, prose(i, 40) if i % 2 else prose(i, 40).translate(str.maketrans("tmr", "kdz")), "own", i) for i in range(200)]
    docs = spark.createDataFrame(texts, odd_docs.schema)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb").alias("lang"))
    model = kernel_langid.fit_languages(docs, labels.where("doc_id < 150"))
    rows = kernel_langid.identify(docs.where("doc_id >= 150"), model).collect()
    assert all(r["lang_pred"] == ("aa" if r["row"]["doc_id"] % 2 else "bb") and 0 <= r["score"] <= 1 for r in rows)
    odd = {r["row"]["doc_id"]: r["lang_pred"] for r in kernel_langid.identify(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] == "aa"
    assert kernel_langid.identify(no_docs, model).count() == 0
    nothing = kernel_langid.fit_languages(docs, labels.limit(0))
    assert kernel_langid.identify(docs, nothing).where("lang_pred != 'und'").count() == 0


def test_more_than_64_languages_are_all_learned(spark, odd_docs):
    letters = [chr(c) for c in range(0x561, 0x561 + 38)]
    rows = [(i, " ".join(letters[(i % 70) // 2] + letters[(i % 70 * 7 + k) % 38] + letters[i % 2] for k in range(i, i + 9)), "own", i)
            for i in range(700)]
    docs = spark.createDataFrame(rows, odd_docs.schema)
    labels = docs.select("doc_id", F.format_string("l%02d", F.col("doc_id") % 70).alias("lang"))
    model = kernel_langid.fit_languages(docs, labels)
    assert len(model.languages) == 70
    assert len(kernel_langid.fit_languages(docs, labels, settings=kernel_langid.KernelSettings(documents=75)).languages) == 70


def test_toxic_words_are_found_in_disguise(spark, odd_docs, no_docs):
    # Mild insults stand in for toxic texts; all texts are made up.
    texts = [(i, prose(i, 50) + (" idiot " + prose(i + 1000, 20) + " moron " + prose(i + 2000, 3) if i % 4 == 0 else ""), "own", i)
             for i in range(400)]
    docs = spark.createDataFrame(texts, odd_docs.schema)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    lexicon = toxic_lexicon.fit_lexicon(docs, labels)
    assert sorted(lexicon.weights, key=lexicon.weights.get)[-2:] in (["idio", "moro"], ["moro", "idio"])
    tests = {1: prose(1, 40), 2: "you 1D10T and mоrоn", 3: "", 4: None}
    rows = toxic_lexicon.score_toxicity(
        spark.createDataFrame([(i, t, "own", i) for i, t in tests.items()], odd_docs.schema), lexicon).collect()
    score = {r["row"]["doc_id"]: r["score"] for r in rows}
    assert score[2] > 0.7 and max(score[1], score[3], score[4]) < 0.3
    assert toxic_lexicon.score_toxicity(no_docs, lexicon).count() == 0
    nothing = toxic_lexicon.fit_lexicon(docs, labels.limit(0))
    assert toxic_lexicon.score_toxicity(odd_docs, nothing).where("score != 0").count() == 0


def test_copied_toxic_text_leaves_room_for_real_insults(spark, odd_docs):
    # A mild insult stands in for toxic texts; all texts are made up.
    copied = " ".join(f"{a}{b}{c}qx" for a in "bcdfg" for b in "aeiou" for c in "klmn")
    texts = [(i, copied if i % 4 == 0 else prose(i, 30) + (" idiot " + prose(i + 1000, 20) if i % 4 == 1 else ""), "own", i)
             for i in range(400)]
    docs = spark.createDataFrame(texts, odd_docs.schema)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("toxic"))
    lexicon = toxic_lexicon.fit_lexicon(docs, labels)
    assert "idio" in lexicon.weights and not any("q" in stem for stem in lexicon.weights)


def test_exceptions_and_longest_matches():
    lexicon = toxic_lexicon.ToxicLexicon({"trash": 2.0}, 1.0, 0.0, 25)
    automaton = lexicon.automaton()
    assert toxic_lexicon.measure("a trash can", automaton, 25) == 0
    assert toxic_lexicon.measure("what trash", automaton, 25) == pytest.approx(200 / 27)


def test_one_stands_for_either_letter():
    automaton = toxic_lexicon.ToxicLexicon({"clow": 2.0, "idio": 2.0}, 1.0, 0.0, 25).automaton()
    assert toxic_lexicon.measure("a c1own and an 1diot", automaton, 25) == pytest.approx(400 / 30)
    assert toxic_lexicon.measure("11 of 1 l1ne", automaton, 25) == 0


def test_exceptions_are_learned_from_clean_texts(spark, odd_docs):
    # A mild insult stands in for toxic texts; all texts are made up.
    texts = [(i, prose(i, 30) + (" idiot " + prose(i + 1000, 20) if i % 4 == 0 else " idiot proof plans" if i % 40 == 1 else ""), "own", i)
             for i in range(400)]
    docs = spark.createDataFrame(texts, odd_docs.schema)
    lexicon = toxic_lexicon.fit_lexicon(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    assert "idiot proof " in lexicon.exceptions and "idiot " not in lexicon.exceptions
    automaton = lexicon.automaton()
    assert toxic_lexicon.measure("an idiot proof plan", automaton, 25) == 0 < toxic_lexicon.measure("an idiot proofs it", automaton, 25)
