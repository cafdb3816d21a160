"""Each operator applied to the stored tables with production settings.

Every function takes ``(spark, data_dir)``, reads whole tables from the folder and returns one row
per document. Classifiers learn from fixed folds, given by a checksum of the document's id, so that
the remaining documents measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm import (byte_shards, decontaminate, importance_resampling, kernel_langid, near_dup, personal_data,
                            quality_rules, ranked_search, secret_ledger, subword_quality, toxic_lexicon, trie_bpe)
from tradewatch.llm.tables import stored

SHARDS = 40
BASE_KINDS = ("assign", "access", "hex")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` folds a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good; fold 0 of 5 isn't learned from."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    model = subword_quality.fit_quality(docs, labels.where(fold(5) != 0))
    return subword_quality.score_quality(docs, model).select("row.doc_id", "score").select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's token ids and of the text decoded from them.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = trie_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return trie_bpe.encode_texts(docs, vocabulary).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _spans(found: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def _counts(found: Column, names: tuple[str, ...]) -> list[Column]:
    """How many findings there are of each kind."""
    kinds = F.transform(found, lambda f: f["kind"])
    return [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in names]


def secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Counts and places of the secrets in each document. With the folder of a ``ledger``, only texts that it
    doesn't know are scanned, and it learns them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rows = secret_ledger.scan_with_ledger(docs, ledger) if ledger else secret_ledger.scan_history(docs)[0]
    found = F.col("findings")
    counts = _counts(found, BASE_KINDS)
    base = F.filter(found, lambda f: f["kind"].isin(*BASE_KINDS))
    return rows.select(F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(_spans(base), 256).alias("base_sha256"),
                       _spans(found).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % equal three-word shingles, and the one kept of each."""
    docs = _table(spark, data_dir, "documents")
    return near_dup.near_duplicates(docs, settings=near_dup.NearDupSettings(width=3, percent=85))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; fold 2 of 4 isn't learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = kernel_langid.fit_languages(docs, docs.where(fold(4) != 2))
    return kernel_langid.identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "lang_pred", "score").select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes, contiguous by document id."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return byte_shards.byte_shards(rows, "size", ["doc_id", "text_crc32", "size"], SHARDS).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document; fold 1 of 3 isn't learned from."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    lexicon = toxic_lexicon.fit_lexicon(docs, labels.where(fold(3) != 1))
    return toxic_lexicon.score_toxicity(docs, lexicon).select("row.doc_id", "score").select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document and whether it passes fixed limits and the risk-controlled rules."""
    counts = stored(quality_rules.text_counts(_table(spark, data_dir, "documents"), "text", ["doc_id"]), "counts")
    cutoffs = quality_rules.choose_cutoffs(counts, _table(spark, data_dir, "labels"), "doc_id", "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~quality_rules.rejected(cutoffs)).alias("kept"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate.contamination(docs, _table(spark, data_dir, "benchmark")).select(
        "row.doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document; counts and digest cover the patterns' finds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("spans")
    clear = F.filter(found, lambda f: f["clear"])
    counts = _counts(clear, personal_data.KINDS)
    return personal_data.find_personal_data(docs, personal_data.fit_spans(docs)).select(
        "row.doc_id", *counts, F.sha2(_spans(clear), 256).alias("base_sha256"), _spans(found).alias("spans"))


def resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the rank of the 5 % that are drawn by it."""
    return importance_resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark text taken as a query."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
