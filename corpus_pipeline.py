"""Prepare the documents table for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the columns
of ``documents``; the last returns token ids. Between stages the documents are a Parquet table.
Null and empty texts pass all stages but may fail the quality model; a repeated row is a near duplicate
of itself, so one stays. Without documents, every stage returns an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.llm import decontaminate, near_dup, secret_ledger, subword_quality, trie_bpe
from tradewatch.llm.tables import stored


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = subword_quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return subword_quality.score_quality(docs, model).where("score >= 0.3").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Rows are numbered for this, so every row
    counts for itself, also where an id is repeated or missing."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    found = near_dup.near_duplicates(rows.select("number", "row.text"), "number")
    dropped = found.where("not kept").select(F.col("doc_id").alias("number"))
    return rows.join(dropped, "number", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.contamination(docs, benchmark).where("not contaminated").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    rows, _ = secret_ledger.scan_history(docs)
    clean = secret_ledger.redact(rows)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = trie_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return trie_bpe.encode_texts(docs, vocabulary, results="n_tokens long, ids array<int>").select(
        "row.doc_id", "row.lang", "row.source", "n_tokens", "ids")


STAGES = [
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
