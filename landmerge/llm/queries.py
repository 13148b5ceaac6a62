"""Corpus jobs over a folder of tables: one function per job, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.llm import (
    decontamination,
    host_trust,
    html_text,
    importance,
    mixture,
    prefix_tokens,
    quality_rules,
    ranked_search,
    secrets,
    sequences,
    simhash,
    toxicity,
)
from landmerge.sources.tables import table_path

TOKEN_LIMIT = 1024


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labels."""
    return toxicity.severity(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, broken rules and verdict for every document."""
    return quality_rules.judged(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2048 tokens."""
    return sequences.pack(_read(spark, folder, "documents"), tokenizer_path())


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good."""
    return importance.resampled(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, whether they exceed 1024, and how many characters fit."""
    budget = prefix_tokens.budget(F.col("text"), tokenizer_path(), TOKEN_LIMIT)
    counted = _read(spark, folder, "documents").select("doc_id", budget.alias("b"))
    return counted.select("doc_id", "b.n_bytes", "b.n_tokens", (F.col("b.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "b.n_chars_within")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    texts = _read(spark, folder, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and which items occur."""
    found = decontamination.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern and the places of all."""
    return secrets.secret_report(_read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each web page, by url rules and by the trust of its host."""
    return host_trust.judged(_read(spark, folder, "pages"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixture.mix(_read(spark, folder, "documents"))
