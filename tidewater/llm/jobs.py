"""Jobs that apply each operator to its whole table: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.compression_rules import compression_quality
from tidewater.llm.decontamination import find_leaks
from tidewater.llm.disclosure import personal_data
from tidewater.llm.infilling import infill, restore
from tidewater.llm.language_profiles import learn_profiles, predict_language
from tidewater.llm.license_scan import scan_licenses
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.ring_shards import shard_by_ring
from tidewater.llm.secrets import scan_secrets
from tidewater.llm.temperature_mix import mix_sources
from tidewater.llm.token_links import link_tokens, pair_counts, score_documents
from tidewater.llm.toxicity import learn_lexicon, score_toxicity
from tidewater.llm.url_rules import filter_urls
from tidewater.llm.vocabularies import byte_level, pieces
from tidewater.sources.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def compression_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, compression ratio and verdict of every document."""
    return compression_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, tables_dir, "pages"), rules)


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and in which order a mix by tempered source weights uses every document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "pass", "mix_order")


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"),
                            learn_profiles(docs.where(~held_out))).drop("text")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and the words that disclose it, in every document."""
    return personal_data(read_table(spark, tables_dir, "documents")).drop("found")


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"))
    return shard_by_ring(docs).withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4).drop("locator")


def infilling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the output and of the text rebuilt from it."""
    arranged = infill(read_table(spark, tables_dir, "documents"))
    return restore(arranged).withColumn("restored_sha256", F.sha2("text", 256)).drop("text")


def token_links_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers meet in every document; their files lie in TOKENIZER_DIR by default."""
    files = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    documents, postings = link_tokens(
        read_table(spark, tables_dir, "documents"),
        partial(byte_level, (files / "byte_bpe_50k.json").read_bytes()),
        partial(pieces, (files / "piece_bpe_32k.model").read_bytes()))
    return score_documents(documents, postings, pair_counts(postings))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = score_toxicity(docs, learn_lexicon(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
