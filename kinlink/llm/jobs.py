"""The text operators applied to the tables of a folder.

Each job takes ``(spark, source_dir)`` and covers whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.llm.bpe import round_trip
from kinlink.llm.decontamination import benchmark_overlaps
from kinlink.llm.exact_dedup import exact_duplicates
from kinlink.llm.html_text import extract_main_text
from kinlink.llm.line_rules import line_quality
from kinlink.llm.near_dedup import near_duplicates
from kinlink.llm.passages import remove_repeated_passages
from kinlink.llm.prefix_trie import prefix_trie
from kinlink.llm.quality_model import quality_scores
from kinlink.llm.secret_scan import scan_secrets
from kinlink.llm.source_mixing import mix_sources
from kinlink.llm.token_counts import count_tokens
from kinlink.llm.whitening import whiten


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, its group of near-duplicates by word pairs and whether it stays."""
    return near_duplicates(_table(spark, source_dir, "documents"), length=2)


def find_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stays without the passages of earlier ones, and a digest of it."""
    left = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    return exact_duplicates(_table(spark, source_dir, "documents"))


def judge_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of every document, whether it survives line-first cleaning, and a digest of what is left of it."""
    judged = line_quality(_table(spark, source_dir, "documents"))
    return judged.withColumn("left_sha256", F.sha2("text", 256)).drop("text")


def mix_document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return mix_sources(_table(spark, source_dir, "documents"))


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def find_document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return scan_secrets(_table(spark, source_dir, "documents"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return round_trip(_table(spark, source_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tokens every document has, and whether that is over the limit."""
    return count_tokens(_table(spark, source_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(_table(spark, source_dir, "pages"))


def map_conversation_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct beginning of conversations, who shares it, and the text that sharing it saves."""
    return prefix_trie(_table(spark, source_dir, "conversations"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading uncorrelated components of every embedding, at unit variance."""
    return whiten(_table(spark, source_dir, "embeddings"))


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    return benchmark_overlaps(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
