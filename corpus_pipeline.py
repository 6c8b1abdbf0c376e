"""From raw documents to a training corpus, in stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last return
documents with their columns; the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinlink.llm.bpe import encode_texts
from kinlink.llm.exact_dedup import drop_exact_duplicates
from kinlink.llm.near_dedup import drop_near_duplicates
from kinlink.llm.quality_model import keep_good_documents
from kinlink.llm.source_mixing import mixed_documents
from kinlink.llm.text import stored


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turns every document into token ids that decode to its text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality filter", filter_quality),
    ("exact de-duplication", remove_exact_copies),
    ("near de-duplication", remove_near_copies),
    ("source mix", mix_by_weight),
    ("token encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder: ``doc_id`` and ``ids`` of the finished corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
