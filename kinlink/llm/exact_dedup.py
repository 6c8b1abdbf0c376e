"""Exact de-duplication with a split for very frequent texts.

Two texts are equal when they are identical after lower-casing A-Z. Texts are
compared by their SHA-256 digest. A Misra-Gries summary names every digest that
may hold more than ``support`` of all rows; an exact count confirms them. There
are at most ``1 / support`` such digests, so their winners are broadcast and
their rows are settled where they are read. All other rows are shuffled by
digest, where no group can hold more than ``support`` of them.

Of equal texts the row with the largest ``doc_id`` stays; NULL sorts lowest, and
of repeated rows with one ``doc_id`` exactly one stays. A NULL text counts as
empty. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlink.llm.text import LOWER, UPPER, stored, whole_text
from kinlink.session import reliable_checkpoint

#: A digest with a larger share of all rows is settled without a shuffle.
SUPPORT = 0.001
#: Most partial summaries that meet in the task merging them.
SUMMARIES = 512


def text_digest(text: Column) -> Column:
    """SHA-256 of the text after lower-casing A-Z, in lower-case hexadecimal."""
    return F.sha2(F.translate(whole_text(text), UPPER, LOWER), 256)


def frequent_digests(keys: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``digest``, ``copies`` and ``winner`` (largest (``doc_id``, ``row``)) of every
    digest with two rows or more that holds more than ``support`` of ``keys``."""
    summary = keys.select("digest").coalesce(SUMMARIES).stat.freqItems(["digest"], support)
    candidates = summary.select(F.explode("digest_freqItems").alias("digest"))
    least = max(2.0, support * keys.count())
    return reliable_checkpoint(
        keys.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("doc_id", "row")).alias("winner"))
        .where(F.col("copies") >= least)
    )


def _keys(docs: DataFrame) -> DataFrame:
    return stored(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "text-digests",
    )


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id`` (the ``doc_id`` that stays of its
    group), ``group_size``, ``kept`` and ``text_sha256``."""
    keys = _keys(docs)
    frequent = frequent_digests(keys, support)
    settled = keys.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    shuffled = (
        keys.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .withColumn("copies", F.count(F.lit(1)).over(group))
        .withColumn("winner", F.max(F.struct("doc_id", "row")).over(group))
    )
    return settled.unionByName(shuffled).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Losing copies of very frequent texts go before the shuffle, so their text is
    never moved."""
    frequent = frequent_digests(_keys(docs), support).select("digest", F.col("winner.doc_id").alias("keep_id"), "copies")
    rows = docs.select(text_digest(F.col("text")).alias("digest"), F.col("doc_id").alias("id"), F.struct("*").alias("doc"))
    left = rows.join(F.broadcast(frequent), "digest", "left").where(
        F.col("copies").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).where(F.col("place") == 1).select("doc.*")
