"""Near-duplicate documents by MinHash, with confirmed links.

A document's set holds its distinct shingles, runs of ``SHINGLE`` neighbouring words
(ASCII letters in lower case); a shorter text is a set of one. Documents are linked when
their sets share ``SIMILARITY`` percent of their union or more, and the groups are what can be
reached over links.

1. One-permutation hashing: the range of a hash is cut into bins, and the smallest
   hash in each bin is kept. An empty bin takes the value of the first filled bin in
   an order of its own, so that it agrees between two sets as often as any other.
2. Bins are joined to bands. Documents with a band in common meet in a bucket.
   Equal sets are one candidate, however many documents have them.
3. Each bucket is a star: its members are compared with its smallest one only.
   Candidates are confirmed on their full sets.
4. Buckets whose members are still in several groups may hide links that don't touch
   their centre. Their members are described by what sets them apart from one reference,
   and those that share a rare part of it are compared, so that no link is lost to the
   stars and a large group of copies isn't compared pair by pair.

A document without words, or with a NULL text, has an empty set and no links. A row
without ``doc_id`` takes part in no comparison; it joins documents with an equal set.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from kinlink.llm.text import stored
from kinlink.operators.components import star_components
from kinlink.session import broadcast_if_small

SIMILARITY = 80
#: Words in a shingle. Fewer make texts look alike that only have scattered words changed.
SHINGLE = 5
#: Two sets at the limit miss each other in every band once in ten million pairs.
BANDS, ROWS = 40, 5
_BINS = BANDS * ROWS
_RANDOM = np.random.default_rng(20240229)
#: The order in which each bin looks for a filled one.
_PROBES = np.argsort(_RANDOM.random((_BINS, _BINS)), axis=1)
_EDGES = (np.arange(_BINS, dtype=object) * 2**64 // _BINS).astype(np.uint64)
_ODD = _RANDOM.integers(0, 2**63, _BINS + 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_list(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(text: str | None, length: int = SHINGLE) -> frozenset:
    """The set of a text."""
    words = word_list(text)
    return frozenset(zip(*(words[k:] for k in range(min(length, len(words))))))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[-1]
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str | None, length: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash of every member of the text's set, in order."""
    words = word_list(text)
    if not words:
        return np.zeros(0, np.uint64)
    h = pd.util.hash_array(np.array(words, object), categorize=False)
    n = max(1, len(h) - length + 1)
    joined = h[:n]
    for k in range(1, min(length, len(h))):
        joined = joined * _ODD[-2] + h[k : k + n]
    return np.unique(_mixed(_mixed(joined)))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """The key of each band of a set that isn't empty."""
    first = np.searchsorted(hashes, _EDGES)
    last = np.append(first[1:], len(hashes))
    filled = first < last
    values = hashes[np.minimum(first, len(hashes) - 1)]
    if not filled.all():
        empty = np.flatnonzero(~filled)
        probes = _PROBES[empty]
        values[empty] = values[probes[np.arange(len(empty)), filled[probes].argmax(1)]]
    keys = (_mixed(values) * _ODD[:_BINS]).reshape(BANDS, ROWS).sum(1, dtype=np.uint64)
    return _mixed(keys + np.arange(BANDS, dtype=np.uint64) * _ODD[0]).view(np.int64)


_SIGNATURE = StructType(
    [StructField("n_shingles", LongType()), StructField("set_id", StringType()), StructField("bands", ArrayType(LongType()))]
)

_DIFFERENCE = StructType([StructField("src_n", LongType()), StructField("parts", ArrayType(LongType()))])


def _signature(length: int):
    @F.pandas_udf(_SIGNATURE)
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_hashes(text, length)
            n = len(hashes)
            rows.append((n, hashlib.blake2b(hashes.tobytes(), digest_size=16).hexdigest() if n else None, band_keys(hashes) if n else None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands"])

    return signature


def _confirmer(similarity: int, length: int):
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out, text, left = [], None, frozenset()
        for x, y in zip(a, b):
            if x != text:  # a centre comes with many members in a row
                text, left = x, shingles(x, length)
            right = shingles(y, length)
            both = len(left & right)
            out.append(100 * both >= similarity * (len(left) + len(right) - both))
        return pd.Series(out, dtype=bool)

    return similar


def _may_be_similar(a: Column, b: Column, similarity: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * similarity


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (``src``, ``dst``) with their texts ``a`` and ``b``."""
    ids = pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst")).distinct()
    texts = stored(docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id", "left_semi"), "candidate-texts")
    side = lambda end, name: texts.select(F.col("doc_id").alias(end), F.col("text").alias(name))
    return pairs.join(side("dst", "b"), "dst").join(side("src", "a"), "src")


def confirm(pairs: DataFrame, docs: DataFrame, similarity: int, length: int) -> DataFrame:
    """The rows (``src``, ``dst``) of ``pairs`` whose full sets are similar."""
    return stored(_with_texts(pairs, docs).where(_confirmer(similarity, length)("a", "b")).select("src", "dst"), "near-links")


def _difference(length: int):
    """The size of the first set, and hashes of what only one of the two sets holds."""

    @F.pandas_udf(_DIFFERENCE)
    def difference(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        rows, text, left = [], None, shingle_hashes(None)
        for x, y in zip(a, b):
            if x != text:
                text, left = x, shingle_hashes(x, length)
            rows.append((len(left), np.setxor1d(left, shingle_hashes(y, length), assume_unique=True).view(np.int64)))
        return pd.DataFrame(rows, columns=["src_n", "parts"])

    return difference


def _open_members(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (``dst``) of buckets that still hold several groups, each with a reference (``src``): the
    root of the largest group in the bucket. ``rest`` marks members outside that group."""
    members = stored(
        buckets.join(groups.withColumnRenamed("vertex", "id"), "id", "left").select("band", "id", "n_shingles", F.coalesce("root", "id").alias("root")),
        "bucket-members",
    )
    by_group = members.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    split = stored(
        by_group.groupBy("band").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("size"), F.max_by("root", F.struct("n", "root")).alias("src"))
        .where((F.col("groups") > 1) & (F.col("size") > 2)).select("band", "src"),
        "split-buckets",
    )
    return (
        members.join(broadcast_if_small(split), "band").where(F.col("id") != F.col("src"))
        .groupBy("src", F.col("id").alias("dst")).agg(F.first("root").alias("root"), F.first("n_shingles").alias("n"))
        .withColumn("rest", F.col("root") != F.col("src"))
    )


def _hidden_pairs(buckets: DataFrame, groups: DataFrame, docs: DataFrame, similarity: int, length: int) -> DataFrame:
    """Pairs from different groups that may be similar though no star has compared them.

    Members are described by their difference from the reference. Where two are similar but not both
    similar to the reference, their differences overlap, and so do the rarest parts of each: similar
    sets of x and y members differ in ``share * (x + y)`` at most, which bounds how many parts one
    can have that the other lacks. Only parts up to that bound are joined."""
    share = (100 - similarity) / (100 + similarity)
    differing = stored(
        _with_texts(stored(_open_members(buckets, groups), "open-members"), docs).select("src", "dst", "root", "n", "rest", _difference(length)("a", "b").alias("s"))
        .select("src", "dst", "root", "n", "rest", "s.*").withColumn("d", F.size("parts"))
        .withColumn("near", F.col("d") <= share * (F.col("n") + F.col("src_n"))),
        "differences",
    )
    parts = differing.select("src", "dst", "root", "n", "src_n", "rest", "d", "near", F.explode("parts").alias("part"))
    holders = stored(parts.groupBy("part").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shared-parts")
    by_rarity = Window.partitionBy("src", "dst").orderBy(F.coalesce("holders", F.lit(1)), "part")
    most = F.col("n") * ((100 - similarity) / similarity)  # the other set may be larger
    ranked = stored(
        parts.join(broadcast_if_small(holders), "part", "left").withColumn("place", F.row_number().over(by_rarity) - 1)
        .where(F.col("holders").isNotNull())
        .where(F.col("place") <= F.when(F.col("near"), (F.col("d") + share * (F.col("n") - F.col("src_n"))) / 2).otherwise(most) + 1e-6)
        .withColumn("short", F.col("near") | (F.col("place") <= most / 2 + 1e-6)),
        "rare-parts",
    )

    def met(longer: DataFrame, shorter: DataFrame) -> DataFrame:
        x, y = longer.alias("x"), shorter.where("short").alias("y")
        differ = share * (F.col("x.n") + F.col("y.n")) + 1e-6
        return x.join(
            y,
            (F.col("x.src") == F.col("y.src")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.root") != F.col("y.root"))
            & (F.col("x.d") >= F.col("y.d")) & ~(F.col("x.near") & F.col("y.near"))
            & (2 * F.col("x.place") <= differ + F.col("x.d") - F.col("y.d"))
            & (2 * F.col("y.place") <= differ + F.col("y.d") - F.col("x.d"))
            & _may_be_similar(F.col("x.n"), F.col("y.n"), similarity),
        ).select(F.least("x.dst", "y.dst").alias("src"), F.greatest("x.dst", "y.dst").alias("dst"))

    to_reference = differing.where(F.col("near") & F.col("rest")).select("src", "dst")
    rest = ranked.where("rest")
    return met(rest, ranked).unionByName(met(ranked.where(~F.col("rest")), rest)).unionByName(to_reference).distinct()


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, length: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` of its group) and
    ``kept`` (it is that one). ``length`` is the number of words in a shingle."""
    signed = stored(docs.select("doc_id", _signature(length)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    rows = signed.select("doc_id", "n_shingles", "set_id")
    sets = stored(
        signed.where(F.col("n_shingles") > 0).groupBy("set_id", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")),
        "distinct-sets",
    )
    members = sets.where(F.col("id").isNotNull()).select("id", "n_shingles", F.explode("bands").alias("band"))
    centres = stored(
        members.groupBy("band").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("size"), F.min_by("n_shingles", "id").alias("centre_n"))
        .where(F.col("size") > 1).drop("size"),
        "bucket-centres",
    )
    buckets = stored(members.join(centres, "band"), "buckets")
    star = buckets.where(
        (F.col("id") != F.col("centre")) & _may_be_similar(F.col("n_shingles"), F.col("centre_n"), similarity)
    ).select(F.col("centre").alias("src"), F.col("id").alias("dst")).distinct()
    links = confirm(stored(star, "star-pairs"), docs, similarity, length)
    groups = star_components(links)

    hidden = stored(_hidden_pairs(buckets, groups, docs, similarity, length), "hidden-pairs")
    if not hidden.isEmpty():
        groups = star_components(links.unionByName(confirm(hidden, docs, similarity, length)))

    of_set = stored(
        sets.join(groups.withColumnRenamed("vertex", "id"), "id", "left").select("set_id", F.coalesce("root", "id").alias("component_id")),
        "groups-by-set",
    )
    found = rows.where(F.col("n_shingles") > 0).join(of_set, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = rows.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, length: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group, with all columns."""
    lost = near_duplicates(docs, similarity, length).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(broadcast_if_small(stored(lost, "near-copies")), "doc_id", "left_anti").select(*docs.columns)
