"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of a whole text (shares of byte classes, word and line figures) are
computed by the executors. Trees are grown over histograms of binned statistics
from at most ``max_rows`` labelled documents, chosen by a hash of ``doc_id``; that
sample is the only thing that reaches the driver. A finished model is three flat
arrays, one row per tree, which numpy traverses for a whole batch at once.

A NULL text counts as empty and gets a score like any other. Labels of a repeated
``doc_id`` are merged by taking the lowest. Without labels of both classes every
document gets the share of good labels (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Byte classes whose share of the text is a statistic.
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".",
    "comma": b",;:",
    "shout": b"!?",
    "bar": b"|>",
    "symbol": b"#*$%&<=@^~_\\{}[]",
    "quote": b"'\"()",
    "line": b"\n",
    "other": bytes(range(128, 256)),
}
STATISTICS = (*BYTE_CLASSES, "log_words", "word_bytes", "distinct_words", "longest_word", "log_lines", "distinct_lines", "marked_words")
_SHARES = np.array([[b in members for b in range(256)] for members in BYTE_CLASSES.values()], float)

MAX_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT, SHRINK = 60, 4, 64, 0.15, 3.0, 1.0
THRESHOLD = 0.7


def document_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; zeros for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    if not words:
        return [0.0] * len(STATISTICS)
    shares = _SHARES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    distinct = set(words)
    marked = sum(1 for w in distinct if w[-1] in b"!#*$%&|" and len(w) > 1)
    return [
        *shares,
        np.log1p(len(words)),
        len(data) / len(words),
        len(distinct) / len(words),
        np.log1p(max(map(len, distinct))),
        np.log1p(len(lines)),
        len(set(lines)) / len(lines),
        marked / len(distinct),
    ]


@dataclass(frozen=True)
class TreeModel:
    """``feature`` and ``threshold`` of every inner node and ``value`` of every leaf, a row per
    tree. The children of node i are 2i + 1 (value <= threshold) and 2i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @property
    def tells_apart(self) -> bool:
        """Whether any tree splits; otherwise all documents have one score."""
        return bool(np.isfinite(self.threshold).any())

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of a good document for every row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> TreeModel:
    """Boosts ``TREES`` trees on the logistic loss."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return TreeModel(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j], side="left") for j in range(width)], 1)
    margin, trees = np.full(n, base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(n, np.int64)
        for depth in range(DEPTH):
            first, count = 2**depth - 1, 2**depth
            best = np.full(count, 1e-6)
            split = np.full(inner, BINS)
            for j in range(width):
                cell = (node - first) * BINS + binned[:, j]
                g, h = (np.bincount(cell, v, count * BINS).reshape(count, BINS).cumsum(1) for v in (gradient, weight))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
                gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
                at = gain[:, :-1].argmax(1)
                better = np.flatnonzero(gain[np.arange(count), at] > best)
                best[better] = gain[better, at[better]]
                feature[first + better], split[first + better] = j, at[better]
                threshold[first + better] = cuts[at[better], j]
            node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > split[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + SHRINK)
        margin += value[leaf]
        trees.append((feature, threshold, value))
    return TreeModel(base, *(np.stack(part) for part in zip(*trees)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _statistics_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "statistics": [document_statistics(t) for t in batch["text"]]})


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> TreeModel:
    """Learns ``labels.quality`` from at most ``max_rows`` labelled documents that are not held out."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # A repeated doc_id in the documents may bring more rows; the limit holds for them too.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("label", "text")
        .mapInPandas(_statistics_of, "label double, statistics array<double>")
        .limit(2 * max_rows)
        .toPandas()
    )
    x = np.array(rows["statistics"].tolist(), float).reshape(len(rows), len(STATISTICS))
    order = np.lexsort((*x.T, rows["label"]))  # the model doesn't depend on the order of arrival
    return fit_trees(x[order], rows["label"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: TreeModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with ``score`` from 0 to 1."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([document_statistics(t) for t in text], float).reshape(len(text), -1)))

    return docs.select(*keep, score("text").alias("score"))


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on)."""
    scored = score_quality(docs, train_quality_model(docs, labels, max_rows))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, with all their columns. Every row
    stays when there are no labels, or too few or too equal ones to tell documents apart."""
    model = train_quality_model(docs, labels, max_rows)
    if not model.tells_apart:
        return docs
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return score_quality(rows, model, ("doc",)).where(F.col("score") >= THRESHOLD).select("doc.*")
