"""Counting pairs of rows from the sizes of groups.

A group of n rows holds n(n-1)/2 pairs, so pairs that agree on some columns are
counted by grouping on them. No pair is ever made, and a key that very many rows
carry costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pairs_among(n: Column) -> Column:
    """The number of pairs among ``n`` rows, in whole numbers."""
    return F.shiftright(n * (n - 1), 1)


def count_agreeing_pairs(rows: DataFrame, keys: Sequence[str], by: Sequence[str], weight: str) -> DataFrame:
    """Per value of ``by``: how many pairs of rows agree on ``by`` and ``keys`` (NULL equal to NULL).
    Each row of ``rows`` stands for ``weight`` equal ones."""
    groups = rows.groupBy(*by, *keys).agg(F.sum(weight).alias(weight))
    return groups.groupBy(*by).agg(F.sum(pairs_among(F.col(weight))).alias("pairs"))
