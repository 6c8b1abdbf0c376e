"""Join helpers that spread rows with a NULL key part across tasks.

Plain equality never matches a NULL, yet a hash exchange sends every row with
the same NULL key to the same task. ``spread_key`` adds a join column that is 0
for complete keys and a hash of the row (1..SPREAD) for broken ones; the other
side always carries 0, so broken rows still never match, but they are hashed
to many partitions and the table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_present(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str],
                        right_cols: Sequence[str] | None = None) -> Column:
    """``left.c <=> right.c`` over all columns (NULL equal to NULL)."""
    right_cols = right_cols or cols
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in zip(cols, right_cols)])


# Number of partitions' worth of distinct values rows with a broken key spread over.
SPREAD = 4096
SPREAD_COL = "_kl_spread"


def spread_key(df: DataFrame, keys: Sequence[str], spread_from: Sequence[str] | None = None) -> Column:
    """0 when all ``keys`` are present, else 1..SPREAD from a hash of
    ``spread_from`` (default: the whole row)."""
    cols = spread_from if spread_from is not None else df.columns
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    return F.when(any_null(keys), F.pmod(row_hash, F.lit(SPREAD)) + 1).otherwise(F.lit(0)).cast("int")


def partition_by_key(df: DataFrame, keys: Sequence[str], spread_from: Sequence[str] | None = None) -> DataFrame:
    """Hash-partition ``df`` once by ``keys`` and the spreading column.

    Aggregates grouped by a superset of these columns and joins on them then
    reuse this partitioning instead of shuffling again. ``spread_from`` must
    be columns that every later aggregate groups by, so equal groups stay in
    one partition (default: the keys themselves). The column is always
    computed from the data, never a literal, so the optimiser cannot fold it
    away and lose the partitioning."""
    spread = spread_key(df, keys, spread_from if spread_from is not None else keys)
    return df.withColumn(SPREAD_COL, spread).repartition(*keys, SPREAD_COL)


def anti_join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no ``right`` row whose keys are all equal and non-NULL.
    A left row with a NULL key part is always kept."""
    probe = right.where(all_present(keys)).select(*keys).withColumn(SPREAD_COL, F.lit(0))
    tagged = left.withColumn(SPREAD_COL, spread_key(left, keys))
    return tagged.join(probe, [*keys, SPREAD_COL], "left_anti").drop(SPREAD_COL)
