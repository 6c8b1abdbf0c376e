"""Joins of rows to a per-key table where a few keys hold most rows.

Typical case: every combined record row looks up the customer of its identity,
and one identity (a placeholder email on email-only records) may carry a third
of all rows. A shuffle join would send all of them to one task. Here the
per-key table carries each key's row count; keys above ``hot_rows`` rows are
joined by broadcast, which needs no shuffle of their rows, and the rest by an
ordinary shuffle join. There are at most ``total_rows / hot_rows`` hot keys,
and the broadcast is still checked against ``max_hot_keys``; beyond it the
whole join falls back to a shuffle join, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.joins import null_safe_condition

# A key is hot when more rows than this carry it (a few GB in one task).
HOT_ROWS = 10_000_000
# Most hot keys broadcast at once.
MAX_HOT_KEYS = 100_000


def _condition(rows: DataFrame, keyed: DataFrame, row_keys: Sequence[str], keyed_keys: Sequence[str],
               null_safe: bool):
    if null_safe:
        return null_safe_condition(rows, keyed, row_keys, keyed_keys)
    cond = None
    for a, b in zip(row_keys, keyed_keys):
        term = rows[a] == keyed[b]
        cond = term if cond is None else cond & term
    return cond


def join_with_hot_split(rows: DataFrame, keyed: DataFrame, row_keys: Sequence[str], keyed_keys: Sequence[str],
                        count_col: str, null_safe: bool = False, hot_rows: int = HOT_ROWS,
                        max_hot_keys: int = MAX_HOT_KEYS) -> tuple[DataFrame, DataFrame]:
    """Inner join of ``rows`` with ``keyed`` (one row per key; ``count_col`` is
    the number of ``rows`` carrying the key), returned as the hot part and the
    cold part; their union is the join. ``keyed`` should be materialised, as it
    is read for the size check and for both parts."""
    hot = keyed.where(F.col(count_col) > hot_rows)
    n_hot = hot.limit(max_hot_keys + 1).count()
    empty = rows.join(keyed, _condition(rows, keyed, row_keys, keyed_keys, null_safe), "inner").limit(0)
    if n_hot == 0 or n_hot > max_hot_keys:
        return empty, rows.join(keyed, _condition(rows, keyed, row_keys, keyed_keys, null_safe), "inner")
    hot_b = F.broadcast(hot)
    hot_part = rows.join(hot_b, _condition(rows, hot, row_keys, keyed_keys, null_safe), "inner")
    hot_keys = F.broadcast(hot.select(*keyed_keys))
    cold_rows = rows.join(hot_keys, _condition(rows, hot_keys, row_keys, keyed_keys, null_safe), "left_anti")
    cold = keyed.where(F.col(count_col) <= hot_rows)
    cold_part = cold_rows.join(cold, _condition(cold_rows, cold, row_keys, keyed_keys, null_safe), "inner")
    return hot_part, cold_part
