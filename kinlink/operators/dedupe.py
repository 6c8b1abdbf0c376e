"""De-duplication with a fixed survivor.

``keep_smallest`` groups by the key and keeps, per group, the row that is
smallest by the given order (NULLs first, code-point order for strings). It is
an aggregate, so each map task pre-reduces its rows before the shuffle and a
key repeated in a third of the input still leaves one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.joins import SPREAD_COL
from kinlink.sources.tables import LINEAGE, NAME_FIELDS, RECORD_KEY


def _with_spread(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """``cols`` plus the record spreading column when ``df`` carries it.

    The spreading column is a function of the grouping keys, so grouping by it
    as well changes no group, and a table already hash-partitioned by record
    key and spread needs no further shuffle for these aggregates."""
    return [*cols, SPREAD_COL] if SPREAD_COL in df.columns and SPREAD_COL not in cols else list(cols)


def keep_smallest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the row smallest by ``order`` then by
    the remaining columns. Output keeps ``df``'s column order."""
    keys = _with_spread(df, keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    survivor = F.min(F.struct(*order, *rest)).alias("_survivor")
    return df.groupBy(*keys).agg(survivor).select(
        *[F.col(c) if c in keys else F.col(f"_survivor.{c}").alias(c) for c in df.columns]
    )


def dedupe_locations(df: DataFrame) -> DataFrame:
    """One row per record key, ``std_addr_lines16`` and ``std_post_code``.

    Input: scanned locations with the assembled address and standard postcode.
    Survivor: smallest by ``dl_filename``, ``user_id``, ``orig_addr_lines``,
    ``orig_post_code``.
    """
    cols = [*LINEAGE, "user_id", "orig_addr_lines", "std_addr_lines16", "orig_post_code", "std_post_code"]
    return keep_smallest(
        df.select(*_with_spread(df, cols)),
        [*RECORD_KEY, "std_addr_lines16", "std_post_code"],
        ["dl_filename", "user_id", "orig_addr_lines", "orig_post_code"],
    )


def dedupe_accounts(df: DataFrame) -> DataFrame:
    """One row per record key and raw name (case variants both survive).
    Survivor: smallest by ``dl_filename`` then ``user_id``."""
    cols = [*LINEAGE, "user_id", *NAME_FIELDS]
    return keep_smallest(df.select(*_with_spread(df, cols)), [*RECORD_KEY, *NAME_FIELDS], ["dl_filename", "user_id"])


def dedupe_contacts(df: DataFrame) -> DataFrame:
    """One row per record key and normalised email, with the smallest ``dl_filename``."""
    keys = _with_spread(df, [*RECORD_KEY, "email_id"])
    out = ["dl_filename", "dl_line_no", "dl_file_prefix", "dl_file_timestamp", "email_id"]
    return df.groupBy(*keys).agg(F.min("dl_filename").alias("dl_filename")).select(*_with_spread(df, out))
