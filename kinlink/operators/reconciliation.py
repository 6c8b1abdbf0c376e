"""What became of every delivered row: linked to a customer, rejected, repeated or left unmatched.

Each step of the run names its rows' files, so the account is a sum of counts per file. What
neither was rejected nor survived de-duplication is a repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE = ["source_table", "dl_filename"]
COUNTS = ["total_rows", "rejected_rows", "surviving_rows", "unmatched_rows"]


def _per_file(table: str, rows: DataFrame, count: str) -> DataFrame:
    counts = [F.col("count").alias(c) if c == count else F.lit(0).cast("long").alias(c) for c in COUNTS]
    return rows.groupBy("dl_filename").count().select(F.lit(table).alias("source_table"), "dl_filename", *counts)


def reconcile_files(steps: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Per source table and file: ``total_rows``, and the ``rejected_rows``, ``repeated_rows``, ``unmatched_rows`` and
    ``linked_rows`` that add up to it.

    ``steps`` has for each source table the rows that make up each of ``COUNTS``: all of them, the rejected, the
    survivors of de-duplication among the rest, and of those the unmatched."""
    parts = [_per_file(table, rows, count) for table, found in steps.items() for count, rows in found.items()]
    summed = reduce(DataFrame.unionByName, parts).groupBy(*FILE).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return summed.select(
        *FILE, "total_rows", "rejected_rows",
        (F.col("total_rows") - F.col("rejected_rows") - F.col("surviving_rows")).alias("repeated_rows"),
        "unmatched_rows", (F.col("surviving_rows") - F.col("unmatched_rows")).alias("linked_rows"))
