"""One history of customer identities from all published snapshots.

A snapshot says who was a customer on one date. The timeline says from when until
when: successive snapshots that hold the same identity form one period, and an
identity that leaves and returns has one period for each stay. IDs are renumbered by
every run, so snapshots are matched by identity (NULL equal to NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlink.operators.resolve import CUSTOMER_PARTS


def customer_timeline(history: DataFrame, current: DataFrame, current_date: str) -> DataFrame:
    """The periods of every identity: ``valid_from`` is the date of its first snapshot, ``valid_to`` that of the
    next snapshot after it (NULL while the period reaches the last one), and ``customer_id`` the smallest
    ID of the identity in its last snapshot.

    ``current`` (``customer_id`` and the seven values) is the snapshot of ``current_date``. It takes the place of
    published rows of that date, and counts even if it is empty: then every earlier period is closed."""
    published = history.where(F.col("record_date") != current_date)
    # One value per published snapshot; text order is date order.
    dates = sorted({row.record_date for row in published.select("record_date").distinct().collect()} | {current_date})
    calendar = F.array(*map(F.lit, dates))
    rows = published.select("customer_id", *CUSTOMER_PARTS, "record_date").unionByName(
        current.select("customer_id", *CUSTOMER_PARTS, F.lit(current_date).alias("record_date")))
    held = (
        rows.groupBy(*CUSTOMER_PARTS, F.array_position(calendar, F.col("record_date")).alias("at"))
        .agg(F.min("customer_id").alias("customer_id"))
    )
    # Within an unbroken run of snapshots, the position less the row number stays the same.
    by_date = Window.partitionBy(*CUSTOMER_PARTS).orderBy("at")
    periods = (
        held.withColumn("stay", F.col("at") - F.row_number().over(by_date))
        .groupBy(*CUSTOMER_PARTS, "stay")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("customer_id", "at").alias("customer_id"))
    )
    date_at = lambda position: F.get(calendar, (position - 1).cast("int"))
    return periods.select(
        *CUSTOMER_PARTS,
        date_at(F.col("first")).alias("valid_from"),
        date_at(F.col("last") + 1).alias("valid_to"),
        "customer_id",
    )
