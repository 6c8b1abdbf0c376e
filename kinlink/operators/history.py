"""Working with published customer snapshots.

IDs are renumbered by every full refresh, so snapshots are compared by
identity (the seven standardised values, NULL equal to NULL), never by ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.joins import null_safe_condition
from kinlink.operators.numbering import assign_gap_free_ids
from kinlink.operators.resolve import CUSTOMER_PARTS
from kinlink.sources.sinks import CUSTOMER_MASTER_SCHEMA

MASTER_COLUMNS = [f.name for f in CUSTOMER_MASTER_SCHEMA.fields]


def latest_record_date(history: DataFrame) -> str | None:
    """The greatest ``record_date`` present (text order is date order)."""
    return history.agg(F.max("record_date")).first()[0]


def highest_customer_id(history: DataFrame) -> int:
    """The largest ``customer_id`` over all dates, or 0 for an empty table."""
    value = history.agg(F.max("customer_id")).first()[0]
    return int(value) if value is not None else 0


def latest_customer_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the most recent snapshot. The date is resolved first and applied
    as a literal, so a date-partitioned master prunes to one partition."""
    latest = latest_record_date(history)
    return history.where(F.col("record_date") == F.lit(latest)).select(*MASTER_COLUMNS)


def _identity_ids(snapshot: DataFrame, id_name: str) -> DataFrame:
    return snapshot.groupBy(*CUSTOMER_PARTS).agg(F.min("customer_id").alias(id_name))


def _merge_identities(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join by identity (null-safe); identity columns coalesced."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in CUSTOMER_PARTS],
                     *[c for c in right.columns if c not in CUSTOMER_PARTS])
    cond = null_safe_condition(left, r, CUSTOMER_PARTS, [f"_r_{c}" for c in CUSTOMER_PARTS])
    joined = left.join(r, cond, "full_outer")
    others = [c for c in joined.columns if c not in CUSTOMER_PARTS and not c.startswith("_r_")]
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in CUSTOMER_PARTS], *others)


def customer_changes_between_runs(history: DataFrame, date_a: str, date_b: str) -> DataFrame:
    """Identities added, removed or kept between snapshots ``date_a`` and ``date_b``."""
    a = _identity_ids(history.where(F.col("record_date") == date_a), "id_a")
    b = _identity_ids(history.where(F.col("record_date") == date_b), "id_b")
    merged = _merge_identities(a, b)
    change = (
        F.when(F.col("id_a").isNull(), "added").when(F.col("id_b").isNull(), "removed").otherwise("kept")
    )
    return merged.select(*CUSTOMER_PARTS, "id_a", "id_b", change.alias("change"))


def continue_customer_ids(identities: DataFrame, history: DataFrame) -> DataFrame:
    """Number identities after the highest ID already published."""
    start = highest_customer_id(history) + 1
    return assign_gap_free_ids(identities.select(*CUSTOMER_PARTS), CUSTOMER_PARTS, start=start)


def upsert_customer_master(current_customers: DataFrame, history: DataFrame) -> DataFrame:
    """Merge this run's identities into the latest snapshot.

    Identities already on the latest date keep their (smallest) ID there; new
    ones are numbered after the highest ID ever published."""
    latest = latest_record_date(history)
    top = highest_customer_id(history)
    previous = _identity_ids(history.where(F.col("record_date") == F.lit(latest)), "_prev_id")
    current = current_customers.select(*CUSTOMER_PARTS).distinct().withColumn("_cur", F.lit(True))
    merged = _merge_identities(current, previous)
    flagged = merged.select(
        *CUSTOMER_PARTS,
        "_prev_id",
        F.coalesce("_cur", F.lit(False)).alias("in_current_run"),
        F.col("_prev_id").isNotNull().alias("in_previous"),
    )
    known = flagged.where(F.col("_prev_id").isNotNull()).select(
        F.col("_prev_id").alias("customer_id"), *CUSTOMER_PARTS, "in_current_run", "in_previous"
    )
    fresh = assign_gap_free_ids(
        flagged.where(F.col("_prev_id").isNull()).select(*CUSTOMER_PARTS, "in_current_run", "in_previous"),
        CUSTOMER_PARTS,
        start=top + 1,
    )
    return known.unionByName(fresh)
