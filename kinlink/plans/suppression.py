"""Applying today's suppression list to customer snapshots published before.

A suppressed email is removed from a customer, not the customer from the master; only who was known by
nothing but that email goes. Of a published master just the partitions that hold such rows are rewritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.operators import standardize as st
from kinlink.operators.resolve import CUSTOMER_PARTS
from kinlink.plans.pipeline import usable_exclusions
from kinlink.plans.publish import read_customer_master
from kinlink.session import broadcast_if_small, reliable_checkpoint


def suppressed_emails(email_exclusions: DataFrame) -> DataFrame:
    """The list as ``std_email_id``, in the form in which customers hold their emails; entries without '@' have
    no effect."""
    usable = usable_exclusions(email_exclusions).where(F.col("email_address").contains("@"))
    cleaned = st.with_standard_email(st.with_split_email(usable.withColumnRenamed("email_address", "email_id")))
    return cleaned.select("std_email_id").distinct()


def without_suppressed_emails(customers: DataFrame, suppressed: DataFrame, modified_at: datetime) -> DataFrame:
    """``customers`` with suppressed emails emptied and those rows marked as modified; rows left without any
    value are dropped. Customers that become equal are not merged."""
    marked = customers.join(suppressed.withColumn("hit", F.lit(True)), "std_email_id", "left")
    others = F.coalesce(*[F.col(c) for c in CUSTOMER_PARTS if c != "std_email_id"])
    return (
        marked.where(F.col("hit").isNull() | others.isNotNull())
        .withColumns({"std_email_id": F.when(F.col("hit"), "").otherwise(F.col("std_email_id")),
                      "modified_dttm": F.when(F.col("hit"), F.lit(modified_at)).otherwise(F.col("modified_dttm"))})
        .select(*customers.columns)
    )


def suppress_in_master(spark: SparkSession, master: str, email_exclusions: DataFrame, modified_at: datetime) -> list[str]:
    """Rewrite the dates of the customer master in folder ``master`` that hold suppressed emails, and return them.
    Other dates keep their files. Applying a list again finds nothing left to do."""
    suppressed = broadcast_if_small(suppressed_emails(email_exclusions))
    published = read_customer_master(spark, master)
    dates = published.join(suppressed, "std_email_id", "left_semi").select("record_date").distinct()
    affected = sorted(row.record_date for row in dates.collect())  # one value per snapshot
    if affected:
        # The rows are stored before their own partitions are replaced.
        rows = reliable_checkpoint(without_suppressed_emails(published.where(F.col("record_date").isin(affected)), suppressed, modified_at))
        for date in affected:
            snapshot = rows.where(F.col("record_date") == date).drop("record_date")
            snapshot.hint("rebalance").write.mode("overwrite").parquet(f"{master.rstrip('/')}/record_date={date}")
    return affected
