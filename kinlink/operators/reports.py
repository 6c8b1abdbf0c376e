"""Audit reports over a resolution run: fan-out, sharing, suppression and loss.

All reports are aggregates with map-side partial steps; counts per customer
are computed once and joined on ``customer_id`` (unique on one side), never by
collecting a customer's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.joins import anti_join_on_keys
from kinlink.operators.resolve import CUSTOMER_PARTS
from kinlink.session import broadcast_if_small
from kinlink.sources.tables import LINEAGE, NAME_FIELDS, RECORD_KEY

_SOURCE_LINE = ["data_source", "dl_filename", "dl_line_no"]


def detail_counts(details: DataFrame) -> DataFrame:
    """``customer_id`` with ``detail_rows``, its number of link rows."""
    return details.groupBy("customer_id").agg(F.count(F.lit(1)).alias("detail_rows"))


def records_per_customer(details: DataFrame) -> DataFrame:
    """Link rows and distinct source lines (NULL equal to NULL) per customer."""
    return details.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_distinct(F.struct(*_SOURCE_LINE)).alias("source_lines"),
    )


def multi_customer_records(details: DataFrame) -> DataFrame:
    """Source lines linked to two or more customers."""
    return (
        details.groupBy(*_SOURCE_LINE)
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count(F.lit(1)).alias("detail_rows"),
        )
        .where(F.col("customer_count") >= 2)
    )


def customer_original_variants(details: DataFrame) -> DataFrame:
    """How many original name, address and email spellings each customer merges."""
    return details.groupBy("customer_id").agg(
        F.count_distinct(F.struct("orig_title", "orig_fname", "orig_lname", "orig_mnames")).alias("name_variants"),
        F.count_distinct(F.struct("orig_addr_lines", "orig_post_code")).alias("address_variants"),
        F.count_distinct(F.struct("orig_email_id")).alias("email_variants"),
    )


def shared_email_report(customers: DataFrame, details: DataFrame) -> DataFrame:
    """Emails other than '' held by two or more customers, with their link rows."""
    per_customer = customers.where(F.col("std_email_id") != "").select("customer_id", "std_email_id")
    joined = per_customer.join(detail_counts(details), "customer_id", "left")
    return (
        joined.groupBy("std_email_id")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.coalesce(F.sum("detail_rows"), F.lit(0)).cast("bigint").alias("detail_rows"),
        )
        .where(F.col("customer_count") >= 2)
    )


def email_only_customers(customers: DataFrame, details: DataFrame) -> DataFrame:
    """Customers with no name, address or postcode, only an email."""
    no_name = F.lit(True)
    for c in CUSTOMER_PARTS[:6]:
        no_name = no_name & F.col(c).isNull()
    only = customers.where(no_name).select("customer_id", "std_email_id")
    return only.join(detail_counts(details), "customer_id", "left").select(
        "customer_id", "std_email_id", F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows")
    )


def identity_key_collisions(staged_customers: DataFrame) -> DataFrame:
    """Identity strings held by two or more customers (a ';' inside a value)."""
    return (
        staged_customers.groupBy("uniq_string_key")
        .agg(F.count(F.lit(1)).alias("customer_count"), F.min("customer_id").alias("min_customer_id"))
        .where(F.col("customer_count") >= 2)
    )


def excluded_email_report(deduped_contacts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per suppression entry, the number of de-duplicated contact rows it removed.

    The semi-join runs before the count so only suppressed rows are shuffled."""
    entries = exclusions.where(F.col("email_address").isNotNull()).select("email_address").distinct()
    hits = deduped_contacts.join(
        broadcast_if_small(entries), deduped_contacts["email_id"] == entries["email_address"], "left_semi"
    )
    return hits.groupBy(F.col("email_id").alias("email_address")).agg(F.count(F.lit(1)).alias("removed_rows"))


def exclusion_evasions(prepared_emails: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Prepared emails that equal a suppression entry only after cleaning."""
    entries = broadcast_if_small(exclusions.where(F.col("email_address").isNotNull()).select("email_address").distinct())
    cleaned = prepared_emails.withColumn(
        "std_email_id", F.concat_ws("@", "std_email_str", "std_email_domain")
    )
    return cleaned.join(entries, cleaned["std_email_id"] == entries["email_address"], "left_semi").select(
        *LINEAGE, "email_id", "std_email_id"
    )


def unmatched_names(deduped_accounts: DataFrame, prepared_locations: DataFrame) -> DataFrame:
    """De-duplicated names whose record has no prepared address."""
    return anti_join_on_keys(deduped_accounts, prepared_locations, RECORD_KEY).select(
        *LINEAGE, "user_id", *NAME_FIELDS
    )


def unmatched_locations(prepared_locations: DataFrame, scanned_accounts: DataFrame) -> DataFrame:
    """Prepared addresses whose record has no complete name."""
    return anti_join_on_keys(prepared_locations, scanned_accounts, RECORD_KEY).select(*prepared_locations.columns)
