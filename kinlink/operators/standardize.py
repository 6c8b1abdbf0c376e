"""Standardisation of addresses, postcodes, names and emails.

Every function adds or replaces columns with native expressions and keeps one
output row per input row, so these steps fuse into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.functions.text import (
    clean_email_part,
    clean_text,
    email_domain,
    email_local_part,
    is_numeric_local,
    normalize_email,
    upper_trim,
)
from kinlink.sources.tables import ADDRESS_LINES, LINEAGE

# Standardised postcodes that mean "no postcode" (checked after upper-casing
# and trimming, so ' null ' and '  ' are caught too).
PLACEHOLDER_POSTCODES = ("", "-", ".", "NULL")


def with_assembled_address(df: DataFrame) -> DataFrame:
    """Add ``orig_addr_lines`` (six lines joined by single spaces, NULL as '')
    and ``std_addr_lines16`` (that text trimmed of spaces and upper-cased)."""
    orig = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in ADDRESS_LINES])
    return df.withColumn("orig_addr_lines", orig).withColumn(
        "std_addr_lines16", F.upper(F.trim(F.col("orig_addr_lines")))
    )


def with_standard_postcode(df: DataFrame) -> DataFrame:
    """Add ``orig_post_code`` (raw) and ``std_post_code`` (space runs collapsed,
    trimmed, upper-cased; punctuation, tabs and a missing space stay)."""
    return df.withColumn("orig_post_code", F.col("addr_locality_code")).withColumn(
        "std_post_code",
        F.upper(F.trim(F.regexp_replace(F.col("addr_locality_code"), " +", " "))),
    )


def is_valid_postcode(std_post_code: str = "std_post_code"):
    c = F.col(std_post_code)
    return c.isNotNull() & ~c.isin(*PLACEHOLDER_POSTCODES)


def with_standard_address(df: DataFrame) -> DataFrame:
    """Add ``std_addr_lines``: the text rule applied to ``std_addr_lines16``."""
    return df.withColumn("std_addr_lines", clean_text("std_addr_lines16"))


def with_standard_names(df: DataFrame) -> DataFrame:
    """Add ``upr_title``, ``upr_fname``, ``upr_lname``, ``upr_mname``: each raw
    name upper-cased, trimmed of spaces and put through the text rule."""
    return df.withColumns(
        {
            "upr_title": clean_text(upper_trim("title")),
            "upr_fname": clean_text(upper_trim("first_name")),
            "upr_lname": clean_text(upper_trim("last_name")),
            "upr_mname": clean_text(upper_trim("middle_names")),
        }
    )


def with_normalized_email(df: DataFrame) -> DataFrame:
    return df.withColumn("email_id", normalize_email("email_id"))


def with_split_email(df: DataFrame) -> DataFrame:
    """Add ``email_str`` and ``email_domain``, the first two '@' pieces, trimmed."""
    return df.withColumn("email_str", email_local_part("email_id")).withColumn(
        "email_domain", email_domain("email_id")
    )


def with_standard_email(df: DataFrame) -> DataFrame:
    """Add the cleaned halves and their '@' join ``std_email_id``."""
    return df.withColumns(
        {
            "std_email_str": clean_email_part("email_str"),
            "std_email_domain": clean_email_part("email_domain"),
        }
    ).withColumn("std_email_id", F.concat_ws("@", "std_email_str", "std_email_domain"))


# ---------------------------------------------------------------------------
# Table-level views of single steps, each over a whole source table.
# ---------------------------------------------------------------------------


def assemble_address(locations: DataFrame) -> DataFrame:
    return with_assembled_address(locations).select(*LINEAGE, "orig_addr_lines", "std_addr_lines16")


def standardize_postcode(locations: DataFrame) -> DataFrame:
    return with_standard_postcode(locations).select(*LINEAGE, "orig_post_code", "std_post_code")


def filter_valid_postcodes(locations: DataFrame) -> DataFrame:
    return (
        with_standard_postcode(locations)
        .where(is_valid_postcode())
        .select(*LINEAGE, "addr_locality_code", "std_post_code")
    )


def standardize_address(locations: DataFrame) -> DataFrame:
    return with_standard_address(with_assembled_address(locations)).select(*LINEAGE, "std_addr_lines")


def standardize_names(accounts: DataFrame) -> DataFrame:
    return with_standard_names(accounts).select(
        *LINEAGE, "user_id", "upr_title", "upr_fname", "upr_lname", "upr_mname"
    )


def normalize_emails(contacts: DataFrame) -> DataFrame:
    return with_normalized_email(contacts).select(*LINEAGE, "email_id")


def split_emails(contacts: DataFrame) -> DataFrame:
    return with_split_email(with_normalized_email(contacts)).select(
        *LINEAGE, "email_id", "email_str", "email_domain"
    )


def flag_numeric_emails(contacts: DataFrame) -> DataFrame:
    return (
        with_split_email(with_normalized_email(contacts))
        .withColumn("is_numeric_local", is_numeric_local("email_str"))
        .select(*LINEAGE, "email_str", "email_domain", "is_numeric_local")
    )


def filter_valid_emails(contacts: DataFrame) -> DataFrame:
    """Rows whose email has a domain, i.e. contains '@'. The numeric flag never
    rejects a row, so '123@x', 'a@' and '@' all pass."""
    return (
        split_emails(contacts)
        .where(F.col("email_domain").isNotNull())
        .select(*LINEAGE, "email_id", "email_str", "email_domain")
    )


def standardize_emails(contacts: DataFrame) -> DataFrame:
    return with_standard_email(filter_valid_emails(contacts)).select(
        *LINEAGE, "email_id", "std_email_str", "std_email_domain", "std_email_id"
    )
