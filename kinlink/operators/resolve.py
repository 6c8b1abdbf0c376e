"""Reassembling source records and linking them to customers.

The identity of a combined record is its seven standardised parts:
title, last name, first name, middle names, address, postcode and email.
Matching is exact equality on all seven with NULL equal to NULL; sharing only
an email or only an address merges nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.joins import SPREAD_COL, null_safe_condition, spread_key
from kinlink.operators.skew import join_with_hot_split
from kinlink.sources.tables import RECORD_KEY

# Identity parts as they are named on combined rows, in identity order.
IDENTITY_PARTS = ["upr_title", "upr_lname", "upr_fname", "upr_mname", "std_addr_lines", "std_post_code", "std_email_id"]
# The same parts as named on customers.
CUSTOMER_PARTS = ["std_title", "std_lname", "std_fname", "std_mnames", "std_addr_lines", "std_post_code", "std_email_id"]
# Readable placeholders for missing identity parts in the staging output.
SENTINELS = {
    "std_title": "NoTitle",
    "std_lname": "NoLName",
    "std_fname": "NoFName",
    "std_mnames": "NoMname",
    "std_addr_lines": "NoAddLn",
    "std_post_code": "NoZipCd",
    "std_email_id": "NoEmail",
}
COMBINED_SENTINELS = dict(zip(IDENTITY_PARTS, SENTINELS.values()))

MATCH_RULE_ID = 1
MATCH_RULE_DESC = "STRING EXACT MATCH"

COMBINED_COLUMNS = [
    "dl_filename", "dl_line_no", "title", "first_name", "last_name", "middle_names",
    "upr_title", "upr_fname", "upr_lname", "upr_mname", "orig_addr_lines", "orig_post_code",
    "std_addr_lines", "std_post_code", "email_id", "std_email_id", "data_source",
]
_NAME_SIDE = ["title", "first_name", "last_name", "middle_names", "upr_title", "upr_fname", "upr_lname",
              "upr_mname", "orig_addr_lines", "orig_post_code", "std_addr_lines", "std_post_code"]
DETAIL_COLUMNS = [
    "customer_id", "orig_title", "orig_lname", "orig_fname", "orig_mnames", "orig_addr_lines",
    "orig_post_code", "orig_email_id", "dl_filename", "dl_line_no", "match_rule_id", "match_rule_desc",
    "data_source",
]


def combine_records(names: DataFrame, emails: DataFrame) -> DataFrame:
    """Full outer join of name-and-address rows with email rows on the record key.

    Each name row pairs with every email row of its record; unpaired rows
    stand alone. Rows with a NULL key part cannot pair; a spreading key keeps
    them from piling into one task (see ``kinlink.operators.joins``). Filename, line number and prefix (``data_source``) come from the name side
    when present; ``std_email_id`` is '' without an email.
    """
    return combine_records_keyed(names, emails).select(*COMBINED_COLUMNS)


RECORD_KEY_COLUMNS = ["rk_prefix", "rk_timestamp", "rk_line_no"]


def _spread_of(df: DataFrame) -> list[str]:
    return [SPREAD_COL] if SPREAD_COL in df.columns else []


def combine_records_keyed(names: DataFrame, emails: DataFrame) -> DataFrame:
    """``combine_records`` plus the record key of each row as ``rk_prefix``,
    ``rk_timestamp`` and ``rk_line_no``, for maintaining records incrementally."""
    n = names.select(*RECORD_KEY, "dl_filename", *_NAME_SIDE, *_spread_of(names))
    m = emails.select(
        *RECORD_KEY,
        F.col("dl_filename").alias("m_dl_filename"),
        "email_id",
        F.concat_ws("@", "std_email_str", "std_email_domain").alias("m_std_email_id"),
        *_spread_of(emails),
    )
    # Inputs already partitioned by record key and spread (see the pipeline)
    # join without another shuffle; others get a spreading column here.
    left = n if SPREAD_COL in n.columns else n.withColumn(SPREAD_COL, spread_key(n, RECORD_KEY))
    right = m if SPREAD_COL in m.columns else m.withColumn(SPREAD_COL, spread_key(m, RECORD_KEY))
    right = right.withColumnsRenamed({c: f"m_{c}" for c in [*RECORD_KEY, SPREAD_COL]})
    # Complete keys carry spread 0 on both sides; a broken key carries its row
    # hash, and its NULL part fails the equality whatever it meets.
    cond = [left[k] == right[f"m_{k}"] for k in [*RECORD_KEY, SPREAD_COL]]
    joined = left.join(right, cond, "full_outer")
    line = F.coalesce(F.col("dl_line_no"), F.col("m_dl_line_no"))
    source = F.coalesce(F.col("dl_file_prefix"), F.col("m_dl_file_prefix"))
    return joined.select(
        source.alias("rk_prefix"),
        F.coalesce(F.col("dl_file_timestamp"), F.col("m_dl_file_timestamp")).alias("rk_timestamp"),
        line.alias("rk_line_no"),
        F.coalesce(F.col("dl_filename"), F.col("m_dl_filename")).alias("dl_filename"),
        line.alias("dl_line_no"),
        *_NAME_SIDE[:4],
        "upr_title", "upr_fname", "upr_lname", "upr_mname",
        "orig_addr_lines", "orig_post_code", "std_addr_lines", "std_post_code",
        "email_id",
        F.coalesce(F.col("m_std_email_id"), F.lit("")).alias("std_email_id"),
        source.alias("data_source"),
    )


def fill_missing_identity(combined: DataFrame) -> DataFrame:
    """Replace NULL identity parts by their sentinels (staging form)."""
    return combined.select("dl_filename", "dl_line_no", "data_source", *IDENTITY_PARTS).fillna(COMBINED_SENTINELS)


def build_identity_key(filled: DataFrame) -> DataFrame:
    """Join the seven filled parts with ';' as ``uniq_string_key``. The key is a
    label only: a ';' inside a value is not escaped, so keys can collide."""
    return filled.select(
        "dl_filename", "dl_line_no", "data_source", F.concat_ws(";", *IDENTITY_PARTS).alias("uniq_string_key")
    )


def distinct_identities(combined: DataFrame) -> DataFrame:
    """One row per distinct seven-part identity (NULL equal to NULL)."""
    return combined.select(
        *[F.col(a).alias(b) for a, b in zip(IDENTITY_PARTS, CUSTOMER_PARTS)]
    ).distinct()


ROW_COUNT = "_kl_rows"


def identity_row_counts(combined: DataFrame) -> DataFrame:
    """Distinct identities with the number of combined rows carrying each
    (``_kl_rows``); the same aggregate as the distinct, at no extra cost."""
    return combined.groupBy(
        *[F.col(a).alias(b) for a, b in zip(IDENTITY_PARTS, CUSTOMER_PARTS)]
    ).agg(F.count(F.lit(1)).alias(ROW_COUNT))


def tag_match_rule(df: DataFrame) -> DataFrame:
    """Add the rule that linked the rows: ID 1, exact match on all seven parts."""
    return df.withColumns(
        {"match_rule_id": F.lit(MATCH_RULE_ID).cast("int"), "match_rule_desc": F.lit(MATCH_RULE_DESC)}
    )


def link_records_to_customers(combined: DataFrame, customers: DataFrame,
                              hot_rows: int | None = None) -> DataFrame:
    """Give every combined row the ID of the customer with its identity.

    The join is null-safe on all seven parts. When ``customers`` carries the
    row count of each identity (``_kl_rows``), identities carried by more than
    ``hot_rows`` rows (a placeholder email on many email-only records) are
    joined by a checked broadcast, the rest by a shuffle join.
    """
    if ROW_COUNT in customers.columns:
        kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
        hot, cold = join_with_hot_split(combined, customers, IDENTITY_PARTS, CUSTOMER_PARTS, ROW_COUNT,
                                        null_safe=True, **kwargs)
        linked = hot.select(*_link_columns()).unionByName(cold.select(*_link_columns()))
    else:
        cond = null_safe_condition(combined, customers, IDENTITY_PARTS, CUSTOMER_PARTS)
        linked = combined.join(customers, cond, "inner").select(*_link_columns())
    return tag_match_rule(linked).select(*DETAIL_COLUMNS)


def _link_columns() -> list:
    """Output of the link, by names that occur on one side only."""
    return [
        F.col("customer_id"),
        F.col("title").alias("orig_title"),
        F.col("last_name").alias("orig_lname"),
        F.col("first_name").alias("orig_fname"),
        F.col("middle_names").alias("orig_mnames"),
        F.col("orig_addr_lines"),
        F.col("orig_post_code"),
        F.col("email_id").alias("orig_email_id"),
        F.col("dl_filename"),
        F.col("dl_line_no"),
        F.col("data_source"),
    ]


def staged_customers(customers: DataFrame) -> DataFrame:
    """Customers in staging form: sentinels for NULL parts plus ``uniq_string_key``."""
    filled = customers.select("customer_id", *CUSTOMER_PARTS).fillna(SENTINELS)
    return filled.withColumn("uniq_string_key", F.concat_ws(";", *CUSTOMER_PARTS))


def restore_missing_values(staged: DataFrame) -> DataFrame:
    """Turn each column's own sentinel back into NULL (exact, case-sensitive)."""
    return staged.select(
        "customer_id", *[F.nullif(F.col(c), F.lit(s)).alias(c) for c, s in SENTINELS.items()]
    )
