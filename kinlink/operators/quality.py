"""Source-data quality: quarantines of rejected rows, broken keys, redeliveries.

Rejected rows are kept with the first reason they failed, apart from the
matched data, so a data team can fix the source rather than lose the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.functions.text import normalize_email, trim_spaces
from kinlink.operators.joins import all_present, any_null, spread_key
from kinlink.operators.standardize import with_standard_postcode
from kinlink.session import broadcast_if_small
from kinlink.sources.tables import LINEAGE, RECORD_KEY


def _missing(c: str):
    return F.col(c).isNull() | (trim_spaces(c) == "")


def rejected_accounts(accounts: DataFrame) -> DataFrame:
    reason = (
        F.when(_missing("title"), "missing_title")
        .when(_missing("first_name"), "missing_first_name")
        .when(_missing("last_name"), "missing_last_name")
    )
    return (
        accounts.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*LINEAGE, "user_id", "title", "first_name", "last_name", "reason")
    )


def rejected_locations(locations: DataFrame) -> DataFrame:
    std = with_standard_postcode(locations)
    reason = F.when(_missing("addr_locality_code"), "blank_postcode").when(
        F.col("std_post_code").isin("-", ".", "NULL"), "placeholder_postcode"
    )
    return (
        std.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*LINEAGE, "user_id", "addr_locality_code", "reason")
    )


def rejected_contacts(contacts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Contact rows that never reach matching: NULL email, suppressed, or no '@'.

    The suppression test is a left join to the distinct list with a marker column. The
    list is broadcast once it is proven small; otherwise a frequent email's rows can
    be split over tasks, and rows without an email are spread by their record."""
    entries = broadcast_if_small(
        exclusions.select(normalize_email("email_address").alias("_x_email"))
        .where(F.col("_x_email").isNotNull())
        .distinct()
        # Always 0, but not a literal, which the planner would take out of the join keys.
        .withColumns({"_x_hit": F.lit(True), "_x_spread": F.least(F.length("_x_email"), F.lit(0))})
    )
    tagged = contacts.withColumn("_e", normalize_email("email_id"))
    tagged = tagged.withColumn("_spread", spread_key(tagged, ["_e"], LINEAGE))
    same = (tagged["_e"] == entries["_x_email"]) & (tagged["_spread"] == entries["_x_spread"])
    joined = tagged.join(entries, same, "left")
    reason = (
        F.when(F.col("_e").isNull(), "null_email")
        .when(F.col("_x_hit"), "excluded")
        .when(~F.col("_e").contains("@"), "no_at_sign")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*LINEAGE, "email_id", "reason")
    )


def invalid_record_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each source table with a NULL record-key part."""
    parts = [
        df.where(any_null(RECORD_KEY)).select(F.lit(name).alias("source_table"), *LINEAGE, "dl_loaded_at")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def source_quality_by_file(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table and delivered file: rows, repeated rows, rows with a
    broken key and distinct line numbers.

    Two aggregation levels: first per distinct row (all columns), which gives
    repeats as counts, then per file."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = per_row.groupBy("dl_filename").agg(
            F.sum("_n").alias("rows"),
            (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
            F.sum(F.when(any_null(RECORD_KEY), F.col("_n")).otherwise(0)).alias("null_key_rows"),
            F.count_distinct("dl_line_no").alias("distinct_lines"),
        )
        parts.append(per_file.select(F.lit(name).alias("source_table"), "dl_filename",
                                     *[F.col(c).cast("bigint").alias(c) for c in
                                       ["rows", "repeated_rows", "null_key_rows", "distinct_lines"]]))
    return reduce(DataFrame.unionByName, parts)


def duplicate_deliveries(tables: dict[str, DataFrame]) -> DataFrame:
    """Record keys delivered under two or more file names, per source table."""
    parts = []
    for name, df in tables.items():
        grouped = (
            df.where(all_present(RECORD_KEY))
            .groupBy(*RECORD_KEY)
            .agg(F.count_distinct("dl_filename").alias("file_count"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("file_count") >= 2)
        )
        parts.append(grouped.select(F.lit(name).alias("source_table"), *RECORD_KEY, "file_count", "rows"))
    return reduce(DataFrame.unionByName, parts)
