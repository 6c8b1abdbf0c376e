"""Past customer masters, rebuilt from the source tables in one pass.

A run at the end of a quarter would have seen the rows landed by then. Instead of one run per quarter, every
part of a record keeps the quarter in which it first landed. From these follows in which quarters each
combined row would have existed: a row with an email since its latest part landed, a row without
one until the record's first email, and an email alone until the record has a name and an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.operators import standardize as st
from kinlink.operators.joins import all_present
from kinlink.operators.numbering import assign_gap_free_ids
from kinlink.operators.resolve import CUSTOMER_PARTS, IDENTITY_PARTS
from kinlink.plans.pipeline import usable_exclusions
from kinlink.plans.publish import CUSTOMER_MASTER_COLUMNS, RunParameters, add_audit_columns
from kinlink.session import broadcast_if_small, reliable_checkpoint
from kinlink.sources.sinks import file_limit, replace_partitions
from kinlink.sources.tables import RECORD_KEY, SourceTables, has_full_name

NAMES = IDENTITY_PARTS[:4]
PLACE = ["std_addr_lines", "std_post_code"]


def landing_quarter(landed_at: str = "dl_loaded_at") -> Column:
    """The first day of the quarter (UTC) in which a row landed, whatever the session's time zone."""
    days = F.floor(F.unix_micros(landed_at) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "quarter")


def _first(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("since").alias("since"))


def held_identities(tables: SourceTables) -> DataFrame:
    """The seven values of every combined row that ever was, with the quarter ``since`` which it existed and
    the first quarter (``until``) in which it no longer did; NULL if it still exists."""
    landed = lambda df: df.withColumn("since", landing_quarter())
    places = st.with_standard_address(st.with_standard_postcode(st.with_assembled_address(landed(tables.locations))))
    places = _first(places.where(st.is_valid_postcode() & all_present(RECORD_KEY)), [*RECORD_KEY, *PLACE])
    names = st.with_standard_names(landed(tables.accounts).where(has_full_name() & all_present(RECORD_KEY)))
    names = _first(names, [*RECORD_KEY, *NAMES]).withColumnRenamed("since", "name_since")
    named = reliable_checkpoint(names.join(places, RECORD_KEY).withColumn("since", F.greatest("since", "name_since")).drop("name_since"))

    emails = st.with_normalized_email(landed(tables.contacts).where(F.col("email_id").contains("@")))
    exclusions = broadcast_if_small(usable_exclusions(tables.email_exclusions))
    emails = emails.join(exclusions, emails["email_id"] == exclusions["email_address"], "left_anti")
    emails = reliable_checkpoint(_first(st.with_standard_email(st.with_split_email(emails)), [*RECORD_KEY, "std_email_id"]))

    first_email = _first(emails.where(all_present(RECORD_KEY)), RECORD_KEY).withColumnRenamed("since", "until")
    first_name = _first(named, RECORD_KEY).withColumnRenamed("since", "until")
    email_since = emails.withColumnRenamed("since", "email_since")
    never = F.lit(None).cast("date")
    nobody = {c: F.lit(None).cast("string") for c in [*NAMES, *PLACE]}
    keyed = emails.where(all_present(RECORD_KEY)).join(first_name, RECORD_KEY, "left")
    unkeyed = emails.where(~all_present(RECORD_KEY)).withColumn("until", never)
    rows = [
        named.join(email_since, RECORD_KEY).withColumns({"since": F.greatest("since", "email_since"), "until": never}),
        named.join(first_email, RECORD_KEY, "left").withColumn("std_email_id", F.lit("")),
        keyed.withColumns(nobody),
        unkeyed.withColumns(nobody),
    ]
    columns = [F.col(a).alias(b) for a, b in zip(IDENTITY_PARTS, CUSTOMER_PARTS)]
    rows = [df.select(*columns, "since", "until") for df in rows]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3]).where("until is null or since < until")


def quarterly_customers(tables: SourceTables) -> DataFrame:
    """The customers of a run at the end of each quarter in which any row landed: ``record_date`` (the quarter's
    last day), ``customer_id`` (from 1 on each date, in the order of a normal run) and the seven values."""
    landed = [df.select(landing_quarter().alias("quarter")).distinct() for df in (tables.accounts, tables.locations, tables.contacts)]
    quarters = sorted(row.quarter for row in landed[0].union(landed[1]).union(landed[2]).distinct().collect() if row.quarter)
    if not quarters:
        return tables.accounts.sparkSession.createDataFrame([], "record_date string, customer_id long, " + ", ".join(f"{c} string" for c in CUSTOMER_PARTS))
    # An identity can be held by many rows, but only over a few different spans of quarters.
    held = held_identities(tables).groupBy(*CUSTOMER_PARTS).agg(F.collect_set(F.struct("since", "until")).alias("spans"))
    in_span = lambda q: lambda s: (q >= s["since"]) & (s["until"].isNull() | (q < s["until"]))
    runs = F.filter(F.array(*map(F.lit, quarters)), lambda q: F.exists("spans", in_span(q)))
    dates = F.transform(runs, lambda q: F.date_format(F.last_day(F.add_months(q, 2)), "yyyy-MM-dd"))
    return assign_gap_free_ids(held.select(dates.alias("record_date"), *CUSTOMER_PARTS), CUSTOMER_PARTS, each="record_date").select(
        "record_date", "customer_id", *CUSTOMER_PARTS)


def write_snapshots(snapshots: DataFrame, master: str, params: RunParameters) -> None:
    """Write snapshots as partitions of the customer master in folder ``master``; other dates stay."""
    dated = snapshots.withColumnRenamed("record_date", "snapshot_date")
    rows = add_audit_columns(dated, params, mobile_no="", daytime_phone="", evening_phone="", active_ind="Y")
    rows = rows.withColumn("record_date", F.col("snapshot_date"))
    # Numbered customers lie evenly and in order, so they are written where they are.
    files = file_limit(snapshots.count())
    replace_partitions(rows.select(*CUSTOMER_MASTER_COLUMNS).coalesce(files), master, ["record_date"], as_is=True)
