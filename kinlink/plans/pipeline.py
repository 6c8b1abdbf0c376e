"""The identity-resolution pipeline, stage by stage.

``prepare_locations``, ``prepare_names`` and ``prepare_emails`` clean and
de-duplicate the three branches; ``resolve`` combines them per source record,
numbers the distinct identities and links every combined row to its customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.dedupe import dedupe_accounts, dedupe_contacts, dedupe_locations
from kinlink.operators.joins import SPREAD_COL, all_present, partition_by_key
from kinlink.operators.numbering import assign_gap_free_ids
from kinlink.operators.resolve import (
    CUSTOMER_PARTS,
    combine_records,
    identity_row_counts,
    link_records_to_customers,
    staged_customers,
)
from kinlink.operators.standardize import (
    is_valid_postcode,
    with_assembled_address,
    with_normalized_email,
    with_split_email,
    with_standard_address,
    with_standard_email,
    with_standard_names,
    with_standard_postcode,
)
from kinlink.session import broadcast_if_small, reliable_checkpoint
from kinlink.sources.tables import RECORD_KEY, SourceTables, scan_accounts, scan_locations

PREPARED_LOCATION_COLUMNS = [
    "dl_file_timestamp", "dl_file_prefix", "dl_filename", "dl_line_no", "user_id",
    "std_addr_lines", "orig_addr_lines", "orig_post_code", "std_post_code",
]
PREPARED_NAME_COLUMNS = [
    "upr_title", "upr_lname", "upr_fname", "upr_mname", "std_addr_lines", "std_post_code", "user_id",
    "title", "last_name", "first_name", "middle_names", "orig_addr_lines", "orig_post_code",
    "dl_filename", "dl_file_timestamp", "dl_file_prefix", "dl_line_no",
]
PREPARED_EMAIL_COLUMNS = [
    "dl_filename", "dl_line_no", "dl_file_prefix", "dl_file_timestamp", "email_id",
    "std_email_str", "std_email_domain",
]


def standardized_locations(locations: DataFrame) -> DataFrame:
    """Scanned locations with assembled address and standard postcode, placeholder
    postcodes removed (the filter is on a de-duplication key, so it runs first)."""
    scanned = scan_locations(locations)
    return with_standard_postcode(with_assembled_address(scanned)).where(is_valid_postcode())


def prepare_locations(locations: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Standardised postal addresses, one row per record key, address and postcode.

    Rows are hash-partitioned once by record key (broken keys spread by their
    address and postcode), and the de-duplication reuses that partitioning.
    With ``keep_partitioning`` the spreading column stays, so a join on the
    record key needs no further shuffle."""
    partitioned = partition_by_key(
        standardized_locations(locations), RECORD_KEY, spread_from=["std_addr_lines16", "std_post_code"]
    )
    prepared = with_standard_address(dedupe_locations(partitioned))
    cols = [*PREPARED_LOCATION_COLUMNS, SPREAD_COL] if keep_partitioning else PREPARED_LOCATION_COLUMNS
    return prepared.select(*cols)


def prepare_names(accounts: DataFrame, prepared_locations: DataFrame, null_middle_name: str = "keep") -> DataFrame:
    """Standardised names, each paired with every prepared address of its own record.

    A NULL middle name is kept apart from ''; ``null_middle_name="drop"``
    removes such rows instead, as an equality join on all four name parts would.

    The inner join drops names without a usable address and addresses without a
    complete name; rows with a NULL key part never pair, so they are dropped
    before the shuffle. Names are partitioned by record key once; when the
    locations carry the same partitioning, de-duplication and join add no
    further shuffle."""
    scanned = scan_accounts(accounts).where(all_present(RECORD_KEY))
    locs = prepared_locations.where(all_present(RECORD_KEY))
    if SPREAD_COL in prepared_locations.columns:
        scanned = partition_by_key(scanned, RECORD_KEY)
        keys = [*RECORD_KEY, SPREAD_COL]
    else:
        keys = list(RECORD_KEY)
    names = with_standard_names(dedupe_accounts(scanned))
    if null_middle_name == "drop":
        names = names.where(F.col("upr_mname").isNotNull())
    elif null_middle_name != "keep":
        raise ValueError("null_middle_name must be 'keep' or 'drop'")
    locs = locs.select(*keys, "std_addr_lines", "std_post_code", "orig_addr_lines", "orig_post_code")
    return names.join(locs, keys, "inner").select(*PREPARED_NAME_COLUMNS, *keys[len(RECORD_KEY):])


def usable_exclusions(email_exclusions: DataFrame) -> DataFrame:
    """Distinct, non-NULL suppression addresses, trimmed and lower-cased."""
    return (
        email_exclusions.select(F.lower(F.trim("email_address")).alias("email_address"))
        .where(F.col("email_address").isNotNull())
        .distinct()
    )


def prepare_emails(contacts: DataFrame, email_exclusions: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Normalised emails per record, suppressed addresses and text without '@'
    removed, both halves cleaned.

    The '@' test and the suppression test depend only on the normalised email,
    which is part of the de-duplication key, so both run before the shuffle.
    The suppression list is broadcast only when its size is proven small.
    Rows are then partitioned once by record key (broken keys spread by their
    email), which the de-duplication and the later record join reuse.
    """
    normalized = with_normalized_email(
        contacts.where(F.col("email_id").isNotNull() & F.col("email_id").contains("@")).select(
            *RECORD_KEY, "dl_filename", "email_id"
        )
    )
    exclusions = broadcast_if_small(usable_exclusions(email_exclusions))
    kept = normalized.join(exclusions, normalized["email_id"] == exclusions["email_address"], "left_anti")
    partitioned = partition_by_key(kept, RECORD_KEY, spread_from=["email_id"])
    prepared = with_standard_email(with_split_email(dedupe_contacts(partitioned)))
    cols = [*PREPARED_EMAIL_COLUMNS, SPREAD_COL] if keep_partitioning else PREPARED_EMAIL_COLUMNS
    return prepared.select(*cols)


@dataclass(frozen=True)
class Resolution:
    """Result of one resolution run.

    ``combined``: every reassembled record row (checkpointed).
    ``customers``: ``customer_id`` plus the seven unfilled identity parts.
    ``details``: the 13-column link from each combined row to its customer.
    """

    combined: DataFrame
    customers: DataFrame
    details: DataFrame

    @property
    def staged_customers(self) -> DataFrame:
        return staged_customers(self.customers)


def combined_records(tables: SourceTables) -> DataFrame:
    """Every reassembled record row. Each source table is shuffled once, by
    record key; de-duplication and both record joins reuse that partitioning."""
    locations = prepare_locations(tables.locations.where(all_present(RECORD_KEY)), keep_partitioning=True)
    names = prepare_names(tables.accounts, locations)
    emails = prepare_emails(tables.contacts, tables.email_exclusions, keep_partitioning=True)
    return combine_records(names, emails)


def number_identities(identities: DataFrame, start: int = 1) -> DataFrame:
    """Gap-free IDs from ``start``, ascending by the seven parts, NULLs first."""
    return assign_gap_free_ids(identities, CUSTOMER_PARTS, "customer_id", start=start)


def resolve(tables: SourceTables, start_id: int = 1, hot_rows: int | None = None) -> Resolution:
    """Combine, number and link. Combined rows feed both the distinct identities
    and the link join, so they are checkpointed once rather than recomputed.
    The distinct identities carry their row counts, so identities held by more
    than ``hot_rows`` rows are linked by a checked broadcast (see
    ``kinlink.operators.skew``)."""
    combined = reliable_checkpoint(combined_records(tables))
    counted = assign_gap_free_ids(identity_row_counts(combined), CUSTOMER_PARTS, "customer_id", start=start_id)
    details = link_records_to_customers(combined, counted, hot_rows=hot_rows)
    customers = counted.select("customer_id", *CUSTOMER_PARTS)
    return Resolution(combined=combined, customers=customers, details=details)
