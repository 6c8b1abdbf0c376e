"""Source tables of the identity job and the scans that start each branch.

A *source record* is one line of a delivered file, spread over ``accounts``
(names), ``locations`` (postal addresses) and ``contacts`` (emails). Its
record key is (``dl_file_prefix``, ``dl_file_timestamp``, ``dl_line_no``).
``email_exclusions`` is the suppression list and ``customer_history`` holds
earlier published customer snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.functions.text import normalize_email, trim_spaces

RECORD_KEY = ["dl_file_prefix", "dl_file_timestamp", "dl_line_no"]
LINEAGE = RECORD_KEY + ["dl_filename"]
NAME_FIELDS = ["title", "first_name", "last_name", "middle_names"]
ADDRESS_LINES = [f"addr_line{i}" for i in range(1, 7)]

SOURCE_TABLES = ("accounts", "locations", "contacts")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourceTables:
    """The four inputs of one identity-resolution run."""

    accounts: DataFrame
    locations: DataFrame
    contacts: DataFrame
    email_exclusions: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "SourceTables":
        return cls(
            accounts=read_table(spark, source_dir, "accounts"),
            locations=read_table(spark, source_dir, "locations"),
            contacts=read_table(spark, source_dir, "contacts"),
            email_exclusions=read_table(spark, source_dir, "email_exclusions"),
        )


def _present(c: str):
    return F.col(c).isNotNull() & (trim_spaces(c) != "")


def scan_locations(locations: DataFrame) -> DataFrame:
    """Address rows whose postcode, trimmed of spaces, is non-NULL and non-empty."""
    return locations.where(_present("addr_locality_code")).select(
        *LINEAGE, "user_id", *ADDRESS_LINES, "addr_locality_code"
    )


def has_full_name():
    return _present("title") & _present("first_name") & _present("last_name")


def scan_accounts(accounts: DataFrame) -> DataFrame:
    """Name rows with a title, first and last name that are non-blank once trimmed."""
    return accounts.where(has_full_name()).select(
        *LINEAGE, "user_id", *NAME_FIELDS
    )


def scan_contacts(contacts: DataFrame) -> DataFrame:
    """Contact rows with an email, once per distinct raw row, email trimmed and lower-cased."""
    cols = ["dl_filename", "dl_line_no", "dl_file_prefix", "dl_file_timestamp"]
    return (
        contacts.where(F.col("email_id").isNotNull())
        .select(*cols, "email_id")
        .distinct()
        .select(*cols, normalize_email("email_id").alias("email_id"))
    )


def scan_email_exclusions(email_exclusions: DataFrame) -> DataFrame:
    """The suppression list, trimmed and lower-cased; repeats and NULLs kept."""
    return email_exclusions.select(normalize_email("email_address").alias("email_address"))
