"""Publication: staging tables, the customer master and the match details.

A run writes, in order, the staged customers, the staged match details, the
run date's partition of the customer master and that of the match details.
The published tables are derived from the staged tables as read back, so all
four agree on every ID without recomputing the resolution. IDs depend only on
the input, so rerunning with the same inputs rewrites identical tables and
repairs a run that stopped part-way.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.operators.resolve import restore_missing_values
from kinlink.plans.pipeline import Resolution, resolve
from kinlink.sources import sinks
from kinlink.sources.tables import SourceTables

CUSTOMER_MASTER_COLUMNS = [f.name for f in sinks.CUSTOMER_MASTER_SCHEMA.fields]
MATCH_DETAILS_COLUMNS = [f.name for f in sinks.MATCH_DETAILS_SCHEMA.fields]


@dataclass(frozen=True)
class RunParameters:
    """Job and run IDs and the run time (UTC); the run date is its UTC date."""

    job_id: int
    job_run_id: int
    run_ts: datetime

    @property
    def run_time(self) -> datetime:
        ts = self.run_ts if self.run_ts.tzinfo else self.run_ts.replace(tzinfo=timezone.utc)
        return ts.astimezone(timezone.utc)

    @property
    def record_date(self) -> str:
        return self.run_time.strftime("%Y-%m-%d")

    def audit_columns(self) -> dict:
        ts = F.lit(self.run_time).cast("timestamp")
        return {
            "insert_dttm": ts,
            "modified_dttm": ts,
            "job_id": F.lit(int(self.job_id)).cast("bigint"),
            "job_run_id": F.lit(int(self.job_run_id)).cast("bigint"),
            "record_date": F.lit(self.record_date),
        }


@dataclass(frozen=True)
class PublishTargets:
    """Folders of the four tables a run writes."""

    staged_customers: str
    staged_details: str
    customer_master: str
    match_details: str

    @classmethod
    def under(cls, base: str) -> "PublishTargets":
        base = base.rstrip("/")
        return cls(f"{base}/customer_tmp", f"{base}/customer_match_details_tmp",
                   f"{base}/customer", f"{base}/customer_match_details")


def add_audit_columns(df: DataFrame, params: RunParameters, **constants: str) -> DataFrame:
    """Add run time, job and run IDs and the run date, plus constant text columns."""
    return df.withColumns({**{k: F.lit(v) for k, v in constants.items()}, **params.audit_columns()})


def publish_customers_frame(staged_customers: DataFrame, params: RunParameters) -> DataFrame:
    """Customer master rows: sentinels back to NULL, phones '', active 'Y', audit columns."""
    restored = restore_missing_values(staged_customers)
    return add_audit_columns(
        restored, params, mobile_no="", daytime_phone="", evening_phone="", active_ind="Y"
    ).select(*CUSTOMER_MASTER_COLUMNS)


def publish_details_frame(staged_details: DataFrame, params: RunParameters) -> DataFrame:
    """Match-detail rows: originals copied unchanged, phones and codex '', audit columns."""
    return add_audit_columns(
        staged_details, params, mobile_no="", daytime_phone="", evening_phone="", name_str_mri=""
    ).select(*MATCH_DETAILS_COLUMNS)


def write_stage_tables(resolution: Resolution, targets: PublishTargets) -> None:
    # Every combined row has one detail row; the combined rows are materialised, so counting them is cheap.
    files = sinks.file_limit(resolution.combined.count())
    # Numbered customers lie evenly and in order, so they are written where they are.
    sinks.replace_table(resolution.staged_customers.coalesce(files), targets.staged_customers, as_is=True)
    sinks.replace_table(sinks.spread_over(resolution.details, files), targets.staged_details, as_is=True)


def publish(spark: SparkSession, targets: PublishTargets, params: RunParameters) -> None:
    """Write the run date's partitions from the staged tables, file by file: customers first."""
    staged_customers = sinks.read_table(spark, targets.staged_customers, sinks.STAGED_CUSTOMERS_SCHEMA)
    staged_details = sinks.read_table(spark, targets.staged_details, sinks.STAGED_DETAILS_SCHEMA)
    with sinks.whole_files(spark):
        sinks.replace_partitions(publish_customers_frame(staged_customers, params), targets.customer_master,
                                 ["record_date"], as_is=True)
        sinks.replace_partitions(publish_details_frame(staged_details, params), targets.match_details,
                                 ["record_date"], as_is=True)


def run_identity_job(tables: SourceTables, targets: PublishTargets, params: RunParameters) -> DataFrame:
    """The whole job as a full refresh; returns the run date's customer master
    partition as read back."""
    spark = tables.accounts.sparkSession
    write_stage_tables(resolve(tables), targets)
    publish(spark, targets, params)
    return read_customer_master(spark, targets.customer_master).where(F.col("record_date") == params.record_date)


def read_customer_master(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, sinks.CUSTOMER_MASTER_SCHEMA)


def read_match_details(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, sinks.MATCH_DETAILS_SCHEMA)


def write_stage_by_day(staged_details: DataFrame, folder: str, params: RunParameters) -> DataFrame:
    """Write staged details under ``folder`` partitioned by the run's year, month
    and day, replacing only that day; return what reading the folder gives."""
    t = params.run_time
    dated = staged_details.withColumns(
        {"dl_year": F.lit(t.year).cast("int"), "dl_month": F.lit(t.month).cast("int"),
         "dl_day": F.lit(t.day).cast("int")}
    )
    sinks.replace_partitions(dated, folder, ["dl_year", "dl_month", "dl_day"])
    return sinks.read_table(staged_details.sparkSession, folder, sinks.STAGE_BY_DAY_SCHEMA)
