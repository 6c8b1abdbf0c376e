"""Jobs over a folder of source tables: each takes ``(spark, source_dir)``.

``source_dir`` holds ``accounts``, ``locations``, ``contacts``,
``email_exclusions`` and ``customer_history`` as ``<name>.parquet``. Every job
reads the whole tables and returns a lazy DataFrame; jobs that publish tables
write them below a fresh folder inside the session's checkpoint folder and
return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.operators import address_variants as av
from kinlink.operators import approx as ap
from kinlink.operators import components as cc
from kinlink.operators import dedupe as dd
from kinlink.operators import duplicates as du
from kinlink.operators import groups as gr
from kinlink.operators import history as hs
from kinlink.operators import persons as ps
from kinlink.operators import phonetic as ph
from kinlink.operators import quality as qa
from kinlink.operators import reconciliation as rc
from kinlink.operators import reports as rp
from kinlink.operators import resolve as rs
from kinlink.operators import rule_quality as rq
from kinlink.operators import standardize as st
from kinlink.operators import survivorship as sv
from kinlink.operators import timeline as tl
from kinlink.operators import user_history as uh
from kinlink.plans import backfill as bf
from kinlink.plans import catalog as ct
from kinlink.plans import link_changes as lc
from kinlink.plans import pipeline as pl
from kinlink.plans import publish as pb
from kinlink.plans import suppression as sp
from kinlink.session import broadcast_if_small, reliable_checkpoint, work_dir
from kinlink.sources import sinks as sk
from kinlink.sources import tables as tb


def _tables(spark: SparkSession, source_dir: str) -> tb.SourceTables:
    return tb.SourceTables.from_dir(spark, source_dir)


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tb.read_table(spark, source_dir, name)


# --- scans --------------------------------------------------------------------

def scan_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.scan_locations(_read(spark, source_dir, "locations"))


def scan_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.scan_accounts(_read(spark, source_dir, "accounts"))


def scan_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.scan_contacts(_read(spark, source_dir, "contacts"))


def scan_email_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tb.scan_email_exclusions(_read(spark, source_dir, "email_exclusions"))


# --- single standardisation steps over whole tables ---------------------------

def assemble_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.assemble_address(_read(spark, source_dir, "locations"))


def standardize_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.standardize_postcode(_read(spark, source_dir, "locations"))


def filter_valid_postcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.filter_valid_postcodes(_read(spark, source_dir, "locations"))


def standardize_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.standardize_address(_read(spark, source_dir, "locations"))


def standardize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.standardize_names(_read(spark, source_dir, "accounts"))


def normalize_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.normalize_emails(_read(spark, source_dir, "contacts"))


def split_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.split_emails(_read(spark, source_dir, "contacts"))


def flag_numeric_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.flag_numeric_emails(_read(spark, source_dir, "contacts"))


def filter_valid_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.filter_valid_emails(_read(spark, source_dir, "contacts"))


def standardize_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.standardize_emails(_read(spark, source_dir, "contacts"))


def filter_complete_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name rows with a non-blank title, first and last name, plus their
    standard forms; cleaning keeps every such name non-NULL, so none is lost."""
    return st.with_standard_names(tb.scan_accounts(_read(spark, source_dir, "accounts")))


# --- de-duplication and suppression --------------------------------------------

def dedupe_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    scanned = tb.scan_locations(_read(spark, source_dir, "locations"))
    return dd.dedupe_locations(st.with_standard_postcode(st.with_assembled_address(scanned)))


def dedupe_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dd.dedupe_accounts(tb.scan_accounts(_read(spark, source_dir, "accounts")))


def dedupe_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dd.dedupe_contacts(scan_contacts(spark, source_dir))


def exclude_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    contacts = dedupe_contacts(spark, source_dir)
    exclusions = pl.usable_exclusions(_read(spark, source_dir, "email_exclusions"))
    return contacts.join(
        broadcast_if_small(exclusions), contacts["email_id"] == exclusions["email_address"], "left_anti"
    )


# --- pipeline stages -------------------------------------------------------------

def prepare_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.prepare_locations(_read(spark, source_dir, "locations"))


def prepare_names(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return pl.prepare_names(t.accounts, pl.prepare_locations(t.locations))


def prepare_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return pl.prepare_emails(t.contacts, t.email_exclusions)


def link_accounts_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every standardised name paired with every prepared address of its own
    record: the name stage, which drops names without a usable address."""
    return prepare_names(spark, source_dir)


def combine_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.combined_records(_tables(spark, source_dir))


def fill_missing_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.fill_missing_identity(combine_records(spark, source_dir))


def build_identity_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.build_identity_key(fill_missing_identity(spark, source_dir))


def distinct_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.distinct_identities(combine_records(spark, source_dir))


def assign_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.number_identities(distinct_identities(spark, source_dir))


def resolve_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.resolve(_tables(spark, source_dir)).details


def tag_match_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every combined row with the rule that links it to its customer."""
    return rs.tag_match_rule(combine_records(spark, source_dir))


def link_records_to_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every combined row with its customer's ID and its original values."""
    return resolve_identities(spark, source_dir)


def resolve_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.resolve(_tables(spark, source_dir)).staged_customers


def restore_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return rs.restore_missing_values(resolve_customers(spark, source_dir))


# --- group counts ------------------------------------------------------------------

def address_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return gr.address_groups(prepare_locations(spark, source_dir))


def name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return gr.name_groups(prepare_names(spark, source_dir))


def email_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return gr.email_groups(prepare_emails(spark, source_dir))


def match_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return gr.match_locations(prepare_locations(spark, source_dir))


def match_names_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return gr.match_names_exact(prepare_names(spark, source_dir))


def match_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return gr.match_emails(prepare_emails(spark, source_dir))


# --- phonetic name keys ---------------------------------------------------------------

def phonetic_name_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return ph.phonetic_name_keys(prepare_names(spark, source_dir))


def phonetic_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return ph.phonetic_name_groups(phonetic_name_keys(spark, source_dir))


def match_names_phonetic(spark: SparkSession, source_dir: str) -> DataFrame:
    return ph.match_names_phonetic(phonetic_name_keys(spark, source_dir))


def phonetic_collision_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ph.phonetic_collision_report(phonetic_name_keys(spark, source_dir))


# --- reports over a resolution -------------------------------------------------------

def _published_customers(resolution: pl.Resolution) -> DataFrame:
    return rs.restore_missing_values(resolution.staged_customers)


def records_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.records_per_customer(resolve_identities(spark, source_dir))


def multi_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.multi_customer_records(resolve_identities(spark, source_dir))


def customer_original_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.customer_original_variants(resolve_identities(spark, source_dir))


def shared_email_report(spark: SparkSession, source_dir: str) -> DataFrame:
    r = pl.resolve(_tables(spark, source_dir))
    return rp.shared_email_report(_published_customers(r), r.details)


def email_only_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    r = pl.resolve(_tables(spark, source_dir))
    return rp.email_only_customers(_published_customers(r), r.details)


def identity_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.identity_key_collisions(resolve_customers(spark, source_dir))


def linked_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    r = pl.resolve(_tables(spark, source_dir))
    return cc.linked_identity_components(_published_customers(r))


def component_customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    r = pl.resolve(_tables(spark, source_dir))
    customers = _published_customers(r)
    components = cc.linked_identity_components(customers)
    return cc.component_customer_report(components, customers, rp.detail_counts(r.details))


def customer_survivorship(spark: SparkSession, source_dir: str) -> DataFrame:
    return sv.customer_survivorship(resolve_identities(spark, source_dir))


def find_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customers that are probably one person under different spellings."""
    customers = _published_customers(pl.resolve(_tables(spark, source_dir)))
    return du.find_duplicate_customers(reliable_checkpoint(customers))


def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one master row per person and the crosswalk from customers to persons; return the master."""
    r = pl.resolve(_tables(spark, source_dir))
    customers = reliable_checkpoint(_published_customers(r))
    folder = work_dir(spark, "persons")
    sk.replace_table(ps.person_crosswalk(customers, du.find_duplicate_customers(customers)), f"{folder}/crosswalk")
    crosswalk = spark.read.parquet(f"{folder}/crosswalk")
    sk.replace_table(ps.merge_persons(customers, crosswalk, rp.detail_counts(r.details)), f"{folder}/person")
    return spark.read.parquet(f"{folder}/person").select("person_id", "member_count", "detail_rows", *MASTER_VALUES)


def canonicalize_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of an address with the one that stands for its group."""
    return av.canonicalize_addresses(prepare_locations(spark, source_dir))


def source_user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which name and address each source system's users had on file from when until when."""
    return uh.source_user_history(prepare_names(spark, source_dir))


def reconcile_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file, how many rows reached a customer, and how many were rejected, repeated or unmatched."""
    t = _tables(spark, source_dir)
    locations = reliable_checkpoint(pl.prepare_locations(t.locations))
    names = dedupe_accounts(spark, source_dir)
    return rc.reconcile_files({
        "accounts": {"total_rows": t.accounts, "rejected_rows": qa.rejected_accounts(t.accounts), "surviving_rows": names,
                     "unmatched_rows": rp.unmatched_names(names, locations)},
        "locations": {"total_rows": t.locations, "rejected_rows": qa.rejected_locations(t.locations), "surviving_rows": locations,
                      "unmatched_rows": rp.unmatched_locations(locations, tb.scan_accounts(t.accounts))},
        "contacts": {"total_rows": t.contacts, "rejected_rows": qa.rejected_contacts(t.contacts, t.email_exclusions),
                     "surviving_rows": pl.prepare_emails(t.contacts, t.email_exclusions)},
    })


def compare_match_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision and recall of the exact rule and three looser ones, judged by the sources' user IDs."""
    return rq.compare_match_rules(rq.labelled_rows(prepare_names(spark, source_dir), prepare_emails(spark, source_dir)))


def excluded_email_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.excluded_email_report(dedupe_contacts(spark, source_dir), scan_email_exclusions(spark, source_dir))


def exclusion_evasions(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.exclusion_evasions(prepare_emails(spark, source_dir), scan_email_exclusions(spark, source_dir))


def unmatched_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.unmatched_names(dedupe_accounts(spark, source_dir), prepare_locations(spark, source_dir))


def unmatched_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.unmatched_locations(prepare_locations(spark, source_dir), scan_accounts(spark, source_dir))


# --- estimates ---------------------------------------------------------------------------

def approx_distinct_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.approx_distinct_identities(combine_records(spark, source_dir))


def approx_records_per_customer_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.approx_records_per_customer_quantiles(rp.detail_counts(resolve_identities(spark, source_dir)))


def approx_distinct_emails_per_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    return ap.approx_distinct_emails_per_domain(prepare_emails(spark, source_dir))


# --- source quality ----------------------------------------------------------------------

def _source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: _read(spark, source_dir, name) for name in tb.SOURCE_TABLES}


def rejected_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.rejected_accounts(_read(spark, source_dir, "accounts"))


def rejected_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.rejected_locations(_read(spark, source_dir, "locations"))


def rejected_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.rejected_contacts(_read(spark, source_dir, "contacts"), _read(spark, source_dir, "email_exclusions"))


def invalid_record_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.invalid_record_keys(_source_tables(spark, source_dir))


def source_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.source_quality_by_file(_source_tables(spark, source_dir))


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.duplicate_deliveries(_source_tables(spark, source_dir))


# --- snapshots ---------------------------------------------------------------------------

# Snapshot dates compared by default: the two quarterly runs before a new one.
SNAPSHOT_A = "2025-06-30"
SNAPSHOT_B = "2025-09-30"


def latest_customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return hs.latest_customer_snapshot(_read(spark, source_dir, "customer_history"))


def customer_changes_between_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return hs.customer_changes_between_runs(_read(spark, source_dir, "customer_history"), SNAPSHOT_A, SNAPSHOT_B)


def continue_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return hs.continue_customer_ids(distinct_identities(spark, source_dir),
                                    _read(spark, source_dir, "customer_history"))


# The seven values of a customer in published order.
MASTER_VALUES = [c for c in pb.CUSTOMER_MASTER_COLUMNS if c.startswith("std_")]

# --- publication ----------------------------------------------------------------------------

# Parameters of a standard run: job 1, run 1, at midnight UTC on 2024-01-03.
DEFAULT_RUN = pb.RunParameters(job_id=1, job_run_id=1, run_ts=datetime(2024, 1, 3, tzinfo=timezone.utc))
# A restart on a date the published master already holds.
RERUN = pb.RunParameters(job_id=1, job_run_id=2, run_ts=datetime(2025, 9, 30, 3, tzinfo=timezone.utc))


def add_audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer master rows of a standard run as they would be written:
    NULLs restored, empty phones, active flag and the run's audit columns."""
    return pb.publish_customers_frame(resolve_customers(spark, source_dir), DEFAULT_RUN)


def run_identity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    targets = pb.PublishTargets.under(work_dir(spark, "identity-job"))
    return pb.run_identity_job(_tables(spark, source_dir), targets, DEFAULT_RUN)


def publish_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_identity_job(spark, source_dir)


def publish_match_details(spark: SparkSession, source_dir: str) -> DataFrame:
    targets = pb.PublishTargets.under(work_dir(spark, "identity-job"))
    pb.run_identity_job(_tables(spark, source_dir), targets, DEFAULT_RUN)
    return pb.read_match_details(spark, targets.match_details).where(
        F.col("record_date") == DEFAULT_RUN.record_date
    )


def write_stage_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    targets = pb.PublishTargets.under(work_dir(spark, "stage"))
    pb.write_stage_tables(pl.resolve(_tables(spark, source_dir)), targets)
    return sk.read_table(spark, targets.staged_details, sk.STAGED_DETAILS_SCHEMA)


def write_stage_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = f"{work_dir(spark, 'stage-by-day')}/customer_full"
    return pb.write_stage_by_day(resolve_identities(spark, source_dir), folder, DEFAULT_RUN)


def rerun_identity_job_same_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the job for a date the master already holds and return the whole
    master after the run. The published history is first copied into a new
    master folder, since the given tables are never written to."""
    targets = pb.PublishTargets.under(work_dir(spark, "rerun"))
    history = _read(spark, source_dir, "customer_history").select(*pb.CUSTOMER_MASTER_COLUMNS)
    sk.replace_partitions(history, targets.customer_master, ["record_date"], as_is=True)
    pb.run_identity_job(_tables(spark, source_dir), targets, RERUN)
    return pb.read_customer_master(spark, targets.customer_master)


def upsert_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    r = pl.resolve(_tables(spark, source_dir))
    return hs.upsert_customer_master(_published_customers(r), _read(spark, source_dir, "customer_history"))


# The run that ends the year, beside the snapshots published before it.
YEAR_END = datetime(2026, 12, 31, tzinfo=timezone.utc)
YEAR_END_RUN = pb.RunParameters(job_id=1, job_run_id=3, run_ts=YEAR_END)


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when until when each identity was in the master, over all published snapshots and the current run."""
    current = _published_customers(pl.resolve(_tables(spark, source_dir)))
    return tl.customer_timeline(_read(spark, source_dir, "customer_history"), current, YEAR_END_RUN.record_date)


def backfill_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer master as it would have stood at the end of each quarter, and return it."""
    master = f"{work_dir(spark, 'backfill')}/customer"
    bf.write_snapshots(bf.quarterly_customers(_tables(spark, source_dir)), master, YEAR_END_RUN)
    return pb.read_customer_master(spark, master).select("record_date", "customer_id", *MASTER_VALUES)


def apply_exclusions_to_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove emails suppressed since from every published snapshot, and return the master. The history is first
    copied into a new master folder, since the given tables are never written to."""
    master = f"{work_dir(spark, 'suppressed')}/customer"
    history = _read(spark, source_dir, "customer_history").select(*pb.CUSTOMER_MASTER_COLUMNS)
    sk.replace_partitions(history, master, ["record_date"], as_is=True)
    sp.suppress_in_master(spark, master, _read(spark, source_dir, "email_exclusions"), YEAR_END)
    return pb.read_customer_master(spark, master)


def publish_to_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the job between the catalog tables of a new schema and report what its outputs hold. The source tables are
    registered where they lie, and the published history becomes the first content of the master."""
    folder = work_dir(spark, "catalog")
    schema = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{folder}'")
    for name in (*tb.SOURCE_TABLES, "email_exclusions"):
        spark.catalog.createTable(f"{schema}.{name}", f"{source_dir.rstrip('/')}/{name}.parquet", "parquet")
    ct.create_published_table(spark, f"{schema}.{ct.CUSTOMERS}", sk.CUSTOMER_MASTER_SCHEMA)
    history = _read(spark, source_dir, "customer_history").select(*pb.CUSTOMER_MASTER_COLUMNS)
    history.hint("rebalance").write.insertInto(f"{schema}.{ct.CUSTOMERS}")
    ct.run_catalog_job(spark, schema, YEAR_END_RUN)
    return ct.output_report(spark, schema)


# Downstream systems have the links of all rows landed before this time.
LINKS_SENT = datetime(2026, 3, 1, tzinfo=timezone.utc)


def publish_link_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the links that rows landed since the last delivery add or remove, and return them."""
    folder = f"{work_dir(spark, 'link-changes')}/link_changes"
    sk.replace_table(lc.link_changes(_tables(spark, source_dir), LINKS_SENT), folder)
    return spark.read.parquet(folder)
