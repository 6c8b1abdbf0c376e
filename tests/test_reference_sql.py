"""Every job with an exact answer equals its reference SQL, at sf0.01 and on
the table copy full of NULLs, repeated rows and repeated keys."""

import pytest

from kinlink.plans import jobs
from kinlink.plans import reference_sql as R

from .conftest import data_root
from .helpers import assert_same, duck, rows_of, sql_rows

CASES = {
    "scan_locations": R.SCANNED_LOCATIONS_SQL,
    "scan_accounts": R.SCANNED_ACCOUNTS_SQL,
    "scan_contacts": R.SCANNED_CONTACTS_SQL,
    "scan_email_exclusions": R.SCANNED_EXCLUSIONS_SQL,
    "assemble_address": R.ASSEMBLED_ADDRESS_SQL,
    "standardize_postcode": R.STANDARD_POSTCODE_SQL,
    "filter_valid_postcodes": R.VALID_POSTCODES_SQL,
    "standardize_address": R.STANDARD_ADDRESS_SQL,
    "standardize_names": R.STANDARD_NAMES_SQL,
    "normalize_emails": R.NORMALIZED_EMAILS_SQL,
    "split_emails": R.SPLIT_EMAILS_SQL,
    "flag_numeric_emails": R.NUMERIC_EMAIL_FLAGS_SQL,
    "filter_valid_emails": R.VALID_EMAILS_SQL,
    "standardize_emails": R.STANDARD_EMAILS_SQL,
    "filter_complete_names": R.COMPLETE_NAMES_SQL,
    "dedupe_locations": R.DEDUPED_LOCATIONS_SQL,
    "dedupe_accounts": R.DEDUPED_ACCOUNTS_SQL,
    "dedupe_contacts": R.DEDUPED_CONTACTS_SQL,
    "exclude_emails": R.SUPPRESSED_CONTACTS_SQL,
    "prepare_locations": R.PREPARED_LOCATIONS_SQL,
    "prepare_names": R.PREPARED_NAMES_SQL,
    "prepare_emails": R.PREPARED_EMAILS_SQL,
    "link_accounts_locations": R.PREPARED_NAMES_SQL,
    "combine_records": R.COMBINED_RECORDS_SQL,
    "tag_match_rule": R.TAGGED_RECORDS_SQL,
    "link_records_to_customers": R.MATCH_DETAILS_SQL,
    "fill_missing_identity": R.FILLED_IDENTITY_SQL,
    "build_identity_key": R.IDENTITY_KEYS_SQL,
    "distinct_identities": R.DISTINCT_IDENTITIES_SQL,
    "assign_customer_ids": R.CUSTOMER_IDS_SQL,
    "resolve_identities": R.MATCH_DETAILS_SQL,
    "resolve_customers": R.STAGED_CUSTOMERS_SQL,
    "restore_missing_values": R.RESTORED_CUSTOMERS_SQL,
    "address_groups": R.ADDRESS_GROUPS_SQL,
    "name_groups": R.NAME_GROUPS_SQL,
    "email_groups": R.EMAIL_GROUPS_SQL,
    "match_locations": R.LOCATION_GROUP_SIZES_SQL,
    "match_names_exact": R.NAME_GROUP_SIZES_SQL,
    "match_emails": R.EMAIL_GROUP_SIZES_SQL,
    "phonetic_name_keys": R.PHONETIC_KEYS_SQL,
    "phonetic_name_groups": R.PHONETIC_GROUPS_SQL,
    "match_names_phonetic": R.PHONETIC_GROUP_SIZES_SQL,
    "phonetic_collision_report": R.PHONETIC_COLLISIONS_SQL,
    "records_per_customer": R.RECORDS_PER_CUSTOMER_SQL,
    "multi_customer_records": R.MULTI_CUSTOMER_RECORDS_SQL,
    "customer_original_variants": R.ORIGINAL_VARIANTS_SQL,
    "customer_survivorship": R.SURVIVORSHIP_SQL,
    "shared_email_report": R.SHARED_EMAILS_SQL,
    "email_only_customers": R.EMAIL_ONLY_CUSTOMERS_SQL,
    "identity_key_collisions": R.IDENTITY_KEY_COLLISIONS_SQL,
    "excluded_email_report": R.EXCLUDED_EMAILS_SQL,
    "exclusion_evasions": R.EXCLUSION_EVASIONS_SQL,
    "unmatched_names": R.UNMATCHED_NAMES_SQL,
    "unmatched_locations": R.UNMATCHED_LOCATIONS_SQL,
    "rejected_accounts": R.REJECTED_ACCOUNTS_SQL,
    "rejected_locations": R.REJECTED_LOCATIONS_SQL,
    "rejected_contacts": R.REJECTED_CONTACTS_SQL,
    "invalid_record_keys": R.INVALID_RECORD_KEYS_SQL,
    "source_quality_by_file": R.SOURCE_QUALITY_SQL,
    "duplicate_deliveries": R.DUPLICATE_DELIVERIES_SQL,
    "latest_customer_snapshot": R.LATEST_SNAPSHOT_SQL,
    "customer_changes_between_runs": R.SNAPSHOT_CHANGES_SQL,
    "continue_customer_ids": R.CONTINUED_IDS_SQL,
    "upsert_customer_master": R.UPSERTED_MASTER_SQL,
    "add_audit_columns": R.PUBLISHED_CUSTOMERS_SQL,
    "publish_customers": R.PUBLISHED_CUSTOMERS_SQL,
    "run_identity_job": R.PUBLISHED_CUSTOMERS_SQL,
    "publish_match_details": R.PUBLISHED_DETAILS_SQL,
    "write_stage_tables": R.MATCH_DETAILS_SQL,
    "write_stage_by_day": R.STAGE_BY_DAY_SQL,
    "rerun_identity_job_same_day": R.RERUN_MASTER_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_root() / request.param


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, str(folder))
    con = duck(folder)
    expected = con.execute(CASES[name])
    assert [c for c in df.columns] == [d[0] for d in expected.description], "column names and order"
    assert_same(rows_of(df), sql_rows(con, CASES[name]), f"{name} @ {folder.name}")
