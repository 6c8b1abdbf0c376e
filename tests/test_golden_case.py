"""Seventeen hand-checked source lines: duplicates, case, punctuation, blank
lines, NULL versus empty middle names, placeholders, suppression, a second
'@', two emails in one record and ';' inside names."""

from collections import defaultdict

from kinlink.operators.phonetic import phonetic_name_keys
from kinlink.plans import pipeline as pl

from .fixtures import GOLDEN_CUSTOMERS, golden_tables


def test_golden_customers_and_links(spark):
    r = pl.resolve(golden_tables(spark))
    customers = sorted(tuple(row) for row in r.customers.collect())
    lines = defaultdict(list)
    for row in r.details.collect():
        lines[row["customer_id"]].append(row["dl_line_no"])
    got = [(*c, sorted(lines[c[0]])) for c in customers]
    assert got == [tuple(c) for c in GOLDEN_CUSTOMERS]
    assert r.details.count() == 15


def test_details_report_originals_and_rule(spark):
    r = pl.resolve(golden_tables(spark))
    rows = {(d["dl_line_no"], d["orig_email_id"]): d for d in r.details.collect()}
    line2 = rows[(2, "john@example.com")]
    assert (line2["orig_title"], line2["orig_fname"], line2["orig_mnames"]) == ("mr.", " john ", "J.")
    assert line2["match_rule_id"] == 1 and line2["match_rule_desc"] == "STRING EXACT MATCH"
    assert rows[(7, "jon@example.com@x")]["orig_title"] is None


def test_null_middle_name_kept_apart_from_empty(spark):
    r = pl.resolve(golden_tables(spark))
    mnames = [c["std_mnames"] for c in r.customers.where("std_lname = 'OBRIEN'").collect()]
    assert sorted(mnames, key=lambda v: (v is not None, v)) == [None, ""]


def test_phonetic_code_is_reported_but_never_merges(spark):
    t = golden_tables(spark)
    names = pl.prepare_names(t.accounts, pl.prepare_locations(t.locations))
    codes = {r["dl_line_no"]: r["name_str_mri"] for r in phonetic_name_keys(names).collect()}
    assert codes[1] == codes[17] == "MRJTHJ"
    ids = {d["dl_line_no"]: d["customer_id"] for d in pl.resolve(t).details.collect()}
    assert ids[1] != ids[17]


def test_drop_mode_loses_null_middle_names(spark):
    t = golden_tables(spark)
    locations = pl.prepare_locations(t.locations)
    kept = pl.prepare_names(t.accounts, locations)
    dropped = pl.prepare_names(t.accounts, locations, null_middle_name="drop")
    assert kept.count() - dropped.count() == kept.where("upr_mname IS NULL").count() == 1


def test_hot_identities_take_the_broadcast_path(spark):
    """With a threshold of one row, every identity held by two or more rows is
    linked by broadcast; the links are the same."""
    normal = pl.resolve(golden_tables(spark)).details
    split = pl.resolve(golden_tables(spark), hot_rows=1).details
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, normal.collect()), key=repr)


def test_group_sizes_same_with_hot_split(spark):
    from kinlink.operators.groups import NAME_PARTS, with_group_size

    t = golden_tables(spark)
    names = pl.prepare_names(t.accounts, pl.prepare_locations(t.locations))
    plain = with_group_size(names, NAME_PARTS, null_safe=True)
    split = with_group_size(names, NAME_PARTS, null_safe=True, hot_rows=1)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert split.where("group_size > 1").count() > 0


def test_preferred_spelling_comes_from_the_latest_file(spark):
    from kinlink.operators import survivorship

    columns = [*survivorship.NAME_SPELLING, *survivorship.ADDRESS_SPELLING, *survivorship.EMAIL_SPELLING]
    rows = [(1, *["old"] * len(columns), "store_customers_20240101000000.csv"), (1, *["new"] * len(columns), "app_customers_20260101000000.csv")]
    details = spark.createDataFrame(rows, ["customer_id", *columns, "dl_filename"])
    assert survivorship.customer_survivorship(details).first()["orig_fname"] == "new"
