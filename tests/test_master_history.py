"""Timelines, past masters and later suppressions on small snapshots. All people and emails are made up."""

from datetime import datetime, timezone
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinlink.operators.resolve import CUSTOMER_PARTS
from kinlink.operators.timeline import customer_timeline
from kinlink.plans import backfill, catalog, jobs, publish, suppression
from kinlink.sources import sinks
from kinlink.sources.tables import SourceTables
from tests.conftest import data_root
from tests.fixtures import golden_tables

WHEN = datetime(2026, 12, 31, tzinfo=timezone.utc)
PARTS = ", ".join(f"{c} string" for c in CUSTOMER_PARTS)


def identity(name, email=""):
    return ("MR", name, "JO", None, "1 ROAD", "A1", email)


def snapshot_rows(spark, rows):
    """(date, id, identity) as rows of the customer master."""
    run_ts = datetime(2025, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(d, i, *who) for d, i, who in rows], f"day string, customer_id long, {PARTS}")
    df = publish.add_audit_columns(df, publish.RunParameters(1, 1, run_ts), mobile_no="", daytime_phone="", evening_phone="", active_ind="Y")
    return df.withColumn("record_date", F.col("day")).select(*publish.CUSTOMER_MASTER_COLUMNS)


def periods(df):
    return sorted((r.std_lname, r.valid_from, r.valid_to, r.customer_id) for r in df.collect())


def test_an_identity_that_returns_has_two_periods(spark):
    history = snapshot_rows(spark, [
        ("2025-01-31", 1, identity("STAY")), ("2025-01-31", 2, identity("BACK")), ("2025-01-31", 3, identity("GONE")),
        ("2025-02-28", 7, identity("STAY")), ("2025-02-28", 9, identity("TWICE")), ("2025-02-28", 8, identity("TWICE")),
        ("2025-03-31", 4, identity("STAY")), ("2025-03-31", 5, identity("BACK")),
        ("2025-04-30", 6, identity("REPLACED")),
    ])
    current = spark.createDataFrame([(11, *identity("STAY")), (12, *identity("NEW"))], f"customer_id long, {PARTS}")
    assert periods(customer_timeline(history, current, "2025-04-30")) == [
        ("BACK", "2025-01-31", "2025-02-28", 2), ("BACK", "2025-03-31", "2025-04-30", 5), ("GONE", "2025-01-31", "2025-02-28", 3),
        ("NEW", "2025-04-30", None, 12), ("STAY", "2025-01-31", None, 11), ("TWICE", "2025-02-28", "2025-03-31", 8),
    ]
    closed = periods(customer_timeline(history, current.limit(0), "2025-05-31"))
    assert all(to is not None for _, _, to, _ in closed) and ("REPLACED", "2025-04-30", "2025-05-31", 6) in closed


def test_suppression_rewrites_affected_dates_only(spark, scratch):
    master = f"{scratch}/master"
    nobody = (None,) * 6
    rows = [("2025-01-31", 1, identity("A", "gone@x.test")), ("2025-01-31", 2, identity("B", "stays@x.test")), ("2025-01-31", 3, (*nobody, "gone@x.test")),
            ("2025-02-28", 1, identity("C", "stays@x.test")), ("2025-03-31", 5, (*nobody, "gone@x.test"))]
    sinks.replace_partitions(snapshot_rows(spark, rows), master, ["record_date"])
    files = lambda: {str(p): p.stat().st_mtime_ns for p in Path(master).glob("record_date=2025-02-28/*.parquet")}
    before = files()
    exclusions = spark.createDataFrame([(" Gone@X.test ",), ("GONE@x.test",), ("stays",), (None,)], "email_address string")
    read = lambda: sorted((r.record_date, r.customer_id, r.std_email_id, r.modified_dttm.year) for r in publish.read_customer_master(spark, master).collect())
    assert suppression.suppress_in_master(spark, master, exclusions, WHEN) == ["2025-01-31", "2025-03-31"]
    expected = [("2025-01-31", 1, "", 2026), ("2025-01-31", 2, "stays@x.test", 2025), ("2025-02-28", 1, "stays@x.test", 2025)]
    assert read() == expected and files() == before
    assert suppression.suppress_in_master(spark, master, exclusions, WHEN) == [] and read() == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_one_run_per_quarter(spark, folder):
    tables = SourceTables.from_dir(spark, str(data_root() / folder))
    if folder == "odd":  # a tenth of all records, so that the runs stay short
        part = lambda df: df.where(F.col("dl_line_no").isNull() | (F.col("dl_line_no") % 10 == 3))
        tables = SourceTables(part(tables.accounts), part(tables.locations), part(tables.contacts), tables.email_exclusions)
    found = backfill.quarterly_customers(tables).cache()
    dates = sorted(r.record_date for r in found.select("record_date").distinct().collect())
    landed = reduce(lambda a, b: a.union(b), [df.select(F.date_trunc("quarter", "dl_loaded_at").alias("q")) for df in (tables.accounts, tables.locations, tables.contacts)])
    assert len(dates) == landed.distinct().count()
    for date in [dates[0], dates[len(dates) // 2], dates[-1]]:
        by_then = lambda df: df.where(F.to_date("dl_loaded_at") <= F.lit(date).cast("date"))
        run = jobs.pl.resolve(SourceTables(by_then(tables.accounts), by_then(tables.locations), by_then(tables.contacts), tables.email_exclusions))
        columns = ["customer_id", *CUSTOMER_PARTS]
        expected = run.customers.select(columns)
        got = found.where(F.col("record_date") == date).select(columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_match_details_have_a_bounded_number_of_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "DETAIL_ROWS_PER_FILE", 2)
    monkeypatch.setattr(sinks, "MAX_DETAIL_FILES", 7)
    targets = publish.PublishTargets.under(str(scratch))
    tables = SourceTables.from_dir(spark, str(data_root() / "sf0.001"))
    publish.run_identity_job(tables, targets, publish.RunParameters(1, 1, WHEN))
    for folder in (targets.staged_details, targets.match_details):
        assert len(list(Path(folder).rglob("*.parquet"))) == 7


def test_catalog_job_keeps_other_dates_and_can_run_again(spark, monkeypatch):
    monkeypatch.setattr(sinks, "DETAIL_ROWS_PER_FILE", 100)
    monkeypatch.setattr(sinks, "MAX_DETAIL_FILES", 5)
    folder = str(data_root() / "sf0.001")
    report = {(r.table_name, r.record_date): (r.row_count, r.customer_count, r.file_count) for r in jobs.publish_to_catalog(spark, folder).collect()}
    history = spark.read.parquet(f"{folder}/customer_history.parquet").groupBy("record_date").count().collect()
    assert {d: n for (t, d), (n, _, _) in report.items() if t == "customer" and d != "2026-12-31"} == {r.record_date: r["count"] for r in history}
    assert report["customer", "2026-12-31"][:2] == report["customer_tmp", None][:2]
    assert report["customer_match_details", "2026-12-31"] == report["customer_match_details_tmp", None]
    assert report["customer_match_details", "2026-12-31"][2] == 5

    schema = [r.namespace for r in spark.sql("SHOW SCHEMAS").collect() if r.namespace.startswith("catalog_")][-1]
    rows = lambda: {t: sorted(map(str, spark.table(f"{schema}.{t}").collect())) for t in (catalog.CUSTOMERS, catalog.DETAILS)}
    files = lambda t: sorted(r.ids for r in spark.table(f"{schema}.{t}").groupBy("_metadata.file_path").agg(
        F.sort_array(F.collect_list("customer_id")).alias("ids")).collect())
    staged = files(catalog.STAGED_DETAILS)
    assert len(staged) == 5 and files(catalog.DETAILS) == staged  # published file by file, without moving rows
    before = rows()
    catalog.run_catalog_job(spark, schema, jobs.YEAR_END_RUN)
    assert rows() == before


def test_history_is_copied_without_moving_its_rows(spark, scratch):
    """The copy has the files of its original, as no row goes to another task."""
    tables = golden_tables(spark)
    for name in ("accounts", "locations", "contacts", "email_exclusions"):
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    for i in range(3):
        rows = snapshot_rows(spark, [("2025-01-31", i, identity(f"FILE{i}"))])
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/customer_history.parquet")
    for job in (jobs.rerun_identity_job_same_day, jobs.apply_exclusions_to_master):
        past = job(spark, str(scratch)).where("record_date = '2025-01-31'")
        assert sorted(r.std_lname for r in past.collect()) == ["FILE0", "FILE1", "FILE2"]
        assert past.select(F.input_file_name()).distinct().count() == 3
