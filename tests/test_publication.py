"""Publishing replaces only the run date's partitions, reruns are idempotent
and all four tables agree on the IDs."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from kinlink.plans import publish as pb
from kinlink.plans.pipeline import resolve
from kinlink.sources import sinks
from kinlink.sources.tables import SourceTables

from .conftest import data_root
from .fixtures import golden_tables
from .helpers import rows_of


def _params(run_id, day):
    return pb.RunParameters(job_id=1, job_run_id=run_id, run_ts=datetime(2024, 1, day, tzinfo=timezone.utc))


def test_run_rerun_and_other_dates(spark, scratch):
    tables = golden_tables(spark)
    targets = pb.PublishTargets.under(str(scratch))
    first = pb.run_identity_job(tables, targets, _params(1, 2))
    master = pb.read_customer_master(spark, targets.customer_master)
    details = pb.read_match_details(spark, targets.match_details)
    assert first.count() == 13 and details.count() == 15
    assert details.join(master, "customer_id", "left_anti").count() == 0
    assert master.join(details, "customer_id", "left_anti").count() == 0

    pb.run_identity_job(tables, targets, _params(2, 3))
    snapshot = rows_of(pb.read_customer_master(spark, targets.customer_master))
    pb.run_identity_job(tables, targets, _params(2, 3))
    master = pb.read_customer_master(spark, targets.customer_master)
    assert rows_of(master) == snapshot
    assert sorted(r[0] for r in master.groupBy("record_date").count().collect()) == ["2024-01-02", "2024-01-03"]
    assert pb.read_match_details(spark, targets.match_details).where("record_date = '2024-01-02'").count() == 15


def test_published_columns_and_sentinels(spark, scratch):
    targets = pb.PublishTargets.under(str(scratch))
    master = pb.run_identity_job(golden_tables(spark), targets, _params(1, 3))
    assert master.columns == pb.CUSTOMER_MASTER_COLUMNS
    row = master.where("customer_id = 1").first()
    assert row["std_title"] is None and row["std_email_id"] == "123@example.com" and row["active_ind"] == "Y"
    assert master.where(F.col("std_email_id").isNull()).count() == 0
    staged = spark.read.parquet(targets.staged_customers)
    assert staged.where("customer_id = 1").first()["std_title"] == "NoTitle"


def test_empty_run_keeps_the_partition(spark, scratch):
    targets = pb.PublishTargets.under(str(scratch))
    pb.run_identity_job(golden_tables(spark), targets, _params(1, 3))
    empty = golden_tables(spark)
    empty = type(empty)(*(t.limit(0) for t in (empty.accounts, empty.locations, empty.contacts,
                                              empty.email_exclusions)))
    pb.write_stage_tables(resolve(empty), targets)
    pb.publish(spark, targets, _params(2, 3))
    assert pb.read_customer_master(spark, targets.customer_master).count() == 13


def test_stage_by_day_replaces_only_its_day(spark, scratch):
    details = resolve(golden_tables(spark)).details
    folder = str(scratch / "by_day")
    pb.write_stage_by_day(details, folder, _params(1, 2))
    pb.write_stage_by_day(details, folder, _params(1, 3))
    back = pb.write_stage_by_day(details, folder, _params(1, 3))
    assert sorted(r[0] for r in back.groupBy("dl_day").count().collect()) == [2, 3]
    assert back.count() == 30


def _files(df):
    """The customer IDs that each data file holds."""
    rows = df.groupBy("_metadata.file_path").agg(F.sort_array(F.collect_list("customer_id")).alias("ids"))
    return sorted(r.ids for r in rows.collect())


def test_published_files_are_copies_of_the_staged_ones(spark, scratch, monkeypatch):
    """Publishing changes columns only, so no row moves to another task."""
    monkeypatch.setattr(sinks, "DETAIL_ROWS_PER_FILE", 300)
    targets = pb.PublishTargets.under(str(scratch))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    pb.run_identity_job(SourceTables.from_dir(spark, str(data_root() / "sf0.001")), targets, _params(1, 3))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    for staged, published in ((targets.staged_customers, targets.customer_master), (targets.staged_details, targets.match_details)):
        found = _files(spark.read.parquet(staged))
        assert len(found) > 1 and _files(spark.read.parquet(published)) == found


def test_written_tables_are_compressed_with_zstd(spark, tmp_path):
    import pyarrow.parquet as pq

    from kinlink.sources import sinks

    rows = spark.range(10).selectExpr("id", "'2024-01-03' record_date")
    sinks.replace_table(rows, f"{tmp_path}/plain")
    sinks.replace_table(rows, f"{tmp_path}/as_is", as_is=True)
    sinks.replace_partitions(rows, f"{tmp_path}/dated", ["record_date"], as_is=True)
    files = list(tmp_path.rglob("*.parquet"))
    assert len({f.relative_to(tmp_path).parts[0] for f in files}) == 3
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
