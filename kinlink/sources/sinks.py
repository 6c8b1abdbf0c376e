"""Writers for the staging and published tables, and their read-back schemas.

Published tables are partitioned by ``record_date`` and written with dynamic
partition overwrite, so a run replaces only its own date and a run with no
rows leaves the existing partition alone. Writers let adaptive execution size
the files and cap their rows. Match details are the largest table and are read by
others: ``file_limit`` spreads them over a fixed number of tasks instead, which
write one file each, so their number is bounded at any size. Rows that already lie
well (``as_is``), such as those of a staged table read within ``whole_files``, are
written where they are, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_RECORDS_PER_FILE = 5_000_000
# Names and addresses take much less room than with Parquet's default.
COMPRESSION = "zstd"
# Match details: most files per date, and the rows from which another file is begun.
MAX_DETAIL_FILES = 100
DETAIL_ROWS_PER_FILE = 200_000

CUSTOMER_MASTER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in [
        "std_title", "std_fname", "std_lname", "std_mnames", "std_addr_lines", "std_post_code",
        "std_email_id", "mobile_no", "daytime_phone", "evening_phone", "active_ind"]]
    + [T.StructField("insert_dttm", T.TimestampType()), T.StructField("modified_dttm", T.TimestampType()),
       T.StructField("job_id", T.LongType()), T.StructField("job_run_id", T.LongType()),
       T.StructField("record_date", T.StringType())]
)

MATCH_DETAILS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in [
        "orig_title", "orig_fname", "orig_lname", "orig_mnames", "orig_addr_lines", "orig_post_code",
        "orig_email_id", "mobile_no", "daytime_phone", "evening_phone", "data_source", "name_str_mri",
        "dl_filename"]]
    + [T.StructField("dl_line_no", T.LongType()), T.StructField("match_rule_id", T.IntegerType()),
       T.StructField("match_rule_desc", T.StringType()),
       T.StructField("insert_dttm", T.TimestampType()), T.StructField("modified_dttm", T.TimestampType()),
       T.StructField("job_id", T.LongType()), T.StructField("job_run_id", T.LongType()),
       T.StructField("record_date", T.StringType())]
)

STAGED_CUSTOMERS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in [
        "std_title", "std_lname", "std_fname", "std_mnames", "std_addr_lines", "std_post_code",
        "std_email_id", "uniq_string_key"]]
)

STAGED_DETAILS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in [
        "orig_title", "orig_lname", "orig_fname", "orig_mnames", "orig_addr_lines", "orig_post_code",
        "orig_email_id", "dl_filename"]]
    + [T.StructField("dl_line_no", T.LongType()), T.StructField("match_rule_id", T.IntegerType()),
       T.StructField("match_rule_desc", T.StringType()), T.StructField("data_source", T.StringType())]
)

STAGE_BY_DAY_SCHEMA = T.StructType(
    STAGED_DETAILS_SCHEMA.fields
    + [T.StructField("dl_year", T.IntegerType()), T.StructField("dl_month", T.IntegerType()),
       T.StructField("dl_day", T.IntegerType())]
)


def file_limit(rows: int) -> int:
    """How many files ``rows`` match details are written to."""
    return max(1, min(MAX_DETAIL_FILES, -(-rows // DETAIL_ROWS_PER_FILE)))


def spread_over(df: DataFrame, files: int) -> DataFrame:
    """``df`` in ``files`` even partitions; rows are dealt by their content, so a repeated task deals them alike."""
    return df.repartition(files, F.xxhash64(*df.columns))


@contextmanager
def whole_files(spark: SparkSession) -> Iterator[None]:
    """Tables read and written inside are read by one task per file, neither cut nor packed together, so
    a copy has the files of its original. The session's own settings come back after."""
    settings = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {key: spark.conf.get(key) for key in settings}
    for key in settings:
        spark.conf.set(key, "1t")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _writer(df: DataFrame, as_is: bool):
    if as_is:
        return df.write.mode("overwrite").option("compression", COMPRESSION)
    capped = df.hint("rebalance").write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    return capped.option("compression", COMPRESSION)


def replace_table(df: DataFrame, path: str, as_is: bool = False) -> None:
    """Replace an unpartitioned Parquet table completely; ``as_is`` writes a file per partition of ``df``."""
    _writer(df, as_is).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], as_is: bool = False) -> None:
    """Replace only the partitions of ``path`` that receive rows and keep the rest; ``as_is`` writes at most a
    file per partition of ``df`` into each."""
    _writer(df, as_is).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its declared schema, so partition columns
    keep their types (``record_date`` stays a string)."""
    return spark.read.schema(schema).parquet(path)
