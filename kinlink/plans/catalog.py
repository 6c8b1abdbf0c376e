"""The identity job between catalog tables: inputs and outputs are named, not located.

The names are those of one schema. Published tables are partitioned by run date, and a run replaces its
own date's partition only, also when it has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinlink.plans.pipeline import resolve
from kinlink.plans.publish import RunParameters, publish_customers_frame, publish_details_frame
from kinlink.sources import sinks
from kinlink.sources.tables import SourceTables

STAGED_CUSTOMERS, STAGED_DETAILS = "customer_tmp", "customer_match_details_tmp"
CUSTOMERS, DETAILS = "customer", "customer_match_details"


def source_tables(spark: SparkSession, schema: str) -> SourceTables:
    """The four inputs, read by name."""
    return SourceTables(*(spark.table(f"{schema}.{name}") for name in ("accounts", "locations", "contacts", "email_exclusions")))


def create_published_table(spark: SparkSession, name: str, columns: StructType) -> None:
    """An empty published table, unless it exists."""
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({listed}) USING parquet PARTITIONED BY (record_date)")


def replace_date(df: DataFrame, name: str, record_date: str) -> None:
    """Replace one date's partition of a published table by ``df``."""
    columns = ", ".join(f"`{c}`" for c in df.columns if c != "record_date")
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (record_date = :date) SELECT {columns} FROM {{rows}}",
                        args={"date": record_date}, rows=df)


def run_catalog_job(spark: SparkSession, schema: str, params: RunParameters) -> None:
    """Resolve the source tables of ``schema``, replace its two staging tables, and publish customers and
    match details for the run date. Customers are published first, and a rerun writes the same tables."""
    resolution = resolve(source_tables(spark, schema))
    files = sinks.file_limit(resolution.combined.count())
    resolution.staged_customers.coalesce(files).write.mode("overwrite").saveAsTable(f"{schema}.{STAGED_CUSTOMERS}")
    sinks.spread_over(resolution.details, files).write.mode("overwrite").saveAsTable(f"{schema}.{STAGED_DETAILS}")

    create_published_table(spark, f"{schema}.{CUSTOMERS}", sinks.CUSTOMER_MASTER_SCHEMA)
    create_published_table(spark, f"{schema}.{DETAILS}", sinks.MATCH_DETAILS_SCHEMA)
    customers = publish_customers_frame(spark.table(f"{schema}.{STAGED_CUSTOMERS}"), params)
    details = publish_details_frame(spark.table(f"{schema}.{STAGED_DETAILS}"), params)
    with sinks.whole_files(spark):
        replace_date(customers, f"{schema}.{CUSTOMERS}", params.record_date)
        replace_date(details, f"{schema}.{DETAILS}", params.record_date)


def output_report(spark: SparkSession, schema: str, names: Sequence[str] = (STAGED_CUSTOMERS, STAGED_DETAILS, CUSTOMERS, DETAILS)) -> DataFrame:
    """What the output tables hold, per table and run date (NULL for a staging table): rows, distinct customers
    and data files."""
    found = None
    for name in names:
        table = spark.table(f"{schema}.{name}")
        date = F.col("record_date") if "record_date" in table.columns else F.lit(None).cast("string")
        rows = table.select(F.lit(name).alias("table_name"), date.alias("record_date"), "customer_id", F.col("_metadata.file_path").alias("file"))
        found = rows if found is None else found.unionByName(rows)
    # Count per customer first: a distinct count of two columns at once would multiply the rows.
    per_customer = found.groupBy("table_name", "record_date", "customer_id").agg(F.count("*").alias("n"))
    customers = per_customer.groupBy("table_name", "record_date").agg(F.sum("n").alias("row_count"), F.count("customer_id").alias("customer_count"))
    files = found.select("table_name", "record_date", "file").distinct().groupBy("table_name", "record_date").agg(F.count("*").alias("file_count"))
    same = [customers[c].eqNullSafe(files[c]) for c in ("table_name", "record_date")]
    return customers.join(files, same).select(customers["table_name"], customers["record_date"], "row_count", "customer_count", "file_count")
