"""Cleaning and suppressing contact emails as contact rows arrive.

Rows are normalised, rows without '@' dropped and suppressed addresses removed
by a stream-static anti join, all per row. The only state is the smallest
``dl_filename`` per (record key, email), kept by a streaming aggregate whose
updates each micro-batch writes to its own folder of a change log. Replaying a
batch after a failure rewrites that folder with the same rows, and the final
table takes the minimum per key again, so a restart from the checkpoint
neither loses nor double-counts a row, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlink.operators.standardize import with_normalized_email, with_split_email, with_standard_email
from kinlink.plans.pipeline import PREPARED_EMAIL_COLUMNS, usable_exclusions
from kinlink.session import broadcast_if_small
from kinlink.sources.tables import RECORD_KEY
from kinlink.streaming.state import state_on_disk

CHANGES = "changes"


def email_updates(contacts_stream: DataFrame, email_exclusions: DataFrame) -> DataFrame:
    """Streaming aggregate: per record key and normalised email, the smallest
    ``dl_filename`` seen so far (emit in update mode)."""
    normalized = with_normalized_email(
        contacts_stream.where(F.col("email_id").isNotNull() & F.col("email_id").contains("@")).select(
            *RECORD_KEY, "dl_filename", "email_id"
        )
    )
    exclusions = broadcast_if_small(usable_exclusions(email_exclusions))
    kept = normalized.join(exclusions, normalized["email_id"] == exclusions["email_address"], "left_anti")
    return kept.groupBy(*RECORD_KEY, "email_id").agg(F.min("dl_filename").alias("dl_filename"))


def write_batch(sink_dir: str):
    """A ``foreachBatch`` writer that replaces the batch's own change-log folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/{CHANGES}/batch_id={batch_id}")

    return write


def start(contacts_stream: DataFrame, email_exclusions: DataFrame, sink_dir: str, checkpoint: str,
          available_now: bool = True):
    """Start the stream; with ``available_now`` it stops once the input is consumed."""
    writer = (
        email_updates(contacts_stream, email_exclusions)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch(sink_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(contacts_stream.sparkSession):
        return writer.start()


def current_emails(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The prepared emails as of the last completed batch."""
    changes = spark.read.parquet(f"{sink_dir}/{CHANGES}")
    latest = changes.groupBy(*RECORD_KEY, "email_id").agg(F.min("dl_filename").alias("dl_filename"))
    return with_standard_email(with_split_email(latest)).select(*PREPARED_EMAIL_COLUMNS)
