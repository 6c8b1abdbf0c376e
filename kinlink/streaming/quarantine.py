"""Quarantining rejected contact rows as contact rows arrive.

Each contact row is rejected or not on its own (NULL email, suppressed address,
no '@'), so the stream needs no state: the suppression list is joined to every
micro-batch as a static table, and rejected rows are appended to a Parquet file
sink. The sink's commit log makes the output exactly-once: a batch replayed
after a failure replaces its uncommitted files, and readers see committed files
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinlink.operators.quality import rejected_contacts


def start(contacts_stream: DataFrame, email_exclusions: DataFrame, sink_dir: str, checkpoint: str,
          available_now: bool = True):
    """Start the quarantine stream; with ``available_now`` it stops once the input is consumed."""
    writer = (
        rejected_contacts(contacts_stream, email_exclusions)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rejects(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """The quarantined contact rows committed so far."""
    return spark.read.schema(schema).parquet(sink_dir)
