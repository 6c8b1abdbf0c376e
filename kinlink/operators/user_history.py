"""The history of each source system's users: which name and address was on file from when until when.

Versions follow the time of the delivered files, not of their landing, so a late file changes the past
and not the present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER = ["dl_file_prefix", "user_id"]
PROFILE = ["upr_title", "upr_lname", "upr_fname", "upr_mname", "std_addr_lines", "std_post_code"]


def source_user_history(prepared_names: DataFrame) -> DataFrame:
    """One row per user and version of the profile: ``valid_from`` is its first file time and ``valid_to`` that
    of the next version, NULL for the latest.

    Of several rows with one file time the greatest counts, by line, file name and profile (NULL lowest).
    Equal profiles in a row (NULL equal to NULL) are one version; one that returns is a new version."""
    stated = F.max(F.struct("dl_line_no", "dl_filename", *PROFILE)).alias("last")
    # One row per user and file is left, so that a user's rows are few however often they were delivered.
    profiles = (
        prepared_names.where(F.col("user_id").isNotNull())
        .groupBy(*USER, F.col("dl_file_timestamp").alias("valid_from")).agg(stated)
        .select(*USER, "valid_from", *[F.col(f"last.{c}").alias(c) for c in PROFILE])
    )
    in_time = Window.partitionBy(*USER).orderBy("valid_from")
    profile = F.struct(*PROFILE)
    versions = profiles.withColumn("same", F.lag(profile).over(in_time).eqNullSafe(profile)).where(~F.col("same"))
    return versions.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(*USER, *PROFILE, "valid_from", "valid_to")
