"""Phonetic name keys and the reports built on them.

The Match Rating codex of the full name (title, first, last and middle names
run together) is reported beside every name-and-address row and grouped, but
never used to merge customers: names that sound alike are an audit finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.functions.codex import match_rating_codex
from kinlink.operators.groups import NAME_PARTS, group_counts, with_group_size

PHONETIC_STAGE_COLUMNS = [
    "upr_title", "upr_lname", "upr_fname", "upr_mname", "std_addr_lines", "std_post_code", "user_id",
    "title", "last_name", "first_name", "middle_names", "name_str_mri", "orig_addr_lines",
    "orig_post_code", "dl_filename", "dl_file_timestamp", "dl_file_prefix", "dl_line_no",
]


def phonetic_name_keys(prepared_names: DataFrame) -> DataFrame:
    """Add ``name_str`` (title, first, last, middle names joined without a
    separator, NULLs skipped) and ``name_str_mri``, its Match Rating codex."""
    name_str = F.concat_ws("", "upr_title", "upr_fname", "upr_lname", "upr_mname")
    return prepared_names.withColumn("name_str", name_str).withColumn(
        "name_str_mri", match_rating_codex("name_str")
    )


def phonetic_name_groups(keyed: DataFrame) -> DataFrame:
    return group_counts(keyed, ["name_str_mri"])


def match_names_phonetic(keyed: DataFrame) -> DataFrame:
    """The alternative name stage: rows with their codex and codex-group size."""
    return with_group_size(keyed.select(*PHONETIC_STAGE_COLUMNS), ["name_str_mri"])


def phonetic_collision_report(keyed: DataFrame) -> DataFrame:
    """Codes shared by two or more distinct standard names."""
    return (
        keyed.groupBy("name_str_mri")
        .agg(
            F.count_distinct(F.struct(*NAME_PARTS)).alias("distinct_names"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("name_str").alias("example_name"),
        )
        .where(F.col("distinct_names") >= 2)
    )
