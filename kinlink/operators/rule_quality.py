"""How well match rules find the same person again.

Source systems give their users an ID. Within one system it names one person, which serves as
truth: a good rule pairs the rows of a user and no others. All pairs of rows are
judged, but only counted (see ``kinlink.operators.pairs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.pairs import count_agreeing_pairs
from kinlink.operators.phonetic import phonetic_name_keys
from kinlink.sources.tables import RECORD_KEY

NAMES = ["upr_title", "upr_lname", "upr_fname", "upr_mname"]
PLACE = ["std_addr_lines", "std_post_code"]
#: The columns on which two rows must agree under each rule.
RULES = {
    "exact": [*NAMES, *PLACE, "std_email_id"],
    "phonetic": ["name_str_mri", *PLACE],
    "name_postcode": ["upr_fname", "upr_lname", "std_post_code"],
    "email": ["std_email_id"],
}


def labelled_rows(prepared_names: DataFrame, prepared_emails: DataFrame) -> DataFrame:
    """Name rows of known users, each paired with every email of its record; '' without an email."""
    names = phonetic_name_keys(prepared_names.where(F.col("user_id").isNotNull()))
    emails = prepared_emails.select(*RECORD_KEY, F.concat_ws("@", "std_email_str", "std_email_domain").alias("std_email_id"))
    return names.join(emails, RECORD_KEY, "left").select(
        F.col("dl_file_prefix").alias("data_source"), "user_id", *NAMES, *PLACE, "name_str_mri",
        F.coalesce("std_email_id", F.lit("")).alias("std_email_id"))


def compare_match_rules(labelled: DataFrame) -> DataFrame:
    """One row per rule: ``true_pairs`` (pairs of rows of one source and user), ``predicted_pairs``, ``correct_pairs``
    (both), ``precision`` and ``recall`` (NULL where nothing was predicted, or nothing is true).
    NULL values agree with each other; an empty email agrees with none."""
    columns = sorted({c for keys in RULES.values() for c in keys})
    same = labelled.groupBy("data_source", "user_id", *columns).agg(F.count("*").alias("n"))
    keyed = same.select("data_source", "user_id", "n", F.explode(F.array(
        F.struct(F.lit("").alias("rule"), F.array().cast("array<string>").alias("key")),
        *[F.struct(F.lit(rule).alias("rule"), F.array(*keys).alias("key")) for rule, keys in RULES.items()])).alias("r"))
    keyed = keyed.select("data_source", "user_id", "n", "r.*").where(~((F.col("rule") == "email") & (F.col("key")[0] == "")))
    correct = count_agreeing_pairs(keyed, ["data_source", "user_id", "key"], ["rule"], "n")
    predicted = count_agreeing_pairs(keyed.where("rule != ''"), ["data_source", "key"], ["rule"], "n")

    # Five rows: all pairs of a user count as found by the rule without a name.
    rules = labelled.sparkSession.createDataFrame([(rule,) for rule in RULES], "rule string")
    true = correct.where("rule = ''").agg(F.coalesce(F.max("pairs"), F.lit(0)).alias("true_pairs"))
    found = (
        rules.join(F.broadcast(true), F.lit(True))
        .join(predicted.withColumnRenamed("pairs", "predicted_pairs"), "rule", "left")
        .join(correct.withColumnRenamed("pairs", "correct_pairs"), "rule", "left")
        .fillna(0, ["predicted_pairs", "correct_pairs"])
    )
    share = lambda of: F.when(F.col(of) > 0, F.col("correct_pairs") / F.col(of))
    return found.select("rule", "true_pairs", "predicted_pairs", "correct_pairs",
                        share("predicted_pairs").alias("precision"), share("true_pairs").alias("recall"))
