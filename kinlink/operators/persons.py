"""One master row per person, from customers that were found to be the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.components import star_components
from kinlink.operators.resolve import CUSTOMER_PARTS


def person_crosswalk(customers: DataFrame, pairs: DataFrame) -> DataFrame:
    """``customer_id`` and ``person_id`` of every customer: the smallest ID that can be reached over
    ``pairs`` (``customer_id_a``, ``customer_id_b``), or its own."""
    links = pairs.select(F.col("customer_id_a").alias("src"), F.col("customer_id_b").alias("dst"))
    groups = star_components(links).select(F.col("vertex").alias("customer_id"), F.col("root").alias("person_id"))
    return customers.select("customer_id").join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def merge_persons(customers: DataFrame, crosswalk: DataFrame, detail_counts: DataFrame) -> DataFrame:
    """One row per person: ``member_count``, ``detail_rows`` (of all members) and the seven values.

    Each value is that whose members have the most detail rows together, of several the greatest; missing ones
    (NULL or '') don't count. Without any it is NULL, and '' for the email. Values are chosen
    one by one, so a row can join one member's address with another's email."""
    members = customers.join(crosswalk, "customer_id").join(detail_counts, "customer_id", "left").fillna(0, ["detail_rows"])
    sizes = members.groupBy("person_id").agg(F.count("*").alias("member_count"), F.sum("detail_rows").alias("detail_rows"))
    values = F.array(*[F.struct(F.lit(i).alias("part"), F.col(c).alias("value")) for i, c in enumerate(CUSTOMER_PARTS)])
    votes = (
        members.select("person_id", "detail_rows", F.explode(values).alias("v")).where("v.value != ''")
        .groupBy("person_id", "v.part", "v.value").agg(F.sum("detail_rows").alias("votes"))
    )
    chosen = votes.groupBy("person_id").agg(*[
        F.max(F.when(F.col("part") == i, F.struct("votes", "value")))["value"].alias(c) for i, c in enumerate(CUSTOMER_PARTS)])
    return sizes.join(chosen, "person_id", "left").fillna("", ["std_email_id"])
