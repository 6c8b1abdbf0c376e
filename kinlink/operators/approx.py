"""Sketch-based estimates for sizing and monitoring a run.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantiles
(``percentile_approx``) merge fixed-size sketches across tasks, so their cost
does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.resolve import IDENTITY_PARTS

# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps the
# estimate within 5% of the exact count with a wide margin.
RSD = 0.01
# Domains whose estimate is below this are counted exactly instead.
EXACT_BELOW = 200
# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 1.0)


def identity_fingerprint(cols=IDENTITY_PARTS):
    """A 64-bit hash that tells NULL from '' and keeps parts in their places."""
    hashed = []
    for c in cols:
        hashed += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*hashed)


def approx_distinct_identities(combined: DataFrame) -> DataFrame:
    """Estimated number of distinct seven-part identities (customers)."""
    return combined.agg(
        F.approx_count_distinct(identity_fingerprint(), rsd=RSD).cast("double").alias("approx_customers")
    )


def approx_records_per_customer_quantiles(detail_counts: DataFrame) -> DataFrame:
    """Approximate quantiles of link rows per customer; q = 1.0 is the exact maximum."""
    qs = [q for q in QUANTILES if q < 1.0]
    agg = detail_counts.agg(
        F.percentile_approx("detail_rows", qs, QUANTILE_ACCURACY).alias("_values"),
        F.max("detail_rows").alias("_max"),
    )
    values = F.concat(F.col("_values"), F.array(F.col("_max")))
    levels = F.array(*[F.lit(float(q)) for q in QUANTILES])
    return agg.select(F.posexplode(values).alias("_pos", "value")).select(
        F.element_at(levels, F.col("_pos") + 1).alias("q"), F.col("value").cast("bigint").alias("value")
    )


def approx_distinct_emails_per_domain(prepared_emails: DataFrame) -> DataFrame:
    """Estimated distinct local parts per domain; small domains counted exactly.

    The sketch pass is cheap; only pairs of domains whose estimate is small are
    then de-duplicated exactly, so the exact pass stays small as well."""
    estimates = prepared_emails.groupBy("std_email_domain").agg(
        F.approx_count_distinct("std_email_str", rsd=RSD).alias("_est")
    )
    small = estimates.where(F.col("_est") < EXACT_BELOW).select("std_email_domain")
    exact = (
        prepared_emails.join(small, "std_email_domain", "left_semi")
        .groupBy("std_email_domain")
        .agg(F.count_distinct("std_email_str").cast("double").alias("approx_local_parts"))
    )
    large = estimates.where(F.col("_est") >= EXACT_BELOW).select(
        "std_email_domain", F.col("_est").cast("double").alias("approx_local_parts")
    )
    return exact.unionByName(large)
