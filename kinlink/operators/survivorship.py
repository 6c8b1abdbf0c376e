"""A preferred original spelling per customer, for display.

A customer merges every source row whose standardised parts are equal, so its
rows may spell the same name, address or email differently ("Mc Donald" and
"MCDONALD"). The preferred spelling of each is the one on most rows, then the
one seen in the latest file by its timestamp, then the greatest spelling, so the choice is
fixed. The matching rule is not touched: this only picks what to show.

Rows are first counted per customer and full original spelling (one shuffle,
pre-reduced in every task), and each choice is then a ``max`` over a struct per
customer, which is also reduced partially, so a customer carried by a third of
all rows never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME_SPELLING = ["orig_title", "orig_fname", "orig_lname", "orig_mnames"]
ADDRESS_SPELLING = ["orig_addr_lines", "orig_post_code"]
EMAIL_SPELLING = ["orig_email_id"]
# The timestamp in a delivered file's name.
FILE_TIME = r"[0-9]{14}"


def _preferred(spellings: DataFrame, cols: list[str], rows_name: str) -> DataFrame:
    per_spelling = spellings.groupBy("customer_id", *cols).agg(
        F.sum("_rows").alias("_rows"), F.max("_latest").alias("_latest")
    )
    best = per_spelling.groupBy("customer_id").agg(F.max(F.struct("_rows", "_latest", *cols)).alias("_best"))
    return best.select("customer_id", *[F.col(f"_best.{c}").alias(c) for c in cols],
                       F.col("_best._rows").alias(rows_name))


def customer_survivorship(details: DataFrame) -> DataFrame:
    """``customer_id`` with its preferred name (four parts), address and postcode,
    and email as originally spelled, each with the number of rows spelling it so."""
    spellings = details.groupBy("customer_id", *NAME_SPELLING, *ADDRESS_SPELLING, *EMAIL_SPELLING).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.regexp_extract("dl_filename", FILE_TIME, 0)).alias("_latest")
    )
    name = _preferred(spellings, NAME_SPELLING, "name_rows")
    address = _preferred(spellings, ADDRESS_SPELLING, "address_rows")
    email = _preferred(spellings, EMAIL_SPELLING, "email_rows")
    return name.join(address, "customer_id").join(email, "customer_id").select(
        "customer_id", *NAME_SPELLING, "name_rows", *ADDRESS_SPELLING, "address_rows", *EMAIL_SPELLING, "email_rows"
    )
