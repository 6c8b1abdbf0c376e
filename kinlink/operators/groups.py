"""Group counts over prepared rows and their attachment back to each row.

Counting is an aggregate with a map-side partial step, so a hot group (the
placeholder shop address, say) is pre-reduced in every task before the
shuffle. Attaching the count joins each row to the materialised counts: groups
larger than the hot threshold by a checked broadcast, the others by a shuffle
join (see ``kinlink.operators.skew``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.skew import join_with_hot_split
from kinlink.session import reliable_checkpoint

NAME_PARTS = ["upr_title", "upr_lname", "upr_fname", "upr_mname"]


def group_counts(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """One row per distinct ``keys`` (NULL equal to NULL) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def with_group_size(df: DataFrame, keys: Sequence[str], null_safe: bool = False,
                    hot_rows: int | None = None) -> DataFrame:
    """Every row of ``df`` plus ``group_size``: the number of rows sharing ``keys``.

    ``df`` is materialised once in the checkpoint folder; counts, the hot-key
    check and the join all read that copy instead of recomputing ``df``."""
    df = reliable_checkpoint(df)
    counts = reliable_checkpoint(group_counts(df, keys, "group_size"))
    renamed = counts.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "group_size")
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    hot, cold = join_with_hot_split(df, renamed, keys, [f"_g_{k}" for k in keys], "group_size",
                                    null_safe=null_safe, **kwargs)
    out = [*df.columns, "group_size"]
    return hot.select(*out).unionByName(cold.select(*out))


def address_groups(prepared_locations: DataFrame) -> DataFrame:
    return group_counts(prepared_locations, ["std_post_code", "std_addr_lines"])


def name_groups(prepared_names: DataFrame) -> DataFrame:
    return group_counts(prepared_names, NAME_PARTS)


def email_groups(prepared_emails: DataFrame) -> DataFrame:
    return prepared_emails.select("std_email_str", "std_email_domain").distinct()


def match_locations(prepared_locations: DataFrame) -> DataFrame:
    """Prepared addresses with the size of their (postcode, address) group."""
    return with_group_size(prepared_locations, ["std_post_code", "std_addr_lines"])


def match_names_exact(prepared_names: DataFrame) -> DataFrame:
    """Name-and-address rows with the size of their four-part name group."""
    return with_group_size(prepared_names, NAME_PARTS, null_safe=True)


def match_emails(prepared_emails: DataFrame) -> DataFrame:
    """Prepared emails with the size of their (local part, domain) group."""
    return with_group_size(prepared_emails, ["std_email_str", "std_email_domain"])
