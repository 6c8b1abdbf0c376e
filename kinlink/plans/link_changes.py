"""The record-to-customer links that newly landed rows add or take away.

Links depend on their own record only, so just the records that got new rows are combined again, once
without and once with these. Customers are named by their seven values, as IDs change with every run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.joins import null_safe_condition
from kinlink.operators.resolve import CUSTOMER_PARTS, IDENTITY_PARTS
from kinlink.plans.pipeline import combined_records
from kinlink.session import broadcast_if_small
from kinlink.sources.tables import RECORD_KEY, SourceTables

ORIGINALS = {"title": "orig_title", "last_name": "orig_lname", "first_name": "orig_fname", "middle_names": "orig_mnames",
             "orig_addr_lines": "orig_addr_lines", "orig_post_code": "orig_post_code", "email_id": "orig_email_id",
             "dl_filename": "dl_filename", "dl_line_no": "dl_line_no", "data_source": "data_source"}


def _links(tables: SourceTables, step: int) -> DataFrame:
    names = [*zip(IDENTITY_PARTS, CUSTOMER_PARTS), *ORIGINALS.items()]
    columns = [F.col(combined).alias(link) for combined, link in names]
    return combined_records(tables).select(*columns, F.lit(step).alias("step"))


def link_changes(tables: SourceTables, since: datetime) -> DataFrame:
    """Per distinct link that rows landed ``since`` then change: ``change`` ('added' or 'removed') and by how many
    rows (``row_count``). A link is a combined row with its customer's values. The suppression list counts
    as it stands, before and after."""
    sources = (tables.accounts, tables.locations, tables.contacts)
    late = F.col("dl_loaded_at") >= F.lit(since)
    new = [df.where(late).select(*RECORD_KEY) for df in sources]
    touched = broadcast_if_small(new[0].union(new[1]).union(new[2]).distinct())
    after = [df.join(touched, null_safe_condition(df, touched, RECORD_KEY), "left_semi") for df in sources]
    before = [df.where(~late) for df in after]
    links = _links(SourceTables(*after, tables.email_exclusions), 1).unionByName(_links(SourceTables(*before, tables.email_exclusions), -1))
    changes = links.groupBy(*[c for c in links.columns if c != "step"]).agg(F.sum("step").alias("steps")).where("steps != 0")
    change = F.when(F.col("steps") > 0, "added").otherwise("removed")
    return changes.withColumns({"change": change, "row_count": F.abs("steps")}).drop("steps")
