"""Gap-free, order-defined 64-bit IDs without a single-partition window.

Rows are range-partitioned and sorted on the ordering columns, each row
records its partition and its position inside it, and that layout is
checkpointed so every later reader sees the same positions (range bounds are
sampled, so recomputing could move rows between partitions). Running totals of
the per-partition counts, one row per partition, are then broadcast as
offsets. The result equals a global ``row_number`` over the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlink.session import reliable_checkpoint


def assign_gap_free_ids(df: DataFrame, order_cols: Sequence[str], id_col: str = "customer_id",
                        start: int = 1, num_partitions: int | None = None,
                        keep: Sequence[str] | None = None, each: str | None = None) -> DataFrame:
    """Prepend ``id_col`` numbering the rows ``start, start+1, ...`` ascending by
    ``order_cols`` (NULLs first, code-point order). Rows must be distinct on
    ``order_cols`` for the numbering to be independent of input order. Only the
    columns ``keep`` (default: all) are stored and returned with the ID.

    ``each`` names an array column of distinct values: a row is then returned once for each of them, and the
    rows of every value are numbered apart. Rows are still shuffled once, not once per value."""
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    kept = df.columns if keep is None else keep
    ranged = df.repartitionByRange(n_parts, *order)
    if each is not None:
        ranged = ranged.withColumn(each, F.explode(each))
    by = [] if each is None else [each]
    laid_out = (
        ranged.sortWithinPartitions(*by, *order)
        .select(*kept, F.spark_partition_id().alias("_kl_part"), F.monotonically_increasing_id().alias("_kl_pos"))
    )
    laid_out = reliable_checkpoint(laid_out)
    # One row per partition (and value of ``each``): small by construction, so a
    # global window and a broadcast are safe here.
    sizes = laid_out.groupBy(*by, "_kl_part").agg(
        F.count(F.lit(1)).alias("_kl_n"), F.min("_kl_pos").alias("_kl_first")
    )
    running = Window.partitionBy(*by).orderBy("_kl_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(
        *by, "_kl_part", "_kl_first", (F.sum("_kl_n").over(running) - F.col("_kl_n")).alias("_kl_before")
    )
    new_id = (F.lit(start) + F.col("_kl_before") + F.col("_kl_pos") - F.col("_kl_first")).cast("bigint")
    return laid_out.join(F.broadcast(offsets), [*by, "_kl_part"]).select(new_id.alias(id_col), *kept)
