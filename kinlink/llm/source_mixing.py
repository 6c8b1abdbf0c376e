"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a fixed shuffled order, and its words are cut
into blocks of equal size. The mix is a row of slots of one block each. The
van der Corput point of a slot, looked up in the cumulative target weights, names
the slot's source, so that every stretch of the schedule holds each source in
nearly its share; the k-th slot of a source takes its k-th block, starting over
after the last one. Slots beyond a source's target take nothing, closing slots add
what is missing, and the last one takes a part of its block, so that every source
meets its target to the word. No block is taken more than ``MAX_REPEATS`` times. The mixed
documents are written in the order of their slots.

Sources are ordered by code point, NULL last, and weigh ``WEIGHTS`` in turn. A
target never exceeds ``MAX_REPEATS`` times its source's words; what is above is
shared out again by weight. Sizes are words, 0 for a NULL text. The order depends
on ``doc_id`` alone, so a rerun gives the same mix.

Positions within a source are sums over ``BUCKETS`` buckets plus a running sum
inside one bucket, so that a source with a third of all rows is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlink.llm.text import stored, whole_text, words

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
#: The schedule has a slot per document at least, and never fewer than two to this power.
MIN_SLOT_BITS = 16
BUCKET_BITS = 10
#: Cells of the unit interval in which slots look for their source.
CELLS = 4096


def _exclusive(w):
    return w.rowsBetween(Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_no``, ``source_size``, ``target`` and ``low`` (where its part of the
    unit interval begins), from rows with ``source`` and ``size``."""
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights)).cast("double")
    limit = F.col("source_size").cast("double") * MAX_REPEATS
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("total", F.sum("source_size").over(everything) * share)
    )
    # In the order of limit by weight the sources at their limit come first; each
    # row's level is what a unit of weight gets if all rows before it are there.
    fullest = Window.orderBy(limit / F.col("weight"), "source_no")
    before = lambda c: F.coalesce(F.sum(c).over(_exclusive(fullest)), F.lit(0.0))
    levels = sources.withColumn(
        "level", (F.col("total") - before(limit)) / (F.sum("weight").over(everything) - before(F.col("weight")))
    )
    free = F.col("level") * F.col("weight") <= limit
    level = F.max(F.when(free, F.col("level"))).over(everything)
    return (
        levels.withColumn("target", F.when(free, level * F.col("weight")).otherwise(limit))
        .withColumn("low", F.coalesce(F.sum("target").over(_exclusive(Window.orderBy("source_no"))), F.lit(0.0)))
        .withColumn("low", F.when(F.col("total") > 0, F.col("low") / F.col("total")).otherwise(F.lit(0.0)))
        .select("source", "source_no", "source_size", "target", "low")
    )


def running_total(rows: DataFrame, group: str, bucket: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over earlier rows of their group, in the order
    of ``bucket`` and then ``order``."""
    sums = rows.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    earlier = sums.select(
        group, bucket, F.coalesce(F.sum("_sum").over(_exclusive(Window.partitionBy(group).orderBy(bucket))), F.lit(0)).alias("_earlier")
    )
    inside = _exclusive(Window.partitionBy(group, bucket).orderBy(*order))
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(earlier, [group, bucket])
        .withColumn(name, F.col("_earlier") + F.col("_inside"))
        .drop("_inside", "_earlier")
    )


def _block_start(block_no: Column, block: float) -> Column:
    return F.ceil(block_no * block)


def slot_schedule(targets: DataFrame, bits: int, block: float) -> DataFrame:
    """``slot``, ``source_no``, ``block_no``, ``words`` (taken from the start of the block) and ``whole`` (these
    are all of it) of a schedule of 2^bits slots and the closing ones, whose ``slot`` is NULL."""
    spark = targets.sparkSession
    bits_reversed = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("double")
    slots = spark.range(2**bits).select(
        F.col("id").alias("slot"), (bits_reversed / float(2**bits) if bits else F.lit(0.0)).alias("point")
    ).withColumn("cell", F.floor(F.col("point") * CELLS))
    parts = (
        targets.withColumn("high", F.coalesce(F.lead("low").over(Window.orderBy("source_no")), F.lit(1.0)))
        .where(F.col("high") > F.col("low"))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
        .select("cell", "source_no", "low", "high")
    )
    placed = (
        slots.join(parts, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_no", F.shiftright("slot", max(0, bits - BUCKET_BITS)).alias("stretch"))
    )
    ranked = stored(
        running_total(placed, "source_no", "stretch", ["slot"], F.lit(1), "rank").select("slot", "source_no", F.col("rank").cast("bigint").alias("rank")),
        "ranked-slots",
    )
    size, wanted, blocks = F.col("source_size"), F.col("wanted"), F.col("blocks")
    sources = targets.where(size > 0).select(
        "source_no",
        "source_size",
        F.least(F.round("target").cast("bigint"), size * MAX_REPEATS).alias("wanted"),
        F.ceil(size / block).alias("blocks"),
    )
    last = F.floor((wanted - 1) / size) * blocks + F.floor((wanted - 1) % size / block)
    closing = (
        sources.join(ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("slots")), "source_no", "left")
        .withColumn("slots", F.coalesce("slots", F.lit(0)))
        .where((wanted > 0) & (F.col("slots") <= last))
        .select(F.lit(None).cast("bigint").alias("slot"), "source_no", F.explode(F.sequence(F.col("slots"), last)).alias("rank"))
    )
    start = _block_start(F.col("block_no"), block)
    return (
        ranked.unionByName(closing)
        .join(F.broadcast(sources), "source_no")
        .withColumn("block_no", F.col("rank") % blocks)
        .withColumn("full", F.least(size, _block_start(F.col("block_no") + 1, block)) - start)
        .withColumn("words", F.least("full", wanted - F.floor(F.col("rank") / blocks) * size - start))
        .where(F.col("words") > 0)
        .select("slot", "source_no", "block_no", "words", (F.col("words") == F.col("full")).alias("whole"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words the mix
    takes of it, repeats counted), ``source``, and the first and last ``slot`` that takes a part of it
    (NULL if only closing slots do)."""
    sizes = stored(
        docs.select(
            "doc_id",
            "source",
            F.size(words(whole_text(F.col("text")))).cast("bigint").alias("size"),
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias("place"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(sizes, weights, share), "source-targets")
    rows, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bits = max(MIN_SLOT_BITS, (rows - 1).bit_length())
    block = max(total * share, 1.0) / 2**bits

    taken = slot_schedule(targets, bits, block).groupBy("source_no", "block_no").agg(
        F.count_if("whole").alias("times"), F.coalesce(F.max(F.when(~F.col("whole"), F.col("words"))), F.lit(0)).alias("part"),
        F.min("slot").alias("slot"), F.max("slot").alias("last_slot"),
    )
    named = sizes.join(targets.select(F.col("source").alias("_source"), "source_no"), F.col("source").eqNullSafe(F.col("_source")))
    placed = running_total(
        named.drop("_source").withColumn("bucket", F.shiftrightunsigned("place", 64 - BUCKET_BITS)),
        "source_no", "bucket", ["place", "doc_id", "row"], F.col("size"), "start",
    ).withColumn("end", F.col("start") + F.col("size"))
    pieces = placed.withColumn(
        "block_no",
        F.explode_outer(
            F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))
        ),
    )
    first = _block_start(F.col("block_no"), block)
    until = lambda end: F.greatest(F.lit(0), F.least("end", end) - F.greatest("start", first))
    words_taken = until(_block_start(F.col("block_no") + 1, block)) * F.col("times") + until(first + F.col("part"))
    per_row = (
        pieces.join(taken, ["source_no", "block_no"], "left")
        .groupBy("row")
        .agg(
            *[F.first(c).alias(c) for c in ("doc_id", "source_no", "size")],
            F.coalesce(F.sum(words_taken), F.lit(0)).cast("bigint").alias("taken"),
            F.min("slot").alias("slot"), F.max("last_slot").alias("last_slot"),
        )
    )
    return per_row.join(targets, "source_no").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slot", "last_slot")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix as whole documents, with the columns of ``docs``: each row as often as the mix
    takes it, to the nearest whole number. At most one document of a source is taken in part.

    Rows come in the order of the schedule, a repeated document at its first and at its last slot, so every stretch
    holds each source in nearly its share. What closing slots take is spread over all of it."""
    anywhere = F.pmod(F.xxhash64("doc_id"), F.lit(2**MIN_SLOT_BITS))
    copies = (
        mix_sources(docs, weights, share)
        .where(F.col("size") > 0)
        .groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"))
        .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"),
             F.min(F.coalesce("slot", anywhere)).alias("slot"), F.max(F.coalesce("last_slot", anywhere)).alias("last_slot"))
        .where(F.col("copies") > 0)
    )
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("doc_id").alias("id"),
        F.col("source").alias("from"),
        F.size(words(whole_text(F.col("text")))).cast("bigint").alias("size"),
    )
    matched = rows.join(
        copies,
        F.col("id").eqNullSafe(F.col("_id")) & F.col("from").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")),
    )
    slots = F.slice(F.array("slot", "last_slot"), 1, F.col("copies"))
    placed = matched.select("doc", "id", F.explode(slots).alias("at"))
    return placed.repartitionByRange("at", "id").sortWithinPartitions("at", "id").select("doc.*")
