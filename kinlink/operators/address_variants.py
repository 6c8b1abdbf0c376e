"""Spellings of one postal address, and the one that stands for all.

Two addresses are alike if their postcodes are equal without spaces, they have the same numbers, and they
share more than half the words of the shorter one. Groups are what can be reached over alike ones.

Only addresses with the same postcode and numbers can be alike; they form a block. A block of up to ``MOST_COMPARED``
addresses is grouped where it lies, each address joining the groups that hold one like it.

In larger blocks, addresses with a word in common are compared with the shortest of them first. Most spellings meet there, also where a block
has very many. Only those outside the block's largest group are then compared with the others, and
by rare words: the shorter address has so few words of its own that half of its words can't miss the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlink.operators.components import star_components
from kinlink.session import broadcast_if_small, reliable_checkpoint

ADDRESS = ["std_post_code", "std_addr_lines"]
#: Addresses of one block that are compared pair by pair.
MOST_COMPARED = 128


def _alike(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) * 2 > F.least(F.size(a), F.size(b))


def _links(pairs: DataFrame) -> DataFrame:
    """The pairs (``id``, ``words`` and ``other``) that are alike."""
    return pairs.where((F.col("id") != F.col("other.id")) & _alike(F.col("words"), F.col("other.words"))).select(
        F.col("id").alias("src"), F.col("other.id").alias("dst")).distinct()


def spelling_groups(addresses: DataFrame) -> DataFrame:
    """``vertex`` and ``root`` of all addresses that are like another one, from ``id``, ``block`` and ``words``."""
    member = F.struct(F.size("words").alias("n"), "id", "words")
    by_word = addresses.select("block", "id", "words", F.explode("words").alias("word"))
    shortest = by_word.groupBy("block", "word").agg(F.min(member).alias("other"))
    links = reliable_checkpoint(_links(by_word.join(shortest, ["block", "word"])))
    groups = star_components(links)

    grouped = addresses.join(groups.withColumnRenamed("vertex", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    grouped = reliable_checkpoint(grouped)
    largest = grouped.groupBy("block", "root").count().groupBy("block").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    apart = grouped.join(largest, "block").select("block", "id", "words", "root", (F.col("root") != F.col("largest")).alias("rest"))
    words = apart.select("*", F.explode("words").alias("word"))
    holders = words.groupBy("block", "word").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("id").orderBy("holders", "word")
    ranked = reliable_checkpoint(words.join(holders, ["block", "word"]).withColumn("place", F.row_number().over(rarest)))
    short = ranked.where(F.col("place") * 2 <= F.size("words") + 1)
    other = F.struct("id", "words", "root", "rest")

    def met(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        pairs = shorter.join(longer.select("block", "word", other.alias("other")), ["block", "word"])
        return pairs.where((F.col("root") != F.col("other.root")) & (F.size("words") <= F.size("other.words")))

    hidden = _links(met(short.where("rest"), ranked).unionByName(met(short.where("not rest"), ranked.where("rest"))))
    hidden = reliable_checkpoint(hidden)
    return groups if hidden.isEmpty() else star_components(links.unionByName(hidden))


def _words(address: Column) -> Column:
    return F.array_distinct(F.filter(F.split(address, r"(?U)\s+"), lambda w: w != ""))


def _groups_of(members: Column) -> Column:
    """The addresses of one block as an array of groups."""
    like = lambda group, m: F.exists(group, lambda other: _alike(other["words"], m["words"]))
    return F.aggregate(
        members,
        F.slice(F.array(members), 1, 0),
        lambda groups, m: F.concat(
            F.filter(groups, lambda g: ~like(g, m)),
            F.array(F.concat(F.flatten(F.filter(groups, lambda g: like(g, m))), F.array(m))),
        ),
    )


def _best(group: Column) -> Column:
    return F.array_max(F.transform(group, lambda m: F.struct(m["row_count"], m["std_addr_lines"], m["std_post_code"])))


def _grouped_in_place(addresses: DataFrame) -> DataFrame:
    """Addresses of small blocks with the ``best`` of their group."""
    member = F.struct("row_count", *ADDRESS)
    blocks = addresses.groupBy("block").agg(F.collect_list(member).alias("members"))
    members = F.transform("members", lambda m: m.withField("words", _words(m["std_addr_lines"])))
    groups = blocks.select(F.explode(_groups_of(members)).alias("group")).select("group", _best(F.col("group")).alias("best"))
    return groups.select(F.explode("group").alias("m"), "best").select("m.row_count", *[f"m.{c}" for c in ADDRESS], "best")


def _grouped_by_words(addresses: DataFrame) -> DataFrame:
    """Addresses of large blocks with the ``best`` of their group."""
    addresses = reliable_checkpoint(addresses.withColumns({"words": _words(F.col("std_addr_lines")), "id": F.monotonically_increasing_id()}))
    groups = spelling_groups(addresses.select("id", "block", "words"))
    grouped = addresses.join(groups.withColumnRenamed("vertex", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    best = grouped.groupBy("root").agg(F.max(F.struct("row_count", "std_addr_lines", "std_post_code")).alias("best"))
    return grouped.join(best, "root").select("row_count", *ADDRESS, "best")


def canonicalize_addresses(prepared_locations: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """One row per distinct address: ``row_count`` and the canonical spelling of its group, that with the most rows
    (of several the greatest by text, then postcode). An address without numbers is like no other. The result
    doesn't depend on ``most_compared``."""
    numbers = F.array_sort(F.filter(_words(F.col("std_addr_lines")), lambda w: w.rlike("[0-9]")))
    addresses = reliable_checkpoint(prepared_locations.groupBy(*ADDRESS).agg(F.count("*").alias("row_count")))
    addresses = addresses.withColumn(
        "block", F.struct(F.replace("std_post_code", F.lit(" "), F.lit("")).alias("place"), numbers.alias("numbers")))
    numbered = F.coalesce(F.size("block.numbers") > 0, F.lit(False))
    alone = addresses.where(~numbered).withColumn("best", F.struct("row_count", "std_addr_lines", "std_post_code"))
    found = alone.select("row_count", *ADDRESS, "best")

    blocks = addresses.where(numbered)
    large = reliable_checkpoint(blocks.groupBy("block").count().where(F.col("count") > most_compared).select("block"))
    if large.isEmpty():
        found = found.unionByName(_grouped_in_place(blocks))
    else:
        large = broadcast_if_small(large)
        found = found.unionByName(_grouped_in_place(blocks.join(large, "block", "left_anti")))
        found = found.unionByName(_grouped_by_words(blocks.join(large, "block", "left_semi")))
    return found.select(
        *ADDRESS, "row_count", F.col("best.std_post_code").alias("canonical_post_code"), F.col("best.std_addr_lines").alias("canonical_addr_lines"))
