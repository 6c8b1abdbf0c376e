"""The trie of conversation prefixes, and how much text sharing them would save.

A node of the trie is a distinct sequence of first turns. Each prefix of a conversation gets a
name, so conversations with a common beginning meet in the same nodes. What a node says about the
whole subtree below it is found by van Emde Boas recursion: a trie is cut at half its
depth into an upper trie and the forests that hang from its deepest nodes, both of half
the depth. All pieces of one size are worked on together, smallest first. Then the totals of
each forest are grafted onto the node it hangs from and the nodes above that in the upper trie.
After as many steps as the depth has binary digits every node holds its whole subtree.

Nothing is gathered per conversation or per node: long conversations and beginnings that
very many share only add rows, which Spark spreads over tasks and adds up before it shuffles them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinlink.llm.text import stored, whole_text
from kinlink.operators.numbering import assign_gap_free_ids

#: Conversations are dealt in groups of so many successive ids; all share turns of the group's first one.
GROUP = 100
#: A conversation takes fewer than so many turns from there.
SHARED = 6
#: Turns of a conversation that are named in one task (two to this power).
BLOCK_BITS = 12
#: Conversation ids that are put into one row for the digest (two to this power).
IDS_BITS = 9

# The two halves of a node's name, and those of its parent's.
NODE, PARENT = ["a", "b"], ["pa", "pb"]


def shared_openings(conversations: DataFrame) -> DataFrame:
    """Every conversation as it is rebuilt: ``conv_id``, ``length``, ``depth``, ``chars`` (code points of
    the turn) and two hashes of the turn, ``a`` and ``b``. Depth 0 is a textless start.

    Turns are ordered by turn, role and text, NULLs first; a NULL role or text is empty, and rows without
    a conversation id are left out. The first turns, fewer than ``SHARED`` and fixed by the
    checksum of the id, are replaced by those of the group's first conversation, as far as it has any."""
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
        F.length(text).cast("long").alias("chars"))
    hashes = ["a", "b", "chars"]
    turns = assign_gap_free_ids(turns, ["conv_id", "turn", "role", "text"], "rank", keep=["conv_id", *hashes])

    found = turns.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    skipped = F.crc32(F.col("conv_id").cast("string")) % SHARED
    found = found.withColumns({"skipped": skipped, "opener": F.col("conv_id") - F.col("conv_id") % GROUP})
    openers = found.select(F.col("conv_id").alias("opener"), F.col("first").alias("opening"), F.col("n").alias("most"))
    taken = F.least("skipped", F.coalesce("most", F.lit(0)))
    plan = stored(
        found.join(openers, "opener", "left").select(
            "conv_id", "first", "skipped", "opening", taken.alias("taken"),
            (taken + F.greatest(F.col("n") - F.col("skipped"), F.lit(0))).alias("length")),
        "conversations")

    start = plan.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in hashes))
    opening = plan.where("taken > 0").select("conv_id", "length", F.posexplode(F.expr("sequence(opening, opening + taken - 1)")).alias("at", "rank"))
    opening = opening.join(turns.drop("conv_id"), "rank").withColumn("depth", F.col("at") + F.lit(1).cast("long"))
    own = turns.join(plan, "conv_id").where("rank - first >= skipped")
    own = own.withColumn("depth", F.expr("taken + rank - first - skipped + 1"))
    columns = start.columns
    return start.unionByName(opening.select(columns)).unionByName(own.select(columns))


def named_prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix with its name (``a``, ``b``), its parent's name (``pa``, ``pb``), and the turns' other columns.

    A name combines the hashes of all turns so far with their depths, so equal prefixes have equal
    names. Long conversations are named in blocks, which then take on what came before them."""
    turns = turns.withColumns({
        "block": F.shiftright("depth", BLOCK_BITS),
        **{c: F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0) for c in NODE}})
    turns = stored(turns, "turns")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    blocks = turns.where(F.col("length") >= 1 << BLOCK_BITS).groupBy("conv_id", "block").agg(*(F.bit_xor(c).alias(c) for c in NODE))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in NODE))
    named = turns.withColumns({f"{c}1": F.bit_xor(c).over(so_far) for c in NODE}).join(before, ["conv_id", "block"], "left")
    whole = {c: F.col(f"{c}1").bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))) for c in NODE}
    return named.select("conv_id", "length", "depth", "chars", *(whole[c].alias(c) for c in NODE),
                        *(whole[c].bitwiseXOR(F.col(c)).alias(f"p{c}") for c in NODE))


def grafted(pieces: list[DataFrame], prefixes: DataFrame, half: int) -> DataFrame:
    """What the forests hanging at half depth add to the nodes above them, for all tries of depth
    ``2 * half``. ``pieces`` add up to the totals within tries of depth ``half``."""
    tops = reduce(DataFrame.unionByName, pieces).where(F.col("depth") % (2 * half) == half)
    trie = F.floor(F.col("depth") / (2 * half)).alias("trie")
    # Any conversation through the forest passes the node it hangs from and all nodes above.
    forests = tops.groupBy(*PARENT, trie).agg(F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"),
                                              F.sum("saved_tokens").alias("saved_tokens")).drop(*PARENT)
    upper = prefixes.where((F.col("length") >= half) & (F.col("depth") % (2 * half) < half))
    return (
        upper.select("conv_id", "depth", *NODE, *PARENT, trie)
        .join(forests, ["conv_id", "trie"])
        .groupBy(*NODE)
        .agg(*(F.min(c).alias(c) for c in ["conv_id", "depth", *PARENT]), *(F.sum(c).alias(c) for c in ["n_leaves", "saved_tokens"]))
    )


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """Per node where conversations end: ``ends_sha256`` of their ids in order, joined by commas."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    chunks = (
        prefixes.where("depth = length")
        .groupBy(*NODE, F.shiftright("conv_id", IDS_BITS).alias("chunk"))
        .agg(F.concat_ws(",", ids).alias("ids"))
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch.a, batch.b, batch.ids):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    in_order = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids")
    return in_order.mapInPandas(digest, "a long, b long, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of rebuilt conversations (see ``shared_openings``): ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in its subtree, itself included), ``saved_tokens`` (code points that its subtree would save
    if each of its turns were kept once) and ``ends_sha256`` (see ``ends_digests``; without ids that
    of an empty text). An empty table has no nodes."""
    prefixes = stored(named_prefixes(shared_openings(conversations)), "prefixes")
    nodes = prefixes.groupBy(*NODE).agg(
        *(F.min(c).alias(c) for c in ["conv_id", "depth", "chars", *PARENT]),
        F.count("*").alias("n_convs"), F.count_if(F.col("depth") == F.col("length")).alias("n_ends"))
    nodes = stored(
        nodes.select(
            *NODE, *PARENT, "conv_id", "depth", "n_convs",
            (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")),
        "nodes")

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    pieces, half = [nodes.drop("n_convs")], 1
    while half <= deepest:
        pieces.append(stored(grafted(pieces, prefixes, half), "grafted"))
        half *= 2

    totals = reduce(DataFrame.unionByName, pieces).select(*NODE, "n_leaves", "saved_tokens", F.lit(0).alias("n_children"))
    children = nodes.where("depth > 0").groupBy(*PARENT).count().select(
        F.col("pa").alias("a"), F.col("pb").alias("b"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.col("count").alias("n_children"))
    sums = ["n_children", "n_leaves", "saved_tokens"]
    totals = totals.unionByName(children).groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in sums))
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"),
                           (F.col("depth") + 1).alias("depth"))
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(totals, NODE)
        .join(ends_digests(prefixes), NODE, "left")
        .join(parents, [*PARENT, "depth"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", *sums,
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
