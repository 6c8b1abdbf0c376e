"""Connected components of customers linked by a shared email or address.

Each shared attribute (an email other than '', or an address with its
postcode) is first reduced to a star: every customer holding it is joined to
the smallest customer holding it, found by an aggregate. That graph has the
same components as "customers sharing an attribute" but at most two edges per
customer, so a placeholder shared by millions of customers adds millions of
edges, never all pairs of them.

Components are then found with the alternating large-star / small-star
algorithm (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii: "Connected
Components in MapReduce and Beyond", SoCC 2014). Each round is a handful of
aggregates and joins over the edge list; the number of rounds grows with the
logarithm of the component size rather than with its diameter. The edge list
converges to one star per component centred on its smallest customer. Every
round is checkpointed to keep plans short and survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.operators.skew import join_with_hot_split
from kinlink.session import reliable_checkpoint


def customer_link_edges(customers: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Star edges (``src`` < ``dst``) from each attribute's smallest customer
    to every other customer holding it. The holders of a placeholder, more than
    ``hot_rows``, are joined by a checked broadcast."""
    emails = customers.where(F.col("std_email_id").isNotNull() & (F.col("std_email_id") != "")).select(
        "customer_id", F.lit("E").alias("kind"), F.col("std_email_id").alias("a"), F.lit("").alias("b")
    )
    addresses = customers.where(F.col("std_addr_lines").isNotNull() & F.col("std_post_code").isNotNull()).select(
        "customer_id", F.lit("A").alias("kind"), F.col("std_addr_lines").alias("a"), F.col("std_post_code").alias("b")
    )
    holders = emails.unionByName(addresses)
    centres = reliable_checkpoint(
        holders.groupBy("kind", "a", "b").agg(F.min("customer_id").alias("src"), F.count(F.lit(1)).alias("_holders"))
    ).withColumnsRenamed({"kind": "_kind", "a": "_a", "b": "_b"})
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    hot, cold = join_with_hot_split(holders, centres, ["kind", "a", "b"], ["_kind", "_a", "_b"], "_holders", **kwargs)
    return (
        hot.unionByName(cold)
        .where(F.col("customer_id") != F.col("src"))
        .select("src", F.col("customer_id").alias("dst"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )


def _canonical(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return (
        pairs.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .distinct()
    )


def _attach_smallest(pairs: DataFrame, smallest: DataFrame, hot_rows: int | None) -> DataFrame:
    """(``v``, ``m``) for every pair (``u``, ``v``), where ``m`` is the value
    ``smallest`` (materialised) holds for ``u``. A vertex with more than ``hot_rows`` pairs (the
    centre of a placeholder's star, or the root of a large component in later
    rounds) is joined by a checked broadcast, so its pairs never meet in one task."""
    per_vertex = smallest.withColumnRenamed("u", "_u")
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    hot, cold = join_with_hot_split(pairs, per_vertex, ["u"], ["_u"], "_pairs", **kwargs)
    return hot.select("v", "m").unionByName(cold.select("v", "m"))


def _large_star(edges: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Every neighbour larger than u is re-attached to the smallest of u's
    neighbourhood (u included)."""
    nb = _both_ways(edges)
    smallest = reliable_checkpoint(
        nb.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"), F.count(F.lit(1)).alias("_pairs"))
    )
    return _canonical(_attach_smallest(nb.where(F.col("v") > F.col("u")), smallest, hot_rows), "v", "m")


def _small_star(edges: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """u and its neighbours not larger than u are attached to the smallest of them."""
    lower = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = reliable_checkpoint(lower.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("_pairs")))
    moved = _attach_smallest(lower, smallest, hot_rows).select(F.col("v").alias("x"), "m")
    own = smallest.select(F.col("u").alias("x"), "m")
    return _canonical(moved.unionByName(own), "x", "m")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every component is a star around its smallest vertex, which no further round
    would change: each vertex then has one centre, a centre having itself."""
    centres = edges.select(F.col("dst").alias("v"), F.col("src").alias("m")).unionByName(
        edges.select(F.col("src").alias("v"), F.col("src").alias("m"))
    )
    return centres.groupBy("v").agg(F.min("m").alias("a"), F.max("m").alias("b")).where("a < b").limit(1).count() == 0


def star_components(edges: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """(``vertex``, ``root``) for every vertex of ``edges``, root = component minimum."""
    current = reliable_checkpoint(_canonical(edges, "src", "dst"))
    while not _are_stars(current):
        # The small star reads its edges several times.
        larger = reliable_checkpoint(_large_star(current, hot_rows))
        current = reliable_checkpoint(_small_star(larger, hot_rows))
    members = current.select(F.col("dst").alias("vertex"), F.col("src").alias("root"))
    roots = current.select(F.col("src").alias("vertex"), F.col("src").alias("root")).distinct()
    return members.unionByName(roots)


def linked_identity_components(customers: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """``customer_id``, ``component_id`` (smallest ID in the component) and ``component_size``.

    Sizes are attached with the hot-key split too: one component may hold a
    third of all customers."""
    ids = customers.select("customer_id")
    roots = star_components(customer_link_edges(customers, hot_rows), hot_rows)
    labels = ids.join(roots.withColumnRenamed("vertex", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("component_id")
    )
    sizes = reliable_checkpoint(
        labels.groupBy(F.col("component_id").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    )
    kwargs = {} if hot_rows is None else {"hot_rows": hot_rows}
    hot, cold = join_with_hot_split(labels, sizes, ["component_id"], ["_c"], "component_size", **kwargs)
    out = ["customer_id", "component_id", "component_size"]
    return hot.select(*out).unionByName(cold.select(*out))


def component_customer_report(components: DataFrame, customers: DataFrame, detail_counts: DataFrame) -> DataFrame:
    """Per component of two or more customers: its size, how many distinct emails
    and addresses its customers hold, how many of those are held by two or more
    of them (the attributes that link it), and its link rows.

    For reviewing merges driven by placeholders before any rule adopts them.
    Distinct attributes are counted in two aggregates (first per component and
    attribute, then per component), so a component of millions of customers is
    spread over many tasks and never gathered in one.
    """
    linked = components.where(F.col("component_size") >= 2)
    members = customers.join(linked, "customer_id")

    def attribute_counts(kind: str, present, cols: list[str]) -> DataFrame:
        per_attribute = members.where(present).groupBy("component_id", *cols).agg(
            F.count(F.lit(1)).alias("_holders")
        )
        return per_attribute.groupBy("component_id").agg(
            F.count(F.lit(1)).alias(f"{kind}_count"),
            F.count(F.when(F.col("_holders") >= 2, True)).alias(f"shared_{kind}_count"),
        )

    emails = attribute_counts("email", F.col("std_email_id").isNotNull() & (F.col("std_email_id") != ""),
                              ["std_email_id"])
    addresses = attribute_counts("address", F.col("std_addr_lines").isNotNull() & F.col("std_post_code").isNotNull(),
                                 ["std_addr_lines", "std_post_code"])
    rows = linked.join(detail_counts, "customer_id", "left").groupBy("component_id").agg(
        F.first("component_size").alias("component_size"),
        F.coalesce(F.sum("detail_rows"), F.lit(0)).cast("bigint").alias("detail_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        rows.join(emails, "component_id", "left")
        .join(addresses, "component_id", "left")
        .select(
            "component_id",
            "component_size",
            F.coalesce("email_count", zero).alias("email_count"),
            F.coalesce("shared_email_count", zero).alias("shared_email_count"),
            F.coalesce("address_count", zero).alias("address_count"),
            F.coalesce("shared_address_count", zero).alias("shared_address_count"),
            "detail_rows",
        )
    )
