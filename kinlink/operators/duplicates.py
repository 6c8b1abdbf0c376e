"""Customers that are probably one person under different spellings.

Customers with the same last name and postcode are candidates. Of each pair only the pattern
matters: which of five other values agree. A two-class model (duplicates and others,
in which values agree independently of each other) is fitted to the patterns by
expectation-maximisation, and gives each pattern its probability.

In a block of up to ``MOST_PAIRED`` customers the pairs are compared where they lie. A block with more is never
listed pair by pair: there are 32 patterns, and their counts follow from the sizes of groups. Only
its pairs that are reported are joined.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.operators.pairs import count_agreeing_pairs
from kinlink.session import broadcast_if_small, reliable_checkpoint

BLOCK = ["std_lname", "std_post_code"]
COMPARED = ["std_title", "std_fname", "std_mnames", "std_addr_lines", "std_email_id"]
ROUNDS = 20
LEAST_PROBABILITY = 0.95
#: Customers of one block whose pairs are listed.
MOST_PAIRED = 128

#: The positions in ``COMPARED`` on which a pair agrees.
Pattern = frozenset
PATTERNS = [frozenset(c) for n in range(len(COMPARED) + 1) for c in combinations(range(len(COMPARED)), n)]


def _present(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def candidates(customers: DataFrame) -> DataFrame:
    """Customers with a last name and a postcode; a missing value ('' or NULL) is NULL, as it agrees with none."""
    values = [F.when(_present(c), F.col(c)).alias(c) for c in COMPARED]
    return customers.where(_present(BLOCK[0]) & _present(BLOCK[1])).select("customer_id", *BLOCK, *values)


def _by_block_size(rows: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Candidates in blocks of up to ``most`` customers, and those in larger ones, if any."""
    large = reliable_checkpoint(rows.groupBy(*BLOCK).count().where(F.col("count") > most).select(*BLOCK))
    if large.isEmpty():
        return rows, None
    large = broadcast_if_small(large)
    return rows.join(large, BLOCK, "left_anti"), rows.join(large, BLOCK, "left_semi")


def _code(agree: list[Column]) -> Column:
    """A pattern as a number: one bit for each value that agrees."""
    return reduce(Column.__add__, [F.when(same, 1 << i).otherwise(0) for i, same in enumerate(agree)])


def _listed_pairs(rows: DataFrame) -> DataFrame:
    """All pairs within blocks: ``customer_id_a``, ``customer_id_b`` and the ``code`` of their pattern."""
    blocks = rows.groupBy(*BLOCK).agg(F.collect_list(F.struct("customer_id", *COMPARED)).alias("members")).where(F.size("members") > 1)

    def pair(a: Column, b: Column) -> Column:
        agree = [F.coalesce(a[c] == b[c], F.lit(False)) for c in COMPARED]
        ids = a["customer_id"], b["customer_id"]
        return F.struct(F.least(*ids).alias("customer_id_a"), F.greatest(*ids).alias("customer_id_b"), _code(agree).alias("code"))

    later = lambda i: F.slice("members", i + 2, F.size("members"))
    pairs = F.transform("members", lambda a, i: F.transform(later(i), lambda b: pair(a, b)))
    return blocks.select(F.explode(F.flatten(pairs)).alias("pair")).select("pair.*")


def pattern_counts(customers: DataFrame, most_paired: int = MOST_PAIRED) -> dict[Pattern, int]:
    """How many candidate pairs have each pattern."""
    small, large = _by_block_size(candidates(customers), most_paired)
    listed = {row.code: row["count"] for row in _listed_pairs(small).groupBy("code").count().collect()}
    counted = _counts_by_group_size(large) if large is not None else {}
    return {p: listed.get(sum(1 << i for i in p), 0) + counted.get(p, 0) for p in PATTERNS}


def _counts_by_group_size(rows: DataFrame) -> dict[Pattern, int]:
    # Dealt by block once: all groups lie within blocks, so the rows for 32 sets aren't shuffled.
    same = rows.repartition(*BLOCK).groupBy(*BLOCK, *COMPARED).agg(F.count("*").alias("n"))
    # For each set of values: the customers that have all of them, so that groups hold the pairs that agree on them.
    sets = F.array(*[
        F.when(reduce(Column.__and__, [F.col(COMPARED[i]).isNotNull() for i in p], F.lit(True)),
               F.struct(F.lit(at).alias("agreed"), F.array(*[F.col(COMPARED[i]) for i in sorted(p)]).cast("array<string>").alias("values")))
        for at, p in enumerate(PATTERNS)])
    rows = same.select(*BLOCK, "n", F.explode(sets).alias("s")).where("s is not null").select(*BLOCK, "n", "s.*")
    found = count_agreeing_pairs(rows, [*BLOCK, "values"], ["agreed"], "n").collect()
    at_least = {PATTERNS[row.agreed]: int(row.pairs) for row in found}
    # Pairs that agree on a set and on nothing else, by inclusion and exclusion.
    return {p: sum((-1) ** len(q - p) * at_least.get(q, 0) for q in PATTERNS if q >= p) for p in PATTERNS}


def posterior(pattern: Pattern, p: float, m: list[float], u: list[float]) -> float:
    """The probability that a pair with this pattern is a duplicate."""
    duplicate, other = p, 1 - p
    for i in range(len(COMPARED)):
        duplicate *= m[i] if i in pattern else 1 - m[i]
        other *= u[i] if i in pattern else 1 - u[i]
    return duplicate / (duplicate + other) if duplicate + other else 0.0


def match_probabilities(counts: dict[Pattern, int], rounds: int = ROUNDS) -> dict[Pattern, float]:
    """The probability of each pattern that occurs, after ``rounds`` of expectation-maximisation. A class
    left without weight keeps its values."""
    counts = {pattern: n for pattern, n in counts.items() if n}
    p, m, u = 0.1, [0.9] * len(COMPARED), [0.1] * len(COMPARED)

    def shares(weights: dict[Pattern, float], old: list[float]) -> list[float]:
        total = sum(weights.values())
        return [sum(w for q, w in weights.items() if i in q) / total for i in range(len(old))] if total else old

    for _ in range(rounds if counts else 0):
        duplicate = {q: n * posterior(q, p, m, u) for q, n in counts.items()}
        other = {q: n * (1 - posterior(q, p, m, u)) for q, n in counts.items()}
        p, m, u = sum(duplicate.values()) / sum(counts.values()), shares(duplicate, m), shares(other, u)
    return {q: posterior(q, p, m, u) for q in counts}


def find_duplicate_customers(customers: DataFrame, least: float = LEAST_PROBABILITY, most_paired: int = MOST_PAIRED) -> DataFrame:
    """Pairs of customers (``customer_id_a`` below ``customer_id_b``) that are the same person with a
    ``match_probability`` of ``least`` or more, learned from all candidate pairs. The result doesn't depend on
    ``most_paired``."""
    probabilities = {q: v for q, v in match_probabilities(pattern_counts(customers, most_paired)).items() if v >= least}
    if not probabilities:
        return customers.sparkSession.createDataFrame([], "customer_id_a long, customer_id_b long, match_probability double")
    by_code = F.create_map(*[F.lit(v) for q, p in probabilities.items() for v in (sum(1 << i for i in q), p)])
    small, large = _by_block_size(candidates(customers), most_paired)
    found = _listed_pairs(small).where("customer_id_a < customer_id_b")
    if large is not None:
        found = found.unionByName(_joined_pairs(large, list(probabilities)))
    return found.select("customer_id_a", "customer_id_b", by_code[F.col("code")].alias("match_probability")).where(
        F.col("match_probability").isNotNull())


def _joined_pairs(rows: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """Like ``_listed_pairs``, but only pairs that agree on all values of one of the ``patterns`` or more. They are joined
    on the smallest of these sets, each pair once."""
    a, b = (rows.select(*[F.col(c).alias(f"{c}_{side}") for c in rows.columns]) for side in "ab")
    agree = [F.coalesce(F.col(f"{c}_a") == F.col(f"{c}_b"), F.lit(False)) for c in COMPARED]
    agree_on = lambda pattern: reduce(Column.__and__, [agree[i] for i in pattern], F.lit(True))
    smallest = [q for q in patterns if not any(other < q for other in patterns)]
    found = []
    for at, pattern in enumerate(smallest):
        keys = BLOCK + [COMPARED[i] for i in sorted(pattern)]
        conditions = [F.col(f"{k}_a") == F.col(f"{k}_b") for k in keys] + [~agree_on(q) for q in smallest[:at]]
        pairs = a.join(b, reduce(Column.__and__, conditions, F.col("customer_id_a") < F.col("customer_id_b")))
        found.append(pairs.select("customer_id_a", "customer_id_b", _code(agree).alias("code")))
    return reduce(DataFrame.unionByName, found)
