"""Duplicate customers and match-rule quality against comparisons of all pairs. All people are made up."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kinlink.operators import duplicates as du
from kinlink.operators.pairs import count_agreeing_pairs
from kinlink.operators.rule_quality import RULES, compare_match_rules

CUSTOMER = "customer_id long, std_lname string, std_post_code string, " + ", ".join(f"{c} string" for c in du.COMPARED)
LABELLED = ("data_source string, user_id string, upr_title string, upr_lname string, upr_fname string, upr_mname string, "
            "std_addr_lines string, std_post_code string, name_str_mri string, std_email_id string")


def people(rng, n):
    pick = lambda *values: rng.choice(values)
    return [(i, pick("LEE", "LEE", "KAY", "", None), pick("A1", "B2", "", None), pick("MR", "DR", None), pick("JO", "JON", "ANN"),
             pick("", None, "B"), pick("1 ROAD", "2 ROAD", "3 ROAD"), pick("", "a@x.test", "b@x.test", "c@x.test")) for i in range(n)]


def expected_matches(rows, least):
    """Expectation-maximisation over the list of all candidate pairs."""
    known = lambda v: v not in (None, "")
    pairs = {}
    for a, b in combinations(rows, 2):
        if known(a[1]) and known(a[2]) and a[1:3] == b[1:3]:
            pairs[a[0], b[0]] = [known(x) and x == y for x, y in zip(a[3:], b[3:])]
    p, m, u = 0.1, [0.9] * 5, [0.1] * 5

    def weight(agree):
        one, two = p, 1 - p
        for same, mi, ui in zip(agree, m, u):
            one *= mi if same else 1 - mi
            two *= ui if same else 1 - ui
        return one / (one + two)

    for _ in range(20):
        w = {k: weight(agree) for k, agree in pairs.items()}
        one = sum(w.values())
        two = len(w) - one
        p, m, u = (one / len(w), [sum(w[k] for k in pairs if pairs[k][i]) / one for i in range(5)],
                   [sum(1 - w[k] for k in pairs if pairs[k][i]) / two for i in range(5)])
    return {k: weight(agree) for k, agree in pairs.items() if weight(agree) >= least}


@pytest.mark.parametrize("seed, least", [(1, 0.95), (2, 0.5), (3, 0.0)])
def test_matches_equal_a_model_of_all_pairs(spark, seed, least):
    rows = people(random.Random(seed), 70)
    found = du.find_duplicate_customers(spark.createDataFrame(rows, CUSTOMER), least).collect()
    got = {(r.customer_id_a, r.customer_id_b): r.match_probability for r in found}
    expected = expected_matches(rows, least)
    assert len(found) == len(got) and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)


def test_a_block_of_many_customers_is_only_counted(spark):
    n = 100_000
    rows = spark.range(n).select(F.col("id").alias("customer_id"), F.lit("LEE").alias("std_lname"), F.lit("A1").alias("std_post_code"),
                                 *[F.concat(F.lit(c), (F.col("id") % (i + 2)).cast("string")).alias(c) for i, c in enumerate(du.COMPARED)])
    counts = du.pattern_counts(rows)
    assert sum(counts.values()) == n * (n - 1) // 2 and min(counts.values()) >= 0


@pytest.mark.parametrize("most_paired", [0, 9])
def test_large_blocks_are_matched_like_small_ones(spark, most_paired):
    rows = people(random.Random(5), 70)
    customers = spark.createDataFrame(rows, CUSTOMER)
    assert du.pattern_counts(customers, most_paired) == du.pattern_counts(customers)
    found, expected = (du.find_duplicate_customers(customers, 0.5, most) for most in (most_paired, du.MOST_PAIRED))
    assert sorted(found.collect()) == sorted(expected.collect())


def test_no_candidates(spark):
    assert du.find_duplicate_customers(spark.createDataFrame([(1, "LEE", "A1", *[None] * 5), (2, None, "A1", *["x"] * 5)], CUSTOMER)).count() == 0


def test_rule_quality_equals_all_pairs(spark):
    rng = random.Random(9)
    pick = lambda *values: rng.choice(values)
    rows = [(pick("WEB", "APP"), pick("1", "2", "3"), "MR", pick("LEE", "KAY"), pick("JO", "JON"), pick(None, "", "B"), pick("1 ROAD", "2 ROAD"),
             pick("A1", "B2"), pick("L", "K"), pick("", "a@x.test", "b@x.test")) for _ in range(120)]
    columns = [c.split(" ")[0] for c in LABELLED.split(", ")]
    records = [dict(zip(columns, r)) for r in rows]
    pairs = [(a, b) for a, b in combinations(records, 2) if a["data_source"] == b["data_source"]]
    true = sum(a["user_id"] == b["user_id"] for a, b in pairs)
    for r in compare_match_rules(spark.createDataFrame(rows, LABELLED)).collect():
        keys = RULES[r.rule]
        predicted = [a["user_id"] == b["user_id"] for a, b in pairs
                     if all(a[k] == b[k] for k in keys) and (r.rule != "email" or a["std_email_id"])]
        assert (r.true_pairs, r.predicted_pairs, r.correct_pairs) == (true, len(predicted), sum(predicted))
        assert (r.precision, r.recall) == (pytest.approx(sum(predicted) / len(predicted)), pytest.approx(sum(predicted) / true))


def test_rules_without_rows(spark):
    rows = compare_match_rules(spark.createDataFrame([], LABELLED)).collect()
    assert {(r.rule, r.true_pairs, r.predicted_pairs, r.precision, r.recall) for r in rows} == {(rule, 0, 0, None, None) for rule in RULES}


def test_large_blocks_are_shuffled_once_for_all_sets_of_values(spark, monkeypatch):
    rows = spark.createDataFrame(people(random.Random(5), 60), CUSTOMER)
    plans = []

    def counted(groups, keys, by, weight):
        plans.append(groups.groupBy(*by, *keys).count()._jdf.queryExecution().executedPlan().toString())
        return count_agreeing_pairs(groups, keys, by, weight)

    monkeypatch.setattr(du, "count_agreeing_pairs", counted)
    du.pattern_counts(rows, most_paired=2)
    assert [plan.split("Initial Plan")[-1].count("Exchange hashpartitioning(std_lname") for plan in plans] == [1]
    assert "hashpartitioning(agreed" not in plans[0]
