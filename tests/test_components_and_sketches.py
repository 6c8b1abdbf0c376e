"""Components against a brute-force union-find; sketches against exact counts."""

import random

from pyspark.sql import functions as F

from kinlink.operators import components
from kinlink.operators.approx import (
    approx_distinct_emails_per_domain,
    approx_distinct_identities,
    approx_records_per_customer_quantiles,
)
from kinlink.operators.components import component_customer_report, linked_identity_components
from kinlink.operators.resolve import IDENTITY_PARTS

SCHEMA = ("customer_id bigint, std_title string, std_lname string, std_fname string, std_mnames string, "
          "std_addr_lines string, std_post_code string, std_email_id string")


def _customers(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        email = rnd.choice(["", "", f"e{rnd.randint(0, 60)}@x.test", "shared@x.test"])
        addr = rnd.choice([None, f"{rnd.randint(0, 80)} ROAD"])
        pc = rnd.choice([None, "AB1 2CD", "ZZ9 9ZZ"])
        rows.append((i, "MR", "A", "B", None, addr, pc, email))
    return rows


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for r in rows:
        keys = []
        if r[7]:
            keys.append(("E", r[7]))
        if r[5] is not None and r[6] is not None:
            keys.append(("A", r[5], r[6]))
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                owners[k] = r[0]
    comp = {r[0]: find(r[0]) for r in rows}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {cid: (c, sizes[c]) for cid, c in comp.items()}


def test_components_equal_union_find(spark):
    rows = _customers(3)
    got = linked_identity_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == _union_find(rows)


def test_components_with_hot_vertices_equal_union_find(spark):
    # Every vertex counts as hot, so all star and size joins take the broadcast path.
    rows = _customers(8)
    got = linked_identity_components(spark.createDataFrame(rows, SCHEMA), hot_rows=0).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == _union_find(rows)


def test_rounds_end_as_soon_as_components_are_stars(spark, monkeypatch):
    rounds, large_star = [], components._large_star
    monkeypatch.setattr(components, "_large_star", lambda *args: rounds.append(1) or large_star(*args))
    for edges, roots, most in (
        ([(1, 2), (1, 3), (4, 5)], {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}, 0),
        ([(1, 2), (2, 3)], {1: 1, 2: 1, 3: 1}, 1),  # a centre that is a member elsewhere
        ([(1, 3), (2, 3)], {1: 1, 2: 1, 3: 1}, 1),  # a member of two stars
    ):
        rounds.clear()
        found = components.star_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
        assert sorted(map(tuple, found)) == sorted(roots.items()) and len(rounds) == most


def _report_by_hand(rows, link_rows):
    comp = _union_find(rows)
    members = {}
    for r in rows:
        members.setdefault(comp[r[0]][0], []).append(r)
    report = {}
    for root, ms in members.items():
        if len(ms) < 2:
            continue
        emails, addresses = {}, {}
        for r in ms:
            if r[7]:
                emails[r[7]] = emails.get(r[7], 0) + 1
            if r[5] is not None and r[6] is not None:
                addresses[(r[5], r[6])] = addresses.get((r[5], r[6]), 0) + 1
        report[root] = (len(ms), len(emails), sum(n >= 2 for n in emails.values()), len(addresses),
                        sum(n >= 2 for n in addresses.values()), sum(link_rows.get(r[0], 0) for r in ms))
    return report


def test_component_report_equals_brute_force(spark):
    rows = _customers(11)
    rnd = random.Random(4)
    # Some customers have no link rows at all.
    link_rows = {r[0]: rnd.randint(1, 5) for r in rows if rnd.random() > 0.1}
    customers = spark.createDataFrame(rows, SCHEMA)
    counts = spark.createDataFrame(list(link_rows.items()), "customer_id bigint, detail_rows bigint")
    got = component_customer_report(linked_identity_components(customers), customers, counts).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _report_by_hand(rows, link_rows)


def test_identity_estimate_within_five_percent(spark):
    rnd = random.Random(5)
    pick = [None, "", "X", "Y"]
    rows = [tuple(rnd.choice(pick[1:]) + str(rnd.randint(0, 9)) if rnd.random() > 0.3 else rnd.choice(pick)
                  for _ in IDENTITY_PARTS) for _ in range(5000)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in IDENTITY_PARTS))
    exact = df.distinct().count()
    est = approx_distinct_identities(df).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_domain_estimates(spark):
    rows = [(f"u{i}", "big.test") for i in range(3000)] + [(f"v{i % 40}", "small.test") for i in range(500)]
    df = spark.createDataFrame(rows, "std_email_str string, std_email_domain string")
    got = {r[0]: r[1] for r in approx_distinct_emails_per_domain(df).collect()}
    assert got["small.test"] == 40.0
    assert abs(got["big.test"] - 3000) <= 150


def test_quantiles(spark):
    values = [(i, v) for i, v in enumerate([1] * 900 + [2] * 90 + [5] * 9 + [400])]
    df = spark.createDataFrame(values, "customer_id bigint, detail_rows bigint")
    got = {r[0]: r[1] for r in approx_records_per_customer_quantiles(df).collect()}
    assert got == {0.5: 1, 0.9: 1, 0.99: 2, 1.0: 400} or (got[1.0] == 400 and got[0.5] == 1)
    assert df.agg(F.max("detail_rows")).first()[0] == got[1.0]
