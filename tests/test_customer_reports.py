"""Persons, users' histories, link changes, file accounts and address spellings on small tables. All people and
addresses are made up."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from kinlink.operators.address_variants import canonicalize_addresses
from kinlink.operators.persons import merge_persons, person_crosswalk
from kinlink.operators.resolve import CUSTOMER_PARTS
from kinlink.operators.user_history import PROFILE, source_user_history
from kinlink.plans import jobs
from kinlink.plans.link_changes import _links, link_changes
from kinlink.sources.tables import SourceTables
from tests.conftest import data_root
from tests.fixtures import golden_tables


def test_versions_follow_file_times(spark):
    rows = [("WEB", "u1", t, line, "f", *["MR", "LEE", "JO", middle, "1 ROAD", "A1"]) for t, line, middle in [
        ("2", 5, None), ("1", 5, None), ("3", 2, "B"), ("3", 9, None), ("4", 1, "B"), ("4", 1, None), ("5", 1, "B"), ("7", 1, None)]]
    rows += [("APP", "u1", "1", 1, "f", *["MR"] * 6), ("WEB", None, "1", 1, "f", *["MR"] * 6)]
    schema = "dl_file_prefix string, user_id string, dl_file_timestamp string, dl_line_no long, dl_filename string, " + ", ".join(f"{c} string" for c in PROFILE)
    found = source_user_history(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.dl_file_prefix, r.valid_from, r.valid_to or "", r.upr_mname or "") for r in found) == [
        ("APP", "1", "", "MR"), ("WEB", "1", "4", ""), ("WEB", "4", "7", "B"), ("WEB", "7", "", "")]


def test_a_person_takes_the_best_supported_values(spark):
    people = [(1, "MR", "LEE", "JO", None, "1 ROAD", "A1", ""), (2, "MR", "LEE", "JON", "", "2 ROAD", "A1", "a@x.test"),
              (3, "DR", "LEE", "JON", None, "1 ROAD", "A1", "b@x.test"), (9, None, None, None, None, None, None, "")]
    customers = spark.createDataFrame(people, "customer_id long, " + ", ".join(f"{c} string" for c in CUSTOMER_PARTS))
    pairs = spark.createDataFrame([(2, 3), (1, 2)], "customer_id_a long, customer_id_b long")
    counts = spark.createDataFrame([(1, 5), (2, 3), (3, 3), (9, 1)], "customer_id long, detail_rows long")
    crosswalk = person_crosswalk(customers, pairs)
    assert {tuple(r) for r in crosswalk.collect()} == {(1, 1), (2, 1), (3, 1), (9, 9)}
    found = merge_persons(customers, crosswalk, counts).select("person_id", "member_count", "detail_rows", *CUSTOMER_PARTS).collect()
    assert {tuple(r) for r in found} == {(1, 3, 11, "MR", "LEE", "JON", None, "1 ROAD", "A1", "b@x.test"), (9, 1, 1, *[None] * 6, "")}


@pytest.mark.parametrize("folder, since", [("sf0.001", (2026, 3, 1)), ("odd", (2025, 8, 1))])
def test_changes_turn_the_old_links_into_the_new(spark, folder, since):
    tables, since = SourceTables.from_dir(spark, str(data_root() / folder)), datetime(*since, tzinfo=timezone.utc)
    early = lambda df: df.where(F.col("dl_loaded_at") < F.lit(since))
    count = lambda df: Counter(tuple(r) for r in df.drop("step").collect())
    after = count(_links(tables, 0))
    before = count(_links(SourceTables(early(tables.accounts), early(tables.locations), early(tables.contacts), tables.email_exclusions), 0))
    changes = link_changes(tables, since).collect()
    assert "added" in {r.change for r in changes} and len({tuple(r)[:-2] for r in changes}) == len(changes)
    for r in changes:
        before[tuple(r)[:-2]] += r.row_count if r.change == "added" else -r.row_count
    assert +before == after and min(before.values()) >= 0


def test_every_delivered_row_is_accounted_for(spark, scratch):
    tables = golden_tables(spark)
    for name in ("accounts", "locations", "contacts", "email_exclusions"):
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    found = {r.source_table: tuple(r)[2:] for r in jobs.reconcile_delivered_files(spark, str(scratch)).collect()}
    assert found == {"accounts": (13, 1, 1, 1, 10), "locations": (13, 2, 0, 1, 10), "contacts": (14, 4, 0, 0, 10)}
    for r in jobs.reconcile_delivered_files(spark, str(data_root() / "odd")).collect():
        assert r.total_rows == sum(tuple(r)[3:]) and min(tuple(r)[3:]) >= 0


def canonical(rows):
    counts, words = Counter(rows), {a: set(re.split(r"\s+", a[1])) - {""} for a in set(rows)}
    numbers = {a: {w for w in words[a] if re.search("[0-9]", w)} for a in words}
    root = {a: a for a in words}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a in words:
        for b in words:
            if (a[0].replace(" ", "") == b[0].replace(" ", "") and numbers[a] and numbers[a] == numbers[b]
                    and 2 * len(words[a] & words[b]) > min(len(words[a]), len(words[b]))):
                root[find(a)] = find(b)
    groups = defaultdict(list)
    for a in words:
        groups[find(a)].append(a)
    best = {a: max(groups[find(a)], key=lambda x: (counts[x], x[1], x[0])) for a in words}
    return {(*a, counts[a], *best[a]) for a in words}


def spellings(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ROAD", "RD", "HIGH", "LOW", "FLAT", "MILL", "TOWN", "UK", "É"] + [f"NOTE{chr(65 + i)}" for i in range(12)])
    rows = []
    for _ in range(250):
        parts = [rng.choice(["1", "2", "1 2"] if rng.random() < 0.9 else [""])] + [word() for _ in range(rng.randrange(1, 9))]
        rng.shuffle(parts)
        rows.append((rng.choice(["A1 1AA", "A11AA", "B2"]), rng.choice([" ", "  ", " "]).join(parts)))
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_spellings_are_grouped_like_all_pairs(spark, seed):
    rows = spellings(seed)
    found = canonicalize_addresses(spark.createDataFrame(rows, "std_post_code string, std_addr_lines string")).collect()
    assert len(found) == len(set(rows)) and {tuple(r) for r in found} == canonical(rows)


@pytest.mark.parametrize("most_compared", [0, 70])
def test_spellings_of_large_blocks_are_grouped_like_all_pairs(spark, most_compared):
    rows = spellings(9)
    found = canonicalize_addresses(spark.createDataFrame(rows, "std_post_code string, std_addr_lines string"), most_compared).collect()
    assert len(found) == len(set(rows)) and {tuple(r) for r in found} == canonical(rows)
