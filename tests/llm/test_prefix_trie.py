"""The prefix trie against a direct construction. All conversations are made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from kinlink.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        whole = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
        ends[whole].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [totals[child] for child in children[node]]
        totals[node] = (sum(n for n, _ in below) or 1, saved + sum(s for _, s in below))
    return sorted(
        (members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), *totals[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def trie(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in pt.prefix_trie(table).collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    out = []
    for c in [*range(0, 40), *range(105, 160), *range(200, 210), 900]:
        for t in range(rng.choice([1, 1, 2, 3, 5, 8, 9])):
            out.append((c, t, "user" if t % 2 == 0 else "assistant", rng.choice(["Hi", "Yes, é", "no", ""])))
    out += [(201, t, "user", "again") for t in range(70)]
    out += [(200, None, None, None), (200, 1, "user", "tie"), (200, 1, "user", "a tie"), (3, 0, "user", None), (3, 0, "user", None),
            (None, 0, "user", "lost")]
    return out


def test_matches_direct_construction(spark, rows):
    assert trie(spark, rows) == brute_force(rows)


def test_long_conversations_are_named_in_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(pt, "BLOCK_BITS", 2)
    monkeypatch.setattr(pt, "IDS_BITS", 1)
    assert trie(spark, rows) == brute_force(rows)


def test_small_tables(spark):
    assert trie(spark, []) == []
    turnless = [(105, 0, "user", "dropped")]  # its group's first conversation doesn't exist
    assert trie(spark, turnless) == brute_force(turnless)
