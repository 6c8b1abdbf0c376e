"""Benchmark passages in documents against a comparison of all windows. All texts are made up."""

import hashlib
import random
import re

import pytest

from kinlink.llm.decontamination import benchmark_overlaps

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(docs, items, window):
    words = lambda t: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    owners = {}
    for item, text in items:
        have = words(text)
        size = min(window, len(have))
        for k in range(len(have) - size + 1 if have else 0):
            owners.setdefault(tuple(have[k : k + size]), set()).add(item)
    out = []
    for doc, text, _ in docs:
        have, hit, found = words(text), set(), set()
        for size in range(1, window + 1):
            for k in range(len(have) - size + 1):
                if same := owners.get(tuple(have[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= same
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(have), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    vocabulary = ["Blue", "sky", "the", "of", "naïve", "日本", "x1", "7"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([12, 15, 30]))) for i in range(25)]
    items += [(100, "Only three words?"), (101, "single"), (102, ""), (103, None), (None, text(20)), (7, text(14)), (3, items[3][1])]
    docs = [(None, None, "a"), (1, "", "b"), (2, "--- !", None), (2, "--- !", None), (3, "one SINGLE word", "c")]
    for i in range(4, 90):
        parts = [text(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split(" ")
            start = rng.randrange(len(words))
            parts += [", ".join(words[start : start + rng.randrange(8, 14)]).upper(), text(rng.randrange(9))]
        docs.append((i, "\n".join(parts), "d"))
    docs.append((90, " ".join(["sky the"] * 60_000) + " only THREE words", "e"))
    return docs, items


@pytest.mark.parametrize("window, block_chars", [(10, 1_000_000), (10, 400), (4, 1_000_000), (1, 1_000_000)])
def test_every_shared_window_is_found(spark, tables, window, block_chars):
    docs, items = tables
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string, places string"),
                               spark.createDataFrame(items, "item_id long, text string"), window, block_chars)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(docs, items, window)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string, row string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlaps(docs, none).where("contaminated or n_items > 0").count() == 0
    assert benchmark_overlaps(docs.limit(0), none).count() == 0
