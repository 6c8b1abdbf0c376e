"""Token counts by the counting machine, against plain merging and the public library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from kinlink.llm import token_counts
from kinlink.llm.counting_machine import CountingMachine

SCHEMA = "doc_id long, text string, n_tokens string"  # the last column's name clashes with a result
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merged_size(ranks, data):
    """The number of tokens after joining the neighbours of lowest rank until none can be joined."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while True:
        joins = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not joins:
            return len(parts)
        i = min(joins)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@pytest.mark.parametrize("max_states", [1, 3, 50_000])
def test_counts_equal_plain_merging(max_states):
    pick = random.Random(5)
    for _ in range(30):
        ranks = {b"a": 0, b"b": 1, b"c": 2}
        while len(ranks) < 14:  # every new token joins two that exist, as merge rules do
            a, b = pick.choices(list(ranks), k=2)
            if merged_size(ranks, a + b) == 2:
                ranks.setdefault(a + b, len(ranks))
        machine = CountingMachine(ranks, max_states)
        for _ in range(40):
            data = bytes(pick.choices(b"abc", k=pick.randrange(25)))
            assert machine.count(data) == merged_size(ranks, data), (ranks, data)


def test_neighbours_are_compared_only_where_tokens_compete():
    machine = CountingMachine({b"a": 0, b"b": 1, b"c": 2, b"ab": 3})
    assert machine.count(b"cbacbbca") == 8 and not machine.tokens.arcs
    assert machine.count(b"cabab") == 3 and machine.tokens.arcs


def test_table_of_counts(spark):
    texts = {
        1: None, 2: "", 3: " ", 4: "don't  stop\n\nnow ", 5: "naïve 日本語 🙂", 6: "x" * 20_000, 7: "word " * 1024, 8: "word " * 1023 + "word",
        9: "a long text, 12 " * 20_000,
    }
    rows = [(i, t, "given") for i, t in texts.items()]
    found = token_counts.count_tokens(spark.createDataFrame(rows + rows[3:4], SCHEMA), PATH).collect()
    assert len(found) == len(rows) + 1
    tokenizer = Tokenizer.from_file(PATH)
    for r in found:
        text = texts[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1024)


def test_table_without_rows(spark):
    found = token_counts.count_tokens(spark.createDataFrame([], SCHEMA), PATH)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"] and found.count() == 0
