"""Cleaning rules against written-out examples."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from kinlink.functions import (
    clean_email_part,
    clean_text,
    email_domain,
    email_local_part,
    is_numeric_local,
    match_rating_codex,
    normalize_email,
)

ALPHABET = string.ascii_letters + string.digits + " \t\n,.*'\"/!-;@_  \u0085ßéł’"


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr("s")).collect()]


def test_text_rule_examples(spark):
    pairs = {
        "St. John's": "St Johns", " a,b ": "a b", ",a,": "a", "12/14 High St.": "1214 High St", "*\"!": "", "": "",
        "O’Neil": "O’Neil", "a - b;c": "a - b;c", "\tx\n": "x", "a,,b": "a  b",
    }
    assert _apply(spark, list(pairs), clean_text) == list(pairs.values())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=50, max_size=50))
def test_text_rule_is_idempotent(spark, values):
    got = _apply(spark, values, clean_text)
    assert _apply(spark, got, clean_text) == got


def test_numeric_flag_examples(spark):
    pairs = {"0123": True, "0.1-2_3*4,5!": True, "12a": False, "": False, "-": False, "1 2": False, "１２": False, "1/2": False, '"7"': True}
    assert _apply(spark, list(pairs), is_numeric_local) == list(pairs.values())


def test_null_stays_null(spark):
    for rule in (clean_text, clean_email_part, normalize_email, email_local_part, email_domain, is_numeric_local):
        assert _apply(spark, [None], rule) == [None]


def test_email_pieces(spark):
    values = ["a@b@c", "a@", "@", "abc", "", " A @ B "]
    assert _apply(spark, values, email_local_part) == ["a", "a", "", "abc", "", "A"]
    assert _apply(spark, values, email_domain) == ["b", "", "", None, None, "B"]
    assert _apply(spark, ["x*y,z'q\"@w .c"], clean_email_part) == ["xyzq@w .c"]
    assert _apply(spark, [" \tMiXeD@Ex.COM  "], normalize_email) == ["\tmixed@ex.com"]


def test_codex_examples(spark):
    words = ["BYRNE", "LLOYD", "TATE", "MRJOHNSMITHJ", "CATHERINE", "AARON", "", "MR JOHN"]
    assert _apply(spark, words, match_rating_codex) == ["BYRN", "LYD", "TT", "MRJTHJ", "CTHRN", "ARN", "", "MRJHN"]


def test_upper_uses_full_unicode_mapping(spark):
    from pyspark.sql import functions as F
    assert _apply(spark, ["straße"], lambda c: clean_text(F.upper(c))) == ["STRASSE"]


def test_outer_whitespace_is_pythons_whitespace():
    from kinlink.functions.text import OUTER_WHITESPACE
    assert set(OUTER_WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}
