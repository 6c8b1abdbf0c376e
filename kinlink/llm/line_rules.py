r"""Line-first cleaning with document verdicts.

Every line of a text (split at ``\n``) is judged on its own:

* punctuation: a line of more than eight words must hold a sentence mark, and at
  most a quarter of its words may carry a run of marks such as ``!!`` or ``$$$``;
* navigation: it must not consist of short items between bars or arrows;
* boilerplate: notices about cookies, scripts, rights or terms must not make up most
  of it. A notice is the sentence around such a phrase, up to ``NOTICE_WORDS`` words.

Failing lines are removed first. Then the document is judged by what is left of it. It is
rejected when the removed lines held more than ``MAX_LOST`` percent of its word characters,
or when a base rule fails, for the whole text or for what is left: fewer than ``MIN_WORDS``
words, or more than ``MAX_REPEATED`` percent of the words inside repeated runs of eight
words. Lines without a word are ignored. A NULL text has no words and fails.

Windows of eight words are compared by a 64-bit hash within one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlink.llm.text import WHITE_SPACE, whole_text, words

MIN_WORDS = 20
MAX_REPEATED = 30
MAX_LOST = 60
WINDOW = 8
NOTICE_WORDS = 40
SYMBOLS = "#*$%&|<>"

#: A sentence mark at the end of a word, closing quotes or brackets after it allowed.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*(\s|$)"""
#: A word that ends in a run of marks.
MARKED_WORD = r"[!?#*$%&]{2,}(?=\s|$)"
#: Between menu items.
SEPARATOR = r"\s[|»›>•·]\s"
#: Notices that are no part of a text.
BOILERPLATE = (
    r"(?i)\b(accept (all )?cookies|we use cookies|cookie policy|enable javascript|all rights reserved|"
    r"terms of (use|service)|privacy policy|sign up for our newsletter|lorem ipsum)\b"
)


#: Between two sentences.
SENTENCE_GAP = r"""(?<=[.!?…]["'”’»)\]]{0,3})[\x20\x09-\x0D]+|(?<=[。！？])"""


def _n_words(text: Column) -> Column:
    return F.size(F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+"))


def _notice_words(line: Column) -> Column:
    """How many words of a line belong to notices."""
    return F.aggregate(
        F.filter(F.split(line, SENTENCE_GAP), lambda x: x.rlike(BOILERPLATE)),
        F.lit(0),
        lambda a, x: a + F.least(_n_words(x), F.regexp_count(x, F.lit(BOILERPLATE)) * NOTICE_WORDS),
    )


def line_fails(line: Column) -> Column:
    """Whether one line breaks a punctuation, navigation or boilerplate rule."""
    n = _n_words(line)
    unpunctuated = ~line.rlike(SENTENCE_END) & (n > 8)
    marked = F.regexp_count(line, F.lit(MARKED_WORD)) * 4 > n
    navigation = F.regexp_count(line, F.lit(SEPARATOR)) * 4 > n
    return unpunctuated | marked | navigation | (line.rlike(BOILERPLATE) & (_notice_words(line) * 2 > n))


def _visible(text: Column) -> Column:
    return F.length(F.translate(text, WHITE_SPACE, ""))


def clean_text(text: Column) -> Column:
    r"""The text without its failing lines, joined by ``\n`` again."""
    return F.array_join(
        F.filter(F.split(text, "\n"), lambda x: (_visible(x) == 0) | ~line_fails(x)), "\n"
    )


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # An array of one element binds the sorted array to a name, so it is made once.
    return F.get(F.transform(F.array(ordered), lambda s: _covered(_repeated_starts(s))), F.lit(0))


def _repeated_starts(s: Column) -> Column:
    same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
    return F.array_sort(
        F.transform(
            F.filter(s, lambda x, j: same(x, j + 1) | same(x, j - 1)),
            lambda x: x["i"],
        )
    )


def _covered(starts: Column) -> Column:
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, x: F.struct(
            (x + WINDOW).alias("end"), (a["total"] + x + WINDOW - F.greatest(x, a["end"])).alias("total")
        ),
        lambda a: a["total"],
    )


def _windows(hashes: Column) -> Column:
    """A hash of every window of words."""
    return F.when(
        F.size(hashes) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _repeats(windows: Column) -> Column:
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_repeated_words(windows))


def _base_fails(n_words: str, n_repeat_words: str) -> Column:
    repeated = F.col(n_repeat_words).cast("bigint") * 100 > F.col(n_words).cast("bigint") * MAX_REPEATED
    return (F.col(n_words) < MIN_WORDS) | repeated


def line_quality(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts over the whole text, ``base_failed``, ``kept``,
    ``lost_chars`` (word characters in removed lines) and ``text``, what is left without these lines."""
    text, lines, left = F.col("text"), F.col("lines"), F.col("left")
    hashes = lambda t: F.transform(words(t), lambda w: F.xxhash64(w))
    counted = (
        docs.select("doc_id", whole_text(text).alias("text"))
        .withColumn("left", clean_text(text))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: _visible(x) > 0))
        .withColumn("word_hashes", hashes(text))
        # Most texts lose no line; their words needn't be looked at again.
        .withColumn("left_hashes", F.when(left != text, hashes(left)))
        .select(
            "doc_id",
            "left",
            F.size("word_hashes").alias("n_words"),
            F.size("left_hashes").alias("n_left"),
            _visible(text).alias("word_chars"),
            (_visible(text) - _visible(left)).alias("lost_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _windows(F.col("word_hashes")).alias("windows"),
            F.when(F.col("left_hashes").isNotNull(), _windows(F.col("left_hashes"))).alias("left_windows"),
        )
        .withColumn("n_repeat_words", _repeats(F.col("windows")))
        .withColumn("n_repeat_left", F.when(F.col("left_windows").isNotNull(), _repeats(F.col("left_windows"))))
    )
    failed = _base_fails("n_words", "n_repeat_words")
    left_fails = F.col("left_windows").isNotNull() & _base_fails("n_left", "n_repeat_left")
    lost = F.col("lost_chars").cast("bigint") * 100 > F.col("word_chars").cast("bigint") * MAX_LOST
    return counted.select(
        "doc_id",
        *[F.col(c).cast("bigint") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & ~lost & ~left_fails).alias("kept"),
        F.col("lost_chars").cast("bigint"),
        left.alias("text"),
    )
