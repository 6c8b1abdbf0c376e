"""Match Rating Approach codex as a native column expression.

The codex of a text: upper-case it, remove U+0020 spaces, collapse each run of
one repeated character to a single character, delete every A, E, I, O and U
except in first position, and if more than six characters remain keep the
first three and the last three. Any other character counts as a consonant.
So BYRNE gives BYRN, LLOYD gives LYD and TATE gives TT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_rating_codex(c: Column | str) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    s = F.replace(F.upper(s), F.lit(" "), F.lit(""))
    s = F.regexp_replace(s, r"(?s)(.)\1+", "$1")
    s = F.regexp_replace(s, r"(?<!^)[AEIOU]", "")
    return F.when(F.length(s) > 6, F.concat(F.substring(s, 1, 3), F.substring(s, -3, 3))).otherwise(s)
