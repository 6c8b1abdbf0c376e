"""Text rules for names, addresses and emails as native Spark expressions.

Each rule returns a ``Column`` so it compiles into whole-stage generated code
instead of a per-row Python call. NULL input gives NULL output everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the text rule deletes from names and addresses (a comma is
# replaced by a space instead).
TEXT_DELETED_CHARS = ".*'\"/!"
# Characters the email rule deletes from both halves of an address.
EMAIL_DELETED_CHARS = ",*'\""
# Characters ignored when deciding whether an email local part is numeric.
NUMERIC_IGNORED_CHARS = ".,*\"-_!"

# Whitespace that Python's str.strip() removes: tab to carriage return,
# U+001C-U+001F, U+0085 and the Unicode space separators (categories Zs, Zl, Zp).
OUTER_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Strip all outer whitespace the way Python's ``str.strip()`` does.

    ``btrim`` with an explicit character set inspects only the two ends of the
    text, unlike a regular expression, which scans all of it."""
    return F.btrim(_col(c), F.lit(OUTER_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """The text rule for names and addresses.

    Commas become spaces, the characters ``. * ' " / !`` are deleted, then outer
    whitespace is stripped. Inner spaces, ``-`` and ``;`` stay and inner runs of
    spaces are not collapsed. The rule is idempotent.
    """
    return strip_whitespace(F.translate(_col(c), "," + TEXT_DELETED_CHARS, " "))


def upper_trim(c: Column | str) -> Column:
    """Upper-case with full Unicode mapping (ß becomes SS), then trim spaces."""
    return F.trim(F.upper(_col(c)))


def normalize_email(c: Column | str) -> Column:
    """Trim U+0020 spaces and lower-case with full Unicode mapping."""
    return F.lower(F.trim(_col(c)))


def email_local_part(c: Column | str) -> Column:
    """First '@'-separated piece, trimmed; the whole text if there is no '@'."""
    return F.trim(F.get(F.split(_col(c), "@"), 0))


def email_domain(c: Column | str) -> Column:
    """Second '@'-separated piece, trimmed; NULL without '@'. Later pieces are dropped."""
    return F.trim(F.get(F.split(_col(c), "@"), 1))


def clean_email_part(c: Column | str) -> Column:
    """The email rule: delete ``, * ' "``; nothing is trimmed afterwards."""
    return F.translate(_col(c), EMAIL_DELETED_CHARS, "")


def is_numeric_local(c: Column | str) -> Column:
    """True when the text, without ``. , * " - _ !``, is non-empty ASCII digits."""
    return F.translate(_col(c), NUMERIC_IGNORED_CHARS, "").rlike(r"^[0-9]+\z")
