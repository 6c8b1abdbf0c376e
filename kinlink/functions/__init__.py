"""Column-expression rules shared by the operators (no Python UDFs)."""

from kinlink.functions.text import (
    clean_email_part,
    clean_text,
    email_domain,
    email_local_part,
    is_numeric_local,
    normalize_email,
    strip_whitespace,
    trim_spaces,
    upper_trim,
)
from kinlink.functions.codex import match_rating_codex

__all__ = [
    "clean_email_part",
    "clean_text",
    "email_domain",
    "email_local_part",
    "is_numeric_local",
    "match_rating_codex",
    "normalize_email",
    "strip_whitespace",
    "trim_spaces",
    "upper_trim",
]
