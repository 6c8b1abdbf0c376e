"""Comparison helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb

VIEWS = ("accounts", "locations", "contacts", "email_exclusions", "customer_history")


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual != expected:
        extra = list((actual - expected).items())[:3]
        missing = list((expected - actual).items())[:3]
        raise AssertionError(
            f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected;\n"
            f"  unexpected: {extra}\n  missing: {missing}"
        )
