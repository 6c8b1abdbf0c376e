r"""Secret scans: known key formats plus windows of high entropy.

Known formats are found by pattern. Beyond them, every long run of key characters
is a candidate: a window slides over it, its character counts change by one
character in and one out, and the Shannon entropy that follows from the counts is
held against the limit of the run's character class (hexadecimal, letters and
digits, or all of base64). Windows above it that touch become one span of kind
``entropy``. Candidates on the allow-list (UUIDs, hosts and paths of web addresses,
digests named as such, words joined by marks) are left alone, as are runs inside a
known format. The user part and the query string of an address are scanned.

Spans are in code points, the end exclusive. A NULL text counts as empty.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: What every match of ASSIGN begins with.
NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
LEAST_VALUE, LEAST_ACCESS = 8, 16

WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Class of a run, with the least bits per character that a window of it must hold.
CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 3.1), (re.compile(r"[A-Za-z0-9]+"), 3.8), (re.compile(r""), 3.9))
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[a-z]+([/_=+-]+[A-Za-z][a-z]*)*[/_=+-]*|[A-Z]?[a-z]+|[A-Z_=-]+|[0-9/+_=-]+"
)
#: What ends a web address, besides the start of another one.
_ENDS = r"""\s"'`,;<>()\[\]{}|\\"""
ADDRESS = re.compile(
    rf"https?://(?P<user>[^{_ENDS}/?#@]*@)?((?!https?://)[^{_ENDS}?])*(?P<query>\?((?!https?://)[^{_ENDS}])*)?", re.IGNORECASE
)
#: The name that a candidate in a query string may begin with.
QUERY_NAME = re.compile(r"[A-Za-z0-9_-]+=")
#: What stands just before a digest that is said to be one.
DIGEST_NAME = re.compile(r"""(sha(1|256|384|512)|md5|integrity)[:=-]\s*["']?""", re.IGNORECASE)

_BITS = [0.0] + [n / WINDOW * math.log2(n / WINDOW) for n in range(1, WINDOW + 1)]


def entropy_windows(run: str, limit: float) -> Iterator[tuple[int, int]]:
    """The spans of ``run`` covered by windows that hold ``limit`` bits per character or more."""
    counts = Counter(run[:WINDOW])
    total, start, end = -sum(_BITS[n] for n in counts.values()), None, 0
    for i in range(len(run) - WINDOW + 1):
        if i:
            out, new = run[i - 1], run[i + WINDOW - 1]
            if out != new:
                for c, step in ((out, -1), (new, 1)):
                    total += _BITS[counts[c]]
                    counts[c] += step
                    total -= _BITS[counts[c]]
        if total >= limit - 1e-9:
            if start is not None and i > end:
                yield start, end
                start = None
            start, end = i if start is None else start, i + WINDOW
    if start is not None:
        yield start, end


def _unknown_runs(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """The candidates outside ``known`` spans, less those on the allow-list. Runs, spans and addresses all
    come in order and are passed once."""
    spans, reach = deque(sorted(known)), 0
    addresses = deque(ADDRESS.finditer(text))
    digests = {m.end() for m in DIGEST_NAME.finditer(text)}
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while spans and spans[0][0] < end:
            reach = max(reach, spans.popleft()[1])
        while addresses and addresses[0].end() <= start:
            addresses.popleft()
        if reach > start or start in digests:
            continue
        if addresses and addresses[0].start() < start:
            address = addresses[0]
            if 0 <= address.start("query") < start:
                name = QUERY_NAME.match(text, start, end)
                start = name.end() if name and end - name.end() >= WINDOW else start
            elif address.end("user") <= start:
                continue  # a host or a path
        if not ALLOWED.fullmatch(text, start, end):
            yield start, end


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of ``KINDS``."""
    text, found = text or "", []
    if NAMES.search(text):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if CANDIDATE.search(text):
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
        for start, end in list(_unknown_runs(text, found)):
            run = text[start:end]
            limit = next(bits for members, bits in CLASSES if members.fullmatch(run) or not members.pattern)
            found += [(start + a, start + b, "entropy") for a, b in entropy_windows(run, limit)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of spans of each known format, ``base_sha256`` (digest
    of the spans of known formats), ``spans`` (all spans) and ``n_entropy``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text)
                n = Counter(kind for _, _, kind in spans)
                base = _joined([x for x in spans if x[2] != "entropy"])
                rows.append((n["assign"], n["access"], n["hex"], hashlib.sha256(base.encode()).hexdigest(), _joined(spans), n["entropy"]))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long"
    )
