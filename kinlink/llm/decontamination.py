"""Training documents that contain passages of benchmark items.

A passage is found by winnowing. Of the grams in every row of successive ones only that
with the smallest hash is kept, as a fingerprint. A text and an item that share a whole
window of words see the same grams there and keep the same one, so that no shared window
is missed, though only some of the grams are looked up. Fingerprints that a document
shares with an item are then extended to the windows around them.

The items are the smaller side. Their fingerprints and windows are indexed in blocks of
bounded size, and the index is sent to the documents: these are never shuffled, however
many of them share a passage.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bpe import WordCache
from kinlink.llm.text import LOWER, UPPER

#: Words that a document and an item must share in a row.
WINDOW = 10
#: Characters of item text that are indexed at once; the index takes about eight times as many bytes.
BLOCK_CHARS = 32_000_000
#: A word is a run of digits, letters and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_LOWER = str.maketrans(UPPER, LOWER)
#: Multiplier of the gram hashes: odd, so that every word counts modulo 2**64.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _word_hash(word: str) -> int:
    lowered = word.translate(_TO_LOWER).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(lowered, digest_size=8).digest(), "little")


class Hasher:
    """Hashes of the words of a text, with A-Z read as a-z."""

    def __init__(self):
        self.known = WordCache(_word_hash)

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORD.findall(text or "")
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


def gram_size(window: int) -> int:
    """Words in a gram. Two grams, at both ends, cover a window."""
    return (window + 1) // 2


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out *= _FACTOR
        out += words[i : i + count]
    return out


def winnow(every: np.ndarray, width: int) -> np.ndarray:
    """The places of the grams that are smallest among ``width`` in a row (the first of equal ones)."""
    if len(every) < width:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(every, width).argmin(axis=1)
    least += np.arange(len(least))
    return least[np.diff(least, prepend=-1) > 0]


#: Per length of a window: the fingerprints; and of all windows the first gram, the last gram and the item's number.
Index = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def index_items(texts: Iterable[str | None], window: int = WINDOW) -> Index:
    """The fingerprints and windows of benchmark items, which are numbered from 0."""
    hasher, parts = Hasher(), {}
    for number, text in enumerate(texts):
        words = hasher(text)
        if length := min(window, len(words)):
            size = gram_size(length)
            every = grams(words, size)
            count = len(words) - length + 1
            prints, *windows = parts.setdefault(length, ([], [], [], []))
            prints.append(every[winnow(every, length - size + 1)])
            for column, values in zip(windows, (every[:count], every[length - size :], np.full(count, number))):
                column.append(values)
    index = {}
    for length, columns in parts.items():
        prints, first, last, owner = map(np.concatenate, columns)
        order = np.argsort(first, kind="stable")
        index[length] = np.unique(prints), first[order], last[order], owner[order].astype(np.int32)
    return index


def search(index: Index, words: np.ndarray) -> tuple[list[int], list[int]]:
    """The places of the words inside windows of items, and the numbers of these items."""
    places, owners = set(), set()
    for length, (prints, first, last, owner) in index.items():
        size = gram_size(length)
        every, reach = grams(words, size), length - size
        kept = winnow(every, reach + 1)
        found = every[kept]
        shared = kept[prints[np.searchsorted(prints[:-1], found)] == found]
        # Extend: a window that holds the gram starts at most ``reach`` words before it.
        starts = {s for p in shared.tolist() for s in range(max(0, p - reach), min(p, len(words) - length) + 1)}
        for start in starts:
            low, high = np.searchsorted(first, every[start]), np.searchsorted(first, every[start], "right")
            same = owner[low:high][last[low:high] == every[start + reach]]
            if len(same):
                places.update(range(start, start + length))
                owners.update(same.tolist())
    return sorted(places), sorted(owners)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``block_chars``; at least one block, which may be empty."""
    block, size, blocks = [], 0, 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(text or "") > block_chars:
            yield block
            block, size, blocks = [], 0, blocks + 1
        block.append((item, text))
        size += len(text or "")
    if block or not blocks:
        yield block


def _search(docs: DataFrame, block: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """Per row: ``row``, ``doc_id``, ``n_words``, ``places`` of hit words and ``items`` found."""
    ids = [item for item, _ in block]
    sent = docs.sparkSession.sparkContext.broadcast((ids, index_items((text for _, text in block), window)))

    @F.pandas_udf("n_words long, places array<int>, items array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, (ids, index) = Hasher(), sent.value
        for texts in batches:
            rows = []
            for text in texts:
                words = hasher(text)
                places, owners = search(index, words)
                rows.append((len(words), places, list({ids[o] for o in owners} - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "places", "items"])

    return docs.select("row", "doc_id", found("text").alias("found")).select("row", "doc_id", "found.*")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a run of ``window``
    words that an item has too), ``n_items`` (such items), ``items_sha256`` (of their ids as
    strings, sorted and joined by commas) and ``contaminated`` (any word hit).

    An item with fewer words is looked for as a whole. A NULL or empty text has no words, and an
    item without words is never found. Items with equal ids count once; one without an id
    marks words but isn't counted. Without any items nothing is hit."""
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    blocks = [_search(docs, block, window) for block in _blocks(benchmark, block_chars)]
    found = blocks[0]
    if len(blocks) > 1:  # a word can be hit in several blocks
        for other in blocks[1:]:
            found = found.unionByName(other)
        merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("places", "items")]
        found = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *merged)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("places") > 0).alias("contaminated"),
    )
