"""Token counts of whole texts, without making the tokens.

A tokenizer file (byte-level BPE in JSON) is compiled into the machine of ``counting_machine``,
whose arcs carry token counts. It reads each new word once, and the word's count is kept. A long
text is cut into chunks of fixed size. What a chunk does depends on the state in which it is
entered, that is on the piece left open before it; but only up to the first blank after a visible
character, where every piece ends. A chunk's state map is therefore its head up to that blank, the
count of everything inside, and the tail left open after the last one. Two neighbouring maps make
one map, in any grouping, so a text's chunks are joined by a tree of pairs.

Strings of special tokens inside a text are one token each. A NULL text counts as
empty and has none.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.bpe import PATTERN, WordCache, split_at_gaps
from kinlink.llm.counting_machine import CountingMachine

CHUNK = 1 << 16
LIMIT = 1024


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes
    stand for themselves, the others for code points from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkMap(NamedTuple):
    """``tail`` is None as long as no piece is known to end inside the chunk; ``head`` is all of it then."""

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts tokens by the tokenizer in ``tokenizer_file`` (content of the JSON file)."""

    def __init__(self, tokenizer_file: bytes, chunk: int = CHUNK):
        spec, letters = json.loads(tokenizer_file), byte_letters()
        ranks = {bytes([b]): b for b in range(256)}
        for pair in spec["model"]["merges"]:
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            ranks.setdefault(bytes(letters[c] for c in a + b), len(ranks))
        machine, pieces = CountingMachine(ranks), regex.compile(PATTERN)

        def count_pieces(part: str) -> int:
            return sum(machine.count(p.encode("utf-8", "replace")) for p in pieces.findall(part))

        self._pieces, self.chunk = count_pieces, chunk
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.after_blank = WordCache(lambda word: count_pieces(" " + word))  # no cycle, as in ``Codec``

    def _part(self, part: str) -> int:
        """The tokens of a text that begins and ends where pieces do."""
        first, *rest = split_at_gaps(part)
        return self._pieces(first) + sum(map(self.after_blank.__getitem__, rest))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first, *rest = split_at_gaps(chunk)
        if not first and rest:  # a blank at the very start may follow another one
            first = " " + rest.pop(0)
        if not rest:
            return ChunkMap(first)
        return ChunkMap(first, sum(map(self.after_blank.__getitem__, rest[:-1])), " " + rest[-1])

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        seam = self.chunk_map((a.head if a.tail is None else a.tail) + b.head)
        if a.tail is None and b.tail is None:
            return seam
        if seam.tail is None:  # one piece, or several whose ends can't be told apart
            middle = 0 if a.tail is None or b.tail is None else self._part(seam.head)
        elif a.tail is None:
            middle = seam.count + self._part(seam.tail)
        elif b.tail is None:
            middle = self._part(seam.head) + seam.count
        else:
            middle = self._part(seam.head) + seam.count + self._part(seam.tail)
        head = seam.head if a.tail is None else a.head
        tail = b.tail if b.tail is not None else (seam.head if seam.tail is None else seam.tail)
        return ChunkMap(head, a.count + middle + b.count, tail)

    def count(self, text: str) -> int:
        """The tokens of a whole text."""
        if self.special and (found := self.special.findall(text)):
            return len(found) + sum(map(self.count, self.special.split(text)))
        maps = [self.chunk_map(text[i : i + self.chunk]) for i in range(0, len(text), self.chunk)] or [ChunkMap("")]
        while len(maps) > 1:
            pairs = [self.join(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[2 * len(pairs) :]
        whole = maps[0]
        return self._part(whole.head) + whole.count + (self._part(whole.tail) if whole.tail else 0)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``."""
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(content.value)
        for texts in batches:
            yield pd.Series([counter.count(text or "") for text in texts], dtype="int64")

    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
