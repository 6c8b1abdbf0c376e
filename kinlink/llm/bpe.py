"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the tokenizer's split pattern and every piece is encoded by the
finite-state transducer of ``transducer``. As no piece goes on over white space
that follows a visible character, a text is first cut at those blanks, and the
result for a word is remembered: the pattern only runs over new words. Most of these
are known ones with other marks or line breaks, so the results for pieces are kept too.

Decoding is a stream: tokens come in, their bytes pass an incremental UTF-8
decoder, and characters go out as soon as their last byte is there. A NULL text
counts as empty; an empty text has no tokens.
"""

from __future__ import annotations

import codecs
import hashlib
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.transducer import Transducer, read_ranks

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_WORDS = 250_000
#: Encoded words that are remembered, and encoded pieces without a blank before them.
MAX_ENCODED, MAX_PIECES = 350_000, 50_000
#: Tokens that are decoded together.
CHUNK = 8192
#: Tokens after which a batch of encoded texts is passed on.
BATCH_TOKENS = 1_000_000

_WIDE_GAP, _GAP = re.compile(r"\s "), re.compile(r"(?<!\s) ")


def split_at_gaps(text: str) -> list[str]:
    """The text cut before every blank that follows a visible character, without those blanks."""
    return _GAP.split(text) if _WIDE_GAP.search(text) else text.split(" ")


class WordCache(dict):
    """What ``compute`` gives for a word, remembered for at most ``size`` words at a time."""

    def __init__(self, compute, size: int = MAX_WORDS):
        self.compute, self.size = compute, size

    def __missing__(self, word: str):
        return self.keep(word, self.compute(word))

    def keep(self, word: str, value):
        if len(word) <= 64:
            if len(self) >= self.size:
                self.clear()
            self[word] = value
        return value


class EncodedWords(WordCache):
    """The ids of words that follow a blank, as bytes. ``cut`` gives the pieces of a text, ``encode`` the ids of one."""

    def __init__(self, cut, encode):
        super().__init__(encode, MAX_ENCODED)
        self.cut, self.pieces = cut, WordCache(encode, MAX_PIECES)

    def __missing__(self, word: str) -> bytes:
        pieces = self.cut(" " + word)
        if len(pieces) == 1 and len(pieces[0]) > len(word):
            return self.keep(word, self.compute(pieces[0]))
        ids = b"".join([self[p[1:]] if p[0] == " " != p else self.pieces[p] for p in pieces])
        return ids if "\n" in word else self.keep(word, ids)  # words joined by a line break seldom come again

    def encode_start(self, part: str) -> bytes:
        """The ids of a part without a blank before it."""
        return b"".join(map(self.pieces.__getitem__, self.cut(part)))


class Codec:
    """Encodes texts to ids and decodes ids by the ranks in ``rank_file`` (its content).

    Nothing in it refers back to it, so its memory is free as soon as a task ends: a Python worker
    runs many tasks, and a cycle would keep their caches until the next full garbage collection."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        machine = Transducer(read_ranks(rank_file))

        def encode(piece: str) -> bytes:
            return array("I", machine.encode(piece.encode("utf-8", "replace"))).tobytes()

        self.machine = machine
        self.tokens = [machine.tokens.get(rank, b"") for rank in range(max(machine.tokens) + 1)]
        self.after_blank = EncodedWords(regex.compile(pattern).findall, encode)

    def encode(self, text: str) -> array:
        """The ids of a whole text."""
        first, *rest = split_at_gaps(text)
        ids = array("I")
        ids.frombytes(self.after_blank.encode_start(first) + b"".join(map(self.after_blank.__getitem__, rest)))
        return ids

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode(self, ids: array) -> Iterator[str]:
        """The text of ``ids``, piece by piece; a character waits for its last byte."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for i in range(0, len(ids), CHUNK):
            yield utf8.decode(self.decode_bytes(ids[i : i + CHUNK]), final=i + CHUNK >= len(ids))


def _id_lists(lists: list[array]) -> pa.Array:
    """Lists of ids as one Arrow column, without an object per id."""
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(lists), np.int32))


def encode_texts(docs: DataFrame, rank_path: str, pattern: str = PATTERN) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids`` (array<int>)."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value, pattern)
        for batch in batches:
            start, lists, size = 0, [], 0
            for at, text in enumerate(batch["text"], 1):
                lists.append(codec.encode(text.as_py() or ""))
                size += len(lists[-1])
                if size >= BATCH_TOKENS or at == len(batch):
                    yield pa.RecordBatch.from_arrays([batch["doc_id"][start:at], _id_lists(lists)], ["doc_id", "ids"])
                    start, lists, size = at, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def round_trip(docs: DataFrame, rank_path: str, pattern: str = PATTERN) -> DataFrame:
    """Encodes every text and decodes the ids again. Per row of ``docs``: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit integers), ``decoded_sha256`` (of the decoded
    bytes) and ``n_chars`` (of the decoded text)."""
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_chars long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks.value, pattern)
        for texts in batches:
            rows = []
            for text in texts:
                ids, decoded, chars = codec.encode(text or ""), hashlib.sha256(), 0
                for part in codec.decode(ids):
                    decoded.update(part.encode())
                    chars += len(part)
                rows.append((len(ids), hashlib.sha256(little_endian(ids)).hexdigest(), decoded.hexdigest(), chars))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_chars"])

    return docs.select("doc_id", digest("text").alias("out")).select("doc_id", "out.*")


def little_endian(ids: array) -> bytes:
    """The ids as unsigned 32-bit integers, lowest byte first."""
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()
