"""Removes passages that another document has already, by suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts in a document with
a smaller ``doc_id`` is removed. Strings are judged on the texts as they come.

1. Documents are dealt to packs of about ``PACK_BYTES``. Each string has a key: the
   least hash of the short grams in it. Neighbouring strings with one key are a run.
   Equal strings have equal keys, so a key found in one document only needs no more.
2. The runs of all other keys are dealt to shards by key; a pack sends equal runs once.
   A key with more than ``MOST_RUNS`` of them, as at the edges of a passage that very many
   documents have, is crowded: its strings are dealt one by one, by a hash of the whole
   string, and a pack sends equal strings once. Where runs with one key differ, the shard sorts their suffixes by induced sorting.
   Strings with a common prefix of ``LENGTH`` bytes lie side by side there, and their
   least ``doc_id`` goes back to the packs.
3. A pack removes what is covered, byte by byte.

Packs and shards grow in number with the texts, not in size. A NULL text counts as empty.
A NULL ``doc_id`` counts as larger than any other; rows with one ``doc_id`` are one
document and keep what only they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.llm.suffix_array import common_prefixes, suffix_array
from kinlink.llm.text import whole_text

LENGTH = 50
GRAM = 16
PACK_BYTES = 4 << 20
#: Texts per bucket of keys and per shard, in bytes; and the least number of either.
BUCKET_BYTES, SHARD_BYTES, LEAST_PARTS = 16 << 20, 2 << 20, 256
#: Runs of one key that may meet in a shard. Packs report how many they have from FEW_RUNS on.
MOST_RUNS, FEW_RUNS = SHARD_BYTES >> 7, 4
#: Stands for a missing doc_id, and for a string that no other document has.
NONE = 2**63 - 1
#: Strings whose keys are found at once; their hashes fit a processor's cache.
_SLICE = 1 << 15
_ODD = [np.uint64(x) for x in np.random.default_rng(50).integers(0, 2**63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)]


def string_keys(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For every string of ``length`` bytes, the least hash of the grams in it."""
    keys = np.empty(max(0, len(data) - length + 1), np.int64)
    for i in range(0, len(keys), _SLICE):
        keys[i : i + _SLICE] = _slice_keys(data[i : i + _SLICE + length - 1], length)
    return keys


def _slice_keys(data: np.ndarray, length: int) -> np.ndarray:
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        left = hashes[:-size] * _ODD[size.bit_length() - 1]
        left += hashes[size:]
        hashes = left
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    hashes *= _ODD[-1]
    hashes ^= hashes >> np.uint64(32)
    grams, size = length - GRAM + 1, 1
    while 2 * size <= grams:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    return np.minimum(hashes[: len(hashes) - (grams - size)], hashes[grams - size :]).view(np.int64)


class Pack:
    """Some documents in a fixed order, as one row of bytes."""

    def __init__(self, rows: pd.DataFrame):
        docs = sorted(zip(rows["id"], rows["text"]))
        texts = [text.encode("utf-8", "replace") for _, text in docs]
        self.ids = np.array([i for i, _ in docs], np.int64)
        self.sizes = np.array([len(x) for x in texts], np.int64)
        self.ends = self.sizes.cumsum()
        self.text = b"".join(texts)
        self.data = np.frombuffer(self.text, np.uint8)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of strings, key and document of every run, in order."""
        n = len(self.data) - LENGTH + 1
        if n <= 0:
            return (np.zeros(0, np.int64),) * 4
        keys = string_keys(self.data)
        starts = self.ends - self.sizes
        edges = np.concatenate([starts, np.maximum(starts, self.ends - LENGTH + 1)])
        new = np.append(True, keys[1:] != keys[:-1])
        new[edges[edges < n]] = True
        at = np.flatnonzero(new)
        doc = np.searchsorted(self.ends, at, side="right")
        whole = at + LENGTH <= self.ends[doc]
        return at[whole], np.diff(np.append(at, n))[whole], keys[at[whole]], doc[whole]

    def strings(self, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of every string in some runs, and the first place of an equal one."""
        places, first = np.repeat(at, sizes) + _steps(sizes), {}
        same = (first.setdefault(self.text[i : i + LENGTH], i) for i in places.tolist())
        return places, np.fromiter(same, np.int64, len(places))


def _joined(arrays: pd.Series, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def _dealt(numbers: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that got some of ``numbers``, with their places."""
    part = (numbers.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)


def _send_keys(buckets: int):
    def send(rows: pd.DataFrame) -> pd.DataFrame:
        pack = Pack(rows)
        at, strings, all_keys, _ = pack.runs()
        keys, count = np.unique(all_keys, return_counts=True)
        often = keys[count >= FEW_RUNS]
        again = np.flatnonzero(np.isin(all_keys, often))
        ends = at[again] + strings[again] + LENGTH - 1
        differing = {pack.text[a:b]: k for a, b, k in zip(at[again].tolist(), ends.tolist(), np.searchsorted(keys, all_keys[again]).tolist())}
        count = np.bincount(np.fromiter(differing.values(), np.int64, len(differing)), minlength=len(keys))
        out = []
        for bucket, own in _dealt(keys, buckets):
            many = own[count[own] >= FEW_RUNS]
            out.append((bucket, rows["pack"].iloc[0], keys[own], keys[many], count[many]))
        return pd.DataFrame(out, columns=["bucket", "pack", "keys", "many", "runs"])

    return send


def _keys_of_several(most_runs: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        """For each pack, those of its keys that another pack has too, and which of them are crowded."""
        keys = _joined(rows["keys"])
        known, count = np.unique(keys, return_counts=True)
        several = known[count > 1]
        runs = count + np.bincount(np.searchsorted(known, _joined(rows["many"])), _joined(rows["runs"]) - 1, len(known))
        crowded = known[(count > 1) & (runs > most_runs)]
        own = lambda some: [keys[np.isin(keys, some, assume_unique=True)] for keys in rows["keys"]]
        none = [np.zeros(0, np.int64)] * len(rows)
        return pd.DataFrame({"pack": rows["pack"], "keys": own(several), "crowded": own(crowded) if len(crowded) else none})

    return find


def _send_runs(shards: int):
    def send(rows: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        columns = ["shard", "pack", "at", "size", "least", "text"]
        if rows.empty:
            return pd.DataFrame(columns=columns)
        pack = Pack(rows)
        at, strings, keys, doc = pack.runs()
        order = np.argsort(keys, kind="stable")
        again = (keys[order][1:] == keys[order][:-1]) & (doc[order][1:] != doc[order][:-1])
        sent = np.flatnonzero(np.isin(keys, np.append(_joined(shared["keys"]), keys[order][1:][again])))
        first: dict[bytes, int] = {}
        least = pack.ids[doc]
        for i, start, end in zip(sent.tolist(), at[sent].tolist(), (at + strings + LENGTH - 1)[sent].tolist()):
            known = first.setdefault(pack.text[start:end], i)
            if least[i] < least[known]:
                least[known] = least[i]
        runs, texts = np.fromiter(first.values(), np.int64, len(first)), list(first)
        dealt, at, strings, least = keys[runs], at[runs], strings[runs], least[runs]
        alone = np.isin(dealt, _joined(shared["crowded"]))
        if alone.any():
            places, same = pack.strings(at[alone], strings[alone])
            places = places[places == same]
            split = [pack.text[i : i + LENGTH] for i in places.tolist()]
            texts = [texts[i] for i in np.flatnonzero(~alone).tolist()] + split
            dealt = np.append(dealt[~alone], pd.util.hash_array(np.array(split, object), categorize=False).view(np.int64))
            at = np.append(at[~alone], ~places)  # below zero: a string of a crowded key
            strings = np.append(strings[~alone], np.ones(len(places), np.int64))
            # Documents are in the order of their ids, so the first one with a string is the least.
            least = np.append(least[~alone], pack.ids[np.searchsorted(pack.ends, places, side="right")])
        out = [
            (shard, rows["pack"].iloc[0], at[own], strings[own], least[own], b"".join([texts[i] for i in own.tolist()]))
            for shard, own in _dealt(dealt, shards)
        ]
        return pd.DataFrame(out, columns=columns)

    return send


def _least_by_prefix(data: np.ndarray, owner: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each place in the runs in ``data``, the least ``owner`` of the places whose next ``LENGTH`` bytes
    are the same."""
    # One letter ends each run, and a last one the whole text.
    place = np.arange(len(data)) + np.repeat(np.arange(len(lengths)), lengths)
    letters, owners = np.ones(len(data) + len(lengths) + 1, np.uint16), np.full(len(data) + len(lengths) + 1, NONE)
    letters[place], owners[place], letters[-1] = data.astype(np.uint16) + np.uint16(2), owner, 0
    order = suffix_array(letters, LENGTH)
    group = np.flatnonzero(np.append(True, common_prefixes(letters, order, LENGTH)[order[1:]] < LENGTH))
    owners[order] = np.repeat(np.minimum.reduceat(owners[order], group), np.diff(np.append(group, len(order))))
    return owners[place]


def _least_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """For each pack, stretches of its strings with the least document that has them."""
    place: dict[bytes, int] = {}
    least: list[int] = []
    places = []
    for sizes, ids, text in zip(rows["size"], rows["least"], rows["text"]):
        ends = (sizes + LENGTH - 1).cumsum().tolist()
        own = []
        for start, end, doc in zip([0, *ends], ends, ids.tolist()):
            i = place.setdefault(text[start:end], len(least))
            if i == len(least):
                least.append(doc)
            elif doc < least[i]:
                least[i] = doc
            own.append(i)
        places.append(np.array(own, np.int64))
    data = np.frombuffer(b"".join(place), np.uint8)
    lengths = np.array([len(x) for x in place], np.int64)
    starts, owner = lengths.cumsum() - lengths, np.repeat(np.array(least, np.int64), lengths)
    _, which, count = np.unique(string_keys(data)[starts], return_inverse=True, return_counts=True)
    # Single strings that differ have nothing in common.
    compared = (count > 1) & (np.bincount(which, lengths > LENGTH) > 0)
    differ = np.repeat(compared[which], lengths)
    if differ.any():
        owner[differ] = _least_by_prefix(data[differ], owner[differ], lengths[compared[which]])

    out = []
    for pack, at, sizes, own in zip(rows["pack"], rows["at"], rows["size"], places):
        steps = _steps(sizes)
        docs = owner[np.repeat(starts[own], sizes) + steps]
        cut = np.flatnonzero((steps == 0) | np.append(True, docs[1:] != docs[:-1]))
        out.append((pack, np.repeat(at, sizes)[cut] + steps[cut], np.diff(np.append(cut, len(docs))), docs[cut]))
    return pd.DataFrame(out, columns=["pack", "at", "size", "least"])


def _remove(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    columns = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    if rows.empty:
        return pd.DataFrame(columns=columns)
    pack = Pack(rows)
    n = len(pack.data)
    least = np.full(n, NONE, np.int64)
    sizes, places = _joined(found["size"]), _joined(found["at"])
    single = ~places[places < 0]
    least[np.repeat(np.where(places < 0, ~places, places), sizes) + _steps(sizes)] = np.repeat(_joined(found["least"]), sizes)
    # Equal runs were sent once; the first of them has the answer for all.
    at, strings, keys, _ = pack.runs()
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[which] > 1)
    first: dict[bytes, int] = {}
    for start, size in zip(at[again].tolist(), strings[again].tolist()):
        known = first.setdefault(pack.text[start : start + size + LENGTH - 1], start)
        if known != start:
            least[start : start + size] = least[known : known + size]
    if len(single):
        crowded = np.isin(keys, keys[np.searchsorted(at, single, side="right") - 1])
        places, same = pack.strings(at[crowded], strings[crowded])
        least[places] = least[same]

    gone = np.flatnonzero(least < np.repeat(pack.ids, pack.sizes))
    change = np.bincount(gone, minlength=n + 1) - np.bincount(gone + LENGTH, minlength=n + 1)
    removed = change.cumsum()[:n] > 0
    starts = pack.ends - pack.sizes
    begins = removed & ~np.append(False, removed[:-1])
    begins[starts[pack.sizes > 0]] = removed[starts[pack.sizes > 0]]
    between = lambda flags: np.diff(np.append(0, np.append(0, flags.cumsum())[pack.ends]))
    kept = [pack.data[a:b][~removed[a:b]].tobytes() for a, b in zip(starts.tolist(), pack.ends.tolist())]
    return pd.DataFrame(
        {"id": pack.ids, "n_bytes": pack.sizes, "n_removed": between(removed), "n_spans": between(begins), "kept": kept}
    )


def remove_repeated_passages(docs: DataFrame, pack_bytes: int = PACK_BYTES, most_runs: int = MOST_RUNS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept`` (the bytes that stay). The result doesn't depend on ``pack_bytes`` and ``most_runs``."""
    text = whole_text(F.col("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = lambda size: max(LEAST_PARTS, total // size)
    # All three steps read the same shuffled packs, so that texts are moved once.
    packs = docs.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(total // pack_bytes + 1)).alias("pack"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NONE)).alias("id"),
        text.alias("text"),
    ).groupBy("pack")
    keys = packs.applyInPandas(_send_keys(parts(BUCKET_BYTES)), "bucket long, pack long, keys array<long>, many array<long>, runs array<long>")
    shared = keys.groupBy("bucket").applyInPandas(_keys_of_several(most_runs), "pack long, keys array<long>, crowded array<long>")
    runs = packs.cogroup(shared.groupBy("pack")).applyInPandas(
        _send_runs(parts(SHARD_BYTES)), "shard long, pack long, at array<int>, size array<int>, least array<long>, text binary"
    )
    found = runs.groupBy("shard").applyInPandas(_least_documents, "pack long, at array<int>, size array<int>, least array<long>")
    left = packs.cogroup(found.groupBy("pack")).applyInPandas(
        _remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return left.select(F.nullif("id", F.lit(NONE)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
