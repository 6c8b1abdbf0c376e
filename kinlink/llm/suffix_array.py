"""Suffix arrays of byte texts by induced sorting, and common prefixes in text order."""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """The order of all suffixes that follows from the order of ``seeds``, the leftmost
    smaller ones. Buckets are filled by first letter: larger suffixes from the front, going
    up; smaller ones from the back, going down. A whole run of suffixes is induced at once."""
    sizes = np.bincount(text, minlength=letters)
    ends = sizes.cumsum()
    starts = ends - sizes
    order = np.full(len(text), -1, np.int32)
    seed_letters = text[seeds]
    seed_ends = np.searchsorted(seed_letters, np.arange(letters), side="right")
    seed_starts = np.append(0, seed_ends[:-1])

    def place(found: np.ndarray, smaller: bool, edge: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[small[before] == smaller]
        if not len(before):
            return
        first = text[before]
        by_letter = np.argsort(first, kind="stable")
        count = np.bincount(first, minlength=letters)
        step = np.arange(len(before)) - np.repeat(count.cumsum() - count, count)
        first = first[by_letter]
        order[edge[first] - 1 - step if smaller else edge[first] + step] = before[by_letter]
        edge += -count if smaller else count

    heads = starts.copy()
    for c in range(letters):
        done = starts[c]
        while done < heads[c]:
            done, upto = heads[c], done
            place(order[upto:done], False, heads)
        place(seeds[seed_starts[c] : seed_ends[c]], False, heads)
    tails = ends.copy()
    for c in range(letters - 1, -1, -1):
        done = ends[c]
        while tails[c] < done:
            done, upto = tails[c], done
            place(order[done:upto][::-1], True, tails)
        place(order[starts[c] : heads[c]][::-1], True, tails)
    return order


def _names(text: np.ndarray, seeds: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For each seed in text order, the rank of the substring up to the next seed."""
    length = np.zeros(len(text) + 1, np.int64)
    length[seeds] = np.append(seeds[1:], len(text) - 1) - seeds + 1
    a, b = ordered[:-1].astype(np.int64), ordered[1:].astype(np.int64)
    differs = length[a] != length[b]
    same = np.flatnonzero(~differs)
    if len(same):
        n = length[a[same]]
        first = n.cumsum() - n
        step = np.arange(n.sum()) - np.repeat(first, n)
        unequal = text[np.repeat(a[same], n) + step] != text[np.repeat(b[same], n) + step]
        differs[same] = np.logical_or.reduceat(unequal, first)
    name = np.zeros(len(text), np.int64)
    name[ordered] = np.append(0, differs.cumsum())
    return name[seeds]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in order, exact for their first ``depth`` letters. ``text`` is of small
    non-negative integers and ends in its only 0.

    The reduced text of names has a large alphabet, for which ranks of doubled
    length replace a further round of buckets."""
    letters = int(text.max()) + 1
    change = np.sign(np.diff(text.astype(np.int32), append=-1))
    at = np.where(change != 0, np.arange(len(text)), len(text) - 1)
    small = change[np.minimum.accumulate(at[::-1])[::-1]] > 0
    small[-1] = True
    leftmost = small.copy()
    leftmost[0] = False
    leftmost[1:] &= ~small[:-1]
    seeds = np.flatnonzero(leftmost).astype(np.int32)
    rough = _induce(text, small, seeds[np.argsort(text[seeds], kind="stable")], letters)
    # The end of the text is the smallest suffix; nothing induces it.
    rough[0] = len(text) - 1
    rank = _names(text, seeds, rough[leftmost[rough]])
    step = 1
    while step < depth and rank.max() + 1 < len(rank):
        ahead = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))[: len(rank)]
        known, names = rank.max(), np.unique(rank * (len(rank) + 2) + ahead, return_inverse=True)[1]
        if names.max() == known:  # what is equal now stays equal
            break
        rank, step = names, 2 * step
    order = _induce(text, small, seeds[np.argsort(rank, kind="stable")], letters)
    order[0] = len(text) - 1
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in text order, the letters it shares with the one before it in ``order``,
    counted up to ``most``. Letters fit 16 bits.

    Where the suffixes before two neighbours are neighbours too, the first shares one letter more than
    the second, or none. So only the last one of such a row is compared letter by letter."""
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    last = np.append(before[1:] != before[:-1] + 1, True)
    same = (text == text[before]) & (before >= 0)
    ends = np.flatnonzero(last & same)
    shared = np.zeros(len(text), np.int64)
    shared[ends] = _compared(text, before[ends], ends, most)
    stops = np.flatnonzero(last | ~same)
    stop = np.repeat(stops, np.diff(stops, prepend=-1))
    return np.minimum(shared[stop] + stop - np.arange(len(text)), most)


def _compared(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """The letters that the suffixes at ``a`` and ``b`` share, up to ``most``; four are compared at once."""
    shared, left = np.zeros(len(a), np.int64), np.arange(len(a))
    padded = np.append(text, np.zeros(most + 4, text.dtype)).astype(np.uint64)
    four = sum(padded[i : len(padded) - 3 + i] << np.uint64(16 * i) for i in range(4))
    for i in range(0, most, 4):
        differ = four[a + i] ^ four[b + i]
        shared[left] += sum((differ << np.uint64(48 - 16 * n)) == 0 for n in range(4))
        a, b, left = a[differ == 0], b[differ == 0], left[differ == 0]
    return np.minimum(shared, most)
