"""Byte-pair encoding as a finite-state transducer.

The merge rules are compiled into a machine that reads bytes and writes tokens.
It rests on one property of byte-pair encoding: a row of tokens is the encoding
of its bytes exactly when every two neighbours are the encoding of theirs. So the
machine needs a state for the last token only, with an arc for each token that
may follow it, and of all paths that read a string exactly one reaches its end.

The machine is made deterministic lazily. Whether an arc exists is found out when
a text first asks for it, and kept. At each state the longest token ahead is tried
first; the lookahead is bounded by the longest token of the vocabulary. Since the
tokens up to a position are always the same ones, a position from which no arc
leads on is never entered twice, and the time is linear in the length.
"""

from __future__ import annotations

import base64
import math

#: Arcs that are kept before all are forgotten and found anew.
MAX_ARCS = 500_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The ranks in a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Transducer:
    """Encodes byte strings by ``ranks``; every string is encoded on its own."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS):
        self.ranks, self.max_arcs = ranks, max_arcs
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lookahead = max(map(len, ranks))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, ...]] = {}
        self.edges: tuple[dict[int, tuple[int, ...]], dict[int, tuple[int, ...]]] = {}, {}

    def _joined(self, a: int, b: int) -> float:
        """The token that two tokens are joined to, or infinity."""
        return self.ranks.get(self.tokens[a] + self.tokens[b], math.inf)

    def _halves(self, token: int) -> tuple[int, ...]:
        """The two tokens that are joined last to make ``token``; none for a single byte."""
        if token not in self.halves:
            data = self.tokens[token]
            parts = [self.ranks[data[i : i + 1]] for i in range(len(data))]
            while len(parts) > 2:
                joined = [self._joined(a, b) for a, b in zip(parts, parts[1:])]
                at = min(range(len(joined)), key=joined.__getitem__)
                parts[at : at + 2] = [joined[at]]
            self.halves[token] = tuple(parts) if len(parts) == 2 else ()
        return self.halves[token]

    def _edge(self, token: int, side: int) -> tuple[int, ...]:
        """What stands at the left (0) or right (1) end of ``token`` while it is made, from a byte on."""
        edges = self.edges[side]
        if token not in edges:
            halves = self._halves(token)
            edges[token] = (*(self._edge(halves[side], side) if halves else ()), token)
        return edges[token]

    def _has_arc(self, last: int, token: int) -> bool:
        """Whether nothing is ever joined across the seam of two tokens. Joins happen by
        rank, the leftmost first."""
        left, right = self._edge(last, 1), self._edge(token, 0)
        tokens, rank_of, i, j = self.tokens, self.ranks.get, 0, 0
        ends_left, ends_right = len(left) - 1, len(right) - 1
        while True:
            across = rank_of(tokens[left[i]] + tokens[right[j]], math.inf)
            grows_left = left[i + 1] if i < ends_left else math.inf
            grows_right = right[j + 1] if j < ends_right else math.inf
            if across < grows_left and across <= grows_right:
                return False
            if i == ends_left and j == ends_right:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def follows(self, last: int, token: int) -> bool:
        """Whether the machine has an arc from the state ``last`` that writes ``token``."""
        arc = self.arcs.get((last, token))
        if arc is None:
            if len(self.arcs) >= self.max_arcs:
                self.arcs.clear()
            arc = self.arcs[last, token] = self._has_arc(last, token)
        return arc

    def encode(self, data: bytes) -> list[int]:
        """The tokens of one byte string."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        out, closed, start, size = [], set(), 0, len(data)
        end = min(size, self.lookahead)
        while start < size:
            while end > start:
                token = self.ranks.get(data[start:end])
                if token is not None and end not in closed and (not out or self.follows(out[-1], token)):
                    break
                end -= 1
            if end > start:
                out.append(token)
                start, end = end, min(size, end + self.lookahead)
            else:  # no arc leads on from here: go back, and try a shorter token there
                closed.add(start)
                end = start - 1
                start -= len(self.tokens[out.pop()])
        return out
