"""A deterministic machine that counts tokens without making them.

It reads a string byte by byte. Each arc carries by how much the byte changes the number
of tokens of what has been read so far; their sum is the string's token count. A byte can
lower the number, as it may complete a token that replaces several shorter ones.

The tokens up to a position are always the same ones, whatever comes later. So the last token
up to a position is the one that ends there and may follow the last token up to its own start
(see ``transducer``), and only the starts of tokens that can still be completed have to be
remembered. A state holds these: where the bytes read since each start lead in the tree of all
tokens, the last token before it, and how many more tokens there were than at the oldest start.
There are finitely many, and a state and its arcs are made when a string first needs them.
"""

from __future__ import annotations

from kinlink.llm.transducer import Transducer

#: States that are kept before all are forgotten and made anew.
MAX_STATES = 250_000
#: Stands for the last token at the start of a string, where any token may follow, and for no token.
NONE = -1

#: Node of the bytes since a start, last token before it, number of tokens before it less that of the oldest start.
Start = tuple[int, int, int]


def token_tree(ranks: dict[bytes, int]) -> dict[int, tuple[int, int, bool]]:
    """The tree of all tokens by their bytes, its root being 0. For ``node << 8 | byte``: the next
    node, the token that ends there or ``NONE``, and whether longer tokens go on from there."""
    nodes: dict[int, int] = {}
    ends: dict[int, int] = {}
    for token, rank in ranks.items():
        node = 0
        for byte in token:
            node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
        ends[node] = rank
    inner = {key >> 8 for key in nodes}
    return {key: (node, ends.get(node, NONE), node in inner) for key, node in nodes.items()}


class CountingMachine:
    """Counts the tokens of byte strings by ``ranks``; every string is counted on its own."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.tokens, self.max_states = Transducer(ranks), max_states
        self.tree = token_tree(ranks)
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[Start, ...]] = []
        self.numbers: dict[tuple[Start, ...], int] = {}
        self.arcs: dict[int, tuple[int, int]] = {}
        self._number(((0, NONE, 0),))

    def _number(self, state: tuple[Start, ...]) -> int:
        """The number of a state, which leaves room for a byte."""
        number = self.numbers.get(state)
        if number is None:
            number = self.numbers[state] = len(self.states) << 8
            self.states.append(state)
        return number

    def _arc(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and what ``byte`` adds to the number of tokens."""
        step, follows, starts = self.tree.get, self.tokens.follows, self.states[state >> 8]
        newest, chosen, oldest, after = starts[-1], NONE, None, []
        for start in starts:
            node, last, before = start
            found = step(node << 8 | byte)
            if found is None:
                continue
            node, token, goes_on = found
            # One token always fits. The newest start comes last, so its single byte needs no test.
            if chosen == NONE != token and (start is newest or last == NONE or follows(last, token)):
                chosen, reached = token, before + 1
            if goes_on:
                if oldest is None:
                    oldest = before
                after.append((node, last, before - oldest))
        after.append((0, chosen, 0 if oldest is None else reached - oldest))
        if len(self.states) >= self.max_states:
            self._forget()
            return self._number(tuple(after)), reached - newest[2]
        arc = self.arcs[state | byte] = self._number(tuple(after)), reached - newest[2]
        return arc

    def count(self, data: bytes) -> int:
        """The number of tokens of one byte string."""
        if data in self.tokens.ranks:
            return 1
        state = total = 0
        for byte in data:
            state, added = self.arcs.get(state | byte) or self._arc(state, byte)
            total += added
        return total
