"""Finite automata over bytes: many patterns compiled into one minimal transition table.

Patterns use a small regular-expression syntax: literal ASCII characters, classes such
as ``[A-Za-z0-9_-]``, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}`` or ``{n,}``; a
backslash takes the next character literally, ``\\xNN`` a byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

BYTES = 256


@dataclass
class Nfa:
    """States with moves on sets of bytes and moves on nothing."""

    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def closure(self, states: Sequence[int]) -> frozenset[int]:
        seen, stack = set(states), list(states)
        while stack:
            for s in self.free[stack.pop()]:
                if s not in seen:
                    seen.add(s)
                    stack.append(s)
        return frozenset(seen)


def parse(pattern: str, ignore_case: bool = False) -> tuple:
    """The syntax tree: ("bytes", set), ("then", parts), ("or", parts) or ("repeat", part, least, endless)."""
    at = 0

    def character() -> int:
        nonlocal at
        c = pattern[at]
        at += 1
        if c == "\\":
            c = pattern[at]
            at += 1
            if c == "x":
                at += 2
                return int(pattern[at - 2:at], 16)
        return ord(c)

    def folded(codes: set[int]) -> frozenset[int]:
        if ignore_case:
            codes = codes | {ord(chr(c).swapcase()) for c in codes if c < 128}
        return frozenset(codes)

    def atom() -> tuple:
        nonlocal at
        if pattern[at] == "(":
            at += 1
            inside = either()
            at += 1
            return inside
        if pattern[at] != "[":
            return "bytes", folded({character()})
        at += 1
        codes: set[int] = set()
        while pattern[at] != "]":
            first = last = character()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                last = character()
            codes |= set(range(first, last + 1))
        at += 1
        return "bytes", folded(codes)

    def repeated() -> tuple:
        nonlocal at
        node = atom()
        while at < len(pattern) and pattern[at] in "?*+{":
            c = pattern[at]
            at += 1
            if c == "?":
                node = "or", [node, ("then", [])]
            elif c != "{":
                node = "repeat", node, int(c == "+"), True
            else:
                close = pattern.index("}", at)
                node = "repeat", node, int(pattern[at:close].rstrip(",")), pattern[close - 1] == ","
                at = close + 1
        return node

    def either() -> tuple:
        nonlocal at
        options: list[tuple] = []
        while True:
            parts = []
            while at < len(pattern) and pattern[at] not in "|)":
                parts.append(repeated())
            options.append(("then", parts))
            if at == len(pattern) or pattern[at] == ")":
                return options[0] if len(options) == 1 else ("or", options)
            at += 1

    return either()


def build(nfa: Nfa, node: tuple, start: int, backwards: bool = False) -> int:
    """Add ``node`` to ``nfa`` after ``start``; return the state behind it."""
    kind = node[0]
    if kind == "bytes":
        end = nfa.state()
        nfa.moves[start].append((node[1], end))
        return end
    if kind == "then":
        for part in reversed(node[1]) if backwards else node[1]:
            start = build(nfa, part, start, backwards)
        return start
    if kind == "or":
        end = nfa.state()
        for part in node[1]:
            first = nfa.state()
            nfa.free[start].append(first)
            nfa.free[build(nfa, part, first, backwards)].append(end)
        return end
    _, part, least, endless = node
    for _ in range(least):
        start = build(nfa, part, start, backwards)
    if endless:
        loop = nfa.state()
        nfa.free[start].append(loop)
        nfa.free[build(nfa, part, loop, backwards)].append(loop)
        return loop
    return start


@dataclass(frozen=True)
class Dfa:
    """``table[state, byte]`` is the next state; state 0 is the first.  ``accepts[state]``
    has bit k set if pattern k ends there; ``dead`` is the state that nothing leaves, or -1."""

    table: np.ndarray
    accepts: np.ndarray
    dead: int


def compile_patterns(trees: Sequence[tuple], anywhere: bool, backwards: bool = False) -> Dfa:
    """One minimal automaton for all patterns, matching from the first byte or from ``anywhere``."""
    nfa = Nfa()
    first = nfa.state()
    ends = {}
    for k, tree in enumerate(trees):
        start = nfa.state()
        nfa.free[first].append(start)
        ends[build(nfa, tree, start, backwards)] = k
    # Bytes that every move treats alike are one letter.
    moves = sorted({tuple(sorted(b)) for m in nfa.moves for b, _ in m})
    marks = np.zeros((BYTES, len(moves)), bool)
    for i, codes in enumerate(moves):
        marks[list(codes), i] = True
    _, examples, letter = np.unique(marks, axis=0, return_index=True, return_inverse=True)
    letter = letter.reshape(-1)

    begin = nfa.closure([first])
    numbers, rows, queue = {begin: 0}, [], [begin]
    for states in queue:  # grows while it is read: subset construction
        row = []
        for byte in examples.tolist():
            to = {t for s in states for codes, t in nfa.moves[s] if byte in codes}
            after = nfa.closure(to) | begin if anywhere else nfa.closure(to)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row.append(numbers[after])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(1 << k for e, k in ends.items() if e in s) for s in queue], np.int64)

    # Minimise: part states by what they accept, then by where they lead, until nothing changes.
    parts = np.unique(accepts, return_inverse=True)[1].reshape(-1)
    while True:
        finer = np.unique(np.column_stack([parts, parts[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == parts.max():
            break
        parts = finer
    order = np.unique(finer, return_index=True)[1]
    order = np.concatenate([[0], order[finer[order] != finer[0]]])  # the first state stays first
    renumber = np.empty(len(order), np.int64)
    renumber[finer[order]] = np.arange(len(order))
    small, accepts = renumber[finer[table[order]]], accepts[order]
    stuck = np.flatnonzero((small == np.arange(len(small))[:, None]).all(1) & (accepts == 0))
    return Dfa(small[:, letter].astype(np.int32), accepts, int(stuck[0]) if len(stuck) and not anywhere else -1)
