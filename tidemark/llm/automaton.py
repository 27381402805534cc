"""Compile byte patterns into transition arrays, and run them over many texts at once.

Patterns know characters, classes such as ``[a-f0-9]`` and ``[^ ]``, escapes such as ``\\x20`` and ``\\.``, groups,
``|``, ``?``, ``*``, ``+`` and ``{n}``, ``{n,}``, ``{n,m}``.  They match UTF-8 bytes and never the byte 255, which no text
holds, so that it can stand between texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BETWEEN = 255
LANE = 256


class _Parser:
    """Recursive descent over a pattern; a tree is ("bytes", set), ("then" or "or", trees) or ("times", tree, least, most)."""

    def __init__(self, pattern: str, fold: bool):
        self.text, self.at, self.fold = pattern, 0, fold

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def either(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("or", options)

    def sequence(self):
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom()))
        return ("then", parts)

    def atom(self):
        c = self.take()
        if c == "(":
            tree = self.either()
            self.take()
            return tree
        return ("bytes", self.folded(self.members() if c == "[" else {self.byte(c)}))

    def byte(self, c: str) -> int:
        if c == "\\" and self.peek() == "x":
            self.at += 3
            return int(self.text[self.at - 2 : self.at], 16)
        return ord(self.take() if c == "\\" else c)

    def members(self) -> set[int]:
        negated = self.peek() == "^"
        self.at += negated
        found: set[int] = set()
        while (c := self.take()) != "]":
            low = high = self.byte(c)
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte(self.take())
            found.update(range(low, high + 1))
        return set(range(BETWEEN)) - found if negated else found

    def folded(self, found: set[int]) -> frozenset[int]:
        letters = {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()} if self.fold else set()
        return frozenset(found | letters)

    def repeated(self, tree):
        while self.peek() and self.peek() in "?*+{":
            c = self.take()
            if c == "{":
                least, comma, most = self.text[self.at : self.text.index("}", self.at)].partition(",")
                self.at = self.text.index("}", self.at) + 1
                tree = ("times", tree, int(least), (int(most) if most else None) if comma else int(least))
            else:
                tree = ("times", tree, int(c == "+"), 1 if c == "?" else None)
        return tree


class _Graph:
    """A nondeterministic automaton: free moves and moves on bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, tree, start: int, backwards: bool) -> int:
        """Append a tree behind ``start`` and return its end."""
        kind, body = tree[:2]
        if kind == "bytes":
            here, end = self.state(), self.state()
            self.free[start].append(here)
            self.moves[here] = (body, end)
            return end
        if kind == "then":
            for part in reversed(body) if backwards else body:
                start = self.add(part, start, backwards)
            return start
        end = self.state()
        if kind == "or":
            for option in body:
                self.free[self.add(option, start, backwards)].append(end)
            return end
        least, most = tree[2:]
        for _ in range(least):
            start = self.add(body, start, backwards)
        if most is None:
            again = self.state()
            self.free[start].append(again)
            self.free[self.add(body, again, backwards)].append(again)
            start = again
        else:
            for _ in range(most - least):
                self.free[start].append(end)
                start = self.add(body, start, backwards)
        self.free[start].append(end)
        return end

    def reach(self, states) -> frozenset[int]:
        """All states that free moves lead to."""
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


class Automaton:
    """A minimal deterministic automaton for several patterns at once.

    ``next[state, kind[byte]]`` is the next state and ``found[state]`` has bit i set where pattern i has just ended.  With
    ``anywhere``, patterns may begin at every byte.  With ``backwards``, texts are read from their end.
    """

    def __init__(self, patterns: Sequence[str], fold: Sequence[bool], anywhere: bool = False, backwards: bool = False):
        graph = _Graph()
        start = graph.state()
        ends = [graph.add(_Parser(p, f).either(), start, backwards) for p, f in zip(patterns, fold)]
        sets = sorted({m[0] for m in graph.moves if m}, key=sorted)
        kinds: dict[tuple[bool, ...], int] = {}
        self.kind = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.int32)
        sample = [int(np.flatnonzero(self.kind == k)[0]) for k in range(len(kinds))]
        first = graph.reach([start])
        number, todo, table = {first: 0}, [first], []
        for states in todo:
            row = []
            for byte in sample:
                reached = graph.reach([m[1] for s in states if (m := graph.moves[s]) and byte in m[0]])
                reached |= first if anywhere else frozenset()
                if reached not in number:
                    number[reached] = len(number)
                    todo.append(reached)
                row.append(number[reached])
            table.append(row)
        found = np.array([sum(1 << i for i, end in enumerate(ends) if end in states) for states in todo], np.int64)
        self._merge(np.array(table), found, number.get(frozenset(), -1))

    def _merge(self, table: np.ndarray, found: np.ndarray, dead: int) -> None:
        """Join states that no text can tell apart, by splitting classes until they hold; the first state stays first."""
        same, n = np.unique(found, return_inverse=True)[1], 0
        while same.max() + 1 > n:
            n = same.max() + 1
            same = np.unique(np.column_stack([same, same[table]]), axis=0, return_inverse=True)[1].ravel()
        kept, order = np.unique(same, return_index=True)
        swap = np.arange(n)
        swap[[0, same[0]]] = swap[[same[0], 0]]
        order = order[swap]
        self.next, self.found = swap[same[table[order]]].astype(np.int32), found[order]
        self.dead = int(swap[same[dead]]) if dead >= 0 else -1

    def states(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte.

        The bytes are cut into lanes, which advance together as if each stood first.  Where the lane before ends in
        another state than assumed, the lane is run again; most automata forget what lies further back within one lane.
        """
        lanes = -(-len(data) // LANE)
        kinds = np.full(lanes * LANE, self.kind[BETWEEN], np.int32)
        kinds[: len(data)] = self.kind[data]
        kinds = np.ascontiguousarray(kinds.reshape(lanes, LANE).T)
        flat, width = (self.next * self.next.shape[1]).ravel(), self.next.shape[1]
        out, begin, again = np.zeros((LANE, lanes), np.int32), np.zeros(lanes, np.int32), np.arange(lanes)
        while len(again):
            state, mine = begin[again], kinds[:, again]
            ran = np.empty_like(mine)
            for i in range(LANE):
                state = flat[state + mine[i]]
                ran[i] = state
            out[:, again] = ran
            again = np.flatnonzero(begin[1:] != out[-1, :-1]) + 1
            begin[again] = out[-1, again - 1]
        return out.T.ravel()[: len(data)] // width

    def longest(self, data: bytes, start: int) -> int:
        """Where the longest match that begins at ``start`` ends, or -1."""
        state, end = 0, -1
        if not hasattr(self, "_rows"):
            self._rows, self._found = self.next[:, self.kind].tolist(), self.found.tolist()
        for at in range(start, len(data)):
            state = self._rows[state][data[at]]
            if state == self.dead:
                break
            if self._found[state]:
                end = at + 1
        return end
