"""Double-array tries: many keys in two flat arrays, which NumPy steps through for many text positions at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_GUESSES = 40


class DoubleArrayTrie:
    """From state ``s``, byte ``b`` leads to ``base[s] + b`` if ``owner`` of that slot is ``s``; ``key[s]`` is the key that ends in s, or -1.

    The keys are distinct byte strings.  States are placed level by level: all parents of a level guess a base at once,
    and those whose children fall on free slots keep it.  A parent that finds no place gets fresh slots at the end.
    """

    def __init__(self, keys: Sequence[bytes]):
        self.base, self.owner, self.key = np.zeros(1024, np.int64), np.full(1024, -1, np.int64), np.full(1024, -1, np.int64)
        self.owner[0] = -2
        self._used, self._random = 1, np.random.default_rng(0)
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        data = np.frombuffer(b"".join(keys[i] for i in order), np.uint8)
        size = np.array([len(keys[i]) for i in order], np.int64)
        offset, state, depth = np.cumsum(size) - size, np.zeros(len(keys), np.int64), 0
        longer = np.flatnonzero(size > 0)
        while len(longer):
            parent, label = state[longer], data[offset[longer] + depth].astype(np.int64)
            new = np.concatenate(([True], (parent[1:] != parent[:-1]) | (label[1:] != label[:-1])))
            child = self._place(parent[new], label[new])
            state[longer] = child[np.cumsum(new) - 1]
            depth += 1
            longer = longer[size[longer] > depth]
        self.key[state] = order
        self.base, self.owner, self.key = (x.astype(np.int32) for x in (self.base, self.owner, self.key))

    def _grow(self, slots: int) -> int:
        """Add free slots and return the first."""
        end = len(self.owner)
        self.base = np.concatenate((self.base, np.zeros(slots, np.int64)))
        self.owner, self.key = (np.concatenate((x, np.full(slots, -1, np.int64))) for x in (self.owner, self.key))
        return end

    def _place(self, parent: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Find slots for the children (parent, label), which are sorted by parent."""
        self._used += len(parent)
        if 2 * self._used > len(self.owner):
            self._grow(2 * self._used)
        parents, family = np.unique(parent, return_inverse=True)
        claim, left = np.zeros(len(self.owner), np.int64), np.arange(len(parent))
        for _ in range(_GUESSES):
            guess = self._random.integers(1, len(self.owner) - 256, len(parents))
            slot = guess[family[left]] + label[left]
            claim[slot] = family[left]
            lost = (self.owner[slot] != -1) | (claim[slot] != family[left])
            placed = np.bincount(family[left], lost, len(parents))[family[left]] == 0
            self.owner[slot[placed]] = parent[left[placed]]
            self.base[parent[left[placed]]] = guess[family[left[placed]]]
            left = left[~placed]
            if not len(left):
                break
        else:
            rest, family = np.unique(parent[left], return_inverse=True)
            self.base[rest] = self._grow(256 * (len(rest) + 1)) + 256 * np.arange(len(rest))
            self.owner[self.base[parent[left]] + label[left]] = parent[left]
        return self.base[parent] + label

    def step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and which of them exist."""
        after = self.base[state] + byte
        return after, self.owner[after] == state

    def walk(self, text: bytes) -> int:
        """The state that ``text`` leads to from the start, or -1."""
        state = 0
        for byte in text:
            after = int(self.base[state]) + byte
            if self.owner[after] != state:
                return -1
            state = after
        return state
