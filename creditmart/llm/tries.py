"""Double-array tries over 64-bit symbols, walked by many positions at once."""

from __future__ import annotations

import numpy as np

TRIES = 32  # places tried at once for the children of a node


class DoubleArray:
    """A trie in two arrays: the child of state ``s`` for digit ``d`` is state
    ``base[s] + d``, if ``check`` says there that it belongs to ``s``.

    A symbol is spelled by the digits, in base 256, of its place among all symbols.
    ``parents``, ``symbols`` and ``ids`` describe the nodes; the parent of those right
    below the root is 0, all others have the id of another node.
    """

    def __init__(self, parents: np.ndarray, symbols: np.ndarray, ids: np.ndarray):
        self.symbols = np.unique(symbols)
        self.digits = max((max(len(self.symbols) - 1, 1).bit_length() + 7) // 8, 1)
        code = np.searchsorted(self.symbols, symbols)
        sorter = np.argsort(ids)
        above = np.zeros(len(ids), np.int64)  # nodes are numbered from 1, after the root
        inner = parents != 0
        above[inner] = sorter[np.searchsorted(ids, parents[inner], sorter=sorter)] + 1
        count, edges = len(ids) + 1, []
        for place in reversed(range(self.digits)):
            step = above * 256 + (code >> 8 * place & 255)
            if place:
                step, where = np.unique(step, return_inverse=True)
                child = count + np.arange(len(step))
                above, count = child[where], count + len(step)
            else:
                child = np.arange(1, len(ids) + 1)
            edges.append(np.stack([step, child]))
        edge, child = np.concatenate(edges, axis=1)
        order = np.argsort(edge)
        edge, child = edge[order], child[order]
        heads, first, counts = np.unique(edge // 256, return_index=True, return_counts=True)
        base = self._places(edge % 256, first, counts)

        state = np.zeros(count, np.int64)
        state[child] = np.repeat(base, counts) + edge % 256
        size = int(state.max(initial=0)) + 257
        self.base, self.check = np.full(size, -256, np.int32), np.full(size, -1, np.int32)
        self.ids = np.zeros(size, np.int64)
        self.base[state[heads]], self.check[state[child]] = base, state[edge // 256]
        self.ids[state[1:len(ids) + 1]] = ids

    @staticmethod
    def _places(digit: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A base for each node, so that no two children share a place."""
        several = np.argsort(-counts, kind="stable")[:int((counts > 1).sum())]
        taken = np.zeros(len(digit) + 256 * (len(several) + 2), bool)
        taken[0] = True  # the root
        base, end, random = np.zeros(len(counts), np.int64), 256, np.random.default_rng(0)
        # Nodes with most children first; those with one child fit anywhere.
        for at in several.tolist():
            own = digit[first[at]:first[at] + counts[at]]
            places = random.integers(1, end - 254, TRIES)
            free = ~taken[places[:, None] + own].any(axis=1)
            if free.any():
                base[at] = places[free.argmax()]
            else:
                base[at], end = end, end + 256
            taken[base[at] + own] = True
        single = np.flatnonzero(counts == 1)
        base[single] = np.flatnonzero(~taken)[:len(single)] - digit[first[single]]
        return base

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        """The places of symbols among all, -1 for those that the trie doesn't have."""
        if not len(self.symbols):
            return np.full(len(symbols), -1)
        at = np.minimum(np.searchsorted(self.symbols, symbols), len(self.symbols) - 1)
        return np.where(self.symbols[at] == symbols, at, -1)

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which positions go on by their symbol, and their next states."""
        alive = np.flatnonzero(codes >= 0)
        states, codes = states[alive], codes[alive]
        for place in reversed(range(self.digits)):
            to = self.base[states] + (codes >> 8 * place & 255)
            good = np.flatnonzero((to > 0) & (self.check[np.maximum(to, 0)] == states))
            alive, codes, states = alive[good], codes[good], to[good]
        return alive, states
