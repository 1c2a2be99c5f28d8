"""Suffix trees of number sequences, and how far two suffixes agree, in constant time.

The tree is built by Ukkonen's algorithm. A walk around it notes, between one
leaf and the next, how deep their deepest common ancestor lies; the least such
depth between two leaves is the length of the prefix that their suffixes share.
"""

from __future__ import annotations

import numpy as np

#: Ends every sequence; smaller than all its numbers.
END = -1


class SuffixTree:
    """All suffixes of ``sequence`` (numbers from 0 on), the empty one included."""

    def __init__(self, sequence: list[int]):
        self.text = [*sequence, END]
        self.start, self.end, self.suffix = [0], [0], [-1]
        self.children: list[dict[int, int] | None] = [{}]
        self._build()

    def _node(self, start: int, end: int, suffix: int, children: dict[int, int] | None) -> int:
        self.start.append(start)
        self.end.append(end)
        self.suffix.append(suffix)
        self.children.append(children)
        return len(self.start) - 1

    def _build(self) -> None:
        text, start, end, children = self.text, self.start, self.end, self.children
        size = len(text)
        links: dict[int, int] = {}
        # The place reached so far: ``matched`` symbols down the edge that begins with text[edge].
        node = edge = matched = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not matched:
                    edge = i
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = self._node(i, size, i - waiting + 1, None)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    span = end[below] - start[below]
                    if matched >= span:
                        node, edge, matched = below, edge + span, matched - span
                        continue
                    middle = start[below] + matched
                    if text[middle] == symbol:
                        matched += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    split = self._node(start[below], middle, -1, {text[middle]: below})
                    children[node][text[edge]] = split
                    start[below] = middle
                    children[split][symbol] = self._node(i, size, i - waiting + 1, None)
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                waiting -= 1
                if node:
                    node = links.get(node, 0)
                elif matched:
                    matched -= 1
                    edge = i - waiting + 1

    def leaves(self, *, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and the depth of the common ancestor of each with the one before.

        With ``descending``, larger numbers come first; a prefix of a suffix
        comes before it in either order.
        """
        order, turns = [], []
        start, end, suffix, children = self.start, self.end, self.suffix, self.children
        stack, low = [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            if above < low:
                low = above
            below = children[node]
            if below is None:
                order.append(suffix[node])
                turns.append(low)
                low = len(self.text)
                continue
            depth = above + end[node] - start[node]
            # The stack turns the order round, so the first suffix goes in last.
            symbols = sorted(below, reverse=not descending)
            if descending and symbols[0] == END:
                symbols.append(symbols.pop(0))
            stack.extend([(below[s], depth) for s in symbols])
        return np.array(order), np.array(turns)


class SharedPrefixes:
    """Answers how many numbers two suffixes have in common from their start."""

    def __init__(self, order: np.ndarray, turns: np.ndarray):
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [turns.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(turns):
            half, row = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different suffixes ``a[i]``, ``b[i]`` the length of their common prefix."""
        first, second = self.rank[a], self.rank[b]
        low, high = np.minimum(first, second) + 1, np.maximum(first, second) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.least[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return out
