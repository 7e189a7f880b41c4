"""Word-level generalized suffix automaton (Blumer et al., 1987) for matching benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

Span = tuple[int, int]


class ItemAutomaton:
    """Recognizes every word n-gram of every item, using space linear in the total item length.

    A *window* is ``window`` consecutive words of an item, or the entire item if it is shorter.
    The state that represents a window is marked with the ids of the items containing it.
    """

    def __init__(
        self, items: Sequence[tuple[str, Sequence[bytes]]], window: int
    ) -> None:
        self._window = window
        self._shortest = min([window, *(len(words) for _, words in items if words)])
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._items: dict[int, set[str]] = defaultdict(set)
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._nearest_mark = self._mark_windows(items)

    def scan(self, words: Iterable[bytes]) -> tuple[list[Span], set[str], int]:
        """Find windows in ``words``; return the merged spans, item ids and longest match length."""
        edges = self._edges
        link = self._link
        length = self._length
        min_match_len = self._shortest
        vocabulary = edges[0]
        spans, matched_states = [], set()
        state = match_len = longest_match = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_len = 0
                continue
            while word not in edges[state]:
                state = link[state]
                match_len = length[state]
            state = edges[state][word]
            match_len += 1
            marked_state = (
                self._nearest_mark[state] if match_len >= min_match_len else 0
            )
            while marked_state:
                size = min(length[marked_state], self._window)
                if size <= match_len:
                    spans.append((end - size, end))
                    matched_states.add(marked_state)
                    longest_match = max(longest_match, match_len)
                marked_state = self._nearest_mark[link[marked_state]]
        return (
            merge_spans(spans),
            set().union(
                *(self._items[marked_state] for marked_state in matched_states)
            ),
            longest_match,
        )

    def _add_state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._edges) - 1

    def _extend(self, state: int, word: bytes) -> int:
        """Extend the automaton from ``state`` with ``word`` and return the resulting state."""
        if word in self._edges[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self._length[state] + 1, 0, {})
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the successor state for ``word``, cloned if it also represents longer n-grams."""
        target = self._edges[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._edges[target]))
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(self, items: Sequence[tuple[str, Sequence[bytes]]]) -> list[int]:
        """Mark window states and return each state's nearest marked state along suffix links."""
        states = sorted(range(1, len(self._edges)), key=self._length.__getitem__)
        window_state = list(range(len(self._edges)))
        for state in states:
            if self._length[self._link[state]] >= self._window:
                window_state[state] = window_state[self._link[state]]
        for item_id, words in items:
            state = 0
            for end, word in enumerate(words, 1):
                state = self._edges[state][word]
                if end >= min(self._window, len(words)):
                    self._items[window_state[state]].add(item_id)
        nearest = [0] * len(self._edges)
        for state in states:
            nearest[state] = (
                state if state in self._items else nearest[self._link[state]]
            )
        return nearest


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort half-open spans and merge those that are overlapping or adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
