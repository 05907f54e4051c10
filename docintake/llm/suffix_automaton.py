"""A generalised suffix automaton for matching n-grams from benchmark items against a stream of words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from docintake.llm.words import WordBatch

_ROOT = 0


class SuffixAutomaton:
    """Accepts exactly the contiguous word sequences found in any item, using at most two states per item word.

    A window is an n-gram of ``window_size`` words from an item, or the whole item if it is shorter. Each
    window maps to one state, and ``owners`` returns the ids of the items that contain it.
    """

    def __init__(
        self, items: WordBatch, item_ids: Sequence[str | None], window_size: int
    ) -> None:
        symbols, alphabet = pd.factorize(items.hashes)
        self._alphabet = pd.Index(alphabet)
        self._window = window_size
        self._next: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        sequences = [
            symbols[start:end].tolist() for start, end in pairwise(items.bounds)
        ]
        for sequence in sequences:
            state = _ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)
        self._word_pairs = pd.Index(pd.unique(self._pair_codes(symbols)))
        self._shortest_window = min(
            [window_size, *(len(sequence) for sequence in sequences if sequence)]
        )
        self._mark_windows(sequences, item_ids)

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._next.append(transitions)
        return len(self._next) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._next[state]:
            return self._exact_target(state, symbol)
        new_state = self._add_state(self._longest[state] + 1, _ROOT, {})
        while state >= 0 and symbol not in self._next[state]:
            self._next[state][symbol] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``symbol``, cloning if necessary."""
        target = self._next[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(symbol) == target:
            self._next[state][symbol] = clone
            state = self._link[state]
        return clone

    def _mark_windows(
        self, sequences: list[list[int]], item_ids: Sequence[str | None]
    ) -> None:
        paths = [[state for state, _ in self._walk(sequence)] for sequence in sequences]
        short_item_states = {path[-1] for path in paths if 0 < len(path) < self._window}
        # For each state, follow suffix links to the states of its last full window and its longest short item.
        self._full_window, self._short_item = [_ROOT] * len(self._next), [_ROOT] * len(
            self._next
        )
        for state in np.argsort(self._longest)[1:].tolist():
            link = self._link[state]
            self._full_window[state] = (
                state if self._longest[link] < self._window else self._full_window[link]
            )
            self._short_item[state] = (
                state if state in short_item_states else self._short_item[link]
            )
        self._owners: dict[tuple[int, int], set[str | None]] = defaultdict(set)
        for item_id, path in zip(item_ids, paths):
            if 0 < len(path) < self._window:
                self._owners[path[-1], len(path)].add(item_id)
            for state in path[self._window - 1 :]:
                self._owners[self._full_window[state], self._window].add(item_id)

    def _pair_codes(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols[:-1] + 1) * (len(self._alphabet) + 1) + symbols[1:] + 1

    def _walk(self, symbols: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol. Symbols must be in the alphabet."""
        state = length = _ROOT
        for symbol in symbols:
            while symbol not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._next[state][symbol]
            length = length + 1
            yield state, length

    def _promising_runs(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate spans that are long enough to contain a window.

        A match cannot cross a text boundary or a bigram absent from all items, so spans are split there.
        """
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = self._word_pairs.get_indexer(self._pair_codes(symbols)) < 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = (np.diff(boundaries) >= self._shortest_window) & (
            symbols[boundaries[:-1]] >= 0
        )
        return zip(
            boundaries[:-1][is_candidate].tolist(),
            boundaries[1:][is_candidate].tolist(),
        )

    def occurrences(
        self, words: WordBatch
    ) -> Iterator[tuple[int, tuple[int, int], int]]:
        """Yield every occurrence of a window, ordered by end position.

        Each result holds the exclusive end position, the window as (state, word count), and the match
        length: the longest match ending there for a full window, or the item length for a shorter item.
        """
        symbols = self._alphabet.get_indexer(words.hashes)
        for start, stop in self._promising_runs(symbols, words.bounds):
            for end, (state, length) in enumerate(
                self._walk(symbols[start:stop].tolist()), start + 1
            ):
                if length >= self._window:
                    yield end, (self._full_window[state], self._window), length
                item_state = self._short_item[state]
                while item_state != _ROOT:
                    if length >= self._longest[item_state]:
                        yield end, (
                            item_state,
                            self._longest[item_state],
                        ), self._longest[item_state]
                    item_state = self._short_item[self._link[item_state]]

    def owners(self, windows: set[tuple[int, int]]) -> set[str]:
        """Return the ids of all items that contain any of the ``windows``."""
        return set().union(*(self._owners[window] for window in windows)) - {None}
