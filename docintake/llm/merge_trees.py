"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree stores the rank of the pair starting at symbol ``i``, with ``i`` in its low
bits. Each internal node stores the minimum of its children, so the root is the leftmost pair with the
lowest rank. A merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np

from docintake.llm.arrays import groups, concat_ranges

TOMBSTONE = -1
_NO_RANK = 2**30
_POSITION_BITS = 32
_PLACE_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = _NO_RANK << _POSITION_BITS
_SLOTS_PER_RULE = 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Trees are processed in vectorised batches that fit the CPU cache. Very small batches are faster word by word.
_LEAVES_IN_STEP, _FEWEST_IN_STEP = 1 << 17, 24


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)``. If a pair has several rules, the last takes precedence.

    A rule's rank is its list index or, with ``ranked_by_id``, its merged id, which need not be unique.
    """

    def __init__(
        self, rules: Sequence[tuple[int, int, int]], ranked_by_id: bool = False
    ) -> None:
        self._rules = np.array(rules, np.int32).reshape(-1, 3)
        self._rule_ranks = (
            self._rules[:, 2]
            if ranked_by_id
            else np.arange(len(self._rules), dtype=np.int32)
        )
        self.merged_ids = np.zeros(self._rule_ranks.max(initial=0) + 1, np.int32)
        self.merged_ids[self._rule_ranks] = self._rules[:, 2]

    @cached_property
    def rank_of(self) -> dict[tuple[int, int], int]:
        """Mapping from each mergeable pair to its rank."""
        return {
            (left, right): rank
            for rank, (left, right, _) in zip(
                self._rule_ranks.tolist(), self._rules.tolist()
            )
        }

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the ranks of a batch of pairs in a hash table with linear probing."""
        (table_keys, ranks), (keys, slots) = self._table, self._hashed(left, right)
        pair_ranks = ranks[slots]
        collisions = np.flatnonzero(
            (table_keys[slots] != keys) & (pair_ranks != _NO_RANK)
        )
        while len(collisions):
            slots[collisions] += 1
            pair_ranks[collisions] = ranks[slots[collisions]]
            collisions = collisions[
                (table_keys[slots[collisions]] != keys[collisions])
                & (pair_ranks[collisions] != _NO_RANK)
            ]
        return pair_ranks

    @property
    def _slot_bits(self) -> int:
        return (_SLOTS_PER_RULE * len(self._rules) + 1).bit_length()

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - self._slot_bits)
        ).view(np.int64)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        size = (1 << self._slot_bits) + len(self._rules)
        table_keys, ranks = [0] * size, [_NO_RANK] * size
        keys, slots = self._hashed(self._rules[:, 0], self._rules[:, 1])
        for rank, key, slot in zip(
            self._rule_ranks.tolist(), keys.tolist(), slots.tolist()
        ):
            while ranks[slot] != _NO_RANK and table_keys[slot] != key:
                slot += 1
            table_keys[slot], ranks[slot] = key, rank
        return np.array(table_keys, np.int64), np.array(ranks, np.int64)


def merge_word(word: Sequence[int], rules: MergeRules) -> Sequence[int]:
    """Apply BPE to a word of any length. Each merged pair becomes the merged id (left) and ``TOMBSTONE`` (right)."""
    width = len(word)
    rank_of = rules.rank_of
    symbols = array("i", chain(word, [TOMBSTONE]))
    next_pos = array("i", range(1, width + 2))
    prev_pos = array("i", range(-1, width))
    tree = array("q", [_NO_MERGE]) * (2 * width + 2)

    def update_leaf(pos: int) -> None:
        rank = rank_of.get((symbols[pos], symbols[next_pos[pos]]), _NO_RANK)
        node = width + pos
        subtree_min = rank << _POSITION_BITS | pos
        while node and tree[node] != subtree_min:
            tree[node] = subtree_min
            subtree_min = min(subtree_min, tree[node ^ 1])
            node = node >> 1

    for pos in range(width):
        update_leaf(pos)
    while tree[1] < _NO_MERGE:
        pos = tree[1] & _PLACE_MASK
        right = next_pos[pos]
        symbols[pos], symbols[right] = (
            rules.merged_ids.item(tree[1] >> _POSITION_BITS),
            TOMBSTONE,
        )
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for changed_pos in (right, max(prev_pos[pos], 0), pos):
            update_leaf(changed_pos)
    return symbols[:-1]


def merge_word_batch(words: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Vectorised :func:`merge_word` over matrix rows, applying one merge to each unfinished word per iteration.

    The width must be a power of two, and each row must end in at least one ``TOMBSTONE``. All trees share one
    array: the roots start at ``len(words)``, and the parent of any other node ``i`` is at ``i // 2``.
    """
    (n_words, width), symbols = words.shape, words.flatten()
    positions = np.arange(words.size)
    tree = np.empty(2 * words.size, np.int64)
    next_pos = positions + 1
    prev_pos = positions - 1
    levels = range(1, width.bit_length())
    tree[words.size :] = (
        rules.ranks(symbols, np.roll(symbols, -1)) << _POSITION_BITS | positions
    )
    for start in (words.size >> level for level in levels):
        tree[start : 2 * start] = np.minimum(
            tree[2 * start : 4 * start : 2], tree[2 * start + 1 : 4 * start : 2]
        )

    roots = tree[n_words : 2 * n_words]
    while len(best_pairs := roots[roots < _NO_MERGE]):
        pos = best_pairs & _PLACE_MASK
        right = next_pos[pos]
        symbols[pos], symbols[right] = (
            rules.merged_ids[best_pairs >> _POSITION_BITS],
            TOMBSTONE,
        )
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        pair_starts = np.concatenate([pos, prev_pos[pos[pos & (width - 1) > 0]]])
        tree[words.size + right] = _NO_MERGE
        tree[words.size + pair_starts] = (
            rules.ranks(symbols[pair_starts], symbols[next_pos[pair_starts]])
            << _POSITION_BITS
            | pair_starts
        )
        nodes = words.size + np.concatenate([right, pair_starts])
        subtree_min = tree[nodes]
        for _ in levels:
            subtree_min = np.minimum(subtree_min, tree[nodes ^ 1])
            nodes >>= 1
            tree[nodes] = subtree_min
    return symbols.reshape(words.shape)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Apply BPE to each word in ``symbols``, delimited by ``offsets``, marking deleted symbols with ``TOMBSTONE``."""
    merged, lengths = symbols.copy(), np.diff(offsets)
    for height, bucket in groups(np.frexp(lengths)[1]):
        for batch in np.array_split(
            bucket, min(len(bucket), -(-(len(bucket) << height) // _LEAVES_IN_STEP))
        ):
            if len(batch) < _FEWEST_IN_STEP:
                for start, end in zip(
                    offsets[batch].tolist(), offsets[batch + 1].tolist()
                ):
                    merged[start:end] = merge_word(symbols[start:end], rules)
                continue
            is_symbol = np.arange(1 << height) < lengths[batch, None]
            positions = concat_ranges(offsets[batch], lengths[batch])
            padded = np.full(is_symbol.shape, TOMBSTONE, symbols.dtype)
            padded[is_symbol] = symbols[positions]
            merged[positions] = merge_word_batch(padded, rules)[is_symbol]
    return merged
