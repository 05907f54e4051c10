"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Level 0 holds the lowest bits of every value, level 1 the next bits of the values that need more, and
so on. Each level has a bitmap of continuation bits. A value's rank, the number of set bits before it,
is its index on the next level. Everything is stored as little-endian 64-bit words:

    header:    number of levels; width and count of each level;
    per level: its packed chunks and, except on the last level, its bitmap in blocks of
               nine words: the rank at the start of the block, then 512 continuation bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD = np.dtype("<u8")
_BITMAP_WORDS_PER_BLOCK = 8
_BLOCK_WORDS = 1 + _BITMAP_WORDS_PER_BLOCK
_BITMAP_BITS_PER_BLOCK = 64 * _BITMAP_WORDS_PER_BLOCK


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    shift: int
    chunks_at: int
    marks_at: int
    end: int


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size, by dynamic programming over bit positions."""
    bit_length_counts = np.bincount(np.maximum(np.frexp(values)[1], 1), minlength=2)
    n_bits = len(bit_length_counts) - 1
    n_longer_than = len(values) - np.cumsum(bit_length_counts)
    best_from = {n_bits: (0.0, [])}
    bitmap_cost = _BLOCK_WORDS / _BITMAP_WORDS_PER_BLOCK
    for low in reversed(range(n_bits)):
        best_from[low] = min(
            (
                n_longer_than[low] * (high - low + (high < n_bits) * bitmap_cost)
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_from.items()
        )
    return best_from[0][1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    # Every 64 chunks fill exactly ``width`` words, so each of the 64 slots has a fixed word index and shift.
    slots = (
        np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T.astype(WORD, order="C")
    )
    words = np.zeros((width, slots.shape[1]), WORD)
    for slot, values in enumerate(slots):
        word_index, shift = divmod(slot * width, 64)
        words[word_index] |= values << shift
        if shift + width > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return words.T.ravel()


def _unpack(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    slots = np.empty((64, words.shape[1]), np.uint32)
    for slot in range(64):
        word_index, shift = divmod(slot * width, 64)
        high_bits = words[word_index + 1] << (64 - shift) if shift + width > 64 else 0
        slots[slot] = (words[word_index] >> shift | high_bits) & ((1 << width) - 1)
    return slots.T.ravel()[:count]


def _build_rank_bitmap(bits: np.ndarray) -> np.ndarray:
    blocks = np.packbits(
        np.pad(bits, (0, -len(bits) % _BITMAP_BITS_PER_BLOCK)), bitorder="little"
    ).view(WORD)
    blocks = blocks.reshape(-1, _BITMAP_WORDS_PER_BLOCK)
    counts = np.bitwise_count(blocks).sum(axis=1, dtype=WORD)
    return np.column_stack([np.cumsum(counts) - counts, blocks]).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit ``values`` as a DAC."""
    widths = optimal_chunk_widths(values)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        parts.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_more_bits = values >= 1 << width
            parts.append(_build_rank_bitmap(has_more_bits))
            values = values[np.flatnonzero(has_more_bits)] >> width
    return np.concatenate([np.array(header, WORD), *parts])


def _levels(words, start: int) -> Iterator[_Level]:
    n_levels = int(words[np.array([start])][0])
    header = words[start + 1 + np.arange(2 * n_levels)].reshape(-1, 2).tolist()
    shift, chunks_offset = 0, start + 1 + 2 * n_levels
    for level, (width, count) in enumerate(header, 1):
        bitmap_offset = chunks_offset + -(-count // 64) * width
        end = (
            bitmap_offset
            + (level < n_levels) * -(-count // _BITMAP_BITS_PER_BLOCK) * _BLOCK_WORDS
        )
        yield _Level(width, count, shift, chunks_offset, bitmap_offset, end)
        shift, chunks_offset = shift + width, end


def decode(words: np.ndarray, start: int = 0) -> np.ndarray:
    """Decode all values of the DAC at word offset ``start``."""
    decoded = None
    for level in reversed(list(_levels(words, start))):
        values = _unpack(
            words[level.chunks_at : level.marks_at], level.width, level.count
        )
        if decoded is not None:
            bitmap = (
                words[level.marks_at : level.end]
                .reshape(-1, _BLOCK_WORDS)[:, 1:]
                .ravel()
            )
            has_more_bits = np.unpackbits(
                bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_more_bits)] |= decoded << level.width
        decoded = values
    return decoded


def values_at(words, positions: np.ndarray, start: int = 0) -> np.ndarray:
    """Decode the values at ``positions``, reading one chunk and one bitmap block per value and level.

    ``words`` is any object indexable by an array of word offsets, such as a lazily read file.
    """
    values = np.zeros(len(positions), WORD)
    pending = np.arange(len(positions))
    for level in _levels(words, start):
        first_bit = positions * level.width
        low = words[level.chunks_at + first_bit // 64]
        high = words[level.chunks_at + (first_bit + level.width - 1) // 64]
        shift = (first_bit % 64).astype(WORD)
        values[pending] |= (
            (low >> shift | high << 1 << (63 - shift)) & ((1 << level.width) - 1)
        ) << level.shift
        if level.marks_at == level.end:
            break
        block, bit = np.divmod(positions, _BITMAP_BITS_PER_BLOCK)
        blocks = words[
            level.marks_at + block[:, None] * _BLOCK_WORDS + np.arange(_BLOCK_WORDS)
        ]
        shifted_word = blocks[np.arange(len(blocks)), 1 + bit // 64] << (
            63 - bit % 64
        ).astype(WORD)
        preceding_counts = np.bitwise_count(blocks[:, 1:]) * (
            np.arange(_BITMAP_WORDS_PER_BLOCK) < bit[:, None] // 64
        )
        ranks = (
            blocks[:, 0]
            + preceding_counts.sum(axis=1, dtype=WORD)
            + np.bitwise_count(shifted_word << 1)
        )
        has_more_bits = shifted_word >> 63 == 1
        positions = ranks[has_more_bits].astype(np.int64)
        pending = pending[has_more_bits]
    return values.astype(np.uint32)
