"""Vectorized word tokenization and hashing that operates directly on UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docintake.llm.arrays import lengths_to_offsets, splitmix64, concat_ranges

SPACE = ord(" ")
_BYTES = [bytes([code]) for code in range(256)]
# Translation tables that lowercase A-Z and map every word separator byte to a space.
WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
ALPHANUMERIC_TRANSLATION = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    text_starts: np.ndarray


def concat_text_bytes(texts: pa.Array, gap: bytes = b" ") -> tuple[bytes, np.ndarray]:
    """Concatenate ``texts`` with ``gap`` after each, treating nulls as empty. Return the bytes and per-text offsets."""
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", gap
    )
    offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
    return delimited.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def tokenize_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Split ``texts`` into words and compute a 64-bit hash of each word's normalized bytes."""
    data, text_starts = concat_text_bytes(texts)
    normalized = data.translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != SPACE, prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    offsets = np.searchsorted(starts, text_starts)
    return WordBatch(
        _hash_words(normalized, starts, ends), offsets, starts, ends, data, text_starts
    )


def _hash_words(normalized: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(normalized), "<u8", normalized + bytes(8), strides=1)
    lengths = ends - starts
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(prefixes + lengths.astype(np.uint64) * _ODD_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    for word_index in pending.tolist():
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            normalized[starts[word_index] : ends[word_index]]
        )
    return hashes


def deduplicate_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's ``hashes``, returning them with the updated offsets."""
    hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return hashes[first_indices], np.searchsorted(first_indices, offsets)


def build_shingle_sets(
    words: WordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles, with per-text offsets.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    word_counts = np.diff(words.bounds)
    pad_counts = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_counts), 0)
    n_windows = max(len(padded) - shingle_size + 1, 0)
    ngram_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(shingle_size):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += padded[offset : offset + n_windows]
    n_shingles = np.maximum(word_counts + pad_counts - shingle_size + 1, 0)
    valid_starts = concat_ranges(
        lengths_to_offsets(word_counts + pad_counts)[:-1], n_shingles
    )
    return deduplicate_hashes_per_text(
        splitmix64(ngram_hashes[valid_starts]), lengths_to_offsets(n_shingles)
    )


def iter_ngram_hashes(
    words: WordBatch, lengths: Collection[int], shingle_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (length, n-gram hashes at every word position) for each of ``lengths`` up to ``shingle_size``.

    Each hash matches :func:`build_shingle_sets` for a text of just those words. N-grams may cross text boundaries.
    """
    ngram_hashes = np.zeros(len(words.hashes) + 1, np.uint64)
    for length in range(1, shingle_size + 1):
        ngram_hashes = ngram_hashes[:-1] * _ODD_MULTIPLIER + words.hashes[length - 1 :]
        if length in lengths:
            yield length, splitmix64(
                ngram_hashes * pow(_ODD_MULTIPLIER, shingle_size - length, 2**64)
            )
