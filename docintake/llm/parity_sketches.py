"""Parity sketches for pruning pairs of shingle sets that are provably too different, at a few bits per shingle.

Each shingle flips one bit of its set's sketch (Sandes et al., 2020). Shared shingles cancel out, so the
Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

_LEAST_BITS, _BITS_PER_SHINGLE = 64, 2
_BYTES_PER_PRODUCT = 512


def parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Build a sketch for each set of ``hashes`` delimited by ``offsets``. Sketch lengths are powers of two."""
    sketches = []
    for start, end in pairwise(offsets.tolist()):
        n_bits = max(_LEAST_BITS, 1 << (_BITS_PER_SHINGLE * (end - start)).bit_length())
        flip_counts = np.bincount(
            (hashes[start:end] % n_bits).astype(np.int64), minlength=n_bits
        )
        sketches.append(np.packbits(flip_counts & 1).tobytes())
    return sketches


def min_symmetric_differences(
    left_sketches: Sequence[bytes], right_sketches: Sequence[bytes]
) -> np.ndarray:
    """Return a lower bound on the size of the sets' symmetric difference for each (left, right) pair of sketches."""
    n_bytes = min(map(len, [*left_sketches, *right_sketches]))

    def xor_fold(sketches: Sequence[bytes]) -> np.ndarray:
        chunks = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, n_bytes)
        return np.bitwise_xor.reduceat(
            chunks, np.cumsum([0, *map(len, sketches)])[:-1] // n_bytes
        )

    folded = (xor_fold(left_sketches), xor_fold(right_sketches))
    dot_products = np.zeros((len(left_sketches), len(right_sketches)), np.int64)
    for start in range(0, n_bytes, _BYTES_PER_PRODUCT):
        left, right = (
            1
            - np.float32(2) * np.unpackbits(side[:, start:][:, :_BYTES_PER_PRODUCT], 1)
            for side in folded
        )
        dot_products += (left @ right.T).astype(np.int64)
    return (8 * n_bytes - dot_products) // 2
