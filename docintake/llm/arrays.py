"""NumPy and Arrow helpers for processing data within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scanning a text needs about twenty times its size in temporary arrays.
_PORTION_BYTES = 2 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``lengths``, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )
    return starts, np.diff(starts, append=len(values))


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, length in zip(*runs(keys[order])):
        yield int(keys[order[start]]), order[start : start + length]


def smallest_reachable(
    n_nodes: int, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given undirected ``source``-``other`` edges."""
    roots = np.arange(n_nodes)
    while (is_unmerged := source != other).any():
        source = source[is_unmerged]
        other = other[is_unmerged]
        np.minimum.at(roots, np.maximum(source, other), np.minimum(source, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        source, other = roots[source], roots[other]
    return roots


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about 2 MB of texts or numeric lists. A single text or list is never split."""
    if pa.types.is_list(texts.type):
        sizes = pc.multiply(
            pc.list_value_length(texts), texts.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(texts)
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*runs(offsets // _PORTION_BYTES)[0].tolist(), len(texts)]
        )
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of ``lists`` and the length of each list."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False),
        pc.list_value_length(lists).to_numpy(),
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices of ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each slice of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
