"""A Bloom filter over benchmark windows that rules out most texts in a single scan, regardless of benchmark size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    concat_ranges,
)
from docintake.llm.rows import batched_text_udf
from docintake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WordBatch,
    tokenize_words,
    iter_ngram_hashes,
    build_shingle_sets,
)
from docintake.operators.arrow_stages import BroadcastModel
from docintake.operators.skew import repartition_small_input
from docintake.session import materialize

_BITS_PER_ITEM_BYTE = 16
_MAX_CELLS = 1 << 23
_PROBE_SEEDS = splitmix64(np.arange(1, 9, dtype=np.uint64))
_SCREEN_RESULT_SCHEMA = """n_words bigint, is_suspect boolean,
    passages array<struct<start: int, text: binary, windows: array<bigint>>>"""


def _mark_windows(
    items_df: DataFrame, window_size: int, n_cells: int
) -> tuple[np.ndarray, list[int]]:
    """Build the Bloom filter and return its 64-bit cells and the distinct window lengths in words."""

    def compute_bit_positions(texts: pa.Array):
        words = tokenize_words(texts, ALPHANUMERIC_TRANSLATION)
        hashes, offsets = build_shingle_sets(words, window_size)
        bit_positions = splitmix64(hashes[:, None] + _PROBE_SEEDS) % (64 * n_cells)
        return np.minimum(np.diff(words.bounds), window_size), to_list_array(
            bit_positions.ravel().view(np.int64), offsets * len(_PROBE_SEEDS)
        )

    bits_col = batched_text_udf(
        compute_bit_positions, "length bigint, bits array<bigint>"
    )("text")
    bits_df = materialize(
        repartition_small_input(items_df)
        .select(bits_col.alias("marks"))
        .select("marks.*")
    )
    by_cell = bits_df.select(F.explode("bits").alias("bit")).groupBy(
        F.shiftright("bit", 6).cast("int").alias("cell")
    )
    nonzero_cells = by_cell.agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    ).toArrow()
    bloom_filter = np.zeros(n_cells, np.uint64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter, [
        row.length
        for row in bits_df.select("length").filter("length > 0").distinct().collect()
    ]


def _find_candidate_windows(
    words: WordBatch, bloom_filter: np.ndarray, lengths: list[int], window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word, exclusive end word, and hash of each n-gram that matches the filter, sorted by start."""
    candidates = [np.empty((3, 0), np.int64)]
    for length, hashes in iter_ngram_hashes(words, lengths, window_size):
        starts = np.arange(len(hashes))
        for seed in _PROBE_SEEDS:
            bit_positions = splitmix64(hashes[starts] + seed) % (64 * len(bloom_filter))
            starts = starts[
                bloom_filter[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
            ]
        starts = starts[
            starts + length
            <= words.bounds[np.searchsorted(words.bounds, starts, side="right")]
        ]
        candidates.append(
            np.stack([starts, starts + length, hashes[starts].view(np.int64)])
        )
    windows = np.concatenate(candidates, axis=1)
    return tuple(windows[:, np.argsort(windows[0], kind="stable")])


def _merge_windows_into_passages(
    words: WordBatch,
    window_starts: np.ndarray,
    window_ends: np.ndarray,
    hashes: np.ndarray,
) -> pa.Array:
    """Merge overlapping windows into a list of passages for each text."""
    running_max_end = np.maximum.accumulate(np.concatenate([[0], window_ends]))
    passage_offsets = np.append(
        np.flatnonzero(window_starts >= running_max_end[:-1]), len(window_starts)
    )
    byte_starts = words.starts[window_starts[passage_offsets[:-1]]]
    byte_ends = words.ends[running_max_end[passage_offsets[1:]] - 1]
    text_offsets = np.searchsorted(window_starts[passage_offsets[:-1]], words.bounds)
    sizes = byte_ends - byte_starts
    fields = {
        "start": pa.array(
            byte_starts - np.repeat(words.text_starts[:-1], np.diff(text_offsets)),
            pa.int32(),
        ),
        "text": to_binary_array(
            np.frombuffer(words.data, np.uint8)[concat_ranges(byte_starts, sizes)],
            lengths_to_offsets(sizes),
        ),
        "windows": to_list_array(hashes, passage_offsets),
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), passages)


def screen_texts(items_df: DataFrame, window_size: int, item_bytes: int) -> Column:
    """Screen the ``text`` column, returning a struct of ``n_words``, ``is_suspect`` and candidate ``passages``.

    Every occurrence of a window from ``items_df`` is contained in a passage. Each passage has its ``start`` byte
    offset, its ``text`` and the hashes of its candidate ``windows``, as computed by :func:`window_hashes`.

    The filter grows with ``item_bytes`` up to 64 MB. Beyond roughly 100 MB of items the false positive
    rate rises, which affects run time but not correctness.
    """
    n_cells = min(_MAX_CELLS, item_bytes * _BITS_PER_ITEM_BYTE // 64 + 1)
    bloom_filter, lengths = _mark_windows(items_df, window_size, n_cells)
    broadcast_filter = BroadcastModel(items_df.sparkSession, bloom_filter)

    def suspect_benchmark_windows(texts: pa.Array):
        words = tokenize_words(texts, ALPHANUMERIC_TRANSLATION)
        passages = _merge_windows_into_passages(
            words,
            *_find_candidate_windows(
                words, broadcast_filter.value, lengths, window_size
            ),
        )
        return np.diff(words.bounds), np.diff(passages.offsets) > 0, passages

    return batched_text_udf(suspect_benchmark_windows, _SCREEN_RESULT_SCHEMA)("text")


def window_hashes(window_size: int) -> Column:
    """Return the distinct window hashes of each benchmark item in the ``text`` column."""

    def hash_windows(texts: pa.Array):
        hashes, offsets = build_shingle_sets(
            tokenize_words(texts, ALPHANUMERIC_TRANSLATION), window_size
        )
        return [to_list_array(hashes.view(np.int64), offsets)]

    return batched_text_udf(hash_windows, "hashes array<bigint>")("text").hashes
