"""Test sequence packing against exhaustive search and per-item best fit, and check that token ids round-trip."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docintake.llm import jobs
from docintake.llm.packing import assemble_sequences, pack_documents
from docintake.llm.packing_plan import (
    best_fit_decreasing,
    find_dominant_set,
    reduce_by_dominance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    quick_settings,
    token_ids,
    unpack_ids,
    with_clashing_columns,
)
from tests.support.comparing import collect_rows
from tests.support.tables import make_df

CAPACITY = 40


def length_histogram(lengths):
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_bins(plan):
    return [
        [length for length, repeats in pattern for _ in range(repeats)]
        for pattern, count in plan
        for _ in range(count)
    ]


def brute_force_min_bins(lengths):
    packings = {()}
    for length in sorted(lengths, reverse=True):
        packings = {
            tuple(sorted([*loads[:bin_index], load + length, *loads[bin_index + 1 :]]))
            for loads in packings
            for bin_index, load in enumerate([*loads, 0])
            if load + length <= CAPACITY
        }
    return min(map(len, packings))


@settings(quick_settings, max_examples=600)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(8, 20), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    plan, remaining_counts = reduce_by_dominance(length_histogram(lengths), CAPACITY)
    fixed_bins = expand_bins(plan)
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(fixed_bins, remaining_lengths)) == sorted(lengths) and all(
        sum(items) <= CAPACITY for items in fixed_bins
    )
    assert len(fixed_bins) + brute_force_min_bins(
        remaining_lengths
    ) == brute_force_min_bins(lengths)


@pytest.mark.parametrize(
    ("others", "companions"),
    [
        ([21], []),
        ([20, 1, 1, 1], [20]),
        ([15, 11, 10], [15]),
        ([18, 9, 8], [18]),
        ([12, 7, 7, 8], [12, 8]),
        ([12, 10, 10, 7], None),
        ([12, 3, 3, 3], None),
    ],
)
def test_finds_dominant_set_for_remaining_capacity_of_20(others, companions):
    assert find_dominant_set(length_histogram(others), 20) == companions


@quick_settings
@given(st.lists(st.tuples(st.integers(1, CAPACITY), st.integers(1, 30)), max_size=12))
def test_histogram_best_fit_matches_per_item_best_fit(length_counts):
    lengths = sorted(
        (length for length, count in length_counts for _ in range(count)), reverse=True
    )
    loads = []
    for length in lengths:
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = expand_bins(best_fit_decreasing(length_histogram(lengths), CAPACITY))
    assert (
        sorted(map(sum, bins)) == sorted(loads)
        and sorted(sum(bins, []), reverse=True) == lengths
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    histogram = np.append(
        0, np.random.default_rng(0).integers(0, 10**11, 1024) // np.arange(10, 1034)
    )
    fixed_plan, remaining_counts = reduce_by_dominance(histogram, 1024)
    plan = fixed_plan + best_fit_decreasing(remaining_counts, 1024)
    assert (
        len(plan) < 4 * 1024
        and sum(count for _, count in plan)
        <= 1.001 * (histogram @ np.arange(1025)) / 1024
    )


def test_packs_each_token_once_and_splits_only_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(" ".join(generate_text(seed, seed % 37)) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "same id")]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows), "length", "key", "ids"
    )
    packed_df = pack_documents(docs, jobs.default_encoder(), 64)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    tokenized_docs = [(doc_id, token_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert Counter(
        (row.doc_id, row.piece, row.start, *unpack_ids(row.ids)) for row in pieces
    ) == Counter(expected)
    sequences = [b""] * (pieces[-1].sequence_id + 1)
    for row in pieces:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        assert (4 * row.length, row.ids_crc32) == (len(row.ids), zlib.crc32(row.ids))
        sequences[row.sequence_id] += row.ids
    assert all(0 < len(ids) <= 4 * 64 for ids in sequences) and {
        row.by_dominance for row in pieces
    } == {True, False}
    assert dict(
        collect_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    ) == dict(enumerate(sequences))
    assert collect_rows(
        pack_documents(docs.orderBy("text"), jobs.default_encoder(), 64)
    ) == collect_rows(packed_df)
    assert pack_documents(docs.limit(0), jobs.default_encoder()).isEmpty()


def test_job_sequence_count_is_near_optimal(spark, data_dir):
    pieces = collect_rows(
        jobs.packed_sequences(spark, data_dir), "sequence_id", "length"
    )
    assert (
        len({sequence_id for sequence_id, _ in pieces})
        <= 1.002 * sum(length for _, length in pieces) / 4096 + 1
    )
