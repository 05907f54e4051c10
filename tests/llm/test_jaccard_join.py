"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from docintake.llm import jaccard_join, jobs, jobs_sql, rows, unshared_shingles
from docintake.llm.arrays import lengths_to_offsets
from docintake.llm.jaccard_join import (
    drop_near_duplicates,
    group_by_jaccard,
    overlap_counts,
)
from docintake.llm.parity_sketches import min_symmetric_differences, parity_sketches
from docintake.llm.words import (
    WHITESPACE_TRANSLATION,
    tokenize_words,
    build_shingle_sets,
)
from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    components,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import make_df


def brute_force_clusters(texts, shingle_size=5, threshold=Fraction(4, 5)):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = list(map(get_shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components(range(len(texts)), edges).items()
    ]


def apply_random_edits(words, rng, n_edits, replacements):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(replacements)
    return words[: len(words) - rng.randrange(6)]


def test_overlap_counts_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    matrix = rng.random((70, 9000)) < rng.choice([0.02, 0.3], 9000)
    product = matrix.astype(int) @ matrix.T
    assert np.array_equal(
        overlap_counts(np.nonzero(matrix)[1], matrix.sum(axis=1)), np.triu(product, 1)
    )


@pytest.mark.parametrize("bits_per_hop", [9, 2], ids=["one hop", "three hops"])
def test_unshared_shingle_counts_are_independent_of_hop_count(
    spark, monkeypatch, bits_per_hop
):
    monkeypatch.setattr(unshared_shingles, "_BITS_PER_HOP", bits_per_hop)
    texts = [
        ["everywhere", *generate_text(seed % 150, 20), *generate_text(-seed, seed % 9)]
        for seed in range(200)
    ]
    doc_freq = Counter(word for words in texts for word in set(words))
    expected = [
        (doc_id, sum(doc_freq[word] == 1 for word in set(words)))
        for doc_id, words in enumerate(texts)
    ]
    docs = make_docs_df(spark, map(" ".join, texts)).toDF("id", "text")
    counts_df = unshared_shingles.count_unshared_shingles(
        docs,
        lambda batch: build_shingle_sets(
            tokenize_words(batch, WHITESPACE_TRANSLATION), 1
        ),
        1 << 25,
    )
    assert_rows(counts_df, [row for row in expected if row[1]])


def test_grouping_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    base_words = generate_text(1, 200)
    long_words = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(base_words[:end]) for end in (104, 84, 68, 55)),
        "ONE",
        "a b\tc",
        "A  b c\n",
        "a b c d",
        "É b c",
        "é b c",
        "x " * 5,
        "x " * 900,
        " ".join(long_words),
        " ".join(generate_text(3, 9) + long_words),
    ]
    expected = brute_force_clusters(texts)
    assert [component_id for _, _, component_id in expected[14:18]] == [14, 14, 14, 17]
    assert_rows(group_by_jaccard(make_docs_df(spark, texts)), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "settings"),
    [(5, Fraction(4, 5), NO_BROADCASTS), (2, Fraction(7, 8), {})],
)
def test_large_sparse_clusters_keep_all_edges_across_tiles(
    spark, with_settings, monkeypatch, width, threshold, settings
):
    with_settings(settings)
    monkeypatch.setattr(rows, "_MAX_BROADCAST_CELLS", 0)
    rng = random.Random(5)
    footer = generate_text(0, 25)
    templates = [generate_text(seed, 45) + footer for seed in (1, 1, 2, 3)]
    texts = [
        " ".join(apply_random_edits(rng.choice(templates), rng, rng.randrange(5), "xy"))
        for _ in range(400)
    ]
    texts += [
        " ".join(generate_text(seed, seed % 7) + footer) for seed in range(10, 70)
    ] + texts[:1] * 100
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, width, threshold)
    assert 20 < len({component_id for _, _, component_id in expected}) < 400
    assert_rows(
        group_by_jaccard(make_docs_df(spark, texts), width, threshold, tile_rows=4),
        expected,
    )


def test_sketches_lower_bound_symmetric_difference_for_any_lengths():
    hashes = np.random.default_rng(0).integers(0, 2**64, 9000, np.uint64)
    for sizes in ([1, 30, 33, 200], [4000, 4100, 8300]):
        sets = [hashes[start : start + size] for size in sizes for start in (0, 7)]
        sketches = parity_sketches(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        )
        exact_diffs = np.array(
            [[len(np.setxor1d(left, right)) for right in sets] for left in sets]
        )
        assert (min_symmetric_differences(sketches, sketches) <= exact_diffs).all()
    assert min_symmetric_differences(sketches, sketches)[0, 1] == exact_diffs[0, 1]


def test_templated_docs_below_threshold_are_not_replicated_to_every_tile(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = generate_text(1, 200)
    tile_row_counts = []
    original_multiply = jaccard_join._JaccardJoin.multiply
    variants = [
        [word + rng.choice("abcd") * (i % 10 == 5) for i, word in enumerate(template)]
        for _ in range(800)
    ]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *(apply_random_edits(variant, rng, 4, "xy") for variant in variants[:20]),
        ]
    ]

    def multiply_spy(self, tiles, rows):
        tile_row_counts.append(tiles.count())
        return original_multiply(self, tiles, rows)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "multiply", multiply_spy)
    expected = brute_force_clusters(texts)
    assert_rows(group_by_jaccard(make_docs_df(spark, texts), tile_rows=16), expected)
    assert len({component_id for _, _, component_id in expected}) < len(
        texts
    ) and tile_row_counts[1] < len(texts)


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(None, "b"), (2**63 - 1, "a"), (2**63 - 1, "b"), (-(2**63), "b")] * 2,
    )
    clashing_df = with_clashing_columns(
        docs, "id", "size", "place", "count", "component_id"
    )
    assert_rows(
        group_by_jaccard(clashing_df),
        [(2**63 - 1, 1, -(2**63)), (-(2**63), 1, -(2**63))],
    )
    assert collect_rows(drop_near_duplicates(clashing_df)) == [
        (-(2**63), "b", *["other"] * 6)
    ]
    assert group_by_jaccard(docs.limit(0)).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.similar_documents(spark, data_dir),
        jobs_sql.SHINGLE_COMPONENTS_SQL,
        data_dir,
    )
