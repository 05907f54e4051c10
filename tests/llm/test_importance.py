"""Test importance resampling and its parallel sort against a pure Python reference. All texts are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from docintake.llm import jobs, jobs_sql, regular_sampling
from docintake.llm.importance import HashedNgrams, keep_resampled, resample
from docintake.llm.regular_sampling import rank_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import make_df, read_stored_rows


def reference_importance_sample(
    rows,
    target,
    share=Fraction(1, 10),
    min_words=20,
    seed=2024,
    features=HashedNgrams(),
):
    def tokenize_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        words = tokenize_words(text)
        lengths = range(1, features.longest + 1)
        ngrams = (
            words[start : start + length]
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.n_buckets
            for ngram in ngrams
        ]

    def compute_gumbel_noise(doc_id):
        hash_value = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))

    doc_buckets = [hash_ngrams(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(bucket for buckets in bucket_lists for bucket in buckets)
        for bucket_lists in (doc_buckets, map(hash_ngrams, target))
    )
    n_source = source_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * n_source / ((count + 1) * n_target)
        for bucket, count in source_counts.items()
    }
    scored, candidates = [], []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(math.floor(1000 * math.log(ratios[bucket])) for bucket in buckets)
        scored.append(
            [
                doc_id,
                len(buckets),
                weight,
                None if doc_id is None else weight + compute_gumbel_noise(doc_id),
                None,
            ]
        )
        if doc_id is not None and len(tokenize_words(text)) >= min_words:
            candidates.append(scored[-1])
    for rank, row in enumerate(
        sorted(candidates, key=lambda row: (-row[3], row[0]))[
            : int(share * len(candidates))
        ],
        1,
    ):
        row[4] = rank
    return scored


@pytest.mark.parametrize(
    "rows_per_task",
    [100_000, 900],
    ids=["samples in one task", "samples ranked in parallel"],
)
def test_ranks_match_python_sort(spark, with_settings, rows_per_task):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(0)
    edge_values = [-(2**63), -256, -1, 0, 0, 0, 1, 32, 256, 2**63 - 1]
    rows = [
        (rng.choice(edge_values), rng.choice([0, rng.randrange(-(2**40), 2**40)]))
        for _ in range(3000)
    ]
    ranked = rank_rows(
        make_df(spark, "origin bigint, keys bigint", rows), rows_per_task=rows_per_task
    )
    assert_rows(ranked, [(*row, rank) for rank, row in enumerate(sorted(rows), 1)])


def test_each_segment_is_merged_in_its_own_partition(spark):
    runs = regular_sampling._SortedRuns(
        spark.range(40_000).selectExpr("xxhash64(id) AS value"), 2000
    )
    partition_sizes = (
        runs.ranked("rank").groupBy(F.spark_partition_id().alias("task")).count()
    )
    segment_sizes = collect_rows(runs.pieces().groupBy("segment").sum("size"))
    assert len(segment_sizes) > 10 and collect_rows(partition_sizes) == segment_sizes


@pytest.mark.parametrize("value", ["0L", "id", "if(id % 3 = 0, 7L, xxhash64(id))"])
def test_segments_stay_below_twice_target_size(spark, value):
    df = spark.range(64_000, numPartitions=7).selectExpr(f"{value} AS value", "id")
    segment_sizes = (
        regular_sampling._SortedRuns(df, 2000).pieces().groupBy("segment").sum("size")
    )
    assert max(size for _, size in collect_rows(segment_sizes)) < 2 * 2000


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "share": Fraction(2, 3),
            "min_words": 0,
            "seed": 5,
            "features": HashedNgrams(3, 97),
        },
    ],
)
def test_resample_matches_reference_for_edge_cases_and_tied_scores(spark, settings):
    target = [
        " ".join(generate_text(0, 40)),
        " ".join(generate_text(0, 40)),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        " ".join(generate_text(seed, 15 + seed % 10)) for seed in range(1, 100)
    ] + [target[0].upper()] * 4000
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "é, " * 700_000], -3),
        (None, texts[-1]),
        *[(5000, texts[-1])] * 2,
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows), "weight", "score", "rank"
    )
    expected = reference_importance_sample(rows, target, **settings)
    assert (
        max(
            Counter(
                score for doc_id, *_, score, rank in expected if rank and doc_id != 5000
            ).values()
        )
        > 1
    )
    assert_rows(resample(docs, make_docs_df(spark, target), **settings), expected)


def test_handles_empty_source_or_target(spark):
    texts = [" ".join(generate_text(seed, 30)) for seed in range(20)]
    assert_rows(
        resample(make_docs_df(spark, texts), make_docs_df(spark, [])),
        reference_importance_sample(list(enumerate(texts)), []),
    )
    assert resample(make_docs_df(spark, []), make_docs_df(spark, texts)).isEmpty()


def test_keeps_documents_similar_to_target_unchanged(spark):
    rng = random.Random(2)
    topics = [generate_text(seed, 50) for seed in range(5)]
    texts = [" ".join(rng.choices(topics[idx % 5], k=40)) for idx in range(300)]
    docs = with_clashing_columns(make_docs_df(spark, texts[:200]), "rank")
    sampled_rows = collect_rows(
        keep_resampled(docs, make_docs_df(spark, texts[200::5])),
        "doc_id",
        "text",
        "rank",
    )
    assert len(sampled_rows) == 20 and all(
        doc_id % 5 == 0 and text == texts[doc_id] for doc_id, text, _ in sampled_rows
    )


def test_job_matches_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    target = [row["text"] for row in read_stored_rows(data_dir, "benchmark")]
    assert_rows(
        jobs.resampled_documents(spark, data_dir),
        reference_importance_sample(rows, target),
    )


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.resampled_documents(spark, data_dir),
        jobs_sql.RESAMPLING_RANKS_SQL,
        data_dir,
    )
