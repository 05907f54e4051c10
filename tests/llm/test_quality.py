"""Test ordinal regression on data with known weights and the quality classifier on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docintake.llm import jobs
from docintake.llm.arrays import lengths_to_offsets
from docintake.llm.ordinal import SparseBinaryMatrix, fit_ordinal
from docintake.llm.quality import grade_documents, hashed_features, train_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_df, read_stored_rows

# Arbitrary marker words that determine the grade of a synthetic text.
GRADE_MARKERS = {1: "dreadful", 3: "passable", 4: "decent", 9: "splendid"}


def make_graded_docs(spark, n_docs=200):
    grades = [list(GRADE_MARKERS)[doc_id % 4] for doc_id in range(n_docs)]
    docs = make_docs_df(
        spark,
        [
            " ".join([*generate_text(doc_id, 30), GRADE_MARKERS[grade]])
            for doc_id, grade in enumerate(grades)
        ],
    )
    return docs, make_df(spark, "doc_id bigint, grade int", list(enumerate(grades)))


def make_flags(matrix):
    return SparseBinaryMatrix(
        np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)), matrix.shape[1]
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0, 0.5]
    thresholds = [-1.0, 0.2, 0.5, 2.5]
    features = rng.integers(0, 2, (40_000, 4), np.int8)
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=40_000))
    model = fit_ordinal(make_flags(features), grades, 0.01)
    assert model.weights == pytest.approx(
        weights, abs=0.06
    ) and model.thresholds == pytest.approx(thresholds, abs=0.06)
    probabilities = model.probabilities(make_flags(features))
    assert probabilities.min() > 0 and np.allclose(probabilities.sum(axis=1), 1)


def test_small_fit_matches_reference_proximal_gradient_descent():
    rng = np.random.default_rng(1)
    features = rng.random((60, 8)) < 0.3
    grades = np.searchsorted(
        [-0.5, 1], features[:, :3] @ [3, -3, 1] + rng.logistic(size=60)
    )

    def smooth_loss(params):
        prob_at_least = 1 / (1 + np.exp(params[8:] - (features @ params[:8])[:, None]))
        likelihood = -np.diff(prob_at_least, axis=1, prepend=1, append=0)[
            np.arange(60), grades
        ]
        return -np.log(likelihood).sum() + 0.1 * params[:8] @ params[:8] / 2

    params = np.array([0.0] * 9 + [1.0])
    for _ in range(1000):
        params -= (
            0.02
            * np.array(
                [
                    smooth_loss(params + delta) - smooth_loss(params - delta)
                    for delta in np.eye(10) / 2e5
                ]
            )
            * 1e5
        )
        params[:8] -= params[:8].clip(-0.02 * 1.5, 0.02 * 1.5)
    model = fit_ordinal(
        make_flags(features), grades, ridge=0.1, lasso=1.5, tolerance=1e-9
    )
    assert 0 in params and [*model.weights, *model.thresholds] == pytest.approx(
        params, abs=1e-4
    )


def test_classifier_learns_1500_rare_toxic_words(spark):
    rng = random.Random(0)
    words = list(dict.fromkeys(generate_text(1, 4000)))
    rng.shuffle(words)
    toxic_words = words[:1500]
    benign_words = words[1500:]
    grades = [doc_id % 2 for doc_id in range(20_000)]
    texts = [
        [
            *rng.choices(benign_words, k=30),
            rng.choice(benign_words if grade else toxic_words),
        ]
        for grade in grades
    ]
    docs = make_docs_df(spark, map(" ".join, texts))
    ratings = make_df(spark, "doc_id bigint, grade int", enumerate(grades))
    model = train_quality_model(docs, ratings.filter("doc_id < 18000"))
    graded_df = grade_documents(docs.filter("doc_id >= 18000"), model, 1)
    retention_by_grade = dict(
        collect_rows(
            graded_df.groupBy(F.col("doc_id") % 2).agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_by_grade[0] < 0.05 and retention_by_grade[1] > 0.98


def test_expected_grades_match_ratings_and_edge_cases_are_scored(spark):
    docs, ratings = make_graded_docs(spark)
    dirty_ratings = ratings.union(
        make_df(
            spark, "doc_id bigint, grade int", [(None, 0), (0, None), (0, 9), (999, 0)]
        )
    )
    model = train_quality_model(
        with_clashing_columns(docs.union(docs), "grade", "features"), dirty_ratings
    )
    assert model.regression.grades.tolist() == list(GRADE_MARKERS)

    unseen_texts = [
        " ".join([*generate_text(-grade, 50_000), marker])
        for grade, marker in GRADE_MARKERS.items()
    ]
    graded_df = grade_documents(
        with_clashing_columns(
            make_docs_df(spark, [*unseen_texts, *EDGE_CASE_TEXTS]), "kept", "fields"
        ),
        model,
        4,
    )
    rows = [
        row[1:]
        for row in sorted(
            collect_rows(graded_df, "doc_id", "expected_grade", "kept", "fields")
        )
    ]
    assert rows[:4] == [
        (pytest.approx(grade, abs=0.4), grade >= 4, "other") for grade in GRADE_MARKERS
    ]
    assert rows[4] == rows[5] and all(
        1 <= expected_grade <= 9 for expected_grade, _, _ in rows
    )
    assert grade_documents(docs.limit(0), model, 4).isEmpty()


def test_capped_training_sample_is_independent_of_partitioning(spark):
    docs, ratings = make_graded_docs(spark)
    model_a, model_b = (
        train_quality_model(
            docs.repartition(n), ratings.repartition(n), max_examples=50
        )
        for n in (1, 7)
    )
    assert np.array_equal(model_a.features, model_b.features)
    assert np.array_equal(model_a.regression.weights, model_b.regression.weights)


@pytest.mark.parametrize("condition", ["false", "grade = 1"])
def test_keeps_all_documents_when_trained_on_fewer_than_two_grades(spark, condition):
    docs, ratings = make_graded_docs(spark, 8)
    graded_df = grade_documents(
        docs, train_quality_model(docs, ratings.filter(condition)), 4
    )
    assert collect_rows(graded_df, "expected_grade", "kept") == [(None, True)] * 8


def test_predicts_held_out_labels(spark, data_dir):
    docs = jobs.read_corpus_table(spark, data_dir, "documents")
    ratings = jobs.labels_to_grades(jobs.read_corpus_table(spark, data_dir, "labels"))
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    graded_df = grade_documents(
        docs.filter(is_held_out),
        train_quality_model(docs.filter(~is_held_out), ratings),
        jobs.CLEAN,
    )
    predictions = collect_rows(graded_df.join(ratings, "doc_id"), "grade", "kept")
    assert (
        np.mean([is_kept for grade, is_kept in predictions if grade == jobs.CLEAN])
        >= 0.95
    )
    assert (
        np.mean([is_kept for grade, is_kept in predictions if grade != jobs.CLEAN])
        <= 0.2
    )


def test_job_scores_match_model_predictions(spark, data_dir):
    ratings = jobs.labels_to_grades(jobs.read_corpus_table(spark, data_dir, "labels"))
    model = train_quality_model(
        jobs.read_corpus_table(spark, data_dir, "documents"), ratings
    )
    weights = dict(zip(model.features.tolist(), model.regression.weights))
    expected = []
    for row in read_stored_rows(data_dir, "documents"):
        score = sum(
            weights.get(feature, 0)
            for feature in hashed_features(pa.array([row["text"]]))[0].tolist()
        )
        prob_non_toxic, prob_clean = (
            1 / (1 + np.exp(model.regression.thresholds - score))
        ).tolist()
        expected.append(
            (row["doc_id"], prob_non_toxic + prob_clean, prob_clean, prob_clean >= 0.5)
        )
    assert_rows(jobs.document_quality(spark, data_dir), expected)
