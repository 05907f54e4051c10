"""Tests for post parsing, tokenization, sentiment scoring and model training. All posts are synthetic."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import BertWordPieceTokenizer

from docintake.models.wordpiece import TokenWeightClassifier, WordPieceTokenizer
from docintake.operators import evaluation, sentiment
from docintake.plans import posts, posts_sql
from docintake.plans.pretrained import score_sentiment_pretrained
from docintake.sources.posts import read_posts
from tests.support.comparing import assert_rows, collect_rows, query_duckdb
from tests.support.onnx_graphs import FLOAT, INT64, make_node, write_model
from tests.support.tables import at, make_df, read_stored_rows, write_tables

TOKENS = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "good",
    "bad",
    "go",
    "##od",
    "##s",
    "cafe",
    "!",
    "$",
    "保",
    "[",
    "]",
]
TOKEN_IDS = {token: 10**12 + idx for idx, token in enumerate(TOKENS)}
WEIGHTS = {"[PAD]": (99.0, 0.0), "good": (1000.0, 1001.0), "bad": (3.0, 0.0)}
MODEL = WordPieceTokenizer(TOKEN_IDS), TokenWeightClassifier(
    {TOKEN_IDS[token]: WEIGHTS.get(token, (0, 0)) for token in TOKENS}
)


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        ("", ""),
        ("GOODS!bad", "good ##s ! bad"),
        ("Café go­od\tba�\x00d", "cafe good bad"),
        ("go保$goodx 😀", "go 保 $ [UNK] [UNK]"),
        ("[SEP]", "[ [UNK] ]"),
        ("go" + "s" * 99, "[UNK]"),
    ],
)
def test_wordpiece_tokenization(text, tokens):
    assert MODEL[0]([text], 512) == (
        [[TOKEN_IDS[token] for token in f"[CLS] {tokens} [SEP]".split()]],
        [False],
    )


def test_truncation_keeps_prefix_and_counts_special_tokens():
    ids, truncated = MODEL[0](["good " * 510 + "​", "good " * 510 + "bad"], 512)
    assert ids[0] == ids[1] and len(ids[0]) == 512
    assert truncated == [False, True]


@pytest.mark.parametrize(("batch_size", "partitions"), [(1, 1), (120, 1), (7, 5)])
def test_scores_do_not_depend_on_batch_size_or_partitioning(
    spark, batch_size, partitions
):
    texts_df = make_df(
        spark,
        "text string",
        [("good " * count,) for count in [*range(121), 3, 3]] + [(None,)],
    )
    scored_df = sentiment.score_texts(
        texts_df.repartition(partitions), *MODEL, batch_size=batch_size
    )
    probabilities = {count: 1 / (1 + math.exp(-count)) for count in range(121)}
    expected = [
        (n + 2, float(n), 1 - probabilities[n], probabilities[n])
        for n in [*range(121), 3, 3]
    ] + [(None,) * 4]
    assert_rows(
        scored_df.select("n_tokens", "margin", "negative", "positive"), expected
    )


def test_all_null_batch_returns_null_scores(spark):
    assert collect_rows(
        sentiment.score_texts(make_df(spark, "text string", [(None,)]), *MODEL),
        "positive",
    ) == [(None,)]


def test_read_posts_parses_only_complete_json_objects(spark, tmp_path):
    valid_line = '{"id": 9007199254740993, "created_at": "2025-01-31T09:30+01:00", "user": {"id": 7},'
    valid_line += ' "full_text": "g\\u006fod"}'
    invalid_fields_line = '{"id": 1.5, "created_at": "2025", "user": 3, "lang": "en", "full_text": 5, "in": {"full_text": "x"}}'
    malformed_lines = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{}',
        '[{"id": 1}]',
        "null",
        "{'id': 1}",
    ]
    (tmp_path / "a b+.jsonl").write_text(
        "\n".join([valid_line, "", " \t", valid_line, invalid_fields_line])
    )
    (tmp_path / "c.jsonl").write_text("\r\n".join(malformed_lines))
    files = [str(path) for path in sorted(tmp_path.iterdir())]

    expected = [
        (files[0], 9007199254740993, at(1, 31, 8, 30), 7, None, "good", None)
    ] * 2
    expected += [
        (files[0], None, None, None, "en", None, None),
        *((files[1], *[None] * 5, line) for line in malformed_lines),
    ]
    assert_rows(
        read_posts(spark, files).withColumn(
            "source_file", F.substring_index("source_file", ":", -1)
        ),
        expected,
    )

    counts_df = posts.score_files(spark, files, *MODEL).agg(
        F.count("positive"), F.count("corrupt_line")
    )
    assert collect_rows(counts_df) == [(2, len(malformed_lines))]
    assert read_posts(spark, files[:1], strict=True).count() == 3
    with pytest.raises(Exception, match="Malformed line"):
        read_posts(spark, files, strict=True).count()


def test_onnx_export_matches_stored_model_scores(spark, data_dir, tmp_path):
    vocabulary = [
        row
        for row in read_stored_rows(data_dir, "model_tokens")
        if row["model"] == "sentiment"
    ]
    token_to_id = {row["token"]: idx for idx, row in enumerate(vocabulary)}
    BertWordPieceTokenizer(token_to_id).save(f"{tmp_path}/tokenizer.json")
    nodes = [
        make_node("Gather", ["weights", "input_ids"], "per_token"),
        make_node("Cast", ["attention_mask"], "mask", to=FLOAT),
        make_node("Unsqueeze", ["mask", "middle"], "row"),
        make_node("MatMul", ["row", "per_token"], "sums"),
        make_node("Squeeze", ["sums", "middle"], "logits"),
    ]
    inputs = {"input_ids": INT64, "attention_mask": INT64}
    weights = [row["weights"] for row in vocabulary]
    write_model(
        tmp_path / "model.onnx", nodes, inputs, ["logits"], weights=weights, middle=[1]
    )
    expected = query_duckdb(posts_sql.POST_SCORES, data_dir)
    assert_rows(
        score_sentiment_pretrained(spark, data_dir, str(tmp_path)), expected, 1e-4
    )


def generate_labelled_margins(count):
    rng = random.Random(2)
    labels = [rng.randrange(2) for _ in range(count)]
    return [
        (rng.choice("aab"), round(rng.gauss(label, 1.5), 1), label) for label in labels
    ]


def test_auc_counts_all_pairs_when_feed_spans_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*generate_labelled_margins(400), ("one-sided", 0.0, 1)]
    expected = [("one-sided", 0.0, None)]
    for feed in "ab":
        positives, negatives = (
            np.array([m for f, m, label in rows if (f, label) == (feed, target_label)])
            for target_label in (1, 0)
        )
        accuracy = ((positives > 0).sum() + (negatives <= 0).sum()) / (
            len(positives) + len(negatives)
        )
        expected.append(
            (
                feed,
                float(accuracy),
                float(np.sign(positives[:, None] - negatives).mean() + 1) / 2,
            )
        )
    metrics_df = evaluation.evaluate_margins(
        make_df(spark, "feed string, margin double, label int", rows), "feed"
    )
    assert_rows(metrics_df.select("feed", "accuracy", "auc"), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [*generate_labelled_margins(200), ("a", 3000.0, 0)],
        [("a", -900.0, 0), ("a", 2.0, 1)],
    ],
    ids=["noisy", "separable"],
)
def test_calibration_converges_with_extreme_margins(spark, rows):
    fit = evaluation.calibrate_margins(
        make_df(spark, "feed string, margin double, label int", rows)
    )
    margins, labels = np.array([row[1:] for row in rows]).T
    logits = fit.slope * margins + fit.intercept
    residuals = (1 + np.tanh(logits / 2)) / 2 - labels
    assert [
        residuals @ margins + fit.slope,
        residuals.sum() + fit.intercept,
    ] == pytest.approx([0, 0], abs=1e-5)
    losses = [
        np.mean(np.logaddexp(0, values) - labels * values)
        for values in (margins, logits)
    ]
    assert (fit.n_posts, fit.loss_before, fit.loss_after) == pytest.approx(
        (len(rows), *losses)
    )


def test_calibration_without_labels_returns_zero_coefficients(
    spark, data_dir, tmp_path
):
    no_posts_dir = write_tables(
        tmp_path, model_tokens=read_stored_rows(data_dir, "model_tokens")
    )
    assert collect_rows(posts.calibrate_sentiment(spark, no_posts_dir)) == [
        (0, 0.0, 0.0, None, None)
    ]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = f"""SELECT feed, list_sort(list(positive)), list_sort(list(n_tokens))
        FROM ({posts_sql.SCORED_POSTS}) GROUP BY feed"""
    values_by_feed = {
        feed: [probabilities] * 3 + [lengths] * 2
        for feed, probabilities, lengths in query_duckdb(exact_sql, data_dir)
    }
    result = collect_rows(posts.approx_sentiment_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (feed, len(values[0])) for feed, values in values_by_feed.items()
    }
    for feed, count, *estimates in result:
        for estimate, values, quantile in zip(
            estimates, values_by_feed[feed], (0.1, 0.5, 0.9, 0.5, 0.99)
        ):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert (
                values[min_rank - 1] - 1e-12 <= estimate <= values[max_rank - 1] + 1e-12
            )


def test_trained_model_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    lines_by_id = {
        row["line_id"]: row for row in read_stored_rows(data_dir, "post_lines")
    }
    result = collect_rows(posts.train_sentiment_classifier(spark, data_dir))
    held_out_predictions = {
        line_id: predicted for line_id, split, _, predicted in result if split == "test"
    }
    assert (
        np.mean(
            [
                lines_by_id[line_id]["label"] == predicted
                for line_id, predicted in held_out_predictions.items()
            ]
        )
        >= 0.7
    )

    flipped_label_rows = [
        {**row, "label": 1 - row["label"]} if line_id in held_out_predictions else row
        for line_id, row in lines_by_id.items()
    ]
    assert_rows(
        posts.train_sentiment_classifier(
            spark, write_tables(tmp_path, post_lines=flipped_label_rows)
        ),
        result,
    )


def test_training_without_labels_predicts_equal_class_probabilities(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        post_lines=[(1, "feed", "file", at(), json.dumps({"full_text": ""}), 7)],
    )
    assert_rows(
        posts.train_sentiment_classifier(spark, data_dir), [(1, "unlabelled", 0.5, 0)]
    )
