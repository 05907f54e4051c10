"""Sentiment analysis jobs for social posts and other text sources.

The jobs use the stub model stored in ``model_tokens``. :func:`score_sentiment` and :func:`score_files`
accept a custom model, such as the one returned by :func:`docintake.plans.pretrained.load_text_models`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.models import stored
from docintake.models.interfaces import Classifier, Tokenizer
from docintake.operators import evaluation, sentiment, training
from docintake.operators.frames import create_small_dataframe, union_all
from docintake.operators.rejects import set_aside
from docintake.operators.skew import (
    get_earliest_rows,
    repartition_small_input,
    get_top_n_rows,
)
from docintake.session import new_temp_path
from docintake.sources.posts import parse_posts, read_posts, filter_well_formed
from docintake.sources.tables import read_table

# Limits the rank error of the approximate quantiles to 0.1% of a feed's posts.
_QUANTILE_ACCURACY = 1000


def score_files(
    spark: SparkSession,
    files: Sequence[str],
    tokenizer: Tokenizer,
    classifier: Classifier,
    *,
    batch_size: int = sentiment.BATCH_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Score every post in JSON Lines ``files``. Malformed lines get null scores and are kept in ``corrupt_line``."""
    posts = repartition_small_input(
        read_posts(spark, files, ["post_id", "text"], strict=strict)
    )
    scored = sentiment.score_texts(posts, tokenizer, classifier, batch_size=batch_size)
    return scored.select(
        "source_file", "post_id", "text", "negative", "positive", "corrupt_line"
    )


def score_with_stub_model(texts: DataFrame, data_dir: str) -> DataFrame:
    """Score the ``text`` column with the model in ``model_tokens``."""
    model = stored.load_sentiment_model(
        read_table(texts.sparkSession, data_dir, "model_tokens")
    )
    return sentiment.score_texts(texts, *model)


def _read_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "post_lines"))


def _parse_posts_with_text(lines: DataFrame, *extra_columns: str) -> DataFrame:
    return parse_posts(lines, ["text", *extra_columns]).filter(
        F.col("text").isNotNull()
    )


def _score_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_with_stub_model(
        _parse_posts_with_text(
            _read_post_lines(spark, data_dir).filter(F.col("label").isin(0, 1))
        ),
        data_dir,
    )


def preview_posts(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` well-formed records by ``line_id``, regardless of input partitioning."""
    posts = filter_well_formed(
        parse_posts(read_table(spark, data_dir, "post_lines"), ["text"])
    )
    return posts.select("line_id", "file_name", "text").orderBy("line_id").limit(count)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as token ids and an attention mask, padded to the longest post in its file."""
    tokenizer, _ = stored.load_sentiment_model(
        read_table(spark, data_dir, "model_tokens")
    )
    texts = _parse_posts_with_text(_read_post_lines(spark, data_dir)).select(
        "line_id", "file_name", "text"
    )
    tokens = sentiment.tokenize_texts(texts, tokenizer)
    return sentiment.pad_to_longest(
        tokens, tokenizer.pad_id, ["file_name"], ["line_id"]
    ).drop("file_name")


def score_sentiment(
    spark: SparkSession,
    data_dir: str,
    model: tuple[Tokenizer, Classifier] | None = None,
    *,
    batch_size: int = sentiment.BATCH_SIZE,
    rejects: str | None = None,
) -> DataFrame:
    """Return negative and positive probabilities for each well-formed post, or nulls if it has no text.

    Malformed lines are quarantined in ``rejects``, a new folder that is under the shared folder by default.
    """
    model = model or stored.load_sentiment_model(
        read_table(spark, data_dir, "model_tokens")
    )
    posts = sentiment.score_texts(
        parse_posts(_read_post_lines(spark, data_dir), ["text"]),
        *model,
        batch_size=batch_size,
    )
    scores = posts.select("line_id", "text", "negative", "positive", "corrupt_line")
    return set_aside(scores, rejects, "corrupt_line")


def score_text_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts, documents and chat turns in one run, tagging each row with its source."""

    def tag_source(
        source_name: str, df: DataFrame, id_column: str, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            F.lit(source_name).alias("source"),
            F.col(id_column).alias("source_id"),
            *extra_columns,
            "text",
        )

    posts = filter_well_formed(
        parse_posts(read_table(spark, data_dir, "post_lines"), ["text"])
    )
    sources = [
        tag_source("post", posts, "line_id"),
        tag_source("document", read_table(spark, data_dir, "documents"), "doc_id"),
        tag_source(
            "chat", read_table(spark, data_dir, "conversations"), "conv_id", "turn"
        ),
    ]
    scored = score_with_stub_model(
        repartition_small_input(union_all(sources)), data_dir
    )
    return scored.select(
        "source", "source_id", "turn", "n_tokens", "negative", "positive"
    )


def sentiment_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by processing outcome and the mean sentiment for each input file."""
    has_text = F.col("text").isNotNull()
    is_corrupt = F.col("corrupt_line").isNotNull()
    return (
        score_with_stub_model(
            parse_posts(_read_post_lines(spark, data_dir), ["text"]), data_dir
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(has_text).alias("n_scored"),
            F.count_if(~has_text & ~is_corrupt).alias("n_no_text"),
            F.count_if(is_corrupt).alias("n_unreadable"),
            F.count_if("truncated").alias("n_truncated"),
            F.avg("positive").alias("mean_positive"),
        )
    )


def most_negative_posts(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` most negative texts per feed, deduplicating first to avoid redundant inference."""
    distinct_texts = (
        _parse_posts_with_text(_read_post_lines(spark, data_dir))
        .groupBy("feed", "text")
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("n_copies"))
    )
    most_negative = get_top_n_rows(
        score_with_stub_model(distinct_texts, data_dir),
        ["feed"],
        ["margin", "line_id"],
        count,
    )
    return most_negative.select(
        "feed", "place", "line_id", "n_copies", "text", "negative"
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, negative count and mean sentiment per lowercased hashtag, deduplicating by post id."""
    hashtags = F.array_distinct(
        F.filter(F.transform("hashtags", F.lower), lambda hashtag: hashtag != "")
    )
    # Posts without an id are treated as distinct, so use line_id as their deduplication key.
    fallback_key = F.when(F.col("post_id").isNull(), F.col("line_id"))
    posts = (
        _parse_posts_with_text(_read_post_lines(spark, data_dir), "post_id", "hashtags")
        .select(
            "post_id",
            fallback_key.alias("own_line"),
            "line_id",
            "text",
            hashtags.alias("hashtags"),
        )
        .withColumn("text", F.when(F.size("hashtags") > 0, F.col("text")))
    )
    tagged_posts = get_earliest_rows(
        posts, ["post_id", "own_line"], ["line_id"]
    ).filter(F.size("hashtags") > 0)
    return (
        score_with_stub_model(tagged_posts, data_dir)
        .withColumn("hashtag", F.explode("hashtags"))
        .groupBy("hashtag")
        .agg(*sentiment.summary())
    )


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the positive probability and token count per feed."""
    feed_quantiles = (
        score_with_stub_model(
            _parse_posts_with_text(_read_post_lines(spark, data_dir)), data_dir
        )
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_posts"),
            F.percentile_approx("positive", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "positive"
            ),
            F.percentile_approx("n_tokens", [0.5, 0.99], _QUANTILE_ACCURACY).alias(
                "tokens"
            ),
        )
    )
    return feed_quantiles.select(
        "feed",
        "n_posts",
        *(
            F.col("positive")[i].alias(f"positive_p{percentile}")
            for i, percentile in enumerate((10, 50, 90))
        ),
        *(
            F.col("tokens")[i].alias(f"tokens_p{percentile}")
            for i, percentile in enumerate((50, 99))
        ),
    )


def evaluate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model against the hand-labelled posts of each feed."""
    return evaluation.evaluate_margins(_score_labelled_posts(spark, data_dir), "feed")


def calibrate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probability calibration on the hand-labelled posts and return its parameters and losses as one row."""
    calibration = evaluation.calibrate_margins(_score_labelled_posts(spark, data_dir))
    schema = "n_posts bigint, slope double, intercept double, loss_before double, loss_after double"
    return create_small_dataframe(spark, [calibration], schema)


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on the labelled training split, save the model and score all posts. ``split`` marks the holdout set."""
    model_path = model_path or new_temp_path(spark, "sentiment-model")
    is_labelled = F.col("label").isin(0, 1)
    split = training.holdout_split(F.when(is_labelled, F.col("label")), F.col("text"))
    posts = _parse_posts_with_text(_read_post_lines(spark, data_dir)).withColumn(
        "split", split
    )
    training.train_text_model(
        posts.filter(is_labelled & (F.col("split") == "train")), model_path
    )
    return training.apply_text_model(
        posts.select("line_id", "split", "text"), model_path
    ).drop("text")
