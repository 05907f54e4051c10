"""Tokenize and score the ``text`` column of a batch or streaming DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions.arrays import softmax
from docintake.models.interfaces import Classifier, Tokenizer
from docintake.operators.arrow_stages import BroadcastModel
from docintake.operators.skew import join_lookup, materialize_for_broadcast
from docintake.session import materialize

# The model's maximum sequence length, including special tokens, and the number of texts per inference call.
MAX_TOKENS = 512
BATCH_SIZE = 120
# Tokenization multiplies a text's memory footprint, so texts are processed in chunks of a few megabytes.
_MAX_CHUNK_BYTES = 4 << 20


def score_texts(
    df: DataFrame,
    tokenizer: Tokenizer,
    classifier: Classifier,
    *,
    batch_size: int = BATCH_SIZE,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """Add ``n_tokens``, ``truncated``, ``margin`` and the probabilities ``negative`` and ``positive``.

    ``margin`` is the positive logit minus the negative one, so it can rank texts even when probabilities
    saturate near 1. Null text produces nulls. The attention mask is always passed, so a score does not
    depend on the other texts in its batch. Texts are batched by length to minimize padding.
    """
    broadcast_model = BroadcastModel(df.sparkSession, (tokenizer, classifier))

    def classify(texts: list[str]) -> dict[str, pa.Array]:
        tokenize, model = broadcast_model.value
        token_ids, truncated = tokenize(texts, max_tokens)
        lengths = np.array([len(row) for row in token_ids], np.int32)
        logits = np.empty((len(texts), 2))
        sorted_indices = np.argsort(lengths, kind="stable")
        for start in range(0, len(texts), batch_size):
            batch_indices = sorted_indices[start : start + batch_size]
            logits[batch_indices] = model(
                *_pad_token_ids(
                    [token_ids[i] for i in batch_indices],
                    lengths[batch_indices],
                    tokenize.pad_id,
                )
            )
        return {
            "n_tokens": pa.array(lengths),
            "truncated": pa.array(truncated, pa.bool_()),
            "logits": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * 2, logits.ravel()
            ),
        }

    result = _text_udf(
        classify, "n_tokens int, truncated boolean, logits array<double>"
    )("text")
    logits = F.col("_result.logits")
    probabilities = F.col("_shares")
    score_columns = {
        "n_tokens": F.col("_result.n_tokens"),
        "truncated": F.col("_result.truncated"),
        "margin": logits[1] - logits[0],
        "negative": probabilities[0],
        "positive": probabilities[1],
    }
    classified = df.withColumn("_result", result).withColumn("_shares", softmax(logits))
    return classified.withColumns(score_columns).drop("_result", "_shares")


def summary() -> list[Column]:
    """Return aggregate expressions for scored posts: ``n_posts``, ``n_negative`` and ``mean_positive``."""
    return [
        F.count("*").alias("n_posts"),
        F.count_if(F.col("margin") < 0).alias("n_negative"),
        F.avg("positive").alias("mean_positive"),
    ]


def tokenize_texts(
    df: DataFrame, tokenizer: Tokenizer, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``truncated`` and the unpadded ``input_ids``."""
    broadcast_tokenizer = BroadcastModel(df.sparkSession, tokenizer)

    def tokenize(texts: list[str]) -> dict[str, pa.Array]:
        token_ids, truncated = broadcast_tokenizer.value(texts, max_tokens)
        return {
            "truncated": pa.array(truncated, pa.bool_()),
            "input_ids": pa.array(token_ids, pa.list_(pa.int64())),
        }

    tokenized = df.withColumn(
        "_result",
        _text_udf(tokenize, "truncated boolean, input_ids array<bigint>")("text"),
    )
    return tokenized.select(
        *df.columns, F.array_size("_result.input_ids").alias("n_tokens"), "_result.*"
    ).drop("text")


def pad_to_longest(
    tokenized: DataFrame,
    pad_id: int,
    group_columns: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Pad ``input_ids`` to each group's maximum length, so each group forms a matrix, and add ``attention_mask``."""
    tokenized = materialize(tokenized)
    max_lengths = materialize_for_broadcast(
        tokenized.groupBy(*group_columns).agg(F.max("n_tokens").alias("_longest"))
    )
    pad_length = F.col("_longest") - F.col("n_tokens")
    padded_columns = {
        "input_ids": F.concat(
            "input_ids", F.array_repeat(F.lit(pad_id).cast("bigint"), pad_length)
        ),
        "attention_mask": F.concat(
            F.array_repeat(F.lit(1), "n_tokens"), F.array_repeat(F.lit(0), pad_length)
        ),
    }
    return (
        join_lookup(tokenized, max_lengths, group_columns, "left", spread_by=row_key)
        .withColumns(padded_columns)
        .drop("_longest")
    )


def _pad_token_ids(
    token_ids: list[Sequence[int]], lengths: np.ndarray, pad_id: int
) -> tuple[np.ndarray, np.ndarray]:
    attention_mask = np.arange(lengths.max()) < lengths[:, None]
    input_ids = np.full(attention_mask.shape, pad_id, np.int64)
    input_ids[attention_mask] = np.fromiter(chain.from_iterable(token_ids), np.int64)
    return input_ids, attention_mask.astype(np.int64)


def _text_udf(
    batch_fn: Callable[[list[str]], dict[str, pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Wrap ``batch_fn`` in a struct-returning Arrow UDF that processes each distinct non-null text once per batch."""

    def apply(texts: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(texts)
        results = [batch_fn(chunk) for chunk in _chunk_texts(encoded.dictionary)]
        structs = [
            pa.StructArray.from_arrays(list(result.values()), list(result))
            for result in results
        ]
        return pa.concat_arrays(structs).take(encoded.indices)

    apply.__name__ = batch_fn.__name__
    return F.arrow_udf(apply, return_type).asNondeterministic()


def _chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    chunk_ids = (
        pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64) // _MAX_CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (
        texts[start:end].to_pylist() for start, end in zip(boundaries, boundaries[1:])
    )
