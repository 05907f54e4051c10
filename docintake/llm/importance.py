"""Select documents that resemble a target corpus using importance resampling on hashed word n-grams (DSIR).

A document's weight is its log-likelihood ratio under two hashed bag-of-n-grams models, one fitted on the
target and one on all documents (Xie et al., 2023). Gumbel top-k sampling then selects documents without
replacement, in proportion to the likelihood ratio. Weights and noise are fixed-point integers (scaled by
1,000), so results do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from docintake.llm.regular_sampling import rank_rows
from docintake.llm.rows import (
    filter_by_ids,
    batched_text_udf,
    seeded_random_ints,
    repartition_if_small,
    with_struct_fields,
)
from docintake.llm.words import ALPHANUMERIC_TRANSLATION, SPACE, concat_text_bytes
from docintake.operators.arrow_stages import BroadcastModel
from docintake.operators.frames import union_all
from docintake.session import materialize_with_metrics

_SCALE = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of 1 to ``longest`` words by their CRC-32.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased.
    """

    longest: int = 1
    n_buckets: int = 10_000

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened bucket indices and per-text offsets for each n-gram length."""
        data, text_offsets = concat_text_bytes(texts)
        codes = np.frombuffer(data.translate(ALPHANUMERIC_TRANSLATION), np.uint8)
        starts, ends = (
            np.flatnonzero(np.diff(codes != SPACE, prepend=False)).reshape(-1, 2).T
        )
        words = ngrams = to_binary_array(
            codes[codes != SPACE], lengths_to_offsets(ends - starts)
        )
        word_offsets = np.searchsorted(starts, text_offsets)
        for shift in range(self.longest):
            if shift:
                ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], b" ")
            encoded = ngrams.dictionary_encode()
            counts = np.maximum(np.diff(word_offsets) - shift, 0)
            checksums = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            valid_indices = encoded.indices.to_numpy()[
                concat_ranges(word_offsets[:-1], counts)
            ]
            yield (checksums % self.n_buckets)[valid_indices], lengths_to_offsets(
                counts
            )

    def count(self, texts: DataFrame) -> np.ndarray:
        """Count the features per bucket across all ``texts``. Each task emits only its partial totals."""

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.n_buckets, np.int64)
            for chunk in (
                batch["text"][span]
                for batch in batches
                for span in iter_batch_slices(batch["text"])
            ):
                for buckets, _ in self.buckets(chunk):
                    totals += np.bincount(buckets, minlength=self.n_buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "total": totals[totals > 0]}
            )

        partials = texts.select(F.col("text").alias("text")).mapInArrow(
            count_buckets, "bucket bigint, total bigint"
        )
        bucket_totals = (
            partials.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
        )
        counts = np.zeros(self.n_buckets, np.int64)
        counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["total"].to_numpy()
        return counts


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to source probability, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    return np.floor(
        _SCALE * np.log((target + 1) * source_total / ((source + 1) * target_total))
    ).astype(np.int64)


def add_importance_weights(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the log ratios of all features in ``text``.

    The corpus is scanned twice, to count features and to compute weights, and no text is shuffled. Only
    ``n_buckets`` values are collected and broadcast. Existing columns with the same names are overwritten.
    """
    docs = repartition_if_small(docs)
    log_ratios = BroadcastModel(
        docs.sparkSession,
        bucket_log_ratios(features.count(docs), features.count(target)),
    )

    def compute_weights(texts: pa.Array):
        counts, weights = [], 0
        for buckets, offsets in features.buckets(texts):
            counts.append(np.diff(offsets))
            weights += np.diff(lengths_to_offsets(log_ratios.value[buckets])[offsets])
        return counts[0], sum(counts), weights

    return with_struct_fields(
        docs,
        batched_text_udf(
            compute_weights, "n_words bigint, n_features bigint, weight bigint"
        )("text"),
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: Fraction = Fraction(1, 10),
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``text``) to resemble the ``target`` texts.

    ``share`` is the sampling fraction among documents with at least ``min_words`` words. Returns every row's
    ``doc_id``, ``n_features``, ``weight``, ``score`` (with noise that depends only on ``seed`` and the id) and
    ``rank``, which is 1-based by descending score for sampled rows and null otherwise. The sample size is
    rounded down, and ties go to the smaller id.

    Null or empty texts have no features and weight 0, and long texts are not truncated. Duplicate rows in
    either table count once per occurrence, and duplicate documents get consecutive ranks. Rows with a null id
    are counted and weighted, but have no score and are never sampled. An empty target is treated as a uniform
    distribution over the buckets. Other columns are ignored, and an empty ``docs`` returns no rows.
    """
    uniform = (seeded_random_ints(seed, "doc_id", 1)[0] + 0.5) / 2.0**32
    score = F.when(
        F.isnotnull("doc_id"), F.col("weight") + F.floor(-_SCALE * F.ln(-F.ln(uniform)))
    ).alias("score")
    weighted = add_importance_weights(
        docs.select(F.col("doc_id").cast("long"), "text"), target, features
    )
    is_eligible = F.isnotnull("score") & (F.col("n_words") >= min_words)
    scored, metrics = materialize_with_metrics(
        weighted.select("*", score).drop("text"), rows=F.count_if(is_eligible)
    )

    ranked = rank_rows(
        scored.filter(is_eligible).selectExpr(
            "-score AS falling", "doc_id", "n_features", "weight"
        )
    )
    rank = F.when(F.col("rank") <= math.floor(share * metrics["rows"]), F.col("rank"))
    combined = union_all(
        [
            ranked.withColumns({"score": -F.col("falling"), "rank": rank}),
            scored.filter(~is_eligible),
        ]
    )
    return combined.select("doc_id", "n_features", "weight", "score", "rank")


def keep_resampled(docs: DataFrame, target: DataFrame, **kwargs) -> DataFrame:
    """Filter ``docs`` to the ids sampled by :func:`resample`, preserving all columns."""
    return filter_by_ids(
        docs,
        resample(docs, target, **kwargs).dropna(subset="rank").select("doc_id"),
        "left_semi",
    )
