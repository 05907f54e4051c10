"""Document quality scoring using ordinal regression on hashed text features, trained on rated documents."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    splitmix64,
)
from docintake.llm.ordinal import SparseBinaryMatrix, OrdinalModel, fit_ordinal
from docintake.llm.rows import (
    batched_text_udf,
    repartition_if_small,
    with_struct_fields,
)
from docintake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WordBatch,
    deduplicate_hashes_per_text,
    tokenize_words,
    build_shingle_sets,
)
from docintake.session import materialize

# Byte classes used for ratio features: uppercase, digits, periods and commas, other punctuation, and newlines.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation.replace(".", "").replace(",", ""),
    "\n",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(code) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
_RATIO_THRESHOLDS = np.array(
    [
        0.005,
        0.01,
        0.02,
        0.035,
        0.05,
        0.075,
        0.1,
        0.15,
        0.2,
        0.3,
        0.4,
        0.5,
        0.65,
        0.8,
        0.9,
    ]
)
_LONG_WORD_LENGTH = 5


def _shares(words: WordBatch, n_distinct: np.ndarray) -> np.ndarray:
    """Compute the ratio features for each text.

    These cover each byte class, long words, consecutive duplicate words, repeated words, repeated
    trigrams and the inverse word count.
    """
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    n_words = np.diff(words.bounds)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    is_consecutive_duplicate = np.zeros(len(words.hashes) + 1, bool)
    is_consecutive_duplicate[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_consecutive_duplicate[words.bounds] = False
    word_counts = [
        count_per_text(words.ends - words.starts >= _LONG_WORD_LENGTH, words.bounds),
        count_per_text(is_consecutive_duplicate, words.bounds),
        n_words - n_distinct,
        n_words - 2 - np.diff(build_shingle_sets(words, 3)[1]),
        np.ones_like(n_words),
    ]
    byte_counts = [
        count_per_text(byte_classes == class_id, words.text_starts)
        for class_id in range(len(_BYTE_CLASSES))
    ]
    return np.concatenate(
        [byte_counts / np.diff(words.text_starts), word_counts / np.maximum(n_words, 1)]
    ).T


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and per-text offsets, with one hash per distinct word and per exceeded ratio threshold."""
    words = tokenize_words(texts, ALPHANUMERIC_TRANSLATION)
    hashes, offsets = deduplicate_hashes_per_text(words.hashes, words.bounds)
    exceeded = (
        _shares(words, np.diff(offsets))[:, :, None] > _RATIO_THRESHOLDS
    ).reshape(len(texts), -1)
    text_indices, threshold_indices = np.nonzero(exceeded)
    features = np.insert(
        hashes, offsets[text_indices], splitmix64(threshold_indices.astype(np.uint64))
    )
    return features.view(np.int64), offsets + lengths_to_offsets(exceeded.sum(axis=1))


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model and the hashes of its features with non-zero weights."""

    features: np.ndarray
    regression: OrdinalModel

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of each grade in ``regression.grades`` for each text."""
        hashes, offsets = hashed_features(texts)
        columns = (
            pc.index_in(hashes, pa.array(self.features, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        known = np.flatnonzero(columns >= 0)
        return self.regression.probabilities(
            SparseBinaryMatrix(
                columns[known], np.searchsorted(known, offsets), len(self.features)
            )
        )


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int, max_entries: int
) -> pa.Table:
    """Sample rated documents in id hash order and collect their ``grade`` and ``features``."""
    sample_key = F.xxhash64("doc_id").alias("draw")
    valid_ratings = ratings.select("doc_id", F.col("grade").cast("long")).dropna()
    min_grades = (
        valid_ratings.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled = docs.select("doc_id", "text").join(
        F.broadcast(min_grades.orderBy(sample_key).limit(max_examples)), "doc_id"
    )
    texts = sampled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))

    def extract_features(texts: pa.Array):
        hashes, offsets = hashed_features(texts)
        return np.diff(offsets), to_list_array(hashes, offsets)

    features_struct = batched_text_udf(
        extract_features, "size bigint, features array<bigint>"
    )("text")
    examples = materialize(
        with_struct_fields(texts, features_struct).select(
            sample_key, "grade", "size", "features"
        )
    )
    sizes = examples.select("draw", "size").toArrow().sort_by("draw")
    n_selected = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_entries, "right"
    )
    selected = (
        examples.filter(F.col("draw") < sizes["draw"][n_selected].as_py())
        if n_selected < len(sizes)
        else examples
    )
    return selected.toArrow().sort_by("draw")


def _build_feature_matrix(
    examples: pa.Table,
) -> tuple[SparseBinaryMatrix, np.ndarray, np.ndarray]:
    """Return the binary feature matrix, the hash of each feature and the grade of each example."""
    hashes, lengths = flatten_lists(examples["features"])
    encoded = pa.array(hashes, pa.int64()).dictionary_encode()
    matrix = SparseBinaryMatrix(
        encoded.indices.to_numpy(), lengths_to_offsets(lengths), len(encoded.dictionary)
    )
    return matrix, encoded.dictionary.to_numpy(), examples["grade"].to_numpy()


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_entries: int = 50_000_000,
    ridge: float = 0.02,
    lasso: float = 0.3,
) -> QualityModel | None:
    """Train a model on ``docs`` (``doc_id``, ``text``) labeled by ``ratings`` (``doc_id``, integer ``grade``).

    Examples are sampled by id hash, up to ``max_examples`` documents and ``max_entries`` feature entries
    in total. Texts are not truncated, and only their features are collected to the driver. Every distinct
    feature gets its own weight. The ``lasso`` penalty keeps uninformative weights at zero, so that a few
    rare words can determine the grade of a long text.

    Ratings with a null id, a null grade or no matching document are ignored. Duplicate ratings resolve
    to the minimum grade, and duplicate documents to the lexicographically greatest text. Returns None
    if there are no training examples.
    """
    matrix, hashes, grades = _build_feature_matrix(
        _sample_training_examples(docs, ratings, max_examples, max_entries)
    )
    if not len(grades):
        return None
    fitted = fit_ordinal(matrix, grades, ridge, lasso)
    return QualityModel(
        hashes[fitted.weights != 0],
        replace(fitted, weights=fitted.weights[fitted.weights != 0]),
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score the full ``text`` of each document. Only small inputs are shuffled.

    Returns every row with ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and
    ``kept`` (whether that is at least ``min_probability``). Existing columns with these names are replaced.

    Null text is treated as empty, and duplicate rows get the same scores. Empty input returns no rows. If
    the model is None or was trained on a single grade, the scores are null and ``kept`` is always true.
    """
    if model is None or len(model.regression.grades) < 2:
        null_score = F.lit(None).cast("double")
        return docs.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "kept": F.lit(True),
            }
        )

    def grade_texts(texts: pa.Array):
        probabilities = model.probabilities(texts)
        grades = model.regression.grades
        tail_probability = probabilities[:, grades >= min_grade].sum(axis=1)
        return (
            (probabilities * grades).sum(axis=1),
            tail_probability,
            tail_probability >= min_probability,
        )

    grade_udf = batched_text_udf(
        grade_texts, "expected_grade double, tail_probability double, kept boolean"
    )
    return with_struct_fields(repartition_if_small(docs), grade_udf("text"))
