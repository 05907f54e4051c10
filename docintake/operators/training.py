"""Train small Spark ML models on existing intake labels."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions.arrays import apply
from docintake.operators.arrow_stages import batched_udf
from docintake.pixels import rasters
from docintake.pixels.decoding import Decoder
from docintake.pixels.rasters import ImageError

_NUM_TEXT_FEATURES = 1 << 16
_THUMBNAIL_SIZE = 16


def holdout_split(label: Column, content: Column) -> Column:
    """Assign ``unlabelled``, ``test`` (3/16) or ``train``. Hashing the content keeps duplicates in the same split."""
    is_test = F.substring(F.sha2(content, 256), 1, 1).isin("0", "1", "2")
    return F.when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")


def with_text_features(frame: DataFrame) -> DataFrame:
    """Add hashed binary unigram and bigram ``features`` of ``text``. Bigrams capture phrases such as "not good"."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}']+|\p{So}"), 0)
    terms = apply(
        "words -> words || transform(words, (word, at) -> concat_ws(' ', get(words, at - 1), word))",
        words,
    )
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol="features",
        numFeatures=_NUM_TEXT_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(frame.withColumn("_terms", terms)).drop("_terms")


def train_text_model(examples: DataFrame, path: str) -> None:
    """Fit naive Bayes to ``text`` and ``label`` (0 or 1) in one pass and save it to ``path``, which must not exist."""
    # Add one empty example per class to smooth the priors, so both classes exist even with very few labels.
    smoothing_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit("").alias("text"), F.col("id").alias("label")
    )
    NaiveBayes().fit(
        with_text_features(
            examples.select("text", "label").unionByName(smoothing_examples)
        )
    ).save(path)


def apply_text_model(frame: DataFrame, path: str) -> DataFrame:
    """Add the saved model's probability of label 1 as ``positive`` and its predicted label as ``predicted``."""
    scored = NaiveBayesModel.load(path).transform(with_text_features(frame))
    positive_prob = vector_to_array("probability")[1]
    return scored.select(
        *frame.columns,
        positive_prob.alias("positive"),
        (positive_prob > 0.5).cast("int").alias("predicted"),
    )


def extract_photo_features(content: Column) -> Column:
    """Return ``struct<features, error>`` with an encoded photo's colour and texture statistics, or its decoding error."""
    decode = Decoder()

    def describe_photo(content: bytes | None) -> tuple:
        try:
            raster = decode(content)
        except ImageError as error:
            return None, str(error)
        red, green, blue = rasters.to_tensor(raster, _THUMBNAIL_SIZE, _THUMBNAIL_SIZE)
        channels = np.stack(
            [(red + green + blue) / 3, red - green, (red + green) / 2 - blue]
        )
        strip_means = channels.reshape(3, 4, -1).mean(axis=2)
        mean_gradients = [
            np.abs(np.diff(channels, axis=axis)).mean(axis=(1, 2)) for axis in (1, 2)
        ]
        return (
            np.concatenate(
                [strip_means.ravel(), channels.std(axis=(1, 2)), *mean_gradients]
            ).tolist(),
            None,
        )

    return batched_udf(describe_photo, "features array<double>, error string")(content)


def train_photo_model(examples: DataFrame) -> PipelineModel:
    """Fit Gaussian naive Bayes, which needs no iterative training, to ``features`` and the string ``label``."""
    examples = examples.select(array_to_vector("features").alias("vector"), "label")
    label_indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(examples)
    classifier = NaiveBayes(
        featuresCol="vector", labelCol="class", modelType="gaussian"
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted",
        labels=label_indexer.labelsArray[0],
    )
    return PipelineModel(
        [classifier.fit(label_indexer.transform(examples)), label_converter]
    )


def apply_photo_model(photos: DataFrame, model: PipelineModel) -> DataFrame:
    """Classify each photo's ``features`` with ``model`` and add the class as ``predicted``."""
    scored = model.transform(photos.withColumn("vector", array_to_vector("features")))
    return scored.select(*photos.columns, "predicted")
