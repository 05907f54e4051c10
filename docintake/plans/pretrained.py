"""Table extraction and sentiment jobs that use pretrained models. No weights ship with this package.

``model_dir`` is a folder on shared storage that contains your ONNX exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docintake.models.onnx import OnnxClassifier, OnnxDetector
from docintake.models.tesseract import TESSERACT_BLACKLIST, TesseractReader
from docintake.models.wordpiece import FileTokenizer
from docintake.operators.images import DETECTION_SIZE, STRUCTURE_SIZE
from docintake.operators.sentiment import BATCH_SIZE
from docintake.plans import pages, posts
from docintake.settings import ExtractionSettings

TESSERACT_SETTINGS = ExtractionSettings(blacklist=TESSERACT_BLACKLIST)


def table_models(model_dir: str) -> tuple[OnnxDetector, OnnxDetector, TesseractReader]:
    """``detection.onnx`` and ``structure.onnx`` from ``model_dir``, with Tesseract as the cell reader."""
    detector = OnnxDetector(f"{model_dir}/detection.onnx", DETECTION_SIZE)
    return (
        detector,
        OnnxDetector(f"{model_dir}/structure.onnx", STRUCTURE_SIZE),
        TesseractReader(),
    )


def load_text_models(model_dir: str) -> tuple[FileTokenizer, OnnxClassifier]:
    """``tokenizer.json`` and ``model.onnx`` from ``model_dir``."""
    return FileTokenizer(f"{model_dir}/tokenizer.json"), OnnxClassifier(
        f"{model_dir}/model.onnx"
    )


def extract_tables_pretrained(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ExtractionSettings = TESSERACT_SETTINGS,
) -> DataFrame:
    """Extract bordered and borderless tables from every page as strings, and report pages that fail to decode."""
    return pages.extract_tables(spark, data_dir, table_models(model_dir), settings)


def score_sentiment_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return negative and positive probabilities for each well-formed post, using a pretrained transformer."""
    return posts.score_sentiment(
        spark, data_dir, load_text_models(model_dir), batch_size=batch_size
    )
