"""Builds the baseline models from a table of ``token_id``, ``model``, ``token`` and ``weights``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.models.glyphs import GlyphReader
from docintake.models.ruled import InkRegionDetector, RuleLineStructureDetector
from docintake.models.wordpiece import TokenWeightClassifier, WordPieceTokenizer
from docintake.pixels.rasters import Margins
from docintake.settings import DEFAULTS

# These models are broadcast, so their size is capped. Workers should load larger models from files.
MAX_TOKENS = 500_000


def _collect_tokens(model_tokens: DataFrame, model: str) -> list[dict]:
    tokens_df = model_tokens.filter(F.col("model") == model).select(
        "token_id", "token", "weights"
    )
    tokens = tokens_df.limit(MAX_TOKENS + 1).toArrow().sort_by("token_id").to_pylist()
    if len(tokens) > MAX_TOKENS:
        raise ValueError(
            f"Model {model!r} has over {MAX_TOKENS} tokens; use FileTokenizer and an ONNX model instead."
        )
    return tokens


def load_font(
    model_tokens: DataFrame, model: str = "ocr"
) -> list[tuple[str, list[float]]]:
    """Return (character, glyph pixels) pairs ordered by ``token_id``."""
    return [
        (row["token"], row["weights"]) for row in _collect_tokens(model_tokens, model)
    ]


def load_table_models(
    model_tokens: DataFrame, padding: Margins = DEFAULTS.padding
) -> tuple[InkRegionDetector, RuleLineStructureDetector, GlyphReader]:
    """Return the detector, structure model and cell reader for ruled tables in the stored font."""
    return (
        InkRegionDetector(),
        RuleLineStructureDetector(padding),
        GlyphReader(load_font(model_tokens)),
    )


def load_sentiment_model(
    model_tokens: DataFrame, model: str = "sentiment"
) -> tuple[WordPieceTokenizer, TokenWeightClassifier]:
    """Return the tokenizer and classifier for a stored vocabulary. Duplicate tokens map to their lowest id."""
    tokens = _collect_tokens(model_tokens, model)
    return (
        WordPieceTokenizer({row["token"]: row["token_id"] for row in reversed(tokens)}),
        TokenWeightClassifier({row["token_id"]: row["weights"] for row in tokens}),
    )
