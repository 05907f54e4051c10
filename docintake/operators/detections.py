"""Decode table bounding boxes from stored detector output and measure agreement between two detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import boxes
from docintake.functions.arrays import apply
from docintake.settings import DEFAULTS, ExtractionSettings

PAGE_KEY = ("image_id",)


def decode_stored_detections(threshold: float = DEFAULTS.table_threshold) -> Column:
    """Decode a row of raw detector output into an array of detected tables."""
    return boxes.extract_detections(
        F.struct("width", "height", "logits", "boxes"), threshold
    )


def decode_detections(
    predictions: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
    page_key: Sequence[str] = PAGE_KEY,
) -> DataFrame:
    """Return one row per detected table, numbered per page in ``table_idx``, with its box in page pixels.

    Duplicate predictions for a page are dropped after decoding, when only the few detected tables remain.
    """
    tables = decode_stored_detections(settings.table_threshold)
    return (
        predictions.select(*page_key, F.posexplode(tables).alias("table_idx", "table"))
        .select(*page_key, "table_idx", "table.*")
        .dropDuplicates([*page_key, "table_idx"])
        .select(
            *page_key,
            "table_idx",
            "det_idx",
            boxes.label_name(F.col("label_id"), settings.table_labels).alias("label"),
            "score",
            *boxes.EDGES,
        )
    )


def match_detections(
    pages: DataFrame, left_col: str, right_col: str, min_iou: float = 0.5
) -> DataFrame:
    """Return one row per box in the ``left_col`` and ``right_col`` arrays, with its best IoU in the other array."""

    def score_boxes(source_col: str, candidate_col: str) -> Column:
        def score_box(box: Column, idx: Column, candidates: Column) -> Column:
            max_iou = F.array_max(
                F.transform(
                    candidates, lambda other: boxes.intersection_over_union(box, other)
                )
            )
            return F.struct(
                F.lit(source_col).alias("source"),
                idx.alias("table_idx"),
                F.coalesce(max_iou, F.lit(0.0)).alias("best_iou"),
            )

        return apply(
            lambda candidates: F.transform(
                source_col, lambda box, idx: score_box(box, idx, candidates)
            ),
            candidate_col,
        )

    scored = pages.select(
        "*",
        F.inline(
            F.concat(score_boxes(left_col, right_col), score_boxes(right_col, left_col))
        ),
    )
    return scored.drop(left_col, right_col).withColumn(
        "matched", F.col("best_iou") >= min_iou
    )
