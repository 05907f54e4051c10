"""Render bounding-box overlays of detected tables and their structure for visual inspection of model output."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import boxes
from docintake.functions.boxes import EDGES
from docintake.operators import images
from docintake.operators.arrow_stages import expand_rows
from docintake.operators.detections import decode_stored_detections
from docintake.operators.extraction import join_file_content
from docintake.pixels.cutouts import Cutout, round_box
from docintake.pixels.decoding import Decoder
from docintake.pixels.rasters import Margins
from docintake.settings import DEFAULTS, ExtractionSettings

# Hex RGB outline colours, cycled across the boxes of each image.
COLOURS = ("0072BD", "D95319", "EDB120", "7E2F8E", "77AC30", "4DBEEE")
_RGB_COLOURS = [
    np.frombuffer(bytes.fromhex(colour), np.uint8).reshape(1, 1, 3)
    for colour in COLOURS
]
_OUTLINE_MARGINS = Margins(3, 3, 3, 3)


def _build_annotation(box: Column, labels: dict[int, str]) -> Column:
    """Build a struct of box edges and a caption with the class name and score. Unnamed classes use their id."""
    class_name = F.coalesce(
        boxes.label_name(box.label_id, labels), box.label_id.cast("string")
    )
    return F.struct(
        boxes.edge_list(box).alias("box"),
        F.format_string("%s: %.2f", class_name, box.score).alias("caption"),
    )


def draw_overlays(
    files: DataFrame,
    predictions: DataFrame,
    structure: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
) -> DataFrame:
    """Render one image per page that the detector ran on, with a null ``table_idx``, and one per padded table.

    Each image has its ``captions`` in drawing order and the columns of :func:`~.images.iter_raster_rows`.
    Boxes are grouped by page first, so each page is decoded once. An undecodable page produces an ``error`` row.
    """
    decoder = Decoder()

    def iter_overlay_rows(
        table_idx: int | None,
        image: Cutout,
        box_annotations: list[dict],
        image_format: str,
    ) -> Iterator[tuple]:
        for annotation, colour in zip(box_annotations, cycle(_RGB_COLOURS)):
            image = image.framed(round_box(annotation["box"]), _OUTLINE_MARGINS, colour)
        captions = [annotation["caption"] for annotation in box_annotations]
        return (
            (table_idx, captions, *row, None)
            for row in images.iter_raster_rows(image, image_format)
        )

    def draw(
        content: bytes | None, tables: list[dict], elements: list[dict] | None
    ) -> Iterator[tuple]:
        page = decoder.open(content)
        if page.error:
            yield *[None] * 7, page.error
            return
        yield from iter_overlay_rows(None, page.pixels, tables, page.format)
        for table_idx, table in enumerate(tables):
            padded_crop = page.pixels.crop(
                *round_box(table["box"], settings.table_growth)
            ).pad(settings.padding)
            box_annotations = [
                element["mark"]
                for element in elements or ()
                if element["table_idx"] == table_idx
            ]
            yield from iter_overlay_rows(
                table_idx, padded_crop, box_annotations, page.format
            )

    table_annotations = F.transform(
        decode_stored_detections(settings.table_threshold),
        lambda box: _build_annotation(box, settings.table_labels),
    )
    pages = predictions.dropna(subset=["logits", "boxes"]).select(
        "image_id", table_annotations.alias("tables")
    )
    element_annotation = _build_annotation(
        F.struct("label_id", "score", *EDGES), settings.structure_labels
    ).alias("mark")
    elements_by_page = (
        structure.filter(F.col("score") > settings.structure_threshold)
        .groupBy("image_id")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("table_idx", "det_idx", element_annotation))
            ).alias("parts")
        )
    )
    annotated_pages = join_file_content(
        pages.dropDuplicates(["image_id"]).join(elements_by_page, "image_id", "left"),
        files,
    )
    output_schema = (
        f"table_idx int, captions array<string>, {images.RASTER_SCHEMA}, error string"
    )
    return expand_rows(
        annotated_pages,
        draw,
        ["content", "tables", "parts"],
        output_schema,
        ["image_id"],
    )
