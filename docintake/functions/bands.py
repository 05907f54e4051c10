"""Derive ordered row and column bands and cell boundaries from a table's structure boxes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column

from docintake.functions.arrays import apply
from docintake.functions.boxes import edges_sql, has_label_sql
from docintake.pixels.rasters import Margins

# A cell starts this many pixels left of its column, so that a tight box does not clip the first letter.
CELL_LEFT_MARGIN = 10
# Two bands are duplicates if their coordinates differ by at most the absolute tolerance (in pixels)
# plus the relative tolerance times the later band's coordinate.
SAME_BAND_PIXELS, SAME_BAND_SHARE = 5, 1e-5


class BandKind(NamedTuple):
    """Settings for row or column bands: their start and end edges, and the edge used for deduplication."""

    name: str
    label: str
    start: str
    end: str
    telling_edge: str


ROW = BandKind("row", "table row", start="ymin", end="ymax", telling_edge="ymin")
COLUMN = BandKind(
    "column", "table column", start="xmin", end="xmax", telling_edge="xmax"
)


def sorted_bands(
    boxes: Column, kind: BandKind, labels: dict[int, str], margins: Margins = Margins()
) -> Column:
    """Return the boxes of one kind, expanded by ``margins``, in reading order with ``det_idx`` as tiebreaker."""
    sort_sql = f"""boxes -> sort_array(transform(
        filter(boxes, box -> {has_label_sql("box.label_id", kind.label, labels)}),
        box -> struct(box.{kind.start} AS position, box.det_idx AS det_idx, {edges_sql("box", margins)})
    ))"""
    return apply(sort_sql, boxes)


def deduplicate_bands(bands: Column, kind: BandKind) -> Column:
    """Filter sorted ``bands``, dropping those that are empty, inverted or too close to the last kept band.

    A dropped band must not be the reference for the next, so this uses a fold rather than comparing adjacent bands.
    """
    current_edge = f"band.{kind.telling_edge}"
    last_kept_edge = f"coalesce(try_element_at(kept, -1).{kind.telling_edge}, 0)"
    deduplicate_sql = f"""bands -> aggregate(bands, slice(bands, 1, 0), (kept, band) -> if(
        band.{kind.start} < band.{kind.end}
            AND abs({last_kept_edge} - {current_edge}) > {SAME_BAND_PIXELS} + {SAME_BAND_SHARE}d * abs({current_edge}),
        array_append(kept, band),
        kept
    ))"""
    return apply(deduplicate_sql, bands)


def row_boxes(row_bands: Column) -> Column:
    """Return each row band's box, rounded to whole pixels. A cell is a full-height slice of that box's crop."""
    return apply(
        f"bands -> transform(bands, band -> struct({edges_sql('band', whole_pixels=True)}))",
        row_bands,
    )


def column_spans(column_bands: Column, left_padding: int) -> Column:
    """Return the start (``x0``) and end (``x1``) of each column's cells, relative to the row crop.

    The first column starts at the crop's left edge. The last extends to its right edge, so its ``x1`` is null.
    """
    spans_sql = f"""bands -> transform(bands, (band, at) -> struct(
        if(at = 0, 0, rint(band.xmin - {left_padding + CELL_LEFT_MARGIN})) AS x0,
        if(at = size(bands) - 1, NULL, rint(band.xmax - {left_padding})) AS x1
    ))"""
    return apply(spans_sql, column_bands)
