"""Heuristic detectors that locate ruled tables from an ink mask. They cannot detect borderless tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from docintake.functions.bands import COLUMN, ROW
from docintake.models.interfaces import Prediction
from docintake.pixels.rasters import Margins, ink_mask
from docintake.settings import STRUCTURE_LABELS

_LABEL_IDS = {name: label_id for label_id, name in STRUCTURE_LABELS.items()}


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of true values, as flat indices with one padding slot per row."""
    transitions = np.zeros((*mask.shape[:-1], mask.shape[-1] + 1), bool)
    transitions[..., :-1] = mask
    transitions[..., 1:] ^= mask
    edges = np.flatnonzero(transitions)
    return edges[::2], edges[1::2]


def find_region_boxes(mask: np.ndarray) -> np.ndarray:
    """Return the bounding box (xmin, ymin, xmax, ymax) of each 4-connected component of true pixels."""
    stride = mask.shape[1] + 1
    starts, ends = _runs(mask)
    first_above = np.searchsorted(ends, starts - stride, side="right")
    n_above = np.searchsorted(starts, ends - stride) - first_above
    lower = np.repeat(np.arange(len(starts)), n_above)
    upper = np.arange(len(lower)) + np.repeat(
        first_above - n_above.cumsum() + n_above, n_above
    )

    parents = np.arange(len(starts))
    while len(lower):
        np.minimum.at(parents, np.maximum(lower, upper), np.minimum(lower, upper))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        lower, upper = parents[lower], parents[upper]
        unmerged = lower != upper
        lower, upper = lower[unmerged], upper[unmerged]

    rows, start_cols = np.divmod(starts, stride)
    boxes = np.stack([start_cols, rows, start_cols + ends - starts, rows + 1])
    for edge, reducer in zip(boxes, (np.minimum, np.minimum, np.maximum, np.maximum)):
        reducer.at(edge, parents, edge.copy())
    return boxes.T[parents == np.arange(len(parents))]


@dataclass(frozen=True)
class InkRegionDetector:
    """Detects each large enough connected component of ink as a table, ordered top to bottom, then left to right."""

    min_width: int = 20
    min_height: int = 10

    def __call__(self, rasters: Sequence[np.ndarray]) -> list[Prediction]:
        return list(map(self._predict, rasters))

    def _predict(self, raster: np.ndarray) -> Prediction:
        boxes = find_region_boxes(ink_mask(raster))
        boxes = boxes[
            (boxes[:, 2:] - boxes[:, :2] >= (self.min_width, self.min_height)).all(
                axis=1
            )
        ]
        xmin, ymin, xmax, ymax = boxes.T
        return Prediction.from_pixel_boxes(
            raster, boxes[np.lexsort((ymax, xmax, xmin, ymin))]
        )


@dataclass(frozen=True)
class RuleLineStructureDetector:
    """Detects a table's rows and columns from the gaps between its rule lines.

    ``padding`` is the margin that was added around the table. A line of pixels is a rule if at least
    ``rule_percent`` percent of it is ink, and a band is a gap of at least ``min_thickness`` pixels.
    """

    padding: Margins
    rule_percent: int = 90
    min_thickness: int = 3

    def __call__(self, rasters: Sequence[np.ndarray]) -> list[Prediction]:
        return list(map(self._predict, rasters))

    def _predict(self, raster: np.ndarray) -> Prediction:
        left, top = self.padding.left, self.padding.top
        right = raster.shape[1] - self.padding.right
        bottom = raster.shape[0] - self.padding.bottom
        mask = ink_mask(raster[top:bottom, left:right])
        rows = [
            (left, top + start, right, top + end) for start, end in self._gaps(mask)
        ]
        columns = [
            (left + start, top, left + end, bottom) for start, end in self._gaps(mask.T)
        ]
        label_ids = [_LABEL_IDS[ROW.label]] * len(rows) + [
            _LABEL_IDS[COLUMN.label]
        ] * len(columns)
        return Prediction.from_pixel_boxes(raster, rows + columns, label_ids)

    def _gaps(self, mask: np.ndarray) -> list[tuple[int, int]]:
        ink_counts = mask.view(np.uint8).sum(axis=1, dtype=np.int32)
        starts, ends = _runs(100.0 * ink_counts < self.rule_percent * mask.shape[1])
        return [
            (start, end)
            for start, end in zip(starts.tolist(), ends.tolist())
            if end - start >= self.min_thickness
        ]
