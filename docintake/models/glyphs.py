"""A stand-in OCR engine that uses template matching on a known 5x7 bitmap font."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np

from docintake.pixels.rasters import ink_mask

GLYPH_WIDTH, GLYPH_HEIGHT = 5, 7
GLYPH_PITCH = GLYPH_WIDTH + 1


class GlyphReader:
    """Recognize characters that match a glyph exactly and have no adjacent foreground pixels.

    ``font`` pairs each character with its 35 pixels in row-major order, where 1 is foreground.
    """

    def __init__(self, font: Iterable[tuple[str, Sequence[float]]]) -> None:
        self._characters: dict[int, list[str]] = {}
        for character, pixels in font:
            pattern = sum(
                1 << bit for bit, pixel in enumerate(reversed(pixels)) if pixel > 0.5
            )
            self._characters.setdefault(pattern, []).append(character)

    def __call__(self, cells: Sequence[np.ndarray], blacklist: str) -> list[list[str]]:
        words: list[list[str]] = [[] for _ in cells]
        next_glyph_offset = None
        for cell_index, offset, pattern in _find_isolated_windows(cells):
            for character in self._characters.get(pattern, ()):
                if character in blacklist:
                    continue
                if offset == next_glyph_offset and words[cell_index]:
                    words[cell_index][-1] += character
                else:
                    words[cell_index].append(character)
                next_glyph_offset = offset + GLYPH_PITCH
        return words


def _find_isolated_windows(
    cells: Sequence[np.ndarray],
) -> Iterator[tuple[int, int, int]]:
    """Return (cell index, offset, bit pattern) for each non-empty glyph-sized window with a blank border.

    Cells are padded and stacked on one canvas so they can be searched together. Results are in reading
    order, and each offset is a row-major pixel index into the canvas.
    """
    heights, widths = np.array([cell.shape[:2] for cell in cells]).T
    end_rows = (heights + 1).cumsum()
    stride = int(widths.max()) + GLYPH_PITCH + 1
    canvas = np.zeros((end_rows[-1] + GLYPH_HEIGHT + 2, stride), np.uint8)
    for cell, end_row in zip(cells, end_rows.tolist()):
        canvas[end_row - cell.shape[0] : end_row, 1 : cell.shape[1] + 1] = ink_mask(
            cell
        )

    # Each byte of ``packed_rows`` holds one window row plus the border pixel on either side.
    pixels = canvas.ravel()
    size = end_rows[-1] * stride
    packed_rows = pixels[:-GLYPH_PITCH].copy()
    for shift in range(1, GLYPH_PITCH + 1):
        packed_rows += packed_rows
        packed_rows += pixels[shift : shift + len(packed_rows)]
    top_border, *glyph_rows, bottom_border = (
        packed_rows[row * stride : row * stride + size]
        for row in range(GLYPH_HEIGHT + 2)
    )
    column_mask = reduce(np.bitwise_or, glyph_rows)
    offsets = np.flatnonzero(
        (top_border | bottom_border | (column_mask & (1 << GLYPH_PITCH | 1)) == 0)
        & (column_mask != 0)
    )

    tops, lefts = np.divmod(offsets, stride)
    cell_indices = np.searchsorted(end_rows, tops, side="right")
    in_bounds = (tops + GLYPH_HEIGHT < end_rows[cell_indices]) & (
        lefts + GLYPH_WIDTH <= widths[cell_indices]
    )
    cell_indices = cell_indices[in_bounds]
    offsets = offsets[in_bounds]
    patterns = np.zeros(len(offsets), np.int64)
    for glyph_row in glyph_rows:
        patterns = patterns << GLYPH_WIDTH | glyph_row[offsets] >> 1
    return zip(cell_indices.tolist(), offsets.tolist(), patterns.tolist())
