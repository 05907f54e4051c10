"""Lazy image crops that use no more memory than the source page, even when the box extends far beyond it."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from docintake.pixels import rasters
from docintake.pixels.rasters import Margins

_WHITE = rasters.as_rgb(np.full((1, 1, 1), 255, np.uint8))
_PIXELS_PER_PIECE = 1 << 24


def round_box(box: Sequence[float], growth: Margins = Margins()) -> tuple[int, ...]:
    """Expand ``box`` by ``growth`` and round half to even. Return an empty box if any edge is not finite."""
    expanded = [
        edge + sign * distance
        for edge, sign, distance in zip(box, (-1, -1, 1, 1), growth)
    ]
    return (
        tuple(map(round, expanded))
        if all(map(math.isfinite, expanded))
        else (0, 0, 0, 0)
    )


class Cutout(NamedTuple):
    """A sparse image made of patches drawn in order on a black background.

    Each patch is (left, top, right, bottom, fill), where ``fill`` is a raster of that size or one pixel to broadcast.
    """

    width: int = 0
    height: int = 0
    patches: tuple[tuple[int, int, int, int, np.ndarray], ...] = ()

    @classmethod
    def of(cls, raster: np.ndarray) -> Cutout:
        """Create a cutout covering the whole ``raster``."""
        height, width, _ = raster.shape
        return cls(width, height, ((0, 0, width, height, raster),))

    def crop(self, xmin: int, ymin: int, xmax: int, ymax: int) -> Cutout:
        """Crop to a box with exclusive right and bottom edges.

        Out-of-bounds pixels are black. An empty or inverted box gives a 0x0 cutout.
        """
        if xmax <= xmin or ymax <= ymin:
            return Cutout()
        visible = []
        for left, top, right, bottom, fill in self.patches:
            if left < xmax and top < ymax and xmin < right and ymin < bottom:
                x0 = max(left, xmin)
                y0 = max(top, ymin)
                x1 = min(right, xmax)
                y1 = min(bottom, ymax)
                cropped_fill = (
                    fill
                    if fill.size == 3
                    else fill[y0 - top : y1 - top, x0 - left : x1 - left]
                )
                visible.append(
                    (x0 - xmin, y0 - ymin, x1 - xmin, y1 - ymin, cropped_fill)
                )
        return Cutout(xmax - xmin, ymax - ymin, tuple(visible))

    def framed(self, box: Sequence[int], border: Margins, colour: np.ndarray) -> Cutout:
        """Return a copy with a border drawn inside the edges of ``box``. ``colour`` is a single-pixel raster."""
        xmin, ymin, xmax, ymax = box
        left = min(xmin + border.left, xmax)
        top = min(ymin + border.top, ymax)
        right = max(xmax - border.right, left)
        bottom = max(ymax - border.bottom, top)
        rects = [(xmin, ymin, xmax, top), (xmin, bottom, xmax, ymax)]
        rects += [(xmin, top, left, bottom), (right, top, xmax, bottom)]
        border_patches = tuple(
            (*rect, colour) for rect in rects if rect[0] < rect[2] and rect[1] < rect[3]
        )
        # Only the new border patches can be out of bounds, so only they need clipping.
        frame = Cutout(self.width, self.height, border_patches).crop(
            0, 0, self.width, self.height
        )
        return Cutout(frame.width, frame.height, self.patches + frame.patches)

    def pad(self, border: Margins) -> Cutout:
        """Return a copy padded with a white border."""
        padded = self.crop(
            -border.left,
            -border.top,
            self.width + border.right,
            self.height + border.bottom,
        )
        return padded.framed((0, 0, padded.width, padded.height), border, _WHITE)

    def trimmed(self, margin: int) -> Cutout:
        """Trim the black background to at most ``margin`` pixels around the bounding box of the patches."""
        lefts, tops, rights, bottoms, _ = zip(*self.patches or [(0, 0, 0, 0, None)])
        right = min(max(rights) + margin, self.width)
        bottom = min(max(bottoms) + margin, self.height)
        return self.crop(
            max(min(lefts) - margin, 0), max(min(tops) - margin, 0), right, bottom
        )

    def count_ink(self) -> int:
        """Count the dark pixels, assuming that the patches do not overlap."""
        count = self.width * self.height
        for left, top, right, bottom, fill in self.patches:
            mask = rasters.ink_mask(fill)
            count -= (
                (right - left)
                * (bottom - top)
                * (mask.size - int(np.count_nonzero(mask)))
                // mask.size
            )
        return count

    def raster(self) -> np.ndarray:
        """Render the whole cutout as an in-memory raster."""
        if len(self.patches) == 1 and self.patches[0][-1].shape[:2] == (
            self.height,
            self.width,
        ):
            return self.patches[0][-1]
        fills = [rasters.distinct_channels(patch[-1]) for patch in self.patches]
        canvas = np.zeros(
            (
                self.height,
                self.width,
                max((fill.shape[2] for fill in fills), default=1),
            ),
            np.uint8,
        )
        for (left, top, right, bottom, _), fill in zip(self.patches, fills):
            rasters.paint(canvas[top:bottom, left:right], fill)
        return rasters.as_rgb(canvas)

    def is_one_piece(self) -> bool:
        """Return whether the cutout fits in a single chunk of :meth:`pieces`."""
        return self.width * self.height <= _PIXELS_PER_PIECE

    def pieces(self) -> Iterator[bytes]:
        """Yield the RGB bytes in row-major order, in one or more chunks of at most 48 MiB."""
        chunk_width = min(max(self.width, 1), _PIXELS_PER_PIECE)
        chunk_height = _PIXELS_PER_PIECE // chunk_width
        for top in range(0, max(self.height, 1), chunk_height):
            for left in range(0, max(self.width, 1), chunk_width):
                chunk = self.crop(
                    left,
                    top,
                    min(left + chunk_width, self.width),
                    min(top + chunk_height, self.height),
                )
                yield rasters.to_bytes(chunk.raster())

    def digest(self, chunks: Sequence[bytes] = ()) -> str:
        """Return the SHA-256 of the RGB bytes. Pass all :meth:`pieces` as ``chunks`` to avoid rendering them again."""
        digest = hashlib.sha256()
        for chunk in chunks or self.pieces():
            digest.update(chunk)
        return digest.hexdigest()

    def pack(self) -> bytes:
        """Serialise to a JSON header and LZ4-compressed pixels for transfer between stages."""
        fills = [rasters.distinct_channels(patch[-1]) for patch in self.patches]
        layout = [
            self.width,
            self.height,
            [[*patch[:4], fill.shape] for patch, fill in zip(self.patches, fills)],
        ]
        pixels = pa.compress(
            b"".join(fill.tobytes() for fill in fills), "lz4", asbytes=True
        )
        return json.dumps(layout).encode() + b"\n" + pixels

    @classmethod
    def unpack(cls, packed: bytes) -> Cutout:
        """Deserialise the output of :meth:`pack`."""
        layout, _, pixels = packed.partition(b"\n")
        width, height, boxes = json.loads(layout)
        sizes = [math.prod(box[-1]) for box in boxes]
        fills = np.split(
            np.frombuffer(pa.decompress(pixels, sum(sizes), "lz4"), np.uint8),
            np.cumsum(sizes, dtype=int),
        )
        patches = (
            (*box, rasters.as_rgb(fill.reshape(shape)))
            for (*box, shape), fill in zip(boxes, fills)
        )
        return cls(width, height, tuple(patches))
