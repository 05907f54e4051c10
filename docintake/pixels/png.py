"""PNG decoding with zlib and NumPy, for workers that have no imaging library."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from docintake.pixels.rasters import ImageError, UnsupportedImage, as_rgb

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE_COLOUR_TYPE = 3
# Channels and permitted bit depths of each colour type.
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}


def size(content: bytes) -> tuple[int, int]:
    """The (width, height) stated in the header."""
    if len(content) < 29 or content[12:16] != b"IHDR":
        raise ImageError("PNG header is missing or cut off")
    return struct.unpack_from(">ii", content, 16)


def decode(content: bytes) -> np.ndarray:
    """The RGB raster of a non-interlaced PNG; alpha is dropped."""
    width, height = size(content)
    depth, colour, _, _, interlaced = content[24:29]
    channels, depths = _COLOUR_TYPES.get(colour, (0, ()))
    if depth not in depths:
        raise ImageError("invalid PNG colour type")
    if interlaced:
        raise UnsupportedImage("interlaced PNG")

    chunks = _parse_chunks(content)
    stride = 1 + (width * channels * depth + 7) // 8
    data = zlib.decompressobj().decompress(
        b"".join(chunks.get(b"IDAT", [])), stride * height
    )
    if len(data) < stride * height:
        raise ImageError("PNG data is cut off")
    lines = np.frombuffer(data, np.uint8).reshape(height, stride)
    rows = _unfilter(
        lines[:, 0], lines[:, 1:].reshape(height, -1, max(1, channels * depth // 8))
    ).reshape(height, -1)

    if depth < 8:
        shifts = np.arange(8 - depth, -1, -depth)
        unpacked = (np.arange(256)[:, None] >> shifts) & ((1 << depth) - 1)
        scale = 1 if colour == _PALETTE_COLOUR_TYPE else 255 // ((1 << depth) - 1)
        rows = (
            (unpacked * scale)
            .astype(np.uint8)
            .take(rows, axis=0)
            .reshape(height, -1)[:, :width]
        )
    levels = rows[:, :: max(1, depth // 8)].reshape(height, width, channels)
    if colour == _PALETTE_COLOUR_TYPE:
        return (
            np.frombuffer(chunks[b"PLTE"][0], np.uint8)
            .reshape(-1, 3)
            .take(levels[..., 0], axis=0)
        )
    return as_rgb(levels[..., : 3 if channels >= 3 else 1])


def _parse_chunks(content: bytes) -> dict[bytes, list[bytes]]:
    chunks, offset = {}, len(SIGNATURE)
    while offset + 8 <= len(content) and b"IEND" not in chunks:
        length, kind = struct.unpack_from(">I4s", content, offset)
        chunks.setdefault(kind, []).append(content[offset + 8 : offset + 8 + length])
        offset += length + 12
    return chunks


def _unfilter(filters: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Undo the per-row predictions: 0 none, 1 left, 2 above, 3 their average, 4 Paeth."""
    if filters.max() > 4:
        raise ImageError("invalid PNG row filter")
    if filters.max() <= 2:
        pixels = lines.copy()
        pixels[filters == 1] = lines[filters == 1].cumsum(axis=1, dtype=np.uint8)
        for row in np.flatnonzero(filters[1:] == 2).tolist():
            pixels[row + 1] += pixels[row]
        return pixels

    # A pixel depends on its left and upper neighbours only, so each diagonal can be solved at once.
    height, width, step = lines.shape
    pixels = np.zeros((height + 1, width + 1, step), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, above, corner = near = np.stack(
            [pixels[y + 1, x], pixels[y, x + 1], pixels[y, x]]
        )
        paeth = np.abs(left + above - corner - near).argmin(axis=0).choose(near)
        guess = filters[y, None].choose([0, left, above, (left + above) >> 1, paeth])
        pixels[y + 1, x + 1] = (lines[y, x] + guess) & 255
    return pixels[1:, 1:].astype(np.uint8)
