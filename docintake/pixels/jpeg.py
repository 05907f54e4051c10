"""Baseline JPEG decoding (ITU-T T.81) with NumPy, for workers that have no imaging library."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from docintake.pixels.rasters import ImageError, UnsupportedImage, as_rgb

SIGNATURE = b"\xff\xd8"
_HUFFMAN = 0xC4
SCAN = 0xDA
_QUANTISATION = 0xDB
_RESTART_INTERVAL = 0xDD
_SEQUENTIAL_SOF_MARKERS = {0xC0, 0xC1}
SOF_MARKERS = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_MARKER = re.compile(rb"\xff+([^\xff])")
_END_OF_SCAN = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]")
_RESTART = re.compile(rb"\xff[\xd0-\xd7]")
# Slightly above 0.5 so that floating-point error cannot round down the exact ties that occur in flat areas.
_ROUNDING_OFFSET = 0.5001
_YCBCR_TO_RGB = np.array(
    [[1, 1, 1], [0, -0.344136, 1.772], [1.402, -0.714136, 0]], np.float32
)


def _build_dct_basis() -> np.ndarray:
    """Build the 8x8 DCT basis, with one row of 64 pixels per coefficient and the rows in zigzag order."""
    cosines = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
    cosines[0] /= np.sqrt(2)
    zigzag = sorted(
        np.ndindex(8, 8),
        key=lambda index: (sum(index), index[0] if sum(index) % 2 else index[1]),
    )
    return np.array(
        [np.outer(cosines[v], cosines[u]).ravel() for v, u in zigzag], np.float32
    )


_DCT_BASIS = _build_dct_basis()


def _segments(content: bytes) -> Iterator[tuple[int, bytes, int]]:
    """Yield (marker, body, end offset) for each header segment. Advancing by length skips embedded thumbnails."""
    offset, marker = len(SIGNATURE), None
    while marker != SCAN:
        match = _MARKER.match(content, offset)
        start = match.end() if match else len(content)
        offset = start + int.from_bytes(content[start : start + 2], "big")
        if not start + 2 <= offset <= len(content):
            raise ImageError("JPEG header is damaged or cut off")
        marker = match[1][0]
        yield marker, content[start + 2 : offset], offset


def size(content: bytes) -> tuple[int, int]:
    """Return (width, height) from the main image's frame header."""
    for marker, body, _ in _segments(content):
        if marker in SOF_MARKERS and len(body) >= 6:
            height, width = struct.unpack_from(">HH", body, 1)
            return width, height
    raise ImageError("JPEG has no frame header")


def decode(content: bytes) -> np.ndarray:
    """Decode a grayscale or YCbCr JPEG with a single sequential scan to an RGB raster."""
    width, height = size(content)
    quant_tables, huffman_tables, interval, frame = {}, {}, 0, b""
    for marker, body, end in _segments(content):
        if marker == _QUANTISATION:
            quant_tables.update(_parse_quantisation_tables(body))
        elif marker == _HUFFMAN:
            huffman_tables.update(_parse_huffman_tables(body))
        elif marker == _RESTART_INTERVAL:
            interval = int.from_bytes(body, "big")
        elif marker in _SEQUENTIAL_SOF_MARKERS:
            frame = body
        elif marker == SCAN:
            scan, data = body, _END_OF_SCAN.split(content[end:], maxsplit=1)[0]
    if not frame or frame[0] != 8 or frame[5] not in (1, 3) or scan[0] != frame[5]:
        raise UnsupportedImage("progressive, multi-scan or CMYK JPEG")

    sampling = (
        [divmod(factors, 16) for factors in frame[7::3]] if frame[5] > 1 else [(1, 1)]
    )
    h_max, v_max = map(max, zip(*sampling))
    columns = -(-width // (8 * h_max))
    rows = -(-height // (8 * v_max))
    mcu = [
        (selector >> 4, 16 | selector & 15)
        for (h, v), selector in zip(sampling, scan[2::2])
        for _ in range(h * v)
    ]
    n_mcus = rows * columns
    interval = interval or n_mcus
    blocks = _decode_coefficients(data, mcu, huffman_tables, n_mcus, interval).reshape(
        n_mcus, len(mcu), 64
    )

    planes, block_offset = [], 0
    for (h, v), table_id in zip(sampling, frame[8::3]):
        coeffs = (
            blocks[:, block_offset : block_offset + h * v].reshape(-1, 64)
            * quant_tables[table_id]
        )
        block_offset += h * v
        # DC coefficients are delta-encoded against the previous block; the predictor resets at each restart marker.
        for dc_coeffs in np.split(
            coeffs[:, 0], range(interval * h * v, len(coeffs), interval * h * v)
        ):
            dc_coeffs[:] = dc_coeffs.cumsum()
        tiles = (
            np.floor(coeffs @ _DCT_BASIS + _ROUNDING_OFFSET)
            .clip(-128, 127)
            .reshape(rows, columns, v, h, 8, 8)
        )
        plane = tiles.transpose(0, 2, 4, 1, 3, 5).reshape(rows * v * 8, -1)
        plane = _upsample_rows(
            _upsample_rows(plane, v_max // v, height).T, h_max // h, width
        ).T
        # Match common decoders by rounding chroma to integers, with ties rounded up and down in alternate columns.
        planes.append(
            np.floor(plane + np.resize(np.float32([8 / 16, 7 / 16]), width))
            if planes
            else plane
        )
    if len(planes) == 1:
        return as_rgb((planes[0] + 128).astype(np.uint8)[..., None])
    return (
        (np.stack(planes, axis=-1) @ _YCBCR_TO_RGB + (128 + _ROUNDING_OFFSET))
        .clip(0, 255)
        .astype(np.uint8)
    )


def _parse_quantisation_tables(body: bytes) -> Iterator[tuple[int, np.ndarray]]:
    while body:
        table = np.frombuffer(body, ">u2" if body[0] >> 4 else "u1", 64, 1)
        yield body[0] & 15, table.astype(np.float32)
        body = body[1 + table.nbytes :]


class _HuffmanTable(NamedTuple):
    """A Huffman lookup table. ``code_of`` maps a 16-bit lookahead to the code's index in the lists."""

    code_of: bytes
    lengths: list[int]
    advances: list[int]
    """Total bit length of each code and the value that follows it."""
    steps: list[int]
    """Number of coefficients each code advances by; 64 for end of block (EOB)."""


def _parse_huffman_tables(body: bytes) -> Iterator[tuple[int, _HuffmanTable]]:
    while body:
        lengths = [
            length for length, count in enumerate(body[1:17], 1) for _ in range(count)
        ]
        symbols, is_ac = body[17 : 17 + len(lengths)], body[0] >> 4
        code_lookup = b"".join(
            [bytes([code]) * (65536 >> length) for code, length in enumerate(lengths)]
        )
        advances = [length + (symbol & 15) for length, symbol in zip(lengths, symbols)]
        steps = [
            64 if is_ac and not symbol else (symbol >> 4) + 1 for symbol in symbols
        ]
        yield body[0], _HuffmanTable(code_lookup, lengths, advances, steps)
        body = body[17 + len(lengths) :]


def _decode_coefficients(
    data: bytes, mcu: list[tuple[int, int]], tables: dict, n_mcus: int, interval: int
) -> np.ndarray:
    """Huffman-decode the scan into 64 coefficients per block.

    ``mcu`` holds the DC and AC table ids for each block of a minimum coded unit (MCU). Only the search
    for each code's bit offset is sequential; the values are then read in a vectorised pass.
    """
    segments = [
        segment.replace(b"\xff\x00", b"\xff") for segment in _RESTART.split(data)
    ]
    if len(segments) * interval < n_mcus or 4 * len(data) < n_mcus * len(mcu):
        raise ImageError("JPEG data is cut off")
    stream = b"".join(segments) + bytes(8)
    words = np.ndarray(len(stream) - 3, ">u4", stream, strides=(1,)).astype(np.uint32)
    lookahead = np.stack(
        [(words >> shift).astype(np.uint16) for shift in range(16, 8, -1)], axis=1
    ).ravel()

    code_offsets = array("q")
    dc_indices = array("q")
    bits_at = memoryview(lookahead)
    end = 0
    mcu_tables = [(tables[dc], *tables[ac]) for dc, ac in mcu]
    append_offset = code_offsets.append
    for first_mcu, segment in zip(range(0, n_mcus, interval), segments):
        position, end = end, end + 8 * len(segment)
        for dc, code_lookup, _, advances, steps in mcu_tables * min(
            interval, n_mcus - first_mcu
        ):
            dc_indices.append(len(code_offsets))
            append_offset(position)
            position = position + dc.advances[dc.code_of[bits_at[position]]]
            n_coeffs = 1
            while n_coeffs < 64:
                append_offset(position)
                code = code_lookup[bits_at[position]]
                position += advances[code]
                n_coeffs += steps[code]
        if position > end:
            raise ImageError("JPEG data is cut off")

    code_offsets = np.asarray(code_offsets)
    dc_indices = np.asarray(dc_indices)
    block_index = np.repeat(
        np.arange(len(dc_indices)), np.diff(dc_indices, append=len(code_offsets))
    )
    dc_ids, ac_ids = np.tile(np.transpose(mcu), n_mcus)
    table_ids = ac_ids[block_index]
    table_ids[dc_indices] = dc_ids
    length, advance, step = decoded = np.empty((3, len(code_offsets)), np.int32)
    for table_id in set(np.ravel(mcu).tolist()):
        indices = np.flatnonzero(table_ids == table_id)
        codes = np.frombuffer(tables[table_id].code_of, np.uint8)[
            lookahead[code_offsets[indices]]
        ]
        decoded[:, indices] = np.array(tables[table_id][1:], np.int32).take(
            codes, axis=1
        )

    span = 1 << (advance - length)
    value = lookahead[code_offsets + length] >> (16 - advance + length)
    zigzag_index = step.cumsum()
    zigzag_index -= zigzag_index[dc_indices][block_index]
    # End-of-block codes write to an extra 65th column, which is discarded.
    coeffs = np.zeros((len(dc_indices), 65), np.float32)
    coeffs[block_index, np.minimum(zigzag_index, 64)] = np.where(
        2 * value < span, value + 1 - span, value
    )
    return coeffs[:, :64]


def _upsample_rows(plane: np.ndarray, factor: int, length: int) -> np.ndarray:
    """Upsample a subsampled plane to ``length`` rows by linear interpolation between row centres."""
    if factor == 1:
        return plane[:length]
    source_y = ((np.arange(length, dtype=np.float32) + 0.5) / factor - 0.5).clip(
        0, (length - 1) // factor
    )
    weight = (source_y - np.floor(source_y))[:, None]
    return (
        plane[np.floor(source_y).astype(int)] * (1 - weight)
        + plane[np.ceil(source_y).astype(int)] * weight
    )
