"""Parse JPEG and PNG headers with column expressions to avoid copying file contents to Python."""

from __future__ import annotations

from pyspark.sql import Column

from docintake.functions.arrays import apply, loop_until_sql
from docintake.pixels import jpeg, png

_END_OF_JPEG = b"\xff\xd9"


def _read_uint_sql(pos: int | str, n_bytes: int) -> str:
    return f"bigint(conv(hex(substr(data, {pos}, {n_bytes})), 16, 10))"


def _bytes_match_sql(pos: int | str, *candidates: bytes) -> str:
    literals = (f"X'{candidate.hex()}'" for candidate in candidates)
    return f"substr(data, {pos}, {len(candidates[0])}) IN ({', '.join(literals)})"


def _result(width: str = "NULL", height: str = "NULL", error: str | None = None) -> str:
    error_sql = f"'{error}'" if error else "NULL"
    return f"struct(int({width}) AS width, int({height}) AS height, string({error_sql}) AS error)"


def _jpeg_size_sql() -> str:
    """Build SQL that finds a JPEG's dimensions, using segment lengths to skip thumbnails and metadata of any size."""

    def read_segment_length(pos: str) -> str:
        return _read_uint_sql(f"{pos} + 2", 2)

    def is_complete_segment(pos: str) -> str:
        return f"coalesce({_bytes_match_sql(pos, bytes([0xFF]))} AND {read_segment_length(pos)} BETWEEN 2 AND length(data) - {pos} - 1, false)"

    def is_frame_header(pos: str) -> str:
        return f"{_bytes_match_sql(f'{pos} + 1', *(bytes([marker]) for marker in sorted(jpeg.SOF_MARKERS)))} AND {read_segment_length(pos)} >= 8"

    # The state is the position of the next marker, negated once the scan stops there.
    step_sql = f"""CASE WHEN {_bytes_match_sql("state", bytes([0xFF, 0xFF]))} THEN state + 1
        WHEN NOT {is_complete_segment("state")} OR {is_frame_header("state")} OR {_bytes_match_sql("state + 1", bytes([jpeg.SCAN]))} THEN -state
        ELSE int(state + 2 + {read_segment_length("state")}) END"""
    final_state_sql = loop_until_sql(
        start=str(len(jpeg.SIGNATURE) + 1), step=step_sql, until="state < 0"
    )
    return f"""transform(array(-{final_state_sql}), at -> CASE
        WHEN NOT {is_complete_segment("at")} THEN {_result(error="JPEG header is damaged or cut off")}
        WHEN {is_frame_header("at")} THEN {_result(_read_uint_sql("at + 7", 2), _read_uint_sql("at + 5", 2))}
        ELSE {_result(error="JPEG has no frame header")} END)[0]"""


def _png_size_sql() -> str:
    width = _read_uint_sql(17, 4)
    height = _read_uint_sql(21, 4)
    return f"""CASE WHEN length(data) < 29 OR NOT {_bytes_match_sql(13, b"IHDR")}
            THEN {_result(error="PNG header is missing or cut off")}
        WHEN greatest({width}, {height}) >= {2**31} THEN {_result(error="invalid size in header")}
        ELSE {_result(width, height)} END"""


def parse_image_size(content: Column) -> Column:
    """Return ``struct<width, height, error>`` for the main image without decoding any pixels.

    The format is detected from the file signature.
    """
    size_sql = f"""data -> CASE WHEN coalesce(length(data), 0) = 0 THEN {_result(error="empty file")}
        WHEN {_bytes_match_sql(1, jpeg.SIGNATURE)} THEN {_jpeg_size_sql()}
        WHEN {_bytes_match_sql(1, png.SIGNATURE)} THEN {_png_size_sql()}
        ELSE {_result(error="neither JPEG nor PNG")} END"""
    return apply(size_sql, content)


def detect_standard_format(content: Column) -> Column:
    """Return ``jpeg`` or ``png`` if the signature and trailer match and channels have at most 8 bits, else null."""
    format_sql = f"""data -> CASE
        WHEN {_bytes_match_sql(1, jpeg.SIGNATURE)} AND {_bytes_match_sql(-2, _END_OF_JPEG)} THEN 'jpeg'
        WHEN {_bytes_match_sql(1, png.SIGNATURE)} AND {_bytes_match_sql(-8, b"IEND")} AND {_read_uint_sql(25, 1)} <= 8 THEN 'png' END"""
    return apply(format_sql, content)
