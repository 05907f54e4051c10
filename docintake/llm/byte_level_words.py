"""Vectorised byte-level BPE pre-tokenization: finds word boundaries in the UTF-8 bytes of a batch of texts.

A word is an English contraction; a run of letters, of digits or of other symbols with one optional
leading space; or a run of whitespace, excluding its last character when other text follows.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
from tokenizers import Regex, normalizers

from docintake.llm.arrays import concat_ranges
from docintake.llm.words import SPACE

# This byte never occurs in valid UTF-8, so it is a safe delimiter between texts.
TEXT_END = b"\xff"
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_MARK, _LETTER, _DIGIT, _BLANK, _RESERVED = range(5)
# A non-whitespace character followed by whitespace. Multibyte whitespace always starts with C2 or E1 to E3.
_BEFORE_WHITESPACE_PATTERN = re.compile(
    rb"(?:[!-~]|[\xc3-\xdf].|[\xe0\xe4-\xef]..)(?=[\t-\r ])"
)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _BLANK: r"\s"}


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, as Python's may use a different Unicode version."""
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.zeros(len(code_points), np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        classes[np.isin(code_points, _code_points(matching_chars))] = char_class
    return classes


def _classify_bytes(data: bytes) -> np.ndarray:
    table = _classify_characters(np.arange(128)).tobytes() + bytes([_RESERVED] * 128)
    byte_values = np.frombuffer(data, np.uint8)
    classes = np.frombuffer(bytearray(data.translate(table)), np.uint8)
    non_ascii = np.flatnonzero((byte_values >= 0x80) & (byte_values != ord(TEXT_END)))
    distinct, inverse = np.unique(
        _code_points(byte_values[non_ascii].tobytes().decode()), return_inverse=True
    )
    classes[non_ascii] = _classify_characters(distinct)[inverse][
        np.cumsum(byte_values[non_ascii] >= 0xC0) - 1
    ]
    return classes


def find_safe_split_points(
    data: bytes, reserved: Collection[bytes], min_chunk_bytes: int
) -> Iterator[int]:
    """Yield offsets at least ``min_chunk_bytes`` apart where ``data`` can be split without changing its words."""
    start = min_chunk_bytes
    while match := _BEFORE_WHITESPACE_PATTERN.search(data, start):
        start = match.end()
        if not any(data[start - 1 : start + 1] in token for token in reserved):
            yield start
            start += min_chunk_bytes


def find_word_offsets(data: bytes, reserved: Collection[bytes]) -> np.ndarray:
    """Return the start offset of each word, followed by ``len(data)``. Each text must end with ``TEXT_END``.

    That byte and every ``reserved`` token are separate words, and no rule matches across them.
    """
    byte_values = np.frombuffer(data, np.uint8)
    classes = _classify_bytes(data)
    present_tokens = sorted(
        (token for token in reserved if token in data), key=len, reverse=True
    )
    matches = re.finditer(b"|".join(map(re.escape, [*present_tokens, TEXT_END])), data)
    starts, ends = (
        np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
    )
    classes[concat_ranges(starts, ends - starts)] = _RESERVED

    is_boundary = np.concatenate([[True], classes[1:] != classes[:-1], [True]])
    is_boundary[starts] = True
    last_whitespace = np.flatnonzero((classes[:-1] == _BLANK) & (classes[1:] < _BLANK))
    is_boundary[last_whitespace + 1] = byte_values[last_whitespace] != SPACE
    while (is_continuation_byte := byte_values[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero(byte_values == ord("'"))
    apostrophes = apostrophes[
        is_boundary[apostrophes] & (classes[apostrophes] == _MARK)
    ]
    for contraction in _CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            candidates = candidates[
                (byte_values[candidates + offset] == letter)
                & (classes[candidates + offset] == _LETTER)
            ]
        is_boundary[candidates + 1], is_boundary[candidates + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_boundary)
