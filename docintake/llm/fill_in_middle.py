"""Apply and invert the fill-in-the-middle (FIM) transformation for training texts.

The transformation is vectorised over each batch. All split points go into one difference array, whose cumulative
sum gives each byte's displacement. A scatter then builds all outputs, and a gather inverts it. The array is
summed one window at a time, so its size does not depend on text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docintake.llm.arrays import to_binary_array, lengths_to_offsets
from docintake.llm.rows import (
    batched_text_udf,
    seeded_random_ints,
    repartition_if_small,
    with_struct_fields,
)
from docintake.llm.words import SPACE, concat_text_bytes

# Output positions of the prefix, middle and suffix for each form.
_PART_ORDER_BY_FORM = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (1, 2, 0)}
_PLAIN, _PSM, _SPM = range(3)
_PART_ORDERS = np.array([*_PART_ORDER_BY_FORM.values()])
_WINDOW_BYTES = 64 << 10


@dataclass(frozen=True)
class Sentinels:
    """Sentinel strings that mark the start of each part. They must not overlap, or decoding would be ambiguous."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        proper_suffixes = [
            sentinel[start:]
            for sentinel in self.encoded
            for start in range(1, len(sentinel))
        ]
        is_nested = any(
            inner in outer for inner, outer in permutations(self.encoded, 2)
        )
        if is_nested or any(
            sentinel.startswith(suffix)
            for sentinel, suffix in product(self.encoded, proper_suffixes)
        ):
            raise ValueError("No sentinel may hold another, or end as one begins.")

    @property
    def encoded(self) -> tuple[bytes, ...]:
        """The UTF-8 encoded sentinels, in prefix, middle, suffix order."""
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()

    def widths(self, forms: np.ndarray) -> np.ndarray:
        """Return the byte length of the sentinel before each part for each of ``forms`` (0 for plain texts)."""
        return np.outer(forms != _PLAIN, [len(sentinel) for sentinel in self.encoded])


def _token_ends(byte_values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all token boundaries: 0 and the end of every word and text."""
    is_whitespace = (byte_values == SPACE) | (byte_values >= ord("\t")) & (
        byte_values <= ord("\r")
    )
    is_end = np.zeros(len(byte_values) + 1, bool)
    is_end[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    is_end[offsets] = True
    return np.flatnonzero(is_end)


def _iter_target_positions(
    lengths: np.ndarray, target_offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (window, target byte positions) pairs that map contiguous parts of ``lengths`` to ``target_offsets``."""
    offsets = lengths_to_offsets(lengths.ravel())
    part_starts = offsets[:-1]
    shift_deltas = np.diff(target_offsets.ravel() - offsets[:-1], prepend=0)
    carry = 0
    for start in range(0, offsets[-1], _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, offsets[-1])
        window_parts = slice(*np.searchsorted(part_starts, [start, end]))
        differences = np.zeros(end - start, np.int64)
        differences[0] = carry
        np.add.at(
            differences, part_starts[window_parts] - start, shift_deltas[window_parts]
        )
        shifts = np.cumsum(differences, out=differences)
        carry = shifts[-1]
        yield slice(start, end), np.arange(start, end) + shifts


def _encode_fim(
    byte_values: np.ndarray,
    lengths: np.ndarray,
    forms: np.ndarray,
    sentinels: Sentinels,
) -> pa.Array:
    sentinel_widths = sentinels.widths(forms)
    output_slots = _PART_ORDERS[forms] + 3 * np.arange(len(forms))[:, None]
    output_lengths = np.empty(lengths.size, np.int64)
    output_lengths[output_slots] = sentinel_widths + lengths
    offsets = lengths_to_offsets(output_lengths)
    output = np.empty(offsets[-1], np.uint8)
    for window, positions in _iter_target_positions(
        lengths, offsets[output_slots] + sentinel_widths
    ):
        output[positions] = byte_values[window]
    for sentinel, starts in zip(
        sentinels.encoded, offsets[output_slots[forms != _PLAIN]].T
    ):
        output[starts[:, None] + np.arange(len(sentinel))] = np.frombuffer(
            sentinel, np.uint8
        )
    return to_binary_array(output, offsets[::3]).view(pa.string())


def _decode_fim(
    outputs: pa.Array, form_names: pa.Array, sentinels: Sentinels
) -> pa.Array:
    data, offsets = concat_text_bytes(outputs, b"\xff")
    forms = (
        pc.index_in(form_names, pa.array(_PART_ORDER_BY_FORM.keys(), form_names.type))
        .fill_null(-1)
        .to_numpy()
    )
    starts = np.empty((len(forms), 3), np.int64)
    has_each_sentinel_once = forms > _PLAIN
    for part, sentinel in enumerate(sentinels.encoded):
        match_starts = np.array(
            [
                *(match.start() for match in re.finditer(re.escape(sentinel), data)),
                len(data),
            ]
        )
        first_match_idx = np.searchsorted(match_starts, offsets)
        starts[:, part] = match_starts[first_match_idx[:-1]]
        has_each_sentinel_once &= np.diff(first_match_idx) == 1

    ordered_starts = np.take_along_axis(starts, np.argsort(_PART_ORDERS[forms]), axis=1)
    is_valid_fim = (
        has_each_sentinel_once
        & (ordered_starts[:, 0] == offsets[:-1])
        & (np.diff(ordered_starts) > 0).all(axis=1)
    )
    encoded_lengths = np.take_along_axis(
        np.diff(ordered_starts, append=offsets[1:, None] - 1),
        _PART_ORDERS[forms],
        axis=1,
    )
    sentinel_widths = sentinels.widths(forms)
    lengths = np.where(
        is_valid_fim[:, None],
        encoded_lengths - sentinel_widths,
        np.outer(np.diff(offsets) - 1, [1, 0, 0]),
    )
    byte_values = np.frombuffer(data, np.uint8)
    restored = np.empty(lengths.sum(), np.uint8)
    for window, positions in _iter_target_positions(
        lengths,
        np.where(is_valid_fim[:, None], starts + sentinel_widths, offsets[:-1, None]),
    ):
        restored[window] = byte_values[positions]
    texts = to_binary_array(restored, lengths_to_offsets(lengths.sum(axis=1))).view(
        pa.string()
    )
    return pc.if_else(
        pc.and_(outputs.is_valid(), is_valid_fim | (forms == _PLAIN)), texts, None
    )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    percent: int = 50,
    spm_percent: int = 80,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split ``percent`` of ``docs`` (``doc_id``, ``text``) at two random token boundaries and move the middle to the end.

    A token is a word with its leading ASCII whitespace, or the trailing whitespace of a text. Sampling depends
    only on ``seed`` and ``doc_id``, and no shuffle is required. Returns every row with the following columns,
    replacing any existing columns of the same name:

    - ``n_tokens``, plus ``prefix_chars`` and ``middle_chars`` (lengths in code points, both null for a plain text);
    - ``form``: ``spm`` (suffix, prefix, middle) for ``spm_percent`` of the transformed texts, ``psm`` for the
      rest, or ``plain`` if the text is not transformed;
    - ``output``: the parts in that order, each preceded by its sentinel.

    A null text is treated as empty. Empty texts and texts containing a sentinel stay plain, and long texts are
    transformed without chunking. Rows with the same id get the same random values, as do all rows with a
    null id. An empty input returns no rows.
    """

    def encode_batch(texts: pa.Array, random_int_lists: pa.Array):
        (data, offsets), random_ints = concat_text_bytes(texts, b""), pc.list_flatten(
            random_int_lists
        ).to_numpy().reshape(-1, 4)
        byte_values = np.frombuffer(data, np.uint8)
        token_ends = _token_ends(byte_values, offsets)
        first_token_idx = np.searchsorted(token_ends, offsets)
        n_tokens = np.diff(first_token_idx)
        split_points = token_ends[
            first_token_idx[:-1, None]
            + np.sort(random_ints[:, :2] % (n_tokens[:, None] + 1))
        ]
        part_offsets = np.column_stack([offsets[:-1], split_points, offsets[1:]])

        is_plain = (n_tokens == 0) | (random_ints[:, 2] % 100 >= percent)
        for sentinel in (
            sentinel for sentinel in sentinels.encoded if sentinel in data
        ):
            is_plain |= (
                pc.match_substring(texts, sentinel)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        forms = np.where(
            is_plain,
            _PLAIN,
            np.where(random_ints[:, 3] % 100 < spm_percent, _SPM, _PSM),
        )
        n_chars = np.diff(
            part_offsets
            - np.searchsorted(np.flatnonzero(byte_values & 0xC0 == 0x80), part_offsets)
        )
        char_counts = (pa.array(n_chars[:, part], mask=is_plain) for part in range(2))
        return (
            n_tokens,
            pa.array(_PART_ORDER_BY_FORM.keys()).take(forms),
            *char_counts,
            _encode_fim(byte_values, np.diff(part_offsets), forms, sentinels),
        )

    return_schema = "n_tokens bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return with_struct_fields(
        repartition_if_small(docs),
        batched_text_udf(encode_batch, return_schema)(
            "text", seeded_random_ints(seed, "doc_id", 4)
        ),
    )


def restore_texts(df: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add the original text as ``restored``, using only the ``output`` and ``form`` columns from :func:`fill_in_middle`.

    ``restored`` is null if either column is null, or if a transformed output does not contain each sentinel exactly
    once and in the form's order. An existing ``restored`` column is replaced and other columns are preserved.
    An empty input returns no rows.
    """

    def decode_batch(outputs: pa.Array, forms: pa.Array):
        return [_decode_fim(outputs, forms, sentinels)]

    return with_struct_fields(
        df, batched_text_udf(decode_batch, "restored string")("output", "form")
    )
