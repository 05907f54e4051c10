"""Map-side byte-level BPE encoding and decoding of whole texts, with no shuffle required."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from docintake.llm.bpe_files import read_vocabulary
from docintake.llm.byte_level_words import (
    TEXT_END,
    find_safe_split_points,
    find_word_offsets,
)
from docintake.llm.merge_trees import TOMBSTONE, merge_words
from docintake.llm.rows import (
    batched_text_udf,
    repartition_if_small,
    with_struct_fields,
)
from docintake.llm.words import concat_text_bytes
from docintake.operators.arrow_stages import BroadcastModel

_CHUNK_BYTES = 256 << 10


def _concat_chunks_by_text(
    id_lists: pa.Array, chunk_offsets: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Concatenate the id lists of the chunks delimited by ``chunk_offsets`` into one list per text."""
    return to_list_array(
        id_lists.values.to_numpy(),
        id_lists.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
    )


class ByteLevelBpe:
    """A tokenizer loaded from a plain byte-level BPE ``tokenizers`` file or a ``tiktoken`` rank file.

    Rank files do not define special tokens, so pass their ids in ``special_tokens``. They do not define
    pre-tokenization either, so the file must be compatible with the pattern in :mod:`~docintake.llm.byte_level_words`.
    """

    def __init__(
        self, path: str, special_tokens: Mapping[str, int] | None = None
    ) -> None:
        ids, self._rules, special_ids, whole_words = read_vocabulary(path)
        special_ids |= {
            token.encode(): token_id
            for token, token_id in (special_tokens or {}).items()
        }
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._reserved = {*special_ids, TEXT_END}
        unmerged = (
            {word: ids[word] for word in whole_words}
            | special_ids
            | {TEXT_END: TOMBSTONE}
        )
        self._unmerged_words = pa.array(list(unmerged))
        self._unmerged_ids = np.array([*unmerged.values()], np.int32)
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *special_ids.items())
        }
        # All unknown ids map to one extra empty entry at the end.
        self._spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> pa.Array:
        """Encode each text as a list of token ids. Long texts are processed in chunks to bound memory use."""
        data, text_offsets = concat_text_bytes(texts, b"")
        chunk_offsets = np.sort(
            [
                *text_offsets.tolist(),
                *find_safe_split_points(data, self._reserved, chunk_bytes),
            ]
        )
        chunks = to_binary_array(np.frombuffer(data, np.uint8), chunk_offsets)
        encoded = (
            self._encode_together(chunks[batch_slice])
            for batch_slice in iter_batch_slices(chunks)
        )
        return _concat_chunks_by_text(
            pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks(),
            chunk_offsets,
            text_offsets,
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids into text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        data, token_offsets = concat_text_bytes(
            self._spellings.take(
                np.where(ids < 0, unknown_id, ids.clip(max=unknown_id))
            ),
            b"",
        )
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        ]

    def _encode_together(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, applying merges only once per distinct word."""
        data, text_offsets = concat_text_bytes(texts, TEXT_END)
        word_offsets = find_word_offsets(data, self._reserved - {TEXT_END})
        words = to_binary_array(
            np.frombuffer(data, np.uint8), word_offsets
        ).dictionary_encode()
        (ids, id_offsets), word_indices = (
            self._encode_words(words.dictionary),
            words.indices.to_numpy(),
        )
        return _concat_chunks_by_text(
            to_list_array(ids, id_offsets).take(word_indices),
            word_offsets,
            text_offsets,
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = concat_text_bytes(words, b"")
        symbols = merge_words(
            self._byte_ids[np.frombuffer(data, np.uint8)], offsets, self._rules
        )
        lookup_indices = (
            pc.index_in(words, self._unmerged_words).fill_null(-1).to_numpy()
        )
        matched_indices = np.flatnonzero(lookup_indices >= 0)
        symbols[
            concat_ranges(offsets[matched_indices], np.diff(offsets)[matched_indices])
        ] = TOMBSTONE
        symbols[offsets[matched_indices]] = self._unmerged_ids[
            lookup_indices[matched_indices]
        ]
        token_positions = np.flatnonzero(symbols != TOMBSTONE)
        return symbols[token_positions], np.searchsorted(token_positions, offsets)


def encode_texts(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add the token ``ids`` of each ``text``, matching ``tokenizers`` with ``add_special_tokens=False``.

    Nothing is truncated or padded, and a special token that appears in a text gets its own id. A word of
    n bytes takes O(n log n) time, so even megabytes without a space are encoded in full.

    A null or empty text has no ids, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are encoded
    identically. Other columns are preserved, an existing ``ids`` is overwritten, and empty input returns no rows.
    """
    broadcast_tokenizer = BroadcastModel(docs.sparkSession, tokenizer)

    def encode_bpe(texts: pa.Array):
        return [broadcast_tokenizer.value.encode(texts)]

    return with_struct_fields(
        repartition_if_small(docs),
        batched_text_udf(encode_bpe, "ids array<int>")(F.make_valid_utf8("text")),
    )


def decode_ids(df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Incomplete UTF-8
    sequences become U+FFFD. Lists may be of any length, and duplicate rows are decoded identically. Other
    columns are preserved, an existing ``decoded`` is overwritten, and empty input returns no rows.
    """
    broadcast_tokenizer = BroadcastModel(df.sparkSession, tokenizer)

    def decode_bpe(id_lists: pa.Array):
        return [broadcast_tokenizer.value.decode(id_lists)]

    return with_struct_fields(df, batched_text_udf(decode_bpe, "decoded string")("ids"))


def encode_and_decode(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids`, using one Python worker per task instead of two."""
    broadcast_tokenizer = BroadcastModel(docs.sparkSession, tokenizer)

    def round_trip_bpe(texts: pa.Array):
        ids = broadcast_tokenizer.value.encode(texts)
        return ids, broadcast_tokenizer.value.decode(ids)

    round_trip_udf = batched_text_udf(round_trip_bpe, "ids array<int>, decoded string")
    return with_struct_fields(
        repartition_if_small(docs), round_trip_udf(F.make_valid_utf8("text"))
    )
