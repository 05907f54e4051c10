"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docintake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    splitmix64,
    iter_batch_slices,
    concat_ranges,
)
from docintake.llm.words import concat_text_bytes
from docintake.sources.loose_files import read_bytes

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"
# A loaded tokenizer leaves little worker memory for input, and larger batches do not improve throughput.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# With these steps, text can be split at whitespace, or at punctuation after a letter, without changing its tokens.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The standard byte-level pre-tokenizer splits at the same boundaries, but attaches whitespace to the next word.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# For a Latin-1 word, the word-wise steps only lowercase it and map each byte to a printable character.
_LATIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_NON_PRINTABLE_CODE_POINTS = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}

_BLANK, _LETTER, _MARK, _OTHER = range(4)
_MEMO_SLOTS = 1 << 20
_MEMO_WORD_BYTES = 23
_MEMO_IDS = 7


def default_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of the vocabulary file ``name`` under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _adjacent_byte_classes(
    data: bytes, byte_kinds: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the classes of the previous and current byte at each position in ``data``."""
    byte_classes = np.frombuffer((b" " + data).translate(byte_kinds), np.uint8)
    return byte_classes[:-1], byte_classes[1:]


def _split_dropping_whitespace(
    byte_kinds: bytes, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    data, text_starts = concat_text_bytes(texts)
    previous, current = _adjacent_byte_classes(data, byte_kinds)
    is_punct_boundary = (previous == _LETTER) & (current == _MARK)
    starts = np.flatnonzero(
        is_punct_boundary | (previous == _BLANK) & (current != _BLANK)
    )
    ends = np.flatnonzero(
        is_punct_boundary | (previous != _BLANK) & (current == _BLANK)
    )
    word_bytes = np.frombuffer(
        data.translate(None, string.whitespace.encode()), np.uint8
    )
    return to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, text_starts)


def _split_keeping_whitespace(
    byte_kinds: bytes, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    data, text_starts = concat_text_bytes(texts, gap=b"")
    previous, current = _adjacent_byte_classes(data + b" ", byte_kinds)
    is_boundary = (previous == _LETTER) & (current == _MARK) | (
        (previous == _LETTER) | (previous == _MARK)
    ) & (current == _BLANK)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(np.frombuffer(data, np.uint8), boundaries), np.searchsorted(
        boundaries, text_starts
    )


def _drops_whitespace(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")
    return steps == (_WORDWISE_NORMALIZERS, _WORDWISE_PRE_TOKENIZERS)


def _keeps_whitespace(definition: dict) -> bool:
    return (
        definition["normalizer"] is None
        and _BYTE_LEVEL.items() <= (definition["pre_tokenizer"] or {}).items()
        and not any(
            token["lstrip"] or token["rstrip"] for token in definition["added_tokens"]
        )
    )


def _get_word_splitter(
    definition: dict,
) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]] | None:
    """Return a function that splits texts into (words, per-text offsets), or None if whole texts are required."""
    added_tokens = definition["added_tokens"]
    if (
        not (_drops_whitespace(definition) or _keeps_whitespace(definition))
        or definition["model"].get("dropout")
        or any(
            token["single_word"] or not re.fullmatch(r"[<\[][!-~]+", token["content"])
            for token in added_tokens
        )
    ):
        return None
    punctuation = set(string.punctuation).difference(
        *(token["content"] for token in added_tokens)
    )
    byte_kinds = bytearray([_OTHER] * 256)
    for kind, characters in (
        (_BLANK, string.whitespace),
        (_LETTER, string.ascii_letters),
        (_MARK, punctuation),
    ):
        for character in characters:
            byte_kinds[ord(character)] = kind
    return partial(
        (
            _split_dropping_whitespace
            if _drops_whitespace(definition)
            else _split_keeping_whitespace
        ),
        bytes(byte_kinds),
    )


class _WordCache:
    """Direct-mapped 56 MiB cache of token ids for short words. A slot collision evicts the older entry."""

    def __init__(self, encode: Callable[[list[str]], Iterator[list[int]]]) -> None:
        self._encode = encode
        self._keys = np.zeros((_MEMO_SLOTS, (_MEMO_WORD_BYTES + 1) // 8), np.uint64)
        self._entries = np.zeros((_MEMO_SLOTS, 1 + _MEMO_IDS), np.uint32)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a buffer containing the token ids of all ``words``, with each word's start offset and token count."""
        lengths = pc.binary_length(words).to_numpy()
        keys = self._as_keys(words, lengths)
        slots = (
            splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1] ^ splitmix64(keys[:, 2])))
            % _MEMO_SLOTS
        )
        entries = self._entries[slots]
        misses = np.flatnonzero((self._keys[slots] != keys).any(axis=1))
        encoded = list(
            self._encode(
                words.take(misses)
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
        )
        token_ids = np.concatenate(
            [entries.ravel(), np.fromiter(chain.from_iterable(encoded), np.uint32)]
        )
        starts = np.arange(1, entries.size, 1 + _MEMO_IDS)
        counts = entries[:, 0].astype(np.int64)
        counts[misses] = list(map(len, encoded))
        starts[misses] = entries.size + lengths_to_offsets(counts[misses])[:-1]

        cacheable = misses[
            (lengths[misses] <= _MEMO_WORD_BYTES) & (counts[misses] <= _MEMO_IDS)
        ]
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        ids_to_cache = token_ids.take(
            starts[to_cache, None] + np.arange(_MEMO_IDS), mode="clip"
        )
        self._keys[slots[to_cache]], self._entries[slots[to_cache]] = keys[
            to_cache
        ], np.column_stack([counts[to_cache], ids_to_cache])
        return token_ids, starts, counts

    @staticmethod
    def _as_keys(words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build cache keys from each word's raw bytes and length to rule out false hits."""
        keys = np.zeros((len(words), _MEMO_WORD_BYTES + 1), np.uint8)
        prefix_lengths = np.minimum(lengths, _MEMO_WORD_BYTES)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        keys[np.arange(_MEMO_WORD_BYTES + 1) < prefix_lengths[:, None]] = data[
            concat_ranges(lengths_to_offsets(lengths)[:-1], prefix_lengths)
        ]
        keys[:, -1] = np.minimum(lengths, _MEMO_WORD_BYTES + 1)
        return keys.view(np.uint64)


class DocumentEncoder:
    """Encode each text exactly as ``encode(text, add_special_tokens=False)`` does, then append ``end_id``.

    If the tokenizer definition guarantees that words are encoded independently, their token ids are
    cached across texts, which is several times faster. Otherwise, texts are encoded whole.
    With ``plain_specials``, special tokens that appear in the input are treated as ordinary text.
    """

    def __init__(self, path: str, end_id: int, plain_specials: bool = False) -> None:
        self._end_id = end_id
        self._definition = read_bytes(path).decode()
        self._plain_specials = plain_specials
        definition = json.loads(self._definition)
        self._split = _get_word_splitter(definition)
        self._lowers_words = _drops_whitespace(definition)

    @cached_property
    def _memo(self) -> _WordCache:
        return _WordCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def __call__(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode ``texts`` a few megabytes at a time, yielding (slice, flattened token ids, per-text offsets).

        Nulls are treated as empty strings.
        """
        encode = self._encode_by_word if self._split else self._encode_whole
        for batch_slice in iter_batch_slices(texts):
            token_ids, offsets = encode(texts[batch_slice])
            terminated_ids = np.insert(token_ids, offsets[1:], self._end_id).astype(
                ID_TYPE, copy=False
            )
            yield batch_slice, terminated_ids, offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        token_ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(token_ids), lengths_to_offsets(list(map(len, token_ids)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        (token_ids, starts, counts), indices = (
            self._memo(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        return (
            token_ids[concat_ranges(starts[indices], counts[indices])],
            lengths_to_offsets(counts[indices])[word_offsets],
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        model = self._tokenizer.model
        for word in words:
            if not (self._lowers_words and _LATIN_WORD_PATTERN.fullmatch(word)):
                yield self._tokenizer.encode(word, add_special_tokens=False).ids
                continue
            symbols = word.lower()
            if not word.isascii():
                symbols = (
                    symbols.encode()
                    .decode("latin-1")
                    .translate(_NON_PRINTABLE_CODE_POINTS)
                )
            yield [token.id for token in model.tokenize(symbols)]
