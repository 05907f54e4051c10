"""Tokenizers and a baseline sentiment model that sums per-token class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from docintake.sources.loose_files import read_bytes

_MAX_WORD_LENGTH = 100
_WORD_CACHE_SIZE = 200_000


class _WordPieceCache(dict):
    """The token ids of each stretch of text between spaces, worked out when first asked for and then remembered."""

    def __init__(self, vocabulary: Mapping[str, int]) -> None:
        super().__init__()
        self._ids = list(vocabulary.values())
        token_to_index = {token: index for index, token in enumerate(vocabulary)}
        self._model = models.WordPiece(
            token_to_index, unk_token="[UNK]", max_input_chars_per_word=_MAX_WORD_LENGTH
        )
        self._tokenizer = Tokenizer(self._model)
        self._tokenizer.normalizer = normalizers.BertNormalizer(lowercase=True)
        self._tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def __missing__(self, word: str) -> tuple[int, ...]:
        if word.isascii() and word.isalnum():
            indices = [token.id for token in self._model.tokenize(word.lower())]
        else:
            indices = self._tokenizer.encode(word, add_special_tokens=False).ids
        ids = tuple([self._ids[index] for index in indices])
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_WORD_LENGTH:
            self[word] = ids
        return ids


class WordPieceTokenizer:
    """An uncased BERT tokenizer. The vocabulary must include ``[PAD]``, ``[UNK]``, ``[CLS]`` and ``[SEP]``."""

    def __init__(self, vocabulary: Mapping[str, int]) -> None:
        missing = {"[PAD]", "[UNK]", "[CLS]", "[SEP]"} - vocabulary.keys()
        if missing:
            raise ValueError(f"The vocabulary lacks {sorted(missing)}.")
        self._vocabulary = dict(vocabulary)
        self.pad_id = vocabulary["[PAD]"]

    @cached_property
    def _cuts(self) -> _WordPieceCache:
        return _WordPieceCache(self._vocabulary)

    def __call__(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[list[list[int]], list[bool]]:
        cls_id = self._vocabulary["[CLS]"]
        sep_id = self._vocabulary["[SEP]"]
        max_text_tokens = max_tokens - 2
        ids, truncated = [], []
        for text in texts:
            tokens = chain.from_iterable(map(self._cuts.__getitem__, text.split(" ")))
            ids.append([cls_id, *islice(tokens, max_text_tokens), sep_id])
            truncated.append(next(tokens, None) is not None)
        return ids, truncated


class FileTokenizer:
    """A pretrained model's own ``tokenizer.json``, which each worker reads from shared storage."""

    def __init__(self, path: str, pad_token: str = "[PAD]") -> None:
        self._path, self._pad_token = path, pad_token

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(read_bytes(self._path))
        tokenizer.no_padding()
        return tokenizer

    @property
    def pad_id(self) -> int:
        pad_id = self._tokenizer.token_to_id(self._pad_token)
        if pad_id is None:
            raise ValueError(f"{self._path} has no token {self._pad_token}.")
        return pad_id

    def __call__(
        self, texts: Sequence[str], max_tokens: int
    ) -> tuple[list[list[int]], list[bool]]:
        self._tokenizer.enable_truncation(max_tokens)
        encodings = [self._tokenizer.encode(text) for text in texts]
        return [encoding.ids for encoding in encodings], [
            bool(encoding.overflowing) for encoding in encodings
        ]


class TokenWeightClassifier:
    """Computes logits by summing each token's (negative, positive) ``weights``, ignoring padding."""

    def __init__(self, weights: Mapping[int, Sequence[float]]) -> None:
        self._ids = np.array(sorted(weights), np.int64)
        self._weights = np.array(
            [weights[token_id][:2] for token_id in self._ids.tolist()], np.float64
        )

    def __call__(self, input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        lengths = attention_mask.sum(axis=1)
        weights = self._weights[
            np.searchsorted(self._ids, input_ids[attention_mask == 1])
        ]
        return np.add.reduceat(weights, lengths.cumsum() - lengths)
