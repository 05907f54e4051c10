"""Readers for byte-level BPE vocabularies in ``tokenizers`` definitions and ``tiktoken`` rank files."""

from __future__ import annotations

import json
from base64 import b64decode
from collections.abc import Collection
from typing import NamedTuple

from docintake.llm.merge_trees import MergeRules
from docintake.sources.loose_files import read_bytes

# In a definition, printable Latin-1 bytes map to themselves and all other bytes to code points from 256 upward.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_CHAR_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}
_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


class Vocabulary(NamedTuple):
    """A parsed vocabulary file, with tokens represented as bytes."""

    ids: dict[bytes, int]
    rules: MergeRules
    special_ids: dict[bytes, int]
    whole_words: Collection[bytes]
    """Tokens emitted directly for an exactly matching word, whether or not the merges would produce them."""


def _is_plain_byte_level(definition: dict) -> bool:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        "merges" in model
        and definition["normalizer"] is None
        and _PRE_TOKENIZER.items()
        <= ({"use_regex": True} | (definition["pre_tokenizer"] or {})).items()
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _parse_tokenizer_definition(definition: dict) -> Vocabulary | None:
    if not _is_plain_byte_level(definition):
        return None
    model = definition["model"]
    special_ids = {
        entry["content"].encode(): entry["id"] for entry in definition["added_tokens"]
    }
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    rules = MergeRules(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )
    ids = {
        bytes(map(_CHAR_TO_BYTE.get, token)): token_id
        for token, token_id in vocab.items()
        if _CHAR_TO_BYTE.keys() >= set(token)
    }
    # Encoding never produces a token outside the byte-level alphabet, but its id still decodes to the token string.
    decode_only_ids = {
        token.encode(): token_id
        for token, token_id in vocab.items()
        if not _CHAR_TO_BYTE.keys() >= set(token)
    }
    return Vocabulary(
        decode_only_ids | ids,
        rules,
        special_ids,
        ids.keys() if model.get("ignore_merges") else (),
    )


def _parse_tiktoken_ranks(content: bytes) -> Vocabulary:
    """Parse one base64 token and its rank per line. Two tokens merge if their concatenation is also a token."""
    ids = {
        b64decode(token): int(rank)
        for token, rank in filter(None, map(bytes.split, content.splitlines()))
    }
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ids.items()
        for i in range(1, len(token))
    )
    rules = [
        (ids[left], ids[right], rank)
        for left, right, rank in splits
        if left in ids and right in ids
    ]
    return Vocabulary(ids, MergeRules(rules, ranked_by_id=True), {}, ids.keys())


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary file, detecting the format from its content. It must have a token for every byte."""
    content = read_bytes(path)
    vocabulary = (
        _parse_tokenizer_definition(json.loads(content))
        if content.lstrip()[:1] == b"{"
        else _parse_tiktoken_ranks(content)
    )
    if vocabulary is None or any(
        bytes([byte]) not in vocabulary.ids for byte in range(256)
    ):
        raise ValueError(f"{path} does not define plain byte-level BPE.")
    return vocabulary
