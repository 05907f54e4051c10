"""Tests word splitting and tokenization against regular expressions and the tokenizers library."""

import os
import re
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from docintake.llm import arrays, tokenizing
from docintake.llm.jobs import default_encoder
from docintake.llm.tokenizing import DocumentEncoder, default_tokenizer_path
from docintake.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    tokenize_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, quick_settings, token_ids
from tests.support.tables import read_stored_rows

EDGE_CASE_FRAGMENTS = [
    *"aAzJéÉßÿİΣ09 \t\n\v\x1c\x85\u00a0\u2003\u0301\u030c\u0338,.'\"!=<|>×\0漢🙂",
    "'s",
    "'re",
    "<|endoftext|>",
    "x" * 31,
]
texts_strategy = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return default_encoder()


@pytest.fixture(scope="module")
def byte_level():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Tokenizer.from_file(path), DocumentEncoder(path, 7)


def reference_token_ids(tokenizer, texts):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


def encoded(encoder, texts):
    chunks = encoder(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in chunks
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize(
    ("folding", "pattern"),
    [
        (ALPHANUMERIC_TRANSLATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        (WHITESPACE_TRANSLATION, r"[^\x20\x09-\x0D]+"),
    ],
    ids=["alphanumeric", "between spaces"],
)
@quick_settings
@given(texts_strategy)
def test_word_hashes_are_equal_iff_words_are_equal(folding, pattern, texts):
    words = tokenize_words(pa.array(["not in the slice", *texts])[1:], folding)
    expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
    assert [end - start for start, end in pairwise(words.bounds)] == list(
        map(len, expected)
    )
    flat_words = [word for text_words in expected for word in text_words]
    hashes = words.hashes.tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@quick_settings
@given(texts_strategy)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoded(encoder, texts) == list(map(token_ids, texts))


def test_encoding_matches_reference_for_latin_letters_and_stored_documents(
    data_dir, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_SLOTS", 5000)
    monkeypatch.setattr(arrays, "_PORTION_BYTES", 1 << 17)
    latin_texts = [
        f"{chr(code_point)} a{chr(code_point)}b {chr(code_point)}."
        for code_point in range(0x250)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *latin_texts,
        *(row["text"] for row in read_stored_rows(data_dir, "documents")),
    ]
    assert encoded(default_encoder(), texts) == list(map(token_ids, texts))


@quick_settings
@given(texts_strategy)
def test_whitespace_preserving_tokenizer_matches_reference(byte_level, texts):
    tokenizer, encoder = byte_level
    assert encoded(encoder, texts) == reference_token_ids(tokenizer, texts)


def test_preserves_whitespace_in_fragment_combinations_and_stored_documents(
    byte_level, data_dir
):
    tokenizer, encoder = byte_level
    combinations = map(
        "".join, product([*"a1.'é \n\u00a0", "'s", "<|endoftext|>"], repeat=4)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *combinations,
        *(row["text"] for row in read_stored_rows(data_dir, "documents")),
    ]
    assert encoded(encoder, texts) == reference_token_ids(tokenizer, texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.Strip()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)
        ),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("<gap>", rstrip=True)]),
        lambda tokenizer: tokenizer.add_tokens(["one two"]),
    ],
    ids=["stripped", "prefixed", "token that eats blanks", "token of two words"],
)
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    byte_level, change, tmp_path
):
    tokenizer = Tokenizer.from_str(byte_level[0].to_str())
    path = str(tmp_path / "changed.json")
    change(tokenizer)
    tokenizer.save(path)
    texts = [*EDGE_CASE_TEXTS, "one two, <gap>  three "]
    assert encoded(DocumentEncoder(path, 7), texts) == reference_token_ids(
        tokenizer, texts
    )


def test_plain_specials_prevents_special_token_injection():
    [ids] = encoded(
        DocumentEncoder(default_tokenizer_path(), 49407, plain_specials=True),
        ["a <|endoftext|> b"],
    )
    assert ids.index(49407) == len(ids) - 1
