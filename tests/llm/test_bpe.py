"""Test byte-level BPE against ``tokenizers`` and ``tiktoken``, and its merge trees against a naive implementation."""

import json
import random
import tracemalloc
from base64 import b64decode, b64encode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docintake.llm import jobs
from docintake.llm.arrays import lengths_to_offsets
from docintake.llm.bpe import ByteLevelBpe, decode_ids, encode_and_decode, encode_texts
from docintake.llm.byte_level_words import TEXT_END, find_word_offsets
from docintake.llm.merge_trees import (
    TOMBSTONE,
    MergeRules,
    merge_word_batch,
    merge_word,
)
from docintake.llm.tokenizing import default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_physical_plan,
    quick_settings,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_df, read_stored_rows

TOKENIZER_PATH = default_tokenizer_path(jobs.BYTE_LEVEL_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = ByteLevelBpe(TOKENIZER_PATH)
FRAGMENTS = [
    *"'stmdS 1.é²\n\t\x1c\x85\xa0　́🙂漢",
    "  ",
    "re",
    "ll",
    "ve",
    "the",
    "<|endoftext|>",
    "<|",
]
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def naive_bpe_merge(word, rules):
    ranks, word = {rule[:2]: rank for rank, rule in enumerate(rules)}, list(word)
    while candidates := [
        (ranks[pair], idx)
        for idx, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, idx = min(candidates)
        word[idx : idx + 2] = [rules[rank][2]]
    return word


@pytest.mark.parametrize("seed", range(20))
def test_single_and_batch_merges_pick_leftmost_lowest_rank_pair(seed):
    rng = random.Random(seed)
    rules = [tuple(rng.choices(range(5), k=3)) for _ in range(seed)]
    words = [rng.choices(range(3), k=rng.randrange(32)) for _ in range(60)]
    single_results = [merge_word(word, MergeRules(rules)) for word in words]
    batch_results = merge_word_batch(
        np.array([word + [TOMBSTONE] * (32 - len(word)) for word in words]),
        MergeRules(rules),
    )
    expected = [naive_bpe_merge(word, rules) for word in words]
    for merged in (single_results, batch_results.tolist()):
        assert [
            [symbol for symbol in word if symbol != TOMBSTONE] for word in merged
        ] == expected


@quick_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=20,
    )
)
def test_encode_matches_tokenizers_and_round_trips(texts):
    encoded = VOCABULARY.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert VOCABULARY.decode(encoded) == texts


@pytest.mark.parametrize("stretch_bytes", [1, 2, 7, 500])
def test_chunked_encoding_preserves_ids_with_space_in_special_token(
    tmp_path, stretch_bytes
):
    reference = Tokenizer.from_file(TOKENIZER_PATH)
    rng = random.Random(stretch_bytes)
    reference.add_special_tokens(["<new file>"])
    reference.save(path := str(tmp_path / "tokenizer.json"))
    fragments = [*FRAGMENTS, *" \n\u1680\u2028ก" * 3, "<new file>", "<new"]
    texts = [
        "".join(rng.choices(fragments, k=length))
        for length in (0, 1, 20_000, 0, 0, 30, 0)
    ]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        ByteLevelBpe(path).encode(pa.array(texts), stretch_bytes).to_pylist()
        == expected
    )


def assert_encodes_as_tiktoken(path, texts, special_tokens):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "test",
        pat_str=WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    bpe = ByteLevelBpe(str(path), special_tokens)
    encoded = bpe.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        reference.encode(text, allowed_special="all") for text in texts
    ]
    assert bpe.decode(encoded) == texts


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name, data_dir):
    rng = random.Random(0)
    fragments = [*FRAGMENTS, "привет", "größer", "こんにちは", "aaaaa", "مرحبا"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    texts += [row["text"] or "" for row in read_stored_rows(data_dir, "documents")]
    assert_encodes_as_tiktoken(
        default_tokenizer_path(name), texts, {"<|endoftext|>": 50256}
    )


@pytest.mark.parametrize("seed", range(10))
def test_random_ranks_with_ties_and_unreachable_tokens_match_tiktoken(tmp_path, seed):
    rng = random.Random(seed)
    random_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *random_tokens]
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(tokens)
        )
    )
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(30)] * 30 + [5000]
    ]
    assert_encodes_as_tiktoken(tmp_path / "ranks", texts, {})


@pytest.mark.parametrize("ignore_merges", [False, True])
def test_encode_respects_ignore_merges(tmp_path, ignore_merges):
    config = json.loads(Path(TOKENIZER_PATH).read_bytes())
    config["model"]["vocab"]["Ġzzqx"] = 50257
    config["model"]["ignore_merges"] = ignore_merges
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    [ids] = (
        ByteLevelBpe(str(path))
        .encode(pa.array([text := "zzqx zzqx zzqxs"]))
        .to_pylist()
    )
    assert (
        ids == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )
    assert ids.count(50257) == ignore_merges


def test_peak_memory_is_bounded_for_long_text():
    texts = pa.array(["a, b. " * 4_000_000])
    tracemalloc.start()
    encoded, (_, peak) = VOCABULARY.encode(texts), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(encoded[0]) == 16_000_001 and peak < 4 * texts.nbytes


def test_word_offsets_match_pre_tokenizer():
    characters = "".join(
        chr(code) for code in range(0x32400) if not 0xD800 <= code <= 0xDFFF
    )
    text = characters + "".join(random.Random(0).choices(FRAGMENTS, k=50_000))
    lengths = [len(word) for word, _ in LIBRARY.pre_tokenizer.pre_tokenize_str(text)]
    assert np.array_equal(
        find_word_offsets(text.encode() + TEXT_END, []),
        lengths_to_offsets([*lengths, 1]),
    )


@quick_settings
@given(
    st.lists(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)), min_size=1)
)
def test_decode_matches_tokenizers_for_arbitrary_ids(id_lists):
    expected = [LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert VOCABULARY.decode(pa.array(id_lists, pa.list_(pa.int32()))) == expected


def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS * 2, "ab" * 40_000, "word, " * 400_000]
    docs = with_clashing_columns(make_docs_df(spark, texts), "ids", "decoded", "fields")
    expected = [
        (doc_id, library_ids(text), text or "", "other")
        for doc_id, text in enumerate(texts)
    ]
    for result in (
        decode_ids(encode_texts(docs, VOCABULARY), VOCABULARY),
        encode_and_decode(docs, VOCABULARY),
    ):
        assert_rows(result.select("doc_id", "ids", "decoded", "fields"), expected)
    assert decode_ids(encode_texts(docs.limit(0), VOCABULARY), VOCABULARY).isEmpty()


def test_handles_invalid_utf8_and_invalid_ids(spark):
    # These bytes and IDs are intentionally invalid.
    assert collect_rows(
        encode_texts(spark.sql("SELECT string(X'61FF') AS text"), VOCABULARY), "ids"
    ) == [(library_ids("a�"),)]
    df = make_df(
        spark, "ids array<bigint>", [(None,), ([],), ([64, None, -1, 2**40, 65],)]
    )
    assert collect_rows(decode_ids(df, VOCABULARY), "decoded") == [
        ("",),
        ("",),
        ("ab",),
    ]


def test_large_table_is_not_shuffled(spark):
    texts = spark.range(10**12).selectExpr("string(id) AS text")
    assert "Exchange" not in get_physical_plan(
        decode_ids(encode_texts(texts, VOCABULARY), VOCABULARY)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(default_tokenizer_path())


def test_job_matches_tokenizers(spark, data_dir):
    def compute_digests(ids):
        texts = ",".join(map(str, ids)), LIBRARY.decode(ids, skip_special_tokens=False)
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (row["doc_id"], *compute_digests(library_ids(row["text"])))
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert_rows(jobs.bpe_round_trip(spark, data_dir), expected)
