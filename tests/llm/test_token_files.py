"""Test exact token store round trips, and compare the separator scan with a token-by-token reference."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from docintake.llm import addressable_codes
from docintake.llm.jobs import default_encoder, stored_tokens
from docintake.llm.token_counts import count_tokens, write_flat_files
from docintake.llm.token_store import TokenStore
from docintake.sources.folders import file_manifest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    quick_settings,
    token_ids,
    unpack_ids,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_df, read_stored_rows


@quick_settings
@given(st.integers(0, 3000), st.integers(0, 32), st.floats(0.2, 6))
def test_codes_round_trip_with_full_decode_and_random_access(count, n_bits, skew):
    rng = np.random.default_rng(count)
    values = (2 ** (n_bits * rng.random(count) ** skew) - 1).astype(np.uint32)
    values[:1] = 2**n_bits - 1
    words = addressable_codes.encode(values)
    positions = rng.permutation(count)
    assert np.array_equal(addressable_codes.decode(words), values)
    assert np.array_equal(
        addressable_codes.values_at(words, positions), values[positions]
    )


def test_skewed_values_use_multiple_levels_and_point_lookup_reads_few_words():
    class CountingReader:
        n_read = 0

        def __getitem__(self, indices):
            self.n_read += indices.size
            return words[indices]

    values = np.minimum(np.random.default_rng(0).zipf(1.3, 500_000), 50_000).astype(
        np.uint32
    )
    words = addressable_codes.encode(values)
    reader = CountingReader()
    n_levels = len(addressable_codes.optimal_chunk_widths(values))
    assert n_levels > 2 and words.nbytes < len(values)
    assert addressable_codes.values_at(reader, values.argmax(keepdims=True)) == 50_000
    assert reader.n_read <= 13 * n_levels


def test_store_round_trips_documents_in_id_order_and_supports_random_access(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_text(seed, seed * 7)) for seed in range(40)),
        " ".join(generate_text(0, 50) * 9000),
    ]
    rows = [
        (None, "no id"),
        *((doc_id * 37 % 101 - 50, text) for doc_id, text in enumerate(texts)),
        *[(2**62, "twice")] * 2,
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows), "start", "ids"
    )
    TokenStore(spark, f"{tmp_path}/[store]").write(
        docs, default_encoder(), segment_tokens=1
    )

    store = TokenStore(spark, f"{tmp_path}/[store]")
    sorted_docs = [
        (doc_id, token_ids(text)) for doc_id, text in [rows[0], *sorted(rows[1:])]
    ]
    starts = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    actual = [
        (*row, unpack_ids(ids))
        for *row, ids in collect_rows(
            store.documents(), "start", "doc_id", "n_tokens", "ids"
        )
    ]
    assert sorted(actual) == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, ids) in zip(starts, sorted_docs)
    ]

    token_stream = [token for _, ids in sorted_docs for token in ids]
    valid_positions = {*range(0, len(token_stream), 997), len(token_stream) - 1}
    positions_df = make_df(
        spark,
        "position bigint",
        [
            (position,)
            for position in [*valid_positions, 0, -1, None, len(token_stream)]
        ],
    )
    assert_rows(
        store.tokens_at(positions_df),
        [(position, token_stream[position]) for position in valid_positions],
    )


def test_task_retry_after_segment_write_creates_no_duplicates(spark, tmp_path):
    def flaky_encoder(texts):
        for row in range(len(texts)):
            if row == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this made-up executor is lost")
            yield slice(row, row + 1), np.array([5], np.uint32), np.array([0, 1])

    store = TokenStore(spark, str(tmp_path)).write(
        make_docs_df(spark, ["x"] * 30), flaky_encoder, segment_tokens=2
    )
    assert_rows(
        store.documents().drop("ids"), [(doc_id, doc_id, 1) for doc_id in range(30)]
    )


def test_job_round_trips_token_ids_of_every_document(spark, data_dir):
    ids = {
        row["doc_id"]: np.array(token_ids(row["text"]), "<u4")
        for row in read_stored_rows(data_dir, "documents")
    }
    starts = accumulate((len(ids[doc_id]) for doc_id in sorted(ids)), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, start in zip(sorted(ids), starts)
    ]
    assert_rows(stored_tokens(spark, data_dir), expected)


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        TokenStore(spark, str(tmp_path))
        .write(make_docs_df(spark, []), default_encoder())
        .documents()
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), (">u4", 7), ("<u2", 1 << 22)]
)
def test_counts_tokens_in_documents_spanning_blocks(
    spark, tmp_path, id_type, block_tokens
):
    # The bytes of 256 followed by 0 match the separator (1) at an odd byte offset.
    random_ids = np.random.default_rng(0).choice([1, 256, 0, 9], 300).tolist()
    ids_by_file = {
        "a": [1, 1, *[9] * 2100, 1, *random_ids, 1],
        "b c": [*random_ids, 9],
        "never ends": [9] * 20,
        "cut": [9, 1],
        "empty": [],
    }
    expected = [("cut", 1, 2, 0, False)]
    for path, ids in ids_by_file.items():
        (tmp_path / path).write_bytes(
            np.array(ids, id_type).tobytes() + b"\1" * (path == "cut")
        )
        ends = sorted(
            {end for end, token in enumerate(ids, 1) if token == 1 or end == len(ids)}
        )
        spans = enumerate(zip([0, *ends], ends))
        expected += [
            (path, doc_index, start, end - start, ids[end - 1] == 1)
            for doc_index, (start, end) in spans
        ]
    manifest_df = file_manifest(spark, str(tmp_path)).select("path", "length")
    manifest_df = manifest_df.union(manifest_df).union(
        make_df(
            spark, "path string, length bigint", [(None, 4), ("x", None), ("empty", 0)]
        )
    )
    assert_rows(
        count_tokens(
            with_clashing_columns(manifest_df, "block", "ends"),
            str(tmp_path),
            1,
            id_type,
            block_tokens,
        ),
        expected,
    )


def test_empty_manifest_produces_no_documents(spark, tmp_path):
    assert count_tokens(
        make_df(spark, "path string, length bigint", []), str(tmp_path), 1
    ).isEmpty()


def test_flat_files_contain_token_ids_of_every_row(spark, tmp_path):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "word " * 500_000]), (None, "a")]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows), "path", "length"
    )
    written_df = write_flat_files(docs, default_encoder(), f"{tmp_path}/ids")
    texts = dict(rows)
    ids_by_file = {}
    for path, length, _, doc_id in sorted(
        collect_rows(written_df, "path", "length", "document", "doc_id")
    ):
        ids_by_file.setdefault((path, length), []).extend(token_ids(texts[doc_id]))
    assert written_df.count() == len(rows)
    for (path, length), ids in ids_by_file.items():
        assert (np.fromfile(tmp_path / "ids" / path, "<u2").tolist(), length) == (
            ids,
            2 * len(ids),
        )
    assert write_flat_files(
        docs.limit(0), default_encoder(), f"{tmp_path}/none"
    ).isEmpty()
    with pytest.raises(Exception, match="does not fit"):
        write_flat_files(
            docs.filter("doc_id = 3"), default_encoder(), f"{tmp_path}/narrow", "u1"
        )
