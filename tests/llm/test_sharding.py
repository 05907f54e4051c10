"""Test that the Feistel shuffle is bijective, invertible, uniform and independent of input partitioning."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docintake.llm import jobs
from docintake.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    quick_settings,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_df, read_stored_rows


def scalar_feistel(index, size, seed=0):
    def mix(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * factor
        return value

    radix = next(2**bits for bits in range(33) if 4**bits >= size)
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, 9):
            left, right = (
                right,
                left ^ mix(right + mix(mix(seed) + round_number)) % radix,
            )
        if (index := right * radix + left) < size:
            return index


@quick_settings
@given(st.integers(0, 5000), st.integers())
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation(indices)), indices)
    assert np.array_equal(permutation.invert(permutation(indices)), indices)


def test_large_permutation_is_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(10**17 + 3, seed)(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices[1:], permuted_a[1:], permuted_a[:-1], permuted_b[1:]])
            - np.eye(4)
        ).max()
        < 0.03
    )
    assert np.bincount(permuted_a % 16).min() > 1100
    with pytest.raises(ValueError, match="0 to 4"):
        FeistelPermutation(5)(np.array([5]))


@pytest.mark.parametrize("order", [(), ["id"]], ids=["as stored", "by key"])
def test_shard_assignment_follows_row_numbers_regardless_of_partitioning(
    spark, with_settings, tmp_path, order
):
    spark.range(3001, numPartitions=5).write.option("parquet.block.size", 1024).parquet(
        f"{tmp_path}/rows"
    )
    with_settings({"spark.sql.files.maxPartitionBytes": "2k", **NO_BROADCASTS})
    assigned_df = assign_shards(
        spark.read.parquet(f"{tmp_path}/rows"), 7, seed=3, order=order
    )
    permutation = FeistelPermutation(3001, 3)
    expected = [
        (row_id, position % 7, position // 7)
        for row_id, position in enumerate(permutation(np.arange(3001)).tolist())
    ]
    assert_rows(
        write_shards(assigned_df, f"{tmp_path}/shards").select("id", "shard", "slot"),
        expected,
    )
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    written_ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert written_ids == permutation.invert(np.arange(2, 3001, 7)).tolist()


@pytest.mark.parametrize("order", [(), ["doc_id", "text"]], ids=["as stored", "by key"])
@pytest.mark.parametrize(
    "rows",
    [[(doc_id, text) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS], []],
    ids=["odd", "none"],
)
def test_assigns_unique_position_to_every_row(spark, tmp_path, order, rows):
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "position",
        "row",
        "_metadata",
        "_place",
    )
    docs.selectExpr("*", "'old' AS shard").write.parquet(f"{tmp_path}/rows")
    assigned_df = assign_shards(spark.read.parquet(f"{tmp_path}/rows"), 4, order=order)
    assert_rows(assigned_df.drop("shard", "slot"), collect_rows(docs))
    assert sorted(
        slot * 4 + shard for shard, slot in collect_rows(assigned_df, "shard", "slot")
    ) == list(range(len(rows)))


@pytest.mark.parametrize("n_rows", [0, 2, 3000])
def test_shuffle_permutes_each_row_once_and_writes_every_shard_in_order(
    spark, tmp_path, monkeypatch, n_rows
):
    permuted_count = spark.sparkContext.accumulator(0)

    class CountingPermutation(FeistelPermutation):
        def __call__(self, indices):
            permuted_count.add(len(indices))
            return super().__call__(indices)

    monkeypatch.setattr(
        "docintake.llm.sharding.FeistelPermutation", CountingPermutation
    )
    assert (
        shuffle_into_shards(
            spark.range(n_rows), f"{tmp_path}/shards", 3, order=["id"]
        ).count()
        == n_rows
    )
    assert permuted_count.value == n_rows
    shuffled_ids = sorted(
        range(n_rows), key=lambda row_id: scalar_feistel(row_id, n_rows)
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            row_id
            for file in files
            for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
        ] == shuffled_ids[shard::3]


def test_filtered_table_requires_explicit_order(spark, data_dir):
    with pytest.raises(ValueError, match="gaps"):
        assign_shards(
            jobs.read_corpus_table(spark, data_dir, "documents").filter(
                "doc_id % 2 = 1"
            ),
            2,
        )


def test_job_round_trips_every_text(spark, data_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_stored_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows(
        jobs.shuffled_shards(spark, data_dir).select("doc_id", "size", "text_crc32"),
        expected,
    )


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_job_positions_match_scalar_feistel_for_any_file_layout(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr("docintake.llm.rows._MAX_BROADCAST_CELLS", max_broadcast)
    ids = [-(2**63), *range(-70, 130), *range(1000, 9000, 37), 2**63 - 1]
    rows = [
        (doc_id, "text")
        for doc_id in np.random.default_rng(max_broadcast).permutation(ids).tolist()
    ]
    make_df(spark, "doc_id bigint, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    positions = (scalar_feistel(index, len(ids)) for index in range(len(ids)))
    expected = [
        (doc_id, "rows", position % 16, position // 16, None)
        for doc_id, position in zip(ids, positions)
    ]
    assert_rows(
        jobs.shuffled_shards(spark, str(tmp_path)).drop("size", "text_crc32"), expected
    )
