"""Deterministic shuffling into shards, with each row's position computed from its row number alone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from docintake.llm.arrays import splitmix64
from docintake.llm.rows import join_bitmap, unique_column_name, with_prefix_scan
from docintake.operators.identity import number_rows
from docintake.operators.skew import build_id_bitmap, join_lookup, estimate_source_bytes
from docintake.session import materialize, materialize_with_metrics, write_and_read

_FEISTEL_ROUNDS = 8
_MIN_BYTES_PER_TASK = 8 << 20


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of 0 to ``size`` - 1 that needs no lookup table.

    A Feistel network permutes a domain of ``size`` rounded up to an even power of two. Out-of-range results
    are permuted again until they are in range (cycle walking), which takes under four iterations on average.
    """

    size: int
    seed: int = 0

    def __call__(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the permuted position of each row number."""
        return self._walk(row_numbers, self._keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each position. A row's position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted.")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _number_by_id(df: DataFrame, id_column: str) -> tuple[DataFrame, int] | None:
    """Number rows by counting the preceding set bits in an id bitmap. Return None unless the ids are unique."""
    bitmap = build_id_bitmap(df.select(id_column))[0].repartitionByRange("_word")
    bit_counts = bitmap.selectExpr(
        "*", "bit_count(_bits) AS n", "spark_partition_id() AS part"
    )
    words, metrics = materialize_with_metrics(
        bit_counts, words=F.count("*"), ids=F.sum("n")
    )
    if metrics["ids"] != df.count():
        return None
    ranks = materialize(
        with_prefix_scan(words, [], "part", "_word", before=(F.sum, "n")).drop(
            "n", "part"
        )
    )
    rows = df.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    row_number = F.expr(
        "coalesce(before, 0) + bit_count(_bits & ~shiftleft(-1L, int(id & 63)))"
    )
    return (
        join_bitmap(rows, rows.id, ranks, metrics["words"], "inner").withColumn(
            "number", row_number
        ),
        metrics["ids"],
    )


def _number_by_key(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    key, *other_keys = df.select(*order).schema
    if (
        not other_keys
        and isinstance(key.dataType, IntegralType)
        and (numbered := _number_by_id(df, *order))
    ):
        return numbered
    return number_rows(
        df.select(F.struct(*order).alias("key"), F.struct("*").alias("row")),
        ["key"],
        0,
        "number",
    )


def _number_by_storage_order(df: DataFrame) -> tuple[DataFrame, int]:
    metadata = df.metadataColumn("_metadata")
    rows = df.select(
        metadata.file_path.alias("file"),
        metadata.row_index.alias("index"),
        F.struct("*").alias("row"),
    )
    row_counts = rows.groupBy("file").agg(
        F.count("*").alias("n_rows"), (F.max("index") + 1).alias("n_stored")
    )
    files, metrics = materialize_with_metrics(
        materialize(row_counts)
        .repartitionByRange("file")
        .withColumn("stretch", F.spark_partition_id()),
        rows=F.sum("n_rows"),
        gaps=F.count_if(F.col("n_rows") != F.col("n_stored")),
    )
    if metrics["gaps"]:
        raise ValueError(
            "Filtered rows have gaps in their stored order; name the columns to order them by."
        )
    file_offsets = with_prefix_scan(
        files, [], "stretch", "file", before=(F.sum, "n_rows")
    ).select("file", "before")
    numbered = join_lookup(
        rows,
        materialize(file_offsets.fillna(0)),
        ["file"],
        "inner",
        spread_by=["index"],
    )
    return (
        numbered.withColumn("number", F.col("before") + F.col("index")),
        metrics["rows"] or 0,
    )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered, a :class:`FeistelPermutation` maps each row number to a position, and positions
    are assigned to shards round-robin. The same table and ``seed`` give the same result on any cluster.

    Without ``order``, ``df`` must be read directly from Parquet. Rows are numbered by file name and row
    index, without shuffling them. With ``order``, any DataFrame is numbered by those columns, nulls first,
    independently of file layout; rows that tie on all of them may swap positions between runs. A single
    column of unique integers is ranked separately from the rows; any other ordering requires a full sort.

    Every row is assigned, including nulls, duplicates and long texts. Existing ``shard`` and ``slot``
    columns are replaced, and empty input returns no rows.
    """
    return _assign_and_count(df, n_shards, seed, order)[0]


def _assign_and_count(
    df: DataFrame, n_shards: int, seed: int, order: Sequence[str]
) -> tuple[DataFrame, int]:
    numbered, n_rows = (
        _number_by_key(df, order) if order else _number_by_storage_order(df)
    )
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation(row_numbers.to_numpy()))

    position_column = unique_column_name(df, "position")
    permuted = numbered.select(
        "row.*", permute.asNondeterministic()("number").alias(position_column)
    )
    shard = (F.col(position_column) % n_shards).cast("int")
    slot = F.expr(f"{position_column} div {n_shards:d}")
    return (
        permuted.withColumns({"shard": shard, "slot": slot}).drop(position_column),
        n_rows,
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows to the new directory ``output_dir``, partitioned by ``shard``, and return the written table.

    Multiple tasks write each shard. Reading its files in name order yields its rows in ``slot`` order.
    """
    return _write_ranges(sharded_df.repartitionByRange("shard", "slot"), output_dir)


def _write_ranges(partitioned_df: DataFrame, output_dir: str) -> DataFrame:
    sorted_df = partitioned_df.sortWithinPartitions("shard", "slot")
    return write_and_read(
        sorted_df, output_dir, partition_by=["shard"], compression="zstd"
    )


def shuffle_into_shards(
    df: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    order: Sequence[str] = (),
) -> DataFrame:
    """Combine :func:`assign_shards` and :func:`write_shards`, reading and permuting the rows once instead of twice.

    Positions are contiguous, so partition boundaries can be computed from the row count without sampling.
    """
    (sharded_df, n_rows), spark = (
        _assign_and_count(df, n_shards, seed, order),
        df.sparkSession,
    )
    n_tasks_by_size = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_source_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, n_tasks_by_size)
    n_slots = n_rows // n_shards + 1
    partition_id = F.expr(
        f"int((bigint(shard) * {n_slots} + slot) div {-(-n_slots * n_shards // n_tasks)})"
    )
    return _write_ranges(sharded_df.repartitionById(n_tasks, partition_id), output_dir)
