"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

1. Each task sorts its rows into runs of bounded length.
2. Each run is sampled at a fixed stride. The samples are sorted, and evenly spaced ones become splitters.
3. Each run is split at the splitters, and each slice is shuffled to its segment's task as one binary value.
4. That task merges its slices and assigns ranks, offset by the row count of all preceding segments.

Regardless of data skew, regular sampling keeps every segment below about twice the average size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.arrays import lengths_to_offsets
from docintake.llm.rows import unique_column_name
from docintake.operators.arrow_stages import BroadcastModel
from docintake.session import materialize, materialize_with_metrics

# Caps the number of splitters and segment counts that are collected and broadcast.
_MAX_SEGMENTS = 1 << 17
_SIGN_BIT = np.int64(-(2**63))


def _as_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Encode each row as an order-preserving binary sort key."""
    values = np.column_stack([column.to_numpy() for column in rows.columns]) ^ _SIGN_BIT
    return values.astype(">i8").view(f"S{8 * rows.num_columns}").ravel()


def _keys_to_record_batch(keys: np.ndarray, names: Sequence[str]) -> pa.RecordBatch:
    values = np.frombuffer(keys.tobytes(), ">i8").reshape(-1, len(names)) ^ _SIGN_BIT
    return pa.record_batch(dict(zip(names, values.T)))


class _SortedRuns:
    """Distinct rows of bigints, stored as sorted runs."""

    def __init__(self, rows: DataFrame, rows_per_task: int) -> None:
        def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, size = [_as_keys(batch)], len(batch)
                while (
                    size < rows_per_task and (batch := next(batches, None)) is not None
                ):
                    keys.append(_as_keys(batch))
                    size += len(batch)
                yield pa.record_batch(
                    {"size": [size], "keys": [np.sort(np.concatenate(keys)).tobytes()]}
                )

        runs = rows.mapInArrow(sort_runs, "size bigint, keys binary")
        self._runs, metrics = materialize_with_metrics(
            runs, rows=F.sum("size"), runs=F.count("*")
        )
        self._schema = rows.schema
        self._rows_per_task = rows_per_task
        self._n_rows = metrics["rows"] or 0
        self._n_runs = max(metrics["runs"], 1)
        target_segments = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            -(-self._n_rows // rows_per_task),
        )
        self._n_segments = min(target_segments, _MAX_SEGMENTS)

    def splitters(self) -> np.ndarray:
        """The last key of each segment. Samples too many for one task are themselves ranked in parallel."""
        names = self._schema.names
        stride = max(2, self._n_rows // (self._n_runs * self._n_segments))

        def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _keys_to_record_batch(run[stride - 1 :: stride], names)
                for batch in batches
                for run in _unpack(batch, names)
            )

        samples = self._runs.mapInArrow(sample_runs, self._schema)
        spacing = self._n_rows // (stride * self._n_segments) + 1
        if self._n_rows // stride <= self._rows_per_task:
            return np.sort(_as_keys(samples.toArrow()))[spacing - 1 :: spacing]
        rank_column = unique_column_name(samples, "rank")
        ranked = _SortedRuns(samples, self._rows_per_task).ranked(rank_column)
        return np.sort(
            _as_keys(
                ranked.filter(F.col(rank_column) % spacing == 0)
                .drop(rank_column)
                .toArrow()
            )
        )

    def pieces(self) -> DataFrame:
        """Split each run at the splitters and return the non-empty slices (``segment``, ``size``, ``keys``)."""
        names = self._schema.names
        splitters = BroadcastModel(self._runs.sparkSession, self.splitters())

        def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in (run for batch in batches for run in _unpack(batch, names)):
                sizes = np.diff(
                    np.searchsorted(run, splitters.value, "right"),
                    prepend=0,
                    append=len(run),
                )
                segments = np.flatnonzero(sizes)
                keys = [
                    run[start:end].tobytes()
                    for start, end in pairwise(lengths_to_offsets(sizes[segments]))
                ]
                yield pa.record_batch(
                    {
                        "segment": segments,
                        "size": sizes[segments],
                        "keys": pa.array(keys, "binary"),
                    }
                )

        return materialize(
            self._runs.mapInArrow(
                split_runs, "segment bigint, size bigint, keys binary"
            )
        )

    def ranked(self, rank_column: str) -> DataFrame:
        """Return all rows with their 1-based global rank in ``rank_column``."""
        names = self._schema.names
        slices = self.pieces()
        sizes = np.zeros(self._n_segments + 1, np.int64)
        for segment, size in slices.groupBy("segment").sum("size").collect():
            sizes[segment] = size
        segment_offsets = BroadcastModel(slices.sparkSession, lengths_to_offsets(sizes))

        def merge_slices(segment: pa.Table) -> pa.Table:
            # For strings, the stable sort detects the presorted slices and only has to merge them.
            keys = np.sort(np.concatenate(list(_unpack(segment, names))), kind="stable")
            ranks = segment_offsets.value[segment["segment"][0].as_py()] + np.arange(
                1, len(keys) + 1
            )
            return pa.table(_keys_to_record_batch(keys, names)).append_column(
                rank_column, [ranks]
            )

        # Hash partitioning would leave a third of the tasks idle while others merged several segments.
        typed_slices = slices.withColumn("segment", F.col("segment").cast("int"))
        segments = typed_slices.repartitionById(len(sizes), "segment").groupBy(
            "segment"
        )
        return segments.applyInArrow(
            merge_slices, f"{self._schema.toNullable().toDDL()}, `{rank_column}` bigint"
        )


def _unpack(
    packed: pa.Table | pa.RecordBatch, names: Sequence[str]
) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(keys.as_buffer(), f"S{8 * len(names)}") for keys in packed["keys"]
    )


def rank_rows(
    rows: DataFrame, name: str = "rank", rows_per_task: int = 1 << 19
) -> DataFrame:
    """Add a 1-based rank, ordered ascending by all columns. The columns must be non-null bigints.

    Duplicate rows get consecutive ranks. Ties are broken by input position, so partitions stay balanced
    even if every row is identical.
    """
    tiebreaker_column = unique_column_name(rows, "origin")
    unique_rows = rows.drop(name).withColumn(
        tiebreaker_column, F.monotonically_increasing_id()
    )
    return _SortedRuns(unique_rows, rows_per_task).ranked(name).drop(tiebreaker_column)
