"""Count the shingles that occur in only one document.

This is the only step of the Jaccard join that shuffles every shingle in the corpus, so shingles are
packed into binary packets, one per hash block, instead of one row each. Packets must be large enough
to amortize their overhead. Each shuffle round therefore has a fan-out of at most 512 blocks, and a
corpus that needs more blocks takes more rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docintake.llm.arrays import groups, splitmix64, iter_batch_slices, runs

_ENTRIES_PER_BLOCK = 1 << 20
_BITS_PER_HOP = 9
_ENTRIES_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "single": pa.binary(),
        "owners": pa.binary(),
        "repeated": pa.binary(),
    }
)
_DOC_IDS_SCHEMA = pa.schema({"block": pa.int64(), "owners": pa.binary()})


def _compress_doc_ids(sorted_ids: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(sorted_ids, prepend=0), 1)


def _decompress_doc_ids(packets: pa.Table) -> np.ndarray:
    deltas = (
        np.frombuffer(zstandard.decompress(compressed), np.int64)
        for compressed in packets["owners"].to_pylist()
    )
    return np.concatenate(list(map(np.cumsum, deltas)))


def _deserialize_entries(
    packets: pa.Table, key_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique, repeated = (
        np.frombuffer(b"".join(packets[name].to_pylist()), key_dtype)
        for name in ("single", "repeated")
    )
    return unique, _decompress_doc_ids(packets), repeated


def _split_unique_and_repeated(
    keys: np.ndarray, owners: np.ndarray, repeated: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``keys`` that occur exactly once, their document ids, and all other keys deduplicated.

    This reduces a frequent shingle to one entry per packet, so hot keys cannot skew a block.
    """
    all_keys = np.concatenate([keys, repeated])
    order = np.argsort(all_keys)
    run_starts, run_lengths = runs(all_keys[order])
    first_indices = order[run_starts]
    is_unique = (run_lengths == 1) & (first_indices < len(keys))
    unique_indices = np.sort(first_indices[is_unique])
    return (
        keys[unique_indices],
        owners[unique_indices],
        all_keys[first_indices[~is_unique]],
    )


def _partition_entries(
    hashes: np.ndarray,
    owners: np.ndarray,
    repeated: np.ndarray,
    prefix_bits: int,
    key_dtype: type,
) -> pa.Table:
    hashes, owners, repeated = _split_unique_and_repeated(hashes, owners, repeated)
    doc_order = np.argsort(owners, kind="stable")
    all_hashes = np.concatenate([hashes[doc_order], repeated])
    owners = owners[doc_order]
    packets = []
    for block, indices in groups(all_hashes >> (64 - prefix_bits)):
        keys = all_hashes[indices].astype(key_dtype)
        n_unique = np.searchsorted(indices, len(owners))
        packet = (
            block,
            keys[:n_unique].tobytes(),
            _compress_doc_ids(owners[indices[:n_unique]]),
            keys[n_unique:].tobytes(),
        )
        packets.append(dict(zip(_ENTRIES_SCHEMA.names, packet)))
    return pa.Table.from_pylist(packets, _ENTRIES_SCHEMA)


def _partition_doc_ids(owners: np.ndarray, prefix_bits: int) -> pa.Table:
    owners = np.sort(owners)
    blocks = groups(splitmix64(owners.view(np.uint64)) >> (64 - prefix_bits))
    return pa.Table.from_pylist(
        [
            {"block": block, "owners": _compress_doc_ids(owners[indices])}
            for block, indices in blocks
        ],
        _DOC_IDS_SCHEMA,
    )


def _route(
    packets_df: DataFrame,
    total_bits: int,
    repartition_fn: Callable[[pa.Table, int], pa.Table],
) -> GroupedData:
    """Shuffle already partitioned packets until they are grouped by a hash prefix of ``total_bits`` bits."""

    def run_shuffle_round(packets_df: DataFrame, prefix_bits: int) -> DataFrame:
        # A coarse block is too large for one task, so salt it into as many groups as it has final blocks.
        salted_df = packets_df.withColumn(
            "lane", F.spark_partition_id() % (1 << (total_bits - prefix_bits))
        )
        return salted_df.groupBy("block", "lane").applyInArrow(
            lambda packets: repartition_fn(
                packets, min(total_bits, prefix_bits + _BITS_PER_HOP)
            ),
            packets_df.schema,
        )

    for prefix_bits in range(_BITS_PER_HOP, total_bits, _BITS_PER_HOP):
        packets_df = run_shuffle_round(packets_df, prefix_bits)
    return packets_df.groupBy("block")


def count_unshared_shingles(
    texts: DataFrame,
    shingle_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    n_entries: int,
) -> DataFrame:
    """Return ``n_unshared`` per ``id``, a lower bound on the number of shingles unique to that text.

    Texts with a count of 0 are omitted. ``n_entries`` is the total size of all shingle sets. Hashes are
    truncated to four bytes in their last shuffle round; collisions only loosen the bound.
    """
    n_blocks = max(
        2,
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-n_entries // _ENTRIES_PER_BLOCK),
    )
    total_bits = (n_blocks - 1).bit_length()
    initial_bits = min(total_bits, _BITS_PER_HOP)

    def partition_by_prefix(
        entries: tuple[np.ndarray, np.ndarray, np.ndarray], prefix_bits: int
    ) -> pa.Table:
        return _partition_entries(
            *entries, prefix_bits, np.uint32 if prefix_bits == total_bits else np.uint64
        )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            hashes, offsets = shingle_fn(chunk["text"])
            doc_ids = np.repeat(chunk["id"].to_numpy(), np.diff(offsets))
            yield from partition_by_prefix(
                (hashes, doc_ids, hashes[:0]), initial_bits
            ).to_batches()

    def emit_unshared_doc_ids(packets: pa.Table) -> pa.Table:
        return _partition_doc_ids(
            _split_unique_and_repeated(*_deserialize_entries(packets, np.uint32))[1],
            initial_bits,
        )

    def count_per_document(packets: pa.Table) -> pa.Table:
        return pa.table(
            np.unique(_decompress_doc_ids(packets), return_counts=True),
            ["id", "n_unshared"],
        )

    shingles_df = texts.mapInArrow(emit_shingles, from_arrow_schema(_ENTRIES_SCHEMA))
    shingle_blocks = _route(
        shingles_df,
        total_bits,
        lambda packets, prefix_bits: partition_by_prefix(
            _deserialize_entries(packets, np.uint64), prefix_bits
        ),
    )
    doc_ids_df = shingle_blocks.applyInArrow(
        emit_unshared_doc_ids, from_arrow_schema(_DOC_IDS_SCHEMA)
    )
    doc_id_blocks = _route(
        doc_ids_df,
        total_bits,
        lambda packets, prefix_bits: _partition_doc_ids(
            _decompress_doc_ids(packets), prefix_bits
        ),
    )
    return doc_id_blocks.applyInArrow(
        count_per_document, "id bigint, n_unshared bigint"
    )
