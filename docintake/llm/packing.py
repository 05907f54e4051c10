"""Bin packing of documents into fixed-length training sequences, splitting only documents that are too long."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from docintake.llm.packing_plan import Plan, best_fit_decreasing, reduce_by_dominance
from docintake.llm.rows import repartition_if_small
from docintake.llm.tokenizing import SMALL_BATCH_CONF, DocumentEncoder
from docintake.operators.arrow_stages import BroadcastModel
from docintake.operators.identity import number_rows
from docintake.session import new_temp_path, preferring, write_and_read


def _tokenize_and_split(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize the documents once and materialise their pieces, each with a checksum and a unique ``key``."""
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, doc_offsets in broadcast_encoder.value(batch["text"]):
                n_pieces = -(-np.diff(doc_offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
                piece_indices = concat_ranges(0 * n_pieces, n_pieces)
                piece_offsets = np.append(
                    doc_offsets[doc_indices] + piece_indices * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": to_binary_array(ids, piece_offsets),
                    }
                )

    texts_df = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    pieces_df = texts_df.mapInArrow(
        split_documents,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    keyed_df = pieces_df.withColumns(
        {"ids_crc32": F.crc32("ids"), "key": F.monotonically_increasing_id()}
    )
    with preferring(docs.sparkSession, SMALL_BATCH_CONF):
        return write_and_read(
            keyed_df, new_temp_path(docs.sparkSession, "pieces"), compression="zstd"
        )


def _build_slot_table(plan: Plan) -> np.ndarray:
    """Return (length, first sequence, offset, slots per sequence, total slots) per length and pattern, sorted by length."""
    rows, first_sequence = [], 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, repeats in pattern:
            rows.append(
                (length, first_sequence, offset, repeats, repeats * n_sequences)
            )
            offset += length * repeats
        first_sequence += n_sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Compute ``sequence_id``, ``offset`` and ``by_dominance`` for each piece ``key``."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    dominance_plan, remaining = reduce_by_dominance(histogram, capacity)
    slot_table = _build_slot_table(
        dominance_plan + best_fit_decreasing(remaining, capacity)
    )
    slot_offsets = lengths_to_offsets(slot_table[:, -1])

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def locate_slots(slots: pa.Array) -> pa.Array:
        rows = np.searchsorted(slot_offsets, slots.to_numpy(), side="right") - 1
        length, first_sequence, first_offset, repeats, _ = slot_table[rows].T
        sequence_index, repeat_index = np.divmod(
            slots.to_numpy() - slot_offsets[rows], repeats
        )
        return pa.StructArray.from_arrays(
            [first_sequence + sequence_index, first_offset + repeat_index * length],
            ["sequence_id", "offset"],
        )

    # Break ties by hash to avoid packing adjacent documents, which are often similar, into the same sequence.
    sort_keys_df = pieces_df.select(
        "length", F.xxhash64("doc_id", "piece", "ids_crc32").alias("lot"), "key"
    )
    numbered_df, _ = number_rows(sort_keys_df, sort_keys_df.columns, 0, "seat")
    assignments_df = numbered_df.select(
        "key", locate_slots("seat").alias("place")
    ).select("key", "place.*")
    return assignments_df.withColumn(
        "by_dominance",
        F.col("sequence_id") < sum(n_sequences for _, n_sequences in dominance_plan),
    )


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = 4096
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Dominance
    reduction first fixes small sets of pieces that provably belong to an optimal packing, and best-fit
    decreasing packs the rest. Both need only a histogram of piece lengths, so one plan covers the whole
    corpus and at most ``capacity`` counts are collected to the driver. Spark then numbers the pieces and
    assigns each to a slot in the plan.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` within the document, ``length``,
    ``ids_crc32``, zero-based ``sequence_id``, ``offset`` within the sequence, ``by_dominance``, and
    ``ids`` as little-endian 32-bit integers.

    Null or empty text is encoded as just the end token. Every row is treated as a document, even with a
    null or duplicate id. Pieces of equal length are ordered by a hash of id and content, so the result
    does not depend on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    pieces_df = _tokenize_and_split(docs, encoder, capacity)
    return pieces_df.join(_place(pieces_df, capacity), "key").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "by_dominance",
        "ids",
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
