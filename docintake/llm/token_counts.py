"""Write flat, unindexed token files delimited by an end-of-document id, and recover document lengths from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.llm.rows import (
    repartition_for_compute,
    repartition_if_small,
    with_prefix_scan,
)
from docintake.llm.tokenizing import DocumentEncoder
from docintake.operators.arrow_stages import BroadcastModel
from docintake.session import materialize
from docintake.sources import hadoop_fs
from docintake.sources.loose_files import Folder

_BLOCKS_PER_SCAN_GROUP = 1024


def write_flat_files(
    docs: DataFrame, encoder: DocumentEncoder, output_dir: str, id_type: str = "<u2"
) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) to ``output_dir`` as raw token ids, each followed by the encoder's end id.

    Returns each row's ``doc_id``, the ``path`` and ``length`` of its file, and its index in that file (``document``).
    File names are hashes of the document ids and content, so task retries are idempotent.

    Null text is treated as empty, long text is not truncated, and every row is written regardless of its id. Other
    columns are ignored, and empty input produces no files. A token id that overflows ``id_type`` fails the job.
    """
    spark = docs.sparkSession
    destination = Folder(hadoop_fs.qualify_path(spark, output_dir))
    broadcast_encoder = BroadcastModel(spark, encoder)

    def downcast_ids(ids: np.ndarray) -> np.ndarray:
        if ids.max() > np.iinfo(id_type).max:
            raise ValueError(f"The id {ids.max()} does not fit {id_type}.")
        return ids.astype(id_type)

    def write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = b"".join(
                downcast_ids(ids)
                for _, ids, _ in broadcast_encoder.value(batch["text"])
            )
            doc_ids_hash = xxhash.xxh3_64_hexdigest(
                repr(batch["doc_id"].to_pylist()).encode()
            )
            path = f"{doc_ids_hash}-{xxhash.xxh3_64_hexdigest(content)}.bin"
            destination.write(path, content)
            file_columns = {
                "path": pa.repeat(path, len(batch)),
                "length": pa.repeat(len(content), len(batch)),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **file_columns,
                    "document": np.arange(len(batch)),
                }
            )

    texts = repartition_if_small(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text AS text")
    )
    return materialize(
        texts.mapInArrow(
            write_ids, "doc_id bigint, path string, length bigint, document bigint"
        )
    )


def _scan_blocks(
    files: DataFrame,
    input_dir: str,
    separator: int,
    id_type: np.dtype,
    block_tokens: int,
) -> DataFrame:
    """Find the document ``ends`` in each block, as token offsets within the file."""
    spark = files.sparkSession
    block_bytes = block_tokens * id_type.itemsize
    source = Folder(hadoop_fs.qualify_path(spark, input_dir))

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, length, block in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            offset = block * block_bytes
            with source.open(path) as file:
                content = file.read_at(min(block_bytes, length - offset), offset)
            ids = np.frombuffer(content, id_type, len(content) // id_type.itemsize)
            ends = np.flatnonzero(ids == separator) + 1
            is_truncated = offset + block_bytes >= length and ends.max(
                initial=0
            ) * id_type.itemsize < len(content)
            ends = (
                np.append(ends, len(ids)) if is_truncated else ends
            ) + block * block_tokens
            scan_columns = {
                "ends": pa.array([ends], pa.list_(pa.int64())),
                "is_cut_off": [bool(is_truncated)],
            }
            yield pa.record_batch({"path": [path], "block": [block], **scan_columns})

    non_empty_files = files.filter("path IS NOT NULL AND length > 0")
    unique_files = non_empty_files.groupBy("path").agg(
        F.max("length").cast("long").alias("length")
    )
    blocks = unique_files.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes})"))
    )
    scanned = repartition_for_compute(blocks, "path", "block").mapInArrow(
        find_separators,
        "path string, block bigint, ends array<bigint>, is_cut_off boolean",
    )
    return materialize(
        scanned.withColumns({"n_ends": F.size("ends"), "last_end": F.array_max("ends")})
    )


def count_tokens(
    files: DataFrame,
    input_dir: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count the tokens of each document in ``files`` (``path`` relative to ``input_dir``, ``length`` in bytes).

    ``id_type`` is the NumPy dtype of a token id. Each task scans blocks of ``block_tokens`` for the
    ``separator``, so even a single large file uses all cores. A prefix scan over per-block summaries then
    gives each block the number of preceding documents and the end offset of the last one.

    Returns one row per document: ``path``, ``document`` (0-based index in the file), ``start`` (token
    offset in the file), ``n_tokens`` (including the separator) and ``terminated``.

    Data after a file's last separator counts as one more document, with ``terminated`` false; a
    truncated token is not counted. Consecutive separators produce an empty document of one token.
    Empty files and rows with a null path or length are skipped, files are deduplicated by path, and
    other columns are ignored.
    """
    blocks = _scan_blocks(files, input_dir, separator, np.dtype(id_type), block_tokens)
    summaries = blocks.select(
        "path",
        "block",
        "n_ends",
        "last_end",
        F.expr(f"block div {_BLOCKS_PER_SCAN_GROUP} AS stretch"),
    )
    block_offsets = with_prefix_scan(
        summaries,
        ["path"],
        "stretch",
        "block",
        n_before=(F.sum, "n_ends"),
        previous_end=(F.max, "last_end"),
    ).select("path", "block", "n_before", "previous_end")
    starts = F.slice(F.array_prepend("ends", F.col("previous_end")), 1, "n_ends").alias(
        "starts"
    )
    joined = blocks.join(block_offsets.fillna(0), ["path", "block"]).withColumn(
        "starts", starts
    )
    doc_spans = joined.select(
        "path",
        "n_before",
        "n_ends",
        "is_cut_off",
        F.posexplode(F.arrays_zip("starts", "ends")),
    )
    return doc_spans.select(
        "path",
        (F.col("n_before") + F.col("pos")).alias("document"),
        F.col("col.starts").alias("start"),
        (F.col("col.ends") - F.col("col.starts")).alias("n_tokens"),
        (~F.col("is_cut_off") | (F.col("pos") + 1 < F.col("n_ends"))).alias(
            "terminated"
        ),
    )
