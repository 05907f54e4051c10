"""Store a tokenized corpus in compact binary files with random access to individual tokens.

A store is a folder of segment files and a Parquet ``manifest`` that records each segment's offset in the
token stream. A segment contains whole documents, serialized as little-endian 64-bit words:

    magic number; document count; count of leading documents with a null id;
    document ids; per-document token counts; all tokens as a directly addressable code (DAC).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docintake.llm import addressable_codes
from docintake.llm.addressable_codes import WORD
from docintake.llm.arrays import to_binary_array, lengths_to_offsets
from docintake.llm.rows import repartition_for_compute, with_prefix_scan
from docintake.llm.tokenizing import ID_TYPE, SMALL_BATCH_CONF, DocumentEncoder
from docintake.operators.arrow_stages import BroadcastModel
from docintake.operators.skew import join_lookup
from docintake.session import materialize, preferring
from docintake.sources import hadoop_fs
from docintake.sources.loose_files import Folder

_MAGIC = int.from_bytes(b"DACTOKS1", "little")
_HEADER_WORDS = 3
_PAGE_WORDS = 512
_POSITIONS_PER_REGION = 1 << 20
_SEGMENT_SCHEMA = (
    "path string, first_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"
)


class _PagedWordReader:
    """Random-access reader for a file's 64-bit words that loads only the required pages."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        pages, page_indices = np.unique(indices // _PAGE_WORDS, return_inverse=True)
        page_size = _PAGE_WORDS * WORD.itemsize
        buffer = b"".join(
            self._file.read_at(page_size, page * page_size).ljust(page_size)
            for page in pages.tolist()
        )
        return np.frombuffer(buffer, WORD)[
            page_indices * _PAGE_WORDS + indices % _PAGE_WORDS
        ]


def _serialize_segment(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    header = np.array([_MAGIC, len(doc_ids), doc_ids.null_count])
    metadata = np.concatenate(
        [header, doc_ids.fill_null(0).to_numpy(), lengths]
    ).astype("<i8")
    return metadata.tobytes() + addressable_codes.encode(token_ids).tobytes()


def _read_header(words, path: str) -> tuple[int, int, int]:
    """Return a segment's document count, null id count, and the word offset of its encoded tokens."""
    magic, n_docs, n_null_ids = words[np.arange(_HEADER_WORDS)].tolist()
    if magic != _MAGIC:
        raise ValueError(f"{path} is not a token segment.")
    return n_docs, n_null_ids, _HEADER_WORDS + 2 * n_docs


def _segments(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, min_tokens: int
) -> Iterator[list[tuple]]:
    chunks = []
    for batch in batches:
        for batch_slice, token_ids, offsets in encoder(batch["text"]):
            chunks.append((batch["doc_id"][batch_slice], np.diff(offsets), token_ids))
            if sum(len(token_ids) for _, _, token_ids in chunks) >= min_tokens:
                yield chunks
                chunks = []
    if chunks:
        yield chunks


@dataclass(frozen=True)
class TokenStore:
    """A token store located in ``folder``, which must be accessible from every executor."""

    spark: SparkSession
    folder: str

    def _files(self) -> Folder:
        return Folder(hadoop_fs.qualify_path(self.spark, self.folder))

    def write(
        self,
        docs_df: DataFrame,
        encoder: DocumentEncoder,
        segment_tokens: int = 1 << 21,
    ) -> TokenStore:
        """Tokenize each ``text`` without truncation and write a new store in ascending ``doc_id`` order.

        A segment is flushed once it reaches ``segment_tokens`` tokens. Task retries are safe: file names
        include a content hash, and only segments listed in the manifest belong to the store.

        A null or empty text is encoded as just the end token. Every row is a document: null ids sort first,
        and duplicate ids are ordered by text hash. Other columns are ignored, and an empty input
        produces an empty store.
        """
        files = self._files()
        broadcast_encoder = BroadcastModel(self.spark, encoder)
        schema = StructType.fromDDL(f"{_SEGMENT_SCHEMA}, stretch int, number int")
        arrow_schema = to_arrow_schema(schema)

        def write_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for segment_index, chunks in enumerate(
                _segments(batches, broadcast_encoder.value, segment_tokens)
            ):
                doc_ids, lengths, token_ids = zip(*chunks)
                doc_ids = pa.concat_arrays(doc_ids)
                lengths = np.concatenate(lengths)
                token_ids = np.concatenate(token_ids)
                content = _serialize_segment(doc_ids, lengths, token_ids)
                path = f"segments/{partition_id:06d}/{segment_index:05d}-{xxhash.xxh3_64_hexdigest(content)}.dac"
                files.write(path, content)
                row = (
                    path,
                    doc_ids[0].as_py(),
                    len(doc_ids),
                    len(token_ids),
                    len(content),
                    partition_id,
                    segment_index,
                )
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(arrow_schema.names, row))], arrow_schema
                )

        texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        with preferring(self.spark, SMALL_BATCH_CONF):
            segments_df = materialize(sorted_df.mapInArrow(write_segments, schema))
        manifest_df = with_prefix_scan(
            segments_df, [], "stretch", "number", start=(F.sum, "n_tokens")
        ).fillna({"start": 0})
        manifest_df.drop("stretch", "number").write.parquet(f"{self.folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return one row per segment with its ``path``, first document id, sizes, and ``start`` token offset."""
        reader = self.spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint")
        return reader.parquet(hadoop_fs.escape_glob(f"{self.folder}/manifest"))

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens``, and ``ids`` (little-endian 32-bit integers)."""
        files = self._files()

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in (
                segment for batch in batches for segment in batch.to_pylist()
            ):
                words = np.frombuffer(files.read(segment["path"]), WORD)
                n_docs, n_null_ids, code_offset = _read_header(words, segment["path"])
                doc_ids, lengths = (
                    words[_HEADER_WORDS:code_offset].astype(np.int64).reshape(2, n_docs)
                )
                token_ids = addressable_codes.decode(words, code_offset).astype(
                    ID_TYPE, copy=False
                )
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids, mask=np.arange(n_docs) < n_null_ids
                        ),
                        "start": segment["start"] + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": to_binary_array(token_ids, offsets),
                    }
                )

        segments_df = repartition_for_compute(
            self.manifest().select("path", "start"), "path"
        )
        return segments_df.mapInArrow(
            read_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct stream ``position``, reading only a few pages per lookup.

        Null and out-of-range positions are dropped.
        """
        files = self._files()

        def read_tokens(key: tuple, requested: pa.Table) -> pa.Table:
            path, start = (value.as_py() for value in key)
            with files.open(path) as file:
                words = _PagedWordReader(file)
                code_offset = _read_header(words, path)[2]
                token_ids = addressable_codes.values_at(
                    words, requested["position"].to_numpy() - start, code_offset
                )
            return pa.table(
                {
                    "position": requested["position"],
                    "token_id": token_ids.astype(np.int64),
                }
            )

        def to_region(position_expr: str):
            return F.expr(f"({position_expr}) div {_POSITIONS_PER_REGION}")

        covered_regions = F.explode(
            F.sequence(to_region("start"), to_region("start + n_tokens - 1"))
        )
        segments_df = self.manifest().select(
            "path", "start", "n_tokens", covered_regions.alias("region")
        )
        requested_df = (
            positions_df.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("region", to_region("position"))
        )
        candidates_df = join_lookup(
            requested_df, segments_df, ["region"], "inner", spread_by=["position"]
        )
        matched_df = candidates_df.where(
            "position >= start AND position < start + n_tokens"
        ).select("path", "start", "position")
        return matched_df.groupBy("path", "start").applyInArrow(
            read_tokens, "position bigint, token_id bigint"
        )
