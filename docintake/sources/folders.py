"""Batch and streaming sources that read whole files recursively. Paths are relative to the folder and not URL-encoded."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.functions.image_headers import detect_standard_format
from docintake.operators.images import decode_images, from_spark_images
from docintake.operators.skew import (
    join_lookup,
    estimate_source_bytes,
    materialize_for_broadcast,
)
from docintake.session import materialize
from docintake.sources import hadoop_fs

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_COLUMNS = """path string, modification_time timestamp, length bigint, content binary,
    file_meta struct<file_path: string, file_name: string, file_size: bigint, file_block_start: bigint,
                     file_block_length: bigint, file_modification_time: timestamp>"""
# By default a stream silently skips a new file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"
# Hadoop's default local file system looks for checksum files, which fails for names with a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_URI_PREFIX_PATTERN = r"\A[\w+.-]+:(//[^/]*)?"
_MIN_BYTES_PER_TASK = 2 << 20
_BATCH_BYTES_PER_CORE = 256 << 20


def _build_reader_options(pattern: str) -> dict[str, str]:
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": pattern,
        **_RAW_LOCAL_FS_OPTIONS,
    }


def _load_files(reader: DataFrameReader, root: str, pattern: str) -> DataFrame:
    files = reader.options(**_build_reader_options(pattern)).load(
        hadoop_fs.escape_glob(root)
    )
    # Coalesce because Spark packs at most 32 files into a partition, however small they are.
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        estimate_source_bytes(files) // _MIN_BYTES_PER_TASK,
    )
    return files.coalesce(n_partitions)


def _select_visible_files(files: DataFrame, root: str) -> DataFrame:
    return files.select(
        paths.relative_to(F.col("path"), root).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
        F.col("_metadata").alias("file_meta"),
    ).filter(~paths.is_hidden(F.col("path")) & (F.col("length") > 0))


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read files whose names match ``pattern``, one row per file, skipping empty and hidden files.

    The columns are ``path``, ``modification_time``, ``length``, ``content`` and Spark's source
    metadata in ``file_meta``. Files are opened only if ``content`` is used.
    """
    root = hadoop_fs.qualify_path(spark, folder)
    return _select_visible_files(
        _load_files(
            spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA), root, pattern
        ),
        root,
    )


def batch_limit(
    spark: SparkSession, max_files: int | None, max_bytes: int | None
) -> dict[str, int]:
    """Return the option limiting micro-batches to ``max_files`` or ``max_bytes`` (default: 256 MiB per core)."""
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {
        "maxBytesPerTrigger": max_bytes
        or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    }


def stream_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    *,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    max_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream the same files as :func:`read_folder`, processing each path once.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch`` (default: 256 MiB per
    core), so a failure reprocesses one batch instead of the whole backlog. A file over the limit gets its own batch.

    The stream tracks every path newer than ``max_age``. A lower value bounds that state, but
    skips files that arrive with an old modification time.
    """
    root = hadoop_fs.qualify_path(spark, folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFileAge", max_age)
    )
    reader = reader.options(
        **_build_reader_options(pattern),
        **batch_limit(spark, files_per_batch, bytes_per_batch),
    )
    return _select_visible_files(reader.load(hadoop_fs.escape_glob(root)), root)


def file_manifest(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list each file's ``path``, ``folder``, ``file_name``, size and modification time without reading it."""
    return read_folder(spark, folder, pattern).select(
        "path",
        paths.parent_folder(F.col("path")).alias("folder"),
        paths.file_name(F.col("path")).alias("file_name"),
        "length",
        F.date_trunc("second", "modification_time").alias("modification_time"),
    )


def read_rgb_images(
    spark: SparkSession, folder: str, pattern: str = "*", *, with_rgb: bool = True
) -> DataFrame:
    """Read images, returning ``path`` and the columns of :func:`~docintake.operators.images.decode_images`.

    Spark's image source decodes the files, including progressive and interlaced ones, but it renders 16-bit
    grayscale as black and accepts truncated files as valid. An initial scan therefore finds the special cases:
    non-standard files, which use this library's decoder, and standard files whose extension does not match their format.
    """
    path = F.col("path")
    root = hadoop_fs.qualify_path(spark, folder)
    extension_format = F.when(path.rlike(r"(?i)\.png\z"), "png").otherwise("jpeg")
    files = read_folder(spark, folder, pattern).withColumn(
        "format", detect_standard_format(F.col("content"))
    )
    fallback_content = F.when(F.isnull("format"), F.col("content")).alias("content")
    special_cases = materialize(
        files.filter(~F.col("format").eqNullSafe(extension_format)).select(
            path, "format", fallback_content
        )
    )
    overrides = materialize_for_broadcast(
        special_cases.select(path, "format", F.isnull("format").alias("is_taken"))
    )

    location = F.regexp_replace(paths.source_file(), _URI_PREFIX_PATTERN, "")
    raw_images = _load_files(spark.read.format("image"), root, pattern).filter(
        "_metadata.file_size > 0"
    )
    images = raw_images.select(
        paths.relative_to(location, re.sub(_URI_PREFIX_PATTERN, "", root)).alias(
            "path"
        ),
        "image",
    )
    joined = join_lookup(
        images.filter(~paths.is_hidden(path)),
        overrides,
        ["path"],
        "left",
        spread_by=["path"],
        hot={},
    )
    image_format = F.coalesce("format", extension_format).alias("format")
    standard_images = joined.filter("is_taken IS NOT TRUE").select(
        path, "image", image_format
    )
    fallback_images = decode_images(
        special_cases.filter("format IS NULL"), with_rgb=with_rgb
    )
    return from_spark_images(standard_images, with_rgb=with_rgb).unionByName(
        fallback_images
    )
