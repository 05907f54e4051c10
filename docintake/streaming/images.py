"""Incremental ingestion of a directory tree of images into an append-only table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docintake.functions.paths import IMAGE_SUFFIX, source_file
from docintake.operators.frames import create_small_dataframe
from docintake.operators.identity import number_rows
from docintake.operators.images import TABLE_COMPRESSION
from docintake.session import preferring, write_and_read
from docintake.sources import folders, hadoop_fs, loose_files
from docintake.streaming import running

IMAGE_PATTERN = f"*{IMAGE_SUFFIX}"
_LISTING_SCHEMA = "path string, modified_micros bigint, length bigint"


@dataclass(frozen=True)
class ImageIngest:
    """Ingests each file in ``folder`` that matches ``pattern`` exactly once into the table at the path ``table``.

    ``checkpoint`` tracks the paths already ingested, so a later run, or a restart after a crash, adds only
    new files, regardless of their modification time. ``enrich`` may add columns before the write, as
    :func:`docintake.operators.images.catalog_images` does. If ``table_name`` is set, the table is also
    registered in the catalog. A backlog is committed in batches; see :func:`~.folders.stream_folder` for the limits.
    """

    folder: str
    table: str
    checkpoint: str
    pattern: str = IMAGE_PATTERN
    enrich: Callable[[DataFrame], DataFrame] | None = None
    table_name: str | None = None
    table_format: str = "parquet"
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    max_age: str = folders.UNLIMITED_FILE_AGE

    def run(self, spark: SparkSession) -> StreamingQuery:
        """Ingest all available files, blocking until they are written."""
        with preferring(spark, get_small_file_settings(spark)):
            return self._start(spark)

    @contextmanager
    def keep_running(
        self, spark: SparkSession, every: str = "10 seconds"
    ) -> Iterator[StreamingQuery]:
        """Poll for new files at the trigger interval ``every``. On exit, process pending files and stop."""
        with preferring(spark, get_small_file_settings(spark)):
            query = self._start(spark, every)
            try:
                yield query
                query.processAllAvailable()
            finally:
                query.stop()

    def read(self, spark: SparkSession, view: str | None = None) -> DataFrame:
        """Read the files ingested so far, even during a run. Optionally register them as the temp view ``view``."""
        if self.table_name:
            spark.catalog.refreshTable(self.table_name)
            stored_df = spark.table(self.table_name)
        else:
            schema = self._enriched(
                create_small_dataframe(spark, [], folders.FILE_COLUMNS)
            ).schema
            stored_df = (
                spark.read.format(self.table_format).schema(schema).load(self.table)
            )
        if view:
            stored_df.createOrReplaceTempView(view)
        return stored_df

    def afresh(self) -> ImageIngest:
        """Return a copy with a new table and checkpoint, for a full reload that leaves the original table intact."""
        suffix = f"reload_{uuid.uuid4().hex[:12]}"
        return replace(
            self,
            table=f"{self.table.rstrip('/')}_{suffix}",
            checkpoint=f"{self.checkpoint.rstrip('/')}_{suffix}",
            table_name=self.table_name and f"{self.table_name}_{suffix}",
        )

    def _enriched(self, files_df: DataFrame) -> DataFrame:
        return self.enrich(files_df) if self.enrich else files_df

    def _start(self, spark: SparkSession, every: str | None = None) -> StreamingQuery:
        limits = {
            "files_per_batch": self.files_per_batch,
            "bytes_per_batch": self.bytes_per_batch,
        }
        files_df = folders.stream_folder(
            spark, self.folder, self.pattern, **limits, max_age=self.max_age
        )
        writer = _observe_file_count(self._enriched(files_df)).writeStream.options(
            path=self.table, compression=TABLE_COMPRESSION
        )
        return running.run(
            writer.format(self.table_format), self.checkpoint, every, self.table_name
        )


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for many small files.

    Without them, Spark runs one listing task per file and reads only 32 files per task.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }


def drain_backlog(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    files_per_batch: int,
    pattern: str = IMAGE_PATTERN,
) -> StreamingQuery:
    """Ingest the files currently in ``folder``, in batches of exactly ``files_per_batch``.

    The file source's own limit also counts files that it then skips, such as empty ones. Instead, the
    eligible files are listed once, the listing is saved in pages under ``checkpoint``, and the stream reads
    one page per batch. An interrupted run resumes at the page where it stopped.
    """
    root = f"{checkpoint}/backlog"
    if not hadoop_fs.finished_subfolders(spark, f"{root}/pages"):
        attempt_id = uuid.uuid4().hex
        with preferring(spark, get_small_file_settings(spark)):
            files_df = folders.read_folder(spark, folder, pattern)
            _write_listing_pages(
                files_df,
                files_per_batch,
                f"{root}/lists/{attempt_id}",
                f"{root}/pages/{attempt_id}",
            )
    pages_dir = (
        f"{root}/pages/{min(hadoop_fs.finished_subfolders(spark, f'{root}/pages'))}"
    )

    n_tasks = spark.sparkContext.defaultParallelism
    pages_df = (
        spark.readStream.schema("list string")
        .options(maxFilesPerTrigger=1, recursiveFileLookup=True)
        .parquet(pages_dir)
    )
    listing_df = (
        pages_df.repartition(n_tasks, "list")
        .mapInArrow(_read_file_lists, _LISTING_SCHEMA)
        .repartition(n_tasks, "path")
    )
    metadata_df = listing_df.select(
        "path",
        F.timestamp_micros("modified_micros").alias("modification_time"),
        "length",
    )
    writer = _observe_file_count(
        loose_files.read_files(metadata_df, folder)
    ).writeStream.format("parquet")
    with preferring(spark, {"spark.sql.streaming.numRecentProgressUpdates": "1000000"}):
        return running.run(
            writer.options(path=table, compression=TABLE_COMPRESSION),
            f"{checkpoint}/progress",
        )


def _write_listing_pages(
    files_df: DataFrame, page_size: int, lists_dir: str, pages_dir: str
) -> None:
    """Write a paginated listing. Each task writes its part of a page to a list file; pages only store those paths."""
    listing_df = files_df.select(
        "path", F.unix_micros("modification_time").alias("modified_micros"), "length"
    )
    numbered_df, count = number_rows(
        listing_df, ["modified_micros", "path"], 0, "place"
    )
    paged_df = numbered_df.select(
        *listing_df.columns, F.floor(F.col("place") / page_size).alias("page")
    )
    stored_df = write_and_read(paged_df, lists_dir, partition_by=["page"])
    pages_df = (
        stored_df.select("page", source_file().alias("list"))
        .distinct()
        .repartition("page")
    )
    is_full = F.col("page") < count // page_size
    # The stream reads the oldest page first, so the partial page is written last; that also marks the listing complete.
    writer = pages_df.filter(is_full).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(pages_dir, partitionBy="page")
    pages_df.filter(~is_full).write.parquet(
        pages_dir, mode="append", partitionBy="page"
    )


def _read_file_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for location in (
        location for batch in batches for location in batch["list"].to_pylist()
    ):
        yield from pq.ParquetFile(
            pa.BufferReader(loose_files.read_bytes(location))
        ).iter_batches()


def _observe_file_count(files_df: DataFrame) -> DataFrame:
    return files_df.observe("stored", F.count("*").alias("n_files"))


def batch_progress(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """Return ``batch_no``, ``n_files`` and ``files_so_far`` for each non-empty batch in the query's recent progress."""
    updates = (
        update for update in query.recentProgress if "stored" in update.observedMetrics
    )
    batch_sizes = {
        update.batchId: size
        for update in updates
        if (size := update.observedMetrics["stored"]["n_files"])
    }
    rows = zip(batch_sizes, batch_sizes.values(), accumulate(batch_sizes.values()))
    return create_small_dataframe(
        spark, rows, "batch_no bigint, n_files bigint, files_so_far bigint"
    )
