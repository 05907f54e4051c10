"""Manifest-driven ingestion of a directory tree too large for a single process to list."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docintake.functions import paths
from docintake.operators.frames import create_small_dataframe, union_all
from docintake.operators.skew import get_earliest_rows, join_lookup
from docintake.session import materialize, materialize_with_metrics, preferring
from docintake.sources import hadoop_fs, loose_files
from docintake.sources.announcements import stream_announcements, write_supplement
from docintake.sources.daily_images import DailyImages
from docintake.sources.inventory import list_tree
from docintake.sources.stored import AppendTable, MergeTable
from docintake.streaming.images import IMAGE_PATTERN, get_small_file_settings
from docintake.streaming.running import run_batches

_FILE_SCHEMA = "path string, manifest string, day date, modification_time timestamp, length bigint, content binary"
_LEDGER_SCHEMA = "manifest string, path string, outcome string, reason string, length bigint, content_sha256 string, day date"
_FILES_PER_TASK = 1000
_MISSING_PATH_PREFIX = "no path in the line "


@dataclass(frozen=True)
class AnnouncedIngest:
    """Ingests each file in ``folder`` listed in ``manifests`` and matching ``pattern`` into ``table`` exactly once.

    See :mod:`~docintake.sources.announcements` for the manifests. No process keeps the seen paths in memory:
    duplicates of any age are detected by a join with a compact index of the ingested paths. If producers
    resend a path only within ``repeat_window``, that join reads just those days. ``enrich`` may add columns to
    the images. A batch is recorded in ``ledger`` after its images are written, and a replay adds what is missing.

    A manifest larger than ``manifest_bytes_per_batch``, such as an archive inventory, is split across several
    batches, so that a failure replays only one. Splitting does not affect the resulting table or ledger.
    """

    manifests: str
    folder: str
    table: str
    ledger: str
    checkpoint: str
    pattern: str = IMAGE_PATTERN
    enrich: Callable[[DataFrame], DataFrame] | None = None
    manifests_per_batch: int = 1
    repeat_window: timedelta | None = None
    manifest_bytes_per_batch: int | None = None

    def run(self, spark: SparkSession) -> StreamingQuery:
        """Process all available manifests, blocking until their files are written."""
        with self.keep_running(spark, every="100 milliseconds") as query:
            return query

    @contextmanager
    def keep_running(
        self, spark: SparkSession, every: str = "10 seconds"
    ) -> Iterator[StreamingQuery]:
        """Poll for new manifests at the trigger interval ``every``. On exit, process pending manifests and stop."""
        limits = {
            "per_batch": self.manifests_per_batch,
            "bytes_per_batch": self.manifest_bytes_per_batch,
        }
        manifest_df = stream_announcements(
            spark, self.manifests, self.checkpoint, **limits
        )
        with preferring(spark, get_small_file_settings(spark)):
            query = run_batches(manifest_df, self._store, self.checkpoint, every)
        try:
            yield query
            query.processAllAvailable()
        finally:
            query.stop()

    def sweep(
        self, spark: SparkSession, min_file_age: timedelta | None = timedelta(hours=1)
    ) -> int:
        """Call :meth:`run`, then backfill the eligible files still missing from the table and return their count.

        These are files that no manifest listed, or that were unreadable when listed. Executors scan the
        tree and the results go into a supplementary manifest, which is ingested, recorded and resumed
        like any other. A folder without any manifests can be ingested by sweeps alone.

        A file modified within ``min_file_age`` may still be uploading, and is left to its producer or a later sweep.
        A supplementary manifest counts as a regular one for ``repeat_window``.
        """
        self.run(spark)
        files_df = list_tree(spark, self.folder, skip=paths.is_hidden(F.col("path")))
        if min_file_age is not None:
            files_df = files_df.filter(
                F.col("modification_time") <= datetime.now(timezone.utc) - min_file_age
            )
        eligible_df = files_df.filter(
            self._skip_reason().isNull() & (F.col("length") > 0)
        ).select("path")
        missing_df, metrics = materialize_with_metrics(
            self._not_stored(eligible_df, F.lit(True)), files=F.count("*")
        )
        if metrics["files"]:
            write_supplement(missing_df, self.manifests)
            self.run(spark)
        return metrics["files"]

    def afresh(self) -> AnnouncedIngest:
        """Return a copy with a new table, ledger and checkpoint, for a full reload that leaves the originals intact."""
        suffix = f"reload_{uuid.uuid4().hex[:12]}"
        fields = ("table", "ledger", "checkpoint")
        return replace(
            self,
            **{name: f"{getattr(self, name).rstrip('/')}_{suffix}" for name in fields},
        )

    def images(self, spark: SparkSession) -> DailyImages:
        """Return the image table. Each file is stored under the day of the first manifest for which it was readable."""
        return DailyImages(
            spark,
            self.table,
            self._as_stored(create_small_dataframe(spark, [], _FILE_SCHEMA)).schema,
        )

    def read(self, spark: SparkSession, view: str | None = None) -> DataFrame:
        """Read the files ingested so far, even during a run. Optionally register them as the temp view ``view``."""
        stored_df = self.images(spark).read()
        if view:
            stored_df.createOrReplaceTempView(view)
        return stored_df

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """Return one row per manifest and path, whose ``outcome`` is the first that applies:

        - ``skipped``, with the ``reason`` hidden, name or empty;
        - ``unreadable``, with the ``reason``; the path is retried the next time a manifest lists it;
        - ``repeat``, if the file was ingested from an earlier manifest;
        - ``stored``, with the ``length`` and ``content_sha256`` written to the table.
        """
        return self._ledger(spark).read()

    def _ledger(self, spark: SparkSession) -> AppendTable:
        return AppendTable(spark, self.ledger, StructType.fromDDL(_LEDGER_SCHEMA))

    def _stored_paths(self, spark: SparkSession) -> MergeTable:
        return MergeTable(spark, f"{self.table}/paths", lambda df: df)

    def _not_stored(self, files_df: DataFrame, index_filter: Column) -> DataFrame:
        """Anti-join ``files_df`` with the ingested paths that match ``index_filter``."""
        path_index = self._stored_paths(files_df.sparkSession)
        if not path_index.n_loads():
            return files_df
        stored_paths_df = path_index.read().filter(index_filter).select("path")
        return join_lookup(
            files_df, stored_paths_df, ["path"], "left_anti", spread_by=["path"], hot={}
        )

    def _skip_reason(self) -> Column:
        path = F.col("path")
        return F.when(paths.is_hidden(path), "hidden").when(
            ~paths.name_matches(path, self.pattern), "name"
        )

    def _as_stored(self, files_df: DataFrame) -> DataFrame:
        source_uri = F.concat(
            F.lit(f"{hadoop_fs.qualify_path(files_df.sparkSession, self.folder)}/"),
            "path",
        )
        images_df = files_df.withColumns(
            {"source_file": source_uri, "content_sha256": F.sha2("content", 256)}
        )
        return self.enrich(images_df) if self.enrich else images_df

    def _store(self, batch_df: DataFrame, load_name: str) -> None:
        lines_df, bounds = materialize_with_metrics(
            batch_df.distinct(),
            day=F.min("day"),
            first=F.min("path"),
            last=F.max("path"),
            pieces=F.max("earlier_pieces"),
        )
        if bounds["day"] is None:
            return
        # If paths start with a date, or a manifest is sorted, these bounds let the scans skip historical data.
        in_range = F.col("path").between(bounds["first"], bounds["last"])
        spark = batch_df.sparkSession
        manifest_df = lines_df.drop("earlier_pieces")
        if bounds["pieces"]:
            manifest_df = materialize(
                self._not_yet_accounted(manifest_df, bounds["pieces"], in_range)
            )
        images = self.images(spark)
        path_index = self._stored_paths(spark)
        new_df, metrics = materialize_with_metrics(
            self._new_files(manifest_df, bounds["day"], in_range), files=F.count("*")
        )

        # Only paths are shuffled. The task that reads a file writes it directly to the table.
        n_tasks = max(
            spark.sparkContext.defaultParallelism, metrics["files"] // _FILES_PER_TASK
        )
        files_df = loose_files.open_files(
            new_df.repartitionByRange(n_tasks, "day", "path"), self.folder
        )
        images.load(
            self._as_stored(files_df.filter("length > 0").drop("error")), load_name
        )
        stored_df = images.last_loads(1)
        path_index.load(stored_df.select("path", "day"), load_name)
        self._ledger(spark).load(
            self._account(manifest_df, new_df, stored_df), load_name
        )

    def _not_yet_accounted(
        self, manifest_df: DataFrame, n_prior_chunks: int, in_range: Column
    ) -> DataFrame:
        """Drop the entries that earlier chunks of the same manifest already recorded in the ledger."""
        line = F.when(
            F.isnull("path"), F.substr("reason", F.lit(len(_MISSING_PATH_PREFIX) + 1))
        ).alias("corrupt_line")
        ledger_df = self._ledger(manifest_df.sparkSession).last_loads(n_prior_chunks)
        seen_df = ledger_df.filter(F.col("path").isNull() | in_range).select(
            "manifest", "path", line
        )
        return manifest_df.join(
            seen_df,
            [manifest_df[c].eqNullSafe(seen_df[c]) for c in seen_df.columns],
            "left_anti",
        )

    def _new_files(
        self, manifest_df: DataFrame, first_day: date, in_range: Column
    ) -> DataFrame:
        """Return the first manifest entry for each eligible path that has not been ingested."""
        eligible_df = manifest_df.filter(
            F.isnotnull("path") & self._skip_reason().isNull()
        ).drop("corrupt_line")
        if self.repeat_window is not None:
            in_range &= F.col("day") >= first_day - self.repeat_window
        return get_earliest_rows(
            self._not_stored(eligible_df, in_range), ["path"], ["manifest"]
        )

    def _account(
        self, manifest_df: DataFrame, new_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        """Build the ledger rows. The few files in ``new_df`` that were not written are reopened to find the reason."""
        stored_df = stored_df.select("path", "manifest", "length", "content_sha256")
        missing_df = loose_files.open_files(
            new_df.join(stored_df, "path", "left_anti"), self.folder
        ).select(
            "path",
            F.when(F.col("length") == 0, "empty").alias("emptiness"),
            F.coalesce("error", F.lit("not readable at first")).alias("error"),
        )
        skip_reason = F.coalesce(self._skip_reason(), "emptiness")
        error = F.coalesce(
            F.concat(F.lit(_MISSING_PATH_PREFIX), "corrupt_line"), "error"
        )
        outcome = (
            F.when(skip_reason.isNotNull(), "skipped")
            .when(error.isNotNull(), "unreadable")
            .when(F.isnull("length"), "repeat")
        )
        joined_df = (
            manifest_df.dropna(subset="path")
            .join(stored_df, ["path", "manifest"], "left")
            .join(missing_df, "path", "left")
        )
        outcome_cols = {
            "outcome": outcome.otherwise("stored"),
            "reason": F.coalesce(skip_reason, error),
        }
        ledger_df = union_all(
            [joined_df, manifest_df.filter("path IS NULL")]
        ).withColumns(outcome_cols)
        return ledger_df.select(*StructType.fromDDL(_LEDGER_SCHEMA).names)
