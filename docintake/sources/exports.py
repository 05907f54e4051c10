"""File exports that are published atomically through a manifest.

Each task writes its partition's files and records them in one JSON-lines manifest part file. Once all tasks
have succeeded and the paths are confirmed unique, a small index is replaced to point at those part files.
Until then, or if the job fails, manifest readers continue to see the previous export.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from docintake.operators.frames import create_small_dataframe, columns_except
from docintake.operators.skew import repartition_small_input
from docintake.session import materialize
from docintake.sources import hadoop_fs
from docintake.sources.inventory import list_tree
from docintake.sources.loose_files import Folder, open_files, read_files

# Index files for the published export and for the latest fully written export.
_INDEX = "index.json"
_CANDIDATE = "candidate.json"


@dataclass
class _ExportCommitMessage(WriterCommitMessage):
    n_files: int
    checksum: int
    """Sum of the manifest entry hashes, independent of row order and partitioning."""


def _read_index(manifest: Folder, name: str = _INDEX) -> dict:
    return json.loads(manifest.read(name)) if manifest.has(name) else {}


class _ExportWriter(DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._files = Folder(options["path"])
        self._manifest = Folder(options["manifest"])
        self._columns = options["columns"]
        self._lists = uuid.uuid4().hex
        self._reserved = options["reserved"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> _ExportCommitMessage:
        entries = []
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                self._put(path, content.as_py())
            entries += [f"{entry}\n".encode() for entry in batch["entry"].to_pylist()]
        # Name the part file by partition ID so that task retries do not duplicate entries.
        self._manifest.write(
            f"{self._lists}/{TaskContext.get().partitionId():06d}.jsonl",
            b"".join(entries),
        )
        return _ExportCommitMessage(
            len(entries),
            sum(int(hashlib.sha256(entry).hexdigest(), 16) for entry in entries),
        )

    def _put(self, path: str, content: bytes | None) -> None:
        if content is None:
            raise ValueError(f"The file {path!r} has no content.")
        if f"{path}/".startswith(self._reserved):
            raise ValueError(f"The file {path!r} would lie in the manifest's folder.")
        if not self._files.holds(path, content):
            self._files.write(path, content)

    def commit(self, messages: list[_ExportCommitMessage]) -> None:
        summary = {
            "columns": self._columns,
            "n_files": sum(message.n_files for message in messages),
            "checksum": f"{sum(message.checksum for message in messages):x}",
        }
        if summary.items() <= _read_index(self._manifest, _CANDIDATE).items():
            self.abort(messages)
        else:
            self._manifest.write(
                _CANDIDATE,
                json.dumps({"lists": self._lists, **summary}, indent=2).encode(),
            )

    def abort(self, messages: list[_ExportCommitMessage | None]) -> None:
        """Delete this run's folder of manifest part files, unless it has been committed."""
        if (
            self._manifest.has(self._lists)
            and _read_index(self._manifest, _CANDIDATE).get("lists") != self._lists
        ):
            filesystem, parts_dir = self._manifest.locate(self._lists)
            filesystem.delete_dir(parts_dir)


class _ExportSink(DataSource):
    @classmethod
    def name(cls) -> str:
        return "file_export"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _ExportWriter(self.options)


class FileExport:
    """An export of files under ``folder``, with its manifest in ``manifest`` (default: ``<folder>/_manifest``).

    Concurrent writers are not supported, and files are never deleted. Existing paths are overwritten
    immediately, so include a content hash in the path if the previous content must survive a failed export.
    """

    def __init__(
        self, spark: SparkSession, folder: str, manifest: str | None = None
    ) -> None:
        self._spark = spark
        self.folder = hadoop_fs.qualify_path(spark, folder)
        self.manifest_folder = hadoop_fs.qualify_path(
            spark, manifest or f"{folder}/_manifest"
        )
        self._reserved = f"{self.manifest_folder}/".removeprefix(f"{self.folder}/")

    def publish(
        self, files: DataFrame, path: str = "path", content: str = "content"
    ) -> DataFrame:
        """Write each row's ``content`` to its unique, relative ``path``, then publish and return the manifest.

        This is idempotent: the published manifest is left in place if the new one has the same entries.
        Unchanged files are skipped, so a rerun writes only new, missing or modified files.
        Nothing is published if there are duplicate paths, or if a row has no path or content.
        """
        with_metadata = files.withColumns(
            {
                "size": F.octet_length(content).cast("long"),
                "sha256": F.sha2(content, 256),
            }
        )
        manifest_cols = columns_except(with_metadata, content)
        rows = with_metadata.select(
            path, content, F.to_json(F.struct(*manifest_cols))
        ).toDF("path", "content", "entry")
        self._spark.dataSource.register(_ExportSink)
        options = {
            "manifest": self.manifest_folder,
            "columns": with_metadata.select(*manifest_cols).schema.toNullable().toDDL(),
        }
        rows.write.format(_ExportSink.name()).mode("append").save(
            self.folder, reserved=self._reserved, **options
        )
        self._promote_candidate(path)
        return self.manifest()

    def _promote_candidate(self, path: str) -> None:
        """Publish the candidate if its paths are unique. Check the written manifest to avoid recomputing the input."""
        manifest = Folder(self.manifest_folder)
        if (candidate := _read_index(manifest, _CANDIDATE)) == _read_index(manifest):
            return
        path_counts = self._listed(candidate).groupBy(F.col(path).alias("path")).count()
        if duplicate := path_counts.filter("count > 1").first():
            raise ValueError(
                f"Several rows have the path {duplicate.path!r}; nothing was published."
            )
        manifest.write(_INDEX, manifest.read(_CANDIDATE))

    def manifest(self) -> DataFrame:
        """Return the rows of the last successful export, with ``size`` and ``sha256`` instead of the content."""
        index = _read_index(Folder(self.manifest_folder))
        if not index:
            raise FileNotFoundError(
                f"No export has been published in {self.manifest_folder}."
            )
        return self._listed(index)

    def _listed(self, index: dict) -> DataFrame:
        if not index["n_files"]:
            return create_small_dataframe(self._spark, [], index["columns"])
        parts_dir = hadoop_fs.escape_glob(f"{self.manifest_folder}/{index['lists']}")
        return self._spark.read.schema(index["columns"]).json(
            parts_dir, mode="FAILFAST"
        )

    def read(self, path: str = "path") -> DataFrame:
        """Return the manifest with each file's ``content``. A checksum mismatch fails the job."""
        files = read_files(self.manifest(), self.folder, path)
        error_message = F.concat(F.lit("Changed since export: "), path)
        return files.filter(
            F.assert_true(
                F.sha2("content", 256) == F.col("sha256"), error_message
            ).isNull()
        )

    def audit(self, path: str = "path") -> DataFrame:
        """Reconcile the folder with its manifest, returning every file in either with ``found_size`` and ``status``.

        - ``intact`` or ``altered``: based on the checksum of the entire file;
        - ``missing``, or ``unreadable`` if the file exists but cannot be opened;
        - ``unlisted``: not in the manifest, e.g. orphaned by a failed or earlier export. Its other columns are null.

        Files are listed and read on the executors, so file content is never shuffled. The audit is read-only;
        publish again to restore missing and altered files.
        """
        manifest_df = self.manifest()
        files = open_files(
            repartition_small_input(
                manifest_df.select(
                    F.col(path).alias("path"), F.struct("*").alias("entry")
                )
            ),
            self.folder,
        )
        checksums = materialize(
            files.select("path", "entry", F.sha2("content", 256).alias("digest"))
        )
        listing = list_tree(
            self._spark,
            self.folder,
            skip=F.concat("path", F.lit("/")) == self._reserved,
        )
        status = (
            F.when(F.isnull("entry"), "unlisted")
            .when(F.col("digest") == F.col("entry.sha256"), "intact")
            .when(F.isnotnull("digest"), "altered")
            .when(F.isnull("length"), "missing")
            .otherwise("unreadable")
        )
        manifest_cols = (
            (F.col("path") if name == path else F.col("entry")[name]).alias(name)
            for name in manifest_df.columns
        )
        joined = checksums.join(listing, "path", "full")
        return joined.select(
            *manifest_cols, F.col("length").alias("found_size"), status.alias("status")
        )
