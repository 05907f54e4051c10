"""Streaming source for files listed in arrival manifests, for directory trees too large to list.

A manifest is a JSON Lines file, or a directory of them, with one ``{"path": ...}`` per incoming file. Its name
contains its UTC date, as in ``2025-01-31.jsonl`` or ``2025-01-31T18.jsonl``, and sorts after all earlier ones.
It must be published atomically: write it under a name that starts with ``_`` or ``.``, then rename it. Spark
can also write a manifest directory in place, because the stream waits while it has a hidden staging directory.

The stream's offset is the name of the last manifest, so its size is constant however many files arrive.
A manifest too large for one batch is read in chunks, and the offset then also tracks the position within it.
"""

from __future__ import annotations

import io
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import date, datetime, timezone
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from docintake.functions.json_records import as_string, with_json_object
from docintake.sources import hadoop_fs
from docintake.sources.loose_files import Folder

_BYTES_PER_TASK = 8 << 20
# Enough for a few thousand manifest entries.
_BATCH_BYTES_PER_CORE = 256 << 10
_OFFSET_FILE = "bookmark.json"
# "+" sorts before digits, letters and the other punctuation commonly used in file names.
_SUPPLEMENT_MARKER = "+supplement-"


class _ManifestSplit(NamedTuple):
    """A byte range of one manifest file, covering the lines that start within it."""

    manifest: str
    file: str
    start: int
    end: int
    earlier_pieces: int


def _is_hidden(entry: FileInfo) -> bool:
    return entry.base_name.startswith(("_", "."))


def _list_manifest_names(manifest_dir: Folder) -> list[str]:
    return [
        entry.base_name for entry in manifest_dir.entries() if not _is_hidden(entry)
    ]


def _parse_manifest_date(manifest: str) -> date:
    if match := re.search(r"\d{4}-\d\d-\d\d", manifest):
        return date.fromisoformat(match[0])
    raise ValueError(f"The name of the manifest {manifest!r} holds no day.")


def _count_completed_manifests(names: list[str], offset: dict) -> int:
    """Return the number of manifests fully consumed at ``offset``."""
    return (bisect_left if "bytes" in offset else bisect_right)(names, offset["last"])


def _get_manifest_progress(manifest: str, offset: dict) -> tuple[int, int]:
    """Return the bytes and chunks consumed if ``offset`` is partway through ``manifest``, otherwise zeros."""
    return (
        (offset["bytes"], offset["pieces"])
        if offset["last"] == manifest and "bytes" in offset
        else (0, 0)
    )


class _ManifestReader(DataSourceStreamReader):
    def __init__(
        self,
        manifest_dir: str,
        state: str,
        per_batch: int,
        bytes_per_batch: int,
        bytes_per_task: int,
    ) -> None:
        if min(per_batch, bytes_per_batch, bytes_per_task) < 1:
            raise ValueError("The limits of batches and tasks must be positive.")
        self._manifests = Folder(manifest_dir)
        self._state = Folder(state)
        self._per_batch = per_batch
        self._bytes_per_batch = bytes_per_batch
        self._bytes_per_task = bytes_per_task

    @cached_property
    def _planned(self) -> dict:
        """End offset of the last planned batch, persisted because Spark does not pass it to ``latestOffset``."""
        return (
            json.loads(self._state.read(_OFFSET_FILE))
            if self._state.has(_OFFSET_FILE)
            else self.initialOffset()
        )

    def initialOffset(self) -> dict:
        return {"last": "", "count": 0}

    def latestOffset(self) -> dict:
        names = _list_manifest_names(self._manifests)
        start = self._planned
        if bisect_right(names, start["last"]) > start["count"]:
            raise ValueError(
                f"A new manifest sorts before {start['last']!r}; give it a later name."
            )
        start_idx = _count_completed_manifests(names, start)
        end = start
        byte_budget = self._bytes_per_batch
        for count, name in enumerate(
            takewhile(self._is_ready, names[start_idx : start_idx + self._per_batch]),
            start_idx + 1,
        ):
            # Fail on an invalid name before Spark records an offset past it.
            _parse_manifest_date(name)
            consumed_bytes, n_chunks = _get_manifest_progress(name, start)
            remaining_bytes = sum(self._sizes(name).values()) - consumed_bytes
            if remaining_bytes > byte_budget:
                chunk_end = {
                    "last": name,
                    "count": count,
                    "bytes": consumed_bytes + byte_budget,
                    "pieces": n_chunks + 1,
                }
                return chunk_end if end is start else end
            end = {"last": name, "count": count}
            byte_budget = byte_budget - remaining_bytes
        return end

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._state.write(_OFFSET_FILE, json.dumps(end).encode())
        self._planned, names, tasks, task_bytes = (
            end,
            _list_manifest_names(self._manifests),
            [[]],
            0,
        )
        for manifest in names[
            _count_completed_manifests(names, start) : bisect_right(names, end["last"])
        ]:
            for split in self._stretches(manifest, start, end):
                if task_bytes >= self._bytes_per_task:
                    tasks.append([])
                    task_bytes = 0
                tasks[-1].append(split)
                task_bytes += split.end - split.start
        return list(map(InputPartition, tasks))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for manifest, path, start, end, n_prior_chunks in partition.value:
            with io.BufferedReader(self._manifests.open(path)) as file:
                if start:
                    file.seek(start - 1)
                    file.readline()
                content = file.read(max(end - file.tell(), 0))
                content += b"" if content[-1:] in (b"", b"\n") else file.readline()
            lines = [
                line
                for line in content.decode("utf-8-sig", "replace").split("\n")
                if line.strip()
            ]
            metadata = {
                "manifest": manifest,
                "day": _parse_manifest_date(manifest),
                "earlier_pieces": n_prior_chunks,
            }
            metadata_columns = {
                name: pa.repeat(value, len(lines)) for name, value in metadata.items()
            }
            yield pa.record_batch(
                {**metadata_columns, "line": pa.array(lines, pa.string())}
            )

    def _parts(self, manifest: str) -> dict[str, FileInfo]:
        if (entry := self._manifests.describe(manifest)).is_file:
            return {manifest: entry}
        return {
            f"{manifest}/{entry.base_name}": entry
            for entry in self._manifests.entries(manifest)
        }

    def _is_ready(self, manifest: str) -> bool:
        parts = self._parts(manifest).values()
        if any(not part.is_file and not _is_hidden(part) for part in parts):
            raise ValueError(f"The manifest {manifest!r} holds a subfolder.")
        return bool(parts) and all(part.is_file for part in parts)

    def _sizes(self, manifest: str) -> dict[str, int]:
        return {
            path: part.size
            for path, part in self._parts(manifest).items()
            if not _is_hidden(part)
        }

    def _stretches(
        self, manifest: str, start: dict, end: dict
    ) -> Iterator[_ManifestSplit]:
        """Yield the splits between two offsets. Byte positions span the manifest's files in name order."""
        sizes, (start_byte, n_chunks) = self._sizes(manifest), _get_manifest_progress(
            manifest, start
        )
        end_byte = _get_manifest_progress(manifest, end)[0] or sum(sizes.values())
        for path, size in sizes.items():
            for pos in range(
                max(start_byte, 0), min(end_byte, size), self._bytes_per_task
            ):
                yield _ManifestSplit(
                    manifest,
                    path,
                    pos,
                    min(pos + self._bytes_per_task, end_byte, size),
                    n_chunks,
                )
            start_byte = start_byte - size
            end_byte = end_byte - size


class ArrivalManifests(DataSource):
    """Streams the lines of all manifests under ``path``, splitting large manifests across executor tasks."""

    @classmethod
    def name(cls) -> str:
        return "arrival_manifests"

    def schema(self) -> str:
        return "manifest string, day date, earlier_pieces bigint, line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        limits = (
            int(self.options[name])
            for name in ("manifests_per_batch", "bytes_per_batch", "bytes_per_task")
        )
        return _ManifestReader(self.options["path"], self.options["state"], *limits)


def stream_announcements(
    spark: SparkSession,
    manifest_dir: str,
    checkpoint: str,
    per_batch: int,
    bytes_per_task: int = _BYTES_PER_TASK,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream each listed ``path`` with its ``manifest`` and ``day``, up to ``per_batch`` manifests per batch.

    A batch reads at most ``bytes_per_batch`` of manifest data, by default 256 kB per core. Only manifests larger
    than that are split across batches, with ``earlier_pieces`` counting the batches already read from them.

    Lines without a path are returned in ``corrupt_line``. ``checkpoint`` is the checkpoint location of the
    consuming query. Use a processing-time trigger, since ``availableNow`` would process only one batch.
    An out-of-order manifest fails the stream instead of being silently skipped.
    """
    spark.dataSource.register(ArrivalManifests)
    reader = spark.readStream.format(ArrivalManifests.name()).options(
        state=hadoop_fs.qualify_path(spark, f"{checkpoint}/manifests"),
        manifests_per_batch=per_batch,
        bytes_per_batch=bytes_per_batch
        or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        bytes_per_task=bytes_per_task,
    )
    entries_df = with_json_object(
        reader.load(hadoop_fs.qualify_path(spark, manifest_dir)),
        "line",
        ["path"],
        "entry",
    )
    paths_df = entries_df.withColumn("path", as_string(F.col("entry.path")))
    return paths_df.selectExpr(
        "manifest",
        "day",
        "earlier_pieces",
        "path",
        "if(path IS NULL, line, NULL) AS corrupt_line",
    )


def write_supplement(files_df: DataFrame, manifest_dir: str) -> None:
    """Write the sorted ``path`` values of ``files_df`` to a supplemental manifest that preserves producer ordering.

    Its name is the latest producer manifest's name plus a marker and a timestamp, so it sorts between that
    manifest and the next and shares its date. If there is no producer manifest yet, it is dated today.
    """
    qualified_dir = hadoop_fs.qualify_path(files_df.sparkSession, manifest_dir)
    last_producer_manifest = max(
        _list_manifest_names(Folder(qualified_dir)), default=""
    ).partition(_SUPPLEMENT_MARKER)[0]
    name = f"{last_producer_manifest}{_SUPPLEMENT_MARKER}{datetime.now(timezone.utc):%Y-%m-%dT%H%M%S%f}"
    files_df.select("path").orderBy("path").write.json(
        f"{qualified_dir}/{name}", compression="none"
    )


def is_supplement(manifest: Column) -> Column:
    """Return whether the manifest name was generated by :func:`write_supplement`."""
    return manifest.contains(_SUPPLEMENT_MARKER)
