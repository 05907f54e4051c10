"""Read and write one file per row on the executors, for consumers that cannot read tables."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone
from typing import NamedTuple

from pyarrow import ArrowException, NativeFile, fs
from pyspark.sql import DataFrame

from docintake.operators.arrow_stages import expand_rows
from docintake.operators.frames import columns_except
from docintake.operators.skew import repartition_small_input
from docintake.session import materialize
from docintake.sources import hadoop_fs

_URI = re.compile(r"(?:(\w[\w+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MOUNTS: dict[str, fs.FileSystem] = {}


def mount(prefix: str, filesystem: fs.FileSystem) -> None:
    """Register an Arrow ``filesystem`` so that locations under ``prefix`` resolve relative to its root.

    This module's file I/O bypasses Hadoop. Mount storage that Arrow cannot open from its URI, such as
    ``viewfs://``, or that needs credentials. The file system is serialized with the tasks that use it.
    """
    _MOUNTS[f"{prefix.rstrip('/')}/"] = filesystem


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if prefix := max(
        (prefix for prefix in _MOUNTS if f"{location}/".startswith(prefix)),
        default=None,
    ):
        return _MOUNTS[prefix], location[len(prefix) :]
    scheme, authority, path = _URI.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    try:
        filesystem, root = fs.FileSystem.from_uri(
            f"{_HADOOP_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        )
    except (ArrowException, OSError) as error:
        raise ValueError(
            f"Arrow cannot open {location}; give loose_files.mount a file system for it."
        ) from error
    return filesystem, root.rstrip("/") + path


def read_bytes(location: str) -> bytes:
    """Read a file's content from any file system that Arrow supports."""
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        return file.read()


class Entry(NamedTuple):
    """A file or subfolder in a listing. Subfolders have no length or modification time."""

    path: str
    is_folder: bool
    length: int | None = None
    modification_time: datetime | None = None


def _stream_local_entries(folder: str) -> Iterator[Entry]:
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            name = os.fsencode(entry.name).decode(errors="replace")
            if entry.is_dir(follow_symlinks=False):
                yield Entry(name, True)
            elif os.path.isfile(entry):
                with suppress(FileNotFoundError):
                    file_stat = entry.stat()
                    yield Entry(
                        name,
                        False,
                        file_stat.st_size,
                        datetime.fromtimestamp(file_stat.st_mtime, timezone.utc),
                    )


def _as_entry(info: fs.FileInfo) -> Entry:
    return (
        Entry(info.base_name, False, info.size, info.mtime)
        if info.is_file
        else Entry(info.base_name, True)
    )


class Folder:
    """Executor-side access to a folder on shared storage. Paths that escape the folder are rejected."""

    def __init__(self, location: str) -> None:
        self._root = _resolve_filesystem(location)

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Validate the relative ``path`` and return its file system and full path."""
        if not path or "\0" in path or {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a plain relative path.")
        filesystem, root = self._root
        return filesystem, posixpath.join(root, path)

    def describe(self, path: str) -> fs.FileInfo:
        """Return the type, size and modification time of ``path``."""
        filesystem, full_path = self.locate(path)
        return filesystem.get_file_info(full_path)

    def has(self, path: str) -> bool:
        """Return whether a file or subfolder exists at ``path``."""
        return self.describe(path).type != fs.FileType.NotFound

    def entries(self, path: str = "") -> list[fs.FileInfo]:
        """List the direct children of the folder, or of its subfolder ``path``, sorted by name."""
        filesystem, folder = self.locate(path) if path else self._root
        file_infos = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return sorted(file_infos, key=lambda entry: entry.base_name)

    def scan(self, path: str = "") -> Iterator[Entry]:
        """Iterate over the same children as :meth:`entries`, unsorted and with relative paths.

        Local file systems are listed lazily, regardless of folder size, and directory symlinks are not
        followed, to avoid cycles. For other storage, Arrow returns a folder's entire listing at once.
        """
        filesystem, folder = self.locate(path) if path else self._root
        children = (
            _stream_local_entries(folder)
            if filesystem.type_name == "local"
            else map(_as_entry, self.entries(path))
        )
        return (
            entry._replace(path=posixpath.join(path, entry.path)) for entry in children
        )

    def holds(self, path: str, content: bytes) -> bool:
        """Return whether ``path`` exists with exactly this ``content``. The file is read only if its size matches."""
        return self.describe(path).size == len(content) and self.read(path) == content

    def open(self, path: str) -> NativeFile:
        """Open a file for random-access reading."""
        filesystem, source = self.locate(path)
        return filesystem.open_input_file(source)

    def read(self, path: str) -> bytes:
        """Read a file's content."""
        with self.open(path) as file:
            return file.read()

    def write(self, path: str, content: bytes) -> None:
        """Atomically create or overwrite a file."""
        filesystem, target = self.locate(path)
        write_path = target
        # Object store writes are already atomic; local and HDFS writes need a temporary file and a rename.
        if getattr(filesystem, "base_fs", filesystem).type_name in ("local", "hdfs"):
            filesystem.create_dir(posixpath.dirname(target))
            write_path = posixpath.join(
                posixpath.dirname(target), f".{uuid.uuid4().hex}.part"
            )
        with filesystem.open_output_stream(write_path, compression=None) as file:
            file.write(content)
        if write_path != target:
            filesystem.move(write_path, target)


def write_files(
    files: DataFrame, folder: str, path: str = "path", content: str = "content"
) -> DataFrame:
    """Eagerly write each row's ``content`` to its relative ``path``, and return the rows without the content.

    Paths depend only on the data, so task retries and reruns are idempotent.
    """
    target = Folder(hadoop_fs.qualify_path(files.sparkSession, folder))

    def write_file(path: str, content: bytes):
        target.write(path, content)
        yield (path,)

    passthrough_cols = columns_except(files, path, content)
    return materialize(
        expand_rows(
            files, write_file, [path, content], f"`{path}` string", passthrough_cols
        )
    )


def read_files(listing: DataFrame, folder: str, path: str = "path") -> DataFrame:
    """Add the ``content`` of each file in ``listing``, including empty files, without listing the folder again."""
    source = Folder(hadoop_fs.qualify_path(listing.sparkSession, folder))

    def read_file(path: str | None):
        yield (None if path is None else source.read(path),)

    return expand_rows(
        repartition_small_input(listing),
        read_file,
        [path],
        "content binary",
        listing.columns,
    )


def open_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add ``modification_time``, ``length`` and ``content`` to each ``path``, or an ``error`` if it cannot be read."""
    source = Folder(hadoop_fs.qualify_path(listing.sparkSession, folder))

    def open_file(path: str):
        try:
            content = source.read(path)
            return [(source.describe(path).mtime, len(content), content, None)]
        except (OSError, ValueError) as error:
            return [(None, None, None, str(error))]

    output_schema = (
        "modification_time timestamp, length bigint, content binary, error string"
    )
    return expand_rows(listing, open_file, ["path"], output_schema, listing.columns)
