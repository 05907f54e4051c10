"""Incrementally loaded output tables on plain Parquet.

Each load is a single Spark write to its own subfolder and is committed only once that write has
finished. An interrupted load therefore leaves the table unchanged, a replayed load is detected by its
name, and nothing is ever overwritten. A table supports one writer at a time.

Loads are looked up by number or name, so adding one never lists the earlier ones.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docintake.operators.skew import estimate_source_bytes
from docintake.sources import hadoop_fs

_LOAD_FOLDER = re.compile(r"(?P<number>\d+)-(?P<holds_from>\d+)-(?P<name>\w*)-\w+")


class _Load(NamedTuple):
    number: int
    holds_from: int
    """The number of the earliest load whose rows this one includes; usually its own."""
    name: str
    folder: str


class AppendTable:
    """An append-only table. If ``schema`` is given, it can be read before the first load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = hadoop_fs.qualify_path(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    def n_loads(self) -> int:
        """Count the committed loads. Load numbers are contiguous, so an exponential search finds the last one."""
        upper = 1
        while self._load_at(upper - 1):
            upper *= 2
        return bisect_left(
            range(upper - 1),
            True,
            upper // 2,
            key=lambda number: not self._load_at(number),
        )

    def read(self) -> DataFrame:
        """Read the table as of its last committed load."""
        return self._read(self._finished("[0-9]*"))

    def last_loads(self, count: int) -> DataFrame:
        """Read only the rows of the last ``count`` committed loads."""
        return self._read(
            [self._load_at(number) for number in range(self.n_loads())[::-1][:count]]
        )

    def load(self, df: DataFrame, name: str = "") -> bool:
        """Write ``df`` unless a load with this ``name`` is already committed. Return whether it was written."""
        if not re.fullmatch(r"\w*", name, re.ASCII):
            raise ValueError(
                f"A load's name has only letters, digits and underscores, unlike {name!r}."
            )
        number = self.n_loads()
        marker_dir = f"{self._path}/names/{name}"
        if name:
            candidates = (
                self._load_at(int(marker))
                for marker in hadoop_fs.finished_subfolders(self._spark, marker_dir)
            )
            if any(load and load.name == name for load in candidates):
                return False
            hadoop_fs.mark_finished(self._spark, f"{marker_dir}/{number}")
        holds_from, output_df = self._content(df, number)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        folder = f"{self._path}/{number:08d}/{number:08d}-{holds_from:08d}-{name}-{uuid.uuid4().hex}"
        writer.partitionBy(*self._partition_by).parquet(folder)
        self._schema = output_df.schema
        return True

    def _content(self, df: DataFrame, number: int) -> tuple[int, DataFrame]:
        return number, df

    def _read(self, loads: list[_Load]) -> DataFrame:
        if not loads and not self._schema:
            raise FileNotFoundError(f"Nothing has been loaded into {self._path}.")
        reader = self._spark.read.option("ignoreInvalidPartitionPaths", "true")
        reader = reader.schema(self._schema) if self._schema else reader
        return reader.parquet(
            *(
                hadoop_fs.escape_glob(f"{self._path}/{load.number:08d}/{load.folder}")
                for load in loads
            )
        )

    def _load_at(self, number: int) -> _Load | None:
        return next(iter(self._finished(f"{number:08d}")), None)

    def _finished(self, number_glob: str) -> list[_Load]:
        folders = hadoop_fs.finished_subfolders(
            self._spark, self._path, f"{number_glob}/*"
        )
        matches = filter(None, map(_LOAD_FOLDER.fullmatch, folders))
        return sorted(
            _Load(int(m["number"]), int(m["holds_from"]), m["name"], m[0])
            for m in matches
        )


class MergeTable(AppendTable):
    """A merge-on-read table with one current row per key.

    ``combine`` reduces its input to one row per key, with the same columns, and must give the same result
    however the rows are batched. Most loads write only their own combined rows, which are merged at read time.
    Once a read would need more than ``max_parts`` subfolders, a load also compacts the recent ones, but never
    one that is larger than all later ones together. A small load thus does not rewrite a large table. The data
    files of compacted subfolders are no longer read, and may be archived as long as ``_SUCCESS`` is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self._combine = combine
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._still_needed(self.n_loads())
        return self._combine(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def _content(self, df: DataFrame, number: int) -> tuple[int, DataFrame]:
        parts = self._still_needed(number)
        if len(parts) < self._max_parts:
            return number, self._combine(df)
        while len(parts) > 1 and estimate_source_bytes(
            self._read(parts[:1])
        ) > estimate_source_bytes(self._read(parts[1:])):
            parts = parts[1:]
        return parts[0].holds_from, self._combine(df.unionByName(self._read(parts)))

    def _still_needed(self, n_loads: int) -> list[_Load]:
        """Return the loads not yet compacted into a later one, found by walking back from the latest."""
        parts: list[_Load] = []
        while n_loads:
            parts.insert(0, self._load_at(n_loads - 1))
            n_loads = parts[0].holds_from
        return parts
