"""Path utilities backed by the same Hadoop file systems that Spark uses for reads and writes."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its scheme and authority, as Spark's file sources report it."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape the glob characters in ``path`` so that readers treat it as a literal path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def finished_subfolders(
    spark: SparkSession, folder: str, below: str = "*"
) -> list[str]:
    """Return the names of subfolders with a ``_SUCCESS`` marker that match the glob ``below`` (default: direct children)."""
    filesystem, pattern = resolve(spark, f"{escape_glob(folder)}/{below}/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or []
    ]


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker, creating ``folder`` if needed, so that :func:`finished_subfolders` lists it."""
    filesystem, marker = resolve(spark, f"{folder}/_SUCCESS")
    filesystem.createNewFile(marker)
