"""Distributed recursive file listing, so that no single process has to hold all paths in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators.arrow_stages import expand_rows
from docintake.operators.frames import create_small_dataframe, union_all
from docintake.session import materialize_with_metrics
from docintake.sources import hadoop_fs
from docintake.sources.loose_files import Folder

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, length bigint, modification_time timestamp"
)
_FOLDERS_PER_TASK = 200


def list_tree(
    spark: SparkSession, folder: str, skip: Column | None = None
) -> DataFrame:
    """Return the relative ``path``, ``length`` and ``modification_time`` of every file under ``folder``.

    The traversal is breadth-first, with one Spark job per level: subfolders found at one level are
    distributed across the tasks of the next, and only their count is collected to the driver. Each level is
    materialized, so the result is stable across repeated reads. Each folder is listed by a single task.

    Empty and hidden files are included. ``skip`` is a predicate on ``path`` that excludes entries; matching
    subfolders are pruned without being listed. A missing folder gives an empty result.
    """
    root = Folder(hadoop_fs.qualify_path(spark, folder))
    is_included = F.lit(True) if skip is None else ~skip
    pending = create_small_dataframe(spark, [("",)], "path string")
    n_pending = 1
    levels = []
    while n_pending:
        n_partitions = max(
            min(n_pending, spark.sparkContext.defaultParallelism),
            n_pending // _FOLDERS_PER_TASK,
        )
        entries = expand_rows(
            pending.repartition(n_partitions), root.scan, ["path"], _ENTRY_SCHEMA, []
        )
        level, metrics = materialize_with_metrics(
            entries.filter(is_included), folders=F.count_if("is_folder")
        )
        levels.append(level)
        pending = level.filter("is_folder").select("path")
        n_pending = metrics["folders"]
    return union_all(levels).filter("NOT is_folder").drop("is_folder")
