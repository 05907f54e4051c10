"""SparkSession setup and helpers for materializing intermediate tables in a shared directory."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docintake.sources import hadoop_fs

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
# Keyed by thread ID. Globals are serialized with code sent to executors, and a thread-local cannot be pickled.
_TEMP_TABLE_PATHS: dict[int, list[str]] = {}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows contain whole images and messages, so the default batch size of 4,096 can exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# In local mode, jobs are short and dominated by code compilation and small-file commits.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    defaults = RECOMMENDED_SETTINGS | (
        SINGLE_MACHINE_SETTINGS if _LOCAL_MASTER.fullmatch(master or "") else {}
    )
    builder = SparkSession.builder.appName("docintake").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    unset_keys = settings.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(_LOCAL_MASTER.fullmatch(spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docintake-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified path under the shared directory."""
    return hadoop_fs.qualify_path(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def write_and_read(
    frame: DataFrame, output_dir: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``frame`` as Parquet to the new directory ``output_dir`` and read it back."""
    frame.write.options(**options).partitionBy(*partition_by).parquet(output_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(
        hadoop_fs.escape_glob(output_dir)
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy is columnar
    and has accurate size statistics, so downstream joins are planned on actual sizes instead of estimates.
    """
    temp_path = new_temp_path(frame.sparkSession, "step")
    _TEMP_TABLE_PATHS.get(threading.get_ident(), []).append(temp_path)
    return write_and_read(frame, temp_path)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary tables that :func:`materialize` created inside the block.

    Write results before leaving the block, because DataFrames created in it may still depend on those tables.
    Tables created by other threads are not affected.
    """
    outer_paths = _TEMP_TABLE_PATHS.get(thread_id := threading.get_ident())
    temp_paths = _TEMP_TABLE_PATHS[thread_id] = []
    try:
        yield
    finally:
        del _TEMP_TABLE_PATHS[thread_id]
        if outer_paths is not None:
            _TEMP_TABLE_PATHS[thread_id] = outer_paths
        for temp_path in temp_paths:
            filesystem, hadoop_path = hadoop_fs.resolve(spark, temp_path)
            filesystem.delete(hadoop_path, True)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return materialized_df, observation.get
