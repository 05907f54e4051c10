"""Helpers for running streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docintake.session import is_single_machine, preferring, short_lived_steps
from docintake.sources.folders import batch_limit
from docintake.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Keeping a key for every message ever seen would outgrow the default on-heap state store.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of the input table ``table_name``.

    A backlog is split into micro-batches by :func:`~.folders.batch_limit`, so a failure replays only one.
    """
    limit_options = batch_limit(spark, files_per_batch, bytes_per_batch)
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**limit_options)
        .parquet(source_dir)
    )


def default_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one state partition per core for streams started in this context, unless the caller configured a count.

    The count is fixed once a stream starts, and every micro-batch opens each state store. Spark's default is too
    high for one machine and too low for a large cluster; it remains the minimum on a cluster, which may scale up.
    """
    min_partitions = (
        1 if is_single_machine(spark) else int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    return preferring(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(
                max(min_partitions, spark.sparkContext.defaultParallelism)
            )
        },
    )


def run(
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    table_name: str | None = None,
) -> StreamingQuery:
    """Run a streaming query that checkpoints to ``checkpoint_path``.

    By default this processes all available data and blocks until done, which suits scheduled jobs. With a
    ``trigger_interval``, such as ``"10 seconds"``, it returns immediately and the query keeps running.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.toTable(table_name) if table_name else writer.start()
    if not trigger_interval:
        query.awaitTermination()
    return query


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a unique name that is stable on replay.

    Intermediate tables are cleaned up after each batch, so they do not accumulate in a long-running stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a run with a new checkpoint is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_steps(batch_df.sparkSession):
            write_batch(batch_df, f"{uuid.UUID(query_id).hex}_{batch_id}")

    with default_state_partitions(stream.sparkSession):
        return run(
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
            checkpoint_path,
            trigger_interval,
        )
