"""Read mail exported as one file per message, with a manifest for metadata that the files cannot store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docintake.sources import loose_files

MANIFEST_SCHEMA = """path string, fetch_id bigint, mailbox string, message_uid bigint, folder string, seen boolean,
    fetched_at timestamp"""


def read_mail_export(spark: SparkSession, folder: str, manifest: str) -> DataFrame:
    """Read the JSON-lines ``manifest`` as fetch records, replacing each ``path`` with the message content in ``raw``.

    Paths are relative to ``folder``; a null path indicates a failed fetch. The executors open the
    files named in the manifest, so the folder is never listed and message content is never shuffled.
    """
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).json(manifest, mode="FAILFAST")
    return (
        loose_files.read_files(manifest_df, folder)
        .withColumnRenamed("content", "raw")
        .drop("path")
    )
