"""Jobs over ``mail_api_responses``: label lists and message records saved from a mail API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators import labels
from docintake.operators.rejects import write_rejects
from docintake.sources import mail_api
from docintake.sources.tables import read_table


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_api_responses")


def scan_mail_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current label ids and names for each mailbox."""
    return mail_api.get_current_labels(_read_responses(spark, data_dir))


def scan_mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message record into a typed row, without deduplicating."""
    columns = [
        "message_id",
        "thread_id",
        "internal_date",
        "label_ids",
        "mime_type",
        "from_header",
        "subject",
    ]
    return mail_api.parse_message_records(
        _read_responses(spark, data_dir), columns
    ).select("response_id", "mailbox", *columns)


def flatten_record_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per part of each message record, with the size and digest of its inline body."""
    metadata_columns = {
        "data_size": F.octet_length("data").cast("bigint"),
        "data_sha256": F.sha2("data", 256),
    }
    return (
        mail_api.explode_record_parts(_read_responses(spark, data_dir))
        .withColumns(metadata_columns)
        .drop("data")
    )


def mail_api_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API calls that failed or had malformed responses, so that they can be retried."""
    return mail_api.failures(_read_responses(spark, data_dir))


def ingest_labelled_mail(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("Insurance",),
    failures: str | None = None,
) -> DataFrame:
    """Return the latest full record of each message that has the labels in ``names``.

    Error and malformed responses are recorded in the new folder ``failures``, which defaults to a path under
    the shared folder.
    """
    responses = _read_responses(spark, data_dir)
    write_rejects(mail_api.failures(responses), failures)
    return labels.get_labelled_records(responses, names)


def messages_with_all_labels(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("Insurance", "Urgent", "Unknown"),
) -> DataFrame:
    """Return messages that have every label in ``names``, ignoring labels not defined in their mailbox."""
    return labels.filter_messages_by_labels(
        _read_responses(spark, data_dir), names, ["thread_id"]
    )


def mail_label_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, threads and unread messages per mailbox and label."""
    return labels.count_messages_by_label(_read_responses(spark, data_dir))
