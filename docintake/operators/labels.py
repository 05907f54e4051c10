"""Filter and count mail API messages by label. Label ids are scoped to a mailbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.operators.skew import join_lookup, materialize_for_broadcast
from docintake.sources import mail_api

_UNREAD = "UNREAD"


def resolve_label_ids(labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Resolve label ``names`` by exact match to sorted ``resolved_ids``, for each mailbox with at least one match."""
    matches = labels.filter(
        F.col("name").isin(list(names)) & F.col("label_id").isNotNull()
    )
    return matches.groupBy("mailbox").agg(
        F.sort_array(F.collect_set("label_id")).alias("resolved_ids")
    )


def filter_messages_by_labels(
    responses: DataFrame, names: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` and ``resolved_ids`` for current messages with all label ``names`` defined in their mailbox.

    A mailbox that defines none of them returns no messages, whereas an empty filter would match all.
    """
    label_ids = materialize_for_broadcast(
        resolve_label_ids(mail_api.get_current_labels(responses), names)
    )
    records = mail_api.parse_message_records(
        responses, ["message_id", "label_ids", *columns]
    )
    candidates = join_lookup(
        records,
        label_ids,
        ["mailbox"],
        "inner",
        spread_by=["response_id"],
        keys_like=responses,
    )
    # A record without the labels can still supersede one that had them, but its content need not be shuffled.
    match = F.when(
        F.size(F.array_except("resolved_ids", "label_ids")) == 0,
        F.struct(*columns, "resolved_ids"),
    )
    latest = mail_api.get_latest_records(
        candidates.withColumn("match", match), ["match"]
    )
    return latest.filter(F.isnotnull("match")).select(
        "mailbox", "message_id", "match.*"
    )


def get_labelled_records(responses: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return messages from :func:`filter_messages_by_labels` with their main fields and full JSON in ``record``."""
    messages = filter_messages_by_labels(
        responses, names, ["thread_id", "internal_date", "snippet", "body"]
    )
    return messages.withColumnRenamed("body", "record").drop("resolved_ids")


def count_messages_by_label(responses: DataFrame) -> DataFrame:
    """Count messages, threads and unread messages for each current label, including unused labels."""
    keys = ["mailbox", "label_id"]
    labels = mail_api.get_current_labels(responses).filter(
        F.col("label_id").isNotNull()
    )
    fields = ["thread_id", "label_ids"]
    messages = mail_api.get_latest_records(
        mail_api.parse_message_records(responses, ["message_id", *fields]), fields
    )
    message_labels = messages.withColumn(
        "label_id", F.explode(F.array_distinct("label_ids"))
    )
    counts = message_labels.groupBy(*keys).agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("thread_id").alias("n_threads"),
        F.count_if(F.array_contains("label_ids", _UNREAD)).alias("n_unread"),
    )
    return (
        labels.groupBy(*keys)
        .agg(F.min_by("name", "label_idx").alias("name"))
        .join(counts, keys, "left")
        .fillna(0)
    )
