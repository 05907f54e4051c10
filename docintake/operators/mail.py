"""Filter fetched email and deliver each message exactly once.

A fetch has a unique ``fetch_id``, the message's ``mailbox`` and ``message_uid``, its ``folder`` and
``seen`` flag, and the message in ``raw``, which is null if the fetch failed. The same message may
be fetched any number of times. Flags are never modified: delivery state is recorded in the
output table itself, in the same write as the output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.functions.mail_headers import header_block, header_value
from docintake.operators import graphs, mime
from docintake.operators.rejects import write_rejects
from docintake.operators.skew import (
    get_earliest_rows,
    join_lookup,
    filter_by_ids,
    repartition_small_input,
    materialize_for_broadcast,
)
from docintake.session import materialize, new_temp_path
from docintake.sources.exports import FileExport
from docintake.sources.stored import AppendTable, MergeTable

MESSAGE_KEY = ("mailbox", "message_uid")


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches with a non-null ``raw`` message."""
    return fetches.filter(F.col("raw").isNotNull())


def search_inbox(fetches: DataFrame, sender: str) -> DataFrame:
    """Return inbox fetches that are ``unseen`` or ``from_sender``, adding both flags as columns.

    As in an IMAP search, ``sender`` is matched as a case-insensitive substring of the From header.
    """
    is_from_sender = F.lower(header_value(header_block(F.col("raw")), "From")).contains(
        sender.lower()
    )
    unseen = ~F.col("seen").eqNullSafe(True)
    from_sender = is_from_sender.eqNullSafe(True)
    inbox = (
        filter_successful_fetches(fetches)
        .filter(F.lower("folder") == "inbox")
        .drop("unseen", "from_sender")
    )
    # The single-row generator prevents this predicate from being pushed below a join that filters the fetches.
    flags = F.inline(
        F.array(F.struct(unseen.alias("unseen"), from_sender.alias("from_sender")))
    )
    return inbox.select("*", flags).filter("unseen OR from_sender")


def deduplicate_messages(fetches: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``fetch_id`` per message. Prune columns first, since all are shuffled."""
    return get_earliest_rows(fetches, MESSAGE_KEY, ["fetch_id"])


def _get_first_fetch_ids(fetches: DataFrame) -> DataFrame:
    return (
        filter_successful_fetches(fetches)
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("fetch_id").alias("fetch_id"))
    )


def _extract_attachment_parts(fetches: DataFrame, condition: Column) -> DataFrame:
    """Return the MIME parts that are matching attachments (``wanted``), malformed, or both."""
    parts = mime.explode_parts(
        repartition_small_input(
            filter_successful_fetches(fetches).select(*MESSAGE_KEY, "fetch_id", "raw")
        )
    )
    is_wanted = (
        F.isnotnull("disposition") & F.isnotnull("payload") & condition
    ).eqNullSafe(True)
    flagged_parts = parts.withColumn("wanted", is_wanted).drop(
        "parent_idx", "disposition", "charset"
    )
    return flagged_parts.filter("wanted OR error IS NOT NULL")


def attachments(
    fetches: DataFrame, condition: Column, rejects: str | None = None
) -> DataFrame:
    """Return the parts of each message that have a disposition (including inline) and match ``condition``.

    Each message's first fetch is parsed in the partition that reads it. Malformed parts are written to the
    new folder ``rejects``, which defaults to a path under the shared folder.
    """
    first_fetches = filter_by_ids(
        fetches, _get_first_fetch_ids(fetches).select("fetch_id")
    )
    parts = materialize(_extract_attachment_parts(first_fetches, condition))
    write_rejects(parts.dropna(subset="error"), rejects)
    return parts.filter("wanted").drop("fetch_id", "wanted", "error")


class _InboxSearch:
    """Incremental inbox search. ``new`` holds the key and first matching ``fetch_id`` of each unconsumed message.

    Fetches are pruned on their key columns before the search, skipping those of ``consumed`` messages and
    those that an earlier run already processed for this sender.
    """

    def __init__(
        self,
        fetches: DataFrame,
        table_path: str,
        sender: str,
        consumed: DataFrame | None,
    ) -> None:
        sender_hash = hashlib.sha256(sender.lower().encode()).hexdigest()
        self._searched = MergeTable(
            fetches.sparkSession,
            f"{table_path}/searched/{sender_hash}",
            lambda ids: ids,
        )
        pending = fetches.select("fetch_id", *MESSAGE_KEY)
        if self._searched.n_loads():
            pending = pending.join(self._searched.read(), "fetch_id", "left_anti")
        # Snapshot before searching, so fetches that arrive mid-run are left for the next run.
        self._pending = materialize(pending)
        if consumed is not None:
            consumed_keys = consumed.select(*MESSAGE_KEY)
            undelivered = join_lookup(
                self._pending,
                consumed_keys,
                MESSAGE_KEY,
                "left_anti",
                spread_by=["fetch_id"],
            )
            fetches = filter_by_ids(fetches, undelivered.select("fetch_id"))
        self.new = materialize_for_broadcast(
            _get_first_fetch_ids(search_inbox(fetches, sender))
        )

    def finish(self, failed: DataFrame | None = None) -> None:
        """Mark the pending fetches as searched, except those after a ``failed`` fetch of the same message."""
        processed = self._pending
        if failed is not None:
            last_attempts = failed.groupBy(*MESSAGE_KEY).agg(
                F.max("fetch_id").alias("tried")
            )
            processed = join_lookup(
                processed, last_attempts, MESSAGE_KEY, "left", spread_by=["fetch_id"]
            )
            processed = processed.filter("tried IS NULL OR fetch_id <= tried")
        self._searched.load(processed.select("fetch_id"))


def poll_inbox(fetches: DataFrame, table_path: str, sender: str) -> DataFrame:
    """Append matching messages that no earlier poll delivered, tagged with ``poll_no``, and return the full table."""
    table = AppendTable(fetches.sparkSession, table_path)
    search = _InboxSearch(
        fetches, table_path, sender, table.read() if table.n_loads() else None
    )
    new_messages = search_inbox(
        filter_by_ids(fetches, search.new.select("fetch_id")), sender
    )
    table.load(new_messages.withColumn("poll_no", F.lit(table.n_loads() + 1)))
    search.finish()
    return table.read()


def _exclude_recovered_parts(parts: DataFrame, recovered_parts: DataFrame) -> DataFrame:
    """Deduplicate against parts recovered from earlier malformed fetches, keeping ``part_idx`` unique per message.

    Part indexes can shift in an intact refetch. A new part whose index is already used is kept with an ``error``.
    """
    payload_hash = F.xxhash64(F.replace(F.col("payload").cast("string"), F.lit("\r")))
    fingerprint = F.struct("part_idx", "filename", payload_hash.alias("digest"))
    stored_fingerprints = materialize(
        recovered_parts.groupBy(*MESSAGE_KEY).agg(
            F.collect_list(fingerprint).alias("held")
        )
    )
    is_index_used = F.array_contains("held.part_idx", F.col("part_idx")).eqNullSafe(
        True
    )

    def is_duplicate(stored: Column) -> Column:
        return stored.filename.eqNullSafe(fingerprint.filename) & (
            (stored.part_idx == fingerprint.part_idx)
            | (stored.digest == fingerprint.digest)
        )

    is_new = F.col("wanted") & ~F.exists("held", is_duplicate).eqNullSafe(True)
    error = F.coalesce(
        "error",
        F.when(is_new & is_index_used, "another part is stored under this number"),
    )
    flagged_parts = parts.join(
        stored_fingerprints, list(MESSAGE_KEY), "left"
    ).withColumns({"wanted": is_new & ~is_index_used, "error": error})
    return flagged_parts.filter("wanted OR error IS NOT NULL").drop("held")


def ingest_attachments(
    fetches: DataFrame,
    table_path: str,
    sender: str,
    condition: Column,
    rejects: str | None = None,
) -> DataFrame:
    """Store attachments that meet ``condition`` from new matching inbox messages, and return all stored so far.

    Each message also gets a marker row, so a single write both stores the attachments and marks their
    messages as consumed.

    A malformed message is not consumed. Its readable attachments are stored, its malformed parts are kept
    with their ``error`` and written to the new folder ``rejects``, and the next run retries with its next fetch,
    regardless of when that arrived. At most one attachment is stored per message and ``part_idx``.
    """
    table = AppendTable(fetches.sparkSession, table_path)
    consumed = None
    if load_no := table.n_loads():
        attempts = materialize(
            table.read()
            .groupBy(*MESSAGE_KEY, "fetch_id")
            .agg(F.count("error").alias("n_faults"))
        )
        consumed = attempts.filter("n_faults = 0")
    search = _InboxSearch(fetches, table_path, sender, consumed)
    parts = _extract_attachment_parts(
        filter_by_ids(fetches, search.new.select("fetch_id")), condition
    )
    if load_no:
        malformed_fetch_ids = attempts.filter("n_faults > 0").select("fetch_id")
        parts = _exclude_recovered_parts(
            parts, filter_by_ids(table.read().filter("wanted"), malformed_fetch_ids)
        )
    table.load(
        parts.unionByName(search.new, allowMissingColumns=True).withColumn(
            "load_no", F.lit(load_no)
        )
    )
    error_parts = table.last_loads(1).dropna(subset="error")
    search.finish(error_parts if write_rejects(error_parts, rejects) else None)
    return table.read().filter("wanted").drop("wanted", "error", "load_no")


def export_attachments(
    parts: DataFrame, folder: str, manifest: str | None = None
) -> DataFrame:
    """Write each attachment to a file under ``folder`` and return a manifest that includes ``stored_path``.

    The manifest is published to ``manifest`` (by default under the shared folder) only if every write succeeds.
    """
    parts_with_paths = parts.withColumn(
        "stored_path", paths.safe_path(F.col("filename"), *MESSAGE_KEY, "part_idx")
    )
    export = FileExport(
        parts.sparkSession,
        folder,
        manifest or new_temp_path(parts.sparkSession, "manifest"),
    )
    return export.publish(parts_with_paths, path="stored_path", content="payload")


def assign_reply_threads(fetches: DataFrame) -> DataFrame:
    """Return each message with the lowest uid in its thread (``thread_uid``) and the ``thread_size``.

    Messages in the same mailbox form a thread if they share a Message-ID or In-Reply-To value, directly
    or transitively. Each message is linked only to the lowest uid that shares a value with it, so the number
    of edges for a widely shared value is linear rather than quadratic.
    """
    headers = F.col("headers")
    identifiers = F.array(
        header_value(headers, "Message-ID"), header_value(headers, "In-Reply-To")
    )
    with_identifiers = (
        filter_successful_fetches(fetches)
        .withColumn("headers", header_block(F.col("raw")))
        .select(
            *MESSAGE_KEY,
            "fetch_id",
            F.filter(identifiers, lambda value: value != "").alias("identifiers"),
        )
    )
    messages = materialize(
        deduplicate_messages(with_identifiers)
        .drop("fetch_id")
        .withColumnRenamed("message_uid", "id")
    )

    message_identifiers = messages.select(
        "mailbox", "id", F.explode("identifiers").alias("identifier")
    )
    min_uids = message_identifiers.groupBy("mailbox", "identifier").agg(
        F.min("id").alias("other")
    )
    edges = join_lookup(
        message_identifiers,
        min_uids,
        ["mailbox", "identifier"],
        "inner",
        spread_by=["id"],
    )
    components = graphs.find_connected_components(edges, scope=["mailbox"])

    threaded = messages.join(components, ["mailbox", "id"], "left").select(
        "mailbox",
        F.col("id").alias("message_uid"),
        F.coalesce("component", "id").alias("thread_uid"),
    )
    reply_counts = components.groupBy(
        "mailbox", F.col("component").alias("thread_uid")
    ).count()
    with_counts = join_lookup(
        threaded,
        reply_counts,
        ["mailbox", "thread_uid"],
        "left",
        spread_by=["message_uid"],
    )
    return with_counts.select(
        *MESSAGE_KEY,
        "thread_uid",
        (F.coalesce("count", F.lit(0)) + 1).alias("thread_size"),
    )
