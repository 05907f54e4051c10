"""Exactly-once ingestion of streamed mail."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docintake.operators.mail import MESSAGE_KEY, search_inbox
from docintake.session import preferring
from docintake.streaming import running


def consume_once(
    fetches: DataFrame,
    sender: str,
    table_path: str,
    checkpoint_path: str,
    *,
    within: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate inbox messages that are unseen or from ``sender`` and append them to ``table_path`` as Parquet.

    The state store keeps the key of every written message, so duplicates are detected however late
    they arrive. ``within``, such as ``"30 days"``, sets a watermark that bounds the state: keys expire
    after that delay, and fetches older than the watermark are dropped.
    """
    is_first_occurrence = F.arrow_udf(
        _first_occurrence_mask, "boolean"
    ).asNondeterministic()
    locally_deduplicated = search_inbox(fetches, sender).filter(
        is_first_occurrence(*MESSAGE_KEY)
    )
    if within:
        deduplicated = locally_deduplicated.withWatermark(
            "fetched_at", within
        ).dropDuplicatesWithinWatermark(list(MESSAGE_KEY))
    else:
        deduplicated = locally_deduplicated.dropDuplicates(list(MESSAGE_KEY))
    with running.default_state_partitions(fetches.sparkSession), preferring(
        fetches.sparkSession, running.ROCKSDB_STATE_SETTINGS
    ):
        return running.run(
            deduplicated.writeStream.format("parquet").option("path", table_path),
            checkpoint_path,
            trigger_interval,
        )


def _first_occurrence_mask(mailboxes: pa.Array, uids: pa.Array) -> pa.Array:
    # Streaming deduplication shuffles every row, so a repeatedly redelivered message would skew one task.
    row_indices = np.arange(len(uids))
    keys = pa.table([mailboxes, uids, row_indices], [*MESSAGE_KEY, "row"])
    first_rows = keys.group_by(list(MESSAGE_KEY), use_threads=False).aggregate(
        [("row", "min")]
    )
    return pa.array(np.isin(row_indices, first_rows["row_min"]))
