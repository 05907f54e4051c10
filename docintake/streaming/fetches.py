"""Track each message across failed and retried fetches until it is fetched successfully or becomes overdue."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docintake.operators.mail import MESSAGE_KEY
from docintake.operators.skew import get_latest_rows
from docintake.session import materialize_with_metrics, preferring
from docintake.sources.stored import AppendTable, MergeTable
from docintake.streaming import running

# Timestamps are epoch microseconds. This sentinel means "has not happened yet" and sorts after all real timestamps.
_NEVER_SENTINEL = 2**63 - 1


class FetchTracker:
    """Stores fetched messages, overdue reports, a fetch ledger and the streaming checkpoint under ``path``.

    The on-disk state store records which messages have been attempted and which were fetched successfully.
    Each micro-batch appends its counts to the ledger without reading it, and checks only pending messages
    against the deadline. The event-time clock is the maximum ``fetched_at`` seen minus ``patience``. It is used
    only to detect overdue messages: late-arriving fetches are never dropped and still update the ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: timedelta = timedelta(hours=24),
        patience: str = "0 seconds",
    ) -> None:
        self._messages = AppendTable(spark, f"{path}/messages")
        self._reports = AppendTable(spark, f"{path}/overdue")
        self._ledger = MergeTable(spark, f"{path}/ledger", _merge_ledger_entries)
        self._waits = MergeTable(
            spark,
            f"{path}/waits",
            lambda df: get_latest_rows(
                df, MESSAGE_KEY, ["has_ended", "failures_so_far"]
            ),
        )
        self._progress = f"{path}/progress"
        self._deadline = deadline // timedelta.resolution
        self._patience = patience

    def run(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that tracks ``fetches``. A null ``raw`` marks a failed fetch."""
        fetch_time = F.coalesce(F.unix_micros("fetched_at"), F.lit(_NEVER_SENTINEL))
        has_failed = F.isnull("raw")
        attempts = fetches.select(
            *MESSAGE_KEY,
            "fetch_id",
            "raw",
            fetch_time.alias("first_tried"),
            F.when(has_failed, _NEVER_SENTINEL).otherwise(fetch_time).alias("obtained"),
            has_failed.cast("long").alias("n_failed"),
        )
        with_payload, outcomes = (
            df.mapInArrow(_preaggregate_by_message, df.schema)
            for df in (attempts, attempts.drop("raw"))
        )
        states = F.when(
            F.col("obtained") == _NEVER_SENTINEL, F.lit(["tried"])
        ).otherwise(F.lit(["tried", "obtained"]))
        new_states = outcomes.select(
            *MESSAGE_KEY, F.explode(states).alias("first_time")
        ).dropDuplicates()
        clock = fetches.agg(
            F.unix_millis(
                F.max("fetched_at") - F.lit(self._patience).cast("interval")
            ).alias("clock")
        )
        events = with_payload.unionByName(
            new_states, allowMissingColumns=True
        ).unionByName(clock, allowMissingColumns=True)
        with preferring(fetches.sparkSession, running.ROCKSDB_STATE_SETTINGS):
            return running.run_batches(
                events, self._store, self._progress, trigger_interval
            )

    def messages(self) -> DataFrame:
        """Return one row per fetched message, with the ``fetch_id`` and ``raw`` of the first success to arrive."""
        return self._messages.read()

    def reports(self) -> DataFrame:
        """Return one row per message still missing when its deadline passed, with its state at that time."""
        return self._reports.read()

    def ledger(self) -> DataFrame:
        """Return ``status``, ``first_tried_at``, ``obtained_at``, ``n_failed`` and ``reported`` for each message.

        The status is ``overdue`` if no attempt has succeeded, ``direct`` if the first attempt succeeded,
        ``recovered`` if a retry succeeded within the deadline, and ``late`` otherwise.
        """
        latency = F.col("obtained") - F.col("first_tried")
        status = F.when(F.col("obtained") == _NEVER_SENTINEL, "overdue").when(
            latency == 0, "direct"
        )
        return self._ledger.read().select(
            *MESSAGE_KEY,
            status.when(latency <= self._deadline, "recovered")
            .otherwise("late")
            .alias("status"),
            F.timestamp_micros("first_tried").alias("first_tried_at"),
            F.timestamp_micros(F.nullif("obtained", F.lit(_NEVER_SENTINEL))).alias(
                "obtained_at"
            ),
            "n_failed",
            "reported",
        )

    def _store(self, batch_df: DataFrame, load_name: str) -> None:
        events = batch_df.withColumn("failures_so_far", F.lit(None).cast("long"))
        if self._waits.n_loads():
            pending = self._waits.read().filter("NOT has_ended").drop("has_ended")
            events = events.unionByName(pending, allowMissingColumns=True)
        # Fully materialize the batch once, even on replay, because the state store only advances on full evaluation.
        fetch_state, metrics = materialize_with_metrics(
            _track_fetch_state(events), clock=F.max("clock")
        )
        is_past_deadline = (
            F.col("first_tried")
            < F.lit(metrics["clock"]).cast("long") * 1000 - self._deadline
        )
        is_overdue = F.col("is_waiting") & F.coalesce(is_past_deadline, F.lit(False))
        changes = fetch_state.withColumn("reported", is_overdue).filter(
            "was_fetched OR reported"
        )
        report_cols = F.timestamp_micros("first_tried").alias("first_tried_at"), F.col(
            "failures_so_far"
        ).alias("n_failed")
        has_ended = F.expr("reported OR NOT is_waiting AS has_ended")
        pending_updates = changes.filter("was_waiting OR (is_waiting AND NOT reported)")

        self._messages.load(
            changes.dropna(subset="delivery").select(*MESSAGE_KEY, "delivery.*"),
            load_name,
        )
        self._reports.load(
            changes.filter("reported").select(*MESSAGE_KEY, *report_cols), load_name
        )
        self._ledger.load(
            changes.select(
                *MESSAGE_KEY, "first_tried", "obtained", "n_failed", "reported"
            ),
            load_name,
        )
        # Write this table last so that replaying a partially written batch sees the same pending messages.
        self._waits.load(
            pending_updates.select(
                *MESSAGE_KEY, "first_tried", "failures_so_far", has_ended
            ),
            load_name,
        )


def _preaggregate_by_message(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate attempts by message key before the shuffle, to avoid skew from repeatedly redelivered messages."""
    for batch in batches:
        table = pa.table(batch).sort_by(
            [("obtained", "ascending"), ("fetch_id", "ascending")]
        )
        grouped = table.append_column("row", [np.arange(len(table))]).group_by(
            list(MESSAGE_KEY), use_threads=False
        )
        aggregated = grouped.aggregate(
            [("row", "min"), ("first_tried", "min"), ("n_failed", "sum")]
        )
        first_row_cols = dict(
            zip(table.column_names, table.take(aggregated["row_min"]).columns)
        )
        aggregated_cols = {
            "first_tried": aggregated["first_tried_min"],
            "n_failed": aggregated["n_failed_sum"],
        }
        yield from pa.table(first_row_cols | aggregated_cols).to_batches()


def _track_fetch_state(events: DataFrame) -> DataFrame:
    """Return one row per message attempted in this batch or still pending, with its first success as ``delivery``.

    ``obtained`` and ``n_failed`` cover this batch only. A message is pending from its first attempt until it is
    fetched successfully or reported overdue, and ``failures_so_far`` is cumulative over that period.
    The ``clock`` value is passed through in a row with a null key.
    """
    is_new, is_newly_obtained = (
        F.count_if(F.col("first_time") == state) > 0 for state in ("tried", "obtained")
    )
    obtained = F.coalesce(F.min("obtained"), F.lit(_NEVER_SENTINEL))
    n_failed = F.zeroifnull(F.sum("n_failed"))
    first_success = F.min_by(
        F.struct("fetch_id", "raw"),
        F.when(F.isnotnull("raw"), F.struct("obtained", "fetch_id")),
    )
    was_waiting = F.count("failures_so_far") > 0
    # Rows are already pre-aggregated, so repartitioning first avoids sorting raw payloads on both sides of the shuffle.
    grouped = events.repartition(*MESSAGE_KEY).groupBy(*MESSAGE_KEY)
    return grouped.agg(
        F.min("first_tried").alias("first_tried"),
        obtained.alias("obtained"),
        n_failed.alias("n_failed"),
        (F.zeroifnull(F.max("failures_so_far")) + n_failed).alias("failures_so_far"),
        (F.count("n_failed") > 0).alias("was_fetched"),
        was_waiting.alias("was_waiting"),
        ((is_new | was_waiting) & (obtained == _NEVER_SENTINEL)).alias("is_waiting"),
        F.when(is_newly_obtained, first_success).alias("delivery"),
        F.max("clock").alias("clock"),
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge ledger entries from any number of batches into one row per message."""
    return entries.groupBy(*MESSAGE_KEY).agg(
        F.min("first_tried").alias("first_tried"),
        F.min("obtained").alias("obtained"),
        F.sum("n_failed").alias("n_failed"),
        F.bool_or("reported").alias("reported"),
    )
