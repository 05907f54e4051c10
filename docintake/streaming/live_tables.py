"""Streaming tables that tolerate late, out-of-order and duplicate rows.

None of them uses a watermark, because late rows must not be dropped. For high-cardinality keys, each
micro-batch is reduced to partial aggregates and merged into the stored table, so the stream holds
no unbounded state. Each class stores its table and checkpoint under ``path``.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docintake.functions.cell_text import join_tokens
from docintake.functions.text import utc_date
from docintake.models.interfaces import Classifier, Tokenizer
from docintake.operators import sentiment
from docintake.operators.frames import union_all
from docintake.operators.grid import TABLE_KEY
from docintake.operators.skew import get_latest_rows
from docintake.operators.string_tables import collect_distinct_tokens
from docintake.operators.versions import CurrentTable
from docintake.sources.posts import parse_posts
from docintake.sources.registry import ENGAGEMENT
from docintake.sources.stored import MergeTable
from docintake.streaming.running import run_batches

_CELL_KEY = (*TABLE_KEY, "row_idx", "col_idx")
_MICROS_PER_SECOND = 1_000_000


class DailySentiment:
    """Sentiment per feed and UTC posting date. Key cardinality is low, so the aggregates live in streaming state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Counts increase monotonically, so the highest count identifies the latest row for a day.
        self._table = MergeTable(
            spark,
            f"{path}/table",
            lambda df: get_latest_rows(df, ["feed", "day"], ["n_posts"]),
        )
        self._progress = f"{path}/progress"

    def run(
        self,
        lines: DataFrame,
        tokenizer: Tokenizer,
        classifier: Classifier,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Parse and score a stream of raw posts. Posts without a parseable date fall back to ``received_at``."""
        posts = parse_posts(lines, ["created_at", "text"]).filter(F.isnotnull("text"))
        day = utc_date(F.coalesce("created_at", "received_at")).alias("day")
        totals = (
            sentiment.score_texts(posts, tokenizer, classifier)
            .groupBy("feed", day)
            .agg(*sentiment.summary())
        )
        return run_batches(totals, self._store, self._progress, trigger_interval)

    def read(self) -> DataFrame:
        """Return ``feed``, ``day``, ``n_posts``, ``n_negative`` and ``mean_positive``."""
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_name: str) -> None:
        if not self._table.load(batch_df, batch_name):
            # A replayed batch is already written, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()


class CellTexts:
    """The text of each table cell, updated incrementally as its OCR tokens arrive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(spark, f"{path}/table", self._merge)
        self._progress = f"{path}/progress"

    def run(
        self, tokens: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Merge a stream of OCR tokens into their cells."""
        token_array = F.array(F.struct("token_idx", "text")).alias("tokens")
        cells = tokens.select(
            *_CELL_KEY, token_array, F.col("read_at").alias("last_read_at")
        )
        return run_batches(cells, self._table.load, self._progress, trigger_interval)

    def read(self) -> DataFrame:
        """Return each cell's key, ``text``, ``n_tokens`` and ``last_read_at``."""
        text = join_tokens(F.col("tokens.text")).alias("text")
        return self._table.read().select(
            *_CELL_KEY, text, F.size("tokens").alias("n_tokens"), "last_read_at"
        )

    @staticmethod
    def _merge(cells: DataFrame) -> DataFrame:
        return (
            cells.select(*_CELL_KEY, F.inline("tokens"), "last_read_at")
            .groupBy(*_CELL_KEY)
            .agg(
                collect_distinct_tokens().alias("tokens"),
                F.max("last_read_at").alias("last_read_at"),
            )
        )


class PageOutcomes:
    """Tracks whether the detector returned a result for each page within ``deadline`` of its arrival.

    A stream-stream outer join would need a watermark and would never emit the last pages.
    Instead, both streams are merged into one row per page, so arrival order does not matter. A page
    is marked overdue until an on-time result is received.
    """

    def __init__(
        self, spark: SparkSession, path: str, deadline: timedelta = timedelta(hours=1)
    ) -> None:
        self._table = MergeTable(spark, f"{path}/table", self._merge)
        self._progress = f"{path}/progress"
        self._deadline = deadline

    def run(
        self,
        pages: DataFrame,
        predictions: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Match a stream of pages with a stream of detector results, ignoring failed runs (null logits)."""
        valid_predictions = predictions.filter(F.isnotnull("logits")).select(
            "image_id", "predicted_at"
        )
        events = self._with_outcome(
            union_all([pages.select("image_id", "arrived_at"), valid_predictions])
        )
        return run_batches(events, self._table.load, self._progress, trigger_interval)

    def read(self) -> DataFrame:
        """Return ``image_id``, ``arrived_at``, ``wait_seconds`` and ``overdue`` for each page received."""
        return self._table.read().filter(F.isnotnull("arrived_at")).drop("predicted_at")

    def _merge(self, events: DataFrame) -> DataFrame:
        min_timestamps = (
            F.min(col_name).alias(col_name)
            for col_name in ("arrived_at", "predicted_at")
        )
        return self._with_outcome(events.groupBy("image_id").agg(*min_timestamps))

    def _with_outcome(self, pages: DataFrame) -> DataFrame:
        wait_micros = F.unix_micros("predicted_at") - F.unix_micros("arrived_at")
        wait_seconds = F.when(
            wait_micros.between(0, self._deadline // timedelta(microseconds=1)),
            F.floor(wait_micros / _MICROS_PER_SECOND),
        )
        return pages.withColumns(
            {"wait_seconds": wait_seconds, "overdue": wait_seconds.isNull()}
        )


class CurrentEngagements(CurrentTable):
    """The current version of each engagement, with invalid changes quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, ENGAGEMENT, path)
        self._progress = f"{path}/progress"

    def run(
        self,
        changes: DataFrame,
        clients: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Upsert a stream of engagement rows, rejecting those whose client is not in ``clients``."""
        return run_batches(
            changes,
            partial(self.upsert, client_id=clients),
            self._progress,
            trigger_interval,
        )
