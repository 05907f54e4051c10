"""Current-state and history tables for change feeds with updated, unchanged or stale records per ``id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators.constraints import null_reason
from docintake.operators.identity import number_rows
from docintake.operators.skew import (
    join_lookup,
    get_latest_rows,
    materialize_for_broadcast,
)
from docintake.sources.registry import TableSpec
from docintake.sources.stored import AppendTable, MergeTable

# Order rows by timestamp, breaking ties by arrival order.
RECENCY_COLUMNS = ("last_updated", "row_id")


def get_current_rows(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the given ``columns`` of the latest row for each non-null ``id``."""
    versions = feed.filter(F.isnotnull("id")).select("id", *RECENCY_COLUMNS, *columns)
    return get_latest_rows(versions, ["id"], RECENCY_COLUMNS).select("id", *columns)


def merge_versions(rows: DataFrame) -> DataFrame:
    """Return the latest row for each ``id``, with the earliest ``first_updated`` across its versions."""
    latest_row = F.max_by(
        F.struct(*rows.drop("id", "first_updated").columns), F.struct(*RECENCY_COLUMNS)
    )
    merged = rows.groupBy("id").agg(
        latest_row.alias("newest"), F.min("first_updated").alias("first_updated")
    )
    return merged.select("id", "first_updated", "newest.*").select(*rows.columns)


def build_validity_periods(versions: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Collapse consecutive versions with equal ``value_cols`` into SCD Type 2 validity periods.

    Expects one row per ``id`` and ``last_updated``. Rows are numbered using range partitioning and self-joined
    on adjacent row numbers, so no task has to process all rows of one id.
    """

    def join_adjacent_row(rows: DataFrame, offset: int, *columns: str) -> DataFrame:
        shifted = rows.select(
            "id",
            (F.col("place") - offset).alias("place"),
            F.struct(*columns).alias("neighbour"),
        )
        return rows.join(shifted, ["id", "place"], "left")

    order_cols = ["id", "last_updated"]
    numbered, _ = number_rows(
        versions.select(*order_cols, *value_cols), order_cols, 0, "place"
    )
    changes = join_adjacent_row(numbered, -1, *value_cols).filter(
        ~F.struct(*value_cols).eqNullSafe(F.col("neighbour"))
    )
    period_starts, _ = number_rows(
        changes.select(*order_cols, *value_cols), order_cols, 0, "place"
    )
    first_row_numbers = period_starts.groupBy("id").agg(F.min("place").alias("first"))
    periods = join_adjacent_row(period_starts, 1, "last_updated")
    return join_lookup(
        periods,
        first_row_numbers,
        ["id"],
        "inner",
        spread_by=["place"],
        keys_like=period_starts,
    ).select(
        "id",
        (F.col("place") - F.col("first") + 1).cast("int").alias("version_no"),
        *value_cols,
        F.col("last_updated").alias("valid_from"),
        F.col("neighbour.last_updated").alias("valid_to"),
    )


class CurrentTable:
    """The current state of a registry table (SCD Type 1), stored under ``path`` and maintained by upserting feeds.

    Feeds may arrive out of order or be replayed: a stale row never overwrites newer values.
    """

    _merge = staticmethod(merge_versions)

    def __init__(self, spark: SparkSession, table: TableSpec, path: str) -> None:
        self._spec = table
        self._current = MergeTable(spark, f"{path}/current", self._merge)
        self._rejected = AppendTable(spark, f"{path}/rejected")

    def upsert(
        self, feed: DataFrame, feed_name: str = "", **parents: DataFrame
    ) -> None:
        """Upsert a feed, rejecting rows with a null id or mandatory value.

        A feed whose ``feed_name`` has already been merged is skipped. Each keyword argument maps a foreign key
        column to the parent DataFrame whose ``id`` it must reference.
        """
        validated = feed.withColumn(
            "reason", null_reason(["id", *self._spec.mandatory])
        )
        for foreign_key, parent in parents.items():
            parent_ids = parent.select(
                F.col("id").alias(foreign_key), F.lit(True).alias("known")
            ).distinct()
            joined = join_lookup(
                validated, parent_ids, [foreign_key], "left", spread_by=["row_id"]
            )
            reason = F.coalesce(
                "reason", F.when(F.isnull("known"), f"unknown {foreign_key}")
            )
            validated = materialize_for_broadcast(
                joined.select(*feed.columns, reason.alias("reason"))
            )
        self._rejected.load(validated.filter(F.isnotnull("reason")), feed_name)
        self._current.load(
            validated.filter(F.isnull("reason")).drop("reason"), feed_name
        )

    def read(self) -> DataFrame:
        """Return the current row for each id."""
        return self._current.read().select(*self._spec.columns)

    def rejected(self) -> DataFrame:
        """Return the distinct rejected rows with their ``reason``."""
        return self._rejected.read().distinct()


class HistoryTable(CurrentTable):
    """A :class:`CurrentTable` variant that keeps the full history of each id (SCD Type 2).

    Unchanged versions are stored too, because a late-arriving row between two equal ones turns the second into a change.
    """

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, ["id", "last_updated"], ["row_id"]).select(
            *rows.columns
        )

    def read(self) -> DataFrame:
        """Return each version with ``version_no``, ``valid_from`` and an exclusive ``valid_to`` (null for the latest)."""
        return build_validity_periods(self._current.read(), list(self._spec.values))
