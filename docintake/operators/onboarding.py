"""Load the registry from staged feeds.

``feeds`` maps each registry table's name to a DataFrame with that table's columns and a unique
``row_id``. Feed ids are source-system ids: loaded rows get new surrogate ids, and foreign keys are remapped to match.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.operators.constraints import (
    null_reason,
    normalise_parent_key,
    count_violations,
)
from docintake.operators.frames import create_small_dataframe, union_all
from docintake.operators.identity import number_rows
from docintake.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    join_lookup,
    get_latest_rows,
)
from docintake.operators.versions import RECENCY_COLUMNS
from docintake.sources.registry import AUDIT_COLUMNS, TABLES, Registry, TableSpec
from docintake.sources.stored import AppendTable

# Hot keys by foreign key column, for the columns that have been checked for skew.
HotKeys = Mapping[str, dict[int, int]]


class LoadResult(NamedTuple):
    """The loaded and rejected rows of a single load."""

    loaded: DataFrame
    """``table_name``, ``row_id``, ``source_id`` and the generated ``id``."""
    rejected: DataFrame
    """``table_name``, ``row_id``, ``source_id``, the ``reason`` and the whole row as JSON in ``record``."""


def onboard_feeds(
    registry: Registry, feeds: Mapping[str, DataFrame], clock: datetime | None = None
) -> LoadResult:
    """Create the registry and overwrite its contents with the latest row for each source id.

    A row is rejected if its id or a mandatory value is null, or if it references a row that was not loaded.
    A client whose parent was not loaded is kept with a null parent.
    """
    candidates = {}
    for table in TABLES:
        # Rows with a null id are not duplicates of each other, so give each its own deduplication key.
        feed = feeds[table.name].withColumn(
            "_alone", F.when(F.isnull("id"), F.col("row_id"))
        )
        latest_rows = get_latest_rows(feed, ["id", "_alone"], RECENCY_COLUMNS).drop(
            "_alone"
        )
        candidates[table.name] = latest_rows.withColumn(
            "reason", null_reason(["id", *table.mandatory])
        )
    return _load_candidates(registry, candidates, find_hot_foreign_keys(feeds), clock)


def validate_and_load(
    registry: Registry, feeds: Mapping[str, DataFrame], clock: datetime | None = None
) -> DataFrame:
    """Load all four feeds in full if there are no constraint violations; otherwise load nothing.

    Always return each table's violation counts, with its resulting row count in ``n_written``.
    """
    violation_counts = count_violations(feeds)
    report = violation_counts.collect()
    registry.create()
    if all(row.passed for row in report):
        no_reason = F.lit(None).cast("string")
        candidates = {
            name: feed.withColumn("reason", no_reason) for name, feed in feeds.items()
        }
        _load_candidates(registry, candidates, find_hot_foreign_keys(feeds), clock)
    row_counts = {table.name: registry.read(table).count() for table in TABLES}
    rows = [(*row, row_counts[row.table_name]) for row in report]
    return create_small_dataframe(
        registry.spark, rows, f"{violation_counts.schema.toDDL()}, n_written bigint"
    )


def find_hot_foreign_keys(tables: Mapping[str, DataFrame]) -> HotKeys:
    """Find the hot keys of all foreign key columns in one job, unless all ``tables`` are small enough to broadcast."""
    if all(map(fits_broadcast, tables.values())):
        return {}
    foreign_keys = {
        column: tables[table.name].select(column)
        for table in TABLES
        for column in table.refers_to
    }
    return dict(zip(foreign_keys, find_hot_keys(*foreign_keys.values())))


def lookup_key(
    df: DataFrame,
    join_key: str,
    mapping: DataFrame,
    output_column: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``output_column`` by left-joining ``mapping``, a (key, value) lookup with unique keys, on ``join_key``."""
    return join_lookup(
        df,
        mapping.toDF(join_key, output_column),
        [join_key],
        "left",
        spread_by=["row_id"],
        hot=hot_keys.get(join_key),
    )


def _load_candidates(
    registry: Registry,
    candidates: Mapping[str, DataFrame],
    hot_keys: HotKeys,
    clock: datetime | None,
) -> LoadResult:
    registry.create()
    clock = clock or datetime.now(timezone.utc)
    is_accepted = F.isnull("reason")
    id_mappings = {}
    table_contents = []
    journal_entries = []
    for table in TABLES:
        resolved = _resolve_foreign_keys(
            table,
            candidates[table.name].withColumnRenamed("id", "source_id"),
            id_mappings,
            hot_keys,
        )
        with_ids, n_accepted = number_rows(
            resolved,
            ["source_id", "row_id"],
            registry.highest_id(table) + 1,
            "id",
            is_accepted,
        )
        registry.reserve_ids(table, n_accepted)
        accepted = with_ids.filter(is_accepted)
        id_mappings[table.name] = accepted.select("source_id", "id")
        table_contents.append(
            (
                table,
                registry.as_stored(
                    table, _rewrite_keys(table, accepted, id_mappings, hot_keys), clock
                ),
            )
        )
        journal_entries.append(_build_journal_entries(table, with_ids))

    # Write the journal before modifying any table, so every stored id can be traced to its source row.
    journal = AppendTable(registry.spark, f"{registry.location}/loads")
    load_no = journal.n_loads()
    journal.load(union_all(journal_entries).withColumn("load_no", F.lit(load_no)))
    registry.replace(table_contents)
    current_entries = journal.read().filter(F.col("load_no") == load_no).drop("load_no")
    return LoadResult(
        current_entries.filter(is_accepted).drop("reason", "record"),
        current_entries.filter(~is_accepted).drop("id"),
    )


def _resolve_foreign_keys(
    table: TableSpec,
    df: DataFrame,
    id_mappings: Mapping[str, DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Resolve each foreign key to another table into ``new_<column>`` and mark unmatched rows as rejected."""
    for column, target in table.refers_to.items():
        if target != table.name:
            reason = F.coalesce(
                "reason", F.when(F.isnull(f"new_{column}"), f"unknown {column}")
            )
            df = lookup_key(
                df, column, id_mappings[target], f"new_{column}", hot_keys
            ).withColumn("reason", reason)
    return df


def _rewrite_keys(
    table: TableSpec,
    df: DataFrame,
    id_mappings: Mapping[str, DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Replace foreign keys with the new ids. Self-references are resolved here, as they need the table's own ids."""
    for column, target in table.refers_to.items():
        new_key = F.col(f"new_{column}")
        if target == table.name:
            df = lookup_key(df, column, id_mappings[target], f"new_{column}", hot_keys)
            new_key = F.when(
                normalise_parent_key(column).isNull(), F.col(column)
            ).otherwise(new_key)
        df = df.withColumn(column, new_key)
    return df


def _build_journal_entries(table: TableSpec, df: DataFrame) -> DataFrame:
    record = F.when(
        F.isnotnull("reason"), F.to_json(F.struct(*table.values, *AUDIT_COLUMNS))
    ).alias("record")
    return df.select(
        F.lit(table.name).alias("table_name"),
        "row_id",
        "source_id",
        "id",
        "reason",
        record,
    )
