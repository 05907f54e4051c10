"""Overwrite a referenced registry table while preserving referential integrity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.operators.frames import union_all
from docintake.session import materialize_with_metrics
from docintake.sources.catalog import Key, join_by_key, make_default_key
from docintake.sources.registry import Registry, TableSpec
from docintake.sources.stored import AppendTable

REPLACES_COLUMN = "replaces"


class OverwriteResult(NamedTuple):
    """The outcome of an overwrite."""

    accepted: bool
    ids: DataFrame
    """The caller's key, ``replaces`` and the new ``id`` of each stored row; empty if the overwrite was rejected."""
    stranded: dict[str, DataFrame]
    """Orphaned rows by table, with the unmatched foreign key named in ``column_name``. Omits tables with none."""


def set_aside(registry: Registry, table: TableSpec | str) -> AppendTable:
    """Return the table of rows that overwrites removed from ``table``, with their original values and a ``reason``."""
    schema = registry.read(table).withColumn("reason", F.lit("")).schema
    return AppendTable(registry.spark, f"{registry.location}/set-aside/{table}", schema)


def overwrite_referenced(
    registry: Registry,
    table: TableSpec,
    df: DataFrame,
    key_columns: Sequence[str],
    clock: datetime | None = None,
    *,
    strict: bool = False,
) -> OverwriteResult:
    """Overwrite ``table``, assigning new ids in ascending ``key_columns`` order, and remap all references to it.

    ``replaces`` in ``df`` is the stored id that a row supersedes, or null for a new row. Self-referencing keys
    in ``df`` also use stored ids. Referencing tables are discovered from the catalog's foreign keys.

    If a referenced row no longer exists, an optional foreign key is set to null. A row with a mandatory key is
    quarantined (see :func:`set_aside`), which may cascade to the rows that reference it. With
    ``strict``, any orphaned row causes the overwrite to be rejected, and nothing is changed.
    """
    passthrough_columns = list(dict.fromkeys([*key_columns, REPLACES_COLUMN]))
    with_ids, n_rows = registry.with_new_ids(table, df, passthrough_columns)
    unique_keys = [
        constraint
        for constraint in registry.keys(table)
        if not constraint.refers_to and constraint.column != "id"
    ]
    if not registry.check(with_ids, unique_keys).accepted:
        raise ValueError(
            f"The rows break the primary key of {table}; nothing was written."
        )
    if not registry.check(
        with_ids.dropna(subset=REPLACES_COLUMN),
        [make_default_key(table.name, REPLACES_COLUMN)],
    ).accepted:
        raise ValueError(
            f"Two rows replace the same row of {table}; nothing was written."
        )

    table_contents = {
        table.name: registry.as_stored(table, with_ids, clock, also=passthrough_columns)
    }
    tables_with_deletes = {table.name}
    orphans_by_table = defaultdict(list)
    quarantined_by_table = defaultdict(list)
    for foreign_key, is_mandatory in _sort_foreign_keys_topologically(registry):
        parent_table, parent_column = foreign_key.target
        if foreign_key.table != table.name and parent_table not in tables_with_deletes:
            continue
        parents, children = (
            table_contents.get(name, registry.read(name))
            for name in (parent_table, foreign_key.table)
        )
        key_mapping = parents.select(
            (
                REPLACES_COLUMN
                if foreign_key.target == (table.name, "id")
                else parent_column
            ),
            parent_column,
        )
        table_contents[foreign_key.table], orphans = _remap_foreign_key(
            children, foreign_key, key_mapping, is_mandatory
        )
        if orphans is not None:
            orphans_by_table[foreign_key.table].append(orphans)
            if is_mandatory:
                quarantined_by_table[foreign_key.table].append(orphans)
                tables_with_deletes.add(foreign_key.table)

    if accepted := not (strict and orphans_by_table):
        registry.reserve_ids(table, n_rows)
        # Write rows to quarantine before removing them from any table, so a failure cannot lose them.
        for name, orphan_dfs in quarantined_by_table.items():
            reason = F.concat(F.lit("unknown "), "column_name").alias("reason")
            set_aside(registry, name).load(
                union_all(orphan_dfs).select(*registry.read(name).columns, reason)
            )
        registry.replace(
            [
                (name, retained.select(registry.read(name).columns))
                for name, retained in table_contents.items()
            ]
        )
    ids = (
        table_contents[table.name]
        .filter(F.lit(accepted))
        .select(*passthrough_columns, "id")
    )
    return OverwriteResult(
        accepted,
        ids,
        {name: union_all(orphan_dfs) for name, orphan_dfs in orphans_by_table.items()},
    )


def _sort_foreign_keys_topologically(registry: Registry) -> list[tuple[Key, bool]]:
    """Return ``(foreign_key, is_mandatory)`` pairs, ordered so a table's deletes precede any key that references it."""
    foreign_keys = [
        (key, key.column in registry.mandatory(key.table))
        for key in registry.keys()
        if key.refers_to
    ]
    graph = TopologicalSorter(dict.fromkeys(registry.tables(), ()))
    for key, is_mandatory in foreign_keys:
        if is_mandatory:
            graph.add(key.table, key.target[0])
    table_order = list(graph.static_order())
    return sorted(
        foreign_keys, key=lambda pair: (not pair[1], table_order.index(pair[0].table))
    )


def _remap_foreign_key(
    df: DataFrame, foreign_key: Key, key_mapping: DataFrame, is_mandatory: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Apply the (old, new) pairs in ``key_mapping`` and return the retained rows and the orphaned rows, if any."""
    joined = join_by_key(
        df,
        key_mapping.toDF(foreign_key.column, "_moved_to").distinct(),
        foreign_key.column,
        "left",
    )
    is_orphan = foreign_key.names_a_row() & F.isnull("_moved_to")
    materialized, metrics = materialize_with_metrics(joined, lost=F.count_if(is_orphan))
    new_key = F.when(foreign_key.names_a_row(), F.col("_moved_to")).otherwise(
        F.col(foreign_key.column)
    )
    retained = (
        materialized.filter(~is_orphan) if is_mandatory else materialized
    ).withColumn(foreign_key.column, new_key)
    orphans = materialized.filter(is_orphan).select(
        *df.columns, F.lit(foreign_key.column).alias("column_name")
    )
    return retained.select(df.columns), orphans if metrics["lost"] else None
