"""Integrity checks that return the violating rows rather than pass/fail. Feeds have a unique ``row_id``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.operators.frames import union_all
from docintake.operators.skew import join_lookup
from docintake.sources.catalog import NO_PARENT
from docintake.sources.registry import TABLES, TableSpec


def null_columns(required_cols: Sequence[str]) -> Column:
    """Return an array with the names of the required columns that are null in a row."""
    return F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in required_cols))
    )


def null_reason(required_cols: Sequence[str]) -> Column:
    """Return ``missing <column>`` for the first required column that is null, or null for a complete row."""
    return F.coalesce(
        *(F.when(F.isnull(name), f"missing {name}") for name in required_cols)
    )


def normalise_parent_key(column: str = "parent_id") -> Column:
    """Return a self-referencing foreign key with the ``NO_PARENT`` sentinel replaced by null."""
    return F.nullif(F.col(column), F.lit(NO_PARENT))


def find_null_violations(feed: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return one copy of a row for each required column that is null, named in ``column_name``."""
    return feed.filter(null_reason(required_cols).isNotNull()).withColumn(
        "column_name", F.explode(null_columns(required_cols))
    )


def find_key_violations(feed: DataFrame, key: str = "id") -> DataFrame:
    """Return each duplicate or null ``key`` value with its ``problem`` and ``n_rows``."""
    is_null = F.isnull(key)
    counts = (
        feed.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter(is_null | (F.col("n_rows") > 1))
    )
    return counts.select(
        key, F.when(is_null, "null").otherwise("duplicate").alias("problem"), "n_rows"
    )


def find_orphans(feed: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``column`` has no matching ``id`` in ``parents``."""
    parent_ids = parents.select(F.col("id").alias(column)).distinct()
    return join_lookup(
        feed.filter(F.isnotnull(column)),
        parent_ids,
        [column],
        "left_anti",
        spread_by=["row_id"],
    )


def find_foreign_key_violations(
    feeds: Mapping[str, DataFrame], table: TableSpec, column: str
) -> DataFrame:
    """Return the table's feed rows that violate the foreign key on ``column``. ``feeds`` is keyed by table name."""
    feed = feeds[table.name]
    target = table.refers_to[column]
    return find_orphans(
        (
            feed.withColumn(column, normalise_parent_key(column))
            if target == table.name
            else feed
        ),
        column,
        feeds[target],
    )


def count_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each registry table's feed row count, violating row count per constraint type, and ``passed`` flag."""
    metrics = ("n_rows", "n_null_rows", "n_key_rows", "n_orphan_rows")
    partial_counts = []
    for table in TABLES:
        feed = feeds[table.name]
        table_name = F.lit(table.name).alias("table_name")
        n_null_rows = F.count(null_reason(table.mandatory))
        partial_counts.append(
            feed.agg(
                table_name,
                F.count("*").alias("n_rows"),
                n_null_rows.alias("n_null_rows"),
            )
        )
        if table.has_primary_key:
            partial_counts.append(
                find_key_violations(feed).select(
                    table_name, F.col("n_rows").alias("n_key_rows")
                )
            )
        if table.refers_to:
            fk_violations = [
                find_foreign_key_violations(feeds, table, column).select("row_id")
                for column in table.refers_to
            ]
            orphans = (
                union_all(fk_violations).distinct()
                if len(fk_violations) > 1
                else fk_violations[0]
            )
            partial_counts.append(
                orphans.select(table_name, F.lit(1).alias("n_orphan_rows"))
            )
    return (
        union_all(partial_counts)
        .groupBy("table_name")
        .agg(*(F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics))
        .withColumn("passed", F.greatest(*metrics[1:]) == 0)
    )
