"""Schema, table and column metadata from the catalog. No data is scanned, so lookups are fast at any table size.

Statistics come from :meth:`~.catalog.Catalog.keep_statistics` and are null for tables that have not been analyzed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from docintake.operators.frames import create_small_dataframe
from docintake.sources.catalog import Catalog

_TABLE_INFO_SCHEMA = """table_name string, format string, location string, n_bytes bigint, n_rows bigint,
    keys array<struct<name: string, table: string, column: string, refers_to: string>>"""
_COLUMN_STATS_SCHEMA = "table_name string, column_name string, n_rows bigint, n_nulls bigint, min_key bigint, max_key bigint"


def _extract_int(pattern: str, text: str | None) -> int | None:
    match = re.search(pattern, text or "")
    return match and int(match[1])


def _size(details: dict[str, str], unit: str) -> int | None:
    return _extract_int(rf"(\d+) {unit}", details.get("Statistics"))


def describe_schema(catalog: Catalog) -> DataFrame:
    """Return the schema's name, location and owner as rows of ``info_name`` and ``info_value``."""
    return catalog.spark.sql(f"DESCRIBE SCHEMA EXTENDED {catalog.schema}")


def describe_tables(catalog: Catalog) -> DataFrame:
    """Return one row per table with its ``format``, ``location``, ``n_bytes``, ``n_rows`` and declared ``keys``."""

    def describe_table(table: str) -> tuple:
        details = catalog.details(table)
        sizes = _size(details, "bytes"), _size(details, "rows")
        return (
            table,
            details.get("Provider"),
            details.get("Location"),
            *sizes,
            catalog.keys(table),
        )

    return create_small_dataframe(
        catalog.spark, map(describe_table, catalog.tables()), _TABLE_INFO_SCHEMA
    )


def column_statistics(catalog: Catalog) -> DataFrame:
    """Return each column's ``n_nulls``, its table's ``n_rows`` and, for bigints, ``min_key`` and ``max_key``."""
    rows = []
    for table in catalog.tables():
        n_rows = _size(catalog.details(table), "rows")
        for column, data_type in catalog.read(table).dtypes:
            stats = dict(
                catalog.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {catalog.name(table)} `{column}`"
                ).collect()
            )
            stat_names = (
                ("num_nulls", "min", "max")
                if data_type == "bigint"
                else ("num_nulls", None, None)
            )
            rows.append(
                (
                    table,
                    column,
                    n_rows,
                    *(_extract_int(r"(-?\d+)", stats.get(name)) for name in stat_names),
                )
            )
    return create_small_dataframe(catalog.spark, rows, _COLUMN_STATS_SCHEMA)
