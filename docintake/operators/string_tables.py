"""Extracted tables as strings: one row per table with ``headers`` and ``body_rows``, plus derived views.

Column names come from the data, so they are stored as values rather than in the schema. A row never holds more
than the cells of one table's grid, and the long and wide formats are built without collecting a table into one row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import cell_text, paths
from docintake.functions.arrays import (
    apply,
    sparse_to_dense,
    occurrences,
    group_consecutive,
)
from docintake.functions.bands import COLUMN, ROW
from docintake.operators.detections import PAGE_KEY
from docintake.operators.frames import union_all
from docintake.operators.grid import TABLE_KEY, count_boxes
from docintake.operators.skew import join_lookup
from docintake.session import materialize, new_temp_path
from docintake.settings import DEFAULTS, ExtractionSettings
from docintake.sources.exports import FileExport

# A header row with a median name length below this is probably not the real header.
SHORT_HEADER_LENGTH = 6


def collect_distinct_tokens() -> Column:
    """Aggregate a cell's distinct tokens into a sorted ``struct<token_idx, text>`` array, deduplicating before the shuffle."""
    return F.sort_array(F.collect_set(F.struct("token_idx", "text")))


def build_cell_texts(
    tokens: DataFrame, table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Aggregate OCR ``tokens`` into one row per cell, with ``text`` and ``clean_text`` (noise removed in body rows)."""
    cell_key = [*table_key, "row_idx", "col_idx"]
    text = F.col("text")
    return (
        tokens.groupBy(*cell_key)
        .agg(collect_distinct_tokens().alias("tokens"))
        .withColumns(
            {
                "text": cell_text.join_tokens(F.col("tokens.text")),
                "n_tokens": F.size("tokens"),
            }
        )
        .select(
            *cell_key,
            text,
            F.when(F.col("row_idx") == 0, text)
            .otherwise(cell_text.remove_noise(text))
            .alias("clean_text"),
            "n_tokens",
        )
    )


def _collect_cells() -> Column:
    """Aggregate a group's tokens into an array of ``struct<row_idx, col_idx, text>`` cells in reading order."""

    def build_cell(cell_tokens: Column) -> Column:
        position_cols = (
            cell_tokens[0][name].alias(name) for name in ("row_idx", "col_idx")
        )
        return F.struct(
            *position_cols, cell_text.join_tokens(cell_tokens.text).alias("text")
        )

    token = F.when(
        F.isnotnull("token_idx"), F.struct("row_idx", "col_idx", "token_idx", "text")
    )
    return F.transform(
        group_consecutive(F.sort_array(F.collect_set(token)), "row_idx", "col_idx"),
        build_cell,
    ).alias("cells")


def compare_cell_texts(
    cells: DataFrame, other: DataFrame, table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """For each table in ``cells``, count the cells whose ``text`` matches ``other`` and compute the normalized edit distance.

    Cells missing from ``other`` are treated as empty strings.
    """
    cell_key = [*table_key, "row_idx", "col_idx"]
    other_text = F.coalesce("other_text", F.lit(""))
    total_edits = F.sum(F.levenshtein("text", other_text))
    max_edits = F.sum(F.greatest(F.length("text"), F.length(other_text)))
    return (
        cells.join(
            other.select(*cell_key, F.col("text").alias("other_text")), cell_key, "left"
        )
        .groupBy(*table_key)
        .agg(
            F.count("*").alias("n_cells"),
            F.count_if(F.col("text") == other_text).alias("n_equal"),
            F.coalesce(F.try_divide(total_edits, max_edits), F.lit(0.0)).alias(
                "edit_share"
            ),
        )
    )


def assemble_tables(grids: DataFrame, promote_short_headers: bool = False) -> DataFrame:
    """Reshape ``texts``, the row-major cells of an ``n_bands`` by ``n_cols`` grid, into a table.

    The top row becomes ``headers``, with duplicate names suffixed. The remaining ``n_rows`` rows become
    ``body_rows``, with noise characters removed. With ``promote_short_headers``, a top row of blank or
    very short names is replaced by the next row, and ``promoted`` flags the affected tables.
    """
    n_cols = F.col("n_cols")
    n_bands = F.col("n_bands")
    split_rows_sql = "texts -> transform(array_repeat(0, n_bands), (_, above) -> slice(texts, above * n_cols + 1, n_cols))"
    grids = grids.withColumn("_rows", apply(split_rows_sql, "texts"))
    rows = F.col("_rows")
    top_row = F.coalesce(F.get(rows, 0), F.array().cast("array<string>"))
    body_rows = F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0)))
    headers = cell_text.suffix_duplicate_names(top_row)

    if promote_short_headers:
        is_blank_or_short = F.forall(top_row, lambda name: name == "") | (
            cell_text.median_length(headers) < SHORT_HEADER_LENGTH
        )
        grids = grids.withColumn(
            "promoted", (n_cols > 0) & (n_bands > 1) & is_blank_or_short
        )
        grids = grids.withColumn(
            "_rows", F.when(F.col("promoted"), body_rows).otherwise(rows)
        )

    return grids.withColumns(
        {
            "n_rows": F.size(body_rows),
            "headers": headers,
            "body_rows": F.transform(
                body_rows, lambda row: F.transform(row, cell_text.remove_noise)
            ),
        }
    ).drop("texts", "n_bands", "_rows")


def _build_grids(
    structure: DataFrame,
    tokens: DataFrame,
    settings: ExtractionSettings,
    table_key: Sequence[str],
) -> DataFrame:
    """Return each table's ``n_cols``, ``n_bands`` and ``cells``. Tokens outside the grid are dropped before aggregation."""
    box_counts = count_boxes(COLUMN.label, settings).alias("n_cols"), count_boxes(
        ROW.label, settings
    ).alias("n_bands")
    grid_sizes = materialize(structure.groupBy(*table_key).agg(*box_counts))
    cell_tokens = tokens.select(*table_key, "row_idx", "col_idx", "token_idx", "text")
    with_grid_sizes = join_lookup(
        cell_tokens,
        grid_sizes,
        table_key,
        "inner",
        spread_by=["row_idx", "col_idx", "token_idx"],
    )
    in_bounds_tokens = with_grid_sizes.filter(
        "row_idx BETWEEN 0 AND n_bands - 1 AND col_idx BETWEEN 0 AND n_cols - 1"
    )
    size_aggs = (F.max(name).alias(name) for name in ("n_cols", "n_bands"))
    return (
        union_all([in_bounds_tokens, grid_sizes])
        .groupBy(*table_key)
        .agg(*size_aggs, _collect_cells())
    )


def _dense_cell_texts(n_bands: Column) -> Column:
    indexed_cells_sql = "transform(cells, cell -> struct(cell.row_idx * n_cols + cell.col_idx AS place, cell.text AS text))"
    return sparse_to_dense(F.expr(indexed_cells_sql), n_bands * F.col("n_cols"))


def rebuild_tables(
    structure: DataFrame,
    tokens: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Assemble tables from stored structure boxes and OCR tokens, without running any model.

    The boxes define the grid: tokens outside it are ignored, and cells without tokens are empty.
    """
    grids = _build_grids(structure, tokens, settings, table_key).withColumn(
        "texts", _dense_cell_texts(F.col("n_bands"))
    )
    return assemble_tables(grids.drop("cells"), settings.promote_short_headers)


def rebuild_headers(
    structure: DataFrame,
    tokens: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Compute the ``headers`` and ``n_rows`` of :func:`rebuild_tables` using only the top row's tokens."""
    headers = cell_text.suffix_duplicate_names(
        _dense_cell_texts(F.least("n_bands", F.lit(1)))
    ).alias("headers")
    grids = _build_grids(structure, tokens.filter("row_idx = 0"), settings, table_key)
    return grids.select(
        *table_key, headers, F.greatest(F.col("n_bands") - 1, F.lit(0)).alias("n_rows")
    )


def rebuild_cells(
    headers: DataFrame,
    tokens: DataFrame,
    header_name: str | None = None,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Build the long format of :func:`explode_body_cells`, cell by cell, for the tables from :func:`rebuild_headers`.

    If ``header_name`` is given, only columns with that header are built.
    """
    columns = headers.select(
        *table_key, "n_rows", F.posexplode("headers").alias("col_idx", "header")
    )
    body_tokens = tokens.filter("row_idx > 0").select(
        *table_key, "row_idx", "col_idx", "token_idx", "text"
    )
    if header_name is not None:
        columns = materialize(columns.filter(F.col("header") == header_name))
        body_tokens = join_lookup(
            body_tokens,
            columns,
            [*table_key, "col_idx"],
            "left_semi",
            spread_by=["row_idx", "token_idx"],
        )
    cell_key = [*table_key, "row_idx", "col_idx"]
    grid_cells = columns.withColumn(
        "row_idx", F.explode(F.expr("if(n_rows > 0, sequence(1, n_rows), NULL)"))
    )
    texts = body_tokens.groupBy(*cell_key).agg(
        cell_text.join_tokens(collect_distinct_tokens().text).alias("text")
    )
    value = F.coalesce(cell_text.remove_noise(F.col("text")), F.lit("")).alias("value")
    return grid_cells.join(texts, cell_key, "left").select(*cell_key, "header", value)


def count_cells(tables: DataFrame) -> DataFrame:
    """Add the number of body cells as ``n_cells`` and the number of non-empty ones as ``n_filled``."""
    cells = F.flatten("body_rows")
    counts = {
        "n_cells": F.array_size(cells),
        "n_filled": F.array_size(F.array_remove(cells, "")),
    }
    return tables.withColumns(
        {
            name: F.coalesce(count, F.lit(0)).cast("long")
            for name, count in counts.items()
        }
    )


def triage_tables(tables: DataFrame, min_score: float) -> DataFrame:
    """Add cell counts and a ``verdict`` to tables that have the detector's ``table_label`` and ``table_score``.

    The verdict is the first match among ``rotated``, ``doubtful`` (below ``min_score``), ``empty`` and ``released``.
    """
    verdict = (
        F.when(F.col("table_label") == "table rotated", "rotated")
        .when(F.col("table_score") < min_score, "doubtful")
        .when(F.col("n_filled") == 0, "empty")
    )
    return count_cells(tables).withColumn("verdict", verdict.otherwise("released"))


def explode_body_cells(
    tables: DataFrame, table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Explode tables to long format: one row per body cell, with its column's ``header``. ``row_idx`` starts at 1."""
    flatten_cells_sql = """(names, body) -> flatten(transform(body, (texts, above) -> transform(texts, (text, at) ->
        struct(above + 1 AS row_idx, at AS col_idx, names[at] AS header, text AS value)
    )))"""
    return tables.select(
        *table_key, F.inline(apply(flatten_cells_sql, "headers", "body_rows"))
    )


def add_header_suffixes(
    tokens: DataFrame, table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Return each header cell with letter- and number-suffixed names. ``collides`` flags names still ambiguous to Spark."""
    top_rows = tokens.filter("row_idx = 0").groupBy(*table_key).agg(_collect_cells())
    header_rows = top_rows.select(
        *table_key, "cells.col_idx", F.col("cells.text").alias("header")
    )
    suffixed = header_rows.withColumns(
        {
            "lettered": cell_text.suffix_duplicate_names(
                F.col("header"), cell_text.letter_suffix
            ),
            "numbered": cell_text.suffix_duplicate_names(
                F.col("header"), cell_text.number_suffix
            ),
        }
    ).withColumn(
        "collides",
        F.transform(
            occurrences(F.transform("lettered", F.lower)),
            lambda occurrence: occurrence.total > 1,
        ),
    )
    return suffixed.select(
        *table_key,
        F.inline(F.arrays_zip("col_idx", "header", "lettered", "numbered", "collides")),
    )


def column_names(headers: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """Convert ``headers`` to unique snake_case column names, e.g. ``Unit price`` to ``unit_price``."""
    names: list[str] = []
    for col_idx, header in enumerate(headers):
        name = re.sub(r"\W+", "_", header.lower()).strip("_") or "column"
        while name in names or name in taken:
            name = f"{name}_{col_idx}"
        names.append(name)
    return names


def pivot_tables(
    tables: DataFrame,
    tokens: DataFrame,
    headers: Sequence[str],
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Pivot the ``tables`` from :func:`rebuild_headers` that have exactly these ``headers`` to one column per header."""
    names = column_names(headers, taken=[*table_key, "row_idx"])
    row_key = [*table_key, "row_idx"]
    matching_tables = materialize(
        _filter_nonempty_headers(tables)
        .filter(F.col("headers") == F.lit(list(headers)))
        .drop("headers")
    )
    body_tokens = tokens.filter("row_idx > 0").select(
        *row_key, "col_idx", "token_idx", "text"
    )
    matching_tokens = join_lookup(
        body_tokens,
        matching_tables,
        table_key,
        "left_semi",
        spread_by=["row_idx", "col_idx", "token_idx"],
    )
    cells = rebuild_cells(
        matching_tables.withColumn("headers", F.lit(list(headers))),
        matching_tokens,
        table_key=table_key,
    )
    pivot_aggs = (
        F.max(F.when(F.col("col_idx") == col_idx, F.col("value"))).alias(name)
        for col_idx, name in enumerate(names)
    )
    return cells.groupBy(*row_key).agg(*pivot_aggs)


def _filter_nonempty_headers(tables: DataFrame) -> DataFrame:
    # With a plain filter, predicate pushdown would duplicate the entire expression that builds the headers.
    return tables.withColumn(
        "headers",
        F.explode(F.filter(F.array("headers"), lambda headers: F.size(headers) > 0)),
    )


def count_layouts(tables: DataFrame, page_key: Sequence[str] = PAGE_KEY) -> DataFrame:
    """Count the tables, pages and body rows for each distinct non-empty list of headers."""
    return (
        _filter_nonempty_headers(tables)
        .groupBy("headers")
        .agg(
            F.count("*").alias("n_tables"),
            F.count_distinct(*page_key).alias("n_pages"),
            F.sum("n_rows").alias("n_body_rows"),
        )
    )


def render_csv_files(
    tables: DataFrame, table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Return the key and UTF-8 encoded CSV ``content`` of each table that has headers."""
    csv_text = cell_text.format_csv(F.col("headers"), F.col("body_rows"))
    return _filter_nonempty_headers(tables).select(
        *table_key, F.encode(csv_text, "UTF-8").alias("content")
    )


def export_csv(
    tables: DataFrame,
    output_dir: str,
    table_key: Sequence[str] = TABLE_KEY,
    manifest: str | None = None,
) -> DataFrame:
    """Write the files from :func:`render_csv_files` under ``output_dir``, named by table key, and return their manifest.

    The manifest lists each file's ``path`` and is published only if all files are written. It goes to the
    ``manifest`` directory, which defaults to a new path under the shared temporary directory.
    """
    key_parts = (
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in table_key
    )
    path = paths.bucketed_path(F.concat(F.concat_ws(",", *key_parts), F.lit(".csv")))
    export = FileExport(
        tables.sparkSession,
        output_dir,
        manifest or new_temp_path(tables.sparkSession, "manifest"),
    )
    return export.publish(render_csv_files(tables, table_key).withColumn("path", path))
