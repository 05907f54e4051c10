"""Derive rows, columns and cells from the bounding boxes of a structure model.

A model has a fixed number of prediction slots, so each table has few distinct boxes regardless of
corpus size. Boxes are deduplicated before the shuffle and aggregated into one row per table, and
all geometry is then computed with array expressions on that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import bands
from docintake.functions.arrays import apply
from docintake.functions.bands import COLUMN, ROW, BandKind
from docintake.functions.boxes import (
    EDGES,
    cast_to_ints,
    edges_sql,
    has_label_sql,
    label_name,
    pixel_box,
)
from docintake.settings import DEFAULTS, ExtractionSettings

TABLE_KEY = ("image_id", "table_idx")


def _has_label(name: str, settings: ExtractionSettings) -> Column:
    return F.expr(has_label_sql("label_id", name, settings.structure_labels))


def _is_band(settings: ExtractionSettings) -> Column:
    return _has_label(ROW.label, settings) | _has_label(COLUMN.label, settings)


def band_arrays(
    boxes: Column, settings: ExtractionSettings = DEFAULTS
) -> dict[str, Column]:
    """Build the sorted ``row_bands`` and ``column_bands`` arrays from one table's ``boxes``."""

    def build_bands(kind: BandKind) -> Column:
        ordered = bands.sorted_bands(
            boxes, kind, settings.structure_labels, settings.band_growth
        )
        return (
            bands.deduplicate_bands(ordered, kind)
            if settings.drop_doubled_bands
            else ordered
        )

    return {"row_bands": build_bands(ROW), "column_bands": build_bands(COLUMN)}


def aggregate_table_bands(
    structure: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Return one row per table that has at least one band, with its ``row_bands`` and ``column_bands``."""
    return (
        structure.filter(
            _is_band(settings) & (F.col("score") > settings.structure_threshold)
        )
        .groupBy(*table_key)
        .agg(F.collect_set(F.struct("det_idx", "label_id", *EDGES)).alias("boxes"))
        .withColumns(band_arrays(F.col("boxes"), settings))
        .drop("boxes")
    )


def explode_bands(tables: DataFrame) -> DataFrame:
    """Return one row per band, with a zero-based ``band_idx`` per table and ``kind``.

    ``coordinate`` is the edge used to detect duplicate bands.
    """

    def index_bands(column: str, kind: BandKind) -> Column:
        lambda_sql = f"""bands -> transform(bands, (band, at) -> struct(
            band.det_idx AS det_idx, '{kind.name}' AS kind, '{kind.label}' AS label,
            at AS band_idx, at = 0 AS is_first, at = size(bands) - 1 AS is_last,
            band.{kind.telling_edge} AS coordinate, {edges_sql("band")}
        ))"""
        return apply(lambda_sql, column)

    all_bands = F.concat(
        index_bands("row_bands", ROW), index_bands("column_bands", COLUMN)
    )
    return tables.select("*", F.inline(all_bands)).drop("row_bands", "column_bands")


def _explode_grid(tables: DataFrame, settings: ExtractionSettings) -> DataFrame:
    """Explode rows and then columns, so a table's cells are never held in a single value."""
    spans = bands.column_spans(F.col("column_bands"), settings.padding.left)
    rows = F.posexplode(bands.row_boxes(F.col("row_bands"))).alias("row_idx", "band")
    width = F.col("band.xmax") - F.col("band.xmin")
    height = F.col("band.ymax") - F.col("band.ymin")
    x0 = F.col("span.x0")
    x1 = F.coalesce("span.x1", width)
    return (
        tables.withColumn("column_bands", spans)
        .select("*", rows)
        .select("*", F.posexplode("column_bands").alias("col_idx", "span"))
        .withColumns(
            {
                "x0": x0,
                "x1": x1,
                "height": height,
                "is_empty": F.least(x1 - x0, width, height) <= 0,
            }
        )
        .drop("row_bands", "column_bands", "span")
    )


def explode_cells(
    tables: DataFrame, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Return one row per cell, with ``x0``, ``x1`` and ``height`` relative to its row's crop."""
    int_cols = ("x0", "x1", "height")
    return (
        _explode_grid(tables, settings)
        .withColumns(dict(zip(int_cols, cast_to_ints(*int_cols))))
        .drop("band")
    )


def locate_cells(
    tables: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Return each non-empty cell's box in page coordinates. ``tables`` must have both a page box and bands."""
    left = F.col("crop.xmin") + F.col("band.xmin") - settings.padding.left
    top = F.col("crop.ymin") + F.col("band.ymin") - settings.padding.top
    return (
        _explode_grid(
            tables.withColumn(
                "crop", pixel_box(F.struct(*EDGES), settings.table_growth)
            ),
            settings,
        )
        .filter(~F.col("is_empty"))
        .withColumns(
            {
                "xmin": left + F.col("x0"),
                "ymin": top,
                "xmax": left + F.col("x1"),
                "ymax": top + F.col("height"),
            }
        )
        .select(*table_key, "row_idx", "col_idx", *cast_to_ints(*EDGES))
    )


def count_boxes(label: str, settings: ExtractionSettings = DEFAULTS) -> Column:
    """Return an aggregate that counts a table's distinct boxes of class ``label`` above the score threshold."""
    is_match = _has_label(label, settings) & (
        F.col("score") > settings.structure_threshold
    )
    return F.size(F.collect_set(F.when(is_match, F.col("det_idx"))))


def class_names(settings: ExtractionSettings = DEFAULTS) -> Column:
    """Return an aggregate of the sorted distinct class names of a table's boxes above the score threshold."""
    name = label_name(F.col("label_id"), settings.structure_labels)
    return F.sort_array(
        F.collect_set(F.when(F.col("score") > settings.structure_threshold, name))
    )


def compute_table_shapes(
    structure: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Compute each table's dimensions, excluding the header row, and count its header and spanning-cell boxes."""
    return structure.groupBy(*table_key).agg(
        count_boxes(COLUMN.label, settings).alias("n_cols"),
        F.greatest(count_boxes(ROW.label, settings) - 1, F.lit(0)).alias("n_rows"),
        count_boxes("table column header", settings).alias("n_header_boxes"),
        count_boxes("table projected row header", settings).alias(
            "n_projected_headers"
        ),
        count_boxes("table spanning cell", settings).alias("n_spanning_cells"),
    )


def sweep_thresholds(
    structure: DataFrame,
    percents: Sequence[int],
    settings: ExtractionSettings = DEFAULTS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """For each threshold, count non-empty grids, their cells, and tables whose shape differs from the baseline.

    The baseline threshold comes from ``settings``. All thresholds are evaluated in one pass.
    """

    def collect_scores(kind: BandKind) -> Column:
        return F.collect_set(
            F.when(_has_label(kind.label, settings), F.struct("det_idx", "score"))
        ).score

    def get_shape(threshold: Column) -> Column:
        return F.struct(
            F.size(F.filter("row_scores", lambda score: score > threshold))
            .cast("long")
            .alias("down"),
            F.size(F.filter("column_scores", lambda score: score > threshold))
            .cast("long")
            .alias("across"),
        )

    def compute_totals(idx: int, percent: int) -> Column:
        shape = F.col("shapes")[idx]
        return F.struct(
            F.lit(percent).alias("threshold_pct"),
            F.count_if(shape.down * shape.across > 0).alias("n_tables"),
            F.coalesce(F.sum(shape.down * shape.across), F.lit(0)).alias("n_cells"),
            F.count_if(shape != F.col("usual")).alias("n_changed"),
        )

    baseline = settings.structure_threshold
    thresholds = [percent / 100 for percent in percents]
    return (
        structure.filter(_is_band(settings))
        .filter(F.col("score") > min(baseline, *thresholds))
        .groupBy(*table_key)
        .agg(
            collect_scores(ROW).alias("row_scores"),
            collect_scores(COLUMN).alias("column_scores"),
        )
        .select(
            F.transform(F.lit(thresholds), get_shape).alias("shapes"),
            get_shape(F.lit(baseline)).alias("usual"),
        )
        .agg(
            F.array(
                *(compute_totals(idx, percent) for idx, percent in enumerate(percents))
            ).alias("totals")
        )
        .select(F.inline("totals"))
    )
