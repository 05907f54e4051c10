"""Jobs that build tables from stored model output (detections, structure boxes, OCR tokens) without reading images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions.boxes import EDGES
from docintake.operators import detections, grid, spans, stacking, string_tables
from docintake.operators.grid import TABLE_KEY
from docintake.operators.rejects import write_rejects
from docintake.pixels.rasters import Margins
from docintake.session import materialize, new_temp_path, write_and_read
from docintake.settings import DEFAULTS, ExtractionSettings
from docintake.sources.exports import FileExport
from docintake.sources.tables import read_table

INVOICE_HEADERS = ("Item", "Qty", "Unit price", "Amount")


def _read_bands(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    return grid.aggregate_table_bands(
        read_table(spark, data_dir, "structure_boxes"), settings
    )


def _read_ocr_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ocr_tokens")


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_tables.rebuild_headers(
        read_table(spark, data_dir, "structure_boxes"),
        _read_ocr_tokens(spark, data_dir),
    )


def decode_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw detector output into scored table bounding boxes in page pixel coordinates."""
    return detections.decode_detections(read_table(spark, data_dir, "page_predictions"))


def index_bands(
    spark: SparkSession,
    data_dir: str,
    growth: int = 3,
    threshold: float = DEFAULTS.structure_threshold,
) -> DataFrame:
    """Return the row and column boxes, indexed in reading order and padded at the top and bottom."""
    settings = ExtractionSettings(
        structure_threshold=threshold, band_growth=Margins(top=growth, bottom=growth)
    )
    bands = grid.explode_bands(_read_bands(spark, data_dir, settings))
    return bands.select(
        *TABLE_KEY, "det_idx", "label", "band_idx", "is_first", "is_last", *EDGES
    )


def dedupe_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column boxes after dropping near-duplicate, empty and inverted ones."""
    bands = grid.explode_bands(
        _read_bands(spark, data_dir, ExtractionSettings(drop_doubled_bands=True))
    )
    return bands.select(*TABLE_KEY, "det_idx", "kind", "band_idx", "coordinate")


def cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's coordinates relative to its row crop."""
    return grid.explode_cells(_read_bands(spark, data_dir))


def locate_cells_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's page coordinates, so that a reviewer can trace a value back to its source."""
    return grid.locate_cells(
        decode_detections(spark, data_dir).join(
            _read_bands(spark, data_dir), list(TABLE_KEY)
        )
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's dimensions and its counts of header, section and merged-cell boxes."""
    return grid.compute_table_shapes(read_table(spark, data_dir, "structure_boxes"))


def structure_threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Report how the extracted tables would change at each structure threshold in ``percents``."""
    return grid.sweep_thresholds(
        read_table(spark, data_dir, "structure_boxes"), percents
    )


def assemble_cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each cell's OCR tokens, returning the text with and without noise characters."""
    return string_tables.build_cell_texts(_read_ocr_tokens(spark, data_dir))


def uniquify_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate duplicate column names with letter- and number-suffixed variants, and flag remaining collisions."""
    return string_tables.add_header_suffixes(_read_ocr_tokens(spark, data_dir))


def rebuild_tables(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Rebuild string tables from stored structure boxes and OCR tokens."""
    structure_boxes = read_table(spark, data_dir, "structure_boxes")
    return string_tables.rebuild_tables(
        structure_boxes, _read_ocr_tokens(spark, data_dir), settings
    )


def label_cells(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> DataFrame:
    """Return all tables in long format, one row per body cell with its column name. ``only`` filters by column name."""
    return string_tables.rebuild_cells(
        _headers(spark, data_dir), _read_ocr_tokens(spark, data_dir), only
    )


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tables, replacing blank or very short headers with the first body row."""
    tables = rebuild_tables(
        spark, data_dir, ExtractionSettings(promote_short_headers=True)
    )
    return tables.select(*TABLE_KEY, "promoted", "n_rows", "headers", "body_rows")


def widen_tables(
    spark: SparkSession, data_dir: str, headers: Sequence[str] = INVOICE_HEADERS
) -> DataFrame:
    """Pivot all tables with the given ``headers`` into one wide table."""
    return string_tables.pivot_tables(
        _headers(spark, data_dir), _read_ocr_tokens(spark, data_dir), headers
    )


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables, pages and body rows for each distinct list of headers."""
    return string_tables.count_layouts(_headers(spark, data_dir))


def resolve_spanning_cells(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Annotate each cell with its row's role and the anchor cell, spans and text of the merged cell it belongs to."""
    cells = spans.assign_cells(read_table(spark, data_dir, "structure_boxes"), settings)
    return spans.resolve_spans(cells, assemble_cell_text(spark, data_dir))


def union_similar_tables(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[Sequence[str]] | None = None,
    costs: stacking.AlignmentCosts = stacking.AlignmentCosts(),
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Align each table to the closest header layout in ``targets`` and union the body rows.

    ``targets`` defaults to the layouts used by at least 2% of the tables. Unmatched tables are
    recorded in ``rejects``, a new folder that is under the shared folder by default.
    """
    tables = materialize(rebuild_tables(spark, data_dir))
    stacked = stacking.stack_tables(
        tables,
        stacking.find_common_layouts(tables) if targets is None else targets,
        costs,
    )
    write_rejects(stacked.unmatched, rejects)
    return stacked.rows


def triage_extracted_tables(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.8,
    folder: str | None = None,
    settings: ExtractionSettings = DEFAULTS,
) -> DataFrame:
    """Write each table to ``released`` or ``review`` under the new ``folder``, and return a summary of both sets.

    A table is routed to ``review`` if it is rotated, scores below ``min_score``, or has no text in its body.
    """
    folder = folder or new_temp_path(spark, "triage")
    key_columns = list(TABLE_KEY)
    detected_tables = detections.decode_detections(
        read_table(spark, data_dir, "page_predictions"), settings
    )
    structure_boxes = read_table(spark, data_dir, "structure_boxes")
    tables = (
        detected_tables.selectExpr(
            *key_columns, "label AS table_label", "score AS table_score"
        )
        .join(
            structure_boxes.groupBy(*key_columns).agg(
                grid.class_names(settings).alias("classes")
            ),
            key_columns,
            "left",
        )
        .join(rebuild_tables(spark, data_dir, settings), key_columns, "left")
        .withColumn("classes", F.coalesce("classes", F.array()))
    )
    triaged_tables = materialize(string_tables.triage_tables(tables, min_score))
    is_released = F.col("verdict") == "released"
    released_tables = write_and_read(
        triaged_tables.filter(is_released), f"{folder}/released"
    )
    review_tables = write_and_read(
        triaged_tables.filter(~is_released), f"{folder}/review"
    )
    return released_tables.union(review_tables).selectExpr(
        *key_columns,
        "table_label AS label",
        "table_score AS score",
        "classes",
        "n_cells",
        "n_filled",
        "verdict",
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one CSV file per table and a manifest under ``folder``, then read back and return the CSV contents."""
    export = FileExport(spark, folder or new_temp_path(spark, "csv"))
    string_tables.export_csv(
        rebuild_tables(spark, data_dir), export.folder, manifest=export.manifest_folder
    )
    return export.read().select(*TABLE_KEY, F.decode("content", "UTF-8").alias("csv"))
