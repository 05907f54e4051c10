"""Image processing jobs for scanned pages.

By default, they use the stub models, which read ruled tables in one fixed font. For pretrained
networks, see :mod:`docintake.plans.pretrained`. Pages that cannot be decoded are counted, logged and
quarantined with their error in the new folder ``rejects``, which defaults to a path under the shared folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions.boxes import EDGES, cast_to_ints, pixel_box
from docintake.functions.paths import SCANS_FOLDER
from docintake.models import stored
from docintake.models.generative import GenerativeReader
from docintake.models.glyphs import GlyphReader
from docintake.models.interfaces import CellReader, Detector, EncoderDecoder
from docintake.models.ruled import InkRegionDetector, RuleLineStructureDetector
from docintake.operators import (
    detections,
    extraction,
    grid,
    images,
    overlays,
    string_tables,
)
from docintake.operators.arrow_stages import small_arrow_batches
from docintake.operators.grid import TABLE_KEY
from docintake.operators.rejects import write_rejects, set_aside
from docintake.operators.skew import repartition_small_input
from docintake.pixels.rasters import Margins
from docintake.session import new_temp_path, write_and_read
from docintake.settings import DEFAULTS, ExtractionSettings
from docintake.sources.tables import read_table


def is_page() -> Column:
    """Return a predicate that matches scanned pages in ``image_files``."""
    return F.col("path").startswith(SCANS_FOLDER)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``image_id`` and encoded ``content`` of every scanned page."""
    return repartition_small_input(
        read_table(spark, data_dir, "image_files")
        .filter(is_page())
        .select("image_id", "content")
    )


def _recognize_table_structures(
    spark: SparkSession, data_dir: str, model: Detector | None = None
) -> DataFrame:
    tables = extraction.detect_tables(_read_pages(spark, data_dir), InkRegionDetector())
    return extraction.recognize_structure(
        tables, model or RuleLineStructureDetector(DEFAULTS.padding)
    )


def _load_font(spark: SparkSession, data_dir: str) -> list[tuple[str, list[float]]]:
    return stored.load_font(read_table(spark, data_dir, "model_tokens"))


def _crop_stored_tables(
    spark: SparkSession,
    data_dir: str,
    settings: ExtractionSettings = DEFAULTS,
    *,
    with_bands: bool = False,
) -> DataFrame:
    """Crop each stored table detection from its page."""
    tables = detections.decode_detections(
        read_table(spark, data_dir, "page_predictions")
    ).select(*TABLE_KEY, *EDGES)
    if with_bands:
        tables = tables.join(
            grid.aggregate_table_bands(read_table(spark, data_dir, "structure_boxes")),
            list(TABLE_KEY),
        )
    return extraction.add_table_crops(
        tables, read_table(spark, data_dir, "image_files"), settings
    )


def _select_pixel_box(boxes: DataFrame, *key: str) -> DataFrame:
    rounded_boxes = boxes.withColumn("box", pixel_box(F.struct(*EDGES)))
    return rounded_boxes.select(*key, *cast_to_ints(*(f"box.{edge}" for edge in EDGES)))


def _summarise_crops(crops: DataFrame, rejects: str | None, *key: str) -> DataFrame:
    return set_aside(
        crops.select(
            *TABLE_KEY, *key, "width", "height", "ink_pixels", "rgb_sha256", "error"
        ),
        rejects,
    )


def _explode_cell_texts(grids: DataFrame, rejects: str | None) -> DataFrame:
    return extraction.explode_texts(
        set_aside(grids.select(*TABLE_KEY, "n_cols", "texts", "error"), rejects)
    )


def prepare_images(
    spark: SparkSession,
    data_dir: str,
    size: int = images.DETECTION_SIZE,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Return the dimensions and channel statistics of the table detector's input tensor for each page."""
    return set_aside(
        images.prepare_images(_read_pages(spark, data_dir), size, with_tensor=False),
        rejects,
    )


def detect_tables(
    spark: SparkSession,
    data_dir: str,
    detector: Detector | None = None,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Detect the tables on each page and return their bounding boxes."""
    tables = extraction.detect_tables(
        _read_pages(spark, data_dir), detector or InkRegionDetector()
    )
    return set_aside(_select_pixel_box(tables, *TABLE_KEY, "error"), rejects)


def recognize_structure(
    spark: SparkSession,
    data_dir: str,
    model: Detector | None = None,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Return the row and column bands of each detected table, in coordinates relative to its padded crop."""
    tables = _recognize_table_structures(spark, data_dir, model).select(
        *TABLE_KEY, "row_bands", "column_bands", "error"
    )
    return _select_pixel_box(
        grid.explode_bands(set_aside(tables, rejects)), *TABLE_KEY, "kind", "band_idx"
    )


def ocr_cells(
    spark: SparkSession,
    data_dir: str,
    reader: CellReader | None = None,
    blacklist: str = DEFAULTS.blacklist,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Return the raw OCR text of every cell, including headers."""
    reader = reader or GlyphReader(_load_font(spark, data_dir))
    settings = ExtractionSettings(blacklist=blacklist)
    return _explode_cell_texts(
        extraction.read_cells(
            _recognize_table_structures(spark, data_dir), reader, settings
        ),
        rejects,
    )


def extract_tables(
    spark: SparkSession,
    data_dir: str,
    models: tuple[Detector, Detector, CellReader] | None = None,
    settings: ExtractionSettings = DEFAULTS,
    *,
    with_scores: bool = False,
    rejects: str | None = None,
) -> DataFrame:
    """Extract each page's tables as strings: detect, crop, pad, recognize structure, OCR, name columns and clean.

    ``models`` are the table detector, the structure model and the cell reader. ``with_scores`` adds
    the detector's ``table_label`` and ``table_score`` for each table.
    """
    models = models or stored.load_table_models(
        read_table(spark, data_dir, "model_tokens"), settings.padding
    )
    tables = set_aside(
        extraction.extract_tables(_read_pages(spark, data_dir), *models, settings),
        rejects,
    )
    return tables if with_scores else tables.drop("table_label", "table_score")


def crop_tables_with_margin(
    spark: SparkSession, data_dir: str, margin: int = 3, *, rejects: str | None = None
) -> DataFrame:
    """Crop stored detections with ``margin`` extra pixels per side; return dimensions, ink pixel count and digest."""
    settings = ExtractionSettings(
        table_growth=Margins(margin, margin, margin, margin), padding=Margins()
    )
    crops = extraction.crop_tables(
        _crop_stored_tables(spark, data_dir, settings), settings, with_rgb=False
    )
    return _summarise_crops(crops, rejects)


def pad_table_crops(
    spark: SparkSession, data_dir: str, *, rejects: str | None = None
) -> DataFrame:
    """Pad stored detections with white for the structure model; return dimensions, ink pixel count and digest."""
    return _summarise_crops(
        extraction.crop_tables(_crop_stored_tables(spark, data_dir), with_rgb=False),
        rejects,
    )


def crop_cells(
    spark: SparkSession, data_dir: str, *, rejects: str | None = None
) -> DataFrame:
    """Crop cells using the stored detections and structure boxes; return dimensions, ink pixel count and digest."""
    cells = extraction.crop_cells(
        _crop_stored_tables(spark, data_dir, with_bands=True), with_rgb=False
    )
    return _summarise_crops(cells, rejects, "row_idx", "col_idx")


def draw_detection_overlays(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    settings: ExtractionSettings = DEFAULTS,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Draw bounding boxes on each page and padded table crop, write the images to the new ``table``, and list them."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("image_files", "page_predictions", "structure_boxes")
    )
    rendered_overlays = overlays.draw_overlays(*inputs, settings)
    with small_arrow_batches(spark):
        stored_overlays = write_and_read(
            rendered_overlays,
            table or new_temp_path(spark, "overlays"),
            compression="zstd",
        )
    write_rejects(
        stored_overlays.dropna(subset="error").select("image_id", "error"), rejects
    )
    valid_overlays = stored_overlays.filter("error IS NULL AND coalesce(piece, 0) = 0")
    return valid_overlays.select(
        *TABLE_KEY, "width", "height", F.size("captions").alias("n_boxes"), "rgb_sha256"
    )


def compare_ocr_engines(
    spark: SparkSession,
    data_dir: str,
    reader: CellReader | None = None,
    settings: ExtractionSettings = DEFAULTS,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Measure, per table, how much the stored OCR text differs from the output of ``reader`` on the same cells."""
    if reader is None:
        # A small black margin is enough: the stub reader never resizes and detects no text in solid black.
        reader = GlyphReader(_load_font(spark, data_dir))
        settings = replace(settings, black_margin=64)
    tables = _crop_stored_tables(spark, data_dir, settings, with_bands=True)
    candidate_texts = _explode_cell_texts(
        extraction.read_cells(tables, reader, settings), rejects
    )
    return string_tables.compare_cell_texts(
        candidate_texts,
        string_tables.build_cell_texts(read_table(spark, data_dir, "ocr_tokens")),
    )


def compare_table_detectors(
    spark: SparkSession, data_dir: str, *, rejects: str | None = None
) -> DataFrame:
    """Measure, per table, the overlap between the ``stored`` detections and those computed from the ``pixels``."""
    stored_tables = (
        read_table(spark, data_dir, "page_predictions")
        .dropna(subset=["logits", "boxes"])
        .select("image_id", detections.decode_stored_detections().alias("stored"))
        .dropDuplicates(["image_id"])
    )
    detected_tables = set_aside(
        extraction.find_tables(_read_pages(spark, data_dir), InkRegionDetector()),
        rejects,
    ).select(
        "image_id",
        F.transform("tables", lambda table: pixel_box(table)).alias("pixels"),
    )
    return detections.match_detections(
        detected_tables.join(stored_tables, "image_id"), "stored", "pixels"
    )


def ocr_cells_generative(
    spark: SparkSession,
    data_dir: str,
    model: EncoderDecoder,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Use the encoder-decoder ``model`` to return one string per cell of the stored detections and structure boxes."""
    tables = _crop_stored_tables(spark, data_dir, with_bands=True)
    return _explode_cell_texts(
        extraction.read_cells(tables, GenerativeReader(model)), rejects
    )
