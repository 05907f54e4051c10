"""Table extraction from page images, as a shuffle-free pipeline of stages.

Each page is decoded once, in the stage that crops its tables. Downstream, each table stores its own
lightly compressed pixels in ``crop``. Models run in Python on batches of images; band ordering, cell
geometry and table assembly are Spark expressions between them. Columns that a stage does not use
pass through, as does the single ``error`` row emitted for an undecodable page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions import bands, boxes, cell_text
from docintake.functions.boxes import EDGES
from docintake.models.interfaces import CellReader, Detector, Prediction
from docintake.operators import grid, images
from docintake.operators.arrow_stages import BroadcastModel, batched_udf, expand_rows
from docintake.operators.frames import columns_except
from docintake.operators.skew import (
    fits_broadcast,
    filter_by_ids,
    repartition_small_input,
    materialize_for_broadcast,
)
from docintake.operators.string_tables import assemble_tables
from docintake.pixels.cutouts import Cutout, round_box
from docintake.pixels.decoding import Decoder, Page
from docintake.settings import DEFAULTS, ExtractionSettings

_DETECTION_SCHEMA = "table_label string, table_score double, xmin double, ymin double, xmax double, ymax double"
_CROP_SCHEMA = "format string, crop binary, error string"
_PREDICTION_SCHEMA = (
    "width int, height int, logits array<array<double>>, boxes array<array<double>>"
)
_BAND_COLUMNS = ("row_bands", "column_bands")


def find_tables(
    pages: DataFrame, detector: Detector, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Replace each page's ``content`` with an array of detected ``tables`` and an ``error`` column."""
    detect_pages = _make_page_detector(pages, detector, settings)

    def detect_batch(contents: list[bytes | None]):
        return ([(tables, page.error)] for page, tables in detect_pages(contents))

    schema = f"tables array<struct<{_DETECTION_SCHEMA}>>, error string"
    keep_cols = columns_except(pages, "content")
    return expand_rows(
        pages, detect_batch, ["content"], schema, keep_cols, settings.batch_size
    )


def detect_tables(
    pages: DataFrame, detector: Detector, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Return one row per detected table, with ``table_idx``, ``table_label``, ``table_score``, box and ``crop``."""
    detect_pages = _make_page_detector(pages, detector, settings)
    growth = settings.table_growth

    def iter_table_rows(page: Page, tables: list[tuple]) -> Iterator[tuple]:
        if page.error:
            yield *[None] * 9, page.error
        for table_idx, table in enumerate(tables):
            yield table_idx, *table, page.format, page.pixels.crop(
                *round_box(table[2:], growth)
            ).pack(), None

    def detect_batch(contents: list[bytes | None]):
        return (
            iter_table_rows(page, tables) for page, tables in detect_pages(contents)
        )

    schema = f"table_idx int, {_DETECTION_SCHEMA}, {_CROP_SCHEMA}"
    keep_cols = columns_except(pages, "content")
    return expand_rows(
        pages, detect_batch, ["content"], schema, keep_cols, settings.batch_size
    )


def join_file_content(per_page: DataFrame, files: DataFrame) -> DataFrame:
    """Join file ``content`` onto a DataFrame with one row per ``image_id``.

    Unmatched files are filtered out at the scan, so only matching pages are shuffled, at most once each.
    No pages are shuffled if ``per_page`` is small or ``files`` is a table bucketed by ``image_id``.
    """
    files = files.select("image_id", "content")
    per_page = materialize_for_broadcast(per_page)
    if fits_broadcast(per_page):
        return repartition_small_input(files.join(F.broadcast(per_page), "image_id"))
    return filter_by_ids(files, per_page.select("image_id")).join(
        per_page.hint("shuffle_hash"), "image_id"
    )


def add_table_crops(
    tables: DataFrame, files: DataFrame, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Add a ``crop`` column to externally detected ``tables`` by joining to ``files`` on ``image_id``."""
    decoder, growth = Decoder(), settings.table_growth

    def crop_page(content: bytes | None, page_boxes: list[list[float]]):
        page = decoder.open(content)
        if page.error:
            yield None, None, None, page.error
            return
        for box_idx, box in enumerate(page_boxes):
            yield box_idx, page.format, page.pixels.crop(
                *round_box(box, growth)
            ).pack(), None

    tables_agg = F.collect_list(F.struct(*columns_except(tables, "image_id"))).alias(
        "tables"
    )
    pages = join_file_content(tables.groupBy("image_id").agg(tables_agg), files)
    input_cols = ["content", F.transform("tables", boxes.edge_list)]
    crops = expand_rows(
        pages,
        crop_page,
        input_cols,
        f"place int, {_CROP_SCHEMA}",
        ["image_id", "tables"],
    )
    return crops.withColumn("table", F.get("tables", "place")).select(
        "image_id", "table.*", "format", "crop", "error"
    )


def recognize_structure(
    tables: DataFrame, model: Detector, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Add ``row_bands`` and ``column_bands``, with coordinates relative to the padded table."""
    model_bc = BroadcastModel(tables.sparkSession, model)
    padding = settings.padding

    def predict(crops: list[bytes | None]):
        padded = [
            Cutout.unpack(crop).pad(padding) if crop else Cutout() for crop in crops
        ]
        for table, (logits, pred_boxes) in zip(
            padded, _predict_batch(model_bc.value, padded)
        ):
            yield table.width, table.height, logits.tolist(), pred_boxes.tolist()

    return (
        tables.withColumn(
            "_prediction",
            batched_udf(predict, _PREDICTION_SCHEMA, settings.batch_size)("crop"),
        )
        .withColumn(
            "_boxes",
            boxes.extract_detections(
                F.col("_prediction"), settings.structure_threshold
            ),
        )
        .withColumns(grid.band_arrays(F.col("_boxes"), settings))
        .drop("_prediction", "_boxes")
    )


def read_cells(
    tables: DataFrame, reader: CellReader, settings: ExtractionSettings = DEFAULTS
) -> DataFrame:
    """Replace each table's crop, box and bands with ``n_cols``, ``n_bands`` and cell ``texts`` in row-major order."""
    reader_bc = BroadcastModel(tables.sparkSession, reader)
    margin = settings.black_margin

    def read_table(*cell_args):
        cells = [cell for _, _, cell in _iter_cell_crops(settings, *cell_args)]
        rasters = [
            (cell if margin is None else cell.trimmed(margin)).raster()
            for cell in cells
            if cell.width
        ]
        tokens = iter(reader_bc.value(rasters, settings.blacklist) if rasters else ())
        yield ([list(next(tokens)) if cell.width else [] for cell in cells],)

    sized_df = tables.withColumns(
        {"n_cols": F.array_size("column_bands"), "n_bands": F.array_size("row_bands")}
    )
    keep_cols = columns_except(sized_df, "format", "crop", *EDGES, *_BAND_COLUMNS)
    tokens_df = expand_rows(
        sized_df,
        read_table,
        _cell_arguments(settings),
        "texts array<array<string>>",
        keep_cols,
    )
    return tokens_df.withColumn("texts", F.transform("texts", cell_text.join_tokens))


def explode_texts(grids: DataFrame) -> DataFrame:
    """Explode the output of :func:`read_cells` into one row per cell, with ``row_idx``, ``col_idx`` and ``text``."""
    exploded = grids.select("*", F.posexplode("texts").alias("_place", "text"))
    index_cols = F.expr("int(_place div n_cols) AS row_idx"), F.expr(
        "_place % n_cols AS col_idx"
    )
    return exploded.select(
        *columns_except(grids, "n_cols", "n_bands", "texts"), *index_cols, "text"
    )


def extract_tables(
    pages: DataFrame,
    detector: Detector,
    structure_model: Detector,
    reader: CellReader,
    settings: ExtractionSettings = DEFAULTS,
) -> DataFrame:
    """Extract each page's tables as ``table_idx``, ``n_cols``, ``n_rows``, ``headers`` and ``body_rows``.

    ``table_label`` and ``table_score`` are the detector's class and confidence. A page that cannot be
    decoded produces one row with the reason in ``error``, which is null for extracted tables.
    """
    tables = recognize_structure(
        detect_tables(pages, detector, settings), structure_model, settings
    )
    assembled = assemble_tables(
        read_cells(tables, reader, settings), settings.promote_short_headers
    )
    return assembled.select(*columns_except(assembled, "error"), "error")


def crop_tables(
    tables: DataFrame, settings: ExtractionSettings = DEFAULTS, *, with_rgb: bool = True
) -> DataFrame:
    """Replace each table's crop and box with its padded raster, in the format of :func:`~.images.iter_raster_rows`."""

    def crop_table(image_format: str | None, crop: bytes | None):
        if crop is None:
            return [(None,) * 6]
        return _raster_rows_with_ink_count(
            Cutout.unpack(crop).pad(settings.padding), image_format, with_rgb
        )

    keep_cols = columns_except(tables, "crop", *EDGES)
    return expand_rows(
        tables,
        crop_table,
        ["format", "crop"],
        f"ink_pixels bigint, {images.RASTER_SCHEMA}",
        keep_cols,
    )


def crop_cells(
    tables: DataFrame, settings: ExtractionSettings = DEFAULTS, *, with_rgb: bool = True
) -> DataFrame:
    """Return each cell's raster, as in :func:`crop_tables`. ``ink_pixels`` lets an OCR job skip blank cells."""

    def crop_table_cells(image_format: str | None, *cell_args):
        if image_format is None:
            yield (None,) * 8
        for row_idx, col_idx, cell in _iter_cell_crops(settings, *cell_args):
            yield from (
                (row_idx, col_idx, *row)
                for row in _raster_rows_with_ink_count(cell, image_format, with_rgb)
            )

    schema = f"row_idx int, col_idx int, ink_pixels bigint, {images.RASTER_SCHEMA}"
    keep_cols = columns_except(tables, "crop", *EDGES, *_BAND_COLUMNS)
    return expand_rows(
        tables,
        crop_table_cells,
        ["format", *_cell_arguments(settings)],
        schema,
        keep_cols,
    )


def _predict_batch(model: Detector, cutouts: Sequence[Cutout]) -> list[Prediction]:
    """Run ``model`` on a batch of cutouts in a single call. Empty cutouts get an empty prediction."""
    rasters = [cutout.raster() for cutout in cutouts if cutout.width]
    predictions = iter(model(rasters) if rasters else ())
    return [
        Prediction.of(*next(predictions)) if cutout.width else Prediction.of([], [])
        for cutout in cutouts
    ]


def _make_page_detector(
    pages: DataFrame, detector: Detector, settings: ExtractionSettings
) -> Callable[[list], Iterator]:
    """Build a function that decodes pages and yields each with the class name, score and box of its tables."""
    detector_bc = BroadcastModel(pages.sparkSession, detector)
    decoder = Decoder()

    def detect_pages(
        contents: list[bytes | None],
    ) -> Iterator[tuple[Page, list[tuple]]]:
        decoded = list(map(decoder.open, contents))
        for page, prediction in zip(
            decoded,
            _predict_batch(detector_bc.value, [page.pixels for page in decoded]),
        ):
            detections = prediction.above(
                settings.table_threshold, page.pixels.width, page.pixels.height
            )
            yield page, [
                (settings.table_labels.get(label_id), *rest)
                for label_id, *rest in detections
            ]

    return detect_pages


def _cell_arguments(settings: ExtractionSettings) -> list[Column]:
    rows = F.transform(bands.row_boxes(F.col("row_bands")), boxes.edge_list)
    spans = bands.column_spans(F.col("column_bands"), settings.padding.left)
    return [F.col("crop"), rows, spans.x0, spans.x1]


def _iter_cell_crops(
    settings: ExtractionSettings,
    crop: bytes | None,
    rows: list,
    starts: list,
    ends: list,
) -> Iterator[tuple]:
    """Yield the row index, column index and cutout of each cell."""
    table = Cutout.unpack(crop).pad(settings.padding) if crop else Cutout()
    for row_idx, box in enumerate(rows or ()):
        row = table.crop(*round_box(box))
        for col_idx, (x0, x1) in enumerate(zip(starts, ends)):
            yield row_idx, col_idx, row.crop(
                int(x0), 0, row.width if x1 is None else int(x1), row.height
            )


def _raster_rows_with_ink_count(
    cutout: Cutout, image_format: str, with_rgb: bool
) -> Iterator[tuple]:
    ink_pixels = cutout.count_ink() if images.has_int_size(cutout) else None
    return (
        (ink_pixels, *row)
        for row in images.iter_raster_rows(cutout, image_format, with_rgb)
    )
