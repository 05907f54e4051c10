"""Tests that very large pages and boxes decode and crop without dropping rows or altering coordinates."""

import hashlib

import numpy as np

from docintake.operators import detections, extraction, grid
from docintake.plans import images, pages, tables
from docintake.settings import DEFAULTS, ExtractionSettings
from tests.support import pictures
from tests.support.comparing import collect_rows
from tests.support.tables import at, make_df, make_image_file_row, write_tables

COLUMN, ROW = 1, 2
WHITE_PAGE = pictures.encode_test_jpeg(np.full((100, 200), 255))


def make_prediction(*boxes):
    return 1, 200, 100, [[9.0, 0.0, 0.0]] * len(boxes), list(boxes), at()


def make_structure_boxes(*row_boxes):
    bands = [
        (COLUMN, 50, 50, 150, 150),
        (COLUMN, 150, 50, 250, 150),
        *((ROW, *box) for box in row_boxes),
    ]
    return [
        (1, 0, det_idx, label_id, 0.9, *box)
        for det_idx, (label_id, *box) in enumerate(bands)
    ]


def test_oversized_band_does_not_drop_cells(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        image_files=[make_image_file_row(1, "scans/a", WHITE_PAGE)],
        page_predictions=[make_prediction([0.5, 0.5, 1.0, 1.0])],
        structure_boxes=make_structure_boxes(
            (50, 50, 250, 70), (50, 70, 17_050, 17_070), (50, 90, 1e9, 110)
        ),
    )
    # The padded table is 270x200 white pixels; out-of-bounds pixels are black.
    assert collect_rows(
        pages.crop_cells(spark, data_dir),
        "row_idx",
        "col_idx",
        "width",
        "height",
        "ink_pixels",
    ) == [
        (0, 0, 100, 20, 0),
        (0, 1, 110, 20, 0),
        (1, 0, 100, 17_000, 100 * (17_000 - 130)),
        (1, 1, 16_910, 17_000, 16_910 * 17_000 - 130 * 130),
        (2, 0, 100, 20, 0),
        (2, 1, 10**9 - 140, 20, (10**9 - 270) * 20),
    ]
    assert collect_rows(pages.compare_ocr_engines(spark, data_dir), "n_cells") == [(6,)]
    assert max(collect_rows(tables.cell_grid(spark, data_dir), "x1")) == (10**9 - 50,)
    assert max(collect_rows(tables.locate_cells_on_page(spark, data_dir), "xmax")) == (
        10**9 - 50,
    )


def test_reader_receives_full_cell_unless_trimming_is_enabled(spark):
    detections_df = detections.decode_detections(
        make_df(spark, "page_predictions", [make_prediction([0.5, 0.5, 1.0, 1.0])])
    )
    bands_df = grid.aggregate_table_bands(
        make_df(spark, "structure_boxes", make_structure_boxes((50, 50, 640, 70)))
    )
    joined_df = detections_df.join(bands_df, list(grid.TABLE_KEY))
    crops_df = extraction.add_table_crops(
        joined_df,
        make_df(spark, "image_files", [make_image_file_row(1, "scans/a", WHITE_PAGE)]),
    )

    def read_widths(cells, blacklist):
        return [[str(cell.shape[1])] for cell in cells]

    for settings, width in (
        (DEFAULTS, "500"),
        (ExtractionSettings(black_margin=10), "140"),
    ):
        assert collect_rows(
            extraction.read_cells(crops_df, read_widths, settings), "texts"
        ) == [(["100", width],)]


def test_out_of_bounds_detection_is_retained_in_padded_and_margin_crops(
    spark, tmp_path
):
    files = [make_image_file_row(1, "scans/a", WHITE_PAGE)]
    predictions = [make_prediction([0.5, 0.5, 500.0, 500.0])]
    data_dir = write_tables(tmp_path, image_files=files, page_predictions=predictions)
    metric_cols = "width", "height", "ink_pixels"
    assert collect_rows(pages.pad_table_crops(spark, data_dir), *metric_cols) == [
        (100_070, 50_100, 100_000 * 50_000 - 20_000)
    ]
    margin_crops = collect_rows(
        pages.crop_tables_with_margin(spark, data_dir), *metric_cols
    )
    assert margin_crops == [(100_006, 50_006, 100_006 * 50_006 - 20_000)]


def test_decodes_page_larger_than_250_megapixels(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        image_files=[
            make_image_file_row(1, "scans/a", pictures.make_white_png(16_400))
        ],
    )
    digest = hashlib.sha256()
    for _ in range(16_400):
        digest.update(b"\xff" * 3 * 16_400)
    expected = (1, "png", 16_400, 16_400, 255.0, 255.0, 255.0, digest.hexdigest())
    assert collect_rows(images.decode_images_rgb(spark, data_dir)) == [expected]
    assert collect_rows(
        pages.prepare_images(spark, data_dir), "out_width", "out_height"
    ) == [(800, 800)]
