"""Tests for grid geometry and table assembly using synthetic bounding boxes and tokens."""

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from docintake.functions import cell_text
from docintake.operators import detections, grid, string_tables
from docintake.settings import ExtractionSettings
from tests.support import brute_force
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_df

COLUMN, ROW, HEADER = 1, 2, 3


def test_detections_are_scored_scaled_and_indexed(spark):
    box = [0.5, 0.5, 0.5, 0.25]
    logits = [
        [0.0, 0.0, 9.0],
        [math.log(8), 0.0, 0.0],
        [5.0, 5.0, 0.0],
        [890.0, 900.0, -900.0],
    ]
    page = (1, 400, 200, logits, [box] * 4)
    rows = [
        page,
        page,
        (2, 9, 9, None, None),
        (3, 9, 9, logits, None),
        (4, 9, 9, [], []),
    ]
    predictions_df = make_df(spark, "page_predictions", rows)
    expected = [
        (1, 0, 1, "table", 0.8),
        (1, 1, 3, "table rotated", 1 / (1 + math.exp(-10))),
    ]
    decoded_df = detections.decode_detections(predictions_df)
    assert_rows(
        decoded_df, [(*row, 100.0, 75.0, 300.0, 125.0) for row in expected], 1e-6
    )


def test_cell_bounds_are_relative_to_row_crop_and_round_half_to_even(spark):
    boxes = [
        (COLUMN, 0.95, 200, 50, 330.5, 171),
        (ROW, 0.90, 52, 90, 450, 130),
        (HEADER, 0.99, 52, 50, 450, 90),
        (ROW, 0.97, 52, 50, 450, 90),
        (COLUMN, 0.93, 52, 50, 200, 171),
        (COLUMN, 0.91, 331.5, 50, 450, 171),
        (ROW, 0.6, 52, 130, 450, 171),
    ]
    structure_df = make_df(
        spark,
        "structure_boxes",
        [(1, 0, det_idx, *box) for det_idx, box in enumerate(boxes)] * 2,
    )
    cells = collect_rows(
        grid.explode_cells(grid.aggregate_table_bands(structure_df)),
        "row_idx",
        "col_idx",
        "x0",
        "x1",
        "height",
    )
    spans = [(0, 150), (140, 280), (272, 398)]
    assert cells == [
        (row, column, *span, 40) for row in (0, 1) for column, span in enumerate(spans)
    ]


def test_band_deduplication_compares_against_last_retained_band(spark):
    edges = [(3, 20), (50, 70), (54, 70), (58, 70), (70, 70), (80, 75), (90, 99)]
    rows = [
        (1, 0, det_idx, ROW, 0.9, 0, top, 9, bottom)
        for det_idx, (top, bottom) in enumerate(edges)
    ]
    deduplicated_df = grid.aggregate_table_bands(
        make_df(spark, "structure_boxes", rows),
        ExtractionSettings(drop_doubled_bands=True),
    )
    assert collect_rows(
        grid.explode_bands(deduplicated_df), "band_idx", "coordinate"
    ) == [(0, 50.0), (1, 58.0), (2, 90.0)]


def test_duplicate_name_suffixes_extend_past_z(spark):
    cases = [
        [],
        ["a"],
        ["Name", "Qty", "Name", "", ""],
        ["x", "x", "x a", "X"],
        ["h"] * 704,
    ]
    names_df = make_df(spark, "names array<string>", [(case,) for case in cases])
    expected = [(case, brute_force.suffix_duplicates(case)) for case in cases]
    assert_rows(
        names_df.withColumn("new", cell_text.suffix_duplicate_names(F.col("names"))),
        expected,
    )


def test_parse_money_accepts_only_well_formed_amounts(spark):
    amounts = {
        "$1,234.50": "1234.50",
        "-0.07": "-0.07",
        "($12.00)": "-12.00",
        "999999999999.99": "999999999999.99",
    }
    malformed = [
        "",
        "1.5",
        "(1.50",
        "-(1.50)",
        "1.50\n",
        " 1.50",
        "1234567890123.00",
        "١.٥٠",
    ]
    texts_df = make_df(
        spark, "text string", [(text,) for text in [*amounts, *malformed]]
    )
    expected = {
        text: Decimal(amount) for text, amount in amounts.items()
    } | dict.fromkeys(malformed)
    assert (
        dict(
            collect_rows(
                texts_df.withColumn("amount", cell_text.parse_money(F.col("text")))
            )
        )
        == expected
    )


def test_pivoted_column_names_are_unique():
    names = string_tables.column_names(
        ["Unit price", "unit-PRICE", "", "Row idx"], taken=["row_idx"]
    )
    assert names == ["unit_price", "unit_price_1", "column", "row_idx_3"]


def test_csv_export_matches_pandas_and_is_idempotent(spark, tmp_path):
    headers = [" a", 'say "x"', "é"]
    body = [["1,5", "", "two\nlines"], [" pad ", "\\", "\t"]]
    schema = "image_id string, table_idx int, headers array<string>, body_rows array<array<string>>"
    tables_df = make_df(
        spark, schema, [("../up", 0, headers, body), ("none", 0, [], [[]])]
    )
    for _ in range(2):
        string_tables.export_csv(tables_df, str(tmp_path))
        files = {
            path.name: path.read_bytes().decode()
            for path in tmp_path.rglob("*")
            if path.is_file()
        }
        assert files == {
            "image_id=..%2Fup,table_idx=0.csv": pd.DataFrame(
                body, columns=headers
            ).to_csv()
        }
