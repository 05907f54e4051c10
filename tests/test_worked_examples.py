"""End-to-end job tests that compare output on a small synthetic dataset with hand-computed results."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from docintake.plans import clients, images, posts, reports, tables
from docintake.settings import STRUCTURE_LABELS, ExtractionSettings
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import at, make_image_file_row, write_tables

COLUMN, ROW, HEADER, SPANNING = 1, 2, 3, 5

# Page 1 has a 2x2 table with duplicate headers, page 2 a single-line invoice, and page 3 a table with no rows.
BOXES = [
    (1, 0, 0, COLUMN, 0.9, 150.5, 50, 250, 110),
    (1, 0, 1, COLUMN, 0.75, 50, 50, 150.5, 110),
    (1, 0, 2, ROW, 0.95, 51.5, 80, 250, 110),
    (1, 0, 3, ROW, 0.95, 50, 50, 250, 80),
    (1, 0, 3, ROW, 0.95, 50, 50, 250, 80),
    (1, 0, 4, ROW, 0.6, 50, 110, 250, 140),
    (1, 0, 5, HEADER, 0.9, 50, 50, 250, 80),
    *(
        (2, 0, col_idx, COLUMN, 0.85, 100 * col_idx, 0, 100 * col_idx + 100, 9)
        for col_idx in range(4)
    ),
    (2, 0, 4, ROW, 0.85, 0, 0, 400, 5),
    (2, 0, 5, ROW, 0.65, 0, 5, 400, 9),
    (3, 0, 0, COLUMN, 0.7, 1, 2, 3, 4),
    (3, 0, 1, SPANNING, 0.7, 1, 2, 3, 4),
]
TOKENS = [
    (1, 0, 0, 0, 0, "x", 90, 10),
    (1, 0, 0, 1, 0, "x\t", 70, 10),
    (1, 0, 1, 0, 2, "total]", 50, 10),
    (1, 0, 1, 0, 2, "total]", 50, 10),
    (1, 0, 1, 0, 1, None, -1, 10),
    (1, 0, 1, 0, 0, "[net", 30, 10),
    (1, 0, 2, 0, 0, "beyond", None, 10),
    *(
        (2, 0, 0, col_idx, 0, name, 80, 10)
        for col_idx, name in enumerate(["Item", "Qty", "Unit price", "Amount"])
    ),
    (2, 0, 1, 0, 0, "Pen", 20, 10),
    (2, 0, 1, 3, 0, "($1,200.50)|", 14, 10),
]
PREDICTIONS = [
    (
        1,
        400,
        200,
        [[0.0, 0.0, 9.0], [900.0, 0.0, 0.0]],
        [[0.1] * 4, [0.5, 0.5, 0.5, 0.25]],
    ),
    (3, 400, 200, None, None),
]
FILES = [
    make_image_file_row(1, "scans/a.png", b"1", engagement_id=10),
    make_image_file_row(
        2, "scans/b.jpg", b"22", engagement_id=10, arrived_at=at(1, 31, 23)
    ),
    make_image_file_row(3, "scans/_c.jpg", b"333", engagement_id=99),
    make_image_file_row(
        4, "photos/cat/deep/d.jpg", b"4444", engagement_id=10, arrived_at=at(2, 1)
    ),
    make_image_file_row(5, "old/photos/cat/e.jpg", b"55555"),
    make_image_file_row(6, "photos/dog/f.jpg", b""),
]
# Each word scales the odds by a factor of three, so P(positive) is 0.75 for "good" and 0.1 for "bad bad".
WEIGHTS = dict.fromkeys(["[PAD]", "[UNK]", "[CLS]", "[SEP]"], (0, 0)) | {
    "good": (0, math.log(3)),
    "bad": (math.log(3), 0),
}


def make_post_json(post_id, text, *hashtags):
    return json.dumps(
        {
            "id": post_id,
            "full_text": text,
            "entities": {"hashtags": [{"text": tag} for tag in hashtags]},
        }
    )


POST_LINES = [
    (1, "f", "a", at(), make_post_json(1, "good", "Tax", "tax")),
    (2, "f", "a", at(), make_post_json(1, "good", "again")),
    (3, "f", "a", at(), make_post_json(2, "bad bad", "TAX", "", "rent")),
    (4, "f", "b", at(), make_post_json(3, None)),
    (5, "f", "b", at(), '{"id": 4, "full'),
    (6, "g", "c", at(), make_post_json(None, "so " * 510 + "bad")),
]
REGISTRY = {
    "ref_country": [(1, "QQ", "QQQ", None, at(), at())],
    "client_address": [
        (1, 5, "Old St", "", "Oldtown", 1, at(), at(1)),
        (2, 5, "New St", None, "Newtown", 1, at(), at(2)),
        (3, None, "No St", "s", "c", -1, at(), at()),
    ],
    "client_entity": [
        (1, 7, -1, "e", "Acme Ltd", "s", 5, True, False, at(), at(3)),
        (2, 8, 44, "e", None, "s", 6, None, None, at(), None),
        (3, 7, -1, "e", "Acme Ltd", "s", 5, True, False, at(), at(1)),
        (4, 7, -1, "e", "Acme Ltd", "s", 5, True, False, at(), at(1, 15)),
        (5, 7, -1, "e", "overruled", "s", 5, True, False, at(), at(2)),
        (6, 7, 7, "e", "Acme", "s", 5, True, None, at(), at(2)),
    ],
    "client_engagement": [
        (1, 10, "audit", 7, None, "TABLES", at(), at(2)),
        (2, 10, "stale", 8, None, "CLAIM", at(), at(1)),
        (3, 11, "orphan", 9, None, "CLAIM", at(), at()),
    ],
}
INVOICE_HEADERS = ["Item", "Qty", "Unit price", "Amount"]

EXPECTED = {
    images.count_images_by_label: [("", 1, 2), ("cat", 2, 9)],
    tables.index_bands: [
        (1, 0, 1, "table column", 0, True, False, 50.0, 47.0, 150.5, 113.0),
        (1, 0, 0, "table column", 1, False, True, 150.5, 47.0, 250.0, 113.0),
        (1, 0, 3, "table row", 0, True, False, 50.0, 47.0, 250.0, 83.0),
        (1, 0, 2, "table row", 1, False, True, 51.5, 77.0, 250.0, 113.0),
        *(
            (
                2,
                0,
                n,
                "table column",
                n,
                n == 0,
                n == 3,
                100.0 * n,
                -3.0,
                100.0 * n + 100,
                12.0,
            )
            for n in range(4)
        ),
        (2, 0, 4, "table row", 0, True, False, 0.0, -3.0, 400.0, 8.0),
        (2, 0, 5, "table row", 1, False, True, 0.0, 2.0, 400.0, 12.0),
        (3, 0, 0, "table column", 0, True, True, 1.0, -1.0, 3.0, 7.0),
    ],
    tables.locate_cells_on_page: [
        (1, 0, 0, 0, 100, 75, 200, 105),
        (1, 0, 0, 1, 190, 75, 300, 105),
        (1, 0, 1, 0, 102, 105, 202, 135),
        (1, 0, 1, 1, 192, 105, 300, 135),
    ],
    tables.table_shape: [
        (1, 0, 2, 1, 1, 0, 0),
        (2, 0, 4, 1, 0, 0, 0),
        (3, 0, 1, 0, 0, 0, 1),
    ],
    tables.structure_threshold_sweep: [
        (50, 2, 14, 1),
        (60, 2, 12, 0),
        (70, 2, 8, 2),
        (80, 2, 6, 3),
        (90, 0, 0, 3),
    ],
    tables.assemble_cell_text: [
        (1, 0, 0, 0, "x", "x", 1),
        (1, 0, 0, 1, "x", "x", 1),
        (1, 0, 1, 0, "[net  total]", "net  total", 3),
        (1, 0, 2, 0, "beyond", "beyond", 1),
        *(
            (2, 0, 0, col_idx, name, name, 1)
            for col_idx, name in enumerate(INVOICE_HEADERS)
        ),
        (2, 0, 1, 0, "Pen", "Pen", 1),
        (2, 0, 1, 3, "($1,200.50)|", "($1,200.50)", 1),
    ],
    tables.uniquify_headers: [
        (1, 0, 0, "x", "x a", "x1", False),
        (1, 0, 1, "x", "x b", "x2", False),
        *(
            (2, 0, col_idx, name, name, name, False)
            for col_idx, name in enumerate(INVOICE_HEADERS)
        ),
    ],
    tables.rebuild_tables: [
        (1, 0, 2, 1, ["x a", "x b"], [["net  total", ""]]),
        (2, 0, 4, 1, INVOICE_HEADERS, [["Pen", "", "", "($1,200.50)"]]),
        (3, 0, 1, 0, [], []),
    ],
    tables.label_cells: [
        (1, 0, 1, 0, "x a", "net  total"),
        (1, 0, 1, 1, "x b", ""),
        (2, 0, 1, 0, "Item", "Pen"),
        (2, 0, 1, 1, "Qty", ""),
        (2, 0, 1, 2, "Unit price", ""),
        (2, 0, 1, 3, "Amount", "($1,200.50)"),
    ],
    # The invoice's header lengths are 3, 4, 6 and 10, so their median is 5.
    tables.promote_header: [
        (1, 0, True, 0, ["[net  total]", ""], []),
        (2, 0, True, 0, ["Pen", " a", " b", "($1,200.50)|"], []),
        (3, 0, False, 0, [], []),
    ],
    tables.widen_tables: [(2, 0, 1, "Pen", "", "", "($1,200.50)")],
    tables.header_layouts: [(["x a", "x b"], 1, 1, 1), (INVOICE_HEADERS, 1, 1, 1)],
    tables.triage_extracted_tables: [
        (
            1,
            0,
            "table",
            1.0,
            ["table column", "table column header", "table row"],
            2,
            1,
            "released",
        )
    ],
    posts.score_text_sources: [
        ("post", 1, None, 3, 0.25, 0.75),
        ("post", 2, None, 3, 0.25, 0.75),
        ("post", 3, None, 4, 0.9, 0.1),
        ("post", 4, None, None, None, None),
        ("post", 6, None, 512, 0.5, 0.5),
        ("document", 1, None, 5, 0.25, 0.75),
        ("chat", 1, 0, 2, 0.5, 0.5),
    ],
    posts.sentiment_by_file: [
        ("a", 3, 3, 0, 0, 0, 1.6 / 3),
        ("b", 2, 0, 1, 1, 0, None),
        ("c", 1, 1, 0, 0, 1, 0.5),
    ],
    posts.most_negative_posts: [
        ("f", 1, 3, 1, "bad bad", 0.9),
        ("f", 2, 1, 2, "good", 0.25),
        ("g", 1, 6, 1, "so " * 510 + "bad", 0.5),
    ],
    posts.hashtag_sentiment: [("tax", 2, 1, 0.425), ("rent", 1, 1, 0.1)],
    clients.check_not_null: [
        ("client_address", 2, "state", 5),
        ("client_entity", 2, "legal_name", 8),
        ("client_entity", 2, "last_updated", 8),
    ],
    clients.check_primary_key: [
        ("client_address", 5, "duplicate", 2),
        ("client_address", None, "null", 1),
        ("client_entity", 7, "duplicate", 5),
    ],
    clients.check_foreign_keys: [
        ("client_address", 3, "country_id", -1),
        ("client_entity", 2, "address_id", 6),
        ("client_engagement", 3, "client_id", 9),
    ],
    clients.check_parent_key: [(2, 8, 44)],
    clients.client_history: [
        (7, 1, -1, "e", "Acme Ltd", "s", 5, True, False, at(1), at(2)),
        (7, 2, 7, "e", "Acme", "s", 5, True, None, at(2), at(3)),
        (7, 3, -1, "e", "Acme Ltd", "s", 5, True, False, at(3), None),
    ],
    reports.engagement_directory: [
        (10, "audit", "TABLES", 7, "Acme Ltd", True, "Newtown", "QQQ"),
        (11, "orphan", "CLAIM", 9, None, None, None, None),
    ],
    reports.client_intake_volume: [
        (7, "TABLES", date(2025, 1, 1), 2, 2, 3),
        (7, "TABLES", date(2025, 2, 1), 1, 0, 4),
        (None, None, date(2025, 1, 1), 3, 1, 8),
    ],
    reports.extraction_funnel: [(10, 2, 1, 2, 2, 2), (99, 1, 0, 1, 0, 0)],
    reports.amounts_by_client: [(7, 1, 0, Decimal("-1200.50"))],
    reports.ocr_review_queue: [(10, 1, 2, 0, 6, 59.0), (10, 2, 1, 0, 4, 60.0)],
}


def write_example_tables(data_dir, boxes=BOXES):
    return write_tables(
        data_dir,
        structure_boxes=boxes,
        ocr_tokens=TOKENS,
        page_predictions=PREDICTIONS,
        image_files=FILES,
        post_lines=POST_LINES,
        model_tokens=[
            (i, "sentiment", token, list(map(float, weights)))
            for i, (token, weights) in enumerate(WEIGHTS.items())
        ],
        documents=[(1, "Good bad good")],
        conversations=[(1, 0, "")],
        **REGISTRY,
    )


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    return write_example_tables(tmp_path_factory.mktemp("example"))


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, example_dir, job):
    assert_rows(job(spark, example_dir), EXPECTED[job])


def test_triage_respects_custom_label_map_and_score_threshold(spark, tmp_path):
    data_dir = write_example_tables(
        tmp_path, [(*box[:3], 9 - box[3], *box[4:]) for box in BOXES]
    )
    settings = ExtractionSettings(
        structure_labels={
            9 - label_id: name for label_id, name in STRUCTURE_LABELS.items()
        }
    )
    triaged_df = tables.triage_extracted_tables(
        spark, data_dir, 1.1, f"{tmp_path}/triage", settings
    )
    assert_rows(
        triaged_df,
        [(*row[:-1], "doubtful") for row in EXPECTED[tables.triage_extracted_tables]],
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/triage/review"), "body_rows"
    ) == [([["net  total", ""]],)]
    assert spark.read.parquet(f"{tmp_path}/triage/released").isEmpty()
