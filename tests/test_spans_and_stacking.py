"""Check spanning cells against a hand-computed example and header alignment against a brute-force search."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from docintake.operators import stacking
from docintake.operators.stacking import AlignmentCosts
from docintake.plans import tables
from tests.support.brute_force import edit_distance
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_df, write_tables

COLUMN, ROW, HEADER, SECTION, SPANNING = range(1, 6)
TABLES = "image_id bigint, table_idx int, n_cols int, headers array<string>, body_rows array<array<string>>"


def test_cells_resolve_anchor_spans_role_and_text_from_best_matching_box(
    spark, tmp_path
):
    boxes = [(ROW, 0.9, 0, top, 30, top + 10) for top in (20, 0, 10)] + [
        (ROW, 0.9, 0, 30, 30, 30)
    ]
    boxes += [(COLUMN, 0.9, left, 0, left + 10, 30) for left in (0, 10, 20)]
    boxes += [
        (HEADER, 0.7, 99, 0, 0, 5),
        (SPANNING, 0.8, 0, 0, 15, 15),
        (SPANNING, 0.9, 0, 0, 14.9, 10),
        (SPANNING, 0.8, 10, 10, 30, 20),
        (SECTION, 0.7, 0, 20, 30, 40),
        (SPANNING, 0.6, 0, 0, 30, 30),
        (SPANNING, 1.0, 30, 30, 0, 0),
    ]
    texts = {
        (0, 0): "a",
        (0, 1): "[b]",
        (1, 0): " ",
        (1, 1): "c",
        (2, 2): "d",
        (5, 5): "outside",
    }
    data_dir = write_tables(
        tmp_path,
        structure_boxes=[(1, 0, det_idx, *box) for det_idx, box in enumerate(boxes)]
        * 2,
        ocr_tokens=[(1, 0, *position, 0, text) for position, text in texts.items()] * 2,
    )
    merged_cell = (0, 1, 2, 2, "[b] c")
    section_cell = (2, 0, 1, 3, "d")
    rows = [
        ("header", [(0, 0, 1, 1, "a"), merged_cell, (0, 2, 1, 1, "")]),
        ("body", [merged_cell, merged_cell, (1, 2, 1, 1, "")]),
        ("section", [section_cell] * 3),
        ("body", [(3, col_idx, 1, 1, "") for col_idx in range(3)]),
    ]
    expected = [
        (1, 0, row_idx, col_idx, *anchor_and_spans, role, text)
        for row_idx, (role, cells) in enumerate(rows)
        for col_idx, (*anchor_and_spans, text) in enumerate(cells)
    ]
    assert_rows(tables.resolve_spanning_cells(spark, data_dir), expected)


def enumerate_alignments(headers, target, costs):
    for n_pairs in range(min(len(headers), len(target)) + 1):
        gap_cost = costs.gap * (len(headers) + len(target) - 2 * n_pairs)
        for source_indices in (
            combinations(range(len(headers)), n_pairs)
            if gap_cost <= costs.max_total
            else ()
        ):
            for target_indices in combinations(range(len(target)), n_pairs):
                distances = [
                    edit_distance(headers[source_idx], target[target_idx])
                    for source_idx, target_idx in zip(source_indices, target_indices)
                ]
                if max(distances, default=0) <= costs.max_edits:
                    yield gap_cost + sum(distances), [
                        dict(zip(target_indices, source_indices)).get(target_idx, 999)
                        for target_idx in range(len(target))
                    ]


def stack_tables_brute_force(rows, targets, costs=AlignmentCosts()):
    stacked, unmatched = [], []
    for *key, _, headers, body in (row for row in rows if row[2]):
        alignments_by_target = (
            enumerate_alignments(headers, target, costs) for target in targets
        )
        candidates = (
            (cost, layout_idx, column_mapping)
            for layout_idx, alignments in enumerate(alignments_by_target)
            for cost, column_mapping in alignments
        )
        cost, layout_idx, column_mapping = min(candidates, default=(999, None, None))
        if cost > costs.max_total:
            unmatched.append((*key, headers))
            continue
        for row_idx, texts in enumerate(body, 1):
            cells = [dict(enumerate(texts)).get(col_idx) for col_idx in column_mapping]
            extra_cells = [
                text
                for col_idx, text in enumerate(texts)
                if col_idx not in column_mapping
            ]
            stacked.append(
                (*key, row_idx, targets[layout_idx], cost, cells, extra_cells)
            )
    return stacked, unmatched


@pytest.mark.parametrize(
    "costs", [AlignmentCosts(), AlignmentCosts(max_edits=3, gap=1, max_total=4)]
)
def test_header_alignment_matches_brute_force(spark, costs):
    rng = random.Random(0)
    names = [
        "",
        "Qty",
        "Qty",
        "qty",
        "Qt y",
        "Q😀y",
        "Qéé",
        "éQ",
        "Amount",
        "Arnount",
        "Amnt.",
    ]
    layouts = [rng.choices(names, k=rng.randint(1, 5)) for _ in range(400)]
    rows = [
        (
            image_id,
            0,
            len(layout),
            layout,
            [list("abcde"[: len(layout)])] * (image_id % 3),
        )
        for image_id, layout in enumerate([[], *layouts])
    ]
    stacked, unmatched = stack_tables_brute_force(rows, layouts[:4], costs)
    result = stacking.stack_tables(make_df(spark, TABLES, rows), layouts[:4], costs)
    assert unmatched and {row[4] for row in stacked} == set(range(costs.max_total + 1))
    assert_rows(result.rows, stacked)
    assert_rows(result.unmatched, unmatched)


def test_common_layouts_are_ordered_and_exclude_rare_or_unnamed_layouts(spark):
    layouts = (
        [["b"], ["a", "z"], ["a"], [""], [" a", " b"], [" a", "x", " b"]] * 2
        + [["c"]] * 3
        + [["rare"], []]
    )
    layouts_df = make_df(spark, "headers array<string>", zip(layouts))
    assert stacking.find_common_layouts(layouts_df, Fraction(1, 8)) == [
        ["c"],
        [" a", "x", " b"],
        ["a"],
        ["a", "z"],
        ["b"],
    ]


def test_sample_tables_are_stacked_or_quarantined(spark, data_dir, tmp_path):
    rows = collect_rows(tables.rebuild_tables(spark, data_dir).drop("n_rows"))
    counts = Counter(tuple(row[3]) for row in rows if row[3])
    common_layouts = sorted(
        (-count, list(layout))
        for layout, count in counts.items()
        if 50 * count >= counts.total()
    )
    stacked, unmatched = stack_tables_brute_force(
        rows,
        [
            layout
            for _, layout in common_layouts
            if any(name[:1].strip() for name in layout)
        ],
    )
    assert_rows(
        tables.union_similar_tables(spark, data_dir, rejects=f"{tmp_path}/unmatched"),
        stacked,
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/unmatched"), unmatched)
