"""Test filtering rows by id against plain set membership."""

import pytest

from docintake.llm import rows
from tests.llm.support import NO_BROADCASTS, get_physical_plan, with_clashing_columns
from tests.support.comparing import assert_rows
from tests.support.tables import make_df

SELECTED_IDS = [-(2**63), -65, -64, -1, 0, 63, 63, 64, 2**63 - 1]
UNSELECTED_IDS = [None, 1 - 2**63, -63, -2, 1, 62, 65, 128, 2**32, 2**63 - 2]


@pytest.mark.parametrize(
    ("how", "expected"),
    [("left_semi", SELECTED_IDS), ("left_anti", UNSELECTED_IDS)],
    ids=["semi", "anti"],
)
@pytest.mark.parametrize(("max_cells", "is_broadcast"), [(6, True), (5, False)])
def test_filter_by_ids_returns_same_rows_for_broadcast_and_shuffle_joins(
    spark, with_settings, monkeypatch, how, expected, max_cells, is_broadcast
):
    with_settings(NO_BROADCASTS)
    monkeypatch.setattr(rows, "_MAX_BROADCAST_CELLS", max_cells)
    input_df, ids_df = (
        make_df(spark, "id bigint", list(zip(values)))
        for values in (SELECTED_IDS + UNSELECTED_IDS, SELECTED_IDS)
    )
    filtered_df = rows.filter_by_ids(
        with_clashing_columns(input_df, "cell", "bits"), ids_df, how
    )
    assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast
    assert_rows(
        filtered_df.select("id", "bits"), [(value, "other") for value in expected]
    )
