"""Detect merged cells, header rows and section rows from the structure boxes that a plain grid ignores.

A box covers a band if they overlap along the band's axis by at least half its extent, which must be positive.
Overlap is computed once per band and axis. Each cell then intersects the boxes covering its row with
those covering its column, instead of being tested against every box.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions.bands import COLUMN, ROW, BandKind
from docintake.functions.boxes import EDGES, has_label_sql
from docintake.operators.grid import TABLE_KEY, band_arrays
from docintake.settings import DEFAULTS, ExtractionSettings

HEADER = "table column header"
SECTION = "table projected row header"
SPANNING = "table spanning cell"


def _find_covering_boxes(
    bands_col: str, kind: BandKind, settings: ExtractionSettings
) -> Column:
    """Return each band's row ``role`` and, in ``merges``, the spanning or section boxes covering it, by descending score."""
    extent = f"band.{kind.end} - band.{kind.start}"
    overlap = f"least(box.{kind.end}, band.{kind.end}) - greatest(box.{kind.start}, band.{kind.start})"

    def build_coverage_predicate(*labels: str) -> str:
        has_label = " OR ".join(
            has_label_sql("box.label_id", label, settings.structure_labels)
            for label in labels
        )
        return f"box -> ({has_label}) AND {extent} > 0 AND 2 * ({overlap}) >= {extent}"

    return F.expr(f"""transform({bands_col}, band -> struct(
        filter(boxes, {build_coverage_predicate(SECTION, SPANNING)}).det_idx AS merges,
        CASE WHEN exists(boxes, {build_coverage_predicate(HEADER)}) THEN 'header' WHEN exists(boxes, {build_coverage_predicate(SECTION)}) THEN 'section'
             ELSE 'body' END AS role
    ))""")


def assign_cells(
    structure: DataFrame,
    settings: ExtractionSettings = DEFAULTS,
    table_key: Sequence[str] = TABLE_KEY,
) -> DataFrame:
    """Return every grid cell with its row's ``role`` and, in ``merged_by``, the ``det_idx`` of its merging box.

    The merging box is the highest-scoring spanning cell or section row that covers both of the cell's bands, or
    null if there is none. Ties go to the lowest ``det_idx``. The role is ``header``, ``section`` or ``body``.
    """
    boxes_by_score = F.sort_array(
        F.collect_set(
            F.struct((-F.col("score")).alias("doubt"), "det_idx", "label_id", *EDGES)
        )
    )
    by_table = structure.filter(F.col("score") > settings.structure_threshold).groupBy(
        *table_key
    )
    with_bands = by_table.agg(boxes_by_score.alias("boxes")).withColumns(
        band_arrays(F.col("boxes"), settings)
    )
    with_coverage = with_bands.withColumns(
        {
            "rows": _find_covering_boxes("row_bands", ROW, settings),
            "columns": _find_covering_boxes("column_bands", COLUMN, settings),
        }
    )
    rows = with_coverage.select(
        *table_key, "columns", F.posexplode("rows").alias("row_idx", "row")
    )
    cells = rows.select(
        *table_key, "row_idx", "row", F.posexplode("columns").alias("col_idx", "column")
    )
    merged_by = F.get(F.array_intersect("row.merges", "column.merges"), 0).alias(
        "merged_by"
    )
    return cells.select(*table_key, "row_idx", "col_idx", "row.role", merged_by)


def resolve_spans(
    cells: DataFrame, texts: DataFrame, table_key: Sequence[str] = TABLE_KEY
) -> DataFrame:
    """Add each merge group's owner cell, spans and concatenated ``texts`` to the ``cells`` from :func:`assign_cells`.

    Cells merged by the same box form a group, and each unmerged cell is a group of one. The owner is the group's
    first cell in reading order, and ``row_span`` and ``col_span`` count the group's distinct rows and columns.
    """
    position_cols = ["row_idx", "col_idx"]
    cells_with_text = cells.join(
        texts.select(*table_key, *position_cols, "text"),
        [*table_key, *position_cols],
        "left",
    )
    unmerged_key = F.when(F.isnull("merged_by"), F.struct(*position_cols))
    members = F.sort_array(
        F.collect_list(F.struct(*position_cols, "role", "text"))
    ).alias("members")
    groups = cells_with_text.groupBy(*table_key, "merged_by", unmerged_key).agg(members)
    span_cols = {
        "owner_row": F.col("members")[0].row_idx,
        "owner_col": F.col("members")[0].col_idx,
        "row_span": F.size(F.array_distinct("members.row_idx")),
        "col_span": F.size(F.array_distinct("members.col_idx")),
    }
    with_spans = groups.withColumns(span_cols).withColumn(
        "text", F.array_join(F.array_remove("members.text", ""), " ")
    )
    exploded = with_spans.withColumn("cell", F.explode("members"))
    return exploded.select(
        *table_key, "cell.row_idx", "cell.col_idx", *span_cols, "cell.role", "text"
    )
