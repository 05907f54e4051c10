"""Stack tables under common layouts, tolerating OCR errors in headers and missing or extra columns.

Headers are matched by an order-preserving alignment. It is computed once per distinct list of headers,
so a layout shared by many tables costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions.arrays import apply
from docintake.operators.grid import TABLE_KEY
from docintake.operators.skew import join_lookup
from docintake.session import materialize, materialize_with_metrics

# Sentinel for an unmatched target header. It sorts after every column index.
_UNPAIRED = 2**31 - 1


@dataclass(frozen=True)
class AlignmentCosts:
    """Alignment costs and limits. A matched pair costs its edit distance in code points; any unmatched header costs ``gap``."""

    max_edits: int = 2
    gap: int = 3
    max_total: int = 5


class StackResult(NamedTuple):
    """The result of :func:`stack_tables`."""

    rows: DataFrame
    """One row per body row, with the table key, 1-based ``row_idx``, ``target``, ``cost``, ``cells`` and ``extra``."""
    unmatched: DataFrame
    """The key and ``headers`` of each table that has columns but matches no target."""


def align_headers(
    headers: Column, target: Column, costs: AlignmentCosts = AlignmentCosts()
) -> Column:
    """Return the minimum-cost alignment: its ``cost`` and, in ``picks``, the column index matched to each target header.

    Uses dynamic programming over the reversed target. State entry ``j`` is the best alignment of the current target
    suffix with ``headers[j:]``. Initially all headers are unmatched, and each match saves two gap penalties. Structs
    compare field by field, so ties go to the alignment with the earliest columns.
    """
    candidate_pairs_sql = f"""filter(
        transform(headers, (header, at) -> struct(at, levenshtein(header, name) AS edits)),
        pair -> pair.edits <= {costs.max_edits:d}
    )"""
    match_sql = f"""struct(
        best[pair.at + 1].cost + pair.edits - {2 * costs.gap:d} AS cost,
        array(pair.at) || best[pair.at + 1].picks AS picks
    )"""
    alignment_sql = f"""(headers, target) -> aggregate(
        reverse(target),
        array_repeat(
            struct({costs.gap:d} * (size(headers) + size(target)) AS cost, cast(array() AS array<int>) AS picks),
            size(headers) + 1
        ),
        (best, name) -> transform(array({candidate_pairs_sql}), pairs -> transform(best, (without, first) -> array_min(array_append(
            transform(filter(pairs, pair -> pair.at >= first), pair -> {match_sql}),
            struct(without.cost AS cost, array({_UNPAIRED}) || without.picks AS picks)
        ))))[0]
    )[0]"""
    return apply(alignment_sql, headers, target)


def find_common_layouts(
    tables: DataFrame, min_share: Fraction = Fraction(1, 50)
) -> list[list[str]]:
    """Return the ``headers`` lists used by at least ``min_share`` of the tables with headers, most frequent first.

    At most ``1 / min_share`` layouts are returned. Layouts whose headers were all blank are excluded.
    """
    layout_counts = tables.filter(F.size("headers") > 0).groupBy("headers").count()
    layouts, metrics = materialize_with_metrics(layout_counts, tables=F.sum("count"))
    is_common = (
        F.col("count") * min_share.denominator
        >= (metrics["tables"] or 0) * min_share.numerator
    )
    # Cell texts are stripped, so only the suffix of a blank header starts with a space.
    has_nonblank_header = F.exists("headers", lambda header: header.rlike(r"\A[^ ]"))
    common_layouts = layouts.filter(is_common & has_nonblank_header).collect()
    return [
        headers
        for headers, _ in sorted(
            common_layouts, key=lambda layout: (-layout["count"], layout.headers)
        )
    ]


def stack_tables(
    tables: DataFrame,
    targets: Sequence[Sequence[str]],
    costs: AlignmentCosts = AlignmentCosts(),
    table_key: Sequence[str] = TABLE_KEY,
) -> StackResult:
    """Align each table's ``body_rows`` to its lowest-cost target layout. Ties go to the earlier target.

    ``cells`` follows the target's column order, with null for unmatched target headers, and ``extra`` holds the
    unmatched source columns. ``tables`` is read more than once, so pass a materialized DataFrame.
    """
    headers = F.col("headers")
    layouts = F.lit([list(target) for target in targets]).cast("array<array<string>>")

    def score_target(target: Column, target_idx: Column) -> Column:
        alignment = apply(
            "(best, place) -> struct(best.cost, place, best.picks)",
            align_headers(headers, target, costs),
            target_idx,
        )
        return F.when(
            costs.gap * F.abs(F.size(headers) - F.size(target)) <= costs.max_total,
            alignment,
        )

    tables_with_columns = tables.filter("n_cols > 0")
    best_alignments = (
        tables_with_columns.select(headers)
        .distinct()
        .withColumn("fit", F.array_min(F.transform(layouts, score_target)))
    )
    valid_alignments = (
        materialize(best_alignments)
        .select(headers, "fit.*")
        .filter(F.col("cost") <= costs.max_total)
    )
    joined = join_lookup(
        tables_with_columns, valid_alignments, ["headers"], "left", spread_by=table_key
    )
    body_rows = joined.dropna(subset="cost").select(
        "*", F.posexplode("body_rows").alias("above", "texts")
    )
    rows = body_rows.select(
        *table_key,
        (F.col("above") + 1).alias("row_idx"),
        F.get(layouts, "place").alias("target"),
        "cost",
        F.expr("transform(picks, at -> get(texts, at))").alias("cells"),
        F.expr("filter(texts, (text, at) -> NOT array_contains(picks, at))").alias(
            "extra"
        ),
    )
    return StackResult(
        rows, joined.filter(F.isnull("cost")).select(*table_key, headers)
    )
