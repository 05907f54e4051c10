"""Helpers for array operations within a single row, such as processing the bounding boxes of one page."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def apply(func: str | Callable[..., Column], *cols: Column | str) -> Column:
    """Apply ``func``, a Python function or a SQL lambda such as ``(a, b) -> a + b``, to one or two columns.

    Each argument is evaluated once. An expression used directly inside an array lambda is
    re-evaluated for every element, even if an earlier step assigned it to its own column.
    """
    singleton_arrays = map(F.array, cols)
    higher_order_func = F.transform if len(cols) == 1 else F.zip_with
    if isinstance(func, str):
        return F.call_function(
            higher_order_func.__name__, *singleton_arrays, F.expr(func)
        )[0]
    return higher_order_func(*singleton_arrays, func)[0]


def loop_until_sql(start: str, step: str, until: str) -> str:
    """Build SQL for a per-row loop that sets ``state`` to ``start``, then to ``step`` until ``until`` is true.

    ``aggregate`` cannot exit early, so iterations run in batches of increasing size, and the remaining
    batches are skipped once the condition holds.
    """
    batch_sql = f"aggregate(array_repeat(0, n_steps), state, (state, _) -> if({until}, state, {step}))"
    batch_sizes = ", ".join(str(4**power) for power in range(1, 16))
    return f"aggregate(array({batch_sizes}), {start}, (state, n_steps) -> if({until}, state, {batch_sql}))"


def softmax(logits: Column) -> Column:
    """Compute a numerically stable softmax of ``logits`` in double precision."""
    exp_logits = apply(
        "(logits, top) -> transform(logits, logit -> exp(double(logit) - top))",
        logits,
        F.array_max(logits),
    )
    return apply(
        "odds -> aggregate(odds, 0d, (sum, x) -> sum + x, total -> transform(odds, x -> x / total))",
        exp_logits,
    )


def group_consecutive(items: Column, *fields: str) -> Column:
    """Split an array of structs into groups of consecutive elements with equal values in all ``fields``."""
    same_group_sql = " AND ".join(
        f"item.{field} <=> items[at - 1].{field}" for field in fields
    )
    group_starts_sql = f"items -> array_compact(transform(items, (item, at) -> if(at > 0 AND {same_group_sql}, NULL, at)))"
    split_sql = """(items, starts) -> transform(
        starts, (start, run) -> slice(items, start + 1, coalesce(get(starts, run + 1), size(items)) - start)
    )"""
    return apply(
        lambda items: apply(split_sql, items, apply(group_starts_sql, items)), items
    )


def occurrences(values: Column) -> Column:
    """Return each element's ``value``, occurrence count (``total``) and 1-based occurrence number (``nth``)."""
    sorted_by_value = apply(
        "items -> sort_array(transform(items, (item, at) -> struct(item AS value, at AS place)))",
        values,
    )
    enumerate_sql = """groups -> transform(groups, equals -> transform(equals, (item, at) ->
        struct(item.place AS place, item.value AS value, at + 1 AS nth, size(equals) AS total)
    ))"""
    return F.sort_array(
        F.flatten(apply(enumerate_sql, group_consecutive(sorted_by_value, "value")))
    )


def sparse_to_dense(entries: Column, length: Column) -> Column:
    """Expand sparse ``struct<place, text>`` entries into ``length`` strings, filling gaps with empty strings.

    The ``place`` indices must be unique and less than ``length``.
    """
    fill_gaps_sql = """(sorted, length) -> concat(
        flatten(transform(sorted, (entry, at) ->
            array_append(array_repeat('', entry.place - coalesce(get(sorted, at - 1).place + 1, 0)), entry.text)
        )),
        array_repeat('', length - coalesce(try_element_at(sorted, -1).place + 1, 0))
    )"""
    return apply(fill_gaps_sql, F.sort_array(entries), length)
