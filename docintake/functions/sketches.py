"""Fixed-size sketch aggregates for counts that would otherwise shuffle every distinct value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 kB per sketch, a standard error of 0.8%, and exact counts for small sets.
_LOG_REGISTERS = 14


def distinct_sketch(values: Column | str) -> Column:
    """Build a HyperLogLog sketch of the non-null values, for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return F.hll_sketch_agg(values, _LOG_REGISTERS)


def frequent_items(values: Column, inverse_support: int) -> Column:
    """Return ``struct<item, count>`` estimates covering every value in at least ``1 / inverse_support`` of the rows.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, so the counts
    are accurate to within a tenth of the support threshold.
    """
    return F.call_function(
        "approx_top_k", values, F.lit(2 * inverse_support), F.lit(40 * inverse_support)
    )
