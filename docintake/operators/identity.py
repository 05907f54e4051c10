"""Assign consecutive row numbers without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.session import materialize


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    start: int,
    output_col: str,
    condition: Column | None = None,
) -> tuple[DataFrame, int]:
    """Number rows from ``start`` by ascending ``order_by``; return the DataFrame and the count of numbered rows.

    Rows that fail ``condition`` get null. Rows are range-partitioned, indexed within each partition and
    materialized, so a retried task cannot change a number later. Only one summary row per partition is
    collected, to compute the partition offsets.
    """
    should_number = F.lit(True) if condition is None else condition.eqNullSafe(True)
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(should_number.desc(), *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        indexed.filter(should_number)
        .groupBy("_range")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    )
    partition_starts = list(
        accumulate((n_rows for _, _, n_rows in partitions), initial=start)
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    for (partition_id, min_row_id, _), partition_start in zip(
        partitions, partition_starts
    ):
        offsets[partition_id] = partition_start - min_row_id
    numbered = indexed.withColumn(
        output_col,
        F.when(should_number, F.col("_place") + F.get(F.lit(offsets), "_range")),
    )
    return numbered.drop("_range", "_place"), partition_starts[-1] - start
