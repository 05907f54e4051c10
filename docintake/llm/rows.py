"""DataFrame steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from docintake.functions.arrays import apply
from docintake.llm.arrays import iter_batch_slices
from docintake.operators.skew import (
    bitmap_position,
    build_id_bitmap,
    join_lookup,
    repartition_small_input,
)
from docintake.session import materialize

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_MAX_BROADCAST_CELLS = 4_000_000


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Deal an input of a few megabytes out to all cores. Anything larger is worked on where it is read."""
    return repartition_small_input(frame, small_per_core=_SMALL_INPUT_BYTES_PER_CORE)


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Partition rows that stand for far more work than their bytes, which Spark would merge into few tasks."""
    spark = frame.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return frame.repartition(n_tasks, *keys)


def batched_text_udf(
    function: Callable[..., Sequence], returns: str
) -> Callable[..., Column]:
    """A struct column computed from a text column, and any further ones, a few megabytes at a time.

    ``function`` gets Arrow arrays and gives one array or list for each field of ``returns``.
    """
    spark_type = StructType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def in_portions(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for portion in iter_batch_slices(columns[0]):
            values = function(*(column[portion] for column in columns))
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(values, arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    in_portions.__name__ = function.__name__
    # Without the mark, Spark would repeat the call for every field and filter that uses its result.
    return F.arrow_udf(in_portions, spark_type).asNondeterministic()


def seeded_random_ints(seed: int, id_column: str, count: int) -> Column:
    """Up to eight unsigned 32-bit numbers: the start of the SHA-256 of ``seed:id``, where a null id is empty."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256
    )
    numbers = ", ".join(
        f"bigint(conv(substr(digest, {8 * place + 1}, 8), 16, 10))"
        for place in range(count)
    )
    return apply(f"digest -> array({numbers})", digest)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many leading underscores as it takes to differ from every column of ``frame``."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, in place of any column of the same name."""
    holder = unique_column_name(frame, "fields")
    held = frame.withColumn(holder, struct)
    return held.withColumns(
        {name: held[holder][name] for name in held.schema[holder].dataType.names}
    ).drop(holder)


def deduplicate_by_id(
    frame: DataFrame, id_column: str, order: Sequence[str]
) -> DataFrame:
    """Leave out rows without an id, and keep the greatest by ``order`` of rows that share one.

    Only the ids are read to find out; whole rows are shuffled only if some id does repeat.
    """
    named = frame.where(F.isnotnull(id_column))
    if named.groupBy(F.col(id_column).alias("id")).count().where("count > 1").isEmpty():
        return named
    place = unique_column_name(frame, "place")
    ranked = F.row_number().over(
        Window.partitionBy(id_column).orderBy(*map(F.desc, order))
    )
    return named.withColumn(place, ranked).where(F.col(place) == 1).drop(place)


def join_bitmap(
    frame: DataFrame, own_id: Column, bitmap: DataFrame, n_words: int, how: str
) -> DataFrame:
    """Join rows to the word of an :func:`~.skew.id_bitmap` that has their id.

    Up to four million words, enough for a quarter of a billion consecutive ids, are broadcast, so that
    no text moves; more are shuffled.
    """
    lookup, (word, bit) = (
        F.broadcast(bitmap) if n_words <= _MAX_BROADCAST_CELLS else bitmap
    ), bitmap_position(own_id)
    return frame.join(
        lookup, (word == lookup["_word"]) & (bit.bitwiseAND(lookup["_bits"]) != 0), how
    )


def filter_by_ids(frame: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """A ``left_semi`` or ``left_anti`` join on the only column of ``ids``, a bigint, by way of a bitmap."""
    [name], (bitmap, found) = ids.columns, build_id_bitmap(ids)
    return join_bitmap(frame, frame[name], bitmap, found["words"], how)


def group_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Add to rows with equal ``fingerprint`` their smallest ``id`` as ``original``, and their number as ``copies``."""
    groups = rows.groupBy("fingerprint").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    found = join_lookup(
        rows,
        materialize(groups.where("copies > 1")),
        ["fingerprint"],
        "left",
        spread_by=["id"],
    )
    return found.withColumns(
        {
            "original": F.coalesce("original", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def with_prefix_scan(
    frame: DataFrame,
    keys: Sequence[str],
    stretch: str,
    order: str,
    **scans: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add, for each ``name=(aggregate, column)``, that aggregate of all earlier rows with equal ``keys``.

    Rows are ordered by ``stretch`` and then by ``order``; the first gets null. Each stretch is scanned
    on its own, and only one total per stretch meets the others. ``aggregate`` is a sum or a maximum.
    """
    inside = (
        Window.partitionBy(*keys, stretch)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    across = (
        Window.partitionBy(*keys)
        .orderBy(stretch)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = frame.groupBy(*keys, stretch).agg(
        *(total(column).alias(name) for name, (total, column) in scans.items())
    )
    carries = F.struct(
        *(total(name).over(across).alias(name) for name, (total, _) in scans.items())
    )
    scanned = frame.join(
        totals.select(*keys, stretch, carries.alias("carry")), [*keys, stretch]
    )
    for name, (total, column) in scans.items():
        local = total(column).over(inside)
        carry = F.col("carry")[name]
        both = (
            F.greatest(local, carry)
            if total is F.max
            else F.coalesce(local + carry, local, carry)
        )
        scanned = scanned.withColumn(name, both)
    return scanned.drop("carry")
