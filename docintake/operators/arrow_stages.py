"""The two ways in which per-row Python helpers run inside Spark, both over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from docintake.session import preferring

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_MAX_BATCH_BYTES = 8 << 20
_MAX_BATCH_ROWS = 10_000
_MAX_MODEL_BYTES = 512 << 20
_CHUNK_SIZE = 256


class BroadcastModel:
    """A broadcast model that each Python worker unpacks once and then keeps across its tasks."""

    def __init__(self, spark: SparkSession, model: object) -> None:
        packed = cloudpickle.dumps(model)
        if len(packed) > _MAX_MODEL_BYTES:
            raise ValueError(
                "This model is too large to broadcast; let it load its weights from shared storage."
            )
        self._slot = spark.sparkContext.broadcast({"packed": packed})

    @property
    def value(self):
        """The worker's copy of the model."""
        slot = self._slot.value
        if "model" not in slot:
            slot["model"] = cloudpickle.loads(slot["packed"])
        return slot["model"]


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Let jobs that run in this block send Python about a megabyte at a time, unless the caller chose a size.

    Spark's own batches grow with the partition, up to 10,000 rows or 64 MB, and every Python stage of every
    running task holds some of them. A row that is larger than a batch still arrives whole.
    """
    return preferring(spark, _SMALL_BATCH_CONF)


def _align_batches(
    batches: Iterable[Sequence[pa.Array]], together: int
) -> Iterator[Sequence[pa.Array]]:
    """The columns of each batch, with the rows that do not fill a group of ``together`` moved on to the next."""
    left_over = []
    for columns in batches:
        if left_over:
            columns = [pa.concat_arrays(parts) for parts in zip(left_over, columns)]
        n_rows = len(columns[0])
        end = n_rows - n_rows % (together or 1)
        left_over = [column[end:] for column in columns] if end < n_rows else []
        if end:
            yield [column[:end] for column in columns]
    if left_over:
        yield left_over


def _apply_to_rows(
    function: Callable, columns: Sequence[pa.Array], together: int
) -> Iterator:
    """One result per row. With ``together``, ``function`` takes lists of that many values and answers for each."""
    step = together or _CHUNK_SIZE
    for at in range(0, len(columns[0]), step):
        values = [column[at : at + step].to_pylist() for column in columns]
        yield from function(*values) if together else map(function, *values)


def batched_udf(
    function: Callable, returns: str, together: int = 0
) -> Callable[..., Column]:
    """A column function for helpers that give one small value per row.

    The other columns stay in the JVM, and Spark drops the call if its result is never used. Filters
    are not pushed below the call, so apply them first. A model can ask for several rows ``together``.
    """
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = _apply_to_rows(function, columns, together)
        # Nested Python objects take many times their Arrow size, so they are converted in portions.
        portions = (
            list(islice(results, _CHUNK_SIZE))
            for _ in range(0, len(columns[0]) + 1, _CHUNK_SIZE)
        )
        return pa.concat_arrays([pa.array(portion, arrow_type) for portion in portions])

    def apply_to_groups(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Spark passes a single argument without a tuple around it.
        arguments = (
            batch if isinstance(batch, tuple) else (batch,) for batch in batches
        )
        return (apply(*columns) for columns in _align_batches(arguments, together))

    udf = apply_to_groups if together else apply
    udf.__name__ = function.__name__
    # Without the mark, Spark would repeat the call inside every filter on its result.
    return F.arrow_udf(udf, spark_type).asNondeterministic()


def expand_rows(
    frame: DataFrame,
    function: Callable[..., Iterable[tuple]],
    arguments: Sequence[Column | str],
    returns: str,
    keep: Sequence[str],
    together: int = 0,
) -> DataFrame:
    """One output row per tuple that ``function`` yields, preceded by the input's ``keep`` columns.

    A new column replaces a kept one of the same name. Output is handed back every few megabytes, so a
    batch of small files that decode to large rasters never has to fit in memory at once. With
    ``together``, ``function`` takes the arguments of that many rows as lists and gives the tuples of each.
    """
    added = StructType.fromDDL(returns)
    keep = [name for name in keep if name not in added.names]
    added_types = [to_arrow_type(field.dataType) for field in added]
    schema = StructType([*(frame.schema[name] for name in keep), *added])
    names, n_kept = schema.names, len(keep)

    def output(
        columns: Sequence[pa.Array], sources: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        positions = pa.array(sources, pa.int32())
        kept = [column.take(positions) for column in columns[:n_kept]]
        return pa.RecordBatch.from_arrays(
            [*kept, *map(pa.array, zip(*rows), added_types)], names
        )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _align_batches((batch.columns for batch in batches), together):
            sources, rows, size = [], [], 0
            for source, produced in enumerate(
                _apply_to_rows(function, columns[n_kept:], together)
            ):
                repeated = 0
                for place, row in enumerate(produced):
                    # Each further row of a source is another copy of its kept columns, which may outweigh the new ones.
                    if place == 1:
                        repeated = sum(
                            column.slice(source, 1).nbytes
                            for column in columns[:n_kept]
                        )
                    sources.append(source)
                    rows.append(row)
                    size += repeated + sum(
                        len(value) for value in row if isinstance(value, (bytes, str))
                    )
                    if size >= _MAX_BATCH_BYTES or len(rows) >= _MAX_BATCH_ROWS:
                        yield output(columns, sources, rows)
                        sources, rows, size = [], [], 0
            if rows:
                yield output(columns, sources, rows)

    expand.__name__ = function.__name__
    columns = (
        F.col(argument) if isinstance(argument, str) else argument
        for argument in arguments
    )
    inputs = frame.select(
        *keep,
        *(column.alias(f"_argument{index}") for index, column in enumerate(columns)),
    )
    return inputs.mapInArrow(expand, schema)
