"""An image table partitioned by arrival day, so that most queries scan only a few partitions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docintake.session import materialize, preferring
from docintake.sources.stored import AppendTable

# Only Spark's V2 Parquet reader supports aggregate pushdown, but it does not support dynamic partition pruning.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class DailyImages(AppendTable):
    """A table of image files with at least ``day`` and ``length`` columns. Filters on ``day`` prune partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        super().__init__(spark, path, schema, partition_by=["day"])

    def of_days(self, days_df: DataFrame) -> DataFrame:
        """Return the images whose ``day`` appears in ``days_df``, using dynamic partition pruning."""
        # Dynamic pruning requires a filter on the other side of the join. Distinct days are few enough to broadcast.
        distinct_days_df = (
            days_df.filter(f"day BETWEEN DATE '{date.min}' AND DATE '{date.max}'")
            .select("day")
            .distinct()
        )
        return self.read().join(F.broadcast(distinct_days_df), "day", "left_semi")

    @contextmanager
    def footers(self) -> Iterator[DataFrame]:
        """Yield the table with aggregate pushdown, so count, min and max (overall or by day) read only footers."""
        with preferring(self._spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            yield self.read()

    def summary(self) -> DataFrame:
        """Return ``n_files``, ``min_length`` and ``max_length`` per ``day``, reading only Parquet footers."""
        length_aggs = F.min("length").alias("min_length"), F.max("length").alias(
            "max_length"
        )
        with self.footers() as images_df:
            return materialize(
                images_df.groupBy("day").agg(
                    F.count("*").alias("n_files"), *length_aggs
                )
            )
