"""Helpers for building small input tables from inline test data."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docintake.sources.tables import SCHEMAS, table_path


def at(month=1, day=1, *time_parts):
    """Return a UTC timestamp in 2025."""
    return datetime(2025, month, day, *time_parts, tzinfo=timezone.utc)


def _make_arrow_table(schema, rows):
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples, with missing values as null. ``schema`` is DDL or an input table name."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def write_tables(folder, **tables):
    """Write all input tables to ``folder``, leaving unspecified ones empty. Requires an active SparkSession."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def make_image_file_row(image_id, path, content, **overrides):
    """Build a row for the ``image_files`` table."""
    timestamps = {"modification_time": at(), "arrived_at": at()}
    return {
        "image_id": image_id,
        "path": path,
        "content": content,
        "length": len(content),
        **timestamps,
        **overrides,
    }


def read_stored_rows(data_dir, table_name):
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()
