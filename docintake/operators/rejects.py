"""Reject handling: invalid input is written to a separate table, counted and logged, never silently dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docintake.operators.arrow_stages import small_arrow_batches
from docintake.session import materialize_with_metrics, new_temp_path

_LOG = logging.getLogger("docintake")


def log_rejects(count: int, path: str) -> None:
    """Log a warning with the number of rejects written to ``path``, if there are any."""
    if count:
        _LOG.warning(
            "%d rows could not be used in full; they are listed in %s", count, path
        )


def write_rejects(rejects: DataFrame, path: str | None = None) -> int:
    """Write ``rejects`` to a new ``path`` (by default under the shared folder), then log and return the row count."""
    path = path or new_temp_path(rejects.sparkSession, "rejects")
    observation = Observation()
    rejects.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    log_rejects(count := observation.get["rows"], path)
    return count


def set_aside(
    df: DataFrame, path: str | None = None, reason: str = "error"
) -> DataFrame:
    """Materialize ``df``, pass rows with a ``reason`` to :func:`write_rejects`, and return the rest without that column."""
    with small_arrow_batches(df.sparkSession):
        materialized, metrics = materialize_with_metrics(df, rejects=F.count(reason))
    if path or metrics["rejects"]:
        write_rejects(materialized.filter(F.isnotnull(reason)), path)
    return materialized.filter(F.isnull(reason)).drop(reason)
