"""String and time expressions whose built-in equivalents depend on the locale or the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_SECONDS_PER_DAY = 24 * 60 * 60


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 date, time and offset into a timestamp, returning null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
