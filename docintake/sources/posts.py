"""Read and parse social media posts from JSON-lines files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.functions.arrays import apply
from docintake.functions.json_records import (
    as_array,
    as_integer,
    as_string,
    get_json_field,
    with_json_object,
)
from docintake.functions.text import iso_instant


def _parse_hashtags(hashtags: Column) -> Column:
    return F.transform(
        as_array(hashtags),
        lambda hashtag: apply(as_string, get_json_field(hashtag, "text")),
    )


# Maps each column to its source JSON field and parser.
_COLUMNS = {
    "post_id": ("id", as_integer),
    "created_at": ("created_at", lambda value: apply(iso_instant, as_string(value))),
    "user_id": ("user.id", as_integer),
    "lang": ("lang", as_string),
    "text": ("full_text", as_string),
    "hashtags": ("entities.hashtags", _parse_hashtags),
}
POST_COLUMNS = ("post_id", "created_at", "user_id", "lang", "text")


def parse_posts(
    lines: DataFrame, columns: Sequence[str] = POST_COLUMNS, *, strict: bool = False
) -> DataFrame:
    """Replace ``line`` with the typed ``columns`` and ``corrupt_line``, extracting only the requested fields.

    If a line is not one complete JSON object, its text is kept in ``corrupt_line`` and the typed columns
    are null. With ``strict``, a malformed line fails the job instead.
    """
    parsed = with_json_object(
        lines, "line", [_COLUMNS[name][0] for name in columns], "_post"
    )
    post = F.col("_post")
    if strict:
        parsed = parsed.filter(
            F.assert_true(
                post.isNotNull(), F.concat(F.lit("Malformed line: "), "line")
            ).isNull()
        )
    typed_cols = {
        name: _COLUMNS[name][1](F.col(f"_post.{_COLUMNS[name][0]}")) for name in columns
    }
    return parsed.withColumns(
        {**typed_cols, "corrupt_line": F.when(post.isNull(), F.col("line"))}
    ).drop("line", "_post")


def filter_well_formed(posts: DataFrame) -> DataFrame:
    """Keep only the rows from :func:`parse_posts` that parsed as JSON objects."""
    return posts.filter(F.col("corrupt_line").isNull()).drop("corrupt_line")


def read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read every non-blank ``line`` of ``files`` (paths, folders or globs) in one scan, with its ``source_file``."""
    lines = spark.read.text(list(files)).select(
        paths.source_file().alias("source_file"), F.col("value").alias("line")
    )
    return lines.filter(F.col("line").rlike(r"[^ \t]"))


def read_posts(
    spark: SparkSession,
    files: Sequence[str],
    columns: Sequence[str] = POST_COLUMNS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read ``files`` with :func:`read_lines` and parse the lines with :func:`parse_posts`."""
    return parse_posts(read_lines(spark, files), columns, strict=strict)
