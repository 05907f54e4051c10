"""Column expressions for file paths that use ``/`` as the separator."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_MARKER = "photos"
SCANS_FOLDER = "scans/"
IMAGE_SUFFIX = ".jpg"
_MAX_NAME_HINT_LENGTH = 80
_GLOB_TOKEN_PATTERN = re.compile(
    r"\{(?P<choices>[^{}]*)\}|\[(?P<members>[^\[\]]+)\]|\\?.", re.DOTALL
)


def unescape(path: Column) -> Column:
    """Decode the percent escapes in ``path``, preserving plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def source_file() -> Column:
    """Return the full path of the input file for each row of a file source."""
    return unescape(F.col("_metadata.file_path"))


def file_name(path: Column) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, "(?s)(.*)/", 1)


def relative_to(path: Column, base_dir: str) -> Column:
    """Remove the ``base_dir`` prefix from ``path``."""
    return F.substr(path, F.lit(len(base_dir.rstrip("/")) + 2))


def label_from_path(path: Column, marker: str = LABEL_MARKER) -> Column:
    """Return the class label, which is the segment after the ``marker`` directory, or an empty string if absent."""
    return F.regexp_extract(path, re.escape(marker) + "/([^/]+)", 1)


def is_hidden(path: Column) -> Column:
    """Check whether any segment starts with an underscore or a dot, which indicates a temporary or system file."""
    return path.rlike(r"(\A|/)[_.]")


def name_matches(path: Column, glob: str) -> Column:
    """Check whether the file name matches a glob. Supports ``*``, ``?``, ``[a-z]``, ``[!a-z]`` and ``{jpg,png}``."""

    def token_to_regex(token: re.Match) -> str:
        if token["choices"] is not None:
            return f"(?:{'|'.join(_GLOB_TOKEN_PATTERN.sub(token_to_regex, choice) for choice in token['choices'].split(','))})"
        if token["members"]:
            return f"[{re.sub('^!', '^', token['members'])}]"
        return {"*": ".*", "?": "."}.get(token[0]) or re.escape(token[0][-1])

    return file_name(path).rlike(
        rf"(?s)\A{_GLOB_TOKEN_PATTERN.sub(token_to_regex, glob)}\z"
    )


def skip_reason(path: Column, file_size: Column, suffix: str = IMAGE_SUFFIX) -> Column:
    """Return why image ingestion skips a file (``hidden``, ``suffix`` or ``empty``), or null if it is ingested."""
    return (
        F.when(is_hidden(path), "hidden")
        .when(~path.endswith(suffix), "suffix")
        .when(file_size == 0, "empty")
    )


def bucketed_path(name: Column, by: Column | None = None) -> Column:
    """Prefix ``name`` with one of 256 hash bucket directories, so that no single directory holds all files.

    The bucket key is ``by`` if given, otherwise ``name``.
    """
    return F.concat(
        F.substring(F.sha2(name if by is None else by.cast("string"), 256), 1, 2),
        F.lit("/"),
        name,
    )


def safe_path(untrusted_name: Column, *key_cols: Column | str) -> Column:
    """Build a relative path that is unique per key and safe from path traversal for any ``untrusted_name``.

    A digest of ``key_cols`` makes the path unique. The sanitized end of the name is appended for
    readability and to preserve the file extension.
    """
    digest = F.substring(F.sha2(F.to_json(F.struct(*key_cols)), 256), 1, 40)
    sanitized_name = F.right(
        F.regexp_replace(file_name(untrusted_name), "[^A-Za-z0-9._-]", "_"),
        F.lit(_MAX_NAME_HINT_LENGTH),
    )
    return bucketed_path(F.concat_ws("-", digest, sanitized_name))
