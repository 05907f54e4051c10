"""Strict parsing of JSON records in which any field may be missing, repeated, deeply nested or of the wrong type.

Each requested field is read as a string and cast afterwards, so a bad field does not invalidate the
whole record. Spark skips all other fields without recursion, at any depth, and keeps the last value
of a duplicate key. It would not distinguish the string "5" from the number 5, so a prefix is added
to every string, including keys, before parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions.arrays import apply

_STRING_PREFIX = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_MAX_PARSER_LIMITS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_MAX_PARSER_LIMITS,
}
# Spark can skip values of any nesting depth, but can only copy values up to 1000 levels deep.
_DEEPEST_COPY, _LEVELS_KEPT = 1000, 500
_NEXT_BRACKET_PATTERN = r'(?s)\G(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)*+[\[\]{}]'


def truncate_nesting(json_col: str) -> Column:
    """Empty every container nested more than 500 levels deep. ``json_col`` must hold a valid JSON object or array."""
    is_opening_sql = "right(piece, 1) IN ('[', '{')"
    truncate_sql = f"""pieces -> aggregate(
        pieces,
        struct(1 AS at, 0 AS depth, 1 AS uncopied, '' AS kept),
        (so_far, piece) -> struct(
            so_far.at + 1 AS at,
            so_far.depth + if({is_opening_sql}, 1, -1) AS depth,
            if(so_far.depth > {_LEVELS_KEPT}, so_far.at + 1, so_far.uncopied) AS uncopied,
            CASE WHEN so_far.depth = {_LEVELS_KEPT} AND {is_opening_sql}
                THEN so_far.kept || array_join(slice(pieces, so_far.uncopied, so_far.at + 1 - so_far.uncopied), '')
                WHEN so_far.depth = {_LEVELS_KEPT + 1} AND NOT {is_opening_sql} THEN so_far.kept || right(piece, 1)
                ELSE so_far.kept END AS kept
        ),
        so_far -> so_far.kept || array_join(slice(pieces, so_far.uncopied, size(pieces)), '')
    )"""
    return apply(
        truncate_sql, F.regexp_extract_all(json_col, F.lit(_NEXT_BRACKET_PATTERN), 0)
    )


def _prefix_strings(json_col: Column | str) -> Column:
    return F.regexp_replace(json_col, _STRING_PATTERN, f'"{_STRING_PREFIX}$1')


def _fields(keys: Sequence[str], prefix: str = "") -> str:
    """Build DDL struct fields for ``keys``, where ``a.b`` is the field ``b`` nested in the object ``a``."""
    nested_keys: dict[str, list[str]] = {}
    for key in keys:
        parent, *subkeys = key.split(".", 1)
        nested_keys.setdefault(parent, []).extend(subkeys)
    field_types = {
        key: f"struct<{_fields(subkeys, prefix)}>" if subkeys else "string"
        for key, subkeys in nested_keys.items()
    }
    return ", ".join(
        f"`{prefix}{key}`: {data_type}" for key, data_type in field_types.items()
    )


def _parse_with_sentinel(json_col: Column | str, *fields: str) -> Column:
    """Parse ``json_col`` and a trailing sentinel into the array ``items``, setting ``fault`` on a parse error.

    By default, the parser ignores anything after the first value. Wrapping the input in an array forces
    it to read up to the sentinel, which the input cannot forge because the sentinel's key has no prefix.
    """
    wrapped = F.concat(
        F.lit('{"items":['), _prefix_strings(json_col), F.lit(',{"_end":0}]}')
    )
    schema = (
        f"items array<struct<{', '.join([*fields, '_end: string'])}>>, fault string"
    )
    return F.from_json(
        wrapped, schema, _PARSER_OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    )


def _is_fully_parsed(parsed: Column) -> Column:
    return (F.size(parsed["items"]) == 2) & F.get(parsed["items"], 1)[
        "_end"
    ].isNotNull()


def with_json_object(
    df: DataFrame, json_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the struct ``output_col`` with the values of ``keys``, or null unless ``json_col`` is exactly one object.

    Requested values too deeply nested to copy go through :func:`truncate_nesting`, which preserves their upper levels.
    """
    parsed = F.col(output_col)
    without_open_brackets = F.replace(
        F.replace(F.col(json_col), F.lit("[")), F.lit("{")
    )
    n_open_brackets = F.octet_length(json_col) - F.octet_length(without_open_brackets)
    may_exceed_depth = (F.octet_length(json_col) >= _DEEPEST_COPY) & (
        n_open_brackets >= _DEEPEST_COPY
    )
    first_parse = _parse_with_sentinel(
        F.when(may_exceed_depth, truncate_nesting(json_col)).otherwise(F.col(json_col)),
        _fields(keys, _STRING_PREFIX),
    )
    # Spark also continues after a syntax error in a requested field. Only a parse with no requested fields can
    # distinguish that from a type mismatch, so reparse the few records that have a fault or may have been truncated.
    has_valid_syntax = apply(
        lambda reparsed: reparsed["fault"].isNull() & _is_fully_parsed(reparsed),
        _parse_with_sentinel(json_col),
    )
    is_valid_record = _is_fully_parsed(parsed) & (
        parsed["fault"].isNull() & ~may_exceed_depth | has_valid_syntax
    )
    record = F.when(
        is_valid_record,
        F.get(parsed["items"], 0).dropFields("_end").cast(f"struct<{_fields(keys)}>"),
    )
    # Exploding a single-element array blocks predicate pushdown, which would duplicate the parse in later filters.
    for expr in (first_parse, record):
        df = df.withColumn(output_col, F.explode(F.array(expr)))
    return df


def has_null(json_col: str, key: str) -> Column:
    """Check whether the object in ``json_col`` contains the text ``null`` and has ``key``.

    A parsed null alone does not distinguish an explicit null from a missing key.
    """
    without_nulls = F.replace(_prefix_strings(json_col), F.lit("null"), F.lit("true"))
    value = F.from_json(
        without_nulls, f"struct<{_fields([key], _STRING_PREFIX)}>", _PARSER_OPTIONS
    )[_STRING_PREFIX + key]
    return F.col(json_col).contains("null") & value.isNotNull()


def members(value: Column, *keys: str) -> Column:
    """Extract ``keys`` from a JSON object into a struct. Return null for any other JSON type."""
    parsed = F.from_json(
        value, f"struct<{_fields(keys, _STRING_PREFIX)}>", _PARSER_OPTIONS
    ).cast(f"struct<{_fields(keys)}>")
    return F.when(value.startswith("{"), parsed)


def get_json_field(value: Column, key: str) -> Column:
    """Return the value of ``key`` in a JSON object."""
    return members(value, key)[key]


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(
        value.startswith(_STRING_PREFIX),
        F.substr(value, F.lit(len(_STRING_PREFIX) + 1)),
    )


def as_integer(value: Column) -> Column:
    """Cast a JSON number or a string of digits to a 64-bit integer. Return null if the cast fails."""
    return F.coalesce(as_string(value), value).try_cast("bigint")


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or an empty array for any other JSON type."""
    return F.when(
        value.startswith("["), F.from_json(value, "array<string>", _PARSER_OPTIONS)
    ).otherwise(F.array())
