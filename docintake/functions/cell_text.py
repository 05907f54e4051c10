"""Expressions for table cell text: joining OCR tokens, removing noise, naming columns and formatting CSV."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docintake.functions.arrays import apply, occurrences
from docintake.functions.text import strip

# Characters that OCR engines often produce when they misread cell borders.
NOISE_CHARACTERS = "'\"[]{}|"
_MONEY_PATTERN = r"[0-9]{1,12}\.[0-9]{2}"


def join_tokens(tokens: Column) -> Column:
    """Join a cell's tokens with spaces and strip the result. Empty and null tokens still add a separator."""
    return strip(F.array_join(tokens, " ", ""))


def remove_noise(text: Column) -> Column:
    """Remove OCR noise characters from ``text`` without stripping whitespace afterwards."""
    return F.translate(text, NOISE_CHARACTERS, "")


def letter_suffix(number: Column) -> Column:
    """Return the suffix `` a`` to `` z`` for 1 to 26, then `` aa``, `` ab`` and so on."""
    # Seven letters are enough for any int.
    to_letters_sql = """number -> aggregate(
        sequence(1, 7),
        struct(bigint(number) AS rest, '' AS letters),
        (left_to_do, _) -> if(left_to_do.rest = 0, left_to_do, struct(
            (left_to_do.rest - 1) div 26 AS rest,
            char(ascii('a') + (left_to_do.rest - 1) % 26) || left_to_do.letters AS letters
        )),
        done -> ' ' || done.letters
    )"""
    return apply(to_letters_sql, number)


def number_suffix(number: Column) -> Column:
    """Return the suffix ``1``, ``2``, ``3`` and so on, without a leading space."""
    return number.cast("string")


def suffix_duplicate_names(
    names: Column, suffix_func: Callable[[Column], Column] = letter_suffix
) -> Column:
    """Append a suffix to every occurrence of a duplicate name, left to right. Unique names are unchanged.

    Suffixes are added in a single pass, so names can still collide: ``x, x, x a`` gives ``x a, x b, x a``.
    """

    def add_suffix(name: Column) -> Column:
        return F.when(
            name.total > 1, F.concat(name.value, suffix_func(name.nth))
        ).otherwise(name.value)

    def rename_if_needed(names: Column) -> Column:
        return F.when(F.array_distinct(names) == names, names).otherwise(
            F.transform(occurrences(names), add_suffix)
        )

    return apply(rename_if_needed, names)


def median_length(texts: Column) -> Column:
    """Return the median length of ``texts`` in code points, or null for an empty array."""
    median_sql = "sorted -> (get(sorted, shiftright(size(sorted) - 1, 1)) + get(sorted, shiftright(size(sorted), 1))) / 2"
    return apply(median_sql, F.sort_array(F.transform(texts, F.length)))


def format_csv(headers: Column, body_rows: Column) -> Column:
    """Format a table as CSV with a leading row index column. Fields are quoted only when necessary."""

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)

    def format_line(index: Column, cells: Column) -> Column:
        return F.concat(
            F.concat_ws(",", index, F.transform(cells, format_field)), F.lit("\n")
        )

    body = F.transform(
        body_rows, lambda cells, index: format_line(index.cast("string"), cells)
    )
    return F.concat_ws("", format_line(F.lit(""), headers), body)


def parse_money(text: Column) -> Column:
    """Parse an amount such as ``$1,234.50``, ``-12.00`` or ``(12.00)`` as a decimal. Return null for other text."""
    cleaned = F.translate(text, "$,", "")
    is_amount = cleaned.rlike(rf"\A(?:-?{_MONEY_PATTERN}|\({_MONEY_PATTERN}\))\z")
    return F.when(is_amount, F.translate(cleaned, "()", "-").try_cast("decimal(18,2)"))
