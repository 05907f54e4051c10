"""Extract top-level headers from raw RFC 822 messages without parsing the body or leaving the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from docintake.functions.arrays import apply
from docintake.functions.text import strip

_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_COMMENT_PATTERN = r"\((?:[^()\\]++|\\.|\([^()]*+\))*+\)"
ENCODED_WORD_PATTERN = r"=\?[^?\s]+\?[bBqQ]\?[ ->@-~]*\?="
_ADDRESS_PATTERN = (
    rf'(?:{_QUOTED_STRING_PATTERN}|(?<![^\s<>:"])[^\s<>:"@]++)@[^\s<>"]++'
)


def header_block(raw_message: Column) -> Column:
    """Return the unfolded header lines before the first blank line, each preceded by a line feed."""
    text = F.concat(F.lit("\n"), raw_message.cast("string"))
    headers = F.substring_index(F.substring_index(text, "\n\r\n", 1), "\n\n", 1)
    return F.regexp_replace(headers, r"\r?\n(?=[ \t])", "")


def header_value(headers: Column, name: str) -> Column:
    """Return the stripped value of the first header matching ``name`` (case-insensitive), or null if absent."""
    return strip(
        F.get(
            F.regexp_extract_all(
                headers, F.lit(rf"(?i)\n{re.escape(name)}[ \t]*:([^\n]*)")
            ),
            0,
        )
    )


def first_address(header: Column) -> Column:
    """Return the first address in an address header, lowercased, or null if there is none.

    A display name may itself look like an address, so the address in angle brackets takes precedence.
    """

    def extract_address(mailbox: Column) -> Column:
        bracketed_address = F.regexp_substr(
            mailbox, F.lit(r"<[^<>@]*+@[^<>]*+>(?=[^<>]*+\z)")
        )
        return F.lower(
            F.regexp_substr(
                F.coalesce(bracketed_address, mailbox), F.lit(_ADDRESS_PATTERN)
            )
        )

    without_names = F.regexp_replace(
        header,
        rf"({_QUOTED_STRING_PATTERN}@)|{_QUOTED_STRING_PATTERN}|{_COMMENT_PATTERN}|{ENCODED_WORD_PATTERN}",
        "$1",
    )
    mailboxes = F.regexp_extract_all(
        without_names, F.lit(rf"(?:<[^<>]*+>|{_QUOTED_STRING_PATTERN}|[^,;])++"), 0
    )
    return apply(
        extract_address,
        F.get(F.filter(mailboxes, lambda mailbox: mailbox.contains("@")), 0),
    )
