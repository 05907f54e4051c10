"""Parse RFC 822 messages from a binary ``raw`` column into headers, MIME parts and body text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import timezone
from email import errors, header, utils
from email.message import Message
from email.parser import BytesHeaderParser
from email.policy import Compat32
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions.mail_headers import (
    ENCODED_WORD_PATTERN,
    first_address,
    header_block,
    header_value,
)
from docintake.functions.text import strip
from docintake.operators.arrow_stages import batched_udf, expand_rows
from docintake.operators.frames import columns_except

_HEADER_FOLD = re.compile(r"\r?\n(?=[ \t])")
_ENCODED_WORDS = re.compile(rf"{ENCODED_WORD_PATTERN}(?:[ \t]*{ENCODED_WORD_PATTERN})*")
_HEADER_LINES = re.compile(
    rb"(?:(?:From |[!-9;-~]*:|[ \t])[^\r\n]*(?:\r\n|\r|\n|\Z))*(?:\r\n|\r|\n)?"
)
_BOUNDARY_END = re.compile(rb"(--)?[ \t]*(?:\r\n|\r|\n|\Z)")
_PART_SCHEMA = """part_idx int, parent_idx int, content_type string, disposition string, filename string,
    charset string, payload binary, error string"""
# Exceptions that the standard library parser raises on malformed headers.
_PARSE_ERRORS = (errors.MessageError, ValueError, LookupError, TypeError)


def sender(headers: Column) -> Column:
    """Return the first From address in the ``headers`` block, lowercased and without its display name."""
    return first_address(header_value(headers, "From"))


def parse_subject(headers: Column) -> Column:
    """Return the Subject header with its RFC 2047 encoded words decoded."""

    def decode_words(match: re.Match) -> str:
        try:
            return "".join(
                _decode(data, charset)
                for data, charset in header.decode_header(match[0])
            )
        except errors.HeaderParseError:
            return match[0]

    def decode_subject(value: str | None) -> str | None:
        return value and _ENCODED_WORDS.sub(decode_words, value)

    return strip(
        batched_udf(decode_subject, "string")(header_value(headers, "Subject"))
    )


def parse_sent_at(headers: Column) -> Column:
    """Parse the Date header as a timestamp, assuming UTC if it has no offset."""

    def parse_epoch_seconds(value: str | None) -> int | None:
        try:
            sent_at = utils.parsedate_to_datetime(value)
            return int(
                sent_at.replace(tzinfo=sent_at.tzinfo or timezone.utc).timestamp()
            )
        except (*_PARSE_ERRORS, OverflowError):
            return None

    return F.timestamp_seconds(
        batched_udf(parse_epoch_seconds, "bigint")(header_value(headers, "Date"))
    )


def parse_headers(messages: DataFrame) -> DataFrame:
    """Add ``sender``, ``subject``, ``sent_at``, ``header_message_id`` and ``in_reply_to``; null if unparseable.

    Headers are extracted in the JVM, so bodies and attachments are never serialized to Python workers.
    """
    headers = F.col("_headers")
    header_columns = {
        "sender": sender(headers),
        "subject": parse_subject(headers),
        "sent_at": parse_sent_at(headers),
        "header_message_id": header_value(headers, "Message-ID"),
        "in_reply_to": header_value(headers, "In-Reply-To"),
    }
    return (
        messages.withColumn("_headers", header_block(F.col("raw")))
        .withColumns(header_columns)
        .drop("_headers")
    )


def explode_parts(messages: DataFrame) -> DataFrame:
    """Explode ``raw`` into one row per MIME part, with ``part_idx`` assigned depth-first from the root message.

    ``payload`` holds the transfer-decoded bytes and is null for containers. Parts may be nested to any
    depth. A parse failure loses only the affected field, or the children of a multipart whose boundary is
    missing, and is reported in that part's ``error``.
    """
    return expand_rows(
        messages, _parts, ["raw"], _PART_SCHEMA, columns_except(messages, "raw")
    )


def with_body_text(messages: DataFrame) -> DataFrame:
    """Add the ``part_idx`` and decoded ``text`` of the first plain-text part without a filename, or nulls if none."""

    def extract_body_text(raw: bytes | None) -> tuple:
        for part in _parts(raw):
            if part.content_type == "text/plain" and part.filename is None:
                return part.part_idx, _decode(part.payload, part.charset)
        return None, None

    body = batched_udf(extract_body_text, "part_idx int, text string")("raw")
    return messages.withColumn("_body", body).select(*messages.columns, "_body.*")


def register_sql_functions(spark: SparkSession) -> None:
    """Register the MIME parser as a SQL UDTF: ``SELECT * FROM mail, LATERAL mime_parts(mail.raw)``."""

    class MimeParts:
        def eval(self, raw: bytes | None):
            yield from _parts(raw)

    spark.udtf.register("mime_parts", F.udtf(MimeParts, returnType=_PART_SCHEMA))


class _Part(NamedTuple):
    part_idx: int
    parent_idx: int | None
    content_type: str
    disposition: str | None
    filename: str | None
    charset: str | None
    payload: bytes | None
    error: str | None


class _PlainHeaderPolicy(Compat32):
    """Email policy that unfolds and strips header values and decodes any raw UTF-8."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        return (
            _HEADER_FOLD.sub("", value)
            .strip()
            .encode("utf-8", "surrogateescape")
            .decode("utf-8", "replace")
        )


def _parts(raw: bytes | None) -> Iterator[_Part]:
    """Yield MIME parts depth-first, parsing one part's headers at a time to avoid the standard parser's recursion."""
    parser = BytesHeaderParser(policy=_PlainHeaderPolicy())
    stack, part_idx, part_errors = [] if raw is None else [(0, len(raw), None)], 0, []

    def try_parse(field: str, parse: Callable, *args):
        try:
            return parse(*args)
        except _PARSE_ERRORS as error:
            part_errors.append(f"unreadable {field}: {error}")
            return None

    while stack:
        start, end, parent_idx = stack.pop()
        body_start = _HEADER_LINES.match(raw, start, end).end()
        node = parser.parsebytes(raw[start:body_start])
        content_type, child_spans, charset, payload = (
            node.get_content_type(),
            [],
            None,
            None,
        )
        if content_type == "message/rfc822":
            child_spans = [(body_start, end)]
        elif content_type.startswith("multipart/"):
            child_spans = (
                try_parse("parts", _split_multipart, node, raw, body_start, end) or []
            )
        else:
            node.set_payload(raw[body_start:end])
            charset = try_parse("charset", node.get_content_charset)
            payload = try_parse("payload", partial(node.get_payload, decode=True))
        metadata = (
            node.get_content_disposition(),
            try_parse("file name", _get_filename, node),
            charset,
        )
        yield _Part(
            part_idx,
            parent_idx,
            content_type,
            *metadata,
            payload,
            "; ".join(part_errors) or None,
        )
        stack.extend((*span, part_idx) for span in reversed(child_spans))
        part_idx, part_errors = part_idx + 1, []


def _split_multipart(
    node: Message, raw: bytes, start: int, end: int
) -> list[tuple[int, int]]:
    """Return the start and end offsets of each child. The line break before a boundary belongs to the boundary."""
    boundary = node.get_boundary()
    if boundary is None:
        raise ValueError("no boundary is declared")
    spans, part_start = [], None
    for line_start, line_end, is_closing in _find_boundary_lines(
        raw, b"--" + boundary.encode(errors="replace"), start, end
    ):
        if part_start is not None and part_start < line_start:
            line_break = next(
                eol
                for eol in (b"\r\n", b"\n", b"\r", b"")
                if raw.endswith(eol, part_start, line_start)
            )
            spans.append((part_start, line_start - len(line_break)))
        if is_closing:
            break
        part_start = line_end
    if part_start is None:
        raise ValueError("its boundary never occurs")
    return spans


def _find_boundary_lines(
    raw: bytes, delimiter: bytes, start: int, end: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, is_closing)`` for each boundary line, then an implicit closing boundary at ``end``."""
    while (offset := raw.find(delimiter, start, end)) >= 0:
        start = offset + len(delimiter)
        if raw[offset - 1] in b"\r\n" and (
            suffix := _BOUNDARY_END.match(raw, start, end)
        ):
            yield offset, suffix.end(), bool(suffix[1])
    yield end, end, True


def _get_filename(node: Message) -> str | None:
    name = node.get_param("filename", header="content-disposition")
    name = node.get_param("name") if name is None else name
    return (
        _decode(name[2].encode("raw-unicode-escape"), name[0])
        if isinstance(name, tuple)
        else name
    )


def _decode(data: bytes, charset: str | None) -> str:
    """Decode with ``charset``, falling back to UTF-8 if it is missing or unknown. Invalid bytes become U+FFFD."""
    try:
        # Re-encode to replace the lone surrogates that some codecs produce.
        return (
            data.decode((charset or "utf-8").partition("*")[0], "replace")
            .encode(errors="replace")
            .decode()
        )
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")
