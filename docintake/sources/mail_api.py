"""Parse stored mail API responses.

A response has a unique ``response_id``, its ``mailbox``, the ``endpoint`` that was called (``labels``
or ``message``), ``fetched_at`` and the JSON ``body``. It is valid if the body is one complete JSON
object without an ``error``; :func:`failures` returns the invalid responses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.functions.arrays import apply
from docintake.functions.json_records import (
    as_array,
    as_integer,
    as_string,
    has_null,
    get_json_field,
    members,
    with_json_object,
)
from docintake.functions.json_trees import parse_json_tree
from docintake.operators.arrow_stages import expand_rows
from docintake.operators.skew import get_latest_rows

_RECENCY_COLUMNS = ("fetched_at", "response_id")
# The first and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _parse_epoch_millis(value: Column) -> Column:
    millis = as_integer(value)
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), F.timestamp_millis(millis))


def _get_header(headers: Column, name: str) -> Column:
    parsed = F.transform(
        as_array(headers), lambda header: members(header, "name", "value")
    )
    matches = F.filter(
        parsed, lambda header: F.lower(as_string(header["name"])) == name
    )
    return apply(as_string, F.get(matches, 0).value)


# Maps each message column to its source JSON field and parser.
_MESSAGE_COLUMNS = {
    "message_id": ("id", as_string),
    "thread_id": ("threadId", as_string),
    "internal_date": ("internalDate", _parse_epoch_millis),
    "label_ids": ("labelIds", lambda ids: F.transform(as_array(ids), as_string)),
    "snippet": ("snippet", as_string),
    "mime_type": ("payload.mimeType", as_string),
    "from_header": ("payload.headers", lambda headers: _get_header(headers, "from")),
    "subject": ("payload.headers", lambda headers: _get_header(headers, "subject")),
}


def _is_valid_response() -> Column:
    return (
        F.isnotnull("_answer") & F.isnull("_answer.error") & ~has_null("body", "error")
    )


def _parse_valid_responses(
    responses: DataFrame, endpoint: str, fields: Sequence[str]
) -> DataFrame:
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint)
    return with_json_object(
        endpoint_responses, "body", ["error", *fields], "_answer"
    ).filter(_is_valid_response())


def failures(responses: DataFrame) -> DataFrame:
    """Return the invalid responses, classified by ``kind``: ``no_body``, ``malformed`` or ``api_error``."""
    parsed_body = F.col("_answer")
    error = F.col("_answer.error")
    kind = (
        F.when(F.col("body").isNull(), "no_body")
        .when(parsed_body.isNull(), "malformed")
        .otherwise("api_error")
    )
    return (
        with_json_object(responses, "body", ["error"], "_answer")
        .filter(~_is_valid_response())
        .select(
            "response_id",
            "mailbox",
            "endpoint",
            kind.alias("kind"),
            apply(as_integer, get_json_field(error, "code"))
            .try_cast("int")
            .alias("error_code"),
            apply(as_string, get_json_field(error, "message")).alias("error_message"),
        )
    )


def get_current_labels(responses: DataFrame) -> DataFrame:
    """Explode each mailbox's latest valid label list into ``label_idx``, ``label_id``, ``name`` and ``label_type``."""
    label_lists = _parse_valid_responses(responses, "labels", ["labels"]).select(
        "mailbox", *_RECENCY_COLUMNS, "_answer.labels"
    )
    entries = F.transform(
        as_array(F.col("labels")), lambda entry: members(entry, "id", "name", "type")
    )
    exploded = get_latest_rows(label_lists, ["mailbox"], _RECENCY_COLUMNS).select(
        "mailbox", F.posexplode(entries).alias("label_idx", "entry")
    )
    columns = {"label_id": "entry.id", "name": "entry.name", "label_type": "entry.type"}
    return exploded.withColumns(
        {name: as_string(F.col(field)) for name, field in columns.items()}
    ).drop("entry")


def parse_message_records(
    responses: DataFrame, columns: Sequence[str] = tuple(_MESSAGE_COLUMNS)
) -> DataFrame:
    """Return the valid message responses with the typed ``columns`` added, extracting only the requested fields."""
    column_specs = {
        name: _MESSAGE_COLUMNS[name]
        for name in columns
        if name not in responses.columns
    }
    records = _parse_valid_responses(
        responses, "message", [field for field, _ in column_specs.values()]
    )
    typed_cols = {
        name: parse(F.col(f"_answer.{field}"))
        for name, (field, parse) in column_specs.items()
    }
    return records.withColumns(typed_cols).drop("_answer")


def get_latest_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``columns`` of the most recently fetched record per ``mailbox`` and non-null ``message_id``."""
    key_cols = ["mailbox", "message_id"]
    return get_latest_rows(
        records.filter(F.isnotnull("message_id")).select(
            *key_cols, *_RECENCY_COLUMNS, *columns
        ),
        key_cols,
        _RECENCY_COLUMNS,
    )


def explode_record_parts(responses: DataFrame) -> DataFrame:
    """Flatten each record's payload tree depth-first into one row per node, decoding inline bodies into ``data``."""
    # Spark does not support recursive schemas, so traverse the tree in Python.
    nodes = expand_rows(
        _parse_valid_responses(responses, "message", []),
        _payload_nodes,
        ["body"],
        "part_idx int, depth int, mime_type string, filename string, attachment_id string, data string",
        ["response_id"],
    )
    return nodes.withColumn("data", _decode_base64url(F.col("data")))


def _decode_base64url(text: Column) -> Column:
    standard_base64 = F.translate(text, "-_=", "+/")
    return F.when(
        text.rlike(r"\A[A-Za-z0-9_-]*={0,2}\z"),
        F.try_to_binary(standard_base64, F.lit("base64")),
    )


def _payload_nodes(body: str) -> Iterator[tuple]:
    stack = [(parse_json_tree(body).get("payload"), 0)]
    part_idx = 0
    while stack:
        node, depth = stack.pop()
        if not isinstance(node, dict):
            continue
        part_metadata = (
            _get_string(node, "mimeType"),
            _get_string(node, "filename") or None,
        )
        yield part_idx, depth, *part_metadata, _get_string(
            node.get("body"), "attachmentId"
        ), _get_string(node.get("body"), "data")
        part_idx += 1
        if isinstance(node.get("parts"), list):
            stack.extend((child, depth + 1) for child in reversed(node["parts"]))


def _get_string(node: object, key: str) -> str | None:
    value = node.get(key) if isinstance(node, dict) else None
    # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
