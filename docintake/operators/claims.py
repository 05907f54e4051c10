"""Parse claims from XML attachments: ``<claim no holder>`` with one ``<line item amount>`` per line item."""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.operators.arrow_stages import expand_rows
from docintake.operators.mail import MESSAGE_KEY
from docintake.operators.skew import filter_by_ids, materialize_for_broadcast
from docintake.sources.stored import AppendTable

_ATTACHMENT_KEY = ["fetch_id", "part_idx"]
_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}\.[0-9]{2}\z"
_DECLARED_ENCODING = re.compile(
    rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z][\w.-]*)"""
)
_LINE_SCHEMA = """line_idx int, status string, claim_no string, holder string, item string, amount string,
    reason string, payload binary"""


def parse_claims(attachments: DataFrame) -> DataFrame:
    """Parse each attachment into one row per claim line, with ``status`` set to ``ok``.

    A claim without lines produces one ``no_lines`` row. An invalid attachment produces one ``unreadable`` row
    with its ``payload`` and a ``reason``. ``amount`` is null unless it has 1 to 12 digits and two decimal places.
    """
    rows = expand_rows(
        attachments, _claim_rows, ["payload"], _LINE_SCHEMA, attachments.columns
    )
    return rows.withColumn(
        "amount",
        F.when(
            F.col("amount").rlike(_AMOUNT_PATTERN),
            F.col("amount").try_cast("decimal(14,2)"),
        ),
    )


def load_claims(attachments: DataFrame, table_path: str) -> DataFrame:
    """Parse the stored ``attachments`` not yet in the table, append their rows in one write, and return the table."""
    table = AppendTable(attachments.sparkSession, table_path)
    attachments = attachments.select(*MESSAGE_KEY, *_ATTACHMENT_KEY, "payload")
    if table.n_loads():
        new_keys = materialize_for_broadcast(
            attachments.select(*_ATTACHMENT_KEY).join(
                table.read(), _ATTACHMENT_KEY, "left_anti"
            )
        )
        parsed = parse_claims(filter_by_ids(attachments, new_keys.select("fetch_id")))
        table.load(parsed.join(new_keys, _ATTACHMENT_KEY, "left_semi"))
    else:
        table.load(parse_claims(attachments))
    return table.read()


def _claim_rows(payload: bytes) -> Iterator[tuple]:
    try:
        claim, lines = _parse_claim_xml(payload)
    except (expat.ExpatError, ValueError, LookupError) as error:
        yield None, "unreadable", *[None] * 4, str(error), payload
        return
    claim_fields = claim.get("no"), claim.get("holder")
    if not lines:
        yield None, "no_lines", *claim_fields, *[None] * 4
    for line_idx, line in enumerate(lines):
        yield line_idx, "ok", *claim_fields, line.get("item"), line.get(
            "amount"
        ), None, None


def _parse_claim_xml(payload: bytes) -> tuple[dict[str, str], list[dict[str, str]]]:
    """Return the attributes of the claim and its lines. A DOCTYPE is rejected to prevent XXE and entity expansion."""
    path, element_attributes = [], []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        path.append(name)
        if path[0] != "claim":
            raise ValueError(f"the root element is {name}, not claim")
        if path in (["claim"], ["claim", "line"]):
            element_attributes.append(attributes)

    def reject_doctype(*_) -> None:
        raise ValueError("a DOCTYPE is not allowed")

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _: path.pop(),
    )
    parser.StartDoctypeDeclHandler = reject_doctype
    # Decode in Python first, since Expat does not support non-Unicode multi-byte encodings.
    encoding_match = _DECLARED_ENCODING.match(payload)
    parser.Parse(
        payload.decode(encoding_match[1].decode()) if encoding_match else payload, True
    )
    return element_attributes[0], element_attributes[1:]
