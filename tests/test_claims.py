"""Tests for parsing claims from XML email attachments. All claims, including the malicious ones, are synthetic."""

import re
from decimal import Decimal
from email.message import EmailMessage
from xml.etree import ElementTree

from docintake.operators.claims import parse_claims
from docintake.plans.mail import load_mailed_claims
from docintake.sources.stored import AppendTable
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import at, make_df, write_tables

CLAIM = """<?xml version="1.0" encoding="ISO-8859-1"?>
<claim no=" 7 " holder="Zoë &amp; Co">
  <line item="a" amount="-12.50"/><line item="a" amount="-12.50"/><Line item="other case"/>
  <note><line item="too deep"/></note><line amount="1.5"/><line item="&#233;" amount="1234567890123.00"/>
</claim>""".encode("latin-1")
INVALID_CLAIMS = [
    b"",
    CLAIM[:-9],
    b"<Claim/>",
    b"<claim/><claim/>",
    b'<!DOCTYPE claim [<!ENTITY e SYSTEM "file:///secret">]><claim>&e;</claim>',
    b'<?xml version="1.0" encoding="no-such"?><claim/>',
]


def test_load_parses_typed_lines_quarantines_invalid_attachments_and_is_idempotent(
    spark, tmp_path
):
    def make_fetch_row(uid, *payloads):
        message = EmailMessage()
        for payload in payloads:
            message.add_attachment(
                payload, maintype="application", subtype="xml", filename="claim.xml"
            )
        return uid, "box", uid, "INBOX", False, at(), message.as_bytes()

    fetches = [
        make_fetch_row(1, CLAIM, *INVALID_CLAIMS),
        make_fetch_row(2, b'<claim no="8"/>'),
    ]
    for run_idx, fetch_count in enumerate([1, 2, 2]):
        (tmp_path / str(run_idx)).mkdir()
        data_dir = write_tables(
            tmp_path / str(run_idx), mail_fetches=fetches[:fetch_count]
        )
        claims_df = load_mailed_claims(spark, data_dir, folder=f"{tmp_path}/claims")

    lines = [
        ("a", Decimal("-12.50")),
        ("a", Decimal("-12.50")),
        (None, None),
        ("é", None),
    ]
    expected = [
        (1, 1, line_idx, "ok", " 7 ", "Zoë & Co", *line)
        for line_idx, line in enumerate(lines)
    ]
    expected += [
        (1, 2 + idx, None, "unreadable", *[None] * 4)
        for idx in range(len(INVALID_CLAIMS))
    ]
    assert_rows(
        claims_df.drop("mailbox"),
        [*expected, (2, 1, None, "no_lines", "8", None, None, None)],
    )
    quarantined_df = (
        AppendTable(spark, f"{tmp_path}/claims/lines").read().dropna(subset="reason")
    )
    assert collect_rows(quarantined_df, "part_idx", "payload") == list(
        enumerate(INVALID_CLAIMS, 2)
    )


def test_parses_claim_using_declared_encoding(spark):
    encodings = ["Shift_JIS", "EUC-JP", "GB18030", "UTF-16", "UTF-8"]
    payloads = [
        (
            f"<?xml version='1.0' encoding='{encoding}'?><claim holder='山田'/>".encode(
                encoding
            ),
        )
        for encoding in encodings
    ]
    parsed_df = parse_claims(make_df(spark, "payload binary", payloads))
    assert collect_rows(parsed_df, "status", "holder") == [("no_lines", "山田")] * len(
        encodings
    )


def test_claims_from_stored_mail_match_elementtree_reference(spark, data_dir, tmp_path):
    def parse_expected_rows(payload):
        try:
            root = ElementTree.fromstring(payload)
        except ElementTree.ParseError:
            root = None
        if root is None or root.tag != "claim" or b"<!DOCTYPE" in payload:
            return [(None, "unreadable", *[None] * 4)]
        claim_attributes = (root.get("no"), root.get("holder"))
        lines = []
        for line_idx, line in enumerate(root.findall("line")):
            amount_match = re.fullmatch(
                r"-?[0-9]{1,12}\.[0-9]{2}", line.get("amount", "")
            )
            lines.append(
                (
                    line_idx,
                    "ok",
                    *claim_attributes,
                    line.get("item"),
                    amount_match and Decimal(amount_match[0]),
                )
            )
        return lines or [(None, "no_lines", *claim_attributes, None, None)]

    claims_df = load_mailed_claims(spark, data_dir, folder=str(tmp_path))
    attachments_df = (
        AppendTable(spark, f"{tmp_path}/attachments").read().filter("wanted")
    )
    payloads = collect_rows(
        attachments_df, "mailbox", "message_uid", "part_idx", "payload"
    )
    assert_rows(
        claims_df,
        [
            (*key, *row)
            for *key, payload in payloads
            for row in parse_expected_rows(payload)
        ],
    )
