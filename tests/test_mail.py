"""Tests for raw mail header parsing, MIME parts, ingestion and export. All inline messages are synthetic."""

import email
import email.policy
import hashlib
import math
from email.message import EmailMessage
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from docintake.models import stored
from docintake.operators import mail, mime
from docintake.plans import mail as jobs
from docintake.sources.tables import read_table
from tests.support import brute_force, pictures
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import at, make_df, read_stored_rows, write_tables

SENDER = "broker@agency.example"


def make_message(sender="someone@desk.example", attachments=()):
    message = EmailMessage()
    message["From"] = sender
    message.set_content("Hello")
    for filename, payload in attachments:
        message.add_attachment(
            payload, maintype="application", subtype="octet-stream", filename=filename
        )
    return message.as_bytes()


def make_fetches_df(spark, *rows):
    """Build a single-mailbox fetches DataFrame from (fetch_id, uid, folder, seen, raw) tuples."""
    return make_df(
        spark,
        "mail_fetches",
        [(row[0], "box", *row[1:4], at(), row[4]) for row in rows],
    )


def make_raw_df(spark, *raw_messages):
    return make_df(spark, "fetch_id bigint, raw binary", list(enumerate(raw_messages)))


def test_parse_headers_unfolds_and_decodes_top_level_headers_only(spark):
    lines = [
        b'FROM: "Doe, J <no@x.example>" <Jo@Desk.example>, second@x.example',
        b"subject: =?utf-8?Q?caf=C3?=",
        b" =?UTF-8?B?qQ==?= \\u0041 \xc3\xbc",
        b"\t=?iso-8859-1?q?na=EFve_?= ",
        b"Subject: second",
        b"Date: Mon, 1 Jan 1968 01:00:00 +0530",
        b"Message-Id:",
        b" <a@x> ",
        b"",
        b"In-Reply-To: <in the body>\xff",
    ]
    invalid_headers = b"From: nobody\nDate: 31 Feb 2025 1:00\nSubject:"
    raw_messages = [
        b"\n".join(lines),
        b"\r\n".join(lines),
        invalid_headers,
        b"\nFrom: a@b",
        None,
    ]
    valid_row = (
        "jo@desk.example",
        "café \\u0041 ü\tnaïve",
        at(12, 31, 19, 30).replace(year=1967),
        "<a@x>",
        None,
    )
    expected = [
        valid_row,
        valid_row,
        (None, "", None, None, None),
        (None,) * 5,
        (None,) * 5,
    ]
    assert_rows(
        mime.parse_headers(make_raw_df(spark, *raw_messages)).drop("raw"),
        [(fetch_id, *row) for fetch_id, row in enumerate(expected)],
    )


NESTED_MESSAGE = b"""Content-Type: Multipart/Mixed; boundary=a

--a
Content-Transfer-Encoding: Quoted-Printable\x20

caf=E9=
 noir
x
--a
Content-Type: message/rfc822
Content-Disposition: attachment; filename=old.eml

Content-Type: text/xml; name="<by name>.xml"
Content-Disposition: INLINE
Content-Transfer-Encoding: base64

AP8K
--a
Content-Type: message/delivery-status
Content-Disposition: attachment;
 filename*0*=utf-8''%E4%BF%9D; filename*1=.txt

Status: 5.0.0
--a--
""".replace(b"\n", b"\r\n")

DEEPLY_NESTED_MESSAGE = b"Content-Type: message/rfc822\n\n" * 3000
VALID_PART = b"Content-Disposition: attachment; filename=a.xml\n\n<a/>"
# These two parts are intentionally malformed.
BAD_NAME_PART = b"Content-Disposition: attachment; filename*=x; filename*0=y\n\n<b/>"
BAD_BOUNDARY_PART = b"Content-Type: multipart/mixed; boundary=lost\n\n--other\n\n<c/>"


def make_multipart(*parts):
    return (
        b"Content-Type: multipart/mixed; boundary=b\n\n"
        + b"".join(b"--b\n%s\n" % part for part in parts)
        + b"--b--"
    )


NESTED_PARTS = [
    (0, None, "multipart/mixed", None, None, None),
    (1, 0, "text/plain", None, None, b"caf\xe9 noir\r\nx"),
    (2, 0, "message/rfc822", "attachment", "old.eml", None),
    (3, 2, "text/xml", "inline", "<by name>.xml", b"\x00\xff\n"),
    (4, 0, "message/delivery-status", "attachment", "保.txt", b"Status: 5.0.0"),
]


def test_parts_are_indexed_depth_first_and_decoded_in_dataframe_and_sql_apis(spark):
    messages_df = make_raw_df(spark, NESTED_MESSAGE, None)
    assert_rows(
        mime.explode_parts(messages_df).drop("fetch_id", "charset", "error"),
        NESTED_PARTS,
    )
    mime.register_sql_functions(spark)
    sql_parts_df = spark.sql(
        "SELECT part.* FROM {messages}, LATERAL mime_parts(raw) part",
        messages=messages_df,
    )
    assert_rows(sql_parts_df.drop("charset", "error"), NESTED_PARTS)


def test_malformed_messages_do_not_fail_the_job(spark):
    raw_messages = [
        DEEPLY_NESTED_MESSAGE,
        *(NESTED_MESSAGE[:end] for end in range(len(NESTED_MESSAGE))),
        bytes(range(256)),
    ]
    root_parts_df = mime.explode_parts(make_raw_df(spark, *raw_messages)).filter(
        "part_idx = 0"
    )
    errors = dict(collect_rows(root_parts_df, "fetch_id", "error"))
    assert len(errors) == len(raw_messages) and errors[0] is None


def test_deep_nesting_and_malformed_parts_do_not_drop_valid_parts(spark):
    parts_df = mime.explode_parts(
        make_raw_df(
            spark,
            make_multipart(
                DEEPLY_NESTED_MESSAGE + VALID_PART, BAD_NAME_PART, VALID_PART
            ),
        )
    )
    assert parts_df.count() == 3004
    leaf_parts_df = parts_df.dropna(subset="payload").selectExpr(
        "part_idx", "content_type", "filename", "payload", "isnull(error)"
    )
    assert collect_rows(leaf_parts_df) == [
        (3001, "text/plain", "a.xml", b"<a/>", True),
        (3002, "text/plain", None, b"<b/>", False),
        (3003, "text/plain", "a.xml", b"<a/>", True),
    ]


def test_display_name_is_not_parsed_as_sender_address(spark):
    sender_by_header = dict.fromkeys(
        [
            "a@evil.org <Real@x.org>",
            "=?utf-8?q?a@b,c?= <Real@x.org>",
            '"a@evil.org, \\" <b@evil.org>" <Real@x.org>, other@x.org',
            "Doe, Jo <Real@x.org>",
            "(a@evil.org (nested)) Real@x.org (Jo), Other <other@x.org>",
            "Team: Real@x.org, other@x.org;",
            "<@relay.org,@next.org:Real@x.org>",
        ],
        "real@x.org",
    ) | {
        '"Jo, D"@x.org': '"jo, d"@x.org',
        '"a@evil.org" <>': None,
        "undisclosed:;": None,
        "x" * 200_000: None,
    }
    headers_df = mime.parse_headers(
        make_raw_df(
            spark, *(f"From: {header}\n".encode() for header in sender_by_header)
        )
    )
    assert sorted(collect_rows(headers_df, "fetch_id", "sender")) == list(
        enumerate(sender_by_header.values())
    )


def test_unknown_body_charset_falls_back_to_utf8(spark):
    raw_messages = [
        b"Content-Type: text/plain; charset=%s\n\n\xc3\xa9\xff" % charset
        for charset in (b"x-none", b"hex", b'""')
    ]
    assert (
        collect_rows(mime.with_body_text(make_raw_df(spark, *raw_messages)), "text")
        == [("é\ufffd",)] * 3
    )


def test_each_poll_delivers_only_new_matching_messages(spark, tmp_path):
    first_batch = [
        (5, 1, "Inbox", None, make_message()),
        (6, 2, "INBOX", True, make_message(f"Sub{SENDER.upper()}")),
        (7, 3, "INBOX", True, b"Cc: " + SENDER.encode()),
        (8, 4, "INBOX/Old", False, make_message()),
        (9, 5, "INBOX", False, None),
    ]
    second_batch = [
        (1, 1, "INBOX", False, make_message()),
        (12, 5, "INBOX", False, b""),
        (11, 5, "INBOX", False, b""),
    ]
    for rows in (first_batch, first_batch + second_batch, first_batch + second_batch):
        delivered_df = mail.poll_inbox(
            make_fetches_df(spark, *rows), str(tmp_path), SENDER
        )
    assert collect_rows(
        delivered_df, "message_uid", "poll_no", "fetch_id", "unseen", "from_sender"
    ) == [
        (1, 1, 5, True, False),
        (2, 1, 6, False, True),
        (5, 2, 11, True, False),
    ]


def test_message_and_attachments_are_ingested_atomically_and_exactly_once(
    spark, tmp_path
):
    first_fetch = (
        1,
        1,
        "INBOX",
        False,
        make_message(attachments=[("a.xml", b"1"), ("a.xml", b"1"), ("b.XML", b"2")]),
    )
    text_only_fetch = (2, 2, "INBOX", False, make_message())
    changed_fetch = (3, 2, "INBOX", False, first_fetch[4])
    is_xml = F.col("filename").endswith(".xml")
    with pytest.raises(Exception, match="disk full"):
        failing_predicate = F.assert_true(~is_xml, "disk full").isNull()
        mail.ingest_attachments(
            make_fetches_df(spark, first_fetch),
            str(tmp_path),
            SENDER,
            failing_predicate,
        )
    for rows in (
        [first_fetch, text_only_fetch],
        [first_fetch, changed_fetch, (4, 3, "INBOX", False, DEEPLY_NESTED_MESSAGE)],
    ):
        ingested_df = mail.ingest_attachments(
            make_fetches_df(spark, *rows), str(tmp_path), SENDER, is_xml
        )
        assert collect_rows(ingested_df, "message_uid", "part_idx", "payload") == [
            (1, 2, b"1"),
            (1, 3, b"1"),
        ]


@pytest.mark.parametrize(
    "damaged", [BAD_NAME_PART, BAD_BOUNDARY_PART], ids=["file name", "boundary"]
)
def test_malformed_message_is_partially_ingested_reported_and_retried_on_next_fetch(
    spark, tmp_path, damaged
):
    repaired_message = make_multipart(
        VALID_PART, VALID_PART.replace(b"a.xml", b"b.xml")
    )
    raw_messages = [
        make_multipart(VALID_PART, damaged),
        repaired_message,
        repaired_message.replace(b"b.xml", b"c.xml"),
    ]
    filenames_by_run, rejects_by_run = [], []
    for run, n_fetches in enumerate([1, 1, 2, 3]):
        fetches_df = make_fetches_df(
            spark,
            *(
                (fetch_id, 1, "INBOX", False, raw)
                for fetch_id, raw in enumerate(raw_messages[:n_fetches])
            ),
        )
        is_xml = F.col("filename").endswith(".xml")
        ingested_df = mail.ingest_attachments(
            fetches_df, f"{tmp_path}/table", SENDER, is_xml, f"{tmp_path}/rejects{run}"
        )
        filenames_by_run.append(
            [name for (name,) in collect_rows(ingested_df, "filename")]
        )
        rejects_by_run.append(
            collect_rows(spark.read.parquet(f"{tmp_path}/rejects{run}"), "part_idx")
        )
    assert filenames_by_run == [
        ["a.xml"],
        ["a.xml"],
        ["a.xml", "b.xml"],
        ["a.xml", "b.xml"],
    ]
    assert rejects_by_run == [[(2,)], [], [], []]


def test_refetch_with_different_line_endings_does_not_duplicate_parts(spark, tmp_path):
    raw = make_multipart(VALID_PART + b"\n", BAD_NAME_PART)
    rows = [
        (1, 1, "INBOX", False, raw.replace(b"\n", b"\r\n")),
        (2, 1, "INBOX", False, raw),
    ]
    for n_fetches in (1, 2):
        ingested_df = mail.ingest_attachments(
            make_fetches_df(spark, *rows[:n_fetches]),
            str(tmp_path),
            SENDER,
            F.isnotnull("filename"),
        )
        assert collect_rows(ingested_df, "part_idx", "payload") == [(1, b"<a/>\r\n")]


def test_valid_fetch_batched_with_malformed_fetch_is_ingested_on_next_run(
    spark, tmp_path
):
    raw_messages = [make_multipart(BAD_NAME_PART), make_multipart(VALID_PART)]
    fetches_df = make_fetches_df(
        spark,
        *(
            (fetch_id, 1, "INBOX", False, raw)
            for fetch_id, raw in enumerate(raw_messages)
        ),
    )
    for expected in ([], [("a.xml",)]):
        ingested_df = mail.ingest_attachments(
            fetches_df, str(tmp_path), SENDER, F.isnotnull("filename")
        )
        assert collect_rows(ingested_df, "filename") == expected


def test_shifted_part_is_deduplicated_and_index_conflict_is_written_to_rejects(
    spark, tmp_path
):
    repaired_part = b"Content-Type: message/rfc822\n\n" + VALID_PART.replace(
        b"a.xml", b"b.xml"
    )
    for run, first_part in enumerate([BAD_BOUNDARY_PART, repaired_part]):
        fetches_df = make_fetches_df(
            spark, (run, 1, "INBOX", False, make_multipart(first_part, VALID_PART))
        )
        has_filename = F.isnotnull("filename")
        rejects_path = f"{tmp_path}/{run}"
        ingested_df = mail.ingest_attachments(
            fetches_df, f"{tmp_path}/table", SENDER, has_filename, rejects_path
        )
    assert collect_rows(ingested_df, "part_idx", "filename") == [(2, "a.xml")]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/1"), "filename", "payload") == [
        ("b.xml", b"<a/>")
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_poll_skips_header_search_for_delivered_messages_and_old_fetches(
    spark, tmp_path, monkeypatch, with_settings, broadcast_bytes
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    old_fetches = [(1, 1, "INBOX", False, b"old"), (2, 2, "INBOX", True, b"old")]
    mail.poll_inbox(make_fetches_df(spark, *old_fetches), f"{tmp_path}/table", SENDER)
    make_fetches_df(
        spark,
        *old_fetches,
        (3, 1, "INBOX", False, b"old"),
        (4, 4, "INBOX", False, b"new"),
    ).write.parquet(f"{tmp_path}/all")
    monkeypatch.setattr(
        mail,
        "header_block",
        lambda raw: F.when(raw == b"new", "").otherwise(F.raise_error("searched")),
    )
    delivered_df = mail.poll_inbox(
        spark.read.parquet(f"{tmp_path}/all"), f"{tmp_path}/table", SENDER
    )
    assert collect_rows(delivered_df, "fetch_id", "poll_no") == [(1, 1), (4, 2)]


def test_export_keeps_files_with_unsafe_names_inside_output_dir(spark, tmp_path):
    filenames = [
        "../../up.xml",
        "/top",
        "..",
        "a\\b:c",
        "é" * 300 + ".gz",
        "same",
        "same",
    ]
    raw = make_message(
        attachments=[(name, b"x" * size) for size, name in enumerate(filenames)]
    )
    attachments_df = mail.attachments(
        make_fetches_df(spark, (1, 1, "Sent", True, raw), (2, 1, "Sent", True, raw)),
        F.lit(True),
    )
    output_dir = tmp_path / "deep" / "out"
    for _ in range(2):
        exported_rows = collect_rows(
            mail.export_attachments(attachments_df, str(output_dir)),
            "part_idx",
            "filename",
            "stored_path",
        )
        assert [
            (name, (output_dir / path).stat().st_size)
            for _, name, path in exported_rows
        ] == list(zip(filenames, range(7)))
        assert set(filter(Path.is_file, tmp_path.rglob("*"))) == {
            (output_dir / path).resolve() for *_, path in exported_rows
        }


def test_threads_group_reply_chains_and_shared_missing_parents_per_mailbox(spark):
    def make_fetch_row(fetch_id, mailbox, uid, message_id, in_reply_to):
        return (
            fetch_id,
            mailbox,
            uid,
            "INBOX",
            False,
            at(),
            f"Message-ID: {message_id}\nIn-Reply-To: {in_reply_to}\n".encode(),
        )

    reply_links = [
        (9, "<a>", ""),
        (3, "<b>", "<a>"),
        (7, "<c>", "<b>"),
        (4, "", "<gone>"),
        (5, "", "<gone>"),
        (6, "<A>", ""),
    ]
    rows = [
        make_fetch_row(fetch_id, "one", *link)
        for fetch_id, link in enumerate(reply_links)
    ]
    rows += [
        make_fetch_row(20, "two", 1, "<a>", "<a>"),
        make_fetch_row(21, "one", 6, "<a>", ""),
    ]
    threads = {
        ("one", 3): (3, 7, 9),
        ("one", 4): (4, 5),
        ("one", 6): (6,),
        ("two", 1): (1,),
    }
    expected = [
        (mailbox, uid, min_uid, len(uids))
        for (mailbox, min_uid), uids in threads.items()
        for uid in uids
    ]
    assert_rows(
        mail.assign_reply_threads(make_df(spark, "mail_fetches", rows)), expected
    )


def odd_mail(output_dir, model_tokens):
    """Write an edge-case mail dataset and return its directory.

    Covers duplicate and failed fetches, mislabelled and corrupt images, several body encodings and missing bodies.
    """
    font = pictures.make_random_font("ab[")
    page = np.full((40, 140), 255)
    pictures.draw_table(page, 1, 1, [["a", "a"], ["[b", ""]], font)
    scan_png = pictures.encode_test_png(page)
    attachments = [
        ("scan.xml", scan_png),
        ("Scan.PNG", scan_png),
        ("scan2.jpg", scan_png[:20]),
        (".xml", b""),
    ]
    raw_messages = [
        None,
        make_message(SENDER, attachments),
        make_message(attachments=attachments[:1]),
        b"Content-Type: text/html\n\n<p>awful</p>",
        b"Content-Type: text/plain; charset=latin-1\r\nContent-Transfer-Encoding: quoted-printable\r\n\r\ngr=E9at",
        b"Content-Type: text/plain; charset=utf-16-le\nContent-Transfer-Encoding: base64\n\nZwByAGUAYQB0AA==",
        b"\ngre\xffat",
        b"Content-Type: image/gif\nContent-Disposition: inline\n\nGIF89a",
        b"",
    ]
    fetches = [
        (fetch_id, "box", max(fetch_id, 2), "inbox", fetch_id % 2 == 1, at(), raw)
        for fetch_id, raw in enumerate(raw_messages)
    ]
    glyphs = [(-1 - idx, "ocr", *glyph) for idx, glyph in enumerate(font)]
    vocabulary = [row for row in model_tokens if row["model"] == "sentiment"]
    fetches.append((20, "other box", 2, "Archive", None, at(), raw_messages[1]))
    return write_tables(
        output_dir, mail_fetches=fetches, model_tokens=glyphs + vocabulary
    )


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return odd_mail(
        tmp_path_factory.mktemp("odd"), read_stored_rows(sample_dir, "model_tokens")
    )


@pytest.fixture(scope="module")
def sample(data_dir):
    """Return fetches sorted by ID, each with a ``parsed`` message built using ``email.policy.default``."""
    rows = sorted(
        read_stored_rows(data_dir, "mail_fetches"), key=lambda row: row["fetch_id"]
    )
    return [
        {
            **row,
            "parsed": email.message_from_bytes(
                row["raw"] or b"", policy=email.policy.default
            ),
        }
        for row in rows
    ]


def get_first_fetches(rows):
    return {
        (row["mailbox"], row["message_uid"]): row["parsed"]
        for row in reversed(rows)
        if row["raw"] is not None
    }


def iter_attachments(rows):
    """Yield ((mailbox, uid, part_idx), part, payload) for each leaf part with a Content-Disposition."""
    for key, message in get_first_fetches(rows).items():
        for part_idx, part in enumerate(message.walk()):
            if part.get_content_disposition() and not part.is_multipart():
                yield (*key, part_idx), part, part.get_payload(decode=True)


def get_size_and_sha256(payload):
    return (
        (None, None)
        if payload is None
        else (len(payload), hashlib.sha256(payload).hexdigest())
    )


def get_sender_address(message):
    return message["From"] and message["From"].addresses[0].addr_spec.lower()


def test_sample_headers(spark, data_dir, sample):
    def build_expected_row(row):
        message = row["parsed"]
        subject, *thread_headers = (
            message[name] and message[name].strip()
            for name in ("Subject", "Message-ID", "In-Reply-To")
        )
        sent_at = getattr(message["Date"], "datetime", None)
        return (
            row["fetch_id"],
            row["mailbox"],
            row["message_uid"],
            get_sender_address(message),
            subject,
            sent_at,
            *thread_headers,
        )

    assert_rows(
        jobs.parse_mail_headers(spark, data_dir), map(build_expected_row, sample)
    )


def test_sample_parts(spark, data_dir, sample):
    expected = []
    for row in sample:
        parts = list(row["parsed"].walk()) if row["raw"] is not None else []
        containers = [
            (idx, part) for idx, part in enumerate(parts) if part.is_multipart()
        ]
        parent_indices = {
            id(child): idx for idx, part in containers for child in part.get_payload()
        }
        for part_idx, part in enumerate(parts):
            metadata = (
                part.get_content_type(),
                part.get_content_disposition(),
                part.get_filename(),
            )
            size_and_hash = get_size_and_sha256(part.get_payload(decode=True))
            expected.append(
                (
                    row["fetch_id"],
                    part_idx,
                    parent_indices.get(id(part)),
                    *metadata,
                    *size_and_hash,
                )
            )
    assert_rows(jobs.explode_mime_parts(spark, data_dir), expected)


def test_sample_attachments_are_ingested_and_exported(spark, data_dir, sample):
    def get_attachments_with_suffix(rows, suffix):
        attachments = (
            (*key, part.get_filename(), *get_size_and_sha256(payload))
            for key, part, payload in iter_attachments(rows)
        )
        return [row for row in attachments if row[3] and row[3].endswith(suffix)]

    inbox_rows = [row for row in sample if row["folder"].upper() == "INBOX"]
    matching_rows = [
        row
        for row in inbox_rows
        if not row["seen"] or SENDER in str(row["parsed"]["From"]).lower()
    ]
    assert_rows(
        jobs.ingest_mail_attachments(spark, data_dir),
        get_attachments_with_suffix(matching_rows, ".xml"),
    )
    assert_rows(
        jobs.export_attachment_files(spark, data_dir).drop("stored_path"),
        get_attachments_with_suffix(sample, ""),
    )


def test_sample_image_catalog_and_table_extraction(spark, data_dir, sample, tmp_path):
    rasters = pictures.decode_in_jvm(
        spark, {key: payload for key, _, payload in iter_attachments(sample)}, tmp_path
    )
    font = stored.load_font(read_table(spark, data_dir, "model_tokens"))
    expected_catalog, expected_cells = [], []
    for key, part, payload in iter_attachments(sample):
        filename = part.get_filename() or ""
        if part.get_content_maintype() == "image" or filename.lower().endswith(
            (".jpg", ".jpeg", ".png")
        ):
            size = rasters[key].shape[1::-1] if key in rasters else (None, None)
            expected_catalog.append((*key, filename or None, len(payload), *size))
        if filename.startswith("scan") and key in rasters:
            for table_idx, box in enumerate(brute_force.find_table_boxes(rasters[key])):
                rows = brute_force.read_table(
                    brute_force.compute_ink_mask(brute_force.crop(rasters[key], box)),
                    font,
                )
                for row_idx, row in enumerate(rows[1:], 1):
                    cells_with_headers = enumerate(
                        zip(
                            brute_force.suffix_duplicates(rows[0]),
                            map(brute_force.cleaned, row),
                        )
                    )
                    expected_cells += [
                        (*key, table_idx, row_idx, col_idx, *cell)
                        for col_idx, cell in cells_with_headers
                    ]
    assert_rows(jobs.catalog_attachment_images(spark, data_dir), expected_catalog)
    assert_rows(jobs.extract_attachment_tables(spark, data_dir), expected_cells)


def test_sample_body_sentiment(spark, data_dir, sample):
    tokenize, classify = stored.load_sentiment_model(
        read_table(spark, data_dir, "model_tokens")
    )

    def score_body(message):
        for part_idx, part in enumerate(message.walk()):
            if part.get_content_type() == "text/plain" and not part.get_filename():
                text = part.get_payload(decode=True).decode(
                    part.get_content_charset("utf-8"), "replace"
                )
                token_ids = np.array(tokenize([text], 512)[0])
                neg_logit, pos_logit = classify(token_ids, np.ones_like(token_ids))[0]
                return (
                    part_idx,
                    1 / (1 + math.exp(pos_logit - neg_logit)),
                    1 / (1 + math.exp(neg_logit - pos_logit)),
                )
        return None, None, None

    expected = [
        (*key, get_sender_address(message), *score_body(message))
        for key, message in get_first_fetches(sample).items()
    ]
    assert_rows(jobs.mail_body_sentiment(spark, data_dir), expected)


def test_sample_approx_distinct_senders(spark, data_dir, sample):
    estimates = collect_rows(jobs.approx_distinct_senders(spark, data_dir))
    assert {row[0] for row in estimates} == {"*", *(row["mailbox"] for row in sample)}
    for mailbox, n_fetches, estimate in estimates:
        senders = [
            get_sender_address(row["parsed"])
            for row in sample
            if mailbox in ("*", row["mailbox"])
        ]
        assert n_fetches == len(senders)
        assert estimate == pytest.approx(len(set(senders) - {None}), rel=0.05)
