"""End-to-end CLI tests, from input files to stored results. All input is synthetic."""

import json
from unittest.mock import ANY

import numpy as np
import pytest

from docintake import cli
from docintake.sources.exports import FileExport
from docintake.sources.registry import Registry
from docintake.sources.tables import table_path
from tests.support import pictures
from tests.support.comparing import collect_rows
from tests.support.streams import write_file
from tests.support.tables import at, make_df, make_image_file_row, write_tables


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args):
        cli.main([*map(str, args), "--output", str(tmp_path / "out")])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_cli


def test_job(run, data_dir):
    assert run("job", "preview_posts", data_dir).count() == 5
    assert all(job.__doc__ for job in cli.get_builtin_jobs().values())


def test_ingest_images(run, inbox, tmp_path):
    (inbox / "a.png").write_bytes(b"x")
    count_df = run(
        "ingest-images",
        inbox,
        tmp_path / "table",
        tmp_path / "progress",
        "--pattern",
        "*.png",
    )
    assert collect_rows(count_df) == [(1,)]


def test_extract_tables(run, inbox, tmp_path):
    font = pictures.make_random_font("ab")
    page = np.full((40, 80), 255)
    pictures.draw_table(page, 2, 3, [["a"], ["b"]], font)
    (inbox / "page.png").write_bytes(pictures.encode_test_png(page))
    models_dir = write_tables(
        tmp_path, model_tokens=[(idx, "ocr", *glyph) for idx, glyph in enumerate(font)]
    )
    tables_df = run(
        "extract-tables",
        inbox,
        "--stand-ins",
        table_path(models_dir, "model_tokens"),
        "--padding",
        1,
        2,
        3,
        4,
    )
    assert collect_rows(tables_df, "path", "headers", "body_rows") == [
        ("page.png", ["a"], [["b"]])
    ]


def test_score_sentiment(run, inbox, data_dir):
    (inbox / "posts.jsonl").write_text('{"id": 4, "full_text": "Fine."}\n')
    [row] = run(
        "score-sentiment", inbox, "--stand-ins", table_path(data_dir, "model_tokens")
    ).collect()
    assert (row.post_id, row.negative + row.positive) == (4, pytest.approx(1))


def test_ingest_attachments(run, inbox, tmp_path):
    (inbox / "1.eml").write_bytes(
        b"Content-Disposition: inline; filename=a.xml\n\n<a/>"
    )
    entries = [{"path": "1.eml", "fetch_id": 2}, {"path": None, "fetch_id": 1}]
    common_fields = {
        "mailbox": "box",
        "message_uid": 1,
        "folder": "INBOX",
        "seen": False,
    }
    (tmp_path / "manifest.jsonl").write_text(
        "\n".join(json.dumps(entry | common_fields) for entry in entries)
    )
    attachments_df = run(
        "ingest-attachments",
        inbox,
        tmp_path / "manifest.jsonl",
        tmp_path / "table",
        "broker@",
    )
    assert collect_rows(attachments_df, "fetch_id", "filename") == [(2, "a.xml")]


def test_missing_images(run, tmp_path):
    data_dir = write_tables(
        tmp_path, image_files=[make_image_file_row(1, "a.jpg", b"x")]
    )
    assert run("missing-images", *[table_path(data_dir, "image_files")] * 2).isEmpty()


def test_labelled_mail(spark, run, tmp_path):
    record = json.dumps({"id": "m", "labelIds": ["L"]})
    labels_response = json.dumps({"labels": [{"id": "L", "name": "Claims"}]})
    responses = [("labels", labels_response), ("message", record), ("message", "{")]
    rows = [
        (idx, "box", endpoint, at(), body)
        for idx, (endpoint, body) in enumerate(responses)
    ]
    data_dir = write_tables(tmp_path, mail_api_responses=rows)
    assert collect_rows(
        run("labelled-mail", data_dir, "Claims", "--failures", tmp_path / "failed"),
        "record",
    ) == [(record,)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/failed"), "response_id", "kind"
    ) == [(2, "malformed")]


def test_onboard(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ref_country=[(7, "QQ", "QQQ", None, at(), at())],
        client_address=[(1, None)],
    )
    assert collect_rows(
        run("onboard", data_dir, "from_cli", tmp_path / "registry"), "reason"
    ) == [("missing id",)]
    assert collect_rows(
        spark.sql("SELECT id, two_digit_country_code FROM from_cli.country")
    ) == [(1, "QQ")]


def test_ingest_announced(run, inbox, tmp_path):
    write_file(inbox, "a.jpg")
    write_file(tmp_path / "manifests", "2025-01-01.jsonl", b'{"path": "a.jpg"}')
    output_dirs = (tmp_path / name for name in ("table", "ledger", "progress"))
    assert collect_rows(
        run("ingest-announced", tmp_path / "manifests", inbox, *output_dirs)
    ) == [("stored", 1)]


def test_ingest_announced_with_sweep(run, inbox, tmp_path):
    write_file(inbox, "a.jpg")
    dirs = (
        tmp_path / "manifests",
        inbox,
        *(tmp_path / name for name in ("table", "ledger", "progress")),
    )
    assert collect_rows(run("ingest-announced", *dirs, "--sweep")) == [("stored", 1)]


def test_audit_export(spark, run, inbox):
    files_df = make_df(
        spark, "stored_path string, content binary", [("a", b""), ("b", b"")]
    )
    FileExport(spark, str(inbox)).publish(files_df, "stored_path")
    write_file(inbox, "b")
    assert collect_rows(run("audit-export", inbox), "stored_path", "status") == [
        ("b", "altered")
    ]


def test_load_json(run, inbox, tmp_path):
    (inbox / "records.jsonl").write_text('{"a": [4]}')
    assert collect_rows(run("load-json", tmp_path / "table", inbox), "path") == [
        ("$",),
        ("$.a",),
        ("$.a[]",),
    ]


def test_deliver_packages(run, tmp_path):
    data_dir = write_tables(
        tmp_path, image_files=[make_image_file_row(1, "scans/a.jpg", b"x")]
    )
    [(path,)] = collect_rows(
        run("deliver-packages", data_dir, tmp_path / "packages"), "stored_path"
    )
    assert (tmp_path / "packages" / path).read_bytes() == b"x"


def test_track_fetches(spark, run, tmp_path):
    fetches = [
        (1, "box", 1, "INBOX", False, at(), None),
        (2, "box", 2, "INBOX", False, at(2), None),
    ]
    make_df(spark, "mail_fetches", fetches).write.parquet(f"{tmp_path}/feed")
    assert collect_rows(
        run("track-fetches", tmp_path / "feed", tmp_path / "state"), "message_uid"
    ) == [(1,)]


def test_overwrite_table_add_key_and_describe(spark, run, tmp_path):
    registry_args = "changed_from_cli", f"{tmp_path}/registry"
    Registry(spark, *registry_args).create()
    schema = "two_digit_country_code string, three_digit_country_code string, replaces bigint"
    make_df(spark, schema, [("QQ", "QQQ", None)]).write.parquet(f"{tmp_path}/rows")
    cli.main(
        ["overwrite-table", *registry_args, "country", f"{tmp_path}/rows", "--strict"]
    )
    cli.main(["add-key", *registry_args, "one_each", "engagement", "id"])
    table_info = collect_rows(
        run("describe", *registry_args, "--analyze"),
        "table_name",
        "n_rows",
        "keys.name",
    )
    assert table_info[2:] == [
        ("country", 1, ["country_id_pk"]),
        ("engagement", 0, [ANY, "one_each"]),
    ]
