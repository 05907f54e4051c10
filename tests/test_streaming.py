"""Streaming tests covering query restarts and micro-batch replays. All input data is synthetic."""

import json
import os
import uuid
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from docintake.models.glyphs import GlyphReader
from docintake.models.ruled import InkRegionDetector, RuleLineStructureDetector
from docintake.models.wordpiece import TokenWeightClassifier, WordPieceTokenizer
from docintake.operators.images import catalog_images
from docintake.settings import DEFAULTS
from docintake.sources.folders import file_manifest
from docintake.streaming.images import ImageIngest, batch_progress, drain_backlog
from docintake.streaming.live_tables import (
    CellTexts,
    CurrentEngagements,
    DailySentiment,
    PageOutcomes,
)
from docintake.streaming.mail import consume_once
from docintake.streaming.running import run_batches, stream_table
from docintake.streaming.submissions import Submissions
from tests.support import pictures
from tests.support.comparing import assert_rows, collect_rows
from tests.support.streams import delete_last_commit, write_file
from tests.support.tables import at, make_df

SPECIAL_CHAR_NAMES = ["a.jpg", "photos/k=v/b (copy+1) 100%.jpg", "x/c:[1]{2}*?#.jpg"]
SKIPPED_NAMES = ["D.JPG", "_e.jpg", ".git/f.jpg", "_k=v/g.jpg", "_metadata1/h.jpg"]


@pytest.fixture
def ingest(tmp_path):
    (tmp_path / "in box").mkdir()
    return ImageIngest(
        str(tmp_path / "in box"), str(tmp_path / "table"), str(tmp_path / "progress")
    )


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to an input table and returns the table as a streaming DataFrame."""

    def append_and_stream(table_name, rows):
        make_df(spark, table_name, rows).coalesce(1).write.parquet(
            str(tmp_path / table_name), mode="append"
        )
        return stream_table(spark, str(tmp_path / table_name), table_name)

    return append_and_stream


def test_eligible_files_are_ingested_once_until_full_reload(spark, ingest, tmp_path):
    ingest.run(spark)
    assert ingest.read(spark).count() == 0
    for name in SPECIAL_CHAR_NAMES + SKIPPED_NAMES:
        write_file(ingest.folder, name)
    write_file(ingest.folder, "empty.jpg", b"")
    assert {
        path for (path,) in collect_rows(file_manifest(spark, ingest.folder), "path")
    } == {*SPECIAL_CHAR_NAMES, "D.JPG"}
    ingest.run(spark)

    delete_last_commit(tmp_path / "progress")
    write_file(ingest.folder, "a.jpg", b"rewritten", modified=1_800_000_000)
    write_file(ingest.folder, "very old.jpg", modified=1000)
    ingest.run(spark)
    reloaded = ingest.afresh()
    reloaded.run(spark)

    expected = dict.fromkeys([*SPECIAL_CHAR_NAMES, "very old.jpg"], b"x")
    ingest.read(spark, view="test_images")
    assert_rows(
        spark.sql(
            "SELECT path, content FROM test_images WHERE file_meta.file_size = length"
        ),
        expected.items(),
    )
    assert_rows(
        reloaded.read(spark).select("path", "content"),
        (expected | {"a.jpg": b"rewritten"}).items(),
    )


def test_table_is_queryable_while_ingest_is_running(spark, ingest):
    ingest = replace(
        ingest, enrich=catalog_images, table_name=f"images_{uuid.uuid4().hex}"
    )
    with ingest.keep_running(spark, every="100 milliseconds") as query:
        new_files = [
            ("photos/rose/deep", pictures.encode_test_png(np.zeros((3, 4)))),
            ("other", b"?"),
        ]
        for i, (subdir, content) in enumerate(new_files):
            write_file(ingest.folder, f"{subdir}/.draft", content)
            os.replace(
                f"{ingest.folder}/{subdir}/.draft", f"{ingest.folder}/{subdir}/a.jpg"
            )
            query.processAllAvailable()
            assert ingest.read(spark).count() == i + 1
    assert collect_rows(ingest.read(spark), "label", "width", "height") == [
        ("", None, None),
        ("rose", 4, 3),
    ]


def test_backlog_is_drained_in_full_batches_despite_empty_files(spark, ingest):
    for i in range(12):
        write_file(ingest.folder, f"{i}.jpg", b"x" * (i % 3), modified=1000 + i)
    args = spark, ingest.folder, ingest.table, ingest.checkpoint, 3
    assert collect_rows(batch_progress(spark, drain_backlog(*args))) == [
        (0, 3, 3),
        (1, 3, 6),
        (2, 2, 8),
    ]
    assert collect_rows(batch_progress(spark, drain_backlog(*args))) == []
    expected = [(f"{i}.jpg", b"x" * (i % 3)) for i in range(12) if i % 3]
    assert_rows(spark.read.parquet(ingest.table).select("path", "content"), expected)


def test_backlog_is_batched_by_size_without_skipping_oversized_files(spark, ingest):
    file_sizes = {f"{i}.jpg": 500 if i == 2 else 40 for i in range(7)}
    for i, (name, size) in enumerate(file_sizes.items()):
        write_file(ingest.folder, name, b"x" * size, modified=1000 + i)
    query = replace(ingest, bytes_per_batch=100).run(spark)
    assert collect_rows(batch_progress(spark, query), "batch_no", "n_files") == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert dict(collect_rows(ingest.read(spark), "path", "length")) == file_sizes


def test_backlog_page_listing_is_written_by_multiple_tasks(
    spark, ingest, with_settings
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for i in range(160):
        write_file(ingest.folder, f"{i}.jpg")
    drain_backlog(spark, ingest.folder, ingest.table, ingest.checkpoint, 160)
    listing_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{ingest.checkpoint}/backlog/lists"
    )
    assert (
        max(
            count
            for _, count in collect_rows(
                listing_df.groupBy("_metadata.file_path").count()
            )
        )
        < 40
    )
    assert spark.read.parquet(ingest.table).count() == 160


def test_submissions_are_routed_extracted_and_recorded_once_despite_replays(
    spark, arrive, tmp_path
):
    font = pictures.make_random_font("ab[")
    blank = np.full((70, 140), 255)
    page = blank.copy()
    pictures.draw_table(page, 1, 1, [["a", "b"], ["ab", "["]], font)
    pictures.draw_table(page, 1, 40, [["a"]], font)
    versions = [
        (1, "CLAIM", at(1)),
        (1, "TABLES", at(2)),
        (2, "tables", at()),
        (3, None, None),
        (None, "TABLES", at()),
    ]
    engagement_rows = [
        (row_id, key, "name", 70 + row_id, None, kind, None, ts)
        for row_id, (key, kind, ts) in enumerate(versions)
    ]
    scan = pictures.encode_test_png(page)
    models = (
        InkRegionDetector(),
        RuleLineStructureDetector(DEFAULTS.padding),
        GlyphReader(font),
    )
    cases = [
        ((None, "scans/a", scan), (None, None, "unassigned", 0, 0, 0)),
        ((9, "scans/a", scan), (None, None, "unassigned", 0, 0, 0)),
        ((2, "scans/a", scan), (72, "tables", "other_class", 0, 0, 0)),
        ((1, "scans/a", scan), (71, "TABLES", "extracted", 2, 2, 1)),
        ((3, "photos/a", scan), (73, None, "other_class", 0, 0, 0)),
        ((1, "photos/a", b""), (71, "TABLES", "not_a_page", 0, 0, 0)),
        ((1, "scans/a", scan[:30]), (71, "TABLES", "undecodable", 0, 0, 0)),
        (
            (1, "scans/a", pictures.encode_test_png(blank)),
            (71, "TABLES", "no_tables", 0, 0, 0),
        ),
    ]
    files = [
        dict(zip(("image_id", "engagement_id", "path", "content"), (i, *file)))
        for i, (file, _) in enumerate(cases)
    ]
    submissions = Submissions(
        spark, f"{tmp_path}/tables", f"{tmp_path}/ledger", f"{tmp_path}/progress"
    )
    for batch in (files[:4], files[4:]):
        submissions.run(
            arrive("image_files", batch),
            make_df(spark, "client_engagement", engagement_rows),
            models,
        )
        delete_last_commit(tmp_path / "progress")
    assert_rows(
        submissions.ledger().drop("error"),
        [(i, *expected) for i, (_, expected) in enumerate(cases)],
    )
    assert collect_rows(
        submissions.tables(), "image_id", "table_idx", "client_id", "body_rows"
    ) == [(3, 0, 71, [["ab", ""]]), (3, 1, 71, [])]


@pytest.mark.parametrize("within", [None, "400 days"])
def test_mail_is_deduplicated_across_redeliveries_and_restarts(
    spark, arrive, tmp_path, within
):
    def make_fetch(fetch_id, mailbox, uid, seen=False):
        return fetch_id, mailbox, uid, "INBOX", seen, at(), b"From: a@b.example\n"

    first_batch = [
        make_fetch(1, "a", 1),
        make_fetch(2, "a", 1),
        make_fetch(3, "a", 2, seen=True),
    ]
    batches = [
        first_batch,
        [make_fetch(4, "a", 1), make_fetch(5, "a", 2), make_fetch(6, "b", 1)],
    ]
    for rows in batches:
        fetches_df = arrive("mail_fetches", rows)
        consume_once(
            fetches_df,
            "broker@",
            f"{tmp_path}/table",
            f"{tmp_path}/progress",
            within=within,
        )
        delete_last_commit(tmp_path / "progress")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/table"), "mailbox", "message_uid"
    ) == [("a", 1), ("a", 2), ("b", 1)]


def test_late_posts_are_counted_once_by_utc_event_date(
    spark, arrive, tmp_path, with_settings
):
    with_settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "bad"]
    tokenizer = WordPieceTokenizer({token: i for i, token in enumerate(tokens)})
    classifier = TokenWeightClassifier(
        {i: (99.0 * (token == "bad"), 0.0) for i, token in enumerate(tokens)}
    )

    def make_post(text, created_at):
        return (
            0,
            "feed",
            "file",
            at(3, 30, 23),
            json.dumps({"full_text": text, "created_at": created_at}),
        )

    for rows in (
        [make_post("bad", "2025-01-01T23:00:00Z"), make_post("", "soon")],
        [make_post("fine", "2025-01-02T01:00:00+05:00")],
    ):
        DailySentiment(spark, str(tmp_path)).run(
            arrive("post_lines", rows), tokenizer, classifier
        )
        delete_last_commit(tmp_path / "progress")
    expected = [
        ("feed", date(2025, 1, 1), 2, 1, 0.25),
        ("feed", date(2025, 3, 30), 1, 0, 0.5),
    ]
    assert_rows(DailySentiment(spark, str(tmp_path)).read(), expected)


def test_cell_text_merges_late_tokens_and_ignores_duplicates(spark, arrive, tmp_path):
    def make_token(token_idx, text):
        return 1, 0, 0, 0, token_idx, text, 90, None, at(1, 9 - token_idx)

    cells = CellTexts(spark, str(tmp_path))
    cells.run(arrive("ocr_tokens", [make_token(2, "total"), make_token(1, None)]))
    assert collect_rows(cells.read(), "text") == [("total",)]
    delete_last_commit(tmp_path / "progress")
    cells.run(arrive("ocr_tokens", [make_token(0, "net"), make_token(2, "total")]))
    assert_rows(cells.read(), [(1, 0, 0, 0, "net  total", 3, at(1, 9))])


def test_pages_join_predictions_within_one_hour_in_either_arrival_order(
    spark, arrive, tmp_path
):
    prediction_times = {
        1: at(1, 1, 13),
        2: at(1, 1, 13, 0, 0, 1),
        3: at(1, 1, 11, 59),
        4: at(1, 1, 12, 0, 1, 999_999),
        9: at(),
    }
    predictions = [
        (image_id, 1, 1, [], [], ts) for image_id, ts in prediction_times.items()
    ] + [(5, 1, 1, None, None, at(1, 1, 12))]
    pages = [
        {"image_id": image_id, "arrived_at": at(1, 1, 12)} for image_id in range(1, 7)
    ]
    outcomes = PageOutcomes(spark, str(tmp_path))
    for new_pages, new_predictions in (
        (pages[:2], predictions[2:]),
        (pages[2:], predictions),
    ):
        outcomes.run(
            arrive("image_files", new_pages),
            arrive("page_predictions", new_predictions),
        )
    wait_seconds = {1: 3600, 4: 1}
    expected = [
        (image_id, wait_seconds.get(image_id), image_id not in wait_seconds)
        for image_id in range(1, 7)
    ]
    assert (
        collect_rows(outcomes.read(), "image_id", "wait_seconds", "overdue") == expected
    )


def test_engagement_changes_are_upserted_or_rejected(spark, arrive, tmp_path):
    def make_change(row_id, month, client_id=7, name="audit", description=None):
        return row_id, 1, name, client_id, description, "CLAIM", at(month), at(month)

    engagements = CurrentEngagements(spark, str(tmp_path))
    client_ids_df = make_df(spark, "id bigint", [(7,), (7,), (None,)])
    late_changes = [
        make_change(3, 1, description="stale"),
        make_change(4, 4, name=None),
    ]
    for rows in ([make_change(1, 2), make_change(2, 3, client_id=8)], late_changes):
        engagements.run(arrive("client_engagement", rows), client_ids_df)
        delete_last_commit(tmp_path / "progress")
    assert_rows(engagements.read(), [(1, "audit", 7, None, "CLAIM", at(1), at(2))])
    assert collect_rows(engagements.rejected(), "row_id", "reason") == [
        (2, "unknown client_id"),
        (4, "missing name"),
    ]


def test_stream_table_splits_backlog_into_multiple_batches(
    spark, arrive, tmp_path, monkeypatch
):
    monkeypatch.setattr("docintake.sources.folders._BATCH_BYTES_PER_CORE", 1)
    for image_id in range(3):
        files_df = arrive("image_files", [(image_id, "scans/a")])
    batch_sizes = []
    run_batches(
        files_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{tmp_path}/progress",
    )
    assert batch_sizes == [1, 1, 1]
