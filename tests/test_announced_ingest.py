"""Tests for manifest-driven ingestion and its day-partitioned image table. All files are synthetic."""

import hashlib
import json
import re
import time
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from docintake.functions.paths import name_matches
from docintake.operators.images import catalog_images
from docintake.sources.announcements import ArrivalManifests, is_supplement
from docintake.sources.daily_images import DailyImages
from docintake.streaming.announced import AnnouncedIngest
from tests.support import pictures
from tests.support.comparing import assert_rows, get_physical_plan, collect_rows
from tests.support.streams import delete_last_commit, write_file
from tests.support.tables import make_df


@pytest.fixture
def ingest(tmp_path):
    return AnnouncedIngest(
        *(
            str(tmp_path / name)
            for name in ("manifests", "in box", "table", "ledger", "progress")
        )
    )


def write_manifest(ingest, name, *paths):
    write_file(
        ingest.manifests,
        name,
        "".join(json.dumps({"path": path}) + "\n" for path in paths).encode(),
    )


def make_stream_reader(ingest, per_batch=1, bytes_per_task=1000, bytes_per_batch=10**6):
    limits = {
        "manifests_per_batch": per_batch,
        "bytes_per_task": bytes_per_task,
        "bytes_per_batch": bytes_per_batch,
    }
    return ArrivalManifests(
        {"path": ingest.manifests, "state": ingest.checkpoint, **limits}
    ).streamReader(None)


def test_records_outcome_for_every_listed_path_and_stores_backdated_file_once(
    spark, ingest, tmp_path
):
    special_char_path = "k=v/b (copy+1) 100%:[1]\n.jpg"
    for name in ("a.jpg", special_char_path, "_tmp/c.jpg", "d.JPG", "unannounced.jpg"):
        write_file(ingest.folder, name)
    write_file(ingest.folder, "empty.jpg", b"")
    write_manifest(
        ingest,
        "2025-01-01.jsonl",
        "a.jpg",
        "a.jpg",
        special_char_path,
        "_tmp/c.jpg",
        "d.JPG",
        "empty.jpg",
        "late.jpg",
        5,
    )
    write_manifest(ingest, "_2025-01-09.jsonl", "unannounced.jpg")
    ingest.run(spark)
    delete_last_commit(tmp_path / "progress")
    write_file(ingest.folder, "late.jpg", b"old", modified=0)
    write_file(ingest.folder, "a.jpg", b"rewritten")
    write_manifest(ingest, "2025-01-02/part-0", "a.jpg", "empty.jpg")
    write_manifest(ingest, "2025-01-02/part-1", "late.jpg", f"{ingest.folder}/a.jpg")
    ingest.run(spark)

    outcomes_df = ingest.outcomes(spark)
    expected = [(1, path, "stored") for path in ("a.jpg", special_char_path)] + [
        (2, "late.jpg", "stored"),
        (2, "a.jpg", "repeat"),
    ]
    expected += [
        (1, path, "skipped") for path in ("_tmp/c.jpg", "d.JPG", "empty.jpg")
    ] + [(2, "empty.jpg", "skipped")]
    expected += [
        (1, "late.jpg", "unreadable"),
        (1, None, "unreadable"),
        (2, f"{ingest.folder}/a.jpg", "unreadable"),
    ]
    assert_rows(outcomes_df.select(F.day("day"), "path", "outcome"), expected)
    assert outcomes_df.filter(
        "(reason IS NULL) != (outcome IN ('stored', 'repeat'))"
    ).isEmpty()
    contents = {"a.jpg": b"x", special_char_path: b"x", "late.jpg": b"old"}
    expected_metadata = [
        (path, len(content), hashlib.sha256(content).hexdigest())
        for path, content in contents.items()
    ]
    assert_rows(
        outcomes_df.select("path", "length", "content_sha256").dropna(),
        expected_metadata,
    )
    assert_rows(
        ingest.read(spark, "announced").select("path", "content"), contents.items()
    )
    late_df = spark.sql(
        "SELECT day, modification_time FROM announced WHERE path = 'late.jpg'"
    )
    assert collect_rows(late_df) == [(date(2025, 1, 2), datetime(1970, 1, 1))]
    checkpoint_bytes = b"".join(
        file.read_bytes()
        for file in (tmp_path / "progress").rglob("*")
        if file.is_file()
    )
    assert b".jpg" not in checkpoint_bytes and len(checkpoint_bytes) < 10_000


def test_crash_between_table_writes_causes_no_loss_or_duplicates(
    spark, ingest, monkeypatch
):
    ingest = replace(ingest, manifests_per_batch=2)
    for day in (1, 2):
        write_manifest(ingest, f"2025-01-0{day}", "a.jpg")
    write_file(ingest.folder, "a.jpg")
    with monkeypatch.context() as patched, pytest.raises(Exception, match="division"):
        patched.setattr(AnnouncedIngest, "_account", lambda *_: 1 / 0)
        ingest.run(spark)
    assert (ingest.read(spark).count(), ingest.outcomes(spark).count()) == (1, 0)
    ingest.run(spark)
    assert ingest.read(spark).count() == 1
    assert collect_rows(ingest.outcomes(spark), F.day("day"), "outcome") == [
        (1, "stored"),
        (2, "repeat"),
    ]


def test_running_ingest_picks_up_new_manifests_and_full_reload_reprocesses_files(
    spark, ingest
):
    ingest = replace(
        ingest,
        pattern="*.{png,jp*g}",
        enrich=catalog_images,
        repeat_window=timedelta(days=1),
    )
    write_file(
        ingest.folder, "photos/rose/a.png", pictures.encode_test_png(np.zeros((3, 4)))
    )
    with ingest.keep_running(spark, every="100 milliseconds"):
        assert ingest.read(spark).isEmpty()
        write_manifest(ingest, "_draft", "photos/rose/a.png")
        Path(ingest.manifests, "_draft").rename(Path(ingest.manifests, "2025-03-01T06"))
    write_file(
        ingest.folder, "photos/rose/a.png", pictures.encode_test_png(np.zeros((3, 7)))
    )
    reloaded = ingest.afresh()
    reloaded.run(spark)
    assert [
        collect_rows(job.read(spark), "label", "width") for job in (ingest, reloaded)
    ] == [[("rose", 4)], [("rose", 7)]]


@pytest.mark.parametrize("bytes_per_task", [1, 14, 15, 100])
def test_splitting_manifest_across_tasks_reads_each_line_exactly_once(
    ingest, bytes_per_task
):
    paths = ["é" * (idx % 3) + str(idx) for idx in range(30)]
    write_manifest(ingest, "2025-01-01", *paths)
    reader = make_stream_reader(ingest, bytes_per_task=bytes_per_task)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    lines = [
        line
        for partition in partitions
        for batch in reader.read(partition)
        for line in batch["line"].to_pylist()
    ]
    assert len(partitions) > 3 and [json.loads(line)["path"] for line in lines] == paths


@pytest.mark.parametrize("bytes_per_batch", [1, 14, 15, 50, 170, 1000])
def test_splitting_large_manifest_across_batches_reads_each_line_exactly_once(
    ingest, bytes_per_batch
):
    paths = ["é" * (idx % 3) + str(idx) for idx in range(40)]
    path_ranges = {
        "01": (0, 2),
        "02/a": (2, 12),
        "02/b": (12, 12),
        "02/c": (12, 30),
        "03": (30, 30),
        "04": (30, 40),
    }
    for name, (start_idx, end_idx) in path_ranges.items():
        write_manifest(ingest, f"2025-01-{name}", *paths[start_idx:end_idx])
    start_offset, batches = make_stream_reader(ingest).initialOffset(), []
    while (
        end_offset := (
            restarted_reader := make_stream_reader(ingest, 3, 40, bytes_per_batch)
        ).latestOffset()
    ) != start_offset:
        record_batches = (
            batch
            for partition in restarted_reader.partitions(start_offset, end_offset)
            for batch in restarted_reader.read(partition)
        )
        batches.append([row for batch in record_batches for row in batch.to_pylist()])
        start_offset = end_offset
    assert [
        json.loads(row["line"])["path"] for rows in batches for row in rows
    ] == paths
    assert all(
        sum(len(row["line"]) + 1 for row in rows[:-1]) < bytes_per_batch
        for rows in batches
    )
    assert end_offset == {"last": "2025-01-04", "count": 4}
    manifest_starts = {
        (row["manifest"], batch_idx - row["earlier_pieces"])
        for batch_idx, rows in enumerate(batches)
        for row in rows
    }
    assert len(manifest_starts) == 3


def test_split_manifest_records_one_outcome_per_path_after_crash(
    spark, ingest, monkeypatch
):
    ingest = replace(ingest, manifest_bytes_per_batch=70)
    record_outcomes = AnnouncedIngest._account
    calls = []

    def fail_on_second_batch(*args):
        calls.append(args)
        return 1 / 0 if len(calls) == 2 else record_outcomes(*args)

    for name in ("a.jpg", "b.jpg", "c.jpg"):
        write_file(ingest.folder, name)
    duplicate_entries = "a.jpg", "lost.jpg", "a.txt", 5
    write_manifest(
        ingest,
        "2025-01-01",
        *duplicate_entries,
        *["b.jpg"] * 4,
        *duplicate_entries,
        "c.jpg",
    )
    monkeypatch.setattr(AnnouncedIngest, "_account", fail_on_second_batch)
    with pytest.raises(Exception, match="division"):
        ingest.run(spark)
    assert collect_rows(
        ingest.outcomes(spark).filter("outcome = 'stored'"), "path"
    ) == [("a.jpg",), ("b.jpg",)]
    ingest.run(spark)
    expected_stored = [(name, "stored") for name in ("a.jpg", "b.jpg", "c.jpg")]
    expected_not_stored = [
        ("lost.jpg", "unreadable"),
        ("a.txt", "skipped"),
        (None, "unreadable"),
    ]
    assert_rows(
        ingest.outcomes(spark).select("path", "outcome"),
        expected_stored + expected_not_stored,
    )
    assert collect_rows(ingest.read(spark), "path") == [
        ("a.jpg",),
        ("b.jpg",),
        ("c.jpg",),
    ]


def test_batch_limit_holds_across_restarts_and_out_of_order_manifest_raises(ingest):
    for day in (1, 3, 4, 5, 6):
        write_manifest(ingest, f"2025-01-0{day}", *map(str, range(1000)))
    offsets = [make_stream_reader(ingest).initialOffset()]
    for _ in range(4):
        restarted_reader = make_stream_reader(ingest, per_batch=2)
        offsets.append(restarted_reader.latestOffset())
        restarted_reader.partitions(*offsets[-2:])
    expected_offsets = [(3, 2), (5, 4), (6, 5), (6, 5)]
    assert offsets[1:] == [
        {"last": f"2025-01-0{day}", "count": count} for day, count in expected_offsets
    ]
    write_manifest(ingest, "2025-01-02", "a.jpg")
    with pytest.raises(ValueError, match="later name"):
        restarted_reader.latestOffset()


def test_incomplete_manifest_blocks_later_manifests(ingest):
    for name in ("2025-01-01", "2025-01-02/part-0", "2025-01-03"):
        write_manifest(ingest, name, "a.jpg")
    staging_dir = Path(ingest.manifests, "2025-01-02", "_temporary")
    staging_dir.mkdir()
    assert (
        make_stream_reader(ingest, per_batch=9).latestOffset()["last"] == "2025-01-01"
    )
    staging_dir.rmdir()
    assert (
        make_stream_reader(ingest, per_batch=9).latestOffset()["last"] == "2025-01-03"
    )


def test_sweep_backfills_unlisted_and_late_files_without_blocking_producers(
    spark, ingest
):
    for name in ("a.jpg", "x/y/forgotten.jpg", "_tmp/b.jpg", "notes.txt"):
        write_file(ingest.folder, name)
    write_file(ingest.folder, "empty.jpg", b"")
    write_file(ingest.folder, "arriving.jpg", b"ha", modified=time.time())
    write_manifest(ingest, "2025-01-01.jsonl", "a.jpg", "late.jpg")
    ingest.run(spark)
    write_file(ingest.folder, "late.jpg")
    assert ingest.sweep(spark) == 2

    write_file(ingest.folder, "arriving.jpg", b"half and half")
    write_manifest(ingest, "2025-01-01T18.jsonl", "arriving.jpg", "x/y/forgotten.jpg")
    assert ingest.sweep(spark) == 0
    expected_stored = [
        ("a.jpg", False, b"x"),
        ("arriving.jpg", False, b"half and half"),
    ]
    expected_stored += [("late.jpg", True, b"x"), ("x/y/forgotten.jpg", True, b"x")]
    assert_rows(
        ingest.read(spark).select("path", is_supplement(F.col("manifest")), "content"),
        expected_stored,
    )
    not_stored_df = (
        ingest.outcomes(spark).filter("outcome != 'stored'").select("path", "outcome")
    )
    assert_rows(
        not_stored_df, [("late.jpg", "unreadable"), ("x/y/forgotten.jpg", "repeat")]
    )


def test_sweep_ingests_folder_without_manifests(spark, ingest):
    ingest = replace(ingest, manifest_bytes_per_batch=40)
    names = ["m/1.jpg", "m/2.jpg", "n/3.jpg", "z.jpg"]
    for name in names:
        write_file(ingest.folder, name)
    assert ingest.sweep(spark) == 4
    write_file(ingest.folder, "m/backdated.jpg", modified=0)
    assert ingest.sweep(spark) == 1
    assert_rows(ingest.read(spark).select("path"), zip([*names, "m/backdated.jpg"]))


def test_name_matches_glob_patterns(spark):
    expected_by_pattern = {
        "*.jpg": ["a.jpg", "b/.jpg"],
        "?.{jp*g,png}": ["a.jpeg", "a.jpg", "d.png"],
        "[!a-c]*.p[n]g": ["d.png"],
    }
    paths_df = make_df(
        spark,
        "path string",
        zip(["a.jpg", "a.jpeg", "b/.jpg", "axjpg", "c.jpg/x", "a.jpg\n", "d.png"]),
    )
    for pattern, expected in expected_by_pattern.items():
        assert_rows(
            paths_df.filter(name_matches(F.col("path"), pattern)), zip(expected)
        )


def test_prunes_day_partitions_and_counts_from_parquet_footers(spark, tmp_path):
    daily_images = DailyImages(spark, f"{tmp_path}/images")
    for batch_df in (spark.range(6), spark.range(6, 9)):
        daily_images.load(
            batch_df.selectExpr(
                "id AS length",
                "X'00' AS content",
                "date_add('2025-01-01', int(id % 3)) AS day",
            )
        )
    make_df(spark, "day date", [(date(2025, 1, 2),), (None,)]).write.parquet(
        f"{tmp_path}/calendar"
    )
    # Corrupt the other days' partitions so that only their Parquet footers remain readable.
    for file in tmp_path.glob("images/*/*/day=2025-01-0[13]/*.parquet"):
        content = file.read_bytes()
        file.write_bytes(
            content[-int.from_bytes(content[-8:-4], "little") - 8 :].rjust(
                len(content), b"\xff"
            )
        )
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_rows(daily_images.read())

    joined_df = daily_images.of_days(spark.read.parquet(f"{tmp_path}/calendar"))
    assert "dynamicpruning" in get_physical_plan(joined_df)
    for second_day_df in (joined_df, daily_images.read().filter("day = '2025-01-02'")):
        assert collect_rows(second_day_df, "length") == [(1,), (4,), (7,)]
    assert collect_rows(daily_images.summary()) == [
        (date(2025, 1, 1 + idx), 3, idx, idx + 6) for idx in range(3)
    ]
    with daily_images.footers() as images_df:
        assert (
            re.search(
                r"PushedAggregation: \[COUNT",
                get_physical_plan(images_df.groupBy().count()),
            )
            and images_df.count() == 9
        )
