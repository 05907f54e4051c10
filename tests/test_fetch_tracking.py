"""Tests for failed, duplicate and late fetches across stream restarts. All fetches are synthetic."""

from datetime import timedelta

from docintake.streaming.fetches import FetchTracker
from docintake.streaming.running import stream_table
from tests.support.comparing import assert_rows, collect_rows
from tests.support.streams import delete_last_commit
from tests.support.tables import at, make_df

BIG_ID = 2**62 + 1
ONE_MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def hour(hours):
    return None if hours is None else at() + timedelta(hours=hours)


def test_messages_are_emitted_once_or_reported_and_late_fetches_update_ledger(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "2"})

    def ingest_fetches(*fetches):
        rows = [
            (fetch_id, mailbox, uid, "Sent", True, hour(hours), raw)
            for fetch_id, mailbox, uid, hours, raw in fetches
        ]
        make_df(spark, "mail_fetches", rows).coalesce(2).write.parquet(
            f"{tmp_path}/feed", mode="append"
        )
        tracker = FetchTracker(spark, str(tmp_path))
        tracker.run(stream_table(spark, f"{tmp_path}/feed", "mail_fetches"))
        return tracker

    failed_fetches = [(uid, "a", uid, 0, None) for uid in (1, 2, 3, 4)]
    tracker = ingest_fetches(
        *failed_fetches, *[(9, "a", 1, 1, None)] * 500, (BIG_ID, "b", 1, 23, b"")
    )
    assert tracker.reports().isEmpty()
    assert collect_rows(tracker.messages()) == [("b", 1, BIG_ID, b"")]

    # Messages 1, 2 and 4 are not fetched again; advancing event time is enough to make them overdue.
    tracker = ingest_fetches(
        (10, "a", 3, 24 + ONE_MICROSECOND_IN_HOURS, b"three"),
        (11, "a", 5, 900, None),
        (12, "b", 1, 900, b"again"),
    )
    assert collect_rows(tracker.reports(), "message_uid", "n_failed") == [
        (1, 501),
        (2, 1),
        (4, 1),
    ]

    delete_last_commit(tmp_path / "progress")
    late_fetches = [
        (13, "a", 2, 24, b"two"),
        (14, "a", 2, 30, b"2"),
        (15, "a", 4, 0, b"four"),
        (16, "b", 1, 5, None),
    ]
    tracker = ingest_fetches(*late_fetches, (17, "a", 6, 2, None))
    assert collect_rows(tracker.reports(), "message_uid") == [(1,), (2,), (4,), (6,)]
    expected_messages = [
        ("a", 2, 13, b"two"),
        ("a", 3, 10, b"three"),
        ("a", 4, 15, b"four"),
        ("b", 1, BIG_ID, b""),
    ]
    assert collect_rows(tracker.messages()) == expected_messages
    expected_entries = [
        ("a", 1, "overdue", 0, None, 501, True),
        ("a", 2, "recovered", 0, 24, 1, True),
        ("a", 3, "late", 0, 24 + ONE_MICROSECOND_IN_HOURS, 1, False),
        ("a", 4, "direct", 0, 0, 1, True),
        ("a", 5, "overdue", 900, None, 1, False),
        ("a", 6, "overdue", 2, None, 1, True),
        ("b", 1, "recovered", 5, 23, 1, False),
    ]
    assert_rows(
        tracker.ledger(),
        [
            (*entry[:3], *map(hour, entry[3:5]), *entry[5:])
            for entry in expected_entries
        ],
    )


def run_tracker(spark, base_dir, *fetches, **options):
    rows = [
        (fetch_id, mailbox, uid, "Sent", True, hour(hours), raw)
        for fetch_id, mailbox, uid, hours, raw in fetches
    ]
    make_df(spark, "mail_fetches", rows).coalesce(2).write.parquet(
        f"{base_dir}/feed", mode="append"
    )
    tracker = FetchTracker(spark, str(base_dir), **options)
    return tracker, tracker.run(stream_table(spark, f"{base_dir}/feed", "mail_fetches"))


def test_handles_null_keys_duplicate_rows_and_null_timestamps(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "2"})
    duplicate_fetches = [
        (1, None, None, 0, None),
        (2, None, 1, 0, b"one"),
        (3, "a", None, 0, None),
    ] * 2
    run_tracker(
        spark,
        tmp_path,
        *duplicate_fetches,
        (4, "a", 1, None, b"undated"),
        (5, "a", 2, 30, None),
        patience="2 hours",
    )
    second_batch = [
        (6, None, None, 31, None),
        (7, None, 1, -1, b"earlier"),
        (8, "a", None, 40, b"late"),
        (9, "a", 1, 55, b""),
    ]
    tracker, _ = run_tracker(spark, tmp_path, *second_batch, patience="2 hours")

    assert_rows(
        tracker.messages(),
        [(None, 1, 2, b"one"), ("a", None, 8, b"late"), ("a", 1, 9, b"")],
    )
    assert_rows(tracker.reports(), [(None, None, hour(0), 2), ("a", None, hour(0), 2)])
    expected_entries = [
        (None, None, "overdue", 0, None, 3, True),
        (None, 1, "direct", -1, -1, 0, False),
        ("a", None, "late", 0, 40, 2, True),
        ("a", 1, "direct", 55, 55, 0, False),
        ("a", 2, "overdue", 30, None, 1, False),
    ]
    assert_rows(
        tracker.ledger(),
        [
            (*entry[:3], *map(hour, entry[3:5]), *entry[5:])
            for entry in expected_entries
        ],
    )


def test_uses_no_python_state_and_reports_without_extra_batch(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "2"})
    tracker, query = run_tracker(
        spark, tmp_path, (1, "a", 1, 0, None), (2, "a", 2, 25, b"two")
    )
    assert collect_rows(tracker.reports(), "message_uid") == [(1,)]
    [progress] = query.recentProgress
    assert {operator.operatorName for operator in progress.stateOperators} == {
        "dedupe",
        "stateStoreSave",
    }
