"""Tests for surrogate keys, constraints and loads in the client registry. All client data is synthetic."""

import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from docintake.operators import onboarding
from docintake.operators.identity import number_rows
from docintake.operators.versions import CurrentTable
from docintake.plans import clients
from docintake.sources.registry import (
    ADDRESS,
    CLIENT,
    COUNTRY,
    ENGAGEMENT,
    TABLES,
    Registry,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import at, make_df, write_tables

AUDIT_TIMESTAMPS = {"first_updated": at(), "last_updated": at()}


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the desk's 100% registry")
    ).create()


def make_countries_df(spark, *codes):
    schema = "three_digit_country_code string, two_digit_country_code string"
    return make_df(spark, schema, [(code, code and code[:2]) for code in codes])


def make_client_row(row_id, source_id, parent_id=None, address_id=20, **overrides):
    names = dict.fromkeys(
        ["entity_name", "legal_name", "short_name"], f"client {source_id}"
    )
    keys = {
        "row_id": row_id,
        "id": source_id,
        "parent_id": parent_id,
        "address_id": address_id,
    }
    return keys | names | AUDIT_TIMESTAMPS | overrides


def create_client_feeds(spark, output_dir, client_rows, engagement_ids=((40, 30),)):
    engagements = [
        (row_id, source_id, "audit", client_id, None, "CLAIM", at(), at())
        for row_id, (source_id, client_id) in enumerate(engagement_ids)
    ]
    data_dir = write_tables(
        output_dir,
        ref_country=[(10, "QQ", "QQQ", None, at(), at())],
        client_address=[(1, 20, "1 Lane", "", "Town", 10, at(), at())],
        client_entity=client_rows,
        client_engagement=engagements,
    )
    return clients.read_feeds(spark, data_dir)


def test_row_numbers_are_consecutive_across_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df, count = number_rows(
        spark.range(1000).select((F.col("id") * -7).alias("key")),
        ["key"],
        2**40,
        "number",
    )
    assert count == 1000
    assert sorted(collect_rows(numbered_df)) == [
        (-7 * (999 - offset), 2**40 + offset) for offset in range(1000)
    ]


def test_ids_continue_across_appends_and_are_not_reused_after_overwrite(
    spark, registry
):
    key = ["three_digit_country_code"]
    assert collect_rows(
        registry.append(COUNTRY, make_countries_df(spark, "BBB", "AAA"), key, at(4)).ids
    ) == [("AAA", 1), ("BBB", 2)]
    registry.append(COUNTRY, make_countries_df(spark), key)
    registry.create().append(COUNTRY, make_countries_df(spark, "CCC"), key)
    first_row, _, third_row = collect_rows(registry.read(COUNTRY))
    assert first_row == (
        1,
        "AA",
        "AAA",
        None,
        datetime(2025, 4, 1),
        datetime(2025, 4, 1),
    )
    assert datetime.now(timezone.utc) - third_row[-1].replace(
        tzinfo=timezone.utc
    ) < timedelta(minutes=10)

    registry.overwrite(COUNTRY, make_countries_df(spark, "DDD"), key)
    registry.append(COUNTRY, make_countries_df(spark, "EEE"), key)
    assert collect_rows(
        spark.sql(f"SELECT id, {key[0]} FROM {registry.name(COUNTRY)}")
    ) == [(4, "DDD"), (5, "EEE")]


def test_explicit_ids_and_missing_values_are_rejected_before_writing(spark, registry):
    key = ["three_digit_country_code"]
    with pytest.raises(ValueError, match="generated"):
        registry.append(
            COUNTRY, make_countries_df(spark, "AAA").withColumn("id", F.lit(7)), key
        )
    with pytest.raises(ValueError, match="needs a value"):
        registry.append(COUNTRY, make_countries_df(spark, "AAA", None), key)
    assert (registry.read(COUNTRY).count(), registry.highest_id(COUNTRY)) == (0, 0)


def test_failed_replace_leaves_tables_unchanged(spark, registry):
    registry.append(
        COUNTRY, make_countries_df(spark, "AAA"), ["three_digit_country_code"]
    )
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("disk full")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        registry.replace(
            [(COUNTRY, registry.read(COUNTRY).limit(0)), (ADDRESS, failing_df)]
        )
    assert registry.read(COUNTRY).count() == 1


def test_describe_registry_returns_catalog_metadata(spark, data_dir):
    column_metadata = {
        row[:2]: row[2:]
        for row in collect_rows(clients.describe_registry(spark, data_dir))
    }
    assert len(column_metadata) == 6 + 7 + 10 + 7
    assert column_metadata["engagement", "id"] == ("bigint", True, None)
    assert column_metadata["client", "parent_id"] == ("bigint", False, "client")
    assert column_metadata["address", "country_id"] == ("bigint", True, "country")
    assert column_metadata["client", "setup_complete"] == ("boolean", False, None)
    assert column_metadata["country", "last_updated"] == ("timestamp", True, None)


def test_onboarding_remaps_keys_and_reports_rejection_reasons(
    spark, registry, tmp_path
):
    rows = [
        make_client_row(1, 30, parent_id=31),
        make_client_row(2, 31, parent_id=-1),
        make_client_row(3, 32, parent_id=33),
        make_client_row(4, 33),
        make_client_row(5, 33, legal_name=None),
        make_client_row(6, 34, address_id=99),
        make_client_row(7, None),
        make_client_row(8, None),
        make_client_row(9, 30, last_updated=None),
    ]
    result = onboarding.onboard_feeds(
        registry,
        create_client_feeds(spark, tmp_path, rows, [(40, 32), (41, 33)]),
        clock=at(4),
    )
    stored_df = registry.read(CLIENT).select(
        "id", "legal_name", "parent_id", "address_id", "first_updated"
    )
    expected = [
        (1, "client 30", 2, 1, at(4)),
        (2, "client 31", -1, 1, at(4)),
        (3, "client 32", None, 1, at(4)),
    ]
    assert_rows(stored_df, expected)
    assert collect_rows(registry.read(ENGAGEMENT), "id", "client_id") == [(1, 3)]
    assert [registry.highest_id(table) for table in TABLES] == [1, 1, 3, 1]
    assert collect_rows(result.rejected, "table_name", "row_id", "reason") == [
        ("client", 5, "missing legal_name"),
        ("client", 6, "unknown address_id"),
        ("client", 7, "missing id"),
        ("client", 8, "missing id"),
        ("engagement", 1, "unknown client_id"),
    ]


def test_validate_and_load_is_all_or_nothing(spark, registry, tmp_path_factory):
    engagements = [(40, 30), (40, 30), (None, 30)]
    invalid_feeds = create_client_feeds(
        spark,
        tmp_path_factory.mktemp("flawed"),
        [make_client_row(1, 30, 77, 99), make_client_row(2, 30, 30)],
        engagements,
    )
    assert collect_rows(onboarding.validate_and_load(registry, invalid_feeds)) == [
        ("address", 1, 0, 0, 0, True, 0),
        ("client", 2, 0, 2, 1, False, 0),
        ("country", 1, 0, 0, 0, True, 0),
        ("engagement", 3, 0, 0, 0, True, 0),
    ]
    valid_feeds = create_client_feeds(
        spark,
        tmp_path_factory.mktemp("flawless"),
        [make_client_row(1, 30, -1), make_client_row(2, 31, 31)],
        engagements,
    )
    report_df = onboarding.validate_and_load(registry, valid_feeds)
    written_counts = dict(collect_rows(report_df, "table_name", "n_written"))
    assert written_counts == {"address": 1, "client": 2, "country": 1, "engagement": 3}


def test_upsert_of_stale_or_replayed_feed_preserves_newer_values(spark, tmp_path):
    table = CurrentTable(spark, CLIENT, str(tmp_path))
    newer_rows = [
        make_client_row(1, 30, parent_id=5, last_updated=at(3)),
        make_client_row(2, 30, first_updated=at(2), last_updated=at(3)),
    ]
    stale_rows = [
        make_client_row(3, 30, parent_id=6, first_updated=at(1, 1).replace(year=2024)),
        make_client_row(4, None),
    ]
    for rows in (newer_rows, stale_rows, stale_rows):
        table.upsert(make_df(spark, "client_entity", rows))
    current_df = table.read().select("id", "parent_id", "first_updated", "last_updated")
    assert_rows(current_df, [(30, None, at().replace(year=2024), at(3))])
    assert collect_rows(table.rejected(), "row_id", "reason") == [(4, "missing id")]


def test_inserts_check_all_foreign_keys_and_strict_mode_rejects_entire_batch(
    spark, registry, tmp_path
):
    onboarding.onboard_feeds(
        registry, create_client_feeds(spark, tmp_path, [make_client_row(1, 30)])
    )

    def attempt_insert(insert_fn, *foreign_keys, strict):
        clients_df = make_df(
            spark,
            "client_entity",
            [
                make_client_row(row_id, None, *keys)
                for row_id, keys in enumerate(foreign_keys)
            ],
        )
        result = insert_fn(
            CLIENT,
            clients_df.select("row_id", *CLIENT.values),
            ["row_id"],
            strict=strict,
        )
        stored_ids = sorted(
            stored_id for (stored_id,) in collect_rows(registry.read(CLIENT), "id")
        )
        return (
            result.accepted,
            collect_rows(result.violations, "row_id", "column_name"),
            stored_ids,
        )

    violations = [(1, "address_id"), (1, "parent_id")]
    assert attempt_insert(registry.append, (1, 1), (77, 2), strict=True) == (
        False,
        violations,
        [1],
    )
    assert attempt_insert(registry.append, (None, 1), (-1, 1), (2, 1), strict=True) == (
        True,
        [],
        [1, 2, 3, 4],
    )
    assert attempt_insert(registry.append, (1, 1), (77, 2), strict=False) == (
        True,
        violations,
        [1, 2, 3, 4, 5, 6],
    )
    with pytest.raises(ValueError, match="Rows of engagement refer to client"):
        attempt_insert(registry.overwrite, (7, 1), strict=True)
    registry.replace([(ENGAGEMENT, registry.read(ENGAGEMENT).limit(0))])
    assert attempt_insert(registry.overwrite, (1, 1), strict=True) == (
        False,
        [(0, "parent_id")],
        [1, 2, 3, 4, 5, 6],
    )
    assert attempt_insert(registry.overwrite, (7, 1), strict=True) == (True, [], [7])


def test_describe_flags_primary_keys(registry):
    keys = collect_rows(
        registry.describe().filter("primary_key"), "table_name", "column_name"
    )
    assert keys == [("address", "id"), ("client", "id"), ("country", "id")]
