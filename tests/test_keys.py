"""Tests for key constraints, overwrites of referenced tables and catalog statistics. All rows are synthetic."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docintake.operators.rekeying import overwrite_referenced, set_aside
from docintake.sources import descriptions
from docintake.sources.catalog import NOT_NULL, Catalog, Key
from docintake.sources.registry import (
    ADDRESS,
    CLIENT,
    COUNTRY,
    ENGAGEMENT,
    TABLES,
    Registry,
)
from tests.support.comparing import collect_rows
from tests.support.tables import make_df

STAFF_SCHEMA = "id bigint, boss bigint, code string"
COUNTRIES_SCHEMA = (
    "two_digit_country_code string, three_digit_country_code string, replaces bigint"
)


@pytest.fixture
def catalog(spark, tmp_path):
    catalog = Catalog(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))
    catalog.create_table("staff", STAFF_SCHEMA)
    catalog.insert(
        "staff",
        make_df(
            spark,
            STAFF_SCHEMA,
            [(1, -1, "a"), (2, 3, "a"), (3, 2, None), (4, None, "")],
        ),
    )
    return catalog


@pytest.fixture
def registry(spark, tmp_path):
    """Create a registry with two countries, one address each. Clients 1 and 3 use address 1; client 2 uses address 2."""
    registry = Registry(spark, f"test_{uuid.uuid4().hex}", str(tmp_path)).create()
    seed_data = {
        "country": ("id bigint", [(1,), (2,)]),
        "address": ("id bigint, country_id bigint", [(1, 1), (2, 2)]),
        "client": (
            "id bigint, address_id bigint, parent_id bigint",
            [(1, 1, 2), (2, 2, 1), (3, 1, -1)],
        ),
        "engagement": ("id bigint, client_id bigint", [(1, 1), (2, 2), (3, 3)]),
    }
    for table in TABLES:
        df = make_df(spark, *seed_data[table.name]).coalesce(1)
        placeholder_cols = {
            name: F.col("id").cast("string")
            for name in table.required
            if name not in df.columns
        }
        registry.as_stored(table, df.withColumns(placeholder_cols)).write.insertInto(
            registry.name(table)
        )
        registry.reserve_ids(table, len(seed_data[table.name][1]))
    return registry


def collect_foreign_keys(registry):
    return [
        collect_rows(registry.read(table), "id", *table.refers_to) for table in TABLES
    ]


def test_key_constraints_are_validated_when_added_and_enforced_on_insert(
    spark, catalog
):
    primary_key = Key("by id", "staff", "id")
    foreign_key = Key("reports to", "staff", "boss", "staff")
    accepted, violations_df = catalog.add_key(Key("by code", "staff", "code"))
    assert (accepted, collect_rows(violations_df, "id"), catalog.keys()) == (
        False,
        [(1,), (2,), (3,)],
        [],
    )
    assert all(
        catalog.add_key(key).accepted for key in (primary_key, foreign_key, foreign_key)
    )
    assert Catalog(spark, catalog.schema, catalog.location).keys() == [
        foreign_key,
        primary_key,
    ]
    for conflicting_key in (
        Key("second", "staff", "code"),
        Key("by id", "staff", "code", "staff.code"),
    ):
        with pytest.raises(ValueError, match="conflicts"):
            catalog.add_key(conflicting_key)

    incoming_df = make_df(
        spark, STAFF_SCHEMA, [(4, 1, "x"), (5, 9, "y"), (6, 7, "z"), (7, 1, "z")]
    )
    accepted, violations_df = catalog.insert("staff", incoming_df)
    assert (accepted, collect_rows(violations_df, "id", "column_name")) == (
        False,
        [(4, "id"), (5, "boss")],
    )
    assert (
        catalog.insert("staff", incoming_df.filter("id > 5")).accepted
        and catalog.read("staff").count() == 6
    )


def test_registry_append_enforces_added_key_constraint(spark, registry):
    assert registry.add_key(Key("by name", "engagement", "name")).accepted
    incoming_df = make_df(
        spark,
        "name string, client_id bigint, doc_class string",
        [("1", 1, ""), ("new", 1, "")],
    )
    result = registry.append(ENGAGEMENT, incoming_df, ["name"], strict=True)
    assert (
        result.accepted,
        collect_rows(result.violations, "name", "column_name"),
    ) == (False, [("1", "name")])
    with pytest.raises(ValueError, match="generated"):
        registry.insert("engagement", registry.read(ENGAGEMENT))


def test_overwrite_that_orphans_rows_is_rejected_or_cascades_to_quarantine(
    spark, registry
):
    original_keys = collect_foreign_keys(registry)
    snapshot_df = make_df(spark, COUNTRIES_SCHEMA, [("A", "A", None), ("B", "B", 1)])
    order_by = ["two_digit_country_code"]
    with pytest.raises(ValueError, match="Rows of address refer to country"):
        registry.overwrite(COUNTRY, snapshot_df.drop("replaces"), order_by, strict=True)
    with pytest.raises(ValueError, match="replace the same"):
        overwrite_referenced(registry, COUNTRY, snapshot_df.fillna(1), order_by)
    strict_result = overwrite_referenced(
        registry, COUNTRY, snapshot_df, order_by, strict=True
    )
    assert {
        table: collect_rows(orphans_df, "id", "column_name")
        for table, orphans_df in strict_result.stranded.items()
    } == {
        "address": [(2, "country_id")],
        "client": [(1, "parent_id"), (2, "address_id")],
        "engagement": [(2, "client_id")],
    }
    assert (
        strict_result.accepted,
        collect_foreign_keys(registry),
        registry.highest_id(COUNTRY),
    ) == (False, original_keys, 2)
    assert set_aside(registry, ADDRESS).read().isEmpty()

    result = overwrite_referenced(registry, COUNTRY, snapshot_df, order_by)
    assert collect_rows(result.ids) == [("A", None, 3), ("B", 1, 4)]
    assert collect_foreign_keys(registry) == [
        [(3,), (4,)],
        [(1, 4)],
        [(1, 1, None), (3, 1, -1)],
        [(1, 1), (3, 3)],
    ]
    reasons = [
        collect_rows(set_aside(registry, table).read(), "id", "reason")
        for table in TABLES[1:]
    ]
    assert reasons == [[(2, f"unknown {parent}_id")] for parent in TABLES[:-1]]


def test_overwrite_remaps_foreign_keys_in_cycles_and_catalog_only_tables(
    spark, registry
):
    registry.create_table("notes", "about bigint")
    registry.insert("notes", make_df(spark, "about bigint", [(2,), (None,)]))
    registry.add_key(Key("subject", "notes", "about", "client"))
    snapshot_df = registry.read(CLIENT).select(
        F.col("id").alias("replaces"), *CLIENT.values
    )
    assert overwrite_referenced(
        registry, CLIENT, snapshot_df, ["replaces"], strict=True
    ).accepted
    assert collect_foreign_keys(registry)[2:] == [
        [(4, 1, 5), (5, 2, 4), (6, 1, -1)],
        [(1, 4), (2, 5), (3, 6)],
    ]
    assert collect_rows(registry.read("notes")) == [(5,), (None,)]


def test_statistics_refresh_after_each_load_and_are_read_without_scanning_files(
    spark, catalog, tmp_path
):
    def get_column_stats():
        return {
            column: tuple(stats)
            for _, column, *stats in collect_rows(
                descriptions.column_statistics(catalog)
            )
        }

    assert get_column_stats()["id"] == (None,) * 4
    catalog.keep_statistics()
    assert get_column_stats() == {
        "id": (4, 0, 1, 4),
        "boss": (4, 1, -1, 3),
        "code": (4, 1, None, None),
    }
    catalog.replace([("staff", catalog.read("staff").limit(0))])
    assert set(get_column_stats().values()) == {(0, 0, None, None)}
    catalog.add_key(key := Key("by id", "staff", "id"))
    catalog.insert("staff", make_df(spark, STAFF_SCHEMA, [(2**63 - 1, None, "7")]))

    [table] = descriptions.describe_tables(catalog).collect()
    files = list(Path(table.location.removeprefix("file:")).glob("*.parquet"))
    n_bytes = sum(file.stat().st_size for file in files)
    assert table == ("staff", "parquet", table.location, n_bytes, 1, [key])
    for file in files:
        file.write_bytes(b"unreadable")
    assert get_column_stats() == {
        "id": (1, 0, 2**63 - 1, 2**63 - 1),
        "boss": (1, 1, None, None),
        "code": (1, 0, None, None),
    }
    assert ("Location", f"file:{tmp_path}") in collect_rows(
        descriptions.describe_schema(catalog)
    )


@pytest.mark.parametrize("strict", [True, False])
def test_not_null_violation_rejects_entire_insert(spark, catalog, strict):
    catalog.create_table("crew", STAFF_SCHEMA, {NOT_NULL: "id,code"})
    incoming_df = make_df(
        spark, STAFF_SCHEMA, [(1, None, ""), (2, 1, None), (None, 2, None)]
    )
    accepted, violations_df = catalog.insert("crew", incoming_df, strict=strict)
    assert not accepted and catalog.read("crew").isEmpty()
    assert collect_rows(violations_df, "boss", "column_name") == [
        (1, "code"),
        (2, "code"),
        (2, "id"),
    ]
    assert catalog.insert("crew", incoming_df.filter("id = 1"), strict=strict).accepted
