"""Jobs that validate the staged client feeds and load them into the registry.

Each load job uses its own temporary registry under the shared directory, so it can serve as a
dry run. For a permanent load, pass a :class:`~docintake.sources.registry.Registry` to the operators.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.operators import constraints, onboarding, rekeying
from docintake.operators.frames import create_small_dataframe, union_all
from docintake.operators.versions import CurrentTable, HistoryTable, get_current_rows
from docintake.session import materialize, new_temp_path
from docintake.sources import descriptions
from docintake.sources.catalog import Catalog, Key, make_default_key
from docintake.sources.registry import (
    ADDRESS,
    CLIENT,
    COUNTRY,
    ENGAGEMENT,
    AUDIT_COLUMNS,
    TABLES,
    InsertResult,
    Registry,
    TableSpec,
)
from docintake.sources.tables import read_table, table_path

# Maps each registry table to its source table.
FEEDS = {
    "country": "ref_country",
    "address": "client_address",
    "client": "client_entity",
    "engagement": "client_engagement",
}
# Rows last updated before the cutoff go into the first of two loads. Each load has its own timestamp.
FIRST_LOAD_CUTOFF = datetime(2025, 2, 15, tzinfo=timezone.utc)
LOAD_TIMESTAMPS = (
    datetime(2025, 4, 1, tzinfo=timezone.utc),
    datetime(2025, 4, 2, tzinfo=timezone.utc),
)
# Replaces unmatched source ids. Generated ids start at 1, so it cannot accidentally reference a stored row.
_SENTINEL_ID = 0


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four feeds, keyed by registry table. Countries are not staged, so their ``id`` serves as ``row_id``."""
    feeds = {
        table: read_table(spark, data_dir, source) for table, source in FEEDS.items()
    }
    return feeds | {COUNTRY.name: feeds[COUNTRY.name].withColumn("row_id", F.col("id"))}


def _new_registry(spark: SparkSession) -> Registry:
    return Registry(
        spark, f"registry_{uuid.uuid4().hex}", new_temp_path(spark, "registry")
    )


def _with_table_name(table: TableSpec, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(FEEDS[table.name]).alias("table_name"), "*")


def describe_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the registry, check that the feeds contain its columns, and return its schema from the catalog."""
    registry = _new_registry(spark).create()
    for table in TABLES:
        feed = spark.read.parquet(table_path(data_dir, FEEDS[table.name]))
        if missing_columns := set(registry.read(table).dtypes) - set(feed.dtypes):
            raise ValueError(
                f"{FEEDS[table.name]} lacks the columns {sorted(missing_columns)}."
            )
    return registry.describe().drop("primary_key")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all NOT NULL violations in the staged feeds."""
    feeds = read_feeds(spark, data_dir)

    def find_violations(table: TableSpec) -> DataFrame:
        violations = constraints.find_null_violations(
            feeds[table.name], table.mandatory
        )
        return _with_table_name(table, violations.select("row_id", "column_name", "id"))

    return union_all(map(find_violations, (ADDRESS, CLIENT, ENGAGEMENT)))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate ids in the feeds of tables that declare a primary key."""
    feeds = read_feeds(spark, data_dir)
    tables = [table for table in TABLES if table.has_primary_key]
    return union_all(
        _with_table_name(table, constraints.find_key_violations(feeds[table.name]))
        for table in tables
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses, clients and engagements whose foreign key to another feed has no match."""
    feeds = read_feeds(spark, data_dir)

    def find_violations(table: TableSpec, column: str) -> DataFrame:
        violations = constraints.find_foreign_key_violations(feeds, table, column)
        missing_id = F.col(column).alias("missing_id")
        return _with_table_name(
            table,
            violations.select("row_id", F.lit(column).alias("column_name"), missing_id),
        )

    return union_all(
        find_violations(table, column)
        for table in TABLES
        for column, target in table.refers_to.items()
        if target != table.name
    )


def check_parent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients whose parent client does not exist."""
    violations = constraints.find_foreign_key_violations(
        read_feeds(spark, data_dir), CLIENT, "parent_id"
    )
    return violations.select("row_id", "id", "parent_id")


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry only if all four feeds pass validation, and return a per-feed report either way."""
    report = onboarding.validate_and_load(
        _new_registry(spark), read_feeds(spark, data_dir)
    )
    return report.replace(FEEDS, subset="table_name")


def onboard_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry, then map every stored row and its foreign keys back to their source ids."""
    registry = _new_registry(spark)
    loaded = onboarding.onboard_feeds(registry, read_feeds(spark, data_dir)).loaded
    hot_keys = onboarding.find_hot_foreign_keys(
        {table.name: registry.read(table) for table in TABLES}
    )

    def get_id_mapping(table_name: str) -> DataFrame:
        return loaded.filter(F.col("table_name") == table_name).select(
            "id", "source_id", "row_id"
        )

    def build_lineage(table: TableSpec) -> DataFrame:
        df = registry.read(table).join(get_id_mapping(table.name), "id")
        source_key_columns = []
        for column, target in table.refers_to.items():
            alias = "parent_source_id" if target == table.name else "ref_source_id"
            df = onboarding.lookup_key(
                df, column, get_id_mapping(target).drop("row_id"), alias, hot_keys
            )
            has_no_reference = constraints.normalise_parent_key(column).isNull()
            source_key_columns.append(
                F.when(has_no_reference, F.col(column))
                .otherwise(F.col(alias))
                .alias(alias)
            )
        return _with_table_name(
            table,
            df.select("source_id", F.col("id").alias("new_id"), *source_key_columns),
        )

    return union_all(map(build_lineage, TABLES))


def onboarding_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that a registry load rejects, with reasons, so that their senders can correct them."""
    rejected = onboarding.onboard_feeds(
        _new_registry(spark), read_feeds(spark, data_dir)
    ).rejected
    return rejected.drop("record").replace(FEEDS, subset="table_name")


def append_with_identity(
    spark: SparkSession,
    data_dir: str,
    until: datetime = FIRST_LOAD_CUTOFF,
    clocks: Sequence[datetime] = LOAD_TIMESTAMPS,
) -> DataFrame:
    """Append the complete engagements in two loads and return the stored rows with their source row ids."""
    registry = _new_registry(spark).create()
    valid_df = read_table(spark, data_dir, "client_engagement").dropna(
        subset=ENGAGEMENT.required
    )
    in_first_load = (F.col("last_updated") < until).eqNullSafe(True)
    columns = [F.col("row_id").alias("source_row_id"), *ENGAGEMENT.values]
    keys = union_all(
        [
            registry.append(
                ENGAGEMENT,
                valid_df.filter(in_load).select(*columns),
                ["source_row_id"],
                load_time,
            ).ids
            for in_load, load_time in zip((in_first_load, ~in_first_load), clocks)
        ]
    )
    return (
        registry.read(ENGAGEMENT)
        .join(keys, "id")
        .select("source_row_id", "id", *ENGAGEMENT.required, *AUDIT_COLUMNS)
    )


def overwrite_keep_identity(
    spark: SparkSession,
    data_dir: str,
    until: datetime = FIRST_LOAD_CUTOFF,
    clocks: Sequence[datetime] = LOAD_TIMESTAMPS,
) -> DataFrame:
    """Append the addresses last updated before ``until``, then overwrite them with a current snapshot.

    Returns the stored rows with their source ids.
    """
    registry = _new_registry(spark).create()
    valid_df = read_table(spark, data_dir, "client_address").dropna(
        subset=ADDRESS.required
    )
    first_load = valid_df.filter(F.col("last_updated") < until).select(
        "row_id", *ADDRESS.values
    )
    registry.append(ADDRESS, first_load, ["row_id"], clocks[0])
    snapshot = get_current_rows(valid_df, *ADDRESS.values).withColumnRenamed(
        "id", "source_id"
    )
    keys = registry.overwrite(ADDRESS, snapshot, ["source_id"], clocks[1]).ids
    return (
        registry.read(ADDRESS)
        .join(keys, "id", "left")
        .select("source_id", *ADDRESS.columns)
    )


def insert_with_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt four inserts of the engagement feed into a registry loaded with clients, and report each result.

    The inserts are a strict append, a strict overwrite without the orphan rows, a strict overwrite with
    them, and a non-strict append of the orphan rows returned by the first insert.
    """
    registry = _new_registry(spark)
    feeds = read_feeds(spark, data_dir)
    loaded = onboarding.onboard_feeds(
        registry, feeds | {ENGAGEMENT.name: feeds[ENGAGEMENT.name].limit(0)}
    ).loaded
    clients = loaded.filter(F.col("table_name") == CLIENT.name).select(
        "source_id", "id"
    )
    valid_df = feeds[ENGAGEMENT.name].dropna(subset=ENGAGEMENT.required)
    mapped_df = onboarding.lookup_key(valid_df, "client_id", clients, "stored_id", {})
    rekeyed_df = mapped_df.withColumn(
        "client_id", F.coalesce("stored_id", F.lit(_SENTINEL_ID))
    )
    feed = materialize(rekeyed_df.select("row_id", *ENGAGEMENT.values))
    report = []

    def try_insert(
        insert: Callable[..., InsertResult], rows: DataFrame, *, strict: bool
    ) -> DataFrame:
        accepted, n_input_rows, _, violations = insert(
            ENGAGEMENT, rows, ["row_id"], strict=strict
        )
        report.append(
            (
                len(report) + 1,
                n_input_rows,
                violations.count(),
                accepted,
                registry.read(ENGAGEMENT).count(),
            )
        )
        return violations.drop("column_name")

    orphans = try_insert(registry.append, feed, strict=True)
    try_insert(
        registry.overwrite, feed.join(orphans, "row_id", "left_anti"), strict=True
    )
    try_insert(registry.overwrite, feed, strict=True)
    try_insert(registry.append, orphans, strict=False)
    return create_small_dataframe(
        spark,
        report,
        "insert_no int, n_offered bigint, n_orphans bigint, accepted boolean, n_stored bigint",
    )


def replace_referenced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry, overwrite its clients to exclude those with incomplete setup, and report each row's outcome.

    Clients are ``dropped`` or ``rekeyed``, and engagements are ``set_aside`` (quarantined) or ``rekeyed``.
    The result includes the keys stored after the overwrite.
    """
    registry = _new_registry(spark)
    loaded = onboarding.onboard_feeds(registry, read_feeds(spark, data_dir)).loaded
    retained_clients = registry.read(CLIENT).filter(
        ~F.col("setup_complete").eqNullSafe(False)
    )
    snapshot = retained_clients.select(
        F.col("id").alias(rekeying.REPLACES_COLUMN), *CLIENT.values
    )
    new_ids = rekeying.overwrite_referenced(
        registry, CLIENT, snapshot, [rekeying.REPLACES_COLUMN]
    ).ids

    def get_outcomes(
        table: TableSpec, df: DataFrame, unmatched_outcome: str
    ) -> DataFrame:
        old_ids = loaded.filter(F.col("table_name") == table.name).select(
            "id", "source_id"
        )
        outcome = (
            F.when(F.isnull("client_id"), unmatched_outcome)
            .otherwise("rekeyed")
            .alias("outcome")
        )
        return _with_table_name(
            table,
            old_ids.join(df, "id", "left").select(
                "source_id", outcome, *df.columns[1:]
            ),
        )

    clients = (
        registry.read(CLIENT)
        .join(new_ids, "id")
        .selectExpr("replaces AS id", "id AS client_id", "parent_id")
    )
    engagements = registry.read(ENGAGEMENT).select("id", "client_id")
    return union_all(
        [
            get_outcomes(CLIENT, clients, "dropped"),
            get_outcomes(ENGAGEMENT, engagements, "set_aside"),
        ]
    )


def add_keys_to_tables(catalog: Catalog) -> DataFrame:
    """Try to add the registry's key constraints, plus a primary key on engagements, to four populated tables.

    The tables must have the same names as the registry's. Returns the ``row_id`` and ``value`` of every
    violating row, or one row with both null for a constraint with no violations. ``declared`` indicates
    whether the constraint exists in the catalog afterwards.
    """
    keys = [make_default_key(table.name, "id") for table in TABLES]
    keys += [key for table in TABLES for key in table.keys if key.refers_to]
    outcomes = {key: catalog.add_key(key) for key in keys}
    declared = catalog.keys()
    null_row = create_small_dataframe(
        catalog.spark, [(None, None)], "row_id bigint, value bigint"
    )

    def build_report(key: Key) -> DataFrame:
        accepted, violations = outcomes[key]
        df = (
            null_row
            if accepted
            else violations.select("row_id", F.col(key.column).alias("value"))
        )
        name_columns = F.lit(FEEDS[key.table]).alias("table_name"), F.lit(
            key.column
        ).alias("column_name")
        return df.select(*name_columns, "*", F.lit(key in declared).alias("declared"))

    return union_all(map(build_report, keys))


def registry_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry, compute statistics, and return each column's counts and key range using only the catalog."""
    registry = _new_registry(spark)
    onboarding.onboard_feeds(registry, read_feeds(spark, data_dir))
    registry.keep_statistics()
    return descriptions.column_statistics(registry)


def _merge_in_batches(table: CurrentTable, feed: DataFrame, n_loads: int) -> DataFrame:
    min_row_id, max_row_id = (
        feed.agg(F.min("row_id"), F.max("row_id")).fillna(0).first()
    )
    boundaries = [
        min_row_id + (max_row_id + 1 - min_row_id) * batch // n_loads
        for batch in range(n_loads + 1)
    ]
    for start, end in pairwise(boundaries):
        table.upsert(feed.filter(F.col("row_id").between(start, end - 1)))
    return table.read()


def upsert_clients(spark: SparkSession, data_dir: str, n_loads: int = 3) -> DataFrame:
    """Upsert the client feed in ``n_loads`` batches, in arrival order, and return the current-state table."""
    clients = CurrentTable(spark, CLIENT, new_temp_path(spark, "clients"))
    return _merge_in_batches(
        clients, read_table(spark, data_dir, "client_entity"), n_loads
    )


def client_history(spark: SparkSession, data_dir: str, n_loads: int = 3) -> DataFrame:
    """Merge the client feed into a history table in ``n_loads`` batches.

    Returns every version with its validity period.
    """
    history = HistoryTable(spark, CLIENT, new_temp_path(spark, "client-history"))
    return _merge_in_batches(
        history, read_table(spark, data_dir, "client_entity"), n_loads
    )
