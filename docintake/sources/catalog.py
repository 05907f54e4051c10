"""A catalog schema of Parquet tables with primary and foreign key constraints.

Parquet tables cannot enforce constraints, so they are stored as table properties, loaded from the
catalog on every insert, and validated with joins. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from docintake.operators.frames import union_all
from docintake.operators.skew import join_lookup
from docintake.session import materialize_with_metrics
from docintake.sources import hadoop_fs

# Sentinel for self-referencing foreign keys. Like null, it means that the row has no parent.
NO_PARENT = -1

NOT_NULL = "constraint.not_null"
_PRIMARY_KEY = "constraint.primary_key"
_FOREIGN_KEY = "constraint.foreign_key."
_NAME_OF = "name."
_REFRESH_STATISTICS_PROPERTY = "refresh_statistics"


class Key(NamedTuple):
    """A primary key constraint, or a foreign key constraint if ``refers_to`` is set."""

    name: str
    table: str
    column: str
    refers_to: str | None = None
    """The referenced ``table.column`` in the same schema. A bare table name refers to its ``id`` column."""

    @property
    def target(self) -> tuple[str, str]:
        """The table and column referenced by a foreign key."""
        table, _, column = self.refers_to.partition(".")
        return table, column or "id"

    def names_a_row(self) -> Column:
        """Return a predicate for rows whose foreign key value must match a parent row."""
        has_value = F.isnotnull(self.column)
        is_root = F.col(self.column).cast("string") == str(NO_PARENT)
        return has_value & ~is_root if self.target[0] == self.table else has_value

    def as_properties(self) -> dict[str, str]:
        """Return the table properties that declare this constraint."""
        prop_name = _FOREIGN_KEY + self.column if self.refers_to else _PRIMARY_KEY
        return {
            prop_name: self.refers_to or self.column,
            _NAME_OF + prop_name: self.name,
        }


def make_default_key(table: str, column: str, refers_to: str | None = None) -> Key:
    """Create a key constraint named after its table and column."""
    return Key(
        f"{table}_{column}_{'fk' if refers_to else 'pk'}", table, column, refers_to
    )


class ValidationResult(NamedTuple):
    """Whether a constraint or a set of rows was accepted, with each invalid row once per violated constraint."""

    accepted: bool
    violations: DataFrame
    """The invalid rows, with the constrained column in ``column_name``."""


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def _validate_identifier(name: object) -> str:
    if not re.fullmatch(r"\w+", str(name), re.ASCII):
        raise ValueError(f"{str(name)!r} is not a plain schema or table name.")
    return str(name)


def _format_tblproperties(properties: Mapping[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{quote_literal(name)} = {quote_literal(value)}' for name, value in properties.items())})"


def join_by_key(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Apply :func:`~.skew.join_lookup` to a DataFrame with no known unique column."""
    hashable_types = NumericType | StringType | TimestampType
    scalar_columns = [
        field.name for field in df.schema if isinstance(field.dataType, hashable_types)
    ]
    return join_lookup(
        df, lookup_df, [join_key], how, spread_by=scalar_columns or [join_key]
    )


class Catalog:
    """Manages the tables of the catalog schema ``schema``, with data files stored under ``location``."""

    def __init__(self, spark: SparkSession, schema: str, location: str) -> None:
        self.spark = spark
        self.schema = _validate_identifier(schema)
        self.location = hadoop_fs.qualify_path(spark, location)

    def name(self, table: str) -> str:
        """Return the schema-qualified table name for use in SQL."""
        return f"{self.schema}.{_validate_identifier(table)}"

    def create_table(
        self, table: str, columns_ddl: str, properties: Mapping[str, str] | None = None
    ) -> None:
        """Create the schema and a table defined by ``columns_ddl`` if they do not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {quote_literal(self.location)}"
        )
        properties_ddl = _format_tblproperties(properties) if properties else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns_ddl}) USING parquet {properties_ddl}"
        )

    def tables(self) -> list[str]:
        """Return the sorted names of the schema's tables."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.schema}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.name(table))

    def properties(self, table: str) -> dict[str, str]:
        """Return the table's properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        """Add or update table properties in a single statement."""
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET {_format_tblproperties(properties)}"
        )

    def details(self, table: str) -> dict[str, str]:
        """Return table-level metadata from ``DESCRIBE TABLE EXTENDED``, such as ``Provider`` and ``Location``."""
        rows = [
            row[:2]
            for row in self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name(table)}"
            ).collect()
        ]
        return dict(rows[rows.index(("# Detailed Table Information", "")) + 1 :])

    def mandatory(self, table: str) -> list[str]:
        """Return the columns with a NOT NULL constraint."""
        return re.findall("[^,]+", self.properties(table).get(NOT_NULL, ""))

    def keys(self, table: str | None = None) -> list[Key]:
        """Return the key constraints of ``table``, or of all tables if it is omitted."""
        if table is None:
            return [key for table in self.tables() for key in self.keys(table)]
        properties = self.properties(table)
        constraints = []
        for prop_name, value in sorted(properties.items()):
            if prop_name == _PRIMARY_KEY or prop_name.startswith(_FOREIGN_KEY):
                key = make_default_key(
                    str(table),
                    *(
                        [value]
                        if prop_name == _PRIMARY_KEY
                        else [prop_name[len(_FOREIGN_KEY) :], value]
                    ),
                )
                constraints.append(
                    key._replace(name=properties.get(_NAME_OF + prop_name, key.name))
                )
        return constraints

    def add_key(self, key: Key) -> ValidationResult:
        """Add the constraint ``key`` unless existing rows violate it. This is idempotent and modifies no rows."""
        existing_keys = self.keys(key.table)
        if key in existing_keys:
            return self.check(self.read(key.table), [])
        for existing_key in existing_keys:
            if (
                existing_key.name == key.name
                or existing_key.as_properties().keys() == key.as_properties().keys()
            ):
                raise ValueError(f"{key} conflicts with the declared {existing_key}.")
        result = self.check(self.read(key.table), [key])
        if result.accepted:
            self.set_properties(key.table, key.as_properties())
        return result

    def check(
        self, df: DataFrame, keys: Sequence[Key], existing_df: DataFrame | None = None
    ) -> ValidationResult:
        """Validate ``df`` against its table's ``keys``, as if it were appended to ``existing_df``."""
        empty_df = df.limit(0).withColumn("column_name", F.lit(""))
        if not keys:
            return ValidationResult(True, empty_df)
        existing_df = df.limit(0) if existing_df is None else existing_df
        per_key_dfs = (
            self._violations(key, df, existing_df).withColumn(
                "column_name", F.lit(key.column)
            )
            for key in keys
        )
        violations_df, metrics = materialize_with_metrics(
            union_all([empty_df, *per_key_dfs]), rows=F.count("*")
        )
        return ValidationResult(not metrics["rows"], violations_df)

    def insert(
        self, table: str, df: DataFrame, *, strict: bool = True
    ) -> ValidationResult:
        """Append ``df``, matching columns by name. With ``strict``, any key violation rejects the whole batch.

        A null in a NOT NULL column always rejects the batch, and only those violations are then reported. The input
        is materialized once, so the rows written are the rows validated, even if the source changes in between.
        """
        existing_df = self.read(table)
        null_checks = (F.when(F.isnull(name), name) for name in self.mandatory(table))
        null_columns = F.array_compact(F.array(*null_checks).cast("array<string>"))
        staged_df, metrics = materialize_with_metrics(
            df.select(existing_df.columns), gaps=F.sum(F.size(null_columns))
        )
        if metrics["gaps"]:
            return ValidationResult(
                False, staged_df.withColumn("column_name", F.explode(null_columns))
            )
        is_valid, violations_df = self.check(staged_df, self.keys(table), existing_df)
        if accepted := is_valid or not strict:
            self._append(table, staged_df)
        return ValidationResult(accepted, violations_df)

    def replace(self, replacements: Sequence[tuple[str, DataFrame]]) -> None:
        """Replace the contents of several tables, rolling all of them back on failure.

        All data is written to new directories before any table location is switched. The previous
        files are retained for in-flight readers and for rollback.
        """
        suffix = uuid.uuid4().hex
        for table, df in replacements:
            df.write.parquet(f"{self.location}/{table}-{suffix}")
        previous_locations = [
            (table, self.details(table)["Location"]) for table, _ in replacements
        ]
        try:
            for table, _ in replacements:
                self._point(table, f"{self.location}/{table}-{suffix}")
        except BaseException:
            for table, location in previous_locations:
                self._point(table, location)
            raise
        for table, _ in replacements:
            self._refresh_statistics(table)

    def keep_statistics(self) -> None:
        """Compute catalog statistics for all columns of all tables, and refresh a table's statistics after each load.

        This costs one extra table scan per load. Spark's cost-based optimizer can also use the statistics.
        """
        for table in self.tables():
            self.set_properties(table, {_REFRESH_STATISTICS_PROPERTY: "true"})
            self._refresh_statistics(table)

    def _violations(self, key: Key, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        if key.refers_to:
            table, column = key.target
            parent_df = (
                existing_df.select(column).union(df.select(column))
                if table == key.table
                else self.read(table)
            )
            keys_df = parent_df.select(F.col(column).alias(key.column)).distinct()
            return join_by_key(
                df.filter(key.names_a_row()), keys_df, key.column, "left_anti"
            )
        keys_df = (
            existing_df.select(key.column).union(df.select(key.column)).toDF("value")
        )
        duplicates_df = (
            keys_df.groupBy("value")
            .count()
            .filter("count > 1")
            .select(F.col("value").alias(key.column))
        )
        return union_all(
            [
                df.filter(F.isnull(key.column)),
                join_by_key(df, duplicates_df, key.column, "left_semi"),
            ]
        )

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.insertInto(self.name(table))
        self._refresh_statistics(table)

    def _refresh_statistics(self, table: str) -> None:
        if _REFRESH_STATISTICS_PROPERTY in self.properties(table):
            self.spark.sql(
                f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
            )

    def _point(self, table: str, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET LOCATION {quote_literal(location)}"
        )
