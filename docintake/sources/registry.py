"""The client registry: four catalog tables with surrogate keys, audit timestamps and declared constraints.

Parquet tables have no identity columns, so the highest allocated id is stored as a table property.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.operators.frames import create_small_dataframe
from docintake.operators.identity import number_rows
from docintake.sources.catalog import (
    NOT_NULL,
    Catalog,
    ValidationResult,
    Key,
    make_default_key,
)

AUDIT_COLUMNS = ("first_updated", "last_updated")
_MAX_ID_PROPERTY = "identity.highest"
_DESCRIPTION_SCHEMA = """table_name string, column_name string, data_type string, mandatory boolean, refers_to string,
    primary_key boolean"""


@dataclass(frozen=True)
class TableSpec:
    """A registry table definition, usable in place of the table name.

    Each table has a generated ``id``, the columns in ``values`` and both audit columns.
    """

    name: str
    values: Mapping[str, str]
    required: tuple[str, ...]
    refers_to: Mapping[str, str] = field(default_factory=dict)
    has_primary_key: bool = True

    def __str__(self) -> str:
        return self.name

    @property
    def keys(self) -> list[Key]:
        """The primary and foreign key constraints that the table is created with."""
        primary_keys = (
            [make_default_key(self.name, "id")] if self.has_primary_key else []
        )
        return [
            *primary_keys,
            *(
                make_default_key(self.name, *reference)
                for reference in self.refers_to.items()
            ),
        ]

    @property
    def columns(self) -> dict[str, str]:
        """All column names mapped to their data types, in schema order."""
        return {
            "id": "bigint",
            **self.values,
            **dict.fromkeys(AUDIT_COLUMNS, "timestamp"),
        }

    @property
    def mandatory(self) -> tuple[str, ...]:
        """The columns that must be non-null in a feed."""
        return *self.required, *AUDIT_COLUMNS


COUNTRY = TableSpec(
    "country",
    {
        "two_digit_country_code": "string",
        "three_digit_country_code": "string",
        "name": "string",
    },
    required=("two_digit_country_code", "three_digit_country_code"),
)
ADDRESS = TableSpec(
    "address",
    {"address": "string", "state": "string", "city": "string", "country_id": "bigint"},
    required=("address", "state", "city", "country_id"),
    refers_to={"country_id": "country"},
)
CLIENT = TableSpec(
    "client",
    {
        "parent_id": "bigint",
        "entity_name": "string",
        "legal_name": "string",
        "short_name": "string",
        "address_id": "bigint",
        "setup_complete": "boolean",
        "is_system_client": "boolean",
    },
    required=("entity_name", "legal_name", "short_name", "address_id"),
    refers_to={"address_id": "address", "parent_id": "client"},
)
ENGAGEMENT = TableSpec(
    "engagement",
    {
        "name": "string",
        "client_id": "bigint",
        "description": "string",
        "doc_class": "string",
    },
    required=("name", "client_id", "doc_class"),
    refers_to={"client_id": "client"},
    has_primary_key=False,
)
# Parent tables come before the tables that reference them.
TABLES = (COUNTRY, ADDRESS, CLIENT, ENGAGEMENT)


class InsertResult(NamedTuple):
    """The outcome of an insert."""

    accepted: bool
    n_offered: int
    ids: DataFrame
    """Maps the caller's key to each generated ``id``; empty if the insert was rejected."""
    violations: DataFrame
    """One row per input row and violated key constraint, with the key column in ``column_name``."""


def build_audit_columns(audit_time: datetime | None = None) -> dict[str, Column]:
    """Return both audit columns set to ``audit_time``, which defaults to the current time."""
    return dict.fromkeys(AUDIT_COLUMNS, F.lit(audit_time or datetime.now(timezone.utc)))


class Registry(Catalog):
    """The registry tables in the catalog schema ``schema``, with data files under ``location``."""

    def create(self) -> Registry:
        """Create the schema and tables if they do not exist."""
        for table in TABLES:
            properties = {
                _MAX_ID_PROPERTY: "0",
                NOT_NULL: ",".join(["id", *table.mandatory]),
            }
            for key in table.keys:
                properties |= key.as_properties()
            self.create_table(
                table, ", ".join(map(" ".join, table.columns.items())), properties
            )
        return self

    def describe(self) -> DataFrame:
        """Return catalog metadata per column: ``data_type``, ``mandatory``, ``refers_to`` and ``primary_key``."""
        rows = []
        for table in self.tables():
            mandatory, keys = self.mandatory(table), self.keys(table)
            fk_targets = {key.column: key.refers_to for key in keys if key.refers_to}
            pk_cols = [key.column for key in keys if not key.refers_to]
            for column, data_type in self.read(table).dtypes:
                rows.append(
                    (
                        table,
                        column,
                        data_type,
                        column in mandatory,
                        fk_targets.get(column),
                        column in pk_cols,
                    )
                )
        return create_small_dataframe(self.spark, rows, _DESCRIPTION_SCHEMA)

    def highest_id(self, table: TableSpec) -> int:
        """Return the highest id ever allocated for the table, whether or not its row still exists."""
        return int(self.properties(table)[_MAX_ID_PROPERTY])

    def reserve_ids(self, table: TableSpec, count: int) -> None:
        """Reserve the next ``count`` ids. Call before writing, so a crash leaves a gap rather than duplicate ids."""
        self.set_properties(
            table, {_MAX_ID_PROPERTY: str(self.highest_id(table) + count)}
        )

    def insert(
        self, table: str, df: DataFrame, *, strict: bool = True
    ) -> ValidationResult:
        """Like :meth:`Catalog.insert`, but only for other tables in the schema, which have no generated ids."""
        if _MAX_ID_PROPERTY in self.properties(table):
            raise ValueError(f"The ids of {table} are generated; use append.")
        return super().insert(table, df, strict=strict)

    def append(
        self,
        table: TableSpec,
        df: DataFrame,
        key_cols: Sequence[str],
        audit_time: datetime | None = None,
        *,
        strict: bool = False,
    ) -> InsertResult:
        """Validate ``df`` against the catalog's key constraints and append it, matching columns by name.

        Ids continue from the last load in ascending order of ``key_cols``, which need not be table columns.
        With ``strict``, any violation rejects the whole insert, and no ids are reserved.
        """
        keyed_df, result = self._admit(table, df, key_cols, self.read(table), strict)
        if result.accepted:
            self._append(table, self.as_stored(table, keyed_df, audit_time))
        return result

    def overwrite(
        self,
        table: TableSpec,
        df: DataFrame,
        key_cols: Sequence[str],
        audit_time: datetime | None = None,
        *,
        strict: bool = False,
    ) -> InsertResult:
        """Like :meth:`append`, but replace the existing rows. Their ids are never reused.

        Raises if rows in other tables reference them; use :func:`~.rekeying.overwrite_referenced` in that case.
        """
        for fk in (fk for fk in self.keys() if fk.refers_to and fk.table != table.name):
            if (
                fk.target[0] == table.name
                and not self.read(fk.table).filter(fk.names_a_row()).isEmpty()
            ):
                raise ValueError(
                    f"Rows of {fk.table} refer to {table}; use overwrite_referenced to re-key them."
                )
        keyed_df, result = self._admit(
            table, df, key_cols, self.read(table).limit(0), strict
        )
        if result.accepted:
            self.replace([(table, self.as_stored(table, keyed_df, audit_time))])
        return result

    @staticmethod
    def as_stored(
        table: TableSpec,
        keyed_df: DataFrame,
        audit_time: datetime | None = None,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Conform ``keyed_df`` to the table schema.

        Sets the audit columns, fills missing optional columns with null and appends the columns in ``also``.
        """
        exprs = {name: F.col(name) for name in keyed_df.columns} | build_audit_columns(
            audit_time
        )
        typed_cols = (
            exprs.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in table.columns.items()
        )
        return keyed_df.select(
            *typed_cols, *(name for name in also if name not in table.columns)
        )

    def with_new_ids(
        self, table: TableSpec, df: DataFrame, key_cols: Sequence[str]
    ) -> tuple[DataFrame, int]:
        """Validate the columns of ``df`` and assign the next ids without reserving them. Also return the row count."""
        if "id" in map(str.lower, df.columns):
            raise ValueError(
                f"The ids of {table.name} are generated and cannot be supplied."
            )
        if unknown_cols := set(df.columns) - {*table.values, *key_cols}:
            raise ValueError(
                f"{table.name} does not take the columns {sorted(unknown_cols)}."
            )
        if missing_cols := set(table.required) - set(df.columns):
            raise ValueError(f"{table.name} needs the columns {sorted(missing_cols)}.")
        keyed_df, count = number_rows(df, key_cols, self.highest_id(table) + 1, "id")
        if not keyed_df.filter(reduce(or_, map(F.isnull, table.required))).isEmpty():
            raise ValueError(
                f"{table.name} needs a value in each of {list(table.required)}; nothing was written."
            )
        null_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in table.values.items()
            if name not in df.columns
        }
        return keyed_df.withColumns(null_cols), count

    def _admit(
        self,
        table: TableSpec,
        df: DataFrame,
        key_cols: Sequence[str],
        retained_df: DataFrame,
        strict: bool,
    ) -> tuple[DataFrame, InsertResult]:
        """Assign ids and validate ``df``. A self-referencing key may point to a new row or one in ``retained_df``."""
        keyed_df, count = self.with_new_ids(table, df, key_cols)
        constraints = [
            key for key in self.keys(table) if key.refers_to or key.column != "id"
        ]
        is_valid, violations = self.check(keyed_df, constraints, retained_df)
        if accepted := is_valid or not strict:
            self.reserve_ids(table, count)
        return keyed_df, InsertResult(
            accepted,
            count,
            keyed_df.filter(F.lit(accepted)).select(*key_cols, "id"),
            violations.drop("id"),
        )
