"""A persisted table for JSON-lines files with no predefined schema."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docintake.functions import variants
from docintake.functions.arrays import apply
from docintake.functions.json_records import truncate_nesting, with_json_object
from docintake.functions.json_trees import parse_json_tree
from docintake.operators.arrow_stages import expand_rows
from docintake.operators.rejects import log_rejects
from docintake.session import preferring
from docintake.sources.posts import read_lines
from docintake.sources.stored import AppendTable

_STORAGE_SCHEMA = "source_file string, record variant, line string, kind string"
_VALUE_SCHEMA = "path string, json_type string, integer bigint, is_first boolean"
_VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding stores each field as a single type, so a field holding both 1 and 1.5 would coerce the 1 to a decimal.
    "spark.sql.variant.writeShredding.enabled": "false",
}
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


class OpenJson:
    """A table at ``path`` that stores each full JSON record as a VARIANT. Duplicate keys keep their last value.

    VARIANT cannot represent a thousand nesting levels or a thousand-digit number. Such oversized records also
    keep their raw ``line``, from which :meth:`profile` reads all values. Their VARIANT is truncated to the upper
    levels, or is null if nesting depth is not the cause. See :mod:`~docintake.functions.variants` for path syntax.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._table = AppendTable(
            spark, path, StructType.fromDDL(_STORAGE_SCHEMA), partition_by=["kind"]
        )

    def load(self, files: Sequence[str], name: str = "") -> OpenJson:
        """Append the lines of ``files`` (paths, folders or globs) in one pass, unless a load with this ``name`` exists."""
        return self.load_lines(read_lines(self._spark, files), name)

    def load_lines(self, lines: DataFrame, name: str = "") -> OpenJson:
        """Like :meth:`load`, but for a DataFrame with ``source_file`` and ``line`` columns."""
        parsed = lines.dropna(subset="line").withColumn(
            "record", variants.parse_object(F.col("line"))
        )
        with_unparsed_line = parsed.withColumn(
            "line", F.when(F.isnull("record"), F.col("line"))
        )
        is_oversized = F.isnotnull("valid")
        observation = Observation()
        classified = with_json_object(
            with_unparsed_line, "line", ["any"], "valid"
        ).select(
            "source_file",
            F.when(is_oversized, variants.parse_object(truncate_nesting("line")))
            .otherwise(F.col("record"))
            .alias("record"),
            "line",
            F.when(is_oversized, "oversized")
            .when(F.isnull("line"), "record")
            .otherwise("malformed")
            .alias("kind"),
        )
        observed = classified.observe(
            observation, F.count_if(F.col("kind") == "malformed").alias("lines")
        )
        with preferring(self._spark, _VARIANT_SETTINGS):
            if self._table.load(observed, name):
                log_rejects(observation.get["lines"], self._path)
        return self

    def records(self) -> DataFrame:
        """Return each ``record`` and its ``source_file``, including duplicates. ``line`` is set only for oversized records."""
        return self._of_kinds("record", "oversized")

    def malformed(self) -> DataFrame:
        """Return each non-blank ``line`` that is not one complete JSON object, with its ``source_file``."""
        return self._of_kinds("malformed").drop("record")

    def profile(self) -> DataFrame:
        """Compute ``n_values``, ``n_records`` and the min and max integer for each ``path`` and ``json_type``."""
        flattened = self._of_kinds("record").select(
            variants.flatten_variant(F.col("record")).alias("found")
        )
        flag_first_sql = """found -> transform(found, (value, at) -> struct(value.path, value.json_type, value.integer,
            at = 0 OR value.path != found[at - 1].path OR value.json_type != found[at - 1].json_type AS is_first))"""
        values = flattened.select(F.inline(apply(flag_first_sql, "found")))
        oversized_values = expand_rows(
            self._of_kinds("oversized"), _all_values, ["line"], _VALUE_SCHEMA, []
        )
        return (
            values.union(oversized_values)
            .groupBy("path", "json_type")
            .agg(
                F.count("*").alias("n_values"),
                F.count_if("is_first").alias("n_records"),
                F.min("integer").alias("min_integer"),
                F.max("integer").alias("max_integer"),
            )
        )

    def select(self, **fields: tuple[str, str]) -> DataFrame:
        """Extract a typed column for each ``name=(path, json_type)`` from :meth:`profile`, with one row per record."""
        return self.records().select(
            *(
                variants.extract_field(F.col("record"), *spec).alias(name)
                for name, spec in fields.items()
            )
        )

    def members(self, path: str = "$") -> DataFrame:
        """Explode the objects at ``path`` into rows of ``key`` and VARIANT ``value``. ``path`` must not contain ``[]``."""
        members = self._spark.tvf.variant_explode(F.col("object").outer())
        return (
            self.select(object=(path, "object"))
            .lateralJoin(members)
            .select("key", "value")
        )

    def typed(self) -> DataFrame:
        """Return one column per top-level field, inferring the schema from all records.

        A field stays a VARIANT if its types conflict, or if it is always an empty object, which Parquet cannot
        store as a struct. Numbers follow SQL type widening, so a value with an exponent promotes integers in the
        same field to doubles; use :meth:`select` to get their exact values.
        """
        [merged_schema] = self.records().agg(F.schema_of_variant_agg("record")).first()
        if not merged_schema.startswith("OBJECT") or merged_schema == "OBJECT<>":
            return self.records().select()
        type_mapping = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "STRING"}
        struct_ddl = re.sub(
            r"`[^`]*`|OBJECT<>?|VOID(?=[,>])",
            lambda match: type_mapping.get(match[0], match[0]),
            merged_schema,
        )
        return self.records().select(
            F.inline(F.array(F.col("record").cast(struct_ddl)))
        )

    def _of_kinds(self, *kinds: str) -> DataFrame:
        return self._table.read().filter(F.col("kind").isin(*kinds)).drop("kind")


def _all_values(line: str) -> Iterator[tuple]:
    stack = [("$", parse_json_tree(line))]
    seen = set()
    while stack:
        path, value = stack.pop()
        is_integer = type(value) is int and -(2**63) <= value < 2**63
        json_type = "integer" if is_integer else _JSON_TYPES.get(type(value), "number")
        group_key = path.encode(errors="replace").decode(), json_type
        yield *group_key, value if is_integer else None, group_key not in seen
        seen.add(group_key)
        if isinstance(value, dict):
            stack += [
                (
                    path + "." + re.sub(variants.PATH_SPECIAL_CHARS, r"\\\g<0>", name),
                    value[name],
                )
                for name in value
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
