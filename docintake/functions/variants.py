r"""JSON of unknown shape as VARIANT: parsing it strictly, listing its values and picking them by path.

A path starts with ``$``. A member adds a dot and its name, with a backslash before each ``\``, ``.`` and
``[`` in it, and the elements of an array add ``[]``: ``$.entities.hashtags[].text``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from docintake.functions.arrays import apply, loop_until_sql

# The column type of each JSON type. An integer is written without fraction or exponent and fits 64 bits.
COLUMN_TYPES = {
    "object": "variant",
    "array": "variant",
    "string": "string",
    "boolean": "boolean",
    "null": "variant",
    "integer": "bigint",
    "number": "double",
}
PATH_SPECIAL_CHARS = r"[\\.\[]"
_PATH_SEGMENT_PATTERN = re.compile(
    r"(?P<each>\[\])|(?P<plain>(?:\.[A-Za-z_]+(?![^.\[]))+)|\.(?P<name>(?:[^\\.\[]|\\.)*)",
    re.DOTALL,
)


def parse_object(text: Column) -> Column:
    """``text`` as a VARIANT; null unless it is exactly one JSON object that a VARIANT can hold.

    On its own, the parser ignores whatever follows the first value. Inside a list it has to read on to an end mark.
    """
    mark = uuid.uuid4().hex
    listed = F.when(
        text.rlike(r"\A\s*\{"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]'))),
    )
    ends_well = f"try_variant_get(pair, '$[1]', 'string') = '{mark}'"
    return apply(f"pair -> if({ends_well}, variant_get(pair, '$[0]'), NULL)", listed)


def _node_sql(path: str, value: str) -> str:
    return f"""struct({path} AS path, {value} AS value,
        try_cast({value} AS map<string, variant>) AS members, try_cast({value} AS array<variant>) AS elements)"""


_NODE_TYPE_SQL = """CASE WHEN node.members IS NOT NULL THEN 'object' WHEN node.elements IS NOT NULL THEN 'array'
    ELSE coalesce(try_element_at(
        map('STRING', 'string', 'BIGINT', 'integer', 'BOOLEAN', 'boolean', 'VOID', 'null'),
        schema_of_variant(node.value)
    ), 'number') END"""


def flatten_variant(record: Column) -> Column:
    """Every value at any depth, the record included, as ``struct<path, json_type, integer>`` in sorted order.

    The record is opened level by level within its own row, so nothing has to be shuffled by record.
    """
    member_path = rf"node.path || '.' || regexp_replace(member.key, r'{PATH_SPECIAL_CHARS}', r'\\$0')"
    next_level = f"""flatten(transform(state.level, node -> coalesce(
        transform(map_entries(node.members), member -> {_node_sql(member_path, "member.value")}),
        transform(node.elements, element -> {_node_sql("node.path || '[]'", "element")}),
        array()
    )))"""
    describe = f"""transform(
        transform(state.level, node -> struct(node.path, node.value, {_NODE_TYPE_SQL} AS json_type)),
        node -> struct(node.path, node.json_type, if(node.json_type = 'integer', bigint(node.value), NULL) AS integer)
    )"""
    nothing = "cast(array() AS array<struct<path: string, json_type: string, integer: bigint>>)"
    walk = loop_until_sql(
        start=f"""struct(array({_node_sql("'$'", "record")}) AS level, {nothing} AS found)""",
        step=f"struct({next_level} AS level, state.found || {describe} AS found)",
        until="size(state.level) = 0",
    )
    return apply(f"record -> sort_array({walk}.found)", record)


def extract_field(record: Column, path: str, json_type: str) -> Column:
    """The value at ``path`` as a typed column, within one array for each ``[]``.

    It is null where the record lacks the path or has another type there. A ``number`` may be an integer.
    """
    steps = list(_PATH_SEGMENT_PATTERN.finditer(path, 1))
    if json_type not in COLUMN_TYPES or path != "$" + "".join(
        step[0] for step in steps
    ):
        raise ValueError(f"{path!r} and {json_type!r} are not a path and a JSON type.")
    accepted = "'integer', 'number'" if json_type == "number" else f"'{json_type}'"
    narrow = f"node -> if({_NODE_TYPE_SQL} IN ({accepted}), cast(node.value AS {COLUMN_TYPES[json_type]}), NULL)"

    def descend(value: Column, steps: list[re.Match]) -> Column:
        if not steps:
            return apply(narrow, apply(f"value -> {_node_sql('0', 'value')}", value))
        step, *rest = steps
        if step["each"]:
            return F.transform(
                value.try_cast("array<variant>"), lambda element: descend(element, rest)
            )
        if step["plain"]:
            return descend(
                F.try_variant_get(value, f"${step['plain']}", "variant"), rest
            )
        name = re.sub(r"(?s)\\(.)", r"\1", step["name"])
        return descend(
            F.try_element_at(value.try_cast("map<string, variant>"), F.lit(name)), rest
        )

    return descend(record, steps)
