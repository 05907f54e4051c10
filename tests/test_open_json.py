"""Tests for schemaless JSON, checked against the stdlib parser. All records, valid and malformed, are synthetic."""

import json
import random

import pytest

from docintake.sources.open_json import OpenJson
from tests.support.brute_force import profile_json_lines
from tests.support.comparing import assert_rows, collect_rows

RECORDS = [
    "{}",
    ' {"a": 1, "a": {"b": "last"}, "A": "5", "s": "{\\"x\\": 1}"}\t',
    '{"n": [1, 1.0, 1e2, -0, 9223372036854775807, -9223372036854775808, 9223372036854775808]}',
    '{"a.b": {"c[0]\\\\": [[true, null], [], 7], "": {"\\u00e9 \'\\"?": "odd"}}}',
]
MALFORMED = [
    '{"a":1',
    '{"a":1} x',
    '{"a":1},{"b":2}',
    '{"a":1}]',
    "[{}]",
    "null",
    '{"a":NaN}',
    "{'a':1}",
    '{"a":01}',
]


def load(spark, base_dir, lines):
    (base_dir / "in.jsonl").write_text("\n".join(lines))
    return OpenJson(spark, f"{base_dir}/table").load([f"{base_dir}/in.jsonl"], "first")


def generate_random_json(rng, depth):
    children = [
        generate_random_json(rng, depth + 1)
        for _ in range(rng.randrange(max(1, 4 - depth // 2)))
    ]
    members = {
        rng.choice(["a", "A", "b.", "[]", "\\", "😀"]): value for value in children
    }
    scalar = rng.choice([None, False, "1", 2.5, -depth, 2**70])
    return rng.choice([members, members, children, scalar]) if depth else members


def test_profile_matches_brute_force_and_malformed_lines_are_quarantined(
    spark, tmp_path, caplog
):
    rng = random.Random(0)
    lines = [
        *RECORDS * 2,
        *MALFORMED,
        " \t",
        *(json.dumps(generate_random_json(rng, 0)) for _ in range(300)),
    ]
    lines += ['{"price": 1}', '{"price": 1.5}'] * 300 + ['{"far": 1e999}']
    load(spark, tmp_path, lines)
    table = load(spark, tmp_path, lines)
    assert_rows(table.profile(), profile_json_lines(lines))
    assert_rows(table.malformed().select("line"), zip(MALFORMED))
    assert f"{len(MALFORMED)} rows" in caplog.text


def test_profiled_paths_can_be_selected_by_type(spark, tmp_path):
    table = load(
        spark,
        tmp_path,
        [
            json.dumps(
                dict(item for line in RECORDS for item in json.loads(line).items())
            )
        ],
    )
    expected = {
        ("$.a.b", "string"): "last",
        ("$.A", "string"): "5",
        ("$.A", "integer"): None,
        ("$.s.x", "integer"): None,
        ("$.n[]", "integer"): [1, None, None, 0, 2**63 - 1, -(2**63), None],
        ("$.n[]", "number"): [1.0, 1.0, 100.0, 0.0, 2.0**63, -(2.0**63), 2.0**63],
        (r"$.a\.b.c\[0]\\[][]", "boolean"): [[True, None], [], None],
        ("$.a\\.b..é '\"?", "string"): "odd",
    }
    selected_df = table.select(
        **{f"c{idx}": field for idx, field in enumerate(expected)}
    )
    assert collect_rows(selected_df) == [(*expected.values(),)]
    assert collect_rows(table.members("$.a").selectExpr("key", "string(value)")) == [
        ("b", "last")
    ]
    with pytest.raises(ValueError, match="path"):
        table.select(first=("$.n[0]", "integer"))


def test_schema_is_inferred_from_all_records(spark, tmp_path):
    lines = [
        '{"id": 1, "mixed": 1, "none": null}',
        '{"mixed": [1], "the user": {"tags": ["a"]}}',
    ]
    typed_df = load(spark, tmp_path, lines).typed()
    expected_types = {
        "id": "bigint",
        "mixed": "variant",
        "none": "string",
        "the user": "struct<tags:array<string>>",
    }
    assert dict(typed_df.dtypes) == expected_types
    assert_rows(typed_df.select("id", "`the user`.tags"), [(1, None), (None, ["a"])])


def test_typed_table_with_empty_objects_can_be_written_to_parquet(spark, tmp_path):
    lines = ['{"id": 1, "extra": {}, "user": {"links": [{}]}}', "{}"]
    load(spark, tmp_path, lines).typed().write.parquet(f"{tmp_path}/typed")
    stored_df = spark.read.parquet(f"{tmp_path}/typed").selectExpr(
        "id", "to_json(extra)", "to_json(user)"
    )
    assert_rows(stored_df, [(1, "{}", '{"links":[{}]}'), (None, None, None)])


def test_records_exceeding_variant_limits_are_fully_profiled(spark, tmp_path):
    lines = [
        '{"id": 7, "a": ' + "[" * depth + "3" + "]" * depth + "}"
        for depth in (900, 1500)
    ]
    table = load(spark, tmp_path, [*lines, '{"huge": ' + "9" * 5000 + "}"])
    expected = [
        ("$.a" + "[]" * depth, "array", *[2 - (depth >= 900)] * 2, None, None)
        for depth in range(1500)
    ]
    expected += [("$.a" + "[]" * depth, "integer", 1, 1, 3, 3) for depth in (900, 1500)]
    expected += [("$", "object", 3, 3, None, None), ("$.id", "integer", 2, 2, 7, 7)]
    expected += [("$.huge", "number", 1, 1, None, None)]
    assert_rows(table.profile(), expected)
    assert (
        collect_rows(table.select(id=("$.id", "integer"))) == [(7,), (7,), (None,)]
        and table.malformed().isEmpty()
    )


def test_table_is_empty_before_first_load(spark, tmp_path):
    table = OpenJson(spark, str(tmp_path))
    assert table.profile().isEmpty() and table.typed().columns == []
