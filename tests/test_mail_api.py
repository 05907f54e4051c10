"""Tests for parsing stored mail API responses, including errors and malformed bodies. All responses are synthetic."""

import json
import random

import pytest

from docintake.operators import labels
from docintake.sources import mail_api
from docintake.sources.posts import parse_posts
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import at, make_df


def make_responses_df(spark, *rows):
    """Build a responses DataFrame from (mailbox, endpoint, day, body) tuples, assigning IDs in input order."""
    bodies = [json.dumps(body) if isinstance(body, dict) else body for *_, body in rows]
    response_rows = [
        (idx, *row[:2], at(1, row[2]), body)
        for idx, (row, body) in enumerate(zip(rows, bodies))
    ]
    return make_df(spark, "mail_api_responses", response_rows)


def make_labels_response(**names_by_id):
    return {
        "labels": [
            {"id": label_id, "name": name} for label_id, name in names_by_id.items()
        ]
    }


def mailboxes(spark):
    return make_responses_df(
        spark,
        (
            "a",
            "labels",
            2,
            make_labels_response(L2="Claims", L1="Urgent", L3="claims", L4="Claims "),
        ),
        ("a", "labels", 1, make_labels_response(L9="Claims")),
        ("a", "labels", 3, {"error": {"code": 500}}),
        ("b", "labels", 1, make_labels_response(L1="Claims")),
        ("b", "labels", 1, {}),
        (
            "a",
            "message",
            1,
            {"id": "m1", "threadId": "t", "labelIds": ["L2", "L1", "L2", "UNREAD"]},
        ),
        ("a", "message", 2, {"id": "m2", "threadId": "t", "labelIds": ["L2"]}),
        ("a", "message", 1, {"id": "m2", "labelIds": ["L1", "L2"]}),
        ("a", "message", 1, {"id": "m3"}),
        ("a", "message", 1, {"labelIds": ["L1", "L2"]}),
        ("b", "message", 1, {"id": "m1", "labelIds": ["L1", "L2"]}),
    )


def test_label_filter_requires_all_labels_resolved_per_mailbox(spark):
    def filter_by_labels(*label_names):
        return collect_rows(
            labels.filter_messages_by_labels(mailboxes(spark), label_names),
            "mailbox",
            "message_id",
            "resolved_ids",
        )

    assert filter_by_labels("Claims", "Unknown") == [
        ("a", "m1", ["L2"]),
        ("a", "m2", ["L2"]),
    ]
    assert filter_by_labels("Claims", "Urgent") == [("a", "m1", ["L1", "L2"])]
    assert filter_by_labels("Unknown") == []


def test_label_counts_deduplicate_messages_and_include_unused_labels(spark):
    counts = collect_rows(
        labels.count_messages_by_label(mailboxes(spark)).drop("mailbox", "name")
    )
    assert counts == [
        ("L1", 1, 1, 1),
        ("L2", 2, 1, 1),
        ("L3", 0, 0, 0),
        ("L4", 0, 0, 0),
    ]


def test_failures_are_classified_by_kind(spark):
    bodies = [
        None,
        "",
        '{"id": "1"',
        "[]",
        "{} {}",
        {"error": {"code": 404, "message": "gone"}},
        {"error": None},
        {},
    ]
    failures_df = mail_api.failures(
        make_responses_df(spark, *(("a", "message", 1, body) for body in bodies))
    )
    expected = [("no_body", None, None), *[("malformed", None, None)] * 4]
    expected += [("api_error", 404, "gone"), ("api_error", None, None)]
    assert collect_rows(failures_df.drop("mailbox", "endpoint")) == [
        (idx, *failure) for idx, failure in enumerate(expected)
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    headers = [
        7,
        {"name": "FROM", "value": " First "},
        {"name": "From", "value": "Second"},
    ]
    payload = {
        "headers": headers,
        "parts": [{"headers": [{"name": "Subject", "value": "nested"}]}],
    }
    bodies = [
        {
            "id": "1",
            "threadId": {},
            "internalDate": "9" * 18,
            "labelIds": "L1",
            "payload": payload,
        },
        {
            "id": "2",
            "internalDate": "1735689600001",
            "labelIds": ["b", "a", "b"],
            "payload": [],
        },
    ]
    records_df = mail_api.parse_message_records(
        make_responses_df(spark, *(("a", "message", 1, body) for body in bodies))
    )
    assert_rows(
        records_df.select(
            "message_id",
            "thread_id",
            "internal_date",
            "label_ids",
            "from_header",
            "subject",
        ),
        [
            ("1", None, None, [], " First ", None),
            ("2", None, at(1, 1, 0, 0, 0, 1000), ["b", "a", "b"], None, None),
        ],
    )


def test_deeply_nested_parts_are_flattened_and_decoded(spark):
    base64url_cases = {
        "-_8": b"\xfb\xff",
        "-_8=": b"\xfb\xff",
        "": b"",
        "+/8=": None,
        "A": None,
        "QQ Q": None,
    }
    payload = {"parts": [{"body": {"data": data}} for data in base64url_cases]}
    for _ in range(200):
        payload = {"filename": "", "parts": [payload]}
    payload["parts"].append({"filename": "last", "body": {"attachmentId": "x"}})
    responses_df = make_responses_df(
        spark, ("a", "message", 1, {"payload": payload}), ("a", "message", 1, {})
    )
    parts_df = mail_api.explode_record_parts(responses_df)
    rows = [
        row[1:]
        for row in sorted(
            collect_rows(
                parts_df, "part_idx", "depth", "filename", "attachment_id", "data"
            )
        )
    ]
    assert rows[:201] == [(depth, None, None, None) for depth in range(201)]
    assert rows[201:] == [
        *((201, None, None, data) for data in base64url_cases.values()),
        (1, "last", "x", None),
    ]


@pytest.mark.parametrize("depth", [520, 20_000])
def test_deeply_nested_record_is_not_flagged_as_malformed(spark, depth):
    nested_json = (
        '{"mimeType": "m", "size": -1e5, "parts": [' * depth
        + '{"filename": "\\"]}"}'
        + "]}" * depth
    )
    responses_df = make_responses_df(
        spark,
        (
            "a",
            "message",
            1,
            f'{{"payload": {nested_json}, "n": {"9" * 5000}, "id": "deep"}}',
        ),
    )
    assert mail_api.failures(responses_df).isEmpty()
    assert collect_rows(
        mail_api.parse_message_records(responses_df), "message_id", "mime_type"
    ) == [("deep", "m")]
    expected = [*((level, None) for level in range(depth)), (depth, '"]}')]
    assert (
        sorted(
            collect_rows(
                mail_api.explode_record_parts(responses_df), "depth", "filename"
            )
        )
        == expected
    )


def test_trailing_content_is_rejected_even_if_it_closes_parser_wrapper_array(spark):
    suffixes = [
        ",null] junk",
        ",{}] ",
        ',{"_end":0}]',
        ',{"\\u005fend":0}] x',
        "]",
        ",",
        ',"',
        " null",
    ]
    bodies = ['{"id":1,"full_text":"a","payload":{}}' + suffix for suffix in suffixes]
    responses_df = make_responses_df(
        spark, *(("a", "message", 1, body) for body in bodies)
    )
    assert collect_rows(mail_api.failures(responses_df), "kind") == [
        ("malformed",)
    ] * len(bodies)
    assert mail_api.explode_record_parts(responses_df).isEmpty()
    assert_rows(
        parse_posts(responses_df.selectExpr("body AS line"), ["text"]),
        [(None, body) for body in bodies],
    )


def test_duplicate_keys_keep_last_value_and_strings_are_not_parsed_as_objects(spark):
    bodies = [
        '{"error": {"code": 1, "code": 2, "message": "m"}}',
        '{"id": "1", "payload": {"x": 1, "x": 2, "mimeType": "t", "headers": [{"name": "From", "value": "f"}]}}',
        '{"id": "2", "payload": "{\\"mimeType\\": \\"t\\"}", "snippet": "\\"error\\": null"}',
    ]
    responses_df = make_responses_df(
        spark, *(("a", "message", 1, body) for body in bodies)
    )
    assert collect_rows(
        mail_api.failures(responses_df), "kind", "error_code", "error_message"
    ) == [("api_error", 2, "m")]
    records_df = mail_api.parse_message_records(responses_df)
    assert collect_rows(records_df, "message_id", "mime_type", "from_header") == [
        ("1", "t", "f"),
        ("2", None, None),
    ]
    line = '{"user": {"a": 1, "a": 2, "id": 7}, "entities": {"hashtags": [{"text": "x", "text": "y"}]}}'
    assert collect_rows(
        parse_posts(make_df(spark, "line string", [(line,)]), ["user_id", "hashtags"])
    ) == [(7, ["y"], None)]


def test_fuzzed_body_validity_matches_stdlib_parser(spark):
    def is_valid(body):
        try:
            return isinstance(json.loads(body), dict) and "error" not in json.loads(
                body
            )
        except ValueError:
            return False

    def mutate(body):
        offset = rng.randrange(len(body))
        fragment = rng.choice(
            ["", *'"{}[],:\\0x \t', "null", '"error":null,', '[1],"q":']
        )
        return body[:offset] + fragment + body[offset + rng.randrange(3) :]

    rng = random.Random(0)
    payload = {
        "mimeType": "t",
        "headers": [{"name": "From", "value": None}],
        "parts": [{}],
    }
    bodies = [
        mutate(json.dumps({"payload": payload, "labelIds": ["a"], "snippet": 'a"b'}))
        for _ in range(6000)
    ]
    responses_df = make_responses_df(
        spark, *(("a", "message", 1, body) for body in bodies)
    )
    valid_ids = {idx for idx, body in enumerate(bodies) if is_valid(body)}
    assert {
        row[0] for row in collect_rows(mail_api.parse_message_records(responses_df))
    } == valid_ids
    assert {row[0] for row in collect_rows(mail_api.failures(responses_df))} == set(
        range(len(bodies))
    ) - valid_ids


def test_parser_handles_one_million_escape_sequences(spark):
    snippet = '"\\' * 500_000
    valid_body = json.dumps({"snippet": snippet})
    responses_df = make_responses_df(
        spark, ("a", "message", 1, valid_body), ("a", "message", 1, valid_body[:-2])
    )
    assert collect_rows(
        mail_api.parse_message_records(responses_df), "response_id", "snippet"
    ) == [(0, snippet)]


def test_deep_nesting_in_selected_field_does_not_affect_other_fields(spark):
    nested_json = '[{"]": "[", "a":' * 900 + "1" + "}]" * 900
    headers = f'[{{"name": "X", "value": {nested_json}}}, {{"name": "From", "value": "a@b.example"}}]'
    error_body = f'{{"error": {{"details": {nested_json}, "code": 429, "message": "slow down"}}}}'
    bodies = [
        error_body,
        f'{{"id": "m", "payload": {{"headers": {headers}}}}}',
        error_body.replace(":1}", ":x}"),
        f"{error_body} x",
    ]
    responses_df = make_responses_df(
        spark, *(("a", "message", 1, body) for body in bodies)
    )
    failures = collect_rows(
        mail_api.failures(responses_df),
        "response_id",
        "kind",
        "error_code",
        "error_message",
    )
    assert failures == [
        (0, "api_error", 429, "slow down"),
        (2, "malformed", None, None),
        (3, "malformed", None, None),
    ]
    assert collect_rows(
        mail_api.parse_message_records(responses_df), "message_id", "from_header"
    ) == [("m", "a@b.example")]
