"""Test that chat formatting round-trips exactly. All conversations are synthetic."""

import hashlib
import random
import re

import pytest

from docintake.llm.chat import ChatTemplate, format_chats
from docintake.llm.jobs import chat_digests
from tests.llm.support import get_physical_plan, with_clashing_columns
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", ": ", "<|im_end|>", "")


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest, True


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 1, "assistant", "🙂 C:\\new"),
        (1, 0, "user", "hi"),
        (2, 0, "assistant", "</turn><\\turn>"),
        (3, 0, "a\nb", ""),
    ]
    assert collect_rows(
        format_chats(make_df(spark, SCHEMA, rows)),
        "conv_id",
        "formatted",
        "loss_spans",
        "escaping",
    ) == [
        (
            1,
            "<turn>user\nhi</turn>\n<turn>assistant\n🙂 C:\\new</turn>\n",
            [{"start": 37, "length": 8}],
            "none",
        ),
        (
            2,
            "<turn>assistant\n<\\/turn><\\\\turn></turn>\n",
            [{"start": 16, "length": 16}],
            "texts",
        ),
        (3, "<turn>a%0Ab\n</turn>\n", [], "roles"),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML_TEMPLATE], ids=["default", "other markers"]
)
def test_adversarial_conversations_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.closing, template.separator, template.joiner]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "\\",
        "\\\\",
        "$1",
        "%",
        "+",
        "é🙂",
        "\r",
        "assistant",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(400)
    ]
    chats.append([("assistant", "<" + "\\" * 100_000 + "/turn>" + "long " * 200_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat, -4)
    ]
    formatted = format_chats(
        make_df(spark, SCHEMA, rng.sample(rows, len(rows))), template, turns_per_part=3
    )
    assert_rows(
        chat_digests(formatted, template).drop("formatted_chars"),
        [expected_digests(*chat) for chat in enumerate(chats)],
    )
    full_text = "".join(text for (text,) in collect_rows(formatted, "formatted"))
    assert (
        full_text.count(template.opening)
        == full_text.count(template.closing)
        == len(rows)
    )


def test_handles_nulls_ties_duplicates_clashing_columns_and_empty_input(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (None, 0, None, None),
    ]
    turns = with_clashing_columns(
        make_df(spark, SCHEMA, rows), "part", "said", "formatted"
    )
    expected = [
        expected_digests(
            1, [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "last")]
        ),
        expected_digests(None, [("", "")]),
    ]
    assert_rows(chat_digests(format_chats(turns)).drop("formatted_chars"), expected)
    assert format_chats(turns.limit(0)).isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(chat_digests(format_chats(turns)))
    )


def test_long_conversation_is_split_into_parts(spark):
    turns = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    assert format_chats(turns).count() == 10
    expected = expected_digests(1, [("assistant", str(turn)) for turn in range(5000)])
    assert_rows(chat_digests(format_chats(turns)).drop("formatted_chars"), [expected])


@pytest.mark.parametrize("turn", ["bigint(NULL)", "7L"])
def test_many_tied_turns_are_split_into_parts(spark, turn):
    tied_turns = spark.range(5000).selectExpr("1L", turn, "'assistant'", "string(id)")
    chats = format_chats(
        make_df(spark, SCHEMA, [(1, -600, "user", "first"), (2, 0, "user", "")]).union(
            tied_turns
        )
    )
    assert max(len(spans) for (spans,) in collect_rows(chats, "loss_spans")) == 512
    expected = expected_digests(
        1, [("user", "first"), *sorted(("assistant", str(idx)) for idx in range(5000))]
    )
    assert_rows(
        chat_digests(chats).drop("formatted_chars"),
        [expected, expected_digests(2, [("user", "")])],
    )
