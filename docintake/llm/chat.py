"""Render conversations as training text and validate that it parses back into the same turns.

Everything here is built from DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docintake.operators.frames import union_all
from docintake.operators.identity import number_rows
from docintake.operators.skew import join_lookup
from docintake.session import materialize, materialize_with_metrics


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat format in which each turn is ``opening``, role, ``separator``, text, ``closing``, ``joiner``.

    A marker inside a text is escaped by inserting a backslash after its first character, so ``</turn>``
    becomes ``<\/turn>`` and that becomes ``<\\/turn>``. Other backslashes are unchanged, which preserves
    code and formulas. A role that conflicts with the template is percent-encoded.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    joiner: str = "\n"

    def __post_init__(self) -> None:
        if not self.separator or any(
            len(marker) < 2 or "\\" in marker for marker in (self.opening, self.closing)
        ):
            raise ValueError(
                "A template needs a separator, and markers of two or more characters without a backslash."
            )

    def _markers(self, backslash_pattern: str) -> str:
        patterns = (
            f"{re.escape(marker[0])}(?={backslash_pattern}{re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        """Escape all opening and closing markers in ``text``."""
        return F.regexp_replace(text, self._markers(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._markers(r"\\++") + r"\\", "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of ``struct<role, text>`` as one string, without escaping either field."""
        opening = F.lit(self.opening)
        separator = F.lit(self.separator)
        suffix = F.lit(self.closing + self.joiner)
        rendered = F.transform(
            turns,
            lambda turn: F.concat(opening, turn.role, separator, turn.text, suffix),
        )
        return F.array_join(rendered, "")

    def _segments(self, formatted: Column) -> Column:
        """Return the segment after each opening marker. An injected marker therefore adds a turn."""
        return F.filter(
            F.split(formatted, re.escape(self.opening)), lambda _, index: index > 0
        )

    def _raw_role(self, segment: Column) -> Column:
        return F.substring_index(
            F.substring_index(segment, self.separator, 1), self.closing, 1
        )

    def _text_offset(self, segment: Column) -> Column:
        return F.length(self._raw_role(segment)) + len(self.separator)

    def _raw_text(self, segment: Column) -> Column:
        """Return the text up to the first closing marker. An injected marker therefore truncates the text."""
        return F.substr(
            F.substring_index(segment, self.closing, 1), self._text_offset(segment) + 1
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted string into an array of unescaped ``struct<role, text>``."""
        return F.transform(
            self._segments(formatted),
            lambda segment: _turn_struct(
                F.try_url_decode(self._raw_role(segment)),
                self.unescape(self._raw_text(segment)),
            ),
        )

    def text_spans(self, formatted: Column, roles: Sequence[str]) -> Column:
        """Return the zero-based ``start`` and the ``length``, in code points, of each text from the given ``roles``."""

        def accumulate_spans(acc: Column, segment: Column) -> Column:
            segment_start = acc.position + len(self.opening)
            span = F.struct(
                (segment_start + self._text_offset(segment)).alias("start"),
                F.length(self._raw_text(segment)).alias("length"),
            )
            is_target_role = F.try_url_decode(self._raw_role(segment)).isin(*roles)
            spans = F.when(is_target_role, F.array_append(acc.spans, span)).otherwise(
                acc.spans
            )
            return F.struct(
                (segment_start + F.length(segment)).alias("position"),
                spans.alias("spans"),
            )

        empty_spans = F.array().cast("array<struct<start: int, length: int>>")
        initial_state = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
        return F.aggregate(
            self._segments(formatted),
            initial_state,
            accumulate_spans,
            lambda acc: acc.spans,
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Unescape the text covered by ``spans`` and concatenate it without a separator."""
        texts = F.transform(
            spans,
            lambda span: self.unescape(
                F.substr(formatted, span.start + 1, span.length)
            ),
        )
        return F.array_join(texts, "")


def _collect_turns_by_part(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect the ordered ``turns`` per ``part`` and ``piece``, and add ``n_parts``, which is counted without the text."""
    # Wrap the join keys in structs to make them null-safe: a struct containing a null equals itself.
    keyed = turns.withColumns(
        {
            "key": F.struct("conv_id"),
            "place": F.struct("conv_id", "part"),
            "piece": F.expr("0L"),
        }
    )
    oversized_counts = (
        keyed.groupBy("place").count().filter(F.col("count") > turns_per_part)
    )
    oversized_parts, metrics = materialize_with_metrics(
        oversized_counts.select("place"), parts=F.count("*")
    )
    if metrics["parts"]:
        skewed_rows = join_lookup(
            keyed, oversized_parts, ["place"], "left_semi", spread_by=["said"]
        )
        regular_rows = join_lookup(
            keyed, oversized_parts, ["place"], "left_anti", spread_by=["said"]
        )
        numbered, _ = number_rows(skewed_rows, ["place", "turn", "said"], 0, "number")
        keyed = union_all(
            [
                regular_rows,
                numbered.withColumn("piece", F.expr(f"number div {turns_per_part:d}")),
            ]
        )
    multipart_counts = (
        keyed.groupBy("key")
        .agg(F.count_distinct("place", "piece").alias("n_parts"))
        .filter("n_parts > 1")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "said"))).getField(
        "said"
    )
    parts = keyed.groupBy("key", "conv_id", "part", "piece").agg(
        sorted_turns.alias("turns")
    )
    return join_lookup(
        parts,
        materialize(multipart_counts),
        ["key"],
        "left",
        spread_by=["part", "piece"],
    ).fillna({"n_parts": 1})


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render ``df`` (``conv_id``, ``turn``, ``role``, ``text``) and validate each result by parsing it back.

    A conversation is first rendered verbatim. If the parser does not recover the same turns, its texts
    are escaped, and if that still fails, so are its roles. To bound the rows collected in one task, every
    ``turns_per_part`` turn numbers form a part, and a part with more rows than that is split into pieces.
    Concatenating in ``part`` and ``piece`` order reconstructs the full conversation.

    Returns ``conv_id``, ``part``, ``piece``, ``n_parts`` (the conversation's output row count), ``formatted``,
    ``loss_spans`` over the texts of the ``loss_roles``, ``escaping`` (``none``, ``texts`` or ``roles``) and
    ``round_trip``, which can only be false with an ambiguous custom template.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation, and those
    with a null ``turn`` form a final part whose ``part`` is null. Ties and duplicates are kept, ordered by
    role and text. Long texts are never split or truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    message = _turn_struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    turns = df.select(
        "conv_id",
        F.expr(f"turn div {turns_per_part:d}").alias("part"),
        "turn",
        message.alias("said"),
    )
    chats = _collect_turns_by_part(turns, turns_per_part)

    escape_strategies = {
        "none": lambda turn: turn,
        "texts": lambda turn: _turn_struct(turn.role, template.escape(turn.text)),
        "roles": lambda turn: _turn_struct(
            F.url_encode(turn.role), template.escape(turn.text)
        ),
    }
    formatted = F.col("formatted")
    is_valid = F.col("round_trip")
    chats = chats.withColumns(
        {"formatted": F.lit(""), "escaping": F.lit(""), "round_trip": F.lit(False)}
    )
    for strategy, escape in escape_strategies.items():
        updates = {
            "formatted": template.render(F.transform("turns", escape)),
            "escaping": F.lit(strategy),
        }
        chats = chats.withColumns(
            {
                name: F.when(is_valid, F.col(name)).otherwise(value)
                for name, value in updates.items()
            }
        )
        chats = chats.withColumn(
            "round_trip",
            is_valid | template.parse(formatted).eqNullSafe(F.col("turns")),
        )
    loss_spans = template.text_spans(formatted, loss_roles).alias("loss_spans")
    return chats.select(
        "conv_id",
        "part",
        "piece",
        "n_parts",
        "formatted",
        loss_spans,
        "escaping",
        "round_trip",
    )
