"""Detect and remove benchmark passages from training data to prevent test set contamination."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docintake.functions.arrays import apply
from docintake.llm.arrays import iter_batch_slices
from docintake.llm.rows import (
    repartition_for_compute,
    batched_text_udf,
    repartition_if_small,
    unique_column_name,
    with_struct_fields,
)
from docintake.llm.suffix_automaton import SuffixAutomaton
from docintake.llm.window_filter import screen_texts, window_hashes
from docintake.llm.words import ALPHANUMERIC_TRANSLATION, WordBatch, tokenize_words
from docintake.operators.arrow_stages import BroadcastModel
from docintake.operators.frames import columns_except, union_all
from docintake.operators.skew import join_lookup, repartition_small_input
from docintake.session import materialize, materialize_with_metrics

_MATCHES_SCHEMA = "longest_match bigint, item_ids array<string>, spans array<struct<start: int, end: int>>"
_FINDINGS_SCHEMA = f"n_words bigint, n_hit bigint, {_MATCHES_SCHEMA}"
# A task searches up to this many bytes of passages per byte of benchmark text in its automaton.
_TILE_FACTOR = 8


@dataclass
class _Findings:
    """Benchmark matches for one document. Spans are byte ranges in its text."""

    longest_match: int = 0
    item_ids: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            start = merged[-1][0]
            end = max(merged.pop()[1], end)
        merged.append((start, end))
    return merged


def _count_words(words: WordBatch, text: int, spans: list[tuple[int, int]]) -> int:
    return int(
        np.diff(
            np.searchsorted(words.starts, np.array(spans) + words.text_starts[text])
        ).sum()
    )


def _build_automaton(items: pa.Table, window: int) -> SuffixAutomaton:
    item_words = tokenize_words(
        items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION
    )
    return SuffixAutomaton(item_words, items["item_id"].to_pylist(), window)


def _find_matches(automaton: SuffixAutomaton, words: WordBatch) -> dict[int, _Findings]:
    """Return the findings for each text that has a match, keyed by its index in the ``words`` batch."""
    findings_by_text = defaultdict(_Findings)
    windows_by_text = defaultdict(set)
    text_idx = 0
    for end, window, length in automaton.occurrences(words):
        while end > words.bounds[text_idx + 1]:
            text_idx += 1
        findings = findings_by_text[text_idx]
        text_start = words.text_starts[text_idx]
        findings.spans.append(
            (
                int(words.starts[end - window[1]] - text_start),
                int(words.ends[end - 1] - text_start),
            )
        )
        findings.longest_match = max(findings.longest_match, length)
        windows_by_text[text_idx].add(window)
    for text_idx, findings in findings_by_text.items():
        findings.item_ids = list(automaton.owners(windows_by_text[text_idx]))
    return findings_by_text


def _findings_to_columns(
    words: WordBatch, findings_by_text: dict[int, _Findings]
) -> tuple[Sequence, ...]:
    rows = [(0, 0, [], [])] * (len(words.bounds) - 1)
    for text_idx, findings in findings_by_text.items():
        spans = _merge_spans(findings.spans)
        rows[text_idx] = (
            _count_words(words, text_idx, spans),
            findings.longest_match,
            sorted(findings.item_ids),
            spans,
        )
    return np.diff(words.bounds), *zip(*rows)


def _search_broadcast(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Search ``docs`` with a single broadcast automaton. ``items`` must be small enough to collect."""
    automaton = BroadcastModel(
        items.sparkSession, _build_automaton(items.toArrow(), window)
    )

    def find_benchmark_windows(texts: pa.Array):
        words = tokenize_words(texts, ALPHANUMERIC_TRANSLATION)
        return _findings_to_columns(words, _find_matches(automaton.value, words))

    return with_struct_fields(
        docs, batched_text_udf(find_benchmark_windows, _FINDINGS_SCHEMA)("text")
    )


def _route(passages: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct passage and benchmark partition (``share``) with a window hash in common."""
    item_windows = repartition_small_input(items).select(
        "share", window_hashes(window).alias("windows")
    )
    grouped_by_hash = item_windows.select(
        "share", F.explode("windows").alias("hash")
    ).groupBy("hash")
    inverted_index = materialize(
        grouped_by_hash.agg(F.collect_set("share").alias("shares"))
    )
    passage_hashes = passages.select(
        "digest", F.explode(F.array_distinct("windows")).alias("hash")
    )
    matched_hashes = join_lookup(
        passage_hashes, inverted_index, ["hash"], "inner", spread_by=["digest"]
    )
    routes = matched_hashes.select(
        "digest", F.explode("shares").alias("share")
    ).distinct()
    return materialize(routes.join(passages.drop("windows"), "digest"))


def _search_partitioned(
    routed: DataFrame, items: DataFrame, window: int, bytes_per_tile: int
) -> DataFrame:
    """Return the matches for each routed passage. Skewed benchmark partitions are replicated across tasks."""
    tile_count = F.ceil(
        F.sum(F.octet_length("text") + F.octet_length("digest")) / bytes_per_tile
    )
    tiles_per_partition = materialize(
        routed.groupBy("share").agg(tile_count.cast("int").alias("n_tiles"))
    )
    hashed_tile = F.pmod(F.hash("digest"), "n_tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))

    def group_by_tile(df: DataFrame, tile: Column) -> GroupedData:
        tiled = (
            df.join(tiles_per_partition, "share")
            .withColumn("tile", tile)
            .drop("n_tiles")
        )
        return repartition_for_compute(tiled, "share", "tile").groupBy("share", "tile")

    def search_tile(passages: pa.Table, tile_items: pa.Table) -> pa.Table:
        automaton = _build_automaton(tile_items, window)
        texts = passages["text"].combine_chunks()
        rows = []
        for batch_slice in iter_batch_slices(texts):
            for text_idx, findings in _find_matches(
                automaton, tokenize_words(texts[batch_slice], ALPHANUMERIC_TRANSLATION)
            ).items():
                digest = passages["digest"][batch_slice.start + text_idx].as_py()
                rows.append(
                    vars(findings)
                    | {"digest": digest, "spans": _merge_spans(findings.spans)}
                )
        return pa.Table.from_pylist(rows, to_arrow_schema(schema))

    schema = StructType.fromDDL(f"digest binary, {_MATCHES_SCHEMA}")
    return (
        group_by_tile(routed, hashed_tile)
        .cogroup(group_by_tile(items, all_tiles))
        .applyInArrow(search_tile, schema)
    )


def _aggregate_matches(matches: DataFrame, key: str) -> DataFrame:
    """Aggregate ``matches`` into one row per ``key``. The resulting spans may still overlap."""
    return matches.groupBy(key).agg(
        F.max("longest_match").alias("longest_match"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
        F.flatten(F.collect_set("spans")).alias("spans"),
    )


def _sum_up(texts: pa.Array, matches: pa.Array):
    findings_by_text = {
        text_idx: _Findings(
            row["longest_match"],
            row["item_ids"],
            [(span["start"], span["end"]) for span in row["spans"]],
        )
        for text_idx, row in enumerate(matches.to_pylist())
        if row
    }
    return _findings_to_columns(
        tokenize_words(texts, ALPHANUMERIC_TRANSLATION), findings_by_text
    )


def _search_by_passage(
    docs: DataFrame,
    prefilter: Column,
    items: DataFrame,
    window: int,
    bytes_per_tile: int,
) -> DataFrame:
    """Search only the candidate passages flagged by ``prefilter``, deduplicated across documents."""
    prefilter_col, key, matches_col = (
        unique_column_name(docs, base_name) for base_name in ("screen", "key", "found")
    )
    prefiltered = docs.withColumn(prefilter_col, prefilter)
    prefilter_result = F.col(prefilter_col)
    empty_findings = F.struct(
        prefilter_result.n_words, F.lit(0), F.lit(0), F.array(), F.array()
    ).cast(StructType.fromDDL(_FINDINGS_SCHEMA))
    clean_docs = with_struct_fields(
        prefiltered.where(~prefilter_result.is_suspect), empty_findings
    ).drop(prefilter_col)
    candidates = materialize(
        prefiltered.where(prefilter_result.is_suspect).withColumn(
            key, F.monotonically_increasing_id()
        )
    )

    occurrences = candidates.select(
        key, F.inline(prefilter_result.passages)
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    passages = materialize(occurrences.select("digest", "text", "windows").distinct())
    matches = _search_partitioned(
        _route(passages, items, window), items, window, bytes_per_tile
    )
    passage_matches = materialize(_aggregate_matches(matches, "digest"))

    matched_occurrences = join_lookup(
        occurrences.select(key, "start", "digest"),
        passage_matches,
        ["digest"],
        "inner",
        spread_by=[key],
    )
    doc_spans = F.expr(
        "transform(spans, span -> struct(span.start + start AS start, span.end + start AS end))"
    )
    doc_matches = _aggregate_matches(
        matched_occurrences.withColumn("spans", doc_spans), key
    )
    with_matches = candidates.join(
        doc_matches.select(
            key, F.struct(*columns_except(doc_matches, key)).alias(matches_col)
        ),
        key,
        "left",
    )
    return clean_docs.union(
        with_struct_fields(
            with_matches,
            batched_text_udf(_sum_up, _FINDINGS_SCHEMA)("text", matches_col),
        ).drop(prefilter_col, key, matches_col)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans.getField("end"))
    ends = F.concat(spans.getField("start"), F.array(F.octet_length(text)))
    segments = apply(
        lambda data: F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        ),
        text.cast("binary"),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_coverage: Fraction = Fraction(1, 20),
    bytes_per_automaton: int = 2 << 20,
) -> DataFrame:
    """Match each ``text`` in ``docs`` against a suffix automaton of the benchmark ``items`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A match must be
    at least ``window`` words long or cover an entire shorter item. Returns every row of ``docs`` with
    the following columns, replacing any existing columns of the same name:

    - ``n_words``, ``n_hit`` (the number of matched words) and ``longest_match`` (0 if nothing matches);
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``spans``: the matches as byte ranges in the UTF-8 text, and ``clean_text``: the text with them removed;
    - ``contaminated``: whether there are matches and they cover at least ``max_coverage`` of the words.

    The benchmark size determines the strategy. Up to ``bytes_per_automaton``, it is broadcast and the corpus
    is scanned once without a shuffle. A larger benchmark is partitioned across several automata, which are
    built on the executors. The corpus is then scanned twice, and a Bloom filter of all windows selects
    candidate passages. Each distinct candidate is routed only to the automata that contain one of its
    windows. Both strategies return the same result. ``clean_text`` is not searched again; use
    :func:`remove_contaminated_passages` for that.

    A null or empty text has no words and is clean. Duplicate documents get identical results, and duplicate
    items count once. An item without words matches nothing; an item without an id can match but is omitted
    from ``item_ids``. If ``items`` is empty, every document is clean. An empty ``docs`` returns no rows.
    """
    items = (
        items.select(F.col("item_id").cast("string"), "text")
        .where(F.isnotnull("text"))
        .distinct()
    )
    docs = repartition_if_small(docs)
    item_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if item_bytes <= bytes_per_automaton:
        with_findings = _search_broadcast(docs, items, window)
    else:
        partition_id = F.pmod(
            F.xxhash64("item_id", "text"),
            F.lit(math.ceil(item_bytes / bytes_per_automaton)),
        )
        items = materialize(items.withColumn("share", partition_id))
        prefilter = screen_texts(items, window, item_bytes)
        with_findings = _search_by_passage(
            docs, prefilter, items, window, _TILE_FACTOR * bytes_per_automaton
        )
    reaches_max_coverage = _reaches(F.col("n_hit"), F.col("n_words"), max_coverage)
    return with_findings.withColumns(
        {
            "clean_text": _remove_spans(F.col("text"), F.col("spans")),
            "contaminated": (F.col("n_hit") > 0) & reaches_max_coverage,
        }
    )


def _reaches(count: Column, total: Column, share: Fraction) -> Column:
    return count * share.denominator >= total * share.numerator


def remove_contaminated_passages(
    docs: DataFrame,
    items: DataFrame,
    max_coverage: Fraction = Fraction(1, 20),
    **settings,
) -> DataFrame:
    """Remove benchmark passages from ``docs`` until :func:`decontaminate` finds no matches, keeping all columns.

    Removing a passage joins the words on either side, which can create a new match, so modified texts are
    searched again until they are clean. A row is dropped once ``max_coverage`` of its words have been removed.
    ``n_chars``, if present, is recomputed for modified texts. Rows without matches are unchanged.
    """
    updated_row = F.col("row").withField("text", F.col("clean_text"))
    n_removed = F.col("n_lost") + F.col("n_hit")
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    pending = docs.select("text", F.struct("*").alias("row"), F.lit(0).alias("n_lost"))
    clean_dfs = []
    while True:
        with_findings = decontaminate(pending, items, **settings)
        clean_dfs.append(with_findings.where("n_hit = 0").select("row"))
        below_threshold = with_findings.where(
            (F.col("n_hit") > 0)
            & ~_reaches(n_removed, F.col("n_lost") + F.col("n_words"), max_coverage)
        )
        modified = below_threshold.select(
            F.col("clean_text").alias("text"),
            updated_row.alias("row"),
            n_removed.alias("n_lost"),
        )
        pending, metrics = materialize_with_metrics(modified, rows=F.count("*"))
        if not metrics["rows"]:
            return union_all(clean_dfs).select("row.*")
