"""Test benchmark decontamination against a naive sliding-window search. All texts are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from docintake.llm import decontamination, jobs, jobs_sql
from docintake.llm.decontamination import decontaminate
from docintake.llm.window_filter import screen_texts
from tests.llm.support import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.support.tables import make_df


def make_items_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def search(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        width = min(window, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("window", "shortest", "bytes_per_automaton"),
    [(1, 1, 9999), (4, 1, 9999), (6, 3, 200), (7, 7, 9999), (9, 5, 400)],
)
def test_hits_match_naive_search_with_one_or_more_automata(
    spark, window, shortest, bytes_per_automaton
):
    rng = random.Random(window)

    def make_random_text(min_words, max_words, vocabulary):
        return "".join(
            word + rng.choice([" ", ", ", "\n"])
            for word in rng.choices(vocabulary, k=rng.randint(min_words, max_words))
        )

    items = [
        (
            rng.choice([None, *range(12)]),
            make_random_text(shortest, 14, ["a", "B", "é"]),
        )
        for _ in range(20)
    ]
    items += [items[0], (30, None), (31, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(0, 40, ["A", "b", "é", "b", "a", "É"]) for _ in range(150)),
    ]
    result = decontaminate(
        make_docs_df(spark, texts),
        make_items_df(spark, items),
        window,
        bytes_per_automaton=bytes_per_automaton,
    )
    expected = [
        (doc_id, *search(text, items, window)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )
    assert all(
        len(tokenize_words(clean_text)) == n_words - n_hit
        for n_words, n_hit, clean_text in collect_rows(
            result, "n_words", "n_hit", "clean_text"
        )
    )


def test_removes_matched_passages_and_flags_five_percent_overlap(spark):
    item = generate_text(1, 30)
    passage = " ".join(item[5:18])
    filler = [" ".join(generate_text(2, count)) for count in (247, 248, 400_000)]
    texts = [
        f"ü ({passage.upper()}) ö {passage}.",
        " ".join(item[:12]),
        *(f"{text} {passage}" for text in filler),
    ]
    result = decontaminate(
        make_docs_df(spark, texts), make_items_df(spark, [(7, " ".join(item))])
    )
    assert collect_rows(
        result, "doc_id", "longest_match", "contaminated", "clean_text"
    ) == [
        (0, 13, True, "ü () ö ."),
        (1, 0, False, texts[1]),
        *((2 + idx, 13, idx == 0, f"{text} ") for idx, text in enumerate(filler)),
    ]


def test_handles_document_boundaries_clashing_columns_and_empty_input(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(None, "a b"), (1, "c"), (1, "c")] * 9
    )
    items = make_items_df(spark, [(1, "b c")])
    result = decontaminate(
        with_clashing_columns(docs, "N_HIT", "fields", "spans"),
        with_clashing_columns(items, "n_hit"),
    )
    assert (
        collect_rows(result, "n_hit", "fields", "`a.b c`", "spans")
        == [(0, "other", "other", [])] * 27
    )
    assert set(collect_rows(decontaminate(docs, items.limit(0)), "contaminated")) == {
        (False,)
    }
    assert decontaminate(docs.limit(0), items).isEmpty()


def test_corpus_is_searched_once_without_shuffle(spark):
    corpus = spark.range(10**12).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        decontaminate(corpus, make_items_df(spark, [(1, "a")])).filter("contaminated")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(("item_bytes", "is_sharp"), [(2000, True), (1, False)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, item_bytes, is_sharp
):
    items = [
        (length, " ".join(f"{word}{length}" for word in generate_text(length, length)))
        for length in (1, 2, 12, 13, 40)
    ]
    passages = [
        text.split()[start : start + 13] for _, text in items for start in (0, 1)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items[1][1].split(),
        *(" ".join(generate_text(seed, 200)) for seed in range(50)),
    ]
    texts += [
        " ".join([*padding, *passage, *padding]).upper()
        for passage in passages
        for padding in ([], generate_text(0, 9))
    ]
    screened = make_docs_df(spark, texts).withColumn(
        "screen", screen_texts(make_items_df(spark, items), 13, item_bytes)
    )
    candidate_ids = {
        doc_id
        for (doc_id,) in collect_rows(screened.filter("screen.is_suspect"), "doc_id")
    }
    matched_ids = {
        doc_id for doc_id, text in enumerate(texts) if search(text, items, 13)[1]
    }
    assert len(matched_ids) == 12 and (
        candidate_ids == matched_ids if is_sharp else candidate_ids > matched_ids
    )


def test_multiple_automata_scan_corpus_twice_and_match_single_automaton(spark):
    items = [(item_id, " ".join(generate_text(item_id, 20))) for item_id in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_text(seed, 30) + generate_text(seed + 3, 15))
            for seed in range(20)
        ),
    ] * 2
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_docs = make_docs_df(spark, texts)
    docs = with_clashing_columns(
        source_docs.mapInArrow(count_rows, source_docs.schema),
        "screen",
        "N_HIT",
        "found",
        "digest",
    )
    multi_result = decontaminate(
        docs, make_items_df(spark, items), bytes_per_automaton=250
    )
    rows = sorted(multi_result.collect())
    assert rows_read.value == 2 * len(texts)
    single_result = decontaminate(docs, make_items_df(spark, items))
    assert multi_result.dtypes == single_result.dtypes and rows == sorted(
        single_result.collect()
    )
    assert sum(row.contaminated for row in rows) == 16


def test_passages_are_deduplicated_and_routed_only_to_candidate_automata(
    spark, with_settings, monkeypatch
):
    with_settings(NO_BROADCASTS)
    long_item = generate_text(99, 60)
    original_route = decontamination._route
    route_results = []
    items = [(item_id, " ".join(generate_text(item_id, 20))) for item_id in range(20)]
    items += [(20, "7"), (21, " ".join(long_item)), (22, "5 6 7 8")]
    texts = [f"5 6 7 {idx + 10} 7" for idx in range(300)]
    texts += [
        " ".join(["é", *long_item[start : start + 15], "9 7"]) for start in range(45)
    ]

    def spy_route(*args):
        route_results.append(original_route(*args))
        return route_results[-1]

    monkeypatch.setattr(decontamination, "_route", spy_route)
    docs = make_docs_df(spark, texts)
    multi_result = decontaminate(
        docs, make_items_df(spark, items), bytes_per_automaton=100
    )
    assert route_results[0].count() == 1 + 45
    assert sorted(multi_result.collect()) == sorted(
        decontaminate(docs, make_items_df(spark, items)).collect()
    )


def test_multiple_automata_handle_empty_corpus_and_items_without_words(spark):
    docs = make_docs_df(spark, EDGE_CASE_TEXTS)
    punctuation_items = make_items_df(spark, [(1, "?!"), (2, "...")])
    assert set(
        collect_rows(
            decontaminate(docs, punctuation_items, bytes_per_automaton=3), "n_hit"
        )
    ) == {(0,)}
    assert decontaminate(
        docs.limit(0),
        punctuation_items.withColumn("text", F.lit("one")),
        bytes_per_automaton=3,
    ).isEmpty()


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        jobs.benchmark_contamination(spark, data_dir),
        jobs_sql.BENCHMARK_HITS_SQL,
        data_dir,
    )
