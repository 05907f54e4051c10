"""Test the corpus pipeline stage by stage on injected documents and end to end on the stored corpus."""

import pytest

import corpus_pipeline
from docintake.llm.jobs import read_corpus_table
from docintake.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    token_ids,
    with_clashing_columns,
)
from tests.support.comparing import collect_rows
from tests.support.tables import make_df, read_stored_rows


def test_each_stage_removes_expected_injected_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    labels = read_stored_rows(data_dir, "labels")
    clean_words = " ".join(
        texts[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    ).split()
    base_text, short_text, long_text = (
        " ".join(clean_words[start::step][:size])
        for start, step, size in ((0, 7, 300), (1, 9, 90), (2, 5, 3000))
    )
    benchmark_text = read_stored_rows(data_dir, "benchmark")[0]["text"]
    # Synthetic test documents.
    injected = {
        -1: "### ".join(base_text.split()),
        -2: f"{base_text} end",
        -3: base_text,
        -4: base_text,
        -5: f"{short_text} {benchmark_text}",
        -6: f"{long_text} {benchmark_text.rstrip('.')}",
    }
    injected_df = make_df(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        [(*row, len(row[1])) for row in injected.items()],
    )
    docs = read_corpus_table(spark, data_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append({doc_id for (doc_id,) in collect_rows(docs, "doc_id")})
    assert [ids & injected.keys() for ids in ids_by_stage] == [
        {-2, -3, -4, -5, -6},
        {-4, -5, -6},
        {-4, -6},
    ]
    retained_rows = collect_rows(docs.filter("doc_id < 0"), "doc_id", "text", "n_chars")
    assert retained_rows == [
        (-4, base_text, len(base_text)),
        (-6, f"{long_text} ", len(long_text) + 1),
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert {doc_id for (doc_id,) in collect_rows(packed_df, "doc_id")} == ids_by_stage[
        -1
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_clashing_columns_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:-1], 1)] * 2 + [
        (None, "no id")
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "row",
        "kept",
        "n_hit",
        "contaminated",
    )
    result = stage(spark, docs, data_dir)
    if name == "packing":
        assert result.count() == len(rows)
    else:
        assert result.columns == docs.columns
        assert collect_rows(result) == collect_rows(
            docs.filter("doc_id < 0").distinct() if name == "near_duplicates" else docs
        )
    assert stage(spark, docs.limit(0), data_dir).isEmpty()


def test_stages_do_not_truncate_very_long_text(spark, data_dir):
    text = " ".join(generate_text(0, 400_000))
    docs = make_docs_df(spark, [text])
    assert collect_rows(corpus_pipeline.keep_good_documents(spark, docs, data_dir)) == [
        (0, text)
    ]
    near_duplicates_df = make_docs_df(spark, [text, f"{text} end"])
    assert collect_rows(
        corpus_pipeline.keep_one_of_each_group(spark, near_duplicates_df, data_dir)
    ) == [(0, text)]
    contaminated_df = make_docs_df(
        spark,
        [f"{text} {read_stored_rows(data_dir, 'benchmark')[0]['text'].rstrip('.')}"],
    )
    assert collect_rows(
        corpus_pipeline.remove_benchmark_text(spark, contaminated_df, data_dir)
    ) == [(0, f"{text} ")]
    pieces = collect_rows(
        corpus_pipeline.pack_sequences(spark, docs, data_dir), "length"
    )
    assert sum(length for (length,) in pieces) == len(token_ids(text))


def test_decontamination_removes_match_created_by_earlier_removal(spark, tmp_path):
    outer = generate_text(1, 14)
    inner = generate_text(2, 13)
    long_words = generate_text(3, 900)
    short_words = generate_text(4, 400)
    benchmark_df = make_df(
        spark, "item_id bigint, text string", enumerate(map(" ".join, (outer, inner)))
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make_docs_df(
        spark,
        [
            " ".join([*prefix, *outer[:7], *inner, *outer[7:]])
            for prefix in (long_words, short_words)
        ],
    )
    assert collect_rows(
        corpus_pipeline.remove_benchmark_text(spark, docs, str(tmp_path))
    ) == [(0, " ".join([*long_words, ""]))]


def test_end_to_end_run_keeps_most_clean_documents_and_few_others(spark, data_dir):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(corpus_pipeline.run(spark, data_dir), "doc_id")
    }
    labels = {
        row["doc_id"]: row["quality"] and not row["toxic"]
        for row in read_stored_rows(data_dir, "labels")
    }
    clean_ids = {doc_id for doc_id, is_clean in labels.items() if is_clean}
    assert len(packed_ids & clean_ids) > 0.75 * len(clean_ids) and len(
        packed_ids & (labels.keys() - clean_ids)
    ) < 0.01 * len(labels)
