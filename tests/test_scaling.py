"""Tests for cluster behavior: join skew, shuffle-free model stages, shared storage and fault-tolerant loads."""

import re
import shutil
import types
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from docintake import session
from docintake.functions import sketches
from docintake.operators import extraction, images, skew, string_tables
from docintake.operators.identity import number_rows
from docintake.operators.skew import (
    find_hot_keys,
    join_lookup,
    filter_by_ids,
    get_latest_rows,
    repartition_small_input,
)
from docintake.plans import mail_api, pages, posts, reports, tables, tables_sql
from docintake.sources import hadoop_fs
from docintake.sources.loose_files import Folder, write_files
from docintake.sources.stored import MergeTable
from tests.support.comparing import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    query_duckdb,
)
from tests.support.tables import make_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_hot_key_without_changing_results(
    spark, with_settings, how
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 9000, 2).selectExpr("int(id) AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_only_hot_keys_are_salted(spark):
    unique_df = spark.range(300_000)
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    assert list(map(len, find_hot_keys(unique_df, skewed_df, unique_df.limit(0)))) == [
        0,
        1,
        0,
    ]


def test_hot_key_threshold_and_salt_counts_scale_with_partition_count(
    spark, with_settings
):
    with_settings({"spark.sql.shuffle.partitions": "5000"})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # One key accounts for a third of the rows; another 1,250 keys each account for 1 in 3,750.
    keys_df = spark.range(750_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 - id % 1250 ELSE id END AS key"
    )
    [salt_counts] = find_hot_keys(keys_df.mapInArrow(count_rows_read, keys_df.schema))
    assert (
        sorted(salt_counts.values()) == [22] * 1250 + [26_667]
        and rows_read.value == 750_000
    )


@pytest.mark.parametrize("bitmap_words", [1 << 22, 8], ids=["exact", "folded"])
def test_filter_by_ids_applies_bitmap_before_any_shuffle(
    spark, with_settings, monkeypatch, bitmap_words
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "_MAX_BITMAP_WORDS", bitmap_words)
    expected_ids = [-(2**63), -65, -1, 0, 63, 64, *range(100, 3000, 97), 2**63 - 1]
    df = spark.range(-3000, 3000).union(
        make_df(spark, "id bigint", [(expected_ids[0],), (expected_ids[-1],)])
    )
    filtered_df = filter_by_ids(
        df, make_df(spark, "id bigint", zip([*expected_ids, 0, 5000, None]))
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(filtered_df)) == (
        bitmap_words == 8
    )
    assert_rows(filtered_df, zip(expected_ids))


def test_content_join_prefilters_pages_and_does_not_shuffle_bucketed_table(
    spark, with_settings
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files_df = spark.range(500).selectExpr(
        "id AS image_id", "binary(string(id)) AS content"
    )
    detections_df = spark.range(0, 500, 100).toDF("image_id")
    assert re.search(
        r"Exchange hashpartitioning.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        get_physical_plan(extraction.join_file_content(detections_df, files_df)),
    )
    joined_df = extraction.join_file_content(
        detections_df, images.store_bucketed(files_df, f"files_{uuid.uuid4().hex}", 8)
    )
    assert (
        get_physical_plan(joined_df).count("Exchange hashpartitioning") == 1
        and joined_df.count() == 5
    )


def test_rebuild_handles_skewed_table_with_tokens_inside_and_outside_grid(
    spark, with_settings
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key_exprs = "1L AS image_id", "0 AS table_idx"
    structure_df = spark.range(2002).selectExpr(
        *key_exprs,
        "int(id) AS det_idx",
        "if(id < 2, 1, 2) AS label_id",
        "0.9d AS score",
    )
    position_exprs = (
        "int(id div 2) AS row_idx",
        "int(id % 2) AS col_idx",
        "0 AS token_idx",
    )
    tokens_df = spark.range(200_000).selectExpr(
        *key_exprs, *position_exprs, "string(id) AS text"
    )
    cells_df = string_tables.rebuild_cells(
        string_tables.rebuild_headers(structure_df, tokens_df), tokens_df
    )
    assert_rows(
        cells_df.drop("image_id", "table_idx"),
        [(n // 2, n % 2, str(n % 2), str(n)) for n in range(2, 4000)],
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                cells_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1000
    )
    expected_body = [[str(n), str(n + 1)] for n in range(2, 4000, 2)]
    assert collect_rows(
        string_tables.rebuild_tables(structure_df, tokens_df), "body_rows"
    ) == [(expected_body,)]


def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(
    spark, with_settings
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    small_df = make_df(spark, "id bigint", [(4,), (4,), (-1,), (None,)])
    lookup_df = spark.range(10**6).withColumn("twice", F.col("id") * 2)
    joined_df = join_lookup(small_df, lookup_df, ["id"], "left", spread_by=["id"])
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(joined_df))
    assert_rows(joined_df, [(4, 8), (4, 8), (-1, None), (None, None)])


def test_task_retries_do_not_duplicate_files_or_row_numbers(spark, tmp_path):
    def fail_during_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 5)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this made-up executor is lost")
            yield batch.slice(5)

    flaky_df = spark.range(40, numPartitions=4).mapInArrow(
        fail_during_first_attempt, "id bigint"
    )
    written_df = write_files(
        flaky_df.selectExpr("string(id) AS path", "binary(string(id)) AS content"),
        str(tmp_path),
    )
    assert written_df.count() == 40
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        str(n): str(n) for n in range(40)
    }
    assert_rows(
        number_rows(flaky_df, ["id"], 1, "number")[0], [(n, n + 1) for n in range(40)]
    )


def test_large_input_is_not_repartitioned(spark):
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.range(10**12))
    )


@pytest.mark.parametrize(
    ("job", "python_stages", "keyed_shuffles"),
    [
        (pages.extract_tables, 3, 0),
        (posts.score_sentiment, 1, 0),
        (posts.most_negative_posts, 1, 2),
        (tables.cell_grid, 0, 1),
        (tables.rebuild_tables, 0, 2),
        (mail_api.scan_mail_records, 0, 0),
    ],
)
def test_plans_run_each_model_once_without_extra_shuffles(
    spark, data_dir, monkeypatch, job, python_stages, keyed_shuffles
):
    for module in (pages, posts):
        monkeypatch.setattr(module, "set_aside", lambda df, *_: df)
    plan = get_physical_plan(job(spark, data_dir))
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == python_stages
    assert plan.count("Exchange hashpartitioning") <= keyed_shuffles
    assert (
        plan.count('{"_end":0}') <= 2
    ), "one parse of each record, and a second only after a fault"
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )


def test_top_n_limit_is_pushed_below_shuffle_and_counts_prune_image_content(
    spark, data_dir
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(reports.ocr_review_queue(spark, data_dir)),
    )
    assert "content" not in get_physical_plan(
        reports.client_intake_volume(spark, data_dir)
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = types.SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(types.SimpleNamespace(sparkContext=context, conf={}))
    configured_session = types.SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.get_shared_folder(configured_session) == "hdfs:///shared"


@pytest.mark.parametrize("path", ["../up", "/top", "a//b", "a/./b", ""])
def test_folder_write_rejects_unsafe_paths(tmp_path, path):
    with pytest.raises(ValueError, match="relative"):
        Folder(str(tmp_path)).write(path, b"")


def newest(versions):
    return get_latest_rows(versions, ["key"], ["version"])


def test_compaction_merges_small_loads_without_rewriting_large_load(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), newest, max_parts=3)
    table.load(spark.range(50_000).selectExpr("id AS key", "0 AS version"))
    large_load_files = set(table.read().inputFiles())
    for version in range(1, 6):
        table.load(
            make_df(
                spark, "key bigint, version int", [(0, version), (-version, version)]
            )
        )
    files = table.read().inputFiles()
    assert (
        large_load_files <= set(files)
        and len({path.rsplit("/", 1)[0] for path in files}) <= 3
    )
    assert dict(collect_rows(table.read().groupBy("version").count())) == {
        0: 49_999,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 2,
    }


def test_merge_table_is_consistent_after_failures_replays_and_compaction(
    spark, tmp_path
):
    def open_table():
        return MergeTable(spark, f"{tmp_path}/[t]", newest, max_parts=2)

    def make_versions_df(*rows):
        return make_df(spark, "key string, version int", rows)

    for version in range(4):
        open_table().load(
            make_versions_df(("same", version), (f"new {version}", 0)), f"feed{version}"
        )
    open_table().load(make_versions_df(("same", 99)), "feed1")
    with pytest.raises(Exception, match="disk full"):
        failing_expr = "if(id < 8, 99, raise_error('disk full')) AS version"
        open_table().load(spark.range(9).selectExpr("'same' AS key", failing_expr))
    assert dict(collect_rows(open_table().read())) == {
        "same": 3,
        **{f"new {version}": 0 for version in range(4)},
    }
    assert open_table().n_loads() == 4
    load_ranges = sorted(
        {
            tuple(map(int, path.split("/")[-2].split("-")[:2]))
            for path in open_table().read().inputFiles()
        }
    )
    assert len(load_ranges) <= 2
    assert [
        load_number
        for last, first in load_ranges
        for load_number in range(first, last + 1)
    ] == [0, 1, 2, 3]


def test_directory_listing_stays_bounded_after_many_loads(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path), newest)
    table.load(make_df(spark, "key string, version int", [("a", 1)]), "first")
    [first_load_dir] = (tmp_path / "00000000").iterdir()
    for load_number in range(1, 200):
        shutil.copytree(
            first_load_dir,
            tmp_path / f"{load_number:08d}" / f"{load_number:08d}-00000000-copy-0",
        )
    listed_folders = []
    list_folders = hadoop_fs.finished_subfolders
    monkeypatch.setattr(
        hadoop_fs,
        "finished_subfolders",
        lambda *args: listed_folders.extend(subfolders := list_folders(*args))
        or subfolders,
    )
    assert table.load(make_df(spark, "key string, version int", [("a", 2)]), "next")
    assert len(listed_folders) < 20
    assert not table.load(
        make_df(spark, "key string, version int", [("a", 3)]), "first"
    )
    assert table.n_loads() == 201 and collect_rows(table.read()) == [("a", 2)]


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    value_col = F.expr(
        "CASE WHEN id % 200 < 20 THEN concat('common ', id % 200) ELSE string(id) END"
    )
    estimate, items = (
        spark.range(400_000)
        .agg(
            F.hll_sketch_estimate(sketches.distinct_sketch(value_col)),
            sketches.frequent_items(value_col, 200),
        )
        .first()
    )
    assert estimate == pytest.approx(360_020, rel=0.05)
    counts = dict(items)
    assert all(
        abs(counts.pop(f"common {number}") - 2000) <= 200 for number in range(20)
    )
    assert all(count <= 201 for count in counts.values())


def test_column_profiles_match_sql_on_sample_data(spark, data_dir):
    exact_sql = f"""SELECT header, count(*), count(*) FILTER (value = ''), max(length(value)),
        count(DISTINCT nullif(value, '')) FROM ({tables_sql.LABELLED_CELLS}) GROUP BY header"""
    expected = {
        row[:4]: pytest.approx(row[4], rel=0.05)
        for row in query_duckdb(exact_sql, data_dir)
    }
    assert {
        row[:4]: row[4]
        for row in collect_rows(reports.profile_extracted_columns(spark, data_dir))
    } == expected


def test_low_confidence_token_counts_are_within_error_bounds_on_sample_data(
    spark, data_dir
):
    exact_sql = """SELECT text, count(*) FROM (SELECT DISTINCT * FROM ocr_tokens)
        WHERE conf BETWEEN 0 AND 59 AND text <> '' GROUP BY text"""
    counts = dict(query_duckdb(exact_sql, data_dir))
    total = sum(counts.values())
    report_rows = collect_rows(reports.frequent_low_confidence_tokens(spark, data_dir))
    assert {text for text, count in counts.items() if count >= total / 200} <= {
        row[0] for row in report_rows
    }
    for text, estimate, n_low_confidence in report_rows:
        assert (
            n_low_confidence == total
            and abs(estimate - counts[text]) <= total / 400 <= counts[text]
        )
