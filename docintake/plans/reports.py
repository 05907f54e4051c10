"""Reports on client intake volume, extraction coverage and OCR quality.

The data may be heavily skewed towards one client or engagement, so facts are pre-aggregated by the
join key before each join, and the remaining lookups are skew-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import cell_text, sketches
from docintake.functions.text import utc_date
from docintake.operators import graphs, grid
from docintake.operators.constraints import normalise_parent_key
from docintake.operators.frames import union_all
from docintake.operators.grid import TABLE_KEY
from docintake.operators.skew import join_lookup, get_top_n_rows
from docintake.operators.versions import get_current_rows
from docintake.plans.pages import is_page
from docintake.plans.tables import label_cells
from docintake.sources.tables import read_table

_TOKEN_KEY = (*TABLE_KEY, "row_idx", "col_idx", "token_idx")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _current(
    spark: SparkSession, data_dir: str, table: str, key: str, *columns: str
) -> DataFrame:
    return get_current_rows(
        read_table(spark, data_dir, table), *columns
    ).withColumnRenamed("id", key)


def _read_current_engagements(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return _current(spark, data_dir, "client_engagement", "engagement_id", *columns)


def _read_client_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir, "client_entity", "id", "parent_id").select(
        "id", normalise_parent_key().alias("parent")
    )


def engagement_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current engagement to its client, city and country. Columns past an unmatched foreign key are null."""
    countries = read_table(spark, data_dir, "ref_country").select(
        F.col("id").alias("country_id"),
        F.col("three_digit_country_code").alias("country_code"),
    )
    directory, join_key = countries, "country_id"
    for table, key, columns in (
        ("client_address", "address_id", ["city"]),
        ("client_entity", "client_id", ["legal_name", "setup_complete"]),
        ("client_engagement", "engagement_id", ["name", "doc_class"]),
    ):
        current_rows = _current(spark, data_dir, table, key, join_key, *columns)
        change_feed = read_table(spark, data_dir, table)
        directory = join_lookup(
            current_rows,
            directory,
            [join_key],
            "left",
            spread_by=[key],
            keys_like=change_feed,
        )
        join_key = key
    return directory.select(
        "engagement_id",
        "name",
        "doc_class",
        "client_id",
        "legal_name",
        "setup_complete",
        "city",
        "country_code",
    )


def client_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's root company and depth. Both are null if its parent chain is ``orphaned`` or ``cyclic``."""
    is_rooted = F.col("status") == "rooted"
    return graphs.resolve_roots(_read_client_edges(spark, data_dir)).select(
        F.col("id").alias("client_id"),
        "status",
        F.when(is_rooted, F.col("top")).alias("root_id"),
        F.when(is_rooted, F.col("depth")).cast("int").alias("depth"),
    )


def client_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up client, engagement and file counts over each client and all its descendants."""
    file_counts = (
        read_table(spark, data_dir, "image_files")
        .groupBy("engagement_id")
        .agg(F.count("*").alias("n_files"))
    )
    direct_counts = (
        _read_current_engagements(spark, data_dir, "client_id")
        .join(file_counts, "engagement_id", "left")
        .groupBy(F.col("client_id").alias("id"))
        .agg(F.count("*").alias("n_engagements"), *_sum_columns("n_files"))
    )
    clients = (
        _read_client_edges(spark, data_dir)
        .join(direct_counts, "id", "left")
        .fillna(0, ["n_engagements", "n_files"])
    )
    weighted_nodes = clients.withColumn("n_clients", F.lit(1).cast("long"))
    totals = graphs.compute_subtree_totals(
        weighted_nodes, ["n_clients", "n_engagements", "n_files"]
    )
    return totals.withColumnRenamed("id", "client_id")


def client_intake_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, pages and bytes received per client, document class and UTC month."""
    return (
        read_table(spark, data_dir, "image_files")
        .groupBy(
            "engagement_id",
            F.trunc(utc_date(F.col("arrived_at")), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(is_page()).alias("n_pages"),
            F.sum("length").alias("n_bytes"),
        )
        .join(
            _read_current_engagements(spark, data_dir, "client_id", "doc_class"),
            "engagement_id",
            "left",
        )
        .groupBy("client_id", "doc_class", "month")
        .agg(*_sum_columns("n_files", "n_pages", "n_bytes"))
    )


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each engagement's pages (total, with predictions) and tables (total, with a grid, with a grid and OCR)."""
    has_grid = (
        F.least(grid.count_boxes("table row"), grid.count_boxes("table column")) > 0
    )
    ocr_tables = (
        read_table(spark, data_dir, "ocr_tokens")
        .select(*TABLE_KEY)
        .distinct()
        .withColumn("is_read", F.lit(True))
    )
    tables = (
        read_table(spark, data_dir, "structure_boxes")
        .groupBy(*TABLE_KEY)
        .agg(has_grid.alias("has_grid"))
        .join(ocr_tables, list(TABLE_KEY), "left")
    )
    pages = read_table(spark, data_dir, "image_files").filter(is_page())
    predictions = read_table(spark, data_dir, "page_predictions").filter(
        F.isnotnull("logits")
    )
    # Union the stages so that they can be combined in a single shuffle by page.
    stages = [
        pages.select("image_id", "engagement_id", F.lit(True).alias("is_page")),
        predictions.select("image_id", F.lit(True).alias("is_predicted")),
        tables,
    ]
    page_stats = (
        union_all(stages)
        .groupBy("image_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("engagement_id", "is_page", "is_predicted")
            ),
            F.count("has_grid").alias("n_tables"),
            F.count_if("has_grid").alias("n_gridded"),
            F.count_if(F.col("has_grid") & F.col("is_read")).alias("n_read"),
        )
    )
    return (
        page_stats.filter("is_page")
        .groupBy("engagement_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if("is_predicted").alias("n_predicted"),
            *_sum_columns("n_tables", "n_gridded", "n_read"),
        )
    )


def amounts_by_client(
    spark: SparkSession, data_dir: str, header: str = "Amount"
) -> DataFrame:
    """Compute each client's exact total of the ``header`` columns, and count cells that fail to parse as money."""
    measures = ("n_cells", "n_unreadable", "total")
    page_totals = (
        label_cells(spark, data_dir, only=header)
        .select("image_id", cell_text.parse_money(F.col("value")).alias("total"))
        .groupBy("image_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_if(F.isnull("total")).alias("n_unreadable"),
            *_sum_columns("total"),
        )
    )
    return (
        page_totals.join(read_table(spark, data_dir, "image_files"), "image_id", "left")
        .groupBy("engagement_id")
        .agg(*_sum_columns(*measures))
        .join(
            _read_current_engagements(spark, data_dir, "client_id"),
            "engagement_id",
            "left",
        )
        .groupBy("client_id")
        .agg(*_sum_columns(*measures))
        .withColumn("total", F.coalesce("total", F.lit(0)).cast("decimal(28,2)"))
    )


def profile_extracted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns by name across all tables: cell count, empty count, max length and approximate distinct count."""
    value = F.col("value")
    return (
        label_cells(spark, data_dir)
        .groupBy("header")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_if(value == "").alias("n_empty"),
            F.max(F.length(value)).alias("max_length"),
            F.hll_sketch_estimate(
                sketches.distinct_sketch(F.nullif(value, F.lit("")))
            ).alias("approx_values"),
        )
    )


def ocr_review_queue(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the ``count`` tables with the lowest mean OCR confidence per engagement, for manual review."""
    table_confidence = (
        read_table(spark, data_dir, "ocr_tokens")
        .filter(F.isnotnull("engagement_id") & (F.col("conf") >= 0))
        .select(*_TOKEN_KEY, "engagement_id", "conf")
        .distinct()
        .groupBy("engagement_id", *TABLE_KEY)
        .agg(F.count("*").alias("n_words"), F.avg("conf").alias("mean_conf"))
    )
    lowest_confidence = get_top_n_rows(
        table_confidence, ["engagement_id"], ["mean_conf", *TABLE_KEY], count
    )
    return lowest_confidence.select(
        "engagement_id", "place", *TABLE_KEY, "n_words", "mean_conf"
    )


def frequent_low_confidence_tokens(
    spark: SparkSession, data_dir: str, below: int = 60, one_in: int = 200
) -> DataFrame:
    """Return the texts that make up at least ``1 / one_in`` of the OCR tokens with confidence less than ``below``.

    Counts come from a sketch, so the frequency threshold is lowered by 25% to avoid false negatives.
    """
    low_confidence_tokens = (
        read_table(spark, data_dir, "ocr_tokens")
        .filter(F.col("conf").between(0, below - 1) & (F.col("text") != ""))
        .select(*_TOKEN_KEY, "text")
        .distinct()
    )
    return (
        low_confidence_tokens.agg(
            sketches.frequent_items(F.col("text"), one_in).alias("items"),
            F.count("*").alias("n_doubtful"),
        )
        .select(F.inline("items").alias("text", "approx_count"), "n_doubtful")
        .filter(F.col("approx_count") * one_in >= F.col("n_doubtful") * 0.75)
    )
