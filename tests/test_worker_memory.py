"""Tests that a Python worker's peak memory does not grow with the number of pages in its partition."""

import hashlib
import tracemalloc

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from docintake.models.glyphs import GlyphReader
from docintake.models.ruled import InkRegionDetector, RuleLineStructureDetector
from docintake.operators.arrow_stages import (
    batched_udf,
    expand_rows,
    small_arrow_batches,
)
from docintake.plans import pages
from docintake.settings import DEFAULTS
from docintake.streaming.running import stream_table
from docintake.streaming.submissions import Submissions
from tests.support import pictures
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import at, make_df, make_image_file_row, write_tables

MB = 1 << 20
COLUMN, ROW = 1, 2
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The noise is too bright to be detected as ink and compresses poorly, so 100 pages total several megabytes.
NOISE_IMAGE = np.random.default_rng(0).integers(128, 256, (100, 200, 3), np.uint8)


@pytest.fixture
def image_ids(spark):
    return range(100 * spark.sparkContext.defaultParallelism)


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Return an accumulator that records the byte size of every ``mapInArrow`` input and output batch."""
    batch_sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def record_sizes(batches):
        for batch in batches:
            batch_sizes.add((batch.nbytes,))
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: record_sizes(func(record_sizes(batches))), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    return batch_sizes


def write_noisy_page_inputs(data_dir, image_ids, n_tables=1, **extra_tables):
    """Write input tables in which each page has ``n_tables`` full-page table detections."""
    content = pictures.encode_test_png(NOISE_IMAGE)
    files = [
        make_image_file_row(image_id, f"scans/{image_id}", content)
        for image_id in image_ids
    ]
    logits_and_boxes = [[9.0, 0.0, 0.0]] * n_tables, [[0.5, 0.5, 1.0, 1.0]] * n_tables
    predictions = [
        (image_id, 200, 100, *logits_and_boxes, at()) for image_id in image_ids
    ]
    return write_tables(
        data_dir, image_files=files, page_predictions=predictions, **extra_tables
    )


def digest(raster):
    return hashlib.sha256(raster.tobytes()).hexdigest()


def test_table_cropping_limits_arrow_batch_size(
    spark, tmp_path, image_ids, batch_bytes
):
    crops_df = pages.crop_tables_with_margin(
        spark, write_noisy_page_inputs(tmp_path, image_ids)
    )
    expected_crop = (
        0,
        206,
        106,
        206 * 106 - 200 * 100,
        digest(np.pad(NOISE_IMAGE, ((3, 3), (3, 3), (0, 0)))),
    )
    assert_rows(crops_df, [(image_id, *expected_crop) for image_id in image_ids])
    assert max(batch_bytes.value) < 2 * MB
    assert MAX_BATCH_BYTES_KEY not in spark.conf.getAll


def check_cell_crops(spark, data_dir, image_ids, n_tables, n_rows):
    """Crop single-column tables with ``n_rows`` rows, each two pixels high, and verify every cell."""
    table_keys = [
        (image_id, table_idx) for image_id in image_ids for table_idx in range(n_tables)
    ]
    row_bands = [
        (ROW, 0.9, 50, 50 + 2 * row, 250, 52 + 2 * row) for row in range(n_rows)
    ]
    bands = list(enumerate([(COLUMN, 0.9, 50, 50, 250, 150), *row_bands]))
    boxes = [(*key, det_idx, *band) for key in table_keys for det_idx, band in bands]
    crops_df = pages.crop_cells(
        spark,
        write_noisy_page_inputs(data_dir, image_ids, n_tables, structure_boxes=boxes),
    )
    expected_cells = [
        (row, 0, 200, 2, 0, digest(NOISE_IMAGE[2 * row : 2 * row + 2]))
        for row in range(n_rows)
    ]
    assert_rows(
        crops_df, [(*key, *cell) for key in table_keys for cell in expected_cells]
    )


def test_cell_cropping_limits_arrow_batch_size(spark, tmp_path, image_ids, batch_bytes):
    check_cell_crops(spark, tmp_path, image_ids, n_tables=1, n_rows=2)
    assert max(batch_bytes.value) < 2 * MB


def test_bands_repeated_per_table_on_dense_page_are_split_across_output_batches(
    spark, tmp_path, batch_bytes
):
    check_cell_crops(spark, tmp_path, [1], n_tables=100, n_rows=50)
    assert max(batch_bytes.value) < 9 * MB


def test_submission_extraction_limits_arrow_batch_size(spark, tmp_path, batch_bytes):
    font = pictures.make_random_font("ab")
    page = NOISE_IMAGE[..., 0].copy()
    pictures.draw_table(page, 1, 1, [["a", "b"], ["ab", ""]], font)
    content = pictures.encode_test_png(page)
    models = (
        InkRegionDetector(),
        RuleLineStructureDetector(DEFAULTS.padding),
        GlyphReader(font),
    )
    files = [
        make_image_file_row(image_id, f"scans/{image_id}", content, engagement_id=1)
        for image_id in range(300)
    ]
    make_df(spark, "image_files", files).coalesce(1).write.parquet(f"{tmp_path}/feed")
    engagements_df = make_df(
        spark, "client_engagement", [(0, 1, "name", 70, None, "TABLES")]
    )

    submissions = Submissions(
        spark, f"{tmp_path}/tables", f"{tmp_path}/ledger", f"{tmp_path}/progress"
    )
    submissions.run(
        stream_table(spark, f"{tmp_path}/feed", "image_files"), engagements_df, models
    )
    assert_rows(
        submissions.ledger(),
        [
            (image_id, 70, "TABLES", "extracted", 1, 2, 1, None)
            for image_id in range(300)
        ],
    )
    assert max(batch_bytes.value) < 2 * MB


def test_small_arrow_batches_preserves_configured_batch_size(spark, with_settings):
    with_settings({MAX_BATCH_BYTES_KEY: "32m"})
    with small_arrow_batches(spark):
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_large_batch_is_converted_to_python_objects_incrementally(spark, with_settings):
    def measure_memory(row_id, content):
        if row_id == 3999:
            tracemalloc.start()
        if row_id == 4000:
            allocated_bytes, _ = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            yield (allocated_bytes,)

    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4000"})
    df = spark.range(8000, numPartitions=1)
    [(allocated_bytes,)] = collect_rows(
        expand_rows(df, measure_memory, ["id", F.lit(bytes(4000))], "held bigint", [])
    )
    assert allocated_bytes < 1.5 * 4000 * 4000


@pytest.mark.parametrize("rows_per_batch", [1, 3, 4, 7])
def test_model_batch_size_is_independent_of_arrow_batch_size(
    spark, with_settings, rows_per_batch
):
    def expand_with_batch_ids(ids):
        return [[(ids,)]] * len(ids)

    def repeat_batch_ids(ids, *other_columns):
        return [ids] * len(ids)

    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    df = spark.range(10, numPartitions=1)
    batch_ids_udf = batched_udf(repeat_batch_ids, "array<bigint>", 4)
    expected = [
        (row_id, batch)
        for batch in ([0, 1, 2, 3], [4, 5, 6, 7], [8, 9])
        for row_id in batch
    ]
    assert (
        collect_rows(
            expand_rows(
                df, expand_with_batch_ids, ["id"], "ids array<bigint>", ["id"], 4
            )
        )
        == expected
    )
    assert collect_rows(df.select("id", batch_ids_udf("id"))) == expected
    assert collect_rows(df.select("id", batch_ids_udf("id", -F.col("id")))) == expected
