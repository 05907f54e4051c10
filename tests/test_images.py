"""Tests for the image table and photo classification, using synthetic files."""

import random
import re
import zlib
from datetime import timedelta

import numpy as np
import pytest

from docintake.models.ruled import InkRegionDetector
from docintake.operators import extraction, images
from docintake.pixels.decoding import read_image_size
from docintake.pixels.rasters import ImageError
from docintake.plans.images import classify_photos, image_catalog, undecodable_images
from docintake.sources.folders import read_rgb_images
from tests.support import pictures
from tests.support.comparing import assert_rows, get_physical_plan, collect_rows
from tests.support.streams import write_file
from tests.support.tables import at, make_df, make_image_file_row, write_tables

BLACK_PNG = pictures.encode_test_png(np.zeros((30, 40)))


def make_interlaced_png(level):
    """Build a 1x1 interlaced PNG. With one pixel, the data stays valid when the header's interlace flag is set."""
    png = pictures.encode_test_png(np.full((1, 1), level))
    header = png[12:28] + b"\1"
    return png[:12] + header + zlib.crc32(header).to_bytes(4, "big") + png[33:]


def test_catalog_derives_labels_from_path_and_supports_table_detection(spark):
    labels = {
        "photos/Rose/deep/a": "Rose",
        "old/photos/b.jpg": "b.jpg",
        "Photos/rose/c": "",
        "photos": "",
    }
    catalog_df = images.catalog_images(
        make_df(
            spark, "path string, content binary", [(path, BLACK_PNG) for path in labels]
        )
    )
    detections_df = extraction.detect_tables(catalog_df, InkRegionDetector()).select(
        "path", "label", "width", "xmax", "error"
    )
    assert_rows(
        detections_df, [(path, label, 40, 40.0, None) for path, label in labels.items()]
    )


def test_size_expressions_match_decoder_even_with_long_metadata(spark):
    def get_expected_size(content):
        try:
            return *read_image_size(content), None
        except ImageError as error:
            return None, None, str(error)

    photo = pictures.encode_test_jpeg(
        np.zeros((9, 300)), thumbnail=pictures.encode_test_jpeg(np.zeros((8, 8)))
    )
    rng = random.Random(0)
    metadata = [
        b"\xff\xe2\xff\xff".ljust(65_537, b"\xc0") * 40,
        b"\xff\xfe\0\2" * 30_000,
        b"\xff" * 999,
    ]
    padded = [photo[:2] + extra + photo[2:] for extra in metadata]
    assert set(map(get_expected_size, padded)) == {(300, 9, None)}
    # Generate deliberately truncated and corrupted files.
    corrupted = [
        original[:end]
        for original in (photo, BLACK_PNG)
        for end in range(len(original))
    ]
    for original in [pictures.encode_test_jpeg(np.zeros((8, 8))), BLACK_PNG] * 1500:
        idx = rng.randrange(min(len(original), 200))
        corrupted.append(
            original[:idx]
            + bytes([rng.choice(b"\0\2\x80\xc2\xc4\xda\xff")])
            + original[idx + 1 :]
        )
    rows = [
        (str(idx), content)
        for idx, content in enumerate([None, photo, BLACK_PNG, *padded, *corrupted])
    ]
    catalog_df = images.catalog_images(
        make_df(spark, "path string, content binary", rows)
    )
    assert_rows(
        catalog_df.drop("content", "label"),
        [(path, *get_expected_size(content)) for path, content in rows],
    )


def test_catalog_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(image_catalog(spark, data_dir)),
    )


def test_undecodable_images_excludes_files_that_only_need_another_decoder(
    spark, tmp_path
):
    files = [
        make_image_file_row(1, "a.png", make_interlaced_png(0)),
        make_image_file_row(2, "b.png", BLACK_PNG[:40]),
    ]
    data_dir = write_tables(tmp_path, image_files=files)
    assert collect_rows(undecodable_images(spark, data_dir), "image_id") == [(2,)]


def test_read_rgb_images_decodes_16_bit_grayscale_and_reports_truncated_file(
    spark, tmp_path
):
    jpeg = pictures.encode_test_jpeg(
        np.random.default_rng(0).integers(0, 256, (64, 64))
    )
    (tmp_path / "deep.png").write_bytes(
        pictures.encode_test_png(np.full((1, 2), 0xFF00), depth=16)
    )
    (tmp_path / "cut.jpg").write_bytes(jpeg[: len(jpeg) * 3 // 4])
    expected = [("cut.jpg", None, True), ("deep.png", b"\xff" * 6, False)]
    assert (
        collect_rows(
            read_rgb_images(spark, str(tmp_path)).selectExpr(
                "path", "rgb", "error IS NOT NULL"
            )
        )
        == expected
    )


def test_read_rgb_images_handles_colour_modes_and_special_filenames(spark, tmp_path):
    files = {
        "interlaced.png": (make_interlaced_png(9), [9, 9, 9]),
        "k=v/a+b 100%.jpg": (
            pictures.encode_test_png(np.array([[[1, 2, 3]]])),
            [1, 2, 3],
        ),
        "alpha.PNG": (pictures.encode_test_png(np.array([[[4, 5, 6, 7]]])), [4, 5, 6]),
        "gray alpha.png": (pictures.encode_test_png(np.array([[[100, 7]]])), [100] * 3),
        "bits.png": (
            pictures.encode_test_png(np.array([[0, 1]]), depth=1),
            [0] * 3 + [255] * 3,
        ),
    }
    for name, (content, _) in {
        **files,
        "_tmp/a.png": (BLACK_PNG, None),
        "empty.png": (b"", None),
    }.items():
        write_file(tmp_path / "in box", name, content)
    images_df = read_rgb_images(spark, f"{tmp_path}/in box").select(
        "path", "format", "rgb"
    )
    assert_rows(
        images_df, [(name, "png", bytes(rgb)) for name, (_, rgb) in files.items()]
    )


def test_missing_files_report_first_matching_reason(spark, tmp_path):
    week_before = at(3) - timedelta(days=7)
    rows = [
        make_image_file_row(1, "stored.jpg", b"x", modification_time=at(3)),
        make_image_file_row(2, "_tmp/a.png", b"", modification_time=at(3)),
        make_image_file_row(3, "a.JPG", b"", modification_time=at(4)),
        make_image_file_row(4, "a.jpg", b"", modification_time=week_before),
        make_image_file_row(
            5, "b.jpg", b"x", modification_time=week_before - timedelta(microseconds=1)
        ),
    ]
    files_df = make_df(spark, "image_files", rows)
    stored_df = images.store_image_table(
        files_df.where("image_id < 5"), f"{tmp_path}/[table]"
    )
    reasons = [
        ("_tmp/a.png", "hidden"),
        ("a.JPG", "suffix"),
        ("a.jpg", "empty"),
        ("b.jpg", "pending"),
    ]
    assert_rows(
        images.find_missing_files(files_df, stored_df),
        [(path, reason, path == "b.jpg") for path, reason in reasons],
    )
    assert set(
        collect_rows(
            images.find_missing_files(files_df, stored_df.limit(0)), "backdated"
        )
    ) == {(False,)}


@pytest.mark.parametrize(
    ("folder", "predicted"), [("photos/night/", "night"), ("photos/", None)]
)
def test_classify_photos_with_one_or_no_training_examples(
    spark, tmp_path, folder, predicted
):
    files = [
        (f"{folder}a.jpg", BLACK_PNG),
        ("uploads/b.jpg", pictures.encode_test_png(np.full((2, 2), 9))),
        ("uploads/c.jpg", b"?"),
    ]
    data_dir = write_tables(
        tmp_path,
        image_files=[make_image_file_row(idx, *file) for idx, file in enumerate(files)],
    )
    split = "train" if predicted else "unlabelled"
    expected = [(0, predicted, split, predicted), (1, None, "unlabelled", predicted)]
    assert collect_rows(classify_photos(spark, data_dir)) == expected


def test_classify_photos_meets_accuracy_threshold_on_test_split(spark, data_dir):
    photos = classify_photos(spark, data_dir).collect()
    assert {row.predicted for row in photos} <= {
        row.label for row in photos if row.split == "train"
    }
    assert (
        np.mean([row.predicted == row.label for row in photos if row.split == "test"])
        >= 0.8
    )
