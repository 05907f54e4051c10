"""Jobs over ``image_files``, the table that mirrors the landing folder with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.functions.text import utc_date
from docintake.operators import images, training
from docintake.operators.rejects import set_aside
from docintake.operators.skew import join_lookup, repartition_small_input
from docintake.operators.versions import get_current_rows
from docintake.pixels.rasters import UnsupportedImage
from docintake.session import new_temp_path
from docintake.sources.daily_images import DailyImages
from docintake.sources.tables import read_table

IMAGE_VIEW = "images"


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's class label and pixel dimensions, or the reason the dimensions are unavailable."""
    files = read_table(spark, data_dir, "image_files").select(
        "image_id", "path", "content"
    )
    return images.catalog_images(files).drop("content")


def count_images_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the image table, register it as the temp view ``images``, and count files and bytes per label in SQL."""
    image_table = images.store_image_table(
        read_table(spark, data_dir, "image_files"), new_temp_path(spark, "images")
    )
    image_table.createOrReplaceTempView(IMAGE_VIEW)
    return spark.sql(
        f"SELECT label, count(*) AS n_files, sum(length) AS n_bytes FROM {IMAGE_VIEW} GROUP BY label"
    )


def count_images_by_day(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write images to ``table`` by UTC arrival date, and return daily counts and sizes using only the file footers."""
    files = read_table(spark, data_dir, "image_files").filter(
        paths.skip_reason(F.col("path"), F.col("length")).isNull()
    )
    daily_images = DailyImages(spark, table or new_temp_path(spark, "daily-images"))
    daily_images.load(files.withColumn("day", utc_date(F.col("arrived_at"))))
    return daily_images.summary()


def _read_decoded_images(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    files = read_table(spark, data_dir, "image_files").select(
        "image_id", *columns, "content"
    )
    return images.decode_images(repartition_small_input(files), with_rgb=False)


def decode_images_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each file to RGB and return its format, dimensions, channel means and digest (all null on failure)."""
    metadata_columns = [
        "format",
        "width",
        "height",
        "mean_r",
        "mean_g",
        "mean_b",
        "rgb_sha256",
    ]
    return _read_decoded_images(spark, data_dir).select("image_id", *metadata_columns)


def undecodable_images(
    spark: SparkSession, data_dir: str, *, unsupported: str | None = None
) -> DataFrame:
    """Return corrupt files with the decode error and the engagement and client to ask for a new copy.

    Files that fail only because they require Pillow are not sender errors. They are counted separately and
    quarantined in the new folder ``unsupported``, which defaults to a path under the shared folder.
    """
    decode_results = _read_decoded_images(
        spark, data_dir, "path", "engagement_id"
    ).select("image_id", "path", "engagement_id", "error")
    unsupported_reason = F.when(
        F.col("error").startswith(UnsupportedImage.PREFIX), F.col("error")
    )
    corrupt_files = set_aside(
        decode_results.dropna(subset="error").withColumn("lack", unsupported_reason),
        unsupported,
        reason="lack",
    )
    lookup_specs = ("client_engagement", "engagement_id", "client_id"), (
        "client_entity",
        "client_id",
        "legal_name",
    )
    for table, join_key, column in lookup_specs:
        lookup = get_current_rows(
            read_table(spark, data_dir, table), column
        ).withColumnRenamed("id", join_key)
        corrupt_files = join_lookup(
            corrupt_files, lookup, [join_key], "left", spread_by=["image_id"]
        )
    return corrupt_files.select(
        "image_id", "path", "engagement_id", "error", "client_id", "legal_name"
    )


def classify_photos(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    *,
    rejects: str | None = None,
) -> DataFrame:
    """Train a classifier on the photos under ``photos/LABEL/`` and predict a label for every photo and upload.

    Undecodable files are quarantined in the new folder ``rejects``, which defaults to a path under the shared folder.
    """
    path = F.col("path")
    label = F.nullif(
        F.regexp_extract(path, rf"\A{paths.LABEL_MARKER}/([^/]+)/", 1), F.lit("")
    )
    files = read_table(spark, data_dir, "image_files").filter(
        path.startswith("photos/") | path.startswith("uploads/")
    )
    photo_features = (
        repartition_small_input(files)
        .select(
            "image_id",
            label.alias("label"),
            training.holdout_split(label, F.col("content")).alias("split"),
            training.extract_photo_features(F.col("content")).alias("photo"),
        )
        .select("image_id", "label", "split", "photo.*")
    )
    photos = set_aside(photo_features, rejects)
    is_train = F.col("split") == "train"
    if photos.filter(is_train).isEmpty():
        return photos.withColumn("predicted", F.lit(None).cast("string")).drop(
            "features"
        )
    model = training.train_photo_model(photos.filter(is_train))
    model.save(model_path or new_temp_path(spark, "photo-model"))
    return training.apply_photo_model(photos, model).drop("features")
