"""Operators on DataFrames with encoded images in ``content``. Bad files set ``error`` instead of failing the job."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.functions.image_headers import parse_image_size
from docintake.operators.arrow_stages import expand_rows
from docintake.operators.frames import columns_except
from docintake.pixels import rasters
from docintake.pixels.cutouts import Cutout
from docintake.pixels.decoding import Decoder, Page
from docintake.pixels.rasters import ImageError
from docintake.session import write_and_read

# The longer side, in pixels, of the input to the table detector and to the structure model.
DETECTION_SIZE, STRUCTURE_SIZE = 800, 1000
# Image files are already compressed; compressing them again only adds overhead.
TABLE_COMPRESSION = "uncompressed"
RASTER_SCHEMA = "width int, height int, rgb_sha256 string, piece int, rgb binary"
_DECODED_SCHEMA = f"format string, mean_r double, mean_g double, mean_b double, {RASTER_SCHEMA}, error string"


def catalog_images(files: DataFrame, marker: str = paths.LABEL_MARKER) -> DataFrame:
    """Add ``label`` from ``path``, and ``width``, ``height`` and ``error`` from ``content``. Supports streaming."""
    label = paths.label_from_path(F.col("path"), marker).alias("label")
    return files.withColumn("_size", parse_image_size(F.col("content"))).select(
        *files.columns, label, "_size.*"
    )


def has_int_size(image: Cutout) -> bool:
    """Return whether the image dimensions fit in int32 columns. Only an implausibly large box exceeds this."""
    return max(image.width, image.height) <= np.iinfo(np.int32).max


def iter_raster_rows(
    image: Cutout, image_format: str, with_rgb: bool = True
) -> Iterator[tuple]:
    """Convert an image to rows of ``width``, ``height``, ``rgb_sha256``, ``piece`` and ``rgb``.

    ``rgb`` holds the scanlines from top to bottom, with R, G and B bytes per pixel. An image of over
    16 million pixels is split into chunks indexed by ``piece``; without ``with_rgb`` there is always one
    row. The digest covers the whole image and is null for JPEG, where the least significant bit differs
    between decoders. An image whose dimensions overflow int32 produces one row of nulls.
    """
    if not has_int_size(image):
        return iter([(None,) * 5])
    # A multi-chunk image is rendered twice, for the digest and for the rows, so it is never fully in memory.
    chunks = list(image.pieces()) if with_rgb and image.is_one_piece() else []
    metadata = (
        image.width,
        image.height,
        image.digest(chunks) if image_format == "png" else None,
    )
    return (
        (*metadata, *chunk)
        for chunk in enumerate((chunks or image.pieces()) if with_rgb else [None])
    )


def _iter_decoded_rows(page: Page, with_rgb: bool) -> Iterator[tuple]:
    image_format, image, error = page
    if error:
        return iter([(*[None] * 9, error)])
    sums = (
        rasters.distinct_channels(image.raster())
        .sum(axis=0, dtype=np.int64)
        .sum(axis=0)
    )
    means = np.resize(sums / (image.width * image.height), 3).tolist()
    return (
        (image_format, *means, *row, None)
        for row in iter_raster_rows(image, image_format, with_rgb)
    )


def decode_images(files: DataFrame, *, with_rgb: bool = True) -> DataFrame:
    """Replace ``content`` with ``format``, the channel means, the columns of :func:`iter_raster_rows` and ``error``."""
    decoder = Decoder()

    def decode_image(content: bytes | None):
        return _iter_decoded_rows(decoder.open(content), with_rgb)

    return expand_rows(
        files,
        decode_image,
        ["content"],
        _DECODED_SCHEMA,
        columns_except(files, "content"),
    )


def from_spark_images(images: DataFrame, *, with_rgb: bool = True) -> DataFrame:
    """Convert ``format`` and a gray, BGR or BGRA Spark ``image`` column to the schema of :func:`decode_images`."""

    def to_rgb(image_format: str, width: int, height: int, data: bytes):
        if width < 0:
            return _iter_decoded_rows(
                Page(None, Cutout(), "damaged, or of a kind that Spark cannot decode"),
                with_rgb,
            )
        channels = np.frombuffer(data, np.uint8).reshape(height, width, -1)[..., 2::-1]
        return _iter_decoded_rows(
            Page(image_format, Cutout.of(rasters.as_rgb(channels))), with_rgb
        )

    input_cols = ["format", "image.width", "image.height", "image.data"]
    return expand_rows(
        images, to_rgb, input_cols, _DECODED_SCHEMA, columns_except(images, "image")
    )


def prepare_images(
    files: DataFrame, size: int = DETECTION_SIZE, *, with_tensor: bool = True
) -> DataFrame:
    """Replace ``content`` with a normalised input tensor for a detection model, and its channel statistics.

    ``tensor`` holds little-endian float32 values of shape (3, ``out_height``, ``out_width``). It takes
    megabytes per page, so omit it when only the statistics are needed, as in drift monitoring.
    """
    decoder = Decoder()

    def prepare_image(content: bytes | None):
        try:
            raster = decoder(content)
        except ImageError as error:
            yield *[None] * 9, str(error)
            return
        width, height = rasters.compute_scaled_size(
            raster.shape[1], raster.shape[0], size
        )
        tensor = rasters.to_tensor(raster, width, height)
        means, stds = zip(*map(_mean_and_std, tensor))
        yield width, height, *means, *stds, (
            tensor.astype("<f4").tobytes() if with_tensor else None
        ), None

    schema = """out_width int, out_height int, mean_r double, mean_g double, mean_b double,
        std_r double, std_g double, std_b double, tensor binary, error string"""
    prepared = expand_rows(
        files, prepare_image, ["content"], schema, columns_except(files, "content")
    )
    return prepared if with_tensor else prepared.drop("tensor")


def _mean_and_std(plane: np.ndarray) -> tuple[float, float]:
    # Single precision is enough within a row; row sums are accumulated in double precision.
    mean = float(plane.sum(axis=1).sum(dtype=np.float64)) / plane.size
    centred = plane - mean
    return (
        mean,
        (
            float(np.einsum("ij,ij->i", centred, centred).sum(dtype=np.float64))
            / plane.size
        )
        ** 0.5,
    )


def store_image_table(files: DataFrame, table_path: str) -> DataFrame:
    """Write the ``files`` eligible for ingestion, with their labels, to a new ``table_path`` and read it back."""
    path = F.col("path")
    eligible = files.filter(paths.skip_reason(path, F.col("length")).isNull())
    df = eligible.select(
        path,
        "modification_time",
        "length",
        paths.label_from_path(path).alias("label"),
        "content",
    )
    return write_and_read(df, table_path, compression=TABLE_COMPRESSION)


def store_bucketed(files: DataFrame, table_name: str, n_buckets: int) -> DataFrame:
    """Save ``files`` as a new catalog table bucketed by ``image_id``, so later joins can read it without a shuffle."""
    writer = files.repartition(n_buckets, "image_id").write.option(
        "compression", TABLE_COMPRESSION
    )
    writer.bucketBy(n_buckets, "image_id").saveAsTable(table_name, format="parquet")
    return files.sparkSession.table(table_name)


def find_missing_files(
    listing: DataFrame, table: DataFrame, max_file_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the files in a directory ``listing`` that are missing from the image ``table``, with a ``reason``.

    ``pending`` files will be ingested by the next run. ``backdated`` flags files so much older than the
    table's latest file that a file stream with Spark's default ``maxFileAge`` would silently skip them.
    """
    latest_mtime = table.agg(F.max("modification_time")).scalar()
    age = F.unix_micros(latest_mtime) - F.unix_micros("modification_time")
    return listing.join(table, "path", "left_anti").select(
        "path",
        F.coalesce(
            paths.skip_reason(F.col("path"), F.col("length")), F.lit("pending")
        ).alias("reason"),
        F.coalesce(age > max_file_age // timedelta(microseconds=1), F.lit(False)).alias(
            "backdated"
        ),
    )
