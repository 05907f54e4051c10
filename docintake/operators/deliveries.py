"""Client delivery packages: one directory per client, containing scanned pages and their extracted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docintake.functions import paths
from docintake.operators.frames import union_all
from docintake.operators.grid import TABLE_KEY
from docintake.operators.string_tables import render_csv_files
from docintake.sources.exports import FileExport

_UNASSIGNED = "unassigned"


def deliver_packages(
    pages: DataFrame, tables: DataFrame, export: FileExport
) -> DataFrame:
    """Publish ``pages`` (``image_id``, ``client_id``, ``path``, ``content``) and their string ``tables`` as CSV.

    Returns the manifest: ``image_id``, ``table_idx`` (null for a page), ``client_id``, ``stored_path``,
    ``size`` and ``sha256``. Pages without a client go to the ``unassigned`` directory, and tables with no
    matching page are dropped.

    Rows are not partitioned by client, so all tasks write a package in parallel, whatever its size. Each file
    name includes a content hash, so a new delivery never modifies a file listed in the previous manifest.
    """
    suffix = F.regexp_extract("path", r"\.[A-Za-z0-9]{1,8}\z", 0).alias("suffix")
    csv_files = render_csv_files(tables).join(
        pages.select("image_id", "client_id"), "image_id"
    )
    files = union_all(
        [
            pages.select("image_id", "client_id", "content", suffix),
            csv_files.withColumn("suffix", F.lit(".csv")),
        ]
    )
    package_dir = F.coalesce(
        F.concat(F.lit("client_"), "client_id"), F.lit(_UNASSIGNED)
    )
    stem = F.concat_ws(
        "-",
        F.concat(F.lit("page_"), "image_id"),
        F.concat(F.lit("table_"), "table_idx"),
    )
    file_name = F.concat(
        stem, F.lit("-"), F.substring(F.sha2("content", 256), 1, 16), "suffix"
    )
    stored_path = F.concat_ws(
        "/", package_dir, paths.bucketed_path(file_name, by=F.col("image_id"))
    ).alias("stored_path")
    return export.publish(
        files.select(*TABLE_KEY, "client_id", stored_path, "content"), "stored_path"
    )
