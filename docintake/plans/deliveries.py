"""Jobs that export results to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docintake.operators.deliveries import deliver_packages
from docintake.operators.skew import join_lookup, materialize_for_broadcast
from docintake.operators.versions import get_current_rows
from docintake.plans.pages import is_page
from docintake.plans.tables import rebuild_tables
from docintake.session import new_temp_path
from docintake.sources.exports import FileExport
from docintake.sources.tables import read_table


def deliver_client_packages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export one package of pages and CSV tables per client under ``folder``, then read back and list the files."""
    engagements = get_current_rows(
        read_table(spark, data_dir, "client_engagement"), "client_id"
    )
    client_lookup = materialize_for_broadcast(
        engagements.withColumnRenamed("id", "engagement_id")
    )
    scans = read_table(spark, data_dir, "image_files").filter(is_page())
    pages = join_lookup(
        scans, client_lookup, ["engagement_id"], "left", spread_by=["image_id"]
    )
    export = FileExport(spark, folder or new_temp_path(spark, "packages"))
    deliver_packages(pages, rebuild_tables(spark, data_dir), export)
    return export.read("stored_path").drop("content")
