"""Streaming table extraction from incoming files, with a ledger that records each file's outcome."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docintake.functions.paths import SCANS_FOLDER
from docintake.models.interfaces import CellReader, Detector
from docintake.operators.arrow_stages import small_arrow_batches
from docintake.operators.extraction import extract_tables
from docintake.operators.skew import join_lookup, filter_by_ids
from docintake.operators.string_tables import count_cells
from docintake.operators.versions import get_current_rows
from docintake.session import materialize
from docintake.settings import DEFAULTS, ExtractionSettings
from docintake.sources.stored import AppendTable
from docintake.streaming.running import run_batches

TABLES_CLASS = "TABLES"
_COUNT_COLUMNS = ("n_tables", "n_cells", "n_filled")


class Submissions:
    """Extracts tables from the scanned pages of engagements whose document class is ``TABLES``.

    ``tables`` and ``ledger`` are the two output paths, and ``checkpoint_path`` is the stream's checkpoint
    location. A batch is recorded in the ledger only after its tables are written. Replays are
    idempotent: they write only what is still missing.
    """

    def __init__(
        self, spark: SparkSession, tables: str, ledger: str, checkpoint_path: str
    ) -> None:
        self._tables = AppendTable(spark, tables)
        self._ledger = AppendTable(spark, ledger)
        self._progress = checkpoint_path

    def run(
        self,
        files: DataFrame,
        engagements: DataFrame,
        models: tuple[Detector, Detector, CellReader],
        settings: ExtractionSettings = DEFAULTS,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Process a stream of ``files``, routing them by a snapshot of ``engagements`` taken when the run starts."""
        current_engagements = get_current_rows(
            engagements, "client_id", "doc_class"
        ).withColumnRenamed("id", "engagement_id")
        engagement_lookup = materialize(
            current_engagements.withColumn("is_assigned", F.lit(True))
        )
        return run_batches(
            files,
            partial(self._process, engagement_lookup, models, settings),
            self._progress,
            trigger_interval,
        )

    def tables(self) -> DataFrame:
        """Return the extracted tables, each with its ``client_id``."""
        return self._tables.read()

    def ledger(self) -> DataFrame:
        """Return each file's client, document class, table and body cell counts, and ``outcome``.

        Outcomes, in order of precedence: ``unassigned``, ``other_class``, ``not_a_page``, ``undecodable``
        (with the reason in ``error``), ``no_tables`` and ``extracted``.
        """
        return self._ledger.read()

    def _process(
        self,
        engagement_lookup: DataFrame,
        models: tuple,
        settings: ExtractionSettings,
        files: DataFrame,
        batch_name: str,
    ) -> None:
        skip_reason = (
            F.when(F.isnull("is_assigned"), "unassigned")
            .when(~F.col("doc_class").eqNullSafe(TABLES_CLASS), "other_class")
            .when(~F.col("path").startswith(SCANS_FOLDER), "not_a_page")
        )
        # Join only the metadata columns to the engagements to avoid shuffling page content.
        file_metadata = materialize(files.select("image_id", "engagement_id", "path"))
        joined = join_lookup(
            file_metadata,
            engagement_lookup,
            ["engagement_id"],
            "left",
            spread_by=["image_id"],
        )
        routed = materialize(
            joined.select(
                "image_id", "client_id", "doc_class", skip_reason.alias("outcome")
            )
        )
        pages = filter_by_ids(
            files.select("image_id", "content"),
            routed.filter("outcome IS NULL").select("image_id"),
        )
        # A streaming query runs in its own session, so the config must be set on the batch's session.
        with small_arrow_batches(files.sparkSession):
            extracted = materialize(
                count_cells(extract_tables(pages, *models, settings))
            )

        clients = routed.select("image_id", "client_id")
        self._tables.load(
            extracted.filter("error IS NULL").drop("error").join(clients, "image_id"),
            batch_name,
        )
        page_stats = extracted.groupBy("image_id").agg(
            F.count("table_idx").alias("n_tables"),
            *(F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS[1:]),
            F.max("error").alias("error"),
        )
        extraction_outcome = F.when(F.isnotnull("error"), "undecodable").when(
            F.col("n_tables") > 0, "extracted"
        )
        outcomes = routed.join(page_stats, "image_id", "left").fillna(
            0, list(_COUNT_COLUMNS)
        )
        self._ledger.load(
            outcomes.withColumn(
                "outcome",
                F.coalesce("outcome", extraction_outcome.otherwise("no_tables")),
            ),
            batch_name,
        )
