"""Jobs over ``mail_fetches``: complete raw messages fetched from the mail servers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.functions.image_headers import parse_image_size
from docintake.functions.mail_headers import header_block
from docintake.functions.sketches import distinct_sketch
from docintake.models import stored
from docintake.operators import claims, extraction, images, mail, mime, string_tables
from docintake.operators.mail import MESSAGE_KEY
from docintake.operators.rejects import set_aside
from docintake.operators.skew import repartition_small_input
from docintake.plans.posts import score_with_stub_model
from docintake.session import new_temp_path, write_and_read
from docintake.sources.exports import FileExport
from docintake.sources.tables import read_table

WATCHED_SENDER = "broker@agency.example"
# Exclusive fetched_at cutoff for each scheduled poll; None includes all fetches.
POLL_TIMES = (
    datetime(2025, 2, 1, tzinfo=timezone.utc),
    datetime(2025, 3, 1, tzinfo=timezone.utc),
    None,
    None,
)
_PART_KEY = (*MESSAGE_KEY, "part_idx")


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_fetches")


def _size(content: str) -> Column:
    return F.octet_length(content).cast("bigint").alias("size")


def _digest(content: str) -> Column:
    return F.sha2(content, 256).alias("sha256")


def parse_mail_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sender, subject, date and reply headers of each fetch."""
    return mime.parse_headers(
        _read_fetches(spark, data_dir).select("fetch_id", *MESSAGE_KEY, "raw")
    ).drop("raw")


def explode_mime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per MIME part of each successful fetch, with the size and digest of its decoded payload."""
    parts = mime.explode_parts(
        repartition_small_input(
            mail.filter_successful_fetches(_read_fetches(spark, data_dir)).select(
                "fetch_id", "raw"
            )
        )
    )
    metadata_columns = [
        "fetch_id",
        "part_idx",
        "parent_idx",
        "content_type",
        "disposition",
        "filename",
    ]
    return parts.select(*metadata_columns, _size("payload"), _digest("payload"))


def poll_inbox(
    spark: SparkSession,
    data_dir: str,
    sender: str = WATCHED_SENDER,
    times: Sequence[datetime | None] = POLL_TIMES,
) -> DataFrame:
    """Replay scheduled polls for mail that is unseen or from ``sender``; report which poll delivered each message."""
    fetches = _read_fetches(spark, data_dir)
    table = new_temp_path(spark, "inbox")
    for cutoff in times:
        delivered = mail.poll_inbox(
            fetches.filter(F.col("fetched_at") < cutoff) if cutoff else fetches,
            table,
            sender,
        )
    return delivered.select(
        *MESSAGE_KEY, "poll_no", "fetch_id", "unseen", "from_sender"
    )


def ingest_mail_attachments(
    spark: SparkSession,
    data_dir: str,
    sender: str = WATCHED_SENDER,
    suffix: str = ".xml",
    table: str | None = None,
) -> DataFrame:
    """Ingest and list the attachments ending in ``suffix`` from inbox mail that is unseen or from ``sender``."""
    table = table or new_temp_path(spark, "attachments")
    attachments = mail.ingest_attachments(
        _read_fetches(spark, data_dir),
        table,
        sender,
        F.col("filename").endswith(suffix),
    )
    return attachments.select(
        *_PART_KEY, "filename", _size("payload"), _digest("payload")
    )


def load_mailed_claims(
    spark: SparkSession,
    data_dir: str,
    sender: str = WATCHED_SENDER,
    folder: str | None = None,
) -> DataFrame:
    """Write inbox XML attachments and their typed claim lines under ``folder``, and return the lines.

    An attachment that cannot be parsed as a claim is kept in the stored table with its payload and a failure reason.
    """
    folder = folder or new_temp_path(spark, "claims")
    is_xml = F.col("filename").endswith(".xml")
    attachments = mail.ingest_attachments(
        _read_fetches(spark, data_dir), f"{folder}/attachments", sender, is_xml
    )
    claim_lines = claims.load_claims(attachments, f"{folder}/lines")
    return claim_lines.select(
        *_PART_KEY, "line_idx", "status", "claim_no", "holder", "item", "amount"
    )


def export_attachment_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export named attachments and a manifest under ``folder``, then read the files back and return their metadata."""
    export = FileExport(spark, folder or new_temp_path(spark, "attachment-files"))
    named_attachments = mail.attachments(
        _read_fetches(spark, data_dir), F.col("filename").isNotNull()
    )
    mail.export_attachments(named_attachments, export.folder, export.manifest_folder)
    files = export.read("stored_path")
    return files.select(
        *_PART_KEY, "filename", "stored_path", _size("content"), _digest("content")
    )


def catalog_attachment_images(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write image attachments to a new image table and list them with their pixel dimensions."""
    table = table or new_temp_path(spark, "attachment-images")
    is_image = F.col("content_type").startswith("image/") | F.col("filename").rlike(
        r"(?i)\.(jpe?g|png)\z"
    )
    image_attachments = (
        mail.attachments(_read_fetches(spark, data_dir), is_image)
        .withColumn("header", parse_image_size(F.col("payload")))
        .select(
            *_PART_KEY,
            "filename",
            _size("payload"),
            "header.width",
            "header.height",
            "payload",
        )
    )
    return write_and_read(
        image_attachments, table, compression=images.TABLE_COMPRESSION
    ).drop("payload")


def extract_attachment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body cells of all tables in attachments named ``scan...``, using the stub models."""
    scans = mail.attachments(
        _read_fetches(spark, data_dir), F.col("filename").startswith("scan")
    )
    pages = repartition_small_input(
        scans.select(*_PART_KEY, F.col("payload").alias("content"))
    )
    tables = extraction.extract_tables(
        pages, *stored.load_table_models(read_table(spark, data_dir, "model_tokens"))
    )
    return string_tables.explode_body_cells(
        set_aside(tables), [*_PART_KEY, "table_idx"]
    )


def mail_body_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's sender and the sentiment scores of its plain-text body (null if it has none)."""
    bodies = mime.with_body_text(
        repartition_small_input(
            mail.filter_successful_fetches(_read_fetches(spark, data_dir))
        )
    ).select(
        *_PART_KEY,
        "fetch_id",
        mime.sender(header_block(F.col("raw"))).alias("sender"),
        "text",
    )
    scored = score_with_stub_model(mail.deduplicate_messages(bodies), data_dir)
    return scored.select(*MESSAGE_KEY, "sender", "part_idx", "negative", "positive")


def mail_reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a thread using its Message-ID and In-Reply-To headers."""
    return mail.assign_reply_threads(_read_fetches(spark, data_dir))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches and estimate distinct senders per mailbox, merging the HLL sketches for a ``*`` total row."""
    senders = _read_fetches(spark, data_dir).select(
        "mailbox", mime.sender(header_block(F.col("raw"))).alias("sender")
    )
    sketch = distinct_sketch("sender").alias("sketch")
    mailbox_stats = senders.groupBy("mailbox").agg(
        F.count("*").alias("n_fetches"), sketch
    )
    totals = mailbox_stats.agg(
        F.lit("*"), F.coalesce(F.sum("n_fetches"), F.lit(0)), F.hll_union_agg("sketch")
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_senders")
    return mailbox_stats.union(totals).select("mailbox", "n_fetches", estimate)
