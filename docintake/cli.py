"""CLI with one subcommand per intake workflow, plus ``job`` to run built-in jobs on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docintake.models import stored
from docintake.operators import extraction, onboarding, rekeying
from docintake.operators.arrow_stages import small_arrow_batches
from docintake.operators.frames import create_small_dataframe
from docintake.operators.images import catalog_images, find_missing_files
from docintake.operators.mail import ingest_attachments
from docintake.pixels.rasters import Margins
from docintake.plans import (
    clients,
    deliveries,
    images,
    mail,
    mail_api,
    pages,
    posts,
    pretrained,
    reports,
    tables,
)
from docintake.session import get_session
from docintake.settings import DEFAULTS, ExtractionSettings
from docintake.sources import descriptions
from docintake.sources.catalog import Catalog, Key
from docintake.sources.exports import FileExport
from docintake.sources.folders import read_folder
from docintake.sources.mail_export import read_mail_export
from docintake.sources.open_json import OpenJson
from docintake.sources.registry import TABLES, Registry
from docintake.streaming.announced import AnnouncedIngest
from docintake.streaming.fetches import FetchTracker
from docintake.streaming.images import IMAGE_PATTERN, ImageIngest
from docintake.streaming.running import stream_table


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs in :mod:`docintake.plans` that require only ``spark`` and ``data_dir``, keyed by name."""

    def is_job(func: Callable) -> bool:
        signature = inspect.signature(func)
        required_params = [
            name
            for name, param in signature.parameters.items()
            if param.default is param.empty
        ]
        return required_params == [
            "spark",
            "data_dir",
        ] and not func.__name__.startswith(("_", "read_"))

    modules = (
        images,
        pages,
        tables,
        posts,
        mail,
        mail_api,
        clients,
        reports,
        deliveries,
    )
    functions = (
        func
        for module in modules
        for _, func in inspect.getmembers(module, inspect.isfunction)
    )
    return {func.__name__: func for func in functions if is_job(func)}


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in job on a directory of intake tables."""
    return get_builtin_jobs()[args.name](spark, args.data_dir)


def _run_ingest(
    spark: SparkSession,
    ingest: ImageIngest | AnnouncedIngest,
    trigger_interval: str | None,
) -> None:
    if trigger_interval:
        with ingest.keep_running(spark, trigger_interval) as query:
            query.awaitTermination()
    else:
        ingest.run(spark)


def _ingest_images(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new images from a directory into a table and report its total row count."""
    ingest = ImageIngest(
        args.folder,
        args.table,
        args.checkpoint,
        args.pattern,
        catalog_images if args.sizes else None,
    )
    _run_ingest(spark, ingest, args.every)
    return ingest.read(spark).agg(F.count("*").alias("n_files"))


def _ingest_announced(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the images listed in new manifests into a table and report counts by outcome."""
    paths = args.manifests, args.folder, args.table, args.ledger, args.checkpoint
    batch_limits = {
        name: getattr(args, name)
        for name in ("manifests_per_batch", "manifest_bytes_per_batch")
    }
    ingest = AnnouncedIngest(
        *paths, args.pattern, catalog_images if args.sizes else None, **batch_limits
    )
    if args.sweep:
        ingest.sweep(spark, timedelta(minutes=args.settled_minutes))
    _run_ingest(spark, ingest, args.every)
    return ingest.outcomes(spark).groupBy("outcome").count()


def _load_json(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load JSON Lines files with any schema into a table and list every field path with its types and counts."""
    return OpenJson(spark, args.table).load(args.files).profile()


def _deliver_packages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a directory of pages and tables for each client."""
    return deliveries.deliver_client_packages(spark, args.data_dir, args.folder)


def _audit_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files of a published export that are missing, altered, unreadable or not in its manifest."""
    return (
        FileExport(spark, args.folder, args.manifest)
        .audit(args.path_column)
        .filter("status != 'intact'")
    )


def _track_fetches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Track mail fetches from a directory of Parquet files and list overdue messages."""
    tracker = FetchTracker(spark, args.path)
    tracker.run(stream_table(spark, args.fetches, "mail_fetches"))
    return tracker.ledger().filter("status = 'overdue' AND reported")


def _missing_images(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Explain why files in a listing (path, length, modification_time) are missing from an image table."""
    return find_missing_files(
        spark.read.parquet(args.listing), spark.read.parquet(args.table)
    )


def _extract_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract tables of strings from a directory of scanned pages."""
    settings = ExtractionSettings(
        table_threshold=args.table_threshold,
        structure_threshold=args.structure_threshold,
        table_growth=Margins(*args.growth),
        padding=Margins(*args.padding),
        blacklist=(
            pretrained.TESSERACT_SETTINGS if args.model_dir else DEFAULTS
        ).blacklist,
    )
    if args.model_dir:
        models = pretrained.table_models(args.model_dir)
    else:
        models = stored.load_table_models(
            spark.read.parquet(args.stand_ins), settings.padding
        )
    return extraction.extract_tables(
        read_folder(spark, args.folder).select("path", "content"), *models, settings
    )


def _score_sentiment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the sentiment of posts in JSON Lines files."""
    if args.model_dir:
        models = pretrained.load_text_models(args.model_dir)
    else:
        models = stored.load_sentiment_model(spark.read.parquet(args.stand_ins))
    return posts.score_files(spark, args.files, *models, strict=args.strict)


def _ingest_attachments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest attachments from exported inbox messages that are unread or from the given sender."""
    fetches_df = read_mail_export(spark, args.folder, args.manifest)
    return ingest_attachments(
        fetches_df, args.table, args.sender, F.col("filename").endswith(args.suffix)
    ).drop("payload")


def _labelled_mail(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Select the saved mail API records that have all of the given labels."""
    return mail_api.ingest_labelled_mail(
        spark, args.data_dir, args.labels, args.failures
    )


def _onboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the client registry from the staged feeds and report rejected records."""
    registry = Registry(spark, args.schema, args.location)
    feeds = clients.read_feeds(spark, args.data_dir)
    return (
        onboarding.validate_and_load(registry, feeds)
        if args.strict
        else onboarding.onboard_feeds(registry, feeds).rejected
    )


def _overwrite_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite a registry table from Parquet, remap the foreign keys that reference it, and count orphaned rows."""
    registry, [table] = Registry(spark, args.schema, args.location), (
        spec for spec in TABLES if spec.name == args.table
    )
    result = rekeying.overwrite_referenced(
        registry, table, spark.read.parquet(args.rows), args.order, strict=args.strict
    )
    orphan_counts = [
        (name, orphans_df.count(), result.accepted)
        for name, orphans_df in result.stranded.items()
    ]
    return create_small_dataframe(
        spark, orphan_counts, "table_name string, n_stranded bigint, accepted boolean"
    )


def _add_key(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a primary or foreign key constraint to a populated table, or list the rows that violate it."""
    constraint = Key(args.name, args.table, args.column, args.refers_to)
    return Catalog(spark, args.schema, args.location).add_key(constraint).violations


def _describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List a schema's tables or columns with their catalog statistics and key constraints."""
    catalog = Catalog(spark, args.schema, args.location)
    if args.analyze:
        catalog.keep_statistics()
    return (
        descriptions.column_statistics(catalog)
        if args.columns
        else descriptions.describe_tables(catalog)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docintake", description="Business-document intake on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    def add_model_arguments(subparser: argparse.ArgumentParser) -> None:
        model_group = subparser.add_mutually_exclusive_group(required=True)
        model_group.add_argument(
            "--model-dir", help="a folder with pretrained ONNX models"
        )
        model_group.add_argument(
            "--stand-ins",
            metavar="MODEL_TOKENS",
            help="a Parquet table with the stand-in models",
        )

    subparser = add_command("job", _job)
    subparser.add_argument(
        "name",
        choices=sorted(get_builtin_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    subparser.add_argument("data_dir")

    images_parser = add_command(
        "ingest-images", _ingest_images, "folder", "table", "checkpoint"
    )
    manifest_parser = add_command(
        "ingest-announced",
        _ingest_announced,
        "manifests",
        "folder",
        "table",
        "ledger",
        "checkpoint",
    )
    manifest_parser.add_argument("--manifests-per-batch", type=int, default=1)
    manifest_parser.add_argument(
        "--manifest-bytes-per-batch",
        type=int,
        help="a larger manifest takes several batches",
    )
    manifest_parser.add_argument(
        "--sweep",
        action="store_true",
        help="also list the tree for files that nobody announced",
    )
    manifest_parser.add_argument(
        "--settled-minutes",
        type=int,
        default=60,
        help="a sweep leaves younger files for later",
    )
    for subparser in (images_parser, manifest_parser):
        subparser.add_argument("--pattern", default=IMAGE_PATTERN)
        subparser.add_argument(
            "--sizes",
            action="store_true",
            help="also store each image's label and pixel size",
        )
        subparser.add_argument(
            "--every",
            help='keep running and look for files this often, such as "1 minute"',
        )

    add_command("load-json", _load_json, "table").add_argument("files", nargs="+")
    add_command("deliver-packages", _deliver_packages, "data_dir", "folder")
    add_command("track-fetches", _track_fetches, "fetches", "path")
    add_command("missing-images", _missing_images, "listing", "table")

    subparser = add_command("audit-export", _audit_export, "folder")
    subparser.add_argument(
        "--manifest",
        help="the manifest's folder, if it is not _manifest among the files",
    )
    subparser.add_argument("--path-column", default="stored_path")

    subparser = add_command("extract-tables", _extract_tables, "folder")
    add_model_arguments(subparser)
    subparser.add_argument(
        "--table-threshold", type=float, default=DEFAULTS.table_threshold
    )
    subparser.add_argument(
        "--structure-threshold", type=float, default=DEFAULTS.structure_threshold
    )
    for name, default in (
        ("--growth", DEFAULTS.table_growth),
        ("--padding", DEFAULTS.padding),
    ):
        subparser.add_argument(
            name, type=int, nargs=4, default=default, metavar=Margins._fields
        )

    subparser = add_command("score-sentiment", _score_sentiment)
    subparser.add_argument("files", nargs="+")
    add_model_arguments(subparser)
    subparser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )

    subparser = add_command(
        "ingest-attachments",
        _ingest_attachments,
        "folder",
        "manifest",
        "table",
        "sender",
    )
    subparser.add_argument("--suffix", default=".xml")

    subparser = add_command("labelled-mail", _labelled_mail, "data_dir")
    subparser.add_argument("labels", nargs="+")
    subparser.add_argument(
        "--failures", help="write the error and malformed responses to this new folder"
    )

    subparser = add_command("onboard", _onboard, "data_dir", "schema", "location")
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="load nothing unless every feed is flawless",
    )

    subparser = add_command("overwrite-table", _overwrite_table, "schema", "location")
    subparser.add_argument("table", choices=[table.name for table in TABLES])
    subparser.add_argument(
        "rows",
        help=f"their column {rekeying.REPLACES_COLUMN} holds the id that each succeeds",
    )
    subparser.add_argument(
        "--order",
        nargs="+",
        default=[rekeying.REPLACES_COLUMN],
        help="the columns by which new ids ascend",
    )
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="change nothing if any row would lose its target",
    )

    subparser = add_command(
        "add-key", _add_key, "schema", "location", "name", "table", "column"
    )
    subparser.add_argument(
        "--refers-to", help="the table whose id a foreign key names, or table.column"
    )

    subparser = add_command("describe", _describe, "schema", "location")
    subparser.add_argument(
        "--columns", action="store_true", help="one row per column instead of per table"
    )
    subparser.add_argument(
        "--analyze",
        action="store_true",
        help="gather statistics first, and after each later load",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    result_df = args.action(get_session(), args)
    with small_arrow_batches(result_df.sparkSession):
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
