"""Check that each job with a SQL equivalent returns the same rows as its reference query in DuckDB."""

import pytest

from docintake.plans import (
    clients,
    clients_sql,
    deliveries,
    deliveries_sql,
    images,
    images_sql,
    mail,
    mail_api,
    mail_api_sql,
    mail_sql,
    posts,
    posts_sql,
    reports,
    reports_sql,
    tables,
    tables_sql,
)
from tests.support.comparing import assert_matches_sql
from tests.support.messy import write_messy_tables
from tests.support.tables import read_stored_rows

JOBS = [
    (images.count_images_by_label, images_sql.LABEL_COUNTS),
    (tables.decode_detections, tables_sql.DECODED_DETECTIONS),
    (tables.index_bands, tables_sql.INDEXED_BANDS),
    (tables.dedupe_bands, tables_sql.DISTINCT_BANDS),
    (tables.cell_grid, tables_sql.CELL_GRID),
    (tables.locate_cells_on_page, tables_sql.CELLS_ON_PAGE),
    (tables.table_shape, tables_sql.TABLE_SHAPES),
    (tables.structure_threshold_sweep, tables_sql.THRESHOLD_SWEEP),
    (tables.assemble_cell_text, tables_sql.CELL_TEXTS),
    (tables.uniquify_headers, tables_sql.SUFFIXED_HEADERS),
    (tables.rebuild_tables, tables_sql.STRING_TABLES),
    (tables.label_cells, tables_sql.LABELLED_CELLS),
    (tables.promote_header, tables_sql.PROMOTED_TABLES),
    (tables.widen_tables, tables_sql.INVOICE_ROWS),
    (tables.header_layouts, tables_sql.HEADER_LAYOUTS),
    (tables.export_tables_csv, tables_sql.CSV_DOCUMENTS),
    (tables.triage_extracted_tables, tables_sql.TRIAGED_TABLES),
    (posts.preview_posts, posts_sql.FIRST_POSTS),
    (posts.tokenize_text, posts_sql.PADDED_TOKENS),
    (posts.score_sentiment, posts_sql.POST_SCORES),
    (posts.score_text_sources, posts_sql.SOURCE_SCORES),
    (posts.sentiment_by_file, posts_sql.FILE_LINE_COUNTS),
    (posts.most_negative_posts, posts_sql.MOST_NEGATIVE_TEXTS),
    (posts.hashtag_sentiment, posts_sql.HASHTAG_SCORES),
    (posts.evaluate_sentiment, posts_sql.FEED_EVALUATION),
    (mail_api.scan_mail_labels, mail_api_sql.CURRENT_LABELS),
    (mail_api.scan_mail_records, mail_api_sql.MESSAGE_RECORDS),
    (mail_api.flatten_record_parts, mail_api_sql.RECORD_PARTS),
    (mail_api.mail_api_failures, mail_api_sql.FAILED_CALLS),
    (mail_api.ingest_labelled_mail, mail_api_sql.INSURANCE_RECORDS),
    (mail_api.messages_with_all_labels, mail_api_sql.URGENT_INSURANCE_MESSAGES),
    (mail_api.mail_label_backlog, mail_api_sql.LABEL_BACKLOG),
    (clients.check_not_null, clients_sql.MISSING_VALUES),
    (clients.check_primary_key, clients_sql.KEY_VIOLATIONS),
    (clients.check_foreign_keys, clients_sql.BROKEN_FOREIGN_KEYS),
    (clients.check_parent_key, clients_sql.BROKEN_PARENT_KEYS),
    (clients.strict_load_gate, clients_sql.LOAD_VALIDATION_REPORT),
    (reports.engagement_directory, reports_sql.ENGAGEMENT_DIRECTORY),
    (reports.client_intake_volume, reports_sql.INTAKE_VOLUME),
    (reports.extraction_funnel, reports_sql.EXTRACTION_FUNNEL),
    (reports.amounts_by_client, reports_sql.CLIENT_AMOUNTS),
    (reports.ocr_review_queue, reports_sql.LOWEST_CONFIDENCE_TABLES),
    (mail.poll_inbox, mail_sql.POLL_DELIVERIES),
    (mail.mail_reply_threads, mail_sql.REPLY_THREADS),
    (clients.onboard_clients, clients_sql.ONBOARDED_ROWS),
    (clients.onboarding_rejects, clients_sql.REJECTED_ROWS),
    (clients.append_with_identity, clients_sql.APPENDED_ENGAGEMENTS),
    (clients.overwrite_keep_identity, clients_sql.OVERWRITTEN_ADDRESSES),
    (clients.upsert_clients, clients_sql.MERGED_CLIENTS),
    (clients.client_history, clients_sql.CLIENT_VERSIONS),
    (clients.insert_with_key_checks, clients_sql.CHECKED_INSERTS),
    (reports.client_hierarchy, reports_sql.CLIENT_ROOTS),
    (reports.client_group_rollup, reports_sql.GROUP_TOTALS),
    (images.count_images_by_day, images_sql.DAILY_COUNTS),
    (tables.resolve_spanning_cells, tables_sql.SPANNING_CELLS),
    (deliveries.deliver_client_packages, deliveries_sql.PACKAGE_MANIFEST),
    (clients.replace_referenced_table, clients_sql.REKEYED_ROWS),
    (clients.registry_statistics, clients_sql.COLUMN_STATISTICS),
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize(
        ("job", "sql"), jobs, ids=[job.__name__ for job, _ in jobs]
    )


@pytest.fixture(scope="module")
def messy_dir(spark, data_dir, tmp_path_factory):
    return write_messy_tables(
        tmp_path_factory.mktemp("messy"), read_stored_rows(data_dir, "model_tokens")
    )


@parametrize_jobs(JOBS)
def test_job_matches_sql_on_sample_data(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@parametrize_jobs(JOBS)
def test_job_matches_sql_on_messy_data_in_non_utc_session_without_auto_broadcast(
    spark, messy_dir, with_settings, job, sql
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    assert_matches_sql(job(spark, messy_dir), sql, messy_dir)
