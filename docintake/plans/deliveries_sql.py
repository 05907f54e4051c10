"""DuckDB reference SQL for cross-checking the jobs in :mod:`docintake.plans.deliveries`."""

from docintake.plans.clients_sql import current_rows_sql
from docintake.plans.tables_sql import CSV_DOCUMENTS

PACKAGE_MANIFEST = rf"""
WITH scans AS (
    SELECT image_id, client_id, path, content
    FROM image_files LEFT JOIN {current_rows_sql("client_engagement")} ON id = engagement_id WHERE starts_with(path, 'scans/')
), files AS (
    SELECT image_id, NULL::INT AS table_idx, client_id, content, regexp_extract(path, '\.[A-Za-z0-9]{{1,8}}$') AS suffix
    FROM scans
    UNION ALL SELECT image_id, table_idx, client_id, encode(csv), '.csv'
    FROM scans JOIN ({CSV_DOCUMENTS}) USING (image_id)
)
SELECT image_id, table_idx, client_id,
       concat(coalesce('client_' || client_id, 'unassigned'), '/', sha256(image_id::VARCHAR)[:2], '/page_', image_id,
              '-table_' || table_idx, '-', sha256(content)[:16], suffix) AS stored_path,
       octet_length(content) AS size, sha256(content) AS sha256
FROM files
"""
