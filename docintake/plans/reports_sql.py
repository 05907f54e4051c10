"""DuckDB reference queries for cross-checking the exact (non-approximate) jobs in :mod:`docintake.plans.reports`."""

from docintake.plans.clients_sql import current_rows_sql
from docintake.plans.tables_sql import LABELLED_CELLS

ENGAGEMENT_DIRECTORY = f"""
SELECT e.id AS engagement_id, e.name, doc_class, client_id, legal_name, setup_complete, city,
       three_digit_country_code AS country_code
FROM {current_rows_sql("client_engagement")} e
LEFT JOIN {current_rows_sql("client_entity")} c ON c.id = client_id
LEFT JOIN {current_rows_sql("client_address")} a ON a.id = address_id
LEFT JOIN ref_country ON ref_country.id = country_id
"""

CLIENT_ROOTS = f"""
WITH RECURSIVE clients AS (SELECT id, nullif(parent_id, -1) AS parent FROM {current_rows_sql("client_entity")}),
below(id, status, root_id, depth) AS (
    SELECT id, CASE WHEN parent IS NULL THEN 'rooted' ELSE 'orphaned' END, CASE WHEN parent IS NULL THEN id END,
           CASE WHEN parent IS NULL THEN 0 END
    FROM clients WHERE parent IS NULL OR parent NOT IN (SELECT id FROM clients)
    UNION ALL
    SELECT clients.id, status, root_id, depth + 1 FROM below JOIN clients ON parent = below.id
)
SELECT id AS client_id, coalesce(status, 'cyclic') AS status, root_id, depth FROM clients LEFT JOIN below USING (id)
"""

GROUP_TOTALS = f"""
WITH RECURSIVE clients AS (SELECT id, nullif(parent_id, -1) AS parent FROM {current_rows_sql("client_entity")}),
members(head, member) AS (
    SELECT id, id FROM clients UNION SELECT head, id FROM members JOIN clients ON parent = member
)
SELECT head AS client_id, count(DISTINCT member) AS n_clients, count(DISTINCT e.id) AS n_engagements,
       count(image_id) AS n_files
FROM members LEFT JOIN {current_rows_sql("client_engagement")} e ON e.client_id = member
LEFT JOIN image_files ON engagement_id = e.id GROUP BY head
"""

INTAKE_VOLUME = f"""
SELECT client_id, doc_class, date_trunc('month', timezone('UTC', arrived_at))::DATE AS month, count(*) AS n_files,
       count(*) FILTER (starts_with(path, 'scans/')) AS n_pages, sum(length)::BIGINT AS n_bytes
FROM image_files LEFT JOIN {current_rows_sql("client_engagement")} ON id = engagement_id GROUP BY ALL
"""

EXTRACTION_FUNNEL = """
WITH found AS (
    SELECT image_id, table_idx,
           bool_or(label_id = 1 AND score > 0.6) AND bool_or(label_id = 2 AND score > 0.6) AS has_grid
    FROM structure_boxes GROUP BY ALL
)
SELECT engagement_id, count(DISTINCT image_id) AS n_pages,
       count(DISTINCT image_id) FILTER (image_id IN (SELECT image_id FROM page_predictions WHERE logits IS NOT NULL))
           AS n_predicted,
       count(table_idx) AS n_tables, count(*) FILTER (has_grid) AS n_gridded,
       count(*) FILTER (has_grid AND (image_id, table_idx) IN (SELECT image_id, table_idx FROM ocr_tokens)) AS n_read
FROM image_files LEFT JOIN found USING (image_id) WHERE starts_with(path, 'scans/') GROUP BY engagement_id
"""

CLIENT_AMOUNTS = rf"""
WITH amounts AS (
    SELECT image_id, CASE
        WHEN regexp_full_match(bare, '-?[0-9]{{1,12}}\.[0-9][0-9]') THEN bare::DECIMAL(18, 2)
        WHEN regexp_full_match(bare, '\([0-9]{{1,12}}\.[0-9][0-9]\)') THEN -bare[2:-2]::DECIMAL(18, 2)
    END AS amount
    FROM (SELECT *, regexp_replace(value, '[$,]', '', 'g') AS bare FROM ({LABELLED_CELLS}) WHERE header = 'Amount')
)
SELECT client_id, count(*) AS n_cells, count(*) - count(amount) AS n_unreadable,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
FROM amounts LEFT JOIN image_files USING (image_id) LEFT JOIN {current_rows_sql("client_engagement")} ON id = engagement_id
GROUP BY client_id
"""

LOWEST_CONFIDENCE_TABLES = """
SELECT engagement_id,
       row_number() OVER (PARTITION BY engagement_id ORDER BY sum(conf) / count(*), image_id, table_idx)::INT AS place,
       image_id, table_idx, count(*) AS n_words, sum(conf) / count(*) AS mean_conf
FROM (SELECT DISTINCT * FROM ocr_tokens) WHERE engagement_id IS NOT NULL AND conf >= 0
GROUP BY engagement_id, image_id, table_idx QUALIFY place <= 3
"""
