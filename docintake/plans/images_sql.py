"""DuckDB reference SQL for cross-checking the jobs in :mod:`docintake.plans.images` that need no image decoding."""

VISIBLE_FILES = """
SELECT *, regexp_extract(path, 'photos/([^/]+)', 1) AS label, regexp_extract(path, '[^/]*$') AS file_name
FROM image_files WHERE length > 0 AND NOT regexp_matches(path, '(^|/)[_.]')
"""

ELIGIBLE_FILES = f"SELECT * FROM ({VISIBLE_FILES}) WHERE ends_with(path, '.jpg')"

LABEL_COUNTS = f"SELECT label, count(*) AS n_files, sum(length)::BIGINT AS n_bytes FROM ({ELIGIBLE_FILES}) GROUP BY 1"

DAILY_COUNTS = f"""
SELECT timezone('UTC', arrived_at)::DATE AS day, count(*) AS n_files, min(length) AS min_length,
       max(length) AS max_length
FROM ({ELIGIBLE_FILES}) GROUP BY 1
"""
