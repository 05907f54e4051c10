"""DuckDB reference queries that cross-check the jobs in :mod:`docintake.plans.tables` using plain joins and windows."""

_WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_noise_sql(text_expr: str) -> str:
    return rf"""regexp_replace({text_expr}, '[''"\[\]{{}}|]', '', 'g')"""


def _letter_suffix_sql(ordinal_expr: str) -> str:
    template = "CASE WHEN {nth} >= {first} THEN chr((97 + ({nth} - {first}) // {weight} % 26)::INT) ELSE '' END"
    positions = ((18279, 17576), (703, 676), (27, 26), (1, 1))
    return " || ".join(
        template.format(nth=ordinal_expr, first=first, weight=weight)
        for first, weight in positions
    )


DECODED_DETECTIONS = """
WITH slots AS (
    SELECT image_id, width, height, generate_subscripts(logits, 1) - 1 AS det_idx,
           unnest(logits)::DOUBLE[] AS logit, unnest(boxes)::DOUBLE[] AS box
    FROM (SELECT DISTINCT * FROM page_predictions WHERE logits IS NOT NULL AND boxes IS NOT NULL)
), scored AS (
    SELECT *, exp(greatest(logit[1], logit[2]) - list_max(logit))
              / list_sum([exp(x - list_max(logit)) FOR x IN logit]) AS score
    FROM slots
)
SELECT image_id, (row_number() OVER (PARTITION BY image_id ORDER BY det_idx) - 1)::INT AS table_idx,
       det_idx::INT AS det_idx, CASE WHEN logit[1] >= logit[2] THEN 'table' ELSE 'table rotated' END AS label, score,
       (box[1] - box[3] / 2) * width AS xmin, (box[2] - box[4] / 2) * height AS ymin,
       (box[1] + box[3] / 2) * width AS xmax, (box[2] + box[4] / 2) * height AS ymax
FROM scored WHERE score > 0.7
"""

_BANDS = """
SELECT *,
       (row_number() OVER (kind ORDER BY CASE label_id WHEN 2 THEN ymin ELSE xmin END, det_idx) - 1)::INT AS band_idx,
       count(*) OVER kind AS n_bands
FROM (SELECT DISTINCT * FROM structure_boxes WHERE score > 0.6 AND label_id IN (1, 2))
WINDOW kind AS (PARTITION BY image_id, table_idx, label_id)
"""

INDEXED_BANDS = f"""
SELECT image_id, table_idx, det_idx, CASE label_id WHEN 2 THEN 'table row' ELSE 'table column' END AS label,
       band_idx, band_idx = 0 AS is_first, band_idx = n_bands - 1 AS is_last,
       xmin, ymin - 3 AS ymin, xmax, ymax + 3 AS ymax
FROM ({_BANDS})
"""

DISTINCT_BANDS = f"""
WITH RECURSIVE bands AS (
    SELECT *, CASE label_id WHEN 2 THEN ymin ELSE xmax END AS coordinate,
           CASE label_id WHEN 2 THEN ymin < ymax ELSE xmin < xmax END AS is_sound
    FROM ({_BANDS})
), walk(image_id, table_idx, label_id, step, det_idx, is_kept, last_kept) AS (
    SELECT DISTINCT image_id, table_idx, label_id, 0, -1, false, 0::DOUBLE FROM bands
    UNION ALL
    SELECT image_id, table_idx, label_id, step + 1, bands.det_idx,
           is_sound AND abs(last_kept - coordinate) > 5 + 0.00001 * abs(coordinate) AS keeps,
           CASE WHEN keeps THEN coordinate ELSE last_kept END
    FROM walk JOIN bands USING (image_id, table_idx, label_id) WHERE band_idx = step
)
SELECT image_id, table_idx, det_idx, CASE label_id WHEN 2 THEN 'row' ELSE 'column' END AS kind,
       (row_number() OVER (PARTITION BY image_id, table_idx, label_id ORDER BY step) - 1)::INT AS band_idx,
       last_kept AS coordinate
FROM walk WHERE is_kept
"""

_CELLS = f"""
SELECT image_id, table_idx, r.band_idx AS row_idx, c.band_idx AS col_idx,
       round_even(r.xmin, 0)::INT AS band_left, round_even(r.ymin, 0)::INT AS band_top,
       round_even(r.xmax, 0)::INT - band_left AS width, round_even(r.ymax, 0)::INT - band_top AS height,
       CASE WHEN c.band_idx = 0 THEN 0 ELSE round_even(c.xmin - 60, 0)::INT END AS x0,
       CASE WHEN c.band_idx = c.n_bands - 1 THEN width ELSE round_even(c.xmax - 50, 0)::INT END AS x1,
       x1 <= x0 OR width <= 0 OR height <= 0 AS is_empty
FROM ({_BANDS}) r JOIN ({_BANDS}) c USING (image_id, table_idx) WHERE r.label_id = 2 AND c.label_id = 1
"""

CELL_GRID = f"SELECT image_id, table_idx, row_idx, col_idx, x0, x1, height, is_empty FROM ({_CELLS})"

CELLS_ON_PAGE = f"""
SELECT image_id, table_idx, row_idx, col_idx, x + x0 AS xmin, y AS ymin, x + x1 AS xmax, y + height AS ymax
FROM (
    SELECT cells.*, round_even(xmin, 0)::INT + band_left - 50 AS x, round_even(ymin, 0)::INT + band_top - 50 AS y
    FROM ({_CELLS}) cells JOIN ({DECODED_DETECTIONS}) USING (image_id, table_idx) WHERE NOT is_empty
)
"""

TABLE_SHAPES = """
SELECT image_id, table_idx,
       count(*) FILTER (label_id = 1 AND score > 0.6)::INT AS n_cols,
       greatest(count(*) FILTER (label_id = 2 AND score > 0.6) - 1, 0)::INT AS n_rows,
       count(*) FILTER (label_id = 3 AND score > 0.6)::INT AS n_header_boxes,
       count(*) FILTER (label_id = 4 AND score > 0.6)::INT AS n_projected_headers,
       count(*) FILTER (label_id = 5 AND score > 0.6)::INT AS n_spanning_cells
FROM (SELECT DISTINCT * FROM structure_boxes) GROUP BY ALL
"""

THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT {percent} AS threshold_pct, count(*) FILTER (r > 0 AND c > 0) AS n_tables,
           coalesce(sum(r * c), 0)::BIGINT AS n_cells, count(*) FILTER (r <> usual_r OR c <> usual_c) AS n_changed
    FROM (
        SELECT count(*) FILTER (label_id = 2 AND score > 0.{percent}) AS r,
               count(*) FILTER (label_id = 1 AND score > 0.{percent}) AS c,
               count(*) FILTER (label_id = 2 AND score > 0.6) AS usual_r,
               count(*) FILTER (label_id = 1 AND score > 0.6) AS usual_c
        FROM (SELECT DISTINCT * FROM structure_boxes) GROUP BY image_id, table_idx
    )
    """ for percent in (50, 60, 70, 80, 90))

JOINED_TOKENS = f"""
SELECT image_id, table_idx, row_idx, col_idx,
       regexp_replace(
           string_agg(coalesce(text, ''), ' ' ORDER BY token_idx), '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g'
       ) AS text,
       count(*)::INT AS n_tokens, max(read_at) AS last_read_at
FROM (SELECT DISTINCT * FROM ocr_tokens) GROUP BY image_id, table_idx, row_idx, col_idx
"""

CELL_TEXTS = f"""
SELECT image_id, table_idx, row_idx, col_idx, text,
       CASE WHEN row_idx = 0 THEN text ELSE {_strip_noise_sql("text")} END AS clean_text, n_tokens
FROM ({JOINED_TOKENS})
"""


def _suffix_duplicates_sql(cells_query: str) -> str:
    return f"""
    SELECT *, CASE WHEN total = 1 THEN text ELSE text || ' ' || {_letter_suffix_sql("nth")} END AS lettered,
           CASE WHEN total = 1 THEN text ELSE text || nth END AS numbered
    FROM (
        SELECT *, row_number() OVER (alike ORDER BY col_idx) AS nth, count(*) OVER alike AS total
        FROM ({cells_query}) WINDOW alike AS (PARTITION BY image_id, table_idx, row_idx, text)
    )
    """


SUFFIXED_HEADERS = f"""
SELECT image_id, table_idx, col_idx, text AS header, lettered, numbered,
       count(*) OVER (PARTITION BY image_id, table_idx, lower(lettered)) > 1 AS collides
FROM ({_suffix_duplicates_sql(JOINED_TOKENS)}) WHERE row_idx = 0
"""

_GRID_SIZES = """
SELECT image_id, table_idx, count(*) FILTER (label_id = 1 AND score > 0.6)::INT AS n_cols,
       count(*) FILTER (label_id = 2 AND score > 0.6)::INT AS n_bands
FROM (SELECT DISTINCT * FROM structure_boxes) GROUP BY ALL
"""

_GRID_ROWS = f"SELECT *, unnest(range(n_bands))::INT AS row_idx FROM ({_GRID_SIZES})"

_GRID_CELLS = _suffix_duplicates_sql(f"""
SELECT image_id, table_idx, row_idx, col_idx, coalesce(text, '') AS text
FROM (SELECT *, unnest(range(n_cols))::INT AS col_idx FROM ({_GRID_ROWS}))
LEFT JOIN ({JOINED_TOKENS}) USING (image_id, table_idx, row_idx, col_idx)
""")

_ROW_LISTS = f"""
SELECT image_id, table_idx, row_idx, coalesce(names, []) AS names, coalesce(cleaned, []) AS cleaned,
       coalesce(is_weak, false) AS is_weak
FROM ({_GRID_ROWS}) LEFT JOIN (
    SELECT image_id, table_idx, row_idx, list(lettered ORDER BY col_idx) AS names,
           list({_strip_noise_sql("text")} ORDER BY col_idx) AS cleaned,
           bool_and(text = '') OR median(length(lettered)) < 6 AS is_weak
    FROM ({_GRID_CELLS}) GROUP BY ALL
) USING (image_id, table_idx, row_idx)
"""

_TABLE_LISTS = f"""
SELECT image_id, table_idx, n_cols, n_bands, names, coalesce(cleaned, []) AS cleaned,
       n_bands > 1 AND has_weak_header AS promoted
FROM ({_GRID_SIZES}) LEFT JOIN (
    SELECT image_id, table_idx, list(names ORDER BY row_idx) AS names, list(cleaned ORDER BY row_idx) AS cleaned,
           bool_or(row_idx = 0 AND is_weak) AS has_weak_header
    FROM ({_ROW_LISTS}) GROUP BY ALL
) USING (image_id, table_idx)
"""

STRING_TABLES = f"""
SELECT image_id, table_idx, n_cols, greatest(n_bands - 1, 0) AS n_rows, coalesce(names[1], []) AS headers,
       cleaned[2:] AS body_rows
FROM ({_TABLE_LISTS})
"""

PROMOTED_TABLES = f"""
SELECT image_id, table_idx, promoted, greatest(n_bands - 1 - promoted::INT, 0) AS n_rows,
       coalesce(names[1 + promoted::INT], []) AS headers, cleaned[2 + promoted::INT:] AS body_rows
FROM ({_TABLE_LISTS})
"""

LABELLED_CELLS = f"""
WITH cells AS ({_GRID_CELLS})
SELECT image_id, table_idx, body.row_idx, col_idx, top.lettered AS header, {_strip_noise_sql("body.text")} AS value
FROM cells body JOIN cells top USING (image_id, table_idx, col_idx) WHERE body.row_idx > 0 AND top.row_idx = 0
"""

INVOICE_ROWS = f"""
SELECT image_id, table_idx, row_idx, cells[1] AS item, cells[2] AS qty, cells[3] AS unit_price, cells[4] AS amount
FROM (
    SELECT image_id, table_idx, generate_subscripts(body_rows, 1)::INT AS row_idx, unnest(body_rows) AS cells
    FROM ({STRING_TABLES}) WHERE headers = ['Item', 'Qty', 'Unit price', 'Amount']
)
"""

HEADER_LAYOUTS = f"""
SELECT headers, count(*) AS n_tables, count(DISTINCT image_id) AS n_pages, sum(n_rows)::BIGINT AS n_body_rows
FROM ({STRING_TABLES}) WHERE len(headers) > 0 GROUP BY headers
"""

CSV_DOCUMENTS = rf"""
SELECT image_id, table_idx, string_agg(
    CASE WHEN place = 1 THEN '' ELSE (place - 2)::VARCHAR END || ',' || array_to_string(
        [CASE WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END FOR x IN fields],
        ','
    ) || chr(10),
    '' ORDER BY place
) AS csv
FROM (
    SELECT image_id, table_idx, generate_subscripts(lines, 1) AS place, unnest(lines) AS fields
    FROM (SELECT *, [headers] || body_rows AS lines FROM ({STRING_TABLES}) WHERE len(headers) > 0)
) GROUP BY ALL
"""

TRIAGED_TABLES = f"""
WITH named AS (
    SELECT DISTINCT image_id, table_idx, [
        'table', 'table column', 'table row', 'table column header', 'table projected row header', 'table spanning cell'
    ][label_id + 1] AS name
    FROM structure_boxes WHERE score > 0.6 AND label_id BETWEEN 0 AND 5
), cells AS (
    SELECT image_id, table_idx, count(*) AS total, count(*) FILTER (value <> '') AS filled
    FROM ({LABELLED_CELLS}) GROUP BY ALL
)
SELECT image_id, table_idx, label, score, coalesce(names, []) AS classes,
       coalesce(total, 0) AS n_cells, coalesce(filled, 0) AS n_filled,
       CASE WHEN label = 'table rotated' THEN 'rotated' WHEN score < 0.8 THEN 'doubtful'
            WHEN n_filled = 0 THEN 'empty' ELSE 'released' END AS verdict
FROM ({DECODED_DETECTIONS})
LEFT JOIN (SELECT image_id, table_idx, list(name ORDER BY name) AS names FROM named GROUP BY ALL)
    USING (image_id, table_idx)
LEFT JOIN cells USING (image_id, table_idx)
"""


def _covers_band_sql(band: str, axis: str) -> str:
    overlap = f"least(box.{axis}max, {band}.{axis}max) - greatest(box.{axis}min, {band}.{axis}min)"
    return f"({band}.{axis}max > {band}.{axis}min AND {overlap} >= ({band}.{axis}max - {band}.{axis}min) / 2)"


SPANNING_CELLS = f"""
WITH bands AS ({_BANDS}), cells AS (
    SELECT image_id, table_idx, r.band_idx AS row_idx, c.band_idx AS col_idx,
           first(box.det_idx ORDER BY box.score DESC, box.det_idx)
               FILTER (box.label_id IN (4, 5) AND {_covers_band_sql("r", "y")} AND {_covers_band_sql("c", "x")}) AS merged_by,
           CASE WHEN bool_or(box.label_id = 3 AND {_covers_band_sql("r", "y")}) THEN 'header'
                WHEN bool_or(box.label_id = 4 AND {_covers_band_sql("r", "y")}) THEN 'section' ELSE 'body' END AS role
    FROM bands r JOIN bands c USING (image_id, table_idx) JOIN structure_boxes box USING (image_id, table_idx)
    WHERE r.label_id = 2 AND c.label_id = 1 AND box.score > 0.6 GROUP BY 1, 2, 3, 4
), grouped AS (
    SELECT *, if(merged_by IS NULL, [row_idx, col_idx], [merged_by]) AS own_group
    FROM cells LEFT JOIN ({JOINED_TOKENS}) USING (image_id, table_idx, row_idx, col_idx)
), totals AS (
    SELECT image_id, table_idx, own_group, min([row_idx, col_idx]) AS owner, count(DISTINCT row_idx)::INT AS row_span,
           count(DISTINCT col_idx)::INT AS col_span,
           string_agg(nullif(text, ''), ' ' ORDER BY row_idx, col_idx) AS joined
    FROM grouped GROUP BY ALL
)
SELECT image_id, table_idx, row_idx, col_idx, owner[1] AS owner_row, owner[2] AS owner_col, row_span, col_span, role,
       coalesce(joined, '') AS text
FROM grouped JOIN totals USING (image_id, table_idx, own_group)
"""
